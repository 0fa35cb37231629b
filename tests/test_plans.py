"""Plan shape: no Python UDFs, pruned scans, no unpartitioned window on fact rows."""

import io
import re
from contextlib import redirect_stdout

from compare import data_dir
from tillstar.plans.build import fact_sales_build


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_rows_are_shuffled_once_for_numbering(spark):
    plan = _plan(fact_sales_build(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Arguments: (hashpartitioning\([^)]*\)|SinglePartition)", plan)
    singles = [e for e in exchanges if e == "SinglePartition"]
    # Only the small per-bucket count table is gathered into one partition.
    assert len(singles) == 1
    wide_scans = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "total" in s]
    assert len(wide_scans) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
