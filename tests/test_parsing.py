import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from rows import raw_frame

from tillstar.functions.headers import header_mapping, normalize_header
from tillstar.functions.parsing import (
    missing_to_null,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_time,
)
from tillstar.operators.clean import CLEAN_COLUMNS, clean_transactions, parse_sales
from tillstar.sources.extracts import POS_TRANSACTIONS_SCHEMA


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(missing_to_null(F.col("s")))).collect()]


def test_missing_tokens(spark):
    got = _one(spark, lambda c: c, ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None",
                                    "na", " ", "Harborview "])
    assert got == [None] * 9 + ["na", " ", "Harborview "]


def test_decimals(spark):
    assert _one(spark, parse_decimal, ["12.5", "7", "-3.25", ".5", "1e3", "12,5", "NaN", "x"]) == [
        12.5, 7.0, -3.25, 0.5, None, None, None, None]


def test_quantity(spark):
    assert _one(spark, parse_quantity, ["3", "3.0", "10.00", "3.5", "NA", "", "x"]) == [
        3, 3, 10, None, None, None, None]


def test_dates(spark):
    got = _one(spark, parse_date, ["1/5/2019", "12/31/2024", "2024-02-29", "2/30/2024",
                                   "13/1/2023", "00/00/0000", "unknown", "2023-02-29",
                                   "2024-2-3", None])
    assert got == [dt.date(2019, 1, 5), dt.date(2024, 12, 31), dt.date(2024, 2, 29), None,
                   None, None, None, None, None, None]


def test_times(spark):
    got = _one(spark, parse_time, ["9:05", "13:08:09", "08:10:08", "23:59", "25:00", "12:75",
                                   "noon", "7.30pm", "--:--", "12:00:60", None])
    assert got == ["09:05:00", "13:08:09", "08:10:08", "23:59:00", None, None, None, None,
                   None, None, None]


def test_one_bad_value_only_nulls_its_field(spark):
    raw = raw_frame(spark, [dict(date="2/30/2019", time="25:00", total="10.5"),
                            dict(date="junk", time="13:08:09", rating="N/A")])
    rows = clean_transactions(raw).collect()
    assert rows[0]["date"] is None and rows[0]["time"] is None and rows[0]["datetime"] is None
    assert rows[0]["total"] == 10.5
    assert rows[1]["time"] == "13:08:09" and rows[1]["rating"] is None
    assert clean_transactions(raw).columns == CLEAN_COLUMNS


def test_datetime_is_zone_less(spark):
    raw = raw_frame(spark, [dict(date="3/10/2024", time="2:30")])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = clean_transactions(raw).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["datetime"] == dt.datetime(2024, 3, 10, 2, 30)


def test_headers():
    assert normalize_header(" Tax 5% ") == "tax_5"
    assert normalize_header("Invoice ID") == "invoice_id"
    assert normalize_header("gross margin percentage") == "gross_margin_percentage"
    mapping = header_mapping(["Invoice ID", "Product line", "Tax 5%"])
    again = header_mapping([m[2] for m in mapping])
    assert [m[2] for m in again] == [m[2] for m in mapping]
    with pytest.raises(ValueError):
        header_mapping(["Unit price", "unit_price"])


def test_normalize_headers_job(spark, data_root):
    from tillstar.plans.build import normalize_headers
    rows = [tuple(r) for r in normalize_headers(spark, f"{data_root}/sf0.001").collect()]
    assert [r[0] for r in rows] == list(range(1, 21))
    assert all(normalize_header(r[2]) == r[2] for r in rows)
    assert rows[8] == (9, "tax_5", "tax_5") and rows[-1] == (20, "landed_at", "landed_at")


def test_generated_parsing_code_is_small_enough_to_be_compiled(spark, capsys):
    raw = spark.range(1).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in POS_TRANSACTIONS_SCHEMA])
    parse_sales(spark.createDataFrame(raw.collect(), POS_TRANSACTIONS_SCHEMA)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_dates_with_more_text_around_them_are_null(spark):
    rows = spark.createDataFrame([("1/2/2023",), ("2023-01-02",), ("1/2/2023\n",), (" 1/2/2023",), ("2/30/2024",),
                                  ("2024-13-01",), ("2/29/2024",)], "d string")
    assert [r[0] and str(r[0]) for r in rows.select(parse_date(F.col("d"))).collect()] == [
        "2023-01-02", "2023-01-02", None, None, None, None, "2024-02-29"]
