"""Small tables kept up to date by landing day, without being rewritten each day.

Landing writes what each day adds: a few rows of partial sums per day. A commit is
then one tiny file that makes a day count, so days are committed one by one at a
steady cost. Now and then the days since the last snapshot are folded into a new
one, which keeps reading fast. Nothing that was written is changed later.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ChangeLog:
    """The sum of all committed days' changes, in a folder with a single writer.

    ``merge`` adds up rows of ``schema`` from several days. A commit counts once
    its file is complete, so a stopped one is simply done again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str,
                 merge: Callable[[DataFrame], DataFrame], fold_every: int = 200):
        self.spark, self.root, self.merge = spark, root.rstrip("/"), merge
        self.schema, self.fold_every = T.StructType.fromDDL(schema), fold_every
        commits = sorted(tuple(r) for r in self._stored("commits", "landing_date date, folded int, number int")
                         .select("number", "landing_date", "folded").collect())
        #: Committed days in order, one date each, and how many of them the snapshot covers.
        self.days: list[dt.date] = [day for _, day, _ in commits]
        self.folded: int = commits[-1][2] if commits else 0

    def _stored(self, part: str, schema: str | T.StructType) -> DataFrame:
        """The rows of a sub-folder; none before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def land(self, changes: DataFrame) -> list[dt.date]:
        """Store changes by their ``landing_date``; returns all landed days that aren't committed.

        A day must land whole: landing it again replaces it. Committed days stay as they are.
        """
        write_days(changes.where(~F.col("landing_date").isin(self.days)), f"{self.root}/changes")
        return [r[0] for r in self.landed().select("landing_date").distinct().orderBy("landing_date").collect()]

    def landed(self) -> DataFrame:
        """Changes of the days that have landed but aren't committed."""
        return self._changes().where(~F.col("landing_date").isin(self.days))

    def _changes(self) -> DataFrame:
        return self._stored("changes", T.StructType([*self.schema, T.StructField("landing_date", T.DateType())]))

    def commit(self, day: dt.date) -> None:
        """Make a landed day count; a committed one is left as it is."""
        if day in self.days:
            return
        if len(self.days) - self.folded >= self.fold_every:
            self.state().write.mode("overwrite").parquet(f"{self.root}/snapshots/folded={len(self.days)}")
            self.folded = len(self.days)
        self.spark.range(0, 1, 1, 1).selectExpr(
            f"DATE '{day}' AS landing_date", f"{self.folded} AS folded").write.mode("overwrite").parquet(
            f"{self.root}/commits/number={len(self.days) + 1}")
        self.days.append(day)

    def state(self, also: dt.date | None = None) -> DataFrame:
        """All committed changes added up, and those of one more day if given."""
        recent = [*self.days[self.folded:], *([also] if also else [])]
        rows = self._changes().where(F.col("landing_date").isin(recent)).drop("landing_date")
        if self.folded:
            rows = rows.unionByName(self._stored(f"snapshots/folded={self.folded}", self.schema))
        return self.merge(rows).select(*[F.col(f.name).cast(f.dataType) for f in self.schema])


def write_days(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by ``landing_date``, replacing only the days they have."""
    (rows.hint("rebalance", "landing_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("landing_date").parquet(path))
