"""Parquet tables partitioned by ``log_date`` whose days can be replaced safely.

New rows are first written beside the table, then a short list of their days. From the moment
the list is there, readers take these days from the new rows, and only then are the table's own
partitions overwritten. So a stop at any point leaves every day readable, old or new, and the
next writer finishes what was left. This needs no renames, so it works on object stores too.

One job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.session import has_success_mark, path_exists

#: Days whose files a task may write side by side; only rows of further days are sorted first.
OPEN_DAYS = 100
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _files_side_by_side(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(max(int(before), OPEN_DAYS)))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def write_days(rows: DataFrame, path: str, overwrite: str, by_day: bool = False) -> None:
    """Write ``rows`` to ``path``, partitioned by ``log_date``, in place of the partitions of their days
    (``overwrite`` dynamic) or of all there are (static).

    ``by_day`` says that the rows come straight from files that hold one day each. They are written where
    they are read: nothing is shuffled or sorted, and no day gets more files than it was read from in parts.
    Other rows are brought together by day first; the rebalance hint lets adaptive execution split a heavy
    day over several tasks and merge light ones, so file sizes stay even however skewed the days are.
    """
    with _files_side_by_side(rows.sparkSession) if by_day else nullcontext():
        (
            (rows if by_day else rows.hint("rebalance", "log_date"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy("log_date")
            .parquet(path)
        )


@dataclass(frozen=True)
class DayTable:
    """The table in the folder ``root``; ``schema`` has ``log_date`` as text."""

    root: str
    schema: StructType | str

    @property
    def _rows(self) -> str:
        return f"{self.root.rstrip('/')}.replaced/rows"

    @property
    def _days(self) -> str:
        return f"{self.root.rstrip('/')}.replaced/days"

    def _pending(self, spark: SparkSession) -> list[str]:
        """The days that readers must take from the rows beside the table."""
        if not has_success_mark(spark, self._days):
            return []
        return sorted(row.log_date for row in spark.read.schema("log_date string").parquet(self._days).collect())

    def _announce(self, spark: SparkSession, days: list[str]) -> None:
        spark.createDataFrame([(day,) for day in days], "log_date string").coalesce(1).write.mode("overwrite").parquet(self._days)

    def _stage(self, rows: DataFrame, by_day: bool = False) -> None:
        write_days(rows, self._rows, "static", by_day)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows; filters on ``log_date`` prune partitions."""
        rows, pending = spark.read.schema(self.schema).parquet(self.root), self._pending(spark)
        if not pending:
            return rows
        return rows.where(~F.col("log_date").isin(pending)).unionByName(spark.read.schema(self.schema).parquet(self._rows))

    def finish(self, spark: SparkSession) -> None:
        """Complete a replacement that was stopped. Whoever writes to the table otherwise calls this first."""
        pending = self._pending(spark)
        if not pending:
            return
        rows = spark.read.schema(self.schema).parquet(self._rows)
        write_days(rows, self.root, "dynamic", by_day=True)
        for day in pending:
            if not path_exists(spark, f"{self._rows}/log_date={day}"):
                self.empty_day(spark, day)
        self._announce(spark, [])
        self._stage(rows.limit(0), by_day=True)

    def empty_day(self, spark: SparkSession, day: str) -> None:
        """Leave no rows in the partition of ``day``, if there is one."""
        if path_exists(spark, f"{self.root}/log_date={day}"):
            nothing = spark.read.schema(self.schema).parquet(self.root).drop("log_date").limit(0)
            spark.createDataFrame([], nothing.schema).write.mode("overwrite").parquet(f"{self.root}/log_date={day}")

    def replace(self, rows: DataFrame, days: Iterable[str], by_day: bool = False) -> None:
        """Put ``rows`` in place of all that ``days`` hold; they may come from the table itself.
        ``by_day`` is that of ``write_days``."""
        spark = rows.sparkSession
        self.finish(spark)
        self._stage(rows, by_day)
        self._announce(spark, sorted(set(days)))
        self.finish(spark)
