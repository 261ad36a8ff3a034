"""Erasing listeners from a warehouse, as privacy requests demand.

Only days that hold rows of these listeners are written again. The raw zone lies outside the
warehouse and is not touched; a day landed from it again brings its rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.joins import broadcast_if_small
from cadence.plans import warehouse
from cadence.session import path_exists
from cadence.sources.day_tables import DayTable
from cadence.sources.landing import landed_table


def erase_users(spark: SparkSession, table: DayTable, user_ids: DataFrame) -> dict[str, int]:
    """Remove all rows whose ``user_id`` is among ``user_ids``; how many, by day.

    Other rows stay, those without a user too. Stopped at any point, it has lost none of them, and
    running again removes what is left.
    """
    table.finish(spark)
    unique = user_ids.select("user_id").where("user_id IS NOT NULL").distinct()
    users = broadcast_if_small(unique)
    rows = table.read(spark)
    erased = {r.log_date: r["count"] for r in rows.join(users, "user_id", "left_semi").groupBy("log_date").count().collect()}
    if erased:
        left = rows.where(F.col("log_date").isin(list(erased))).join(users, "user_id", "left_anti")
        table.replace(left, erased, by_day=users is not unique)  # a broadcast leaves the rows where they are read
    return erased


def _rows_by_day(spark: SparkSession, table: DayTable) -> dict[str, int]:
    return {r.log_date: r["count"] for r in table.read(spark).groupBy("log_date").count().collect()}


def erase_listeners(spark: SparkSession, root: str, user_ids: DataFrame) -> DataFrame:
    """Erase users from the landed log and from every build of the fact under ``root``, a
    warehouse made by ``warehouse.warehouse_run``.

    Returns, for each day of the log, how many rows were removed from the log and from the current
    fact (log_erased, fact_erased) and how many these hold now (log_left, fact_left). Repeated and
    unknown ids do no harm.
    """
    log, current = landed_table(f"{root}/landed/activity"), warehouse.schema_folder(spark, f"{root}/star")
    days = _rows_by_day(spark, log)
    fact_erased: dict[str, int] = {}
    for folder in warehouse.build_folders(f"{root}/star"):
        if path_exists(spark, f"{folder}/fact_logs"):
            erased = erase_users(spark, warehouse.fact_table(folder), user_ids)
            fact_erased = erased if folder == current else fact_erased
    log_erased = erase_users(spark, log, user_ids)
    log_left, fact_left = _rows_by_day(spark, log), _rows_by_day(spark, warehouse.fact_table(current))
    counts = [[table.get(day, 0) for table in (log_erased, log_left, fact_erased, fact_left)] for day in days]
    return spark.createDataFrame(
        [(day, *own) for day, own in zip(days, counts)],
        "log_date string, log_erased bigint, log_left bigint, fact_erased bigint, fact_left bigint")


# Rows of the users divisible by 50, by day; the fact lacks rows without action, device or region.
ERASE_EVERY_FIFTIETH_SQL = """
WITH flagged AS (
    SELECT log_date, coalesce(user_id % 50 = 0, false) AS erased,
           action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL AS in_fact
    FROM activity_log)
SELECT log_date, count(*) FILTER (erased) AS log_erased, count(*) FILTER (NOT erased) AS log_left,
       count(*) FILTER (erased AND in_fact) AS fact_erased, count(*) FILTER (NOT erased AND in_fact) AS fact_left
FROM flagged GROUP BY log_date
"""
