"""Load requests: validate them, list the days they ask for and find days never landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import day_text_status

#: Days of a request that are listed at once.
PIECE_DAYS = 1000


def validate_run_dates(requests: DataFrame) -> DataFrame:
    """Status of every request's run date: ok, bad_format, bad_month or bad_day."""
    return requests.select("request_id", "run_date", day_text_status("run_date").alias("status"))


def _first_day() -> Column:
    """The run date of a valid request as a date."""
    return F.make_date(
        F.substring("run_date", 1, 4).try_cast("int"),
        F.substring("run_date", 6, 2).try_cast("int"),
        F.substring("run_date", 9, 2).try_cast("int"),
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """``request_id``, ``status`` and, for ok requests, the first day and number of days asked for.

    ``status`` is that of the run date, or bad_count for a null or negative number of days.
    """
    dated = day_text_status("run_date")
    status = F.when((dated == "ok") & (F.col("num_days").isNull() | (F.col("num_days") < 0)), "bad_count").otherwise(dated)
    ok = F.col("status") == "ok"
    return requests.withColumn("status", status).select(
        "request_id", "status", F.when(ok, _first_day()).alias("first_day"),
        F.when(ok, F.col("num_days")).otherwise(0).cast("bigint").alias("n_days"))


def requested_days(checked: DataFrame, lo: str, hi: str) -> DataFrame:
    """``(request_id, log_date)`` for the days of ``lo`` to ``hi`` that each request asks for.

    Days outside that range are never listed, however many a request asks for.
    """
    lo, hi = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    reach = F.least(F.col("n_days") - 1, F.datediff(hi, "first_day")).cast("int")
    spans = checked.where((F.col("n_days") > 0) & (F.col("first_day") <= hi)).select(
        "request_id", F.greatest("first_day", lo).alias("_from"), F.date_add("first_day", reach).alias("_to"))
    return spans.where(F.col("_from") <= F.col("_to")).select(
        "request_id", F.explode(F.sequence("_from", "_to").cast("array<string>")).alias("log_date"))


def missing_days(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """Per valid request (ok run date, num_days above 0), its days with no landed rows.

    A request is cut into pieces of ``PIECE_DAYS`` days first, and the pieces are dealt out
    before their days are listed, so a very long request is the work of many tasks. Days after
    9999-12-31, the last date Spark holds, are left out. The landed days are reduced to their
    distinct set before the anti join.
    """
    valid = requests.where(
        (day_text_status("run_date") == "ok") & F.col("num_days").isNotNull() & (F.col("num_days") > 0)
    )
    first, end = _first_day(), F.lit("9999-12-31").cast("date")
    reach = F.least(F.col("num_days") - 1, F.datediff(end, first))
    pieces = valid.select("request_id", first.alias("_first"), reach.alias("_reach")).select(
        "request_id", "_first", "_reach", F.explode(F.sequence(F.lit(0), "_reach", F.lit(PIECE_DAYS))).alias("_at"))
    days = pieces.repartition("request_id", "_at").select(
        "request_id", F.explode(F.sequence(
            F.date_add("_first", F.col("_at")), F.date_add("_first", F.least(F.col("_at") + PIECE_DAYS - 1, F.col("_reach"))),
        )).alias("missing_day"),
    ).withColumn("_day_text", F.date_format("missing_day", "yyyy-MM-dd"))
    landed = activity.select(F.col("log_date").alias("_day_text")).distinct()
    return days.join(landed, on="_day_text", how="left_anti").select("request_id", "missing_day")
