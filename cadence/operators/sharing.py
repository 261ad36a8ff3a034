"""Accounts that play on several devices at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.dates import wall_clock_micros

_DAY = 86_400_000_000


def shared_accounts(activity: DataFrame) -> DataFrame:
    """Listeners with two or more devices in use at once: user_id, shared_seconds, max_devices.

    A device is in use from the first to the last event of each of the user's sessions on it; sessions
    that overlap on one device are one use of it. ``shared_seconds`` counts every moment with at least
    two devices once, without the fraction. Devices that only touch at an instant are not shared.

    Uses are cut at midnight, and of those that start together on a device only the longest counts. So
    the days of a very busy account are spread over the tasks, and each holds no more than its moments.
    """
    at = wall_clock_micros("event_timestamp")
    known = [F.col(c).isNotNull() for c in ("user_id", "session_id", "device", "event_timestamp")]
    uses = activity.where(known[0] & known[1] & known[2] & known[3]).groupBy("user_id", "session_id", "device").agg(
        F.min(at).alias("_from"), F.max(at).alias("_to")).where(F.col("_from") < F.col("_to"))
    day = F.explode(F.sequence(F.floor(F.col("_from") / F.lit(_DAY)), F.floor((F.col("_to") - 1) / F.lit(_DAY))))
    by_day = uses.withColumn("_day", day).select(
        "user_id", "_day", "device", F.greatest("_from", F.col("_day") * _DAY).alias("_from"),
        F.least("_to", (F.col("_day") + 1) * _DAY).alias("_to"),
    ).groupBy("user_id", "_day", "device", "_from").agg(F.max("_to").alias("_to")).repartition("user_id", "_day")

    on_device = Window.partitionBy("user_id", "_day", "device").orderBy("_from")
    covered = F.max("_to").over(on_device.rowsBetween(Window.unboundedPreceding, -1))
    # What each use adds to the time that earlier ones cover on the same device.
    added = by_day.withColumn("_from", F.greatest("_from", covered)).where(F.col("_from") < F.col("_to"))
    changes = added.select("user_id", "_day", F.inline(F.array(
        F.struct(F.col("_from").alias("_at"), F.lit(1).alias("_change")), F.struct(F.col("_to").alias("_at"), F.lit(-1).alias("_change")),
    ))).groupBy("user_id", "_day", "_at").agg(F.sum("_change").alias("_change"))
    in_time = Window.partitionBy("user_id", "_day").orderBy("_at")
    spans = changes.select("user_id", F.sum("_change").over(in_time).alias("_devices"),
                           (F.lead("_at").over(in_time) - F.col("_at")).alias("_micros"))
    return spans.where(F.col("_devices") > 1).groupBy("user_id").agg(
        F.floor(F.sum("_micros") / F.lit(1_000_000)).alias("shared_seconds"), F.max("_devices").cast("int").alias("max_devices"))
