"""Listening sessions kept up to date from the activity stream.

A session is a longest run of one listener's events with at most ``QUIET`` between neighbours.
The results table holds it cut at midnight, in partitions by date. So an event, however late,
changes only the rows of its own date, and a batch rewrites only the dates that it has events
of. Readers get whole sessions: just the pieces that end or begin near midnight have to be
looked at again for that.

A batch's rows replace the old ones in one step and carry the batch's number, so a batch that
is taken up again after a stop is either finished or left alone, never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.dates import event_date
from cadence.operators.activity import PLAY
from cadence.session import hadoop_fs
from cadence.sources.day_tables import DayTable
from cadence.streaming.activity_streams import run_to_end

#: The longest pause within a session.
QUIET = "INTERVAL 30 MINUTES"
_PIECES = ("user_id long, session_start timestamp_ntz, session_end timestamp_ntz, n_events long, n_plays long, "
           "batch long, log_date string")


def half_hours(events: DataFrame) -> DataFrame:
    """Events summed by listener and half hour of the clock, within which no pause can end a
    session. A listener with very many events has at most 48 such rows a day."""
    at = F.col("event_timestamp")
    known = events.where(F.col("user_id").isNotNull() & at.isNotNull())
    return known.groupBy(
        "user_id", event_date(at).cast("string").alias("log_date"), (F.hour(at) * 2 + F.floor(F.minute(at) / 30)).alias("half_hour"),
    ).agg(F.min(at).alias("session_start"), F.max(at).alias("session_end"), F.count("*").alias("n_events"),
          F.count_if(F.coalesce(F.col("action") == PLAY, F.lit(False))).alias("n_plays")).drop("half_hour")


def join_pieces(pieces: DataFrame, *keys: str) -> DataFrame:
    """Pieces of sessions, which may overlap, joined where no more than ``QUIET`` lies between
    them, separately for each value of ``keys``."""
    in_time = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("session_start") <= reached + F.expr(QUIET), 0).otherwise(1)
    numbered = pieces.withColumn("_begins", begins).withColumn("_number", F.sum("_begins").over(in_time))
    return numbered.groupBy(*keys, "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"), F.sum("n_plays").alias("n_plays")).drop("_number")


def read_sessions(spark: SparkSession, results_path: str) -> DataFrame:
    """All sessions: user_id, session_start, session_end, n_events and n_plays."""
    pieces = DayTable(results_path, _PIECES).read(spark).drop("batch", "log_date")
    midnight, quiet = event_date("session_start").cast("timestamp_ntz"), F.expr(QUIET)
    near = (F.col("session_start") <= midnight + quiet) | (F.col("session_end") + quiet >= midnight + F.expr("INTERVAL 1 DAY"))
    return pieces.where(~near).unionByName(join_pieces(pieces.where(near), "user_id"))


def _add_batch(results_path: str):
    table = DayTable(results_path, _PIECES)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, half_hours(batch).persist()
        try:
            days = sorted(row.log_date for row in new.select("log_date").distinct().collect())
            table.finish(spark)
            old = table.read(spark).where(F.col("log_date").isin(days))
            if not days or not old.where(F.col("batch") == batch_id).isEmpty():
                return
            pieces = join_pieces(old.drop("batch").unionByName(new), "user_id", "log_date")
            table.replace(pieces.withColumn("batch", F.lit(batch_id).cast("long")), days)
        finally:
            new.unpersist()

    return add


def maintain_sessions(events: DataFrame, results_path: str, checkpoint: str, until_caught_up: bool = True):
    """Add streamed events to the sessions in ``results_path``, in whatever order they arrive.

    A results table belongs to one ``checkpoint``. Events without a listener or time are ignored.
    """
    fs, folder = hadoop_fs(events.sparkSession, results_path)
    fs.mkdirs(folder)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_add_batch(results_path))
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        run_to_end(query)
    return query
