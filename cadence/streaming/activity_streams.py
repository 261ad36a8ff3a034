"""Structured Streaming jobs: continuous landing and running reports.

Sources are folders of Parquet files read under declared schemas; new files are picked up
as they arrive. Progress and aggregation state live in a checkpoint folder, so a stopped
job resumes where it left off and reprocesses nothing twice:

* landing writes each batch beside the checkpoint first and then moves its files into the
  landed log, so a batch that is taken up again moves just what was left, and days landed
  from files (``sources.landing``) can share the log;
* running reports keep their counts in streaming state (no watermark, so late rows are
  never dropped) and rewrite a small result table from that state after every batch; the
  rewrite is idempotent, so replaying a batch after a failure gives the same table.

The result tables hold one row per group (event date, region and hour; date; community),
which stays small however many events arrive.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.dates import event_date
from cadence.operators.activity import PLAY, star_rows
from cadence.operators.posts import FORUM_POSTS_SCHEMA, normalize_posts
from cadence.session import hadoop_fs, move_partition_files, path_exists
from cadence.sources.day_tables import write_days
from cadence.sources.landing import landed_table, read_landed
from cadence.tables import ACTIVITY_SCHEMA

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def file_stream(spark: SparkSession, source_dir: str, schema, name_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to stop, and raise what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _rewrite_results(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _append_once(landed_root: str, staged_root: str):
    """Stage a batch, and move its files only once all are written: a repeated batch finds its
    stage complete and moves the rest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, staged = batch.sparkSession, f"{staged_root}/{batch_id}"
        if not path_exists(spark, f"{staged}/written"):
            write_days(batch, f"{staged}/days", "static")
            fs, mark = hadoop_fs(spark, f"{staged}/written")
            fs.create(mark).close()
        landed_table(landed_root).finish(spark)
        move_partition_files(spark, f"{staged}/days", landed_root)

    return write


def land_activity(events: DataFrame, landed_root: str, checkpoint: str, until_caught_up: bool = True):
    """Append streamed events to the day-partitioned landed log.

    ``checkpoint`` must be on the same storage as the log. Landing a day from its file later
    replaces what the stream had appended to that day. A source without files gives an empty log.
    """
    fs, folder = hadoop_fs(events.sparkSession, landed_root)
    fs.mkdirs(folder)
    writer = events.writeStream.foreachBatch(_append_once(landed_root, f"{checkpoint}/staged")).option(
        "checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        run_to_end(query)
    return query


def hourly_plays(events: DataFrame) -> DataFrame:
    """Running plays per event date, region and hour (exact 'play', star rows only)."""
    return (
        star_rows(events)
        .where(F.col("action") == PLAY)
        .groupBy(
            event_date("event_timestamp").alias("play_date"),
            "region",
            F.hour("event_timestamp").alias("peak_hour"),
        )
        .agg(F.count(F.lit(1)).alias("play_count"))
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Running distinct users per event date; each (date, user) pair is kept once in state."""
    pairs = events.where(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull()).select(
        event_date("event_timestamp").alias("activity_date"), "user_id"
    )
    return (
        pairs.dropDuplicates(["activity_date", "user_id"])
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def community_totals(posts: DataFrame) -> DataFrame:
    """Running per-community post count and upvote sums (null community kept for totals)."""
    return posts.groupBy("community").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("upvotes").alias("upvote_sum"),
        F.count("upvotes").alias("upvote_n"),
    )


def engagement_from_totals(totals: DataFrame) -> DataFrame:
    overall = totals.select(
        F.try_divide(F.sum("upvote_sum"), F.sum("upvote_n")).cast("double")
    ).scalar()
    return totals.select(
        "community",
        "post_count",
        F.try_divide(F.col("upvote_sum"), F.col("upvote_n")).cast("double").alias("mean_upvotes"),
        overall.alias("overall_mean_upvotes"),
    ).where(F.col("community").isNotNull())


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, not in executor memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def maintain(results: DataFrame, results_path: str, checkpoint: str, until_caught_up: bool = True):
    """Keep ``results`` (a streaming aggregate) written at ``results_path``, as an empty table
    until the first rows arrive. State may outgrow memory: it lies on the executors' disks."""
    results.sparkSession.createDataFrame([], results.schema).write.mode("ignore").parquet(results_path)
    writer = (
        results.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_results(results_path))
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    with _state_on_disk(results.sparkSession):
        query = writer.start()
    if until_caught_up:
        run_to_end(query)
    return query


def stream_land_activity(spark: SparkSession, source_dir: str, work: str, name_glob: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    events = file_stream(spark, source_dir, ACTIVITY_SCHEMA, name_glob, files_per_batch)
    land_activity(events, f"{work}/landed", f"{work}/checkpoints/land")
    return read_landed(spark, f"{work}/landed")


def stream_hourly_plays(spark: SparkSession, source_dir: str, work: str, name_glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    events = file_stream(spark, source_dir, ACTIVITY_SCHEMA, name_glob, files_per_batch)
    maintain(hourly_plays(events), f"{work}/hourly_plays", f"{work}/checkpoints/hourly_plays")
    return spark.read.parquet(f"{work}/hourly_plays")


def stream_daily_active_users(spark: SparkSession, source_dir: str, work: str, name_glob: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    events = file_stream(spark, source_dir, ACTIVITY_SCHEMA, name_glob, files_per_batch)
    maintain(daily_active_users(events), f"{work}/daily_active_users", f"{work}/checkpoints/dau")
    return spark.read.parquet(f"{work}/daily_active_users")


def stream_post_engagement(spark: SparkSession, source_dir: str, work: str, name_glob: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    raw = file_stream(spark, source_dir, FORUM_POSTS_SCHEMA, name_glob, files_per_batch)
    maintain(community_totals(normalize_posts(raw)), f"{work}/community_totals", f"{work}/checkpoints/posts")
    return engagement_from_totals(spark.read.parquet(f"{work}/community_totals"))
