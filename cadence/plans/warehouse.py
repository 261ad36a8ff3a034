"""Warehouse jobs: build the star schema on disk, run the whole landing + build, re-land a day.

Tables of a star schema under ``root``::

    root/builds                                one row for each finished build
    root/build_0, root/build_1                 the last two builds, each with
        dim_action, dim_device, dim_region     (id, text) Parquet
        dim_content                            typed catalogue copy
        fact_logs                              Parquet partitioned by log_date

Dimensions and fact are always rebuilt together, because surrogate ids follow sort order
and a new or vanished value renumbers the others. A build overwrites the older of the two
folders and is added to ``builds`` when all its tables are there, so readers go on with the
last finished build while one runs, or after one stopped part way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.dates import check_day_text, day_list
from cadence.operators import activity, star
from cadence.session import new_work_folder, path_exists
from cadence.sources import landing, raw_logs
from cadence.sources.day_tables import DayTable, write_days
from cadence.tables import read_table, table_path

DEFAULT_START = "2025-03-03"
DEFAULT_DAYS = 87
FACT_DDL = (
    "user_id bigint, content_id bigint, event_timestamp timestamp_ntz, action_id int, "
    "device_id int, region_id int, session_id string, log_date string"
)


def _finished_builds(spark: SparkSession, root: str) -> int:
    if not path_exists(spark, f"{root}/builds"):
        return 0
    return spark.read.schema("build long").parquet(f"{root}/builds").agg(F.max("build")).first()[0] or 0


def schema_folder(spark: SparkSession, root: str) -> str:
    """The folder with the tables of the last finished build under ``root``."""
    build = _finished_builds(spark, root)
    if not build:
        raise FileNotFoundError(f"no finished star schema under {root}")
    return f"{root}/build_{build % 2}"


def build_folders(root: str) -> list[str]:
    """The two folders that builds under ``root`` take turns in."""
    return [f"{root}/build_{k}" for k in range(2)]


def write_star_schema(
    spark: SparkSession, landed: DataFrame, catalog: DataFrame, days: list[str], root: str, by_day: bool = False
) -> DataFrame:
    """Build and write dimensions and fact from the landed rows of ``days``; return the fact.

    ``by_day`` says that ``landed`` is read from a table stored by day, so that the fact needs no shuffle.
    """
    build = _finished_builds(spark, root) + 1
    folder = f"{root}/build_{build % 2}"
    loaded = landed.where(F.col("log_date").isin(days))
    dims = write_dimensions(spark, loaded, folder)
    star.content_dimension(catalog).write.mode("overwrite").parquet(f"{folder}/dim_content")
    fact = star.encode_fact_keys(loaded, dims)
    fact_table(folder).finish(spark)
    write_days(fact, f"{folder}/fact_logs", "static", by_day)
    spark.range(build, build + 1, 1, 1).toDF("build").write.mode("append").parquet(f"{root}/builds")
    return read_fact(spark, root)


def read_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three dimension tables in ``folder``, by name."""
    return {name: spark.read.parquet(f"{folder}/dim_{name}") for name in star.DIMENSIONS}


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The written fact with ``log_date`` as text (partition filters prune days)."""
    return fact_table(schema_folder(spark, root)).read(spark)


def fact_table(folder: str) -> DayTable:
    """The fact of the build in ``folder`` as a table whose days can be replaced."""
    return DayTable(f"{folder}/fact_logs", FACT_DDL)


def decoded_fact(spark: SparkSession, root: str) -> DataFrame:
    """The written fact joined back to readable text."""
    return star.decode_fact(read_fact(spark, root), read_dimensions(spark, schema_folder(spark, root)))


def build_star_schema(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    n_days: int = DEFAULT_DAYS,
    root: str | None = None,
) -> DataFrame:
    """Star schema over the landed ``activity_log`` of a table folder; returns the fact."""
    days = day_list(start, n_days)
    root = root or new_work_folder(spark, "star")
    activity = read_table(spark, tables_dir, "activity_log")
    catalog = read_table(spark, tables_dir, "content_catalog")
    return write_star_schema(spark, activity, catalog, days, root)


def decode_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable events recovered from a freshly built star schema."""
    root = new_work_folder(spark, "star")
    build_star_schema(spark, tables_dir, root=root)
    return decoded_fact(spark, root)


def fact_days_slice(
    spark: SparkSession, tables_dir: str, lo: str = "2025-03-10", hi: str = "2025-03-16"
) -> DataFrame:
    """Chosen days and columns of the fact; the day filter prunes partitions."""
    root = new_work_folder(spark, "star")
    build_star_schema(spark, tables_dir, root=root)
    return (
        read_fact(spark, root)
        .where((F.col("log_date") >= lo) & (F.col("log_date") <= hi))
        .select("user_id", "content_id", "event_timestamp", "action_id", "log_date")
    )


def write_dimensions(spark: SparkSession, loaded: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Number the action, device and region values of ``loaded`` and write one Parquet
    table per dimension; returns the written tables."""
    values = star.dimension_values(loaded)
    for name in star.DIMENSIONS:
        star.dimension_table(values, name).write.mode("overwrite").parquet(f"{folder}/dim_{name}")
    return read_dimensions(spark, folder)


def build_dimensions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the three numbered dimensions of the whole log; return them in long form."""
    root = root or new_work_folder(spark, "star")
    return long_dimensions(write_dimensions(spark, read_table(spark, tables_dir, "activity_log"), root))


def long_dimensions(dims: dict[str, DataFrame]) -> DataFrame:
    """The three dimension tables as one: ``(dimension, id, value)``."""
    parts = [
        dims[name].select(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("id"),
                          F.col(name).alias("value"))
        for name in star.DIMENSIONS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def encode_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with action, device and region replaced by their ids."""
    activity = read_table(spark, tables_dir, "activity_log")
    values = star.dimension_values(activity)
    dims = {name: star.dimension_table(values, name) for name in star.DIMENSIONS}
    return star.encode_fact_keys(activity, dims)


def build_content_dimension(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the typed catalogue copy as the content dimension and read it back."""
    root = root or new_work_folder(spark, "star")
    catalog = read_table(spark, tables_dir, "content_catalog")
    star.content_dimension(catalog).write.mode("overwrite").parquet(f"{root}/dim_content")
    return spark.read.parquet(f"{root}/dim_content")


def session_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 1..n for the distinct session tokens, in byte order."""
    return star.session_surrogate_keys(read_table(spark, tables_dir, "activity_log"))


def warehouse_run(
    spark: SparkSession,
    raw_root: str,
    catalog_export: str,
    root: str,
    start: str = DEFAULT_START,
    n_days: int = DEFAULT_DAYS,
    table: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Whole warehouse run: validate, land N days and the catalogue, attach, build.

    The start day is checked before anything is written. Returns the written fact and the
    requested days that had no raw file.
    """
    check_day_text(start)
    days = day_list(start, n_days)
    landed_root = f"{root}/landed/activity"
    missing = landing.land_days(spark, raw_root, landed_root, start, n_days)
    snapshot = landing.land_catalog_snapshot(spark, catalog_export, f"{root}/landed/catalog")
    table = table or raw_table_name(root)
    raw_logs.register_day_partitions(spark, table, f"{root}/raw_table", raw_root, days)
    landed = landing.read_landed(spark, landed_root)
    fact = write_star_schema(spark, landed, snapshot, days, f"{root}/star", by_day=True)
    return fact, missing


def raw_table_name(root: str) -> str:
    """The raw log table of the warehouse under ``root``, unless it was given a name."""
    return "raw_logs_" + hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]


def star_reports(
    spark: SparkSession, root: str, lo: str = activity.DEFAULT_FIRST_DAY, hi: str = activity.DEFAULT_LAST_DAY
) -> dict[str, DataFrame]:
    """The four standard reports from the written star schema of a warehouse.

    Gives the same rows as the reports over the log, whatever happened to the raw files.
    """
    events = decoded_fact(spark, f"{root}/star")
    contents = spark.read.parquet(f"{schema_folder(spark, f'{root}/star')}/dim_content")
    return {
        "top_categories": activity.top_categories(events, contents, lo, hi),
        "weekly_session_length": activity.weekly_session_length(events, lo, hi),
        "monthly_active_users": activity.monthly_active_users(events, lo, hi),
        "peak_play_hours": activity.peak_play_hours(events, lo, hi),
    }


def write_star_reports(
    spark: SparkSession, root: str, out: str, lo: str = activity.DEFAULT_FIRST_DAY, hi: str = activity.DEFAULT_LAST_DAY
) -> DataFrame:
    """Write each of the standard reports of a warehouse to ``<out>/<report>``; return them all
    in one table, with each report's measure as ``value`` and null where it lacks a column."""
    columns = {"rank": "int", "category": "string", "week_start": "date", "month": "string", "region": "string",
               "play_date": "date", "peak_hour": "int"}
    rows = None
    for name, report in star_reports(spark, root, lo, hi).items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        measure = next(c for c in written.columns if c not in columns)
        part = written.select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in written.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
            F.col(measure).cast("double").alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def reland_day(
    spark: SparkSession,
    corrected_raw_root: str,
    root: str,
    day: str,
    start: str = DEFAULT_START,
    n_days: int = DEFAULT_DAYS,
    table: str | None = None,
) -> DataFrame:
    """Replace one landed day with a corrected file and refresh the star schema: just that
    day's partition of the fact, unless an action, device or region appeared or vanished.

    ``root`` is a warehouse made by ``warehouse_run``; its raw table then reads the day from
    the corrected file too. Returns the decoded rows of ``day``.
    """
    landed_root = f"{root}/landed/activity"
    landing.land_day(spark, corrected_raw_root, landed_root, day)
    if spark.catalog.tableExists(table := table or raw_table_name(root)):
        raw_logs.move_day_partition(spark, table, corrected_raw_root, day)
    landed, days = landing.read_landed(spark, landed_root), day_list(start, n_days)
    if not replace_fact_day(spark, landed, days, f"{root}/star", day):
        snapshot = spark.read.parquet(f"{root}/landed/catalog")
        write_star_schema(spark, landed, snapshot, days, f"{root}/star", by_day=True)
    return decoded_fact(spark, f"{root}/star").where(F.col("log_date") == day)


def replace_fact_day(spark: SparkSession, landed: DataFrame, days: list[str], root: str, day: str) -> bool:
    """Replace one day of the fact, which stays readable all the while, if the loaded rows still have the values of the
    written dimensions; otherwise change nothing and return False.

    Without new or vanished values every id stays the same, and so do all other days.
    """
    folder = schema_folder(spark, root)
    dims = read_dimensions(spark, folder)
    loaded = landed.where(F.col("log_date").isin(days))
    present = star.distinct_values(loaded)
    written = long_dimensions(dims).select("dimension", "value")
    if not (present.exceptAll(written).isEmpty() and written.exceptAll(present).isEmpty()):
        return False
    if day in days:
        fact = star.encode_fact_keys(landed.where(F.col("log_date") == day), dims)
        fact_table(folder).replace(fact, [day], by_day=True)
    return True


def catalog_export_path(tables_dir: str) -> str:
    """Where a table folder keeps its catalogue export."""
    return table_path(tables_dir, "content_catalog")


# Numbered dimension values over all rows: null first, then byte order of the text.
BUILD_DIMENSIONS_SQL = """
WITH vals AS (
    (SELECT DISTINCT 'action' AS dimension, action AS value FROM activity_log)
    UNION ALL (SELECT DISTINCT 'device', device FROM activity_log)
    UNION ALL (SELECT DISTINCT 'region', region FROM activity_log))
SELECT dimension,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value ASC NULLS FIRST) AS INTEGER) AS id,
       value
FROM vals
"""

ENCODE_FACT_KEYS_SQL = f"""
WITH dims AS ({BUILD_DIMENSIONS_SQL})
SELECT a.user_id, a.content_id, a.event_timestamp, da.id AS action_id, dd.id AS device_id,
       dr.id AS region_id, a.session_id, a.log_date
FROM activity_log a
JOIN dims da ON da.dimension = 'action' AND da.value = a.action
JOIN dims dd ON dd.dimension = 'device' AND dd.value = a.device
JOIN dims dr ON dr.dimension = 'region' AND dr.value = a.region
"""

# Loaded days of the default build: 87 calendar days from 2025-03-03.
_LOADED_DAYS = """
SELECT strftime(d, '%Y-%m-%d') AS day
FROM range(DATE '2025-03-03', DATE '2025-03-03' + INTERVAL 87 DAY, INTERVAL 1 DAY) t(d)"""

_LOADED_ROWS = f"SELECT * FROM activity_log WHERE log_date IN ({_LOADED_DAYS})"

BUILD_STAR_SCHEMA_SQL = f"""
WITH loaded AS ({_LOADED_ROWS}),
vals AS (
    (SELECT DISTINCT 'action' AS dimension, action AS value FROM loaded)
    UNION ALL (SELECT DISTINCT 'device', device FROM loaded)
    UNION ALL (SELECT DISTINCT 'region', region FROM loaded)),
dims AS (
    SELECT dimension, value,
           CAST(row_number() OVER (PARTITION BY dimension ORDER BY value ASC NULLS FIRST) AS INTEGER) AS id
    FROM vals)
SELECT a.user_id, a.content_id, a.event_timestamp, da.id AS action_id, dd.id AS device_id,
       dr.id AS region_id, a.session_id, a.log_date
FROM loaded a
JOIN dims da ON da.dimension = 'action' AND da.value = a.action
JOIN dims dd ON dd.dimension = 'device' AND dd.value = a.device
JOIN dims dr ON dr.dimension = 'region' AND dr.value = a.region
"""

DECODE_FACT_SQL = f"""
SELECT user_id, content_id, action, event_timestamp, device, region, session_id, log_date
FROM ({_LOADED_ROWS}) loaded
WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
"""

FACT_DAYS_SLICE_SQL = f"""
SELECT user_id, content_id, event_timestamp, action_id, log_date
FROM ({BUILD_STAR_SCHEMA_SQL}) fact
WHERE log_date >= '2025-03-10' AND log_date <= '2025-03-16'
"""

BUILD_CONTENT_DIMENSION_SQL = """
SELECT CAST(content_id AS BIGINT) AS content_id, title, category, CAST(length AS INTEGER) AS length, artist
FROM content_catalog
"""

SESSION_SURROGATE_KEYS_SQL = """
SELECT session_id, row_number() OVER (ORDER BY session_id) AS session_key
FROM (SELECT DISTINCT session_id FROM activity_log WHERE session_id IS NOT NULL)
"""


STAR_TABLES = ("fact_logs", "dim_action", "dim_device", "dim_region", "dim_content")


def register_star_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Expose a written star schema as temporary views for SQL reports.

    Registers ``fact_logs`` (day-partitioned, so ``log_date`` filters prune) and the four
    dimensions; returns the view names.
    """
    names, folder = [], schema_folder(spark, root)
    for table in STAR_TABLES:
        df = read_fact(spark, root) if table == "fact_logs" else spark.read.parquet(f"{folder}/{table}")
        df.createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    return names
