"""Table profiling: shape, numeric and text summaries, value shares and histograms.

Every statistic is computed on a long ``(column, value)`` form of the table, so one
aggregation handles all columns and its work spreads over (column, value) keys instead of
one task per column. Exact quartiles come from a distributed running total over each
column's value histogram (``ordering.running_totals``): no task ever holds a whole column.
Missing means null, or NaN in a floating column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.ordering import running_totals

QUARTILES = (0.25, 0.5, 0.75)
# Percentages asked of each quantile sketch; the quartile is read off the nearest one.
APPROX_GRID = 1000
NUMERIC_STATS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                  T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC_TYPES) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _present(value: F.Column, floating: bool) -> F.Column:
    return value.isNotNull() & ~F.isnan(value) if floating else value.isNotNull()


def long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value double)`` for the non-missing numeric cells."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value double")
    cells = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("cell")
    ).select("cell.column", "cell.value")
    return cells.where(_present(F.col("value"), True))


def long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value string)`` for the non-missing cells, numbers written as text."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string")
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for c in columns:
        floating = isinstance(types[c], (T.FloatType, T.DoubleType))
        value = F.when(_present(F.col(c), floating), F.col(c).cast("string"))
        structs.append(F.struct(F.lit(c).alias("column"), value.alias("value")))
    cells = df.select(F.explode(F.array(*structs)).alias("cell")).select("cell.column", "cell.value")
    return cells.where(F.col("value").isNotNull())


def _column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-missing value of each column: ``(column, value, n)``."""
    return long_text(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def value_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, n)``: how often each non-missing numeric value occurs.

    Every numeric statistic below is derived from this table, so a profile scans the data
    once for all numeric columns; the table is written to the checkpoint location, which
    also fixes it for the distributed running totals.
    """
    return long_numeric(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def moments(hist: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation (two-pass), min and max per column."""
    first = hist.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spread = hist.join(F.broadcast(first.select("column", F.col("mean").alias("_mean"))), on="column")
    squares = spread.groupBy("column").agg(
        F.sum(F.col("n") * (F.col("value") - F.col("_mean")) ** 2).alias("_ss")
    )
    # One row per column on each side: bounded by the number of columns.
    return first.join(F.broadcast(squares), on="column").select(
        "column", "count", "mean",
        F.when(F.col("count") > 1, F.sqrt(F.try_divide(F.col("_ss"), F.col("count") - 1))).alias("std"),
        "min", "max",
    )


def exact_quartiles(hist: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """Linear-interpolation quantiles ``(column, p, q)`` from a value histogram.

    The p-quantile of sorted values v0..v(n-1) interpolates at position (n-1)p. A
    distributed running total gives each distinct value its position range, and the two
    values around each target position are picked with a broadcast range join against a
    table of one row per column and position.
    """
    positioned = running_totals(hist, "n", ["value"], within=["column"])
    sizes = hist.groupBy("column").agg(F.sum("n").alias("total"))
    targets = sizes.select(
        "column", F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("p"), "total"
    ).withColumn("h", (F.col("total") - 1) * F.col("p"))
    targets = targets.withColumn("lo", F.floor("h")).withColumn(
        "hi", F.least(F.col("lo") + 1, F.col("total") - 1)
    )
    points = targets.select(
        F.col("column").alias("_t_column"), "p", "h", "lo",
        F.explode(F.array_distinct(F.array("lo", "hi"))).alias("pos"),
    )
    picked = positioned.join(
        F.broadcast(points),
        (F.col("column") == F.col("_t_column"))
        & (F.col("_before") <= F.col("pos"))
        & (F.col("pos") < F.col("_through")),
        "inner",
    ).select("column", "p", "h", "lo", "pos", "value")
    return picked.groupBy("column", "p").agg(
        F.first("h").alias("h"),
        F.max(F.when(F.col("pos") == F.col("lo"), F.col("value"))).alias("v_lo"),
        F.max("value").alias("v_hi"),
    ).select(
        "column", "p",
        (F.col("v_lo") + (F.col("h") - F.floor("h")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
    )


def describe_from_histogram(df: DataFrame, columns: Sequence[str], hist: DataFrame) -> DataFrame:
    quart = exact_quartiles(hist).groupBy("column").pivot("p", [float(p) for p in QUARTILES]).agg(
        F.first("q")
    )
    quart = quart.select("column", *[F.col(f"`{float(p)}`").alias(n)
                                     for p, n in zip(QUARTILES, ["q25", "q50", "q75"])])
    stats = moments(hist).join(F.broadcast(quart), on="column", how="left")
    return _column_names(df, columns).join(F.broadcast(stats), on="column", how="left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.col(s).cast("double").alias(s) for s in NUMERIC_STATS[1:]],
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Exact quartiles come from the value histogram. ``approximate`` instead keeps a
    Greenwald-Khanna sketch per column (``percentile_approx``), whose memory does not grow
    with the data; quartiles are then actual values whose rank is within count/accuracy of
    the target.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    if not approximate:
        return describe_from_histogram(df, columns, value_histogram(df, columns).checkpoint(eager=True))
    values = long_numeric(df, columns)
    grid = [k / APPROX_GRID for k in range(1, APPROX_GRID + 1)]
    sketch = F.percentile_approx("value", F.array(*[F.lit(g) for g in grid]), accuracy)
    stats = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        sketch.alias("_q"),
    )
    n = F.col("count")
    picks = []
    for p, name in zip(QUARTILES, ["q25", "q50", "q75"]):
        # Rank nearest (n-1)p; the sketch answers percentage g with the value of 1-based
        # rank ceil(g * n), so aim at the grid point just above (rank + 0.5) / n.
        rank = F.floor((n - 1) * p + 0.5)
        index = F.least(F.greatest(F.ceil((rank + 0.5) * APPROX_GRID / n), F.lit(1)), F.lit(APPROX_GRID))
        picks.append(F.element_at("_q", index.cast("int")).alias(name))
    stats = stats.select("column", "count", "mean", "std", "min", *picks, "max")
    return _column_names(df, columns).join(F.broadcast(stats), on="column", how="left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.col(s).cast("double").alias(s) for s in NUMERIC_STATS[1:]],
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, distinct values, most frequent value (ties: smallest) and its frequency."""
    columns = list(columns) if columns is not None else text_columns(df)
    counts = value_counts(df, columns)
    per_column = counts.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"),
    )
    return _column_names(df, columns).join(F.broadcast(per_column), on="column", how="left").select(
        "column",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        "top",
        F.col("freq").cast("bigint").alias("freq"),
    )


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-missing values per column, exact."""
    columns = list(columns) if columns is not None else text_columns(df)
    distinct = value_counts(df, columns).groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))
    return _column_names(df, columns).join(F.broadcast(distinct), on="column", how="left").select(
        "column", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique")
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Percentage of each value among a column's non-missing rows, to one decimal."""
    return shares_from_counts(value_counts(df, columns))


def shares_from_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), on="column").select(
        "column", "value", F.round(F.col("n") * 100.0 / F.col("_total"), 1).alias("share_pct")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 6, hist: DataFrame | None = None) -> DataFrame:
    """``bins`` equal-width bins from min to max per column; the maximum falls in the last
    bin, a constant column is widened by 0.5 each way, and empty bins are reported as 0.

    Counts are summed from the value histogram (given, or computed here), so each distinct
    value is placed once however often it occurs.
    """
    hist = (hist if hist is not None else value_histogram(df, columns)).where(
        F.col("column").isin(list(columns))
    )
    bounds = hist.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    same = F.col("_min") == F.col("_max")
    bounds = bounds.select(
        "column",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )
    position = F.floor(bins * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    counted = (
        hist.join(F.broadcast(bounds), on="column")
        .select("column", F.least(position + 1, F.lit(bins)).cast("int").alias("bin"), "n")
        .groupBy("column", "bin")
        .agg(F.sum("n").alias("n"))
    )
    width = (F.col("hi") - F.col("lo")) / bins
    every_bin = bounds.select("column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return every_bin.join(counted, on=["column", "bin"], how="left").select(
        "column",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def _long_rows(df: DataFrame, column, statistic, label, value) -> DataFrame:
    return df.select(
        column.cast("string").alias("column"),
        statistic.cast("string").alias("statistic"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def profile(
    df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    histogram_columns: Sequence[str] = (),
    count_columns: Sequence[str] = (),
    share_columns: Sequence[str] = (),
) -> DataFrame:
    """Long ``(column, statistic, label, value)`` rows gathering the summaries above.

    All numeric statistics come from one materialised value histogram, and counts and shares
    from one materialised value-count table. Text columns of which only the number of values
    is asked for, such as session tokens, are counted without being stored.
    """
    none = F.lit(None)
    shape = table_shape(df).select(F.explode(F.array(
        F.struct(F.lit("rows").alias("statistic"), F.col("n_rows").cast("double").alias("value")),
        F.struct(F.lit("columns").alias("statistic"), F.col("n_columns").cast("double").alias("value")),
    )).alias("s")).select("s.*")
    parts = [_long_rows(shape, F.lit("*"), F.col("statistic"), none, F.col("value"))]
    numeric_all = list(dict.fromkeys([*numeric, *histogram_columns]))
    if numeric_all:
        hist = value_histogram(df, numeric_all).checkpoint(eager=True)
        if numeric:
            described = describe_from_histogram(df, numeric, hist.where(F.col("column").isin(list(numeric))))
            described = described.unpivot(["column"], NUMERIC_STATS, "statistic", "value")
            parts.append(_long_rows(described, F.col("column"), F.col("statistic"), none, F.col("value")))
        if histogram_columns:
            binned = histogram(df, histogram_columns, hist=hist)
            parts.append(_long_rows(binned, F.col("column"), F.lit("bin"), F.col("bin"), F.col("n")))
    counted = list(dict.fromkeys([*count_columns, *share_columns]))
    if uncounted := [c for c in text if c not in counted]:
        card = column_cardinality(df, uncounted)
        parts.append(_long_rows(card, F.col("column"), F.lit("unique"), none, F.col("n_unique")))
    if counted:
        counts = value_counts(df, counted).checkpoint(eager=True)
        if also := [c for c in text if c in counted]:
            distinct = counts.where(F.col("column").isin(also)).groupBy("column").agg(
                F.count(F.lit(1)).alias("n_unique")
            )
            card = _column_names(df, also).join(F.broadcast(distinct), on="column", how="left")
            parts.append(_long_rows(card, F.col("column"), F.lit("unique"), none,
                                    F.coalesce("n_unique", F.lit(0))))
        if count_columns:
            chosen = counts.where(F.col("column").isin(list(count_columns)))
            parts.append(_long_rows(chosen, F.col("column"), F.lit("count"), F.col("value"), F.col("n")))
        if share_columns:
            shares = shares_from_counts(counts.where(F.col("column").isin(list(share_columns))))
            parts.append(_long_rows(shares, F.col("column"), F.lit("share"), F.col("value"), F.col("share_pct")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
