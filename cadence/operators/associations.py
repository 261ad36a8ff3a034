"""How strongly the columns of a table go together, for every pair of columns.

Missing means null, or NaN in a floating column. Every pair counts the rows with both values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.profiling import numeric_columns, text_columns


def associations(df: DataFrame) -> DataFrame:
    """One row per pair of numeric and text columns, the earlier column first.

    ``measure`` is ``pearson`` for two numeric columns (their correlation, -1 to 1),
    ``cramers_v`` for two text columns and ``eta`` for one of each (both 0 to 1). ``strength``
    is null where either column has fewer than two different values among the rows that count.
    """
    numeric, text = numeric_columns(df), text_columns(df)
    columns = [c for c in df.columns if c in numeric or c in text]
    numbers = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(c) for c in numeric]
    rows = df.select(*numbers, *[F.col(f"`{c}`") for c in text])
    found = correlations(rows, numeric).unionByName(contingencies(rows, text)).unionByName(group_spreads(rows, text, numeric))
    pairs = [(a, b, "pearson" if a in numeric and b in numeric else "cramers_v" if a in text and b in text else "eta")
             for a, b in combinations(columns, 2)]
    expected = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string, measure string")
    # Both tables have at most one row per pair of columns.
    straight = found.select(
        F.when(_earlier(columns, "_a", "_b"), F.col("_a")).otherwise(F.col("_b")).alias("column_a"),
        F.when(_earlier(columns, "_a", "_b"), F.col("_b")).otherwise(F.col("_a")).alias("column_b"), "n", "strength")
    return expected.join(F.broadcast(straight), ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "measure", "strength")


def _earlier(columns: Sequence[str], a: str, b: str) -> Column:
    order = F.array(*[F.lit(c) for c in columns])
    return F.array_position(order, F.col(a)) < F.array_position(order, F.col(b))


def correlations(rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Pearson's correlation ``(_a, _b, n, strength)`` of every two columns, in one aggregation."""
    pairs = list(combinations(numeric, 2))
    if not pairs:
        return _nothing(rows)
    results = []
    for a, b in pairs:
        x = F.when(F.col(f"`{b}`").isNotNull(), F.col(f"`{a}`"))
        y = F.when(F.col(f"`{a}`").isNotNull(), F.col(f"`{b}`"))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        results.append(F.struct(F.lit(a).alias("_a"), F.lit(b).alias("_b"), F.count(x).alias("n"),
                                F.when(varied, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("strength")))
    return rows.agg(F.array(*results).alias("_pairs")).select(F.inline("_pairs"))


def contingencies(rows: DataFrame, text: Sequence[str]) -> DataFrame:
    """Cramér's V ``(_a, _b, n, strength)`` of every two columns.

    Rows are reduced to counts per pair of values first; chi-squared over n is the sum of
    count^2 / (count of one value * count of the other), less one.
    """
    pairs = list(combinations(text, 2))
    if not pairs:
        return _nothing(rows)
    cells = rows.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("_a"), F.lit(b).alias("_b"), F.col(f"`{a}`").alias("_x"), F.col(f"`{b}`").alias("_y"))
        for a, b in pairs
    ]))).where(F.col("_x").isNotNull() & F.col("_y").isNotNull()).groupBy("_a", "_b", "_x", "_y").agg(F.count(F.lit(1)).alias("_n"))
    by_x = cells.groupBy("_a", "_b", "_x").agg(F.sum("_n").alias("_nx"))
    by_y = cells.groupBy("_a", "_b", "_y").agg(F.sum("_n").alias("_ny"))
    values = by_x.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_values_x")).join(
        by_y.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_values_y")), ["_a", "_b"])
    sums = cells.join(by_x, ["_a", "_b", "_x"]).join(by_y, ["_a", "_b", "_y"]).groupBy("_a", "_b").agg(
        F.sum("_n").alias("n"), F.sum(F.col("_n") / F.col("_nx") * F.col("_n") / F.col("_ny")).alias("_sum"))
    fewer = F.least("_values_x", "_values_y")
    strength = F.sqrt(F.greatest(F.col("_sum") - 1, F.lit(0.0)) / (fewer - 1))
    return sums.join(F.broadcast(values), ["_a", "_b"]).select("_a", "_b", "n", F.when(fewer > 1, strength).alias("strength"))


def group_spreads(rows: DataFrame, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Eta ``(_a, _b, n, strength)`` of every text column with every numeric one.

    Each text value keeps the count, mean and spread of its numbers; what the means differ
    from the overall mean is then set against the whole spread.
    """
    if not text or not numeric:
        return _nothing(rows)
    cells = rows.select(*[F.col(f"`{c}`") for c in numeric], F.inline(F.array(*[
        F.struct(F.lit(c).alias("_a"), F.col(f"`{c}`").alias("_x")) for c in text]))).where(F.col("_x").isNotNull())
    groups = cells.groupBy("_a", "_x").agg(F.array(*[
        F.struct(F.lit(c).alias("_b"), F.count(f"`{c}`").alias("_n"), F.avg(f"`{c}`").alias("_mean"),
                 F.var_pop(f"`{c}`").alias("_var"), F.min(f"`{c}`").alias("_min"), F.max(f"`{c}`").alias("_max"))
        for c in numeric]).alias("_numbers")).select("_a", F.inline("_numbers")).where(F.col("_n") > 0)
    overall = groups.groupBy("_a", "_b").agg((F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_overall"))
    between = F.sum(F.col("_n") * (F.col("_mean") - F.col("_overall")) ** 2)
    varied = (F.count(F.lit(1)) > 1) & (F.min("_min") < F.max("_max"))
    # One row per pair of columns is broadcast.
    return groups.join(F.broadcast(overall), ["_a", "_b"]).groupBy("_a", "_b").agg(
        F.sum("_n").alias("n"),
        F.when(varied, F.sqrt(F.try_divide(between, between + F.sum(F.col("_n") * F.col("_var"))))).alias("strength"))


def _nothing(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.createDataFrame([], "_a string, _b string, n bigint, strength double")
