"""Headed CSV extracts whose columns and types nobody declared: typed tables and profiles of them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.text_files import TEXT_CSV_OPTIONS

# What each type's cells look like, narrowest type first; text fits none of them.
_BOOLEAN = r"^(?i:true|false)\z"
_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^-?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)\z"


#: Cells that tools which write tables put for a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "n/a", "<NA>", "#N/A")


def read_cells(spark: SparkSession, folder: str, missing: Sequence[str] = ("", "NaN")) -> DataFrame:
    """All cells of an extract as text; those that equal a ``missing`` marker are null."""
    text = spark.read.options(**TEXT_CSV_OPTIONS, multiLine="true").csv(folder)
    return text.select(*[F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`")).alias(c) for c in text.columns])


def read_csv_inferred(
    spark: SparkSession, folder: str, index: bool = False, missing: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """The extract with every column in the type that ``column_types`` finds for it.

    ``index`` drops a leading row-number column. Declare the schema of extracts that come again.
    """
    cells = read_cells(spark, folder, missing)
    if index:
        cells = cells.select(*[F.col(f"`{c}`") for c in cells.columns[1:]])
    return cells.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(cells.columns, column_types(cells))])


def column_types(cells: DataFrame) -> list[str]:
    """Per column, the first of boolean, bigint and double that fits all its cells, else string.

    One pass over the rows, of which three flags per column come back. A column without any
    filled cell is string.
    """
    fits = []
    for name in cells.columns:
        cell = F.col(f"`{name}`")
        whole = cell.rlike(_WHOLE) & cell.try_cast("bigint").isNotNull()
        fits.append(F.array(*[
            F.bool_and(F.when(cell.isNotNull(), fit)) for fit in (cell.rlike(_BOOLEAN), whole, cell.rlike(_DECIMAL))]))
    if not fits:
        return []
    flags = cells.agg(F.array(*fits)).first()[0]
    return [next((kind for kind, fit in zip(("boolean", "bigint", "double"), column) if fit), "string") for column in flags]


def _comparable(cell: Column, kind: str) -> Column:
    """Text that is the same for equal values of a type (0.0 is -0.0, and 7 is 007)."""
    if kind == "boolean":
        return F.lower(cell)
    if kind == "string":
        return cell
    return (cell.try_cast(kind) + F.lit(0).cast(kind)).cast("string")


def profile_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One row per column of the extract in ``folder``, which gives the extract its name.

    ``type`` as in ``column_types``; filled cells and their distinct values (numbers and
    booleans by value, text exactly); and the mean of a number column. Values are counted
    before they are compared, so a value that fills most cells stays small.
    """
    cells = read_cells(spark, folder)
    kinds = column_types(cells)
    names = spark.createDataFrame(
        [(i, name, kind) for i, (name, kind) in enumerate(zip(cells.columns, kinds), 1)], "position int, column string, type string")
    extract = F.lit(folder.rstrip("/").rsplit("/", 1)[-1]).alias("extract")
    if not kinds:
        return names.select(extract, "*", *[F.lit(None).cast(t).alias(c) for c, t in (("n_filled", "bigint"), ("n_distinct", "bigint"), ("mean", "double"))])
    values = cells.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), _comparable(F.col(f"`{name}`"), kind).alias("_value"))
        for i, (name, kind) in enumerate(zip(cells.columns, kinds), 1)
    ]))).where(F.col("_value").isNotNull()).groupBy("position", "_value").agg(F.count(F.lit(1)).alias("_n"))
    numbers = [i for i, kind in enumerate(kinds, 1) if kind in ("bigint", "double")]
    number = F.when(F.col("position").isin(numbers), F.col("_value").try_cast("double"))
    counted = values.groupBy("position").agg(
        F.sum("_n").alias("n_filled"), F.count(F.lit(1)).alias("n_distinct"),
        F.try_divide(F.sum(number * F.col("_n")), F.sum(F.when(number.isNotNull(), F.col("_n")))).alias("mean"))
    # One row per column is broadcast.
    return names.join(F.broadcast(counted), "position", "left").select(
        extract, "position", "column", "type", F.coalesce("n_filled", F.lit(0)).alias("n_filled"),
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "mean")


def profile_extracts(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The profiles of several extracts, each with columns of its own."""
    return reduce(DataFrame.unionByName, [profile_extract(spark, folder) for folder in folders])
