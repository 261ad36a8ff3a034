"""Which columns of a table explain a numeric one when all are considered together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.profiling import numeric_columns, text_columns

#: The weights are solved from a square table with a row for each term, so free text can't take part.
MAX_TERMS = 2_000

# Share of a term's spread below which other terms count as giving it completely.
_SAME = 1e-9


def drivers(df: DataFrame, target: str) -> DataFrame:
    """Least-squares weights of all other columns for ``target``: column, value, n, coefficient.

    Terms are an intercept, every numeric column, and every value of a text column but its first by
    bytes, which the others are compared with; a missing text (null) is a value too and comes last.
    Rows that lack a number (null or NaN) are left out. ``n`` counts the rows with the value, or all
    rows used. A weight that the data leave open is null, as are all weights without rows.

    The rows are read three times, for the values, the means and the sums of products of every two
    terms; only these sums leave the tasks. More than ``MAX_TERMS`` terms are an error.
    """
    numeric, text = numeric_columns(df), text_columns(df)
    if target not in numeric:
        raise ValueError(f"{target!r} is not a numeric column")
    numbers = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(f"_x{i}") for i, c in enumerate(numeric)]
    rows = df.select(*numbers, *[F.col(f"`{c}`").alias(f"_t{i}") for i, c in enumerate(text)]).na.drop(
        subset=[f"_x{i}" for i in range(len(numeric))])
    summary = rows.agg(F.count(F.lit(1)), *[F.avg(f"_x{i}") for i in range(len(numeric))], *[
        F.stddev_pop(f"_x{i}") for i in range(len(numeric))]).first()
    n_rows, means, spreads = summary[0], summary[1:len(numeric) + 1], summary[len(numeric) + 1:]
    values = _text_values(rows, len(text))
    terms = [("intercept", None, n_rows)] + [(c, None, n_rows) for c in numeric if c != target]
    terms += [(text[i], value, n) for i, found in enumerate(values) for value, n in found[1:]]
    weights = [None] * len(terms)
    if n_rows:
        centre, scale = np.array(means), np.array([s or 1.0 for s in spreads])
        products = _products(rows, [[value for value, _ in found] for found in values], centre, scale)
        weights = _solve(products, numeric.index(target), centre, scale)
    return df.sparkSession.createDataFrame(
        [(*term, weight) for term, weight in zip(terms, weights)], "column string, value string, n long, coefficient double")


def _text_values(rows: DataFrame, n_columns: int) -> list[list[tuple[str | None, int]]]:
    """Per text column its values in order of bytes, null last, with their numbers of rows."""
    found: list[list[tuple[str | None, int]]] = [[] for _ in range(n_columns)]
    if not n_columns:
        return found
    counts = rows.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"_t{i}").alias("value")) for i in range(n_columns)
    ]))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")).limit(MAX_TERMS + 1).collect()
    if len(counts) > MAX_TERMS:
        raise ValueError(f"the text columns have more than {MAX_TERMS} different values")
    for position, value, n in counts:
        found[position].append((value, n))
    return [sorted(column, key=lambda v: (v[0] is None, (v[0] or "").encode())) for column in found]


def _products(rows: DataFrame, values: Sequence[Sequence[str | None]], centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of every two terms: intercept, numbers (centred and scaled), texts."""
    n_numbers = len(centre)
    places = [{value: place for place, value in enumerate(column)} for column in values]
    starts = np.cumsum([1 + n_numbers, *[max(len(column) - 1, 0) for column in values]])
    size = int(starts[-1])

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((size, size))
        for batch in batches:
            terms = np.zeros((len(batch), size))
            terms[:, 0] = 1
            terms[:, 1:1 + n_numbers] = (batch.iloc[:, :n_numbers].to_numpy(dtype=float) - centre) / scale
            for i, column in enumerate(places):
                place = np.array([column[None if pd.isna(v) else v] for v in batch[f"_t{i}"]], dtype=int)
                row = np.flatnonzero(place)
                terms[row, starts[i] + place[row] - 1] = 1
            sums += terms.T @ terms
        a, b = np.nonzero(sums)
        yield pd.DataFrame({"a": a, "b": b, "product": sums[a, b]})

    products = np.zeros((size, size))
    for a, b, product in rows.mapInPandas(partial_sums, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product")).collect():
        products[a, b] = product
    return products


def _solve(products: np.ndarray, target: int, centre: np.ndarray, scale: np.ndarray) -> list[float | None]:
    """The weight of each term for the target in the columns' own units, None where it is open."""
    terms = np.delete(np.arange(len(products)), 1 + target)
    lengths = np.sqrt(np.diag(products))[terms]
    lengths[lengths == 0] = 1
    normal = products[np.ix_(terms, terms)] / np.outer(lengths, lengths)
    sizes, axes = np.linalg.eigh(normal)
    fixed = sizes > _SAME
    solved = axes[:, fixed] @ ((axes[:, fixed].T @ (products[terms, 1 + target] / lengths)) / sizes[fixed])

    # Back to the columns' units: numbers are unscaled, and their means move into the intercept.
    others = np.delete(np.arange(len(centre)), target)
    back = np.diag(1 / lengths)
    back[1:1 + len(others)] /= scale[others, None]
    back[0] -= centre[others] @ back[1:1 + len(others)]
    weights = scale[target] * (back @ solved)
    weights[0] += centre[target]
    # A weight is open if it changes along an axis on which the errors stay the same.
    moves = np.abs(back @ axes[:, ~fixed]).max(axis=1, initial=0)
    return [None if move > 1e-6 * np.abs(row).max() else float(weight) for move, row, weight in zip(moves, back, weights)]
