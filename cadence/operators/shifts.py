"""Dates on which the daily plays of an item moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import event_date
from cadence.operators.activity import PLAY

#: Costs of two splits that differ by less count as equal.
SAME_COST = 1e-9

# Numbers that one step of the search holds at a time, over all items that it looks at together.
_CELLS = 1 << 20


def cheapest_splits(counts: np.ndarray, min_days: int, cut_cost: float) -> list[list[int]]:
    """For each row of daily ``counts``, the days on which a new level starts.

    A stretch costs the squared distances of the roots of its counts from their mean, and each cut
    ``cut_cost``. Going back from the last day, every day learns the cheapest split of what follows it;
    of equal ones that with fewer cuts, then with earlier ones. All rows take each step together.
    """
    n, days = counts.shape
    roots = np.sqrt(counts)
    roots -= roots.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((n, 1)), np.cumsum(v, axis=1)], axis=1) for v in (roots, roots**2))
    cost = np.full((n, days + 1), np.inf)
    cost[:, days] = -cut_cost  # the end of the series is not a cut
    cuts = np.zeros((n, days + 1), dtype=np.int64)
    cuts[:, days] = -1
    following = np.full((n, days + 1), days)
    for first in range(days - min_days, -1, -1):
        ends = np.arange(first + min_days, days + 1)
        spread = squares[:, ends] - squares[:, [first]] - (sums[:, ends] - sums[:, [first]]) ** 2 / (ends - first)
        total = spread + cut_cost + cost[:, ends]
        preference = np.where(total <= total.min(axis=1, keepdims=True) + SAME_COST, (cuts[:, ends] + 1) * (days + 1) + ends, np.inf)
        best = preference.argmin(axis=1)
        rows = np.arange(n)
        cost[:, first], cuts[:, first], following[:, first] = total[rows, best], cuts[rows, ends[best]] + 1, ends[best]
    found = []
    for row in range(n):
        starts, day = [], int(following[row, 0])
        while day < days:
            starts.append(day)
            day = int(following[row, day])
        found.append(starts)
    return found


def _shifts(batches: Iterator[pd.DataFrame], days: int, min_days: int, cut_cost: float) -> Iterator[pd.DataFrame]:
    together = max(1, _CELLS // days)
    for batch in batches:
        for at in range(0, len(batch), together):
            part = batch.iloc[at:at + together]
            counts = np.zeros((len(part), days))
            for row, series in enumerate(part["_series"]):
                for entry in series:
                    counts[row, entry["day"]] = entry["plays"]
            found = []
            for content_id, row, starts in zip(part["content_id"], counts, cheapest_splits(counts, min_days, cut_cost)):
                edges = [0, *starts, days]
                means = [row[a:b].mean() for a, b in zip(edges, edges[1:])]
                found += [(content_id, *shift) for shift in zip(starts, means, means[1:])]
            yield pd.DataFrame(found, columns=["content_id", "day", "mean_before", "mean_after"])


def play_shifts(activity: DataFrame, min_days: int = 7, cut_cost: float = 5.0) -> DataFrame:
    """One row per shift: content_id, shift_date, and the mean daily plays before and after it.

    An item's series has every date from the log's first event to its last. Of all ways to cut it into
    stretches of at least ``min_days`` dates, the cheapest one counts (see ``cheapest_splits``); a larger
    ``cut_cost`` finds fewer shifts. Plays are counted per date first, so a task gets one number per date
    of an item however popular it is. Rows that were delivered twice count once.
    """
    if min_days < 1:
        raise ValueError(f"a stretch needs at least one day, got {min_days}")
    dates = activity.agg(F.min(event_date("event_timestamp")), F.max(event_date("event_timestamp"))).first()
    first, days = dates[0], 0 if dates[0] is None else (dates[1] - dates[0]).days + 1
    if days < 2 * min_days:
        return activity.sparkSession.createDataFrame(
            [], "content_id long, shift_date date, mean_before double, mean_after double")
    plays = activity.where((F.col("action") == PLAY) & F.col("content_id").isNotNull() & F.col("event_timestamp").isNotNull()).distinct()
    day = F.datediff(event_date("event_timestamp"), F.lit(first)).alias("day")
    series = plays.groupBy("content_id", day).agg(F.count(F.lit(1)).alias("plays")).groupBy("content_id").agg(
        F.collect_list(F.struct("day", "plays")).alias("_series"))
    shifts = series.mapInPandas(
        lambda batches: _shifts(batches, days, min_days, cut_cost),
        "content_id long, day int, mean_before double, mean_after double")
    return shifts.select("content_id", F.date_add(F.lit(first), F.col("day")).alias("shift_date"), "mean_before", "mean_after")
