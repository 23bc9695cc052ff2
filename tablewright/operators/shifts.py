"""Finding the days on which a daily figure changes for good."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.shipping import ship_by_value

ship_by_value(__name__)

MIN_DAYS = 14
MIN_CHANGE = 0.1
# A level must differ from the one before it by so many times what chance alone brings about.
MIN_SCORE = 5.0


def shift_days(counts, min_days: int, min_score: float, min_change: float) -> list[int]:
    """Places in the daily ``counts`` where a new level begins, ascending.

    Square roots make the ups and downs of counts alike at every level, and each weekday's usual deviation
    from its surroundings is taken out first, and so are single odd days.  What remains is cut where the means before and after differ
    most, and each part again, as long as the difference stands out from the spread from day to day.
    """
    import numpy as np

    values = np.sqrt(np.asarray(counts, float) + 3 / 8)
    n = len(values)
    if n < 2 * min_days:
        return []
    # A centred week holds every weekday once.
    around = np.convolve(values, np.ones(7) / 7, "valid")
    off = values[3 : n - 3] - around
    weekday = np.array([np.median(off[(d - 3) % 7 :: 7]) for d in range(7)])
    values = values - weekday[np.arange(n) % 7]
    # Steps from day to day hardly notice a few shifts.  Counts can't vary less than chance makes them.
    noise = max(0.5, np.median(np.abs(np.diff(values))) / 0.6745 / np.sqrt(2))
    # Odd days, up to a week of them, are brought near to the median of the two weeks around them.
    usual = np.median(np.lib.stride_tricks.sliding_window_view(np.pad(values, 7, "reflect"), 15), axis=1)
    values = np.clip(values, usual - 2 * noise, usual + 2 * noise)

    def best_cut(first: int, end: int) -> tuple[float, int]:
        size = end - first
        if size < 2 * min_days:
            return 0.0, first
        sums = np.cumsum(values[first:end])
        at = np.arange(min_days, size - min_days + 1)
        before = sums[at - 1] / at
        after = (sums[-1] - sums[at - 1]) / (size - at)
        scores = np.abs(after - before) / (noise * np.sqrt(1 / at + 1 / (size - at)))
        k = int(scores.argmax())
        return float(scores[k]), first + int(at[k])

    cuts, parts = [], [(0, n)]
    while parts:
        first, end = parts.pop()
        score, cut = best_cut(first, end)
        if score >= min_score:
            cuts.append(cut)
            parts += [(first, cut), (cut, end)]

    # Later cuts narrow down where earlier ones belong; what no longer stands out between its neighbours goes.
    cuts.sort()
    k = 0
    while k < len(cuts):
        first, end = ([0] + cuts)[k], (cuts + [n])[k + 1]
        score, cut = best_cut(first, end)
        old, new = np.mean(counts[first:cut]), np.mean(counts[cut:end])
        if score < min_score or abs(new - old) < min_change * max(old, new):
            del cuts[k]
            k = max(0, k - 1)
        else:
            cuts[k] = cut
            k += 1
    return cuts


def level_shifts(
    daily: DataFrame,
    key: str,
    day: str,
    count: str,
    first_day: dt.date | None,
    last_day: dt.date | None,
    min_days: int = MIN_DAYS,
    min_score: float = MIN_SCORE,
    min_change: float = MIN_CHANGE,
) -> DataFrame:
    """(key, day, level_before, level_after): where the usual daily ``count`` of a ``key`` changes for good.

    ``daily`` has one row per key and day; days without one between ``first_day`` and ``last_day`` count 0.
    Both levels last at least ``min_days`` and differ by at least the share ``min_change`` of the higher
    one.  A task holds one key's days at a time, however many rows they were counted from.
    """

    def shifts(frame):
        import pandas as pd

        days = pd.date_range(first_day, last_day)
        counts = frame.set_index(pd.to_datetime(frame[day]))[count].reindex(days, fill_value=0).to_numpy()
        cuts = shift_days(counts, min_days, min_score, min_change)
        edges = [0, *cuts, len(counts)]
        levels = [float(counts[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame(
            {
                key: [frame[key].iloc[0]] * len(cuts),
                day: [days[c].date() for c in cuts],
                "level_before": levels[:-1],
                "level_after": levels[1:],
            },
            dtype=object,
        )

    kind = daily.schema[key].dataType.simpleString()
    within = daily.where(F.col(day).between(F.lit(first_day), F.lit(last_day)))
    return within.groupBy(key).applyInPandas(shifts, f"{key} {kind}, {day} date, level_before double, level_after double")
