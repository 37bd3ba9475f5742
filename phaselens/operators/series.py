"""Analyses of one time series at a time: cut it into levels, or find the interval at which it repeats.

A series holds one value per time step, so its length is bounded by the period, not by the number of
rows behind it. Rows are summed up per step before a series reaches one of these functions.
"""

from __future__ import annotations

import math

import numpy as np

_EQUAL = 1e-9  # costs that differ by less, relative to the whole series, count as equal


def level_segments(y: np.ndarray) -> list[tuple[int, int]]:
    """The segments ``[start, stop)`` of the cheapest cut of ``y``: squared distances from each
    segment's mean, plus ``2 v ln(n)`` per cut, where ``v`` is half the mean squared difference of
    neighbours. Equal costs: fewest cuts, then the earliest ones.

    Dynamic programming from the end. A segment end that already loses to cutting at a later start
    can never win again and is dropped, so steady series with shifts take about linear time."""
    n = len(y)
    if n < 2 or np.ptp(y) == 0:
        return [(0, n)] if n else []
    centred = y - y.mean()
    sums, squares = (np.append(0, np.cumsum(c)) for c in (centred, centred ** 2))
    penalty, slack = np.mean(np.diff(y) ** 2) * math.log(n), _EQUAL * squares[-1]
    best, cuts, stop = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[n], cuts[n] = -penalty, -1
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        cost = inside + best[ends]
        least = cost.min()
        tied = np.flatnonzero(cost <= least + slack)
        chosen = tied[np.lexsort((ends[tied], cuts[ends[tied]]))[0]]
        best[start], cuts[start], stop[start] = cost[chosen] + penalty, cuts[ends[chosen]] + 1, ends[chosen]
        ends = np.append(ends[cost <= best[start] + slack], start)
    found, start = [], 0
    while start < n:
        found.append((start, int(stop[start])))
        start = int(stop[start])
    return found


def _products_apart(x: np.ndarray, lags: int) -> np.ndarray:
    """For each lag from 0 to ``lags``, the sum of the products of counts that far apart.

    A series of few events takes one step per pair of events, a dense one a Fourier transform, whose
    errors are rounded away as long as they stay below one half."""
    at = np.flatnonzero(x)
    if len(at) ** 2 < 16 * len(x):
        apart, products = (at - at[:, None]).ravel(), np.outer(x[at], x[at]).ravel()
        near = (apart >= 0) & (apart <= lags)
        return np.bincount(apart[near], products[near], lags + 1)
    size = 1 << (2 * len(x) - 1).bit_length()
    return np.rint(np.fft.irfft(np.abs(np.fft.rfft(x, size)) ** 2, size)[:lags + 1])


def autocorrelation(x: np.ndarray, lags: int) -> np.ndarray:
    """For each lag from 0 to ``lags``, the sum of products of deviations from the mean that far apart,
    divided by the lag 0 sum. ``x`` holds counts that vary."""
    n, total = len(x), int(x.sum())
    upto = np.append(0, np.cumsum(x))
    lag = np.minimum(np.arange(lags + 1), n)
    overlapping = upto[n - lag] + total - upto[lag]  # the series without its last and without its first steps
    products = _products_apart(x, lags) - overlapping * (total / n) + (n - lag) * (total / n) ** 2
    return products / products[0]


def repeating_interval(x: np.ndarray, min_strength: float) -> tuple[int | None, float | None]:
    """The smallest lag at which ``x`` clearly repeats, and the greatest autocorrelation of any
    candidate. Candidates run from the first lag with a negative autocorrelation to half the length;
    a lag repeats if it reaches ``min_strength`` and neither neighbour exceeds it."""
    half = len(x) // 2
    if not half or np.ptp(x) == 0:
        return None, None
    r = autocorrelation(x, half + 1)
    below = np.flatnonzero(r[:half + 1] < 0)
    if not len(below):
        return None, None
    lags = np.arange(below[0], half + 1)
    peaks = lags[(r[lags] >= min_strength) & (r[lags] >= r[lags - 1]) & (r[lags] >= r[lags + 1])]
    return (int(peaks[0]) if len(peaks) else None), float(r[lags].max())
