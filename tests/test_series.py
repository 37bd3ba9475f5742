"""Level shifts and repeating intervals against plain versions, on made-up and on logged series."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from phaselens import runs
from phaselens.operators.series import level_segments, repeating_interval
from phaselens.sources.tables import read_jobs, read_phases
from tests.conftest import sf_dir


def _cheapest_cut(y):
    """Without pruning: the best (cost, cuts, where) of every rest of the series."""
    n = len(y)
    penalty = np.mean(np.diff(y) ** 2) * math.log(n) if n > 1 else 0
    best = {n: (0.0, 0, ())}
    for start in range(n - 1, -1, -1):
        options = []
        for stop in range(start + 1, n + 1):
            cost, cuts, where = best[stop]
            cut = stop < n
            spread = float(((y[start:stop] - y[start:stop].mean()) ** 2).sum())
            options.append((round(spread + cost + cut * penalty, 9), cuts + cut, (stop, *where)))
        best[start] = min(options)
    return list(zip((0, *best[0][2]), best[0][2]))


def _interval(x, least):
    n, d = len(x), x - x.mean()
    r = [float((d[:n - lag] * d[lag:]).sum() / (d * d).sum()) if (d * d).sum() else 0.0 for lag in range(n // 2 + 2)]
    first = next((lag for lag, value in enumerate(r[:n // 2 + 1]) if value < 0), n)
    lags = range(first, n // 2 + 1)
    peaks = [lag for lag in lags if r[lag] >= least and r[lag] >= max(r[lag - 1], r[lag + 1])]
    return (peaks[0] if peaks else None), (max(r[lag] for lag in lags) if lags else None)


@pytest.mark.parametrize("seed", range(6))
def test_segments_are_the_cheapest(seed):
    draw = np.random.default_rng(seed)
    y = np.concatenate([draw.normal(draw.integers(0, 4), 0.4, draw.integers(1, 30)) for _ in range(5)])
    assert level_segments(y) == _cheapest_cut(y)


def test_planted_shifts_and_flat_series():
    draw = np.random.default_rng(1)
    y = np.concatenate([draw.normal(level, 0.2, 700) for level in (3, 5, 4)])
    assert level_segments(y) == [(0, 700), (700, 1400), (1400, 2100)]
    assert level_segments(np.full(50, 2.5)) == [(0, 50)] and level_segments(np.array([1.0])) == [(0, 1)]


def test_planted_interval_and_irregular_series():
    draw = np.random.default_rng(2)
    x = draw.binomial(1, 0.02, 3000)
    assert repeating_interval(x, 0.5)[0] is None
    x[::45] += 5
    period, strength = repeating_interval(x, 0.5)
    assert period == 45 and strength > 0.9
    for series in (x[:400], np.where(draw.random(400) < 0.03, x[:400], 0), np.array([1, 0]), np.array([2, 0, 1])):
        period, strength = _interval(series, 0.3)
        assert repeating_interval(series, 0.3) == (period, pytest.approx(strength))
    assert repeating_interval(np.full(20, 3), 0.5) == (None, None) == repeating_interval(np.array([4]), 0.5)


def _credits(spark, d):
    for r in read_phases(spark, d).collect():
        if r.patterns is not None and -1 not in r.patterns:
            yield from ((r, j) for j in {j for j in r.jobs or [] if j is not None})


def test_intervals_of_logged_jobs(spark):
    sf = "sf0.001"
    minutes = defaultdict(Counter)
    for r, job in _credits(spark, sf_dir(sf)):
        minutes[job][r.start_us // 60_000_000] += 1
    got = {r.job: r for r in runs.job_io_periods(spark, sf_dir(sf)).collect()}
    assert got.keys() == minutes.keys()
    for job in sorted(minutes, key=lambda j: max(minutes[j]) - min(minutes[j]))[:2]:
        x = np.array([minutes[job][t] for t in range(min(minutes[job]), max(minutes[job]) + 1)])
        period, strength = _interval(x, 0.5)
        assert got[job].period_minutes == period and got[job].strength == (None if strength is None else pytest.approx(strength))


def test_shifts_of_logged_queues(spark):
    d = sf_dir("sf0.001")
    queue, loads = {r.job_id: r.queue for r in read_jobs(spark, d).collect()}, defaultdict(Counter)
    for r, job in _credits(spark, d):
        if r.duration and r.duration > 0 and job in queue:
            loads[queue[job]][r.start_us // 3_600_000_000] += r.duration
    first, last = (f(h for own in loads.values() for h in own) for f in (min, max))
    rows = runs.queue_load_shifts(spark, d).orderBy("queue", "first_hour").collect()
    for name, own in loads.items():
        y = np.log10(1 + np.array([own[h] for h in range(first, last + 1)], float))
        mine = [r for r in rows if r.queue == name]
        found = level_segments(y)
        assert [r.level for r in mine] == pytest.approx([y[a:b].mean() for a, b in found])
        assert [(r.last_hour - r.first_hour) // timedelta(hours=1) + 1 for r in mine] == [b - a for a, b in found]
        assert all(b.first_hour - a.last_hour == timedelta(hours=1) for a, b in zip(mine, mine[1:]))
    assert {r.queue for r in rows} == set(loads)


def test_jobs_share_python_calls(spark):
    """One call for each job would cost more than looking at its series."""
    plan = runs.job_io_periods(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInArrow" not in plan
