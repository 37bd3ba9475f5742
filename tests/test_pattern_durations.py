"""Time costs of patterns and duration quantiles of periods against plain versions."""

from datetime import date, timedelta
from itertools import chain, combinations

import numpy as np
import pytest

from phaselens import runs
from phaselens.operators.least_squares import non_negative_least_squares
from phaselens.plans.approx import daily_duration_summaries, duration_quantiles_by_period
from phaselens.sources.tables import read_phases
from tests.conftest import sf_dir


def _best_of_all_supports(x, y):
    """Solve for every choice of columns in use; the least error wins, then the shortest solution."""
    n, found = x.shape[1], [(float(y @ y), 0.0, tuple(np.zeros(x.shape[1])))]
    for own in chain.from_iterable(combinations(range(n), k) for k in range(1, n + 1)):
        c = np.zeros(n)
        c[list(own)] = np.linalg.lstsq(x[:, own], y, rcond=None)[0]
        if (c >= -1e-9).all():
            found.append((round(float(((x @ c - y) ** 2).sum()), 5), round(float(c @ c), 6), tuple(c)))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(8))
def test_least_squares_over_all_supports(seed):
    draw = np.random.default_rng(seed)
    x = draw.integers(0, 2, (60, 6)).astype(float)
    x[:, 5] = x[:, 4]  # never apart: their cost is shared
    x[:, 3] *= seed % 2
    y = x @ np.array([30.0, 0, -20, 50, 10, 5]) + draw.normal(0, 5, 60)
    assert non_negative_least_squares(x.T @ x, x.T @ y) == pytest.approx(_best_of_all_supports(x, y), abs=1e-4)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_costs_of_logged_patterns(spark, sf):
    rows = [r for r in read_phases(spark, sf_dir(sf)).collect() if r.patterns is not None and -1 not in r.patterns and (r.duration or 0) > 0]
    x = np.array([[p in r.patterns for p in range(22)] for r in rows], float)
    y = np.array([r.duration for r in rows], float)
    got = sorted(runs.pattern_time_costs(spark, sf_dir(sf)).collect())
    assert [(r.pattern, r.phases) for r in got] == list(enumerate(x.sum(0)))
    cost = np.array([r.cost_us for r in got])
    gradient = x.T @ (x @ cost - y)  # at the least error: none for costs in use, none downwards for the others
    slack = 22 * x.sum(0)  # costs are rounded
    assert (cost >= 0).all() and (gradient >= -slack - 1).all() and (np.abs(gradient[cost > 0]) <= slack[cost > 0] + 1).all()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_of_months_and_other_periods(spark, sf):
    phases = read_phases(spark, sf_dir(sf))
    values = [(date(1970, 1, 1) + timedelta(microseconds=r.start_us), r.duration) for r in phases.where("duration is not null and not array_contains(patterns, -1)").collect()]
    some = [(date(2019, 1, 3), date(2019, 1, 3)), (date(2019, 1, 1), date(2019, 4, 30)), (date(2019, 1, 1), date(2019, 4, 30)), (date(2001, 1, 1), date(2001, 2, 1))]
    asked = spark.createDataFrame(some, "first_day date, last_day date")
    got = runs.duration_quantiles_by_period(spark, sf_dir(sf)).collect() + duration_quantiles_by_period(daily_duration_summaries(phases), asked, [0.1, 1.0]).collect()
    assert len({(r.first_day, r.last_day) for r in got if r.first_day.day == 1 and r.p == 0.5}) >= 4 and len(got) == len(set(got))
    for r in got:
        own = np.sort([v for day, v in values if r.first_day <= day <= r.last_day])
        assert r.phases == len(own) and (r.duration is None) == (len(own) == 0)
        if len(own):
            first, last = np.searchsorted(own, r.duration, "left") + 1, np.searchsorted(own, r.duration, "right")
            assert first <= last and first - 0.01 * len(own) <= np.ceil(r.p * len(own)) <= last + 0.01 * len(own)
