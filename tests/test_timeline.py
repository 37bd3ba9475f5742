"""Timeline and congestion against moment-by-moment counts on small logs."""

import random
from collections import Counter, defaultdict

import pytest

from phaselens.plans.timeline import congestion_episodes, phase_timeline

PHASES = "start_us long, end_us long, patterns array<int>, jobs array<long>"
JOBS = "job_id long, project string"


def _log(seed, n, ids):
    """A made-up log of overlapping, touching, empty and repeated phases; a third list job 1."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        start = draw.randrange(-50, 400)
        patterns = [-1] if draw.random() < 0.2 else draw.choices([*ids, None], k=draw.randrange(0, 4))
        rows.append((start, start + draw.randrange(-2, 25), patterns, [1] * (draw.random() < 0.33) + draw.choices([2, 3, 4, 5, 6, None], k=draw.randrange(0, 3))))
    return rows + rows[:5]


def _runs(values, first):
    """Stretches of equal consecutive values: start, end, value."""
    out = []
    for at, value in enumerate(values, first):
        if out and out[-1][2] == value:
            out[-1][1] = at + 1
        else:
            out.append([at, at + 1, value])
    return out


@pytest.mark.parametrize("ids", [range(6), range(0, 1500, 10)], ids=["few patterns", "more patterns than bits"])
def test_timeline_equals_the_set_at_every_moment(spark, ids):
    rows = _log(len(ids), 60, ids)
    valid = [r for r in rows if r[1] > r[0]]
    first, last = min(r[0] for r in valid), max(r[1] for r in valid)
    sets = [sorted({p for s, e, ps, _ in valid if s <= t < e and -1 not in ps for p in ps if p is not None}) or [-1] for t in range(first, last)]
    want = [(s, e, e - s, v, 0 if v == [-1] else len(v)) for s, e, v in _runs(sets, first)]
    assert sorted(map(tuple, phase_timeline(spark.createDataFrame(rows, PHASES), 37).collect())) == want


@pytest.mark.parametrize("share,chunk", [(1, 7), (12.5, 50), (40, 1000), (100, 7)])
def test_congestion_equals_counts_at_every_moment(spark, share, chunk):
    rows, projects = _log(int(share), 80, range(3)), {1: "b", 2: "a", 3: "a", 4: "b", 5: "c"}
    active = [r for r in rows if r[1] > r[0] and -1 not in r[2]]
    first, last = min(r[0] for r in active), max(r[1] for r in active)
    there = [{j for s, e, _, js in active if s <= t < e for j in js if j is not None} for t in range(first, last)]
    limit = next(n for n in range(99) if sum(len(js) > n for js in there) * 100 <= share * len(there))
    want = []
    for start, end, crowded in _runs([len(js) > limit for js in there], first):
        if crowded:
            inside, time = there[start - first:end - first], defaultdict(int)
            for job, n in Counter(j for js in inside for j in js).items():
                time[projects.get(job)] += n
            project = min(time, key=lambda p: (-time[p], p is None, p or ""))
            want.append((start, end, max(map(len, inside)), sum(map(len, inside)), project, time[project]))
    records = spark.createDataFrame([(j, f" {p.upper()} ") for j, p in projects.items()] * 2, JOBS)
    assert sorted(congestion_episodes(spark.createDataFrame(rows, PHASES), records, share, chunk).collect()) == want


def test_logs_without_phases_or_jobs(spark):
    none, records = spark.createDataFrame([], PHASES), spark.createDataFrame([], JOBS)
    assert phase_timeline(none).count() == congestion_episodes(none, records).count() == 0
    idle = spark.createDataFrame([(0, 5, [-1], []), (5, 9, [], [])], PHASES)
    assert list(map(tuple, phase_timeline(idle).collect())) == [(0, 9, 9, [-1], 0)]
    assert congestion_episodes(idle, records).count() == 0
