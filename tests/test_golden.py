"""Twelve hand-written phases whose reports were worked out by hand, and edge cases of the
distribution semantics."""

import random

import pytest
from pyspark.sql import functions as F

from phaselens.functions.columns import DURATION_EDGES
from phaselens.operators.distribution import histogram, profile, rank_ranges, values_at_positions
from phaselens.plans import questions as Q
from phaselens.sources.rawlog import classify_lines, valid_phases

# made-up phase log for the test: 8 active and 4 idle phases, header included
GOLDEN = """start;end;duration;phases;nphases;jobs;njobs;days;ndays
0;100;100;1;1;10;1;0;1
100;150;50;-1;0;-1;0;0;1
150;1150;1000;1,2;2;10,11;2;0;1
1150;6150;5000;1,2,3,4;4;10,11,12,13;4;0;1
6150;6150;0;-1;0;-1;0;0;1
6150;6350;200;1;1;11;1;0;1
6350;6650;300;1;1;12;1;0;1
6650;7050;400;1;1;10;1;0;1
7050;32050;25000;-1;0;-1;0;0;1
32050;35050;3000;2;1;13;1;0;1
35050;45050;10000;4,3,2,1,21;5;10,11,12,13,14;5;0,1;2
45050;46000;950;-1;0;-1;0;1;1"""


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame([(x,) for x in GOLDEN.splitlines()], "line string")
    return valid_phases(classify_lines(lines)).cache()


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def _buckets(df):
    return {r.lo: r.n for r in df.collect() if r.n}


def test_parsed(golden):
    assert golden.count() == 12


def test_active_and_idle(golden):
    a = _one(Q.active_duration_profile(golden))
    assert a == dict(matched=8, total=12, n=8, min_value=100, max_value=10000, mean=2500.0, median=700.0,
                     q1=300, q3=5000)
    assert _buckets(Q.active_duration_histogram(golden)) == {100.0: 4, 1000.0: 2, 5000.0: 1, 10000.0: 1}
    b = _one(Q.idle_duration_profile(golden))
    assert (b["matched"], b["n"], b["min_value"], b["max_value"], b["mean"], b["median"], b["q1"], b["q3"]) == (
        4, 4, 0, 25000, 6500.0, 500.0, 50, 25000)
    assert _buckets(Q.idle_duration_histogram(golden)) == {0.0: 1, 1.0: 1, 100.0: 1, 25000.0: 1}


def test_solo_patterns(golden):
    rows = {r.pattern: r for r in Q.solo_pattern_duration_profile(golden).collect()}
    assert set(rows) == {1, 2}
    p1, p2 = rows[1], rows[2]
    assert (p1.n, p1.min_value, p1.max_value, p1.mean, p1.median, p1.q1, p1.q3) == (4, 100, 400, 250.0, 250.0, 200,
                                                                                     400)
    assert (p2.n, p2.mean, p2.median, p2.q1, p2.q3) == (1, 3000.0, 3000.0, None, None)


def test_counts_per_phase(golden):
    for df in (Q.patterns_per_phase_profile(golden), Q.jobs_per_phase_profile(golden)):
        r = _one(df)
        assert (r["n"], r["min_value"], r["max_value"], r["mean"], r["median"], r["q1"], r["q3"]) == (
            8, 1, 5, 2.0, 1.0, 1, 4)
    assert _buckets(Q.patterns_per_phase_histogram(golden)) == {1.0: 5, 2.0: 1, 4.0: 1, 5.0: 1}
    assert _buckets(Q.jobs_per_phase_histogram(golden)) == {0.0: 8}


def test_jobs(golden):
    r = _one(Q.job_access_time_profile(golden))
    assert (r["n"], r["min_value"], r["max_value"], r["mean"], r["median"], r["q1"], r["q3"]) == (
        5, 10000, 18000, 15200.0, 16200.0, 16200, 18000)
    top = [(r.rank, r.job, r.total_duration) for r in Q.top_jobs_by_access_time(golden).orderBy("rank").collect()]
    assert top == [(1, 13, 18000), (2, 10, 16500), (3, 11, 16200), (4, 12, 15300), (5, 14, 10000)]


def test_idle_total_and_search(golden):
    assert _one(Q.total_idle_time(golden))["total_duration"] == 26000
    assert sorted(r.start_us for r in Q.phases_with_all_patterns(golden, [1, 2, 3, 4]).collect()) == [1150, 35050]


def test_pattern_shares(golden):
    rows = {r.pattern: r for r in Q.pattern_time_shares(golden).collect()}
    assert len(rows) == 22 and all(r.active_time == 20000 for r in rows.values())
    assert (rows[2].alone_time, rows[2].concurrent_time, rows[2].alone_pct, rows[2].concurrent_pct) == (
        3000, 16000, 15.0, 80.0)
    assert (rows[1].alone_time, rows[1].concurrent_time) == (1000, 16000)
    assert (rows[3].concurrent_time, rows[4].concurrent_time, rows[21].concurrent_time) == (15000, 15000, 10000)
    top = [(r.rank, r.patterns, r.total_pct, r.is_tie) for r in Q.top_pattern_shares(golden).orderBy("rank").collect()]
    rest = ",".join(str(i) for i in [0] + list(range(5, 21)))
    assert top == [(1, "2", 95.0, False), (2, "1", 85.0, False), (3, "3,4", 75.0, True), (4, "21", 50.0, False),
                   (5, rest, 0.0, True)]


def test_quartile_edges(spark):
    for values, want in [([5], (None, None)), ([5, 7], (7, None)), ([5, 7, 9], (7, None))]:
        df = spark.createDataFrame([(v,) for v in values], "x long")
        r = _one(profile(df, "x"))
        assert (r["q1"], r["q3"]) == want


def test_empty_series(spark):
    df = spark.createDataFrame([], "x long")
    assert _one(profile(df, "x")) == dict(n=0, min_value=None, max_value=None, mean=None, median=None, q1=None,
                                          q3=None)
    h = histogram(df, "x", DURATION_EDGES).collect()
    assert len(h) == 15 and all(r.n == 0 for r in h)


def test_bucket_edges(spark):
    vals = [-1, 0, 1, 99, 100, 2_000_000_000, 20_000_000_000, 20_000_000_001]
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    got = {r.bucket: r.n for r in histogram(df, "x", DURATION_EDGES).collect() if r.n}
    assert got == {0: 1, 1: 2, 2: 1, 14: 2}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ranks_equal_a_plain_sort(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in range(12):
        n = rng.randint(1, 400)
        scale = 10 ** rng.randint(0, 12)
        rows += [(g, rng.randint(-scale, scale)) for _ in range(n)]
        rows += [(g, None)] * rng.randint(0, 3)
    df = spark.createDataFrame(rows, "g int, x long").repartition(5)
    got = {r.g: r for r in profile(df, "x", by=["g"]).collect()}
    for g in range(12):
        xs = sorted(x for gg, x in rows if gg == g and x is not None)
        n = len(xs)
        med = (xs[(n + 1) // 2 - 1] + xs[n // 2]) / 2
        q1 = xs[-(-n // 4)] if -(-n // 4) < n else None
        q3 = xs[-(-3 * n // 4)] if -(-3 * n // 4) < n else None
        r = got[g]
        assert (r.n, r.min_value, r.max_value, r.median, r.q1, r.q3) == (n, xs[0], xs[-1], med, q1, q3)
    flat = sorted(x for _, x in rows if x is not None)
    pos = [1, 7, len(flat) // 2, len(flat), len(flat) + 1, 0]
    at = {r.position: r.x for r in values_at_positions(df, "x", pos).collect()}
    assert at == {p: (flat[p - 1] if 1 <= p <= len(flat) else None) for p in pos}
    ranks = {r.x: (r.row_count, r.first_rank, r.last_rank) for r in rank_ranges(df, "x").collect()}
    for v, (c, a, b) in ranks.items():
        assert flat.index(v) + 1 == a and a + c - 1 == b and flat.count(v) == c


def test_partitioning_does_not_change_results(golden):
    a = sorted(tuple(r) for r in Q.pattern_time_shares(golden).collect())
    b = sorted(tuple(r) for r in Q.pattern_time_shares(golden.repartition(7, F.col("start_us"))).collect())
    assert a == b


def test_nearest_rank_quartiles(golden):
    from phaselens.functions import predicates as P

    r = _one(profile(golden.where(P.is_active()), "duration", quartiles="nearest_rank"))
    assert (r["q1"], r["q3"]) == (200, 3000)


def test_single_file_export_is_sorted(spark, golden, tmp_path):
    from phaselens.sources.rawlog import read_phase_text
    from phaselens.sources.sinks import write_phase_text

    out = str(tmp_path / "export")
    write_phase_text(golden, out, single_file=True)
    files = sorted(p for p in (tmp_path / "export").glob("part-*"))
    assert len(files) == 1
    starts = [int(line.split(";")[0]) for line in files[0].read_text().splitlines()]
    assert starts == sorted(starts) and read_phase_text(spark, out).count() == 12
