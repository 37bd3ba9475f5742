"""Itemsets, rules, components and bursts against brute-force versions on small inputs."""

import itertools
from collections import Counter, defaultdict

import pytest

from phaselens import runs
from phaselens.operators.components import connected_components
from phaselens.operators.sessions import gap_sessions, session_totals
from phaselens.sources.tables import read_phases
from tests.conftest import sf_dir


def _active(spark, d):
    return [r for r in read_phases(spark, d).collect() if r.patterns is not None and -1 not in r.patterns]


def _supports(rows):
    cnt = Counter()
    for r in rows:
        s = sorted({x for x in r.patterns if x is not None})
        for k in range(1, len(s) + 1):
            for c in itertools.combinations(s, k):
                cnt[c] += 1
    return cnt


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_frequent_sets_and_rules(spark, sf):
    d = sf_dir(sf)
    rows = _active(spark, d)
    a = len(rows)
    cnt = _supports(rows)
    freq = {k: v for k, v in cnt.items() if v >= 0.01 * a}
    got = {r.pattern_set: (r.size, r.phases) for r in runs.frequent_pattern_sets(spark, d).collect()}
    assert got == {",".join(map(str, k)): (len(k), v) for k, v in freq.items()}
    want_rules = {}
    for z, sz in freq.items():
        if len(z) < 2:
            continue
        for c in z:
            x = tuple(i for i in z if i != c)
            conf = sz / freq[x]
            if conf >= 0.5:
                want_rules[(",".join(map(str, x)), c)] = (sz, conf, conf / (freq[(c,)] / a))
    got_rules = {(r.antecedent, r.consequent): (r.phases, r.confidence, r.lift)
                 for r in runs.pattern_association_rules(spark, d).collect()}
    assert got_rules.keys() == want_rules.keys()
    for k, (n, conf, lift) in want_rules.items():
        assert got_rules[k][0] == n and got_rules[k][1] == pytest.approx(conf) and got_rules[k][2] == pytest.approx(lift)


def test_components_on_made_up_graph(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 3), (20, 20), (7, 30), (30, 8)]
    nodes = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 10, 11, 20, 7, 8, 30, 99]], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20, 7: 7, 8: 7, 30: 7, 99: 99}


def test_interference_components_match_union_find(spark):
    d = sf_dir("odd")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in _active(spark, d):
        js = sorted({j for j in (r.jobs or []) if j is not None})
        for j in js:
            parent.setdefault(j, j)
        if 2 <= len(js) <= 8:
            for j in js[1:]:
                a, b = find(js[0]), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for j in parent:
        groups[find(j)].append(j)
    want = {j: min(m) for m in groups.values() for j in m}
    got = {r.job: r.component for r in runs.job_interference_components(spark, d).collect()}
    assert got == want


def test_bursts_match_sequential_scan(spark):
    d = sf_dir("odd")
    per = defaultdict(list)
    for r in _active(spark, d):
        for j in {j for j in (r.jobs or []) if j is not None}:
            per[j].append((r.start_us, r.end_us, r.duration))
    want = Counter()
    for j, lst in per.items():
        lst.sort(key=lambda x: (x[0], x[1]))
        cur = None
        for s, e, dd in lst:
            if cur is None or s > cur[2] + 60_000_000:
                if cur:
                    want[(j, cur[0], cur[1], cur[3], cur[4])] += 1
                cur = [s, e, e, 0, 0]
            cur[1] = max(cur[1], e)
            cur[2] = max(cur[2], e)
            cur[3] += 1
            cur[4] += dd or 0
        want[(j, cur[0], cur[1], cur[3], cur[4])] += 1
    got = Counter((r.job, r.burst_start_us, r.burst_end_us, r.phases, r.busy_time)
                  for r in runs.job_io_bursts(spark, d).collect())
    assert got == want


def test_gap_sessions_chunking_does_not_change_sessions(spark):
    # made-up intervals, with a long row that bridges several chunks
    rows = [(1, 0, 5), (1, 3, 100), (1, 160, 170), (1, 171, 172), (1, 400, 401), (2, 10, 20), (2, 95, 96)]
    df = spark.createDataFrame(rows, "k long, s long, e long")
    a = sorted(tuple(r) for r in gap_sessions(df, "k", "s", "e", 60, 50).collect())
    b = sorted(tuple(r) for r in gap_sessions(df, "k", "s", "e", 60, 10_000).collect())
    assert a == b
    assert [r[3] for r in a] == [1, 1, 1, 1, 2, 1, 2]
    for chunk in (7, 50, 10_000):
        totals = session_totals(df.selectExpr("*", "e - s as busy"), "k", "s", "e", 60, chunk, "busy")
        assert sorted(map(tuple, totals.collect())) == [(1, 0, 172, 4, 113), (1, 400, 401, 1, 1), (2, 10, 20, 1, 10), (2, 95, 96, 1, 1)]


def test_profile_of_many_groups_matches_sorted_values(spark):
    """3,000 groups, a null one among them, with repeated values and null values."""
    from phaselens.operators.distribution import profile

    rows = [(None if g == 0 else g, None if i % 7 == 6 else (g * 31 + i * i * 977) % 5000) for g in range(3000) for i in range(g % 9 + 1)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r.n, r.min_value, r.max_value, r.median, r.q1, r.q3) for r in profile(df, "v", by=["g"]).collect()}
    at = lambda v, rank: v[rank - 1] if rank <= len(v) else None
    want = {}
    for g in {g for g, _ in rows}:
        v = sorted(x for h, x in rows if h == g and x is not None) if g is None or g < 60 else None
        if v is not None:
            n = len(v)
            want[g] = (n, v[0], v[-1], (v[(n - 1) // 2] + v[n // 2]) / 2, at(v, -(-n // 4) + 1), at(v, -(-3 * n // 4) + 1))
    assert len(got) == 3000 and {g: got[g] for g in want} == want


def test_profile_counts_matching_rows(spark):
    from pyspark.sql import functions as F

    from phaselens.operators.distribution import profile

    df = spark.createDataFrame([(1, True), (5, True), (None, True), (9, False), (7, None)], "v long, own boolean")
    row = profile(df, "v", matching=F.col("own")).first()
    assert (row.matched, row.total, row.n, row.min_value, row.max_value, row.median) == (3, 5, 2, 1, 5, 3.0)
    row = profile(df.where("false"), "v", matching=F.col("own")).first()
    assert (row.matched, row.total, row.n, row.median) == (0, 0, 0, None)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_answers_within_bounds(spark, sf):
    import math

    d = sf_dir(sf)
    rows = _active(spark, d)
    durations = sorted(r.duration for r in rows if r.duration is not None)
    n = len(durations)
    for r in runs.approx_duration_quantiles(spark, d).collect():
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(durations) if v == r.duration]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    jobs = {j for r in rows for j in (r.jobs or []) if j is not None}
    got = runs.approx_distinct_jobs(spark, d).collect()[0].distinct_jobs
    assert abs(got - len(jobs)) <= 0.02 * len(jobs)
    counts = Counter(j for r in rows for j in {j for j in (r.jobs or []) if j is not None})
    freq = {r.job: r.phases for r in runs.frequent_jobs_approx(spark, d).collect()}
    a = len(rows)
    assert {j for j, c in counts.items() if c >= 0.01 * a} <= freq.keys()
    assert all(counts[j] >= 0.009 * a and abs(counts[j] - c) <= 0.001 * a for j, c in freq.items())


def test_open_count_durations_match_a_sweep(spark):
    from phaselens.operators.sweep import open_count_durations

    # made-up intervals for the test, some overlapping, one empty, one reversed
    iv = [(0, 10), (5, 15), (5, 6), (20, 30), (25, 25), (40, 35), (29, 50), (100, 130)]
    df = spark.createDataFrame(iv, "s long, e long")
    events = Counter()
    for s, e in iv:
        if e > s:
            events[s] += 1
            events[e] -= 1
    ts = sorted(events)
    want, level = Counter(), 0
    for a, b in zip(ts, ts[1:]):
        level += events[a]
        want[level] += b - a
    for chunk in (7, 1000):
        got = {r.level: r.time for r in open_count_durations(df, "s", "e", chunk).collect()}
        assert got == dict(want)


def test_job_concurrency_covers_the_active_span(spark):
    from phaselens.plans.jobs import job_concurrency_profile

    ph = read_phases(spark, sf_dir("sf0.001"))
    rows = job_concurrency_profile(ph).collect()
    assert rows and abs(sum(r.pct for r in rows) - 100.0) < 1e-6 and all(r.jobs >= 0 for r in rows)


def test_job_concurrency_matches_plain_sweep(spark):
    from phaselens.plans.jobs import job_concurrency_profile

    d = sf_dir("odd")
    per = defaultdict(list)
    for r in _active(spark, d):
        for j in {j for j in (r.jobs or []) if j is not None}:
            per[j].append((r.start_us, r.end_us))
    events = Counter()
    for lst in per.values():
        lst.sort()
        cur = None
        for s, e in lst:
            if cur is None or s > cur[1]:
                if cur and cur[1] > cur[0]:
                    events[cur[0]] += 1
                    events[cur[1]] -= 1
                cur = [s, e]
            cur[1] = max(cur[1], e)
        if cur[1] > cur[0]:
            events[cur[0]] += 1
            events[cur[1]] -= 1
    ts = sorted(events)
    want, level = Counter(), 0
    for a, b in zip(ts, ts[1:]):
        level += events[a]
        want[level] += b - a
    got = {r.jobs: r.time_us for r in job_concurrency_profile(read_phases(spark, d)).collect()}
    assert got == {k: v for k, v in want.items()}


def test_pattern_transitions_match_a_sequential_scan(spark):
    from phaselens.plans.patterns import pattern_transition_counts

    d = sf_dir("odd")
    per = defaultdict(list)
    for r in _active(spark, d):
        if r.start_us is None or r.end_us is None:
            continue
        s = ",".join(str(x) for x in sorted({x for x in r.patterns if x is not None}))
        for j in {j for j in (r.jobs or []) if j is not None}:
            per[j].append((r.start_us, r.end_us, s))
    want = Counter()
    for lst in per.values():
        lst.sort()
        for a, b in zip(lst, lst[1:]):
            want[(a[2], b[2])] += 1
    got = {(r.from_set, r.to_set): r.transitions for r in pattern_transition_counts(read_phases(spark, d)).collect()}
    assert got == dict(want)


def test_coverage_gaps(spark):
    from phaselens.plans.quality import coverage_gap_profile

    # made-up phases for the test: covered 0-10 and 12-20 (overlapping), gap 10-12 and 20-25
    rows = [(0, 10), (12, 18), (15, 20), (25, 30), (40, 35)]
    df = spark.createDataFrame([(s, e, [1], [1]) for s, e in rows],
                               "start_us long, end_us long, patterns array<int>, jobs array<bigint>")
    r = coverage_gap_profile(df, 4).collect()[0]
    assert (r.n, r.min_value, r.max_value, r.gap_time, r.covered_time) == (2, 2, 5, 7, 23)


def test_split_hot_join_equals_plain_join(spark):
    from phaselens.operators.skew import hot_keys, split_hot_join

    # made-up rows for the test: key 1 holds most rows, key 4 has no partner
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 1), (4, 2)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (9, "z")], "k long, w string")
    assert sorted(r.k for r in hot_keys(big, "k", 0.1).collect()) == [1]
    got = sorted(tuple(r) for r in split_hot_join(big, small, "k", 0.1).select("k", "v", "w").collect())
    want = sorted(tuple(r) for r in big.join(small, "k").select("k", "v", "w").collect())
    assert got == want


def test_phases_of_job_default_is_the_top_job(spark):
    d = sf_dir("odd")
    rows = read_phases(spark, d).collect()
    totals = Counter()
    for r in rows:
        if r.patterns is not None and -1 not in r.patterns:
            for j in r.jobs or []:
                if j is not None:
                    totals[j] += r.duration or 0
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    want = sorted(repr(tuple(r)) for r in rows if r.jobs is not None and top in r.jobs)
    got = sorted(repr(tuple(r)) for r in runs.phases_of_job(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_quantiles_and_daily_distinct_within_bounds(spark, sf):
    import math
    from datetime import date

    from phaselens.functions.columns import MICROS_PER_DAY

    d = sf_dir(sf)
    rows = _active(spark, d)
    totals = Counter()
    per_day = defaultdict(set)
    for r in rows:
        day = r.start_us // MICROS_PER_DAY
        per_day.setdefault(day, set())
        for j in r.jobs or []:
            if j is not None:
                totals[j] += r.duration or 0
                per_day[day].add(j)
    vals = sorted(totals.values())
    n = len(vals)
    for r in runs.approx_job_time_quantiles(spark, d).collect():
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.total_duration]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    got = {(r.day - date(1970, 1, 1)).days: r.distinct_jobs
           for r in runs.approx_distinct_jobs_by_day(spark, d).collect()}
    assert got.keys() == per_day.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in per_day.items())


def test_batch_reports_hold_the_query_rows(spark, tmp_path):
    from pyspark.sql import functions as F

    from phaselens.plans import questions as Q
    from phaselens.plans.ingest import parse_deliveries
    from phaselens.plans.reports import read_report_part, write_question_reports
    from phaselens.sources.rawlog import read_phase_text
    from phaselens.sources.tables import read_log_lines

    d = sf_dir("sf0.001")
    out = str(tmp_path / "b")
    write_question_reports(spark, read_log_lines(spark, d), out, ["4", "5", "7"])
    phases = parse_deliveries(read_log_lines(spark, d)).where(F.col("status") == "valid")
    top = Q.top_jobs_by_access_time(phases)
    got = sorted(tuple(r) for r in read_report_part(spark, out, "4b", "top", top.schema).collect())
    assert got == sorted(tuple(r) for r in top.collect())
    idle = Q.total_idle_time(phases)
    assert read_report_part(spark, out, "5", "total", idle.schema).collect() == idle.collect()
    exported = read_phase_text(spark, f"{out}/7/phases_with_patterns_1_2_3_4")
    assert exported.count() == Q.phases_with_all_patterns(phases).count()
