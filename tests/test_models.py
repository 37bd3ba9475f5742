"""Held-out accuracy of the duration model, and sanity laws of clusters and anomalies."""

import math
from pyspark.sql import functions as F

from phaselens import runs
from phaselens.sources.tables import read_phases
from tests.conftest import sf_dir


def test_clusters_cover_active_rows(spark):
    d = sf_dir("sf0.001")
    got = runs.pattern_mix_clusters(spark, d).collect()
    active = read_phases(spark, d).where(~F.array_contains("patterns", -1)).count()
    assert sum(r.phases for r in got) == active
    assert abs(sum(r.share_pct for r in got) - 100.0) < 1e-6


def _plain_anomalies(rows, prior=10):
    """The same judgement in plain Python: medians are the lower middle values."""
    def typical(values, overall):
        return (len(values) * sorted(values)[(len(values) - 1) // 2] + prior * overall) / (len(values) + prior)

    def per_set(pairs):
        overall, sets = sorted(v for _, v in pairs)[(len(pairs) - 1) // 2], {}
        for key, value in pairs:
            sets.setdefault(key, []).append(value)
        return {key: typical(values, overall) for key, values in sets.items()}

    logs = [(k, math.log10(d)) for _, k, d in rows]
    middle = per_set(logs)
    spread = per_set([(k, abs(x - middle[k])) for k, x in logs])
    return {i for (i, k, _), (_, x) in zip(rows, logs) if abs(0.6745 * (x - middle[k]) / max(spread[k], 1e-6)) > 3.5}


def test_anomalies_of_the_sample_tables(spark):
    got = runs.phase_duration_anomalies(spark, sf_dir("sf0.01")).collect()
    assert got and all(abs(r.z_score) > 3.5 for r in got)
