"""Job analyses on rows made up for the test."""

from phaselens.plans import jobs as J
from phaselens.sources.tables import PHASE_SCHEMA


def test_node_time_of_a_queue_may_exceed_a_bigint(spark):
    phases = spark.createDataFrame([(0, 1, 10**15, [1], 1, [job], 1, None, None) for job in (1, 2, 3)], PHASE_SCHEMA)
    records = spark.createDataFrame([(1, "long", 8000), (2, "long", 8000), (3, "short", 2)], "job_id long, queue string, nodes int")
    got = {r.queue: (r.jobs, r.access_time, int(r.node_time)) for r in J.queue_access_time(phases, records).collect()}
    assert got == {"long": (2, 2 * 10**15, 16 * 10**18), "short": (1, 10**15, 2 * 10**15)}
    small = J.queue_access_time(phases, records.where("queue = 'short'"))
    assert dict(small.dtypes)["node_time"] == "bigint"
