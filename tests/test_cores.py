"""Core numbers against a plain version that removes members one at a time."""

import random
from collections import Counter

import pytest

from phaselens import runs
from phaselens.sources.tables import read_phases
from tests.conftest import sf_dir


def _peeled(groups):
    """Take away the member with the fewest meetings, again and again; its core is the most seen so far."""
    left = [{m for m in g or [] if m is not None} for g in groups]
    meetings = {m: 0 for g in left for m in g}
    for g in left:
        for m in g if len(g) > 1 else ():
            meetings[m] += 1
    first, cores, k = dict(meetings), {}, 0
    while meetings:
        m = min(meetings, key=meetings.get)
        k = max(k, meetings.pop(m))
        cores[m] = k
        for g in left:
            if m in g:
                g.remove(m)
                if len(g) == 1:
                    meetings[next(iter(g))] -= 1
    return {m: (first[m], cores[m]) for m in cores}


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_logged_jobs(spark, sf):
    active = [r.jobs for r in read_phases(spark, sf_dir(sf)).collect() if r.patterns is not None and -1 not in r.patterns]
    got = runs.job_interference_cores(spark, sf_dir(sf)).collect()
    assert {r.job: (r.meetings, r.core) for r in got} == _peeled(active)
