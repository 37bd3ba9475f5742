"""Statements written per month, and phase sequences that cross time chunks."""

import pytest
from phaselens.plans import patterns as PT
from phaselens.sources.tables import read_phases
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql, sf_dir


@pytest.mark.parametrize("chunk_us", [1_000_000, 10**15])
def test_sequences_do_not_depend_on_chunks(spark, chunk_us):
    d = sf_dir("sf0.001")
    assert_same_rows(rows_of_spark(PT.job_phase_sequences(read_phases(spark, d), chunk_us=chunk_us)),
                     rows_of_sql(duck(d), PT.JOB_PHASE_SEQUENCES_SQL))
