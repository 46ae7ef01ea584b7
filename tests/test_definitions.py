"""Tests for jobs against their SQL definitions on sample and fuzzed data, and on empty tables."""

import pytest

from bellgap.cli import JOBS
from bellgap.definitions import has_sql_definition
from tests.comparison import assert_matches_definition

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql_definition(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition_on_sample_data(spark, sample_dir, name):
    assert_matches_definition(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition_on_fuzzed_data(
    spark, unruly_dir, without_broadcast, name
):
    assert_matches_definition(JOBS[name](spark, unruly_dir), JOBS[name], unruly_dir)


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"gap_parameter_sweep"}))
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_sweep_returns_full_grid_for_empty_tables(spark, empty_dir):
    rows = JOBS["gap_parameter_sweep"](spark, empty_dir).collect()
    assert [(row.observed_days, row.hit_days, row.hit_rate) for row in rows] == [
        (0, 0, None)
    ] * 48
