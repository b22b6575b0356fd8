"""Every job that has a reference SQL text returns the same rows as DuckDB running it."""

import pytest

from tests.conftest import assert_same_rows, duck
from tidewater.jobs import reference_sql, reference_sql_names
from tidewater.jobs.catalog import JOBS
from tidewater.plans.scan import ROWS_PER_BUCKET_CONF

NAMES = reference_sql_names()


@pytest.fixture()
def small_slices(spark):
    # small slices make every ordered scan carry state across many buckets
    spark.conf.set(ROWS_PER_BUCKET_CONF, "400")
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, small_slices, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, folder), duck(folder), reference_sql(name))
