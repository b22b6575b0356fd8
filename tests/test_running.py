import pytest

from tests.conftest import assert_same_rows, duck
from tidewater.jobs import reference_sql
from tidewater.operators import running
from tidewater.sources.tables import read_table

CASES = ["running_sum", "running_max", "running_max_by", "running_avg"]


def test_running_fixture(spark):
    rows = [(1, "k", 1, 12), (2, "k", 2, 5), (3, "k", 3, 40), (4, "k", 4, 40), (5, "k", 11, 20)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, vc int")
    s = {r.seq: r for r in running.running_stats(df, rows_per_bucket=2).collect()}
    assert [s[i].vc_sum for i in range(1, 6)] == [12, 17, 57, 97, 117]
    assert [s[i].vc_max for i in range(1, 6)] == [12, 12, 40, 40, 40]
    assert {s[i].first_ts for i in s} == {1}
    assert s[5].max_seq == 3
    assert [s[i].vc_sum / s[i].n for i in range(1, 6)] == [12.0, 8.5, 19.0, 24.25, 23.4]


@pytest.mark.parametrize("name", ["value_histogram", "sensor_totals", "sensor_daily_profile"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_totals_match_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(running, name)(read_table(spark, folder, "readings"))
    assert_same_rows(df, duck(folder), reference_sql(name))
