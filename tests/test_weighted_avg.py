"""Weighted averages with results worked out by hand; all rows are made up for the test."""

from tidewater.operators.udfs import weighted_avg


def test_nulls_zero_weights_and_large_values(spark):
    rows = [
        ("a", 10, 1), ("a", 20, 3), ("a", None, 5), ("a", 7, None), ("a", 20, 3),
        ("b", 5, 0), ("c", None, 2), ("d", 2_000_000_000, 2), ("d", 2_000_000_000, 2), (None, 1, 1),
    ]
    scores = spark.createDataFrame(rows, "name STRING, score INT, weight INT")
    got = {r.name: (r.n, r.wavg) for r in weighted_avg(scores).select("name", "n", "wavg").collect()}
    assert got == {"a": (3, 130 / 7), "b": (1, None), "c": (0, None), "d": (2, 2e9)}
