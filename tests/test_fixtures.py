"""Small fixed inputs with known results, including boundary cases."""

from pyspark.sql import functions as F

from tidewater.operators import asof, lateness, ordered, routing, topn, udfs, windows, words


def readings_df(spark, rows, with_arrival=False):
    # made-up readings: (seq, sensor_id, ts, vc) with arrival time equal to ts in seconds
    data = [(s, k, t, v) for s, k, t, v in rows]
    df = spark.createDataFrame(data, "seq bigint, sensor_id string, ts bigint, vc int")
    return df.withColumn("arrival_time", F.timestamp_millis("ts")).withColumn("source", F.lit("gw-00"))


ORDERED = [(1, "k", 1000, 12), (2, "k", 2000, 5), (3, "k", 3000, 40), (4, "k", 4000, 40), (5, "k", 11000, 20)]


def test_word_count_fixture(spark):
    lines = spark.createDataFrame([(1, "hello flink"), (2, "hello world"), (3, "hello java")], "line_id bigint, line string")
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == {"hello": 3, "flink": 1, "world": 1, "java": 1}


def test_weighted_avg_fixture(spark):
    rows = [("zs", 80, 3), ("zs", 90, 4), ("zs", 95, 4), ("ls", 75, 4), ("ls", 65, 4), ("ls", 85, 4), ("z", 5, 2), ("z", 6, -2)]
    df = spark.createDataFrame(rows, "name string, score int, weight int")
    got = {r.name: r.wavg for r in udfs.weighted_avg(df).collect()}
    assert abs(got["zs"] - 980 / 11) < 1e-9 and got["ls"] == 75.0 and got["z"] is None


def test_top2_fixture(spark):
    def top(values):
        df = spark.createDataFrame([(v,) for v in values], "score int")
        return sorted((r.value, r.rank) for r in topn.table_agg_top2(df).collect())

    assert top([3, 6, 12, 5, 8, 9, 4]) == [(9, 2), (12, 1)]
    assert top([7, 7, 3]) == [(7, 1), (7, 2)]
    assert top([0, -1]) == []


def test_split_parity_negative(spark):
    df = spark.createDataFrame([(1, -3), (2, -2), (3, 1)], "seq bigint, vc int")
    got = sorted((r.seq, r.branch) for r in routing.split_parity(df).collect())
    assert got == [(2, "even"), (3, "odd")]


def test_tumbling_negative_times(spark):
    df = readings_df(spark, [(1, "k", -1, 1), (2, "k", 0, 1), (3, "k", 9, 1), (4, "k", 10, 1)])
    got = sorted((r.window_start.timestamp() * 1000, r.n) for r in windows.tumbling_window(df, 10).collect())
    assert [(round(a), b) for a, b in got] == [(-10, 1), (0, 2), (10, 1)]


def test_threshold_fixture(spark):
    df = readings_df(spark, [(1, "k", 1000, 50), (3, "k", 3000, 40), (4, "k", 4000, 41)])
    th = spark.createDataFrame([(1, None, 40, 2000)], "change_id bigint, sensor_id string, threshold int, at bigint")
    th = th.withColumn("set_at", F.timestamp_millis("at")).drop("at")
    got = [r.seq for r in asof.threshold_alerts(df, th).collect()]
    assert got == [4]


def test_ordered_fixture(spark):
    df = readings_df(spark, ORDERED)
    top = {r.seq: r.top for r in ordered.running_top_k(df, rows_per_bucket=2).collect()}
    assert top == {1: [12], 2: [12, 5], 3: [40, 12, 5], 4: [40, 40, 12], 5: [40, 40, 20]}
    jumps = sorted(r.seq for r in ordered.jump_alerts(df, rows_per_bucket=2).collect())
    assert jumps == [1, 3, 5]
    sliding = {r.end_seq: r.vcs for r in ordered.count_window_sliding(df, 3, 2, rows_per_bucket=2).collect()}
    assert sliding == {2: [12, 5], 4: [5, 40, 40]}
    tumbling = [(r.first_seq, r.last_seq) for r in ordered.count_window_tumbling(df, 3).collect()]
    assert tumbling == [(1, 3)]


def test_ttl_fixture(spark):
    df = readings_df(spark, ORDERED)
    got = {r.seq: r.baseline for r in ordered.jump_alerts_ttl(df, ttl_ms=10_000).collect()}
    assert got == {1: 0, 3: 5, 4: 5, 5: 5}
    shorter = {r.seq: r.baseline for r in ordered.jump_alerts_ttl(df, ttl_ms=9_000).collect()}
    assert shorter[5] == 0


def test_window_top_n_fixture(spark):
    df = readings_df(spark, ORDERED)
    got = sorted((r.window_end, r.rank, r.vc, r["count"]) for r in topn.window_top_n(df).collect())
    assert got == [(5000, 1, 40, 2), (5000, 2, 5, 1), (10000, 1, 40, 2), (10000, 2, 5, 1), (15000, 1, 20, 1),
                   (20000, 1, 20, 1)]


def test_late_data_fixture(spark):
    secs = [1, 9, 13, 5, 17, 6, 18, 7]
    df = readings_df(spark, [(i + 1, "k", s * 1000, 1) for i, s in enumerate(secs)])
    got = [(r.watermark, r.status) for r in lateness.lateness_audit(df).orderBy("seq").collect()]
    assert got == [(None, "on_time"), (-2001, "on_time"), (5999, "on_time"), (9999, "late_accepted"),
                   (9999, "on_time"), (13999, "late_accepted"), (13999, "on_time"), (14999, "too_late")]
    firings = sorted((r.firing, r.n) for r in lateness.window_allowed_lateness(df).collect()
                     if r.window_start.timestamp() == 0)
    assert firings == [(0, 2), (1, 3), (2, 4)]
