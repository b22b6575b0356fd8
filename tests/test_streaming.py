"""Streaming forms: results equal the batch results however the input is cut into files,
and a stop and restart from the checkpoint neither loses nor repeats rows."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tidewater.operators import ingest, ordered, words
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import jobs as streams
from tidewater.streaming import sinks


def stage_files(src_path: str, folder: str, parts: int, order: str, start: int = 0, stop: int | None = None):
    """Copy a table into ``parts`` files in ``order``, oldest first; write parts [start, stop)."""
    table = pq.read_table(src_path).sort_by(order)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def run(query):
    sinks.run_to_end(query, 300)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def stream_of(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_exactly_once_across_restart(spark, tiny):
    base = tempfile.mkdtemp(prefix="eo-")
    src = f"{tiny}/readings.parquet"
    stage_files(src, f"{base}/in", 6, "seq", 0, 3)
    run(sinks.append_exactly_once(stream_of(spark, f"{base}/in", "readings"), f"{base}/out", f"{base}/cp"))
    stage_files(src, f"{base}/in", 6, "seq", 3, 6)
    run(sinks.append_exactly_once(stream_of(spark, f"{base}/in", "readings"), f"{base}/out", f"{base}/cp"))
    got = sinks.read_appended(spark, f"{base}/out")
    assert same(got.select(*spark.read.parquet(src).columns), spark.read.parquet(src))
    # a batch that is written again replaces its first attempt
    first = spark.read.parquet(f"{base}/out/batch_id=0")
    first = spark.createDataFrame(first.collect(), first.schema)
    sinks.write_batch(first, f"{base}/out", 0)
    assert sinks.read_appended(spark, f"{base}/out").count() == spark.read.parquet(src).count()


def test_resumable_word_count(spark, tiny):
    base = tempfile.mkdtemp(prefix="wc-")
    src = f"{tiny}/text_lines.parquet"
    stage_files(src, f"{base}/in", 5, "line_id", 0, 2)
    run(streams.start_resumable_word_count(stream_of(spark, f"{base}/in", "text_lines"), f"{base}/t", f"{base}/cp"))
    stage_files(src, f"{base}/in", 5, "line_id", 2, 5)
    run(streams.start_resumable_word_count(stream_of(spark, f"{base}/in", "text_lines"), f"{base}/t", f"{base}/cp"))
    assert same(streams.word_totals(spark, f"{base}/t"), words.word_count(spark.read.parquet(src)))


def test_latest_level_upsert_any_batches(spark, tiny):
    base = tempfile.mkdtemp(prefix="latest-")
    src = f"{tiny}/readings.parquet"
    # arrival order, so late readings with older event times come in later batches
    stage_files(src, f"{base}/in", 4, "seq")
    run(streams.start_latest_level(stream_of(spark, f"{base}/in", "readings"), f"{base}/t", f"{base}/cp"))
    got = streams.latest_levels(spark, f"{base}/t").select("sensor_id", "seq", "ts", "vc")
    assert same(got, ingest.latest_level(spark.read.parquet(src)))


def test_message_ingest_stream_equals_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="ingest-")
    src = f"{odd}/sensor_messages.parquet"
    stage_files(src, f"{base}/in", 4, "timestamp")
    run(streams.start_message_ingest(stream_of(spark, f"{base}/in", "sensor_messages"), f"{base}/r", f"{base}/q", f"{base}/cp"))
    got = streams.ingested_readings(spark, f"{base}/r").select("sensor_id", "ts", "vc", "event_time", "partition", "offset")
    assert same(got, ingest.ingest_readings(spark.read.parquet(src)))
    quarantined = spark.read.parquet(f"{base}/q")
    assert quarantined.where("error IS NULL").count() == 0 and quarantined.count() > 0


def test_stateful_jump_alerts_equal_batch(spark, tiny):
    base = tempfile.mkdtemp(prefix="jump-")
    src = f"{tiny}/readings.parquet"
    stage_files(src, f"{base}/in", 5, "seq")
    q = (
        streams.jump_alerts_stream(stream_of(spark, f"{base}/in", "readings"))
        .writeStream.format("parquet").option("path", f"{base}/out").option("checkpointLocation", f"{base}/cp")
        .trigger(availableNow=True).start()
    )
    run(q)
    got = spark.read.parquet(f"{base}/out")
    assert same(got.select("seq", "sensor_id", "vc", "prev"), ordered.jump_alerts(spark.read.parquet(src)))


def _with_sentinel(spark, src, folder, parts):
    """Stage readings in arrival order plus one far-future reading that closes every window."""
    stage_files(src, folder, parts, "seq")
    # made-up sentinel reading, removed from the collected results
    sentinel = spark.createDataFrame(
        [(9 * 10**18, "sentinel", 4 * 10**12, 1, None, "gw-99")], SCHEMAS["readings"]
    ).toPandas()
    import pyarrow as pa

    table = pa.Table.from_pandas(sentinel, preserve_index=False).cast(pq.read_schema(src))
    path = os.path.join(folder, f"part-{parts:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + parts, 1_700_000_000 + parts))


def test_builtin_window_stream_equals_batch(spark, tiny):
    from tidewater.operators import windows
    from tidewater.streaming import windows as stream_windows

    base = tempfile.mkdtemp(prefix="win-")
    src = f"{tiny}/readings.parquet"
    _with_sentinel(spark, src, f"{base}/in", 3)
    out = stream_windows.window_counts_stream(stream_of(spark, f"{base}/in", "readings"), delay="3 days")
    q = out.writeStream.format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/cp").outputMode("append").trigger(availableNow=True).start()
    run(q)
    got = spark.read.parquet(f"{base}/out").where("sensor_id <> 'sentinel'")
    assert same(got, windows.tumbling_window(spark.read.parquet(src)))


def test_top_n_stream_equals_batch(spark, tiny):
    from tidewater.operators import topn
    from tidewater.streaming import windows as stream_windows

    base = tempfile.mkdtemp(prefix="topn-")
    src = f"{tiny}/readings.parquet"
    _with_sentinel(spark, src, f"{base}/in", 3)
    out = stream_windows.window_top_n_stream(stream_of(spark, f"{base}/in", "readings"), delay="3 days")
    q = out.writeStream.format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/cp").outputMode("append").trigger(availableNow=True).start()
    run(q)
    got = spark.read.parquet(f"{base}/out").where("window_end < 4000000000000")
    assert same(got, topn.window_top_n(spark.read.parquet(src)))


def test_alert_job_stream_resumes_without_repeats(spark, sf001):
    from tidewater.operators.alerts import sensor_alerts
    from tidewater.streaming import alerts

    base = tempfile.mkdtemp(prefix="alerts-")
    src = f"{sf001}/readings.parquet"
    thresholds = spark.read.parquet(f"{sf001}/thresholds.parquet")
    stage_files(src, f"{base}/in", 6, "seq", 0, 3)
    run(alerts.start_alert_job(stream_of(spark, f"{base}/in", "readings"), thresholds, f"{base}/job"))
    stage_files(src, f"{base}/in", 6, "seq", 3, 6)
    run(alerts.start_alert_job(stream_of(spark, f"{base}/in", "readings"), thresholds, f"{base}/job"))
    got = alerts.read_alerts(spark, f"{base}/job")
    want = sensor_alerts(spark.read.parquet(src), thresholds)
    assert got.count() == got.distinct().count()
    assert same(got, want)


def test_running_word_count_stream_across_batches(spark, tiny):
    from tidewater.operators.words import running_word_count

    base = tempfile.mkdtemp(prefix="rwc-")
    src = f"{tiny}/text_lines.parquet"
    stage_files(src, f"{base}/in", 4, "received_at", 0, 2)
    run(streams.start_running_word_count(stream_of(spark, f"{base}/in", "text_lines"), f"{base}/job"))
    stage_files(src, f"{base}/in", 4, "received_at", 2, 4)
    run(streams.start_running_word_count(stream_of(spark, f"{base}/in", "text_lines"), f"{base}/job"))
    got = sinks.read_appended(spark, f"{base}/job/out", streams.RUNNING_WORDS_SCHEMA)
    assert same(got, running_word_count(spark.read.parquet(src)))


def test_sequence_stream_rows(spark):
    from tidewater.sources.generators import sequence_stream

    base = tempfile.mkdtemp(prefix="rate-")
    q = sequence_stream(spark, prefix="row-", rate=200).writeStream.format("parquet").option(
        "path", f"{base}/out").option("checkpointLocation", f"{base}/cp").trigger(processingTime="1 second").start()
    try:
        for _ in range(120):
            time.sleep(0.5)
            if os.path.exists(f"{base}/out/_spark_metadata") and spark.read.parquet(f"{base}/out").count() >= 100:
                break
    finally:
        q.stop()
    rows = {r["index"]: r.value for r in spark.read.parquet(f"{base}/out").collect()}
    assert len(rows) >= 100 and set(range(100)) <= set(rows)
    assert all(v == f"row-{i}" for i, v in rows.items())


def test_text_stream_commits_whole_batches(spark, tiny):
    from tidewater.sinks import files

    base = tempfile.mkdtemp(prefix="text-stream-")
    src = f"{tiny}/readings.parquet"
    stage_files(src, f"{base}/in", 3, "seq")
    run(files.stream_text(files.reading_lines(stream_of(spark, f"{base}/in", "readings")), f"{base}/out",
                          f"{base}/cp", max_rows_per_file=400))
    back = spark.read.text(f"{base}/out")
    assert same(back, files.reading_lines(spark.read.parquet(src)))


def test_passed_time_limit_raises(spark, tiny):
    base = tempfile.mkdtemp(prefix="limit-")
    query = sinks.append_exactly_once(stream_of(spark, f"{tiny}", "readings"), f"{base}/t", f"{base}/c", {"processingTime": "1 hour"})
    with pytest.raises(TimeoutError):
        sinks.run_to_end(query, 1)
