"""Generators, user readers and writers, files, broker records and layout jobs."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tidewater.jobs import outputs, readings
from tidewater.operators import routing, udfs
from tidewater.sinks import files, kafka
from tidewater.sources import custom, generators
from tests.test_functions import java_hash


def test_generate_sequence(spark, sf001):
    n = spark.read.parquet(f"{sf001}/readings.parquet").count()
    df = outputs.generate_sequence(spark, sf001)
    rows = df.collect()
    assert len(rows) == n and {r["index"] for r in rows} == set(range(n))
    assert all(r.value == f"row-{r["index"]}" for r in rows)


def test_generate_table_properties(spark, sf001):
    df = outputs.generate_table(spark, sf001)
    n = spark.read.parquet(f"{sf001}/readings.parquet").count()
    stats = df.agg(F.count("*"), F.min("ts"), F.max("ts"), F.count_distinct("ts"), F.min("id"), F.max("id"),
                   F.count_distinct("id"), F.min("vc"), F.max("vc"), F.count_distinct("vc")).first()
    assert tuple(stats) == (n, 1, n, n, 1, 10, 10, 1, 100, 100)
    again = outputs.generate_table(spark, sf001)
    assert df.exceptAll(again).count() == 0


def test_custom_source_partitions(spark):
    for p in (1, 3, 7):
        rows = custom.labelled_range(spark, 1000, partitions=p, prefix="x").collect()
        assert sorted(r["index"] for r in rows) == list(range(1000))
        assert all(r.value == f"x{r["index"]}" for r in rows)
        bounds = {}
        for r in rows:
            lo, hi = bounds.get(r.part, (r["index"], r["index"]))
            bounds[r.part] = (min(lo, r["index"]), max(hi, r["index"]))
        ranges = sorted(bounds.values())
        assert all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))


def test_custom_source_spreads_one_range_over_tasks(spark):
    n = 3 * custom.BATCH_ROWS + 5
    df = custom.labelled_range(spark, n).withColumn("task", F.spark_partition_id())
    stats = df.agg(F.count("*"), F.count_distinct("index"), F.min("index"), F.max("index"), F.max("part"), F.count_distinct("task")).first()
    assert tuple(stats) == (n, n, 0, n - 1, 0, 4)
    assert custom.labelled_range(spark, 0).count() == 0


def test_custom_source_stream(spark):
    custom.register(spark)
    out = tempfile.mkdtemp(prefix="custom-stream-")
    stream = (spark.readStream.format("labelled_range").option("n", 250).option("partitions", 2)
              .option("prefix", "s").load())
    q = stream.writeStream.format("parquet").option("path", f"{out}/data").option(
        "checkpointLocation", f"{out}/cp").trigger(availableNow=True).start()
    q.awaitTermination(120)
    got = sorted(r["index"] for r in spark.read.parquet(f"{out}/data").collect())
    assert got == list(range(250))


def test_write_text_files_rolls(spark, tiny):
    df = outputs.write_text_files(spark, tiny)
    n = spark.read.parquet(f"{tiny}/readings.parquet").count()
    assert df.count() == n
    out = tempfile.mkdtemp(prefix="text-")
    files.write_text(files.reading_lines(spark.read.parquet(f"{tiny}/readings.parquet")), f"{out}/t", 100)
    for path in glob.glob(f"{out}/t/part-*"):
        with open(path, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 100


def test_custom_sink_round_trip(spark, tiny):
    got = outputs.custom_sink(spark, tiny)
    src = spark.read.parquet(f"{tiny}/readings.parquet").select(F.col("sensor_id").alias("id"), "ts", "vc")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_labelled_output(spark, tiny):
    got = outputs.write_labelled(spark, tiny)
    src = spark.read.parquet(f"{tiny}/readings.parquet")
    assert got.where("label = 'main'").count() == src.count()
    assert got.where("label = 'high'").count() == src.where("vc > 100").count()


def test_routed_records(spark, odd):
    src = spark.read.parquet(f"{odd}/readings.parquet")
    records, rejected = kafka.routed_reading_records(src)
    assert records.count() + rejected.count() == src.count()
    assert records.where(~F.col("topic").rlike(kafka.LEGAL_TOPIC)).count() == 0
    assert rejected.where(F.col("sensor_id").rlike(kafka.LEGAL_TOPIC)).count() == 0


def test_line_records_carry_ids(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/text_lines.parquet")
    recs = kafka.line_records(lines, "t")
    assert recs.count() == lines.where("line IS NOT NULL").count()
    doubled = recs.unionByName(recs)
    assert kafka.dedupe_on_record_id(doubled).count() == recs.count()


def test_rebalance_bound(spark, sf001):
    src = spark.read.parquet(f"{sf001}/readings.parquet")
    for mode in ("round_robin", "random"):
        out = tempfile.mkdtemp(prefix="rebalance-")
        back = routing.write_with_partition_ids(routing.rebalance(src, 50, mode), out)
        sizes = [r[1] for r in back.groupBy("partition_id").count().collect()]
        mean = src.count() / 50
        assert sum(sizes) == src.count() and max(sizes) <= 1.1 * mean + 100


def test_cluster_by_key_keeps_sensors_together(spark, sf001):
    back = readings.cluster_by_key(spark, sf001)
    per = back.groupBy("sensor_id").agg(F.count_distinct("partition_id").alias("p"))
    assert per.where("p > 1").count() == 0
    assert back.count() == spark.read.parquet(f"{sf001}/readings.parquet").count()


def test_shard_by_hash_matches_python(spark, odd):
    for r in readings.shard_by_hash(spark, odd).collect():
        assert r.shard == (None if r.sensor_id is None else java_hash(r.sensor_id) % 2)


def test_shard_counts_share(spark, sf001):
    rows = readings.shard_counts(spark, sf001).collect()
    assert abs(sum(r.share for r in rows) - 1) < 1e-9


def test_map_with_setup_runs_per_task(spark, tiny):
    src = spark.read.parquet(f"{tiny}/readings.parquet").select("seq", "sensor_id").repartition(3)
    marks = tempfile.mkdtemp(prefix="setup-")

    def setup(task):
        open(os.path.join(marks, f"open-{task}"), "w").close()
        return {}

    def teardown(ctx):
        open(os.path.join(marks, f"close-{ctx['task']}"), "w").close()

    out = udfs.map_with_setup(src, udfs.prefix_mapper("p:"), "seq LONG, value STRING, task INT", setup, teardown)
    rows = out.collect()
    assert len(rows) == src.count()
    assert all((r.value is None) or r.value.startswith("p:") for r in rows)
    opened = {n.split("-")[1] for n in os.listdir(marks) if n.startswith("open")}
    closed = {n.split("-")[1] for n in os.listdir(marks) if n.startswith("close")}
    assert opened == closed and {str(r.task) for r in rows} <= opened


def test_keyed_process_matches_python_fold(spark, sf001):
    got = sorted(tuple(r) for r in readings.keyed_process(spark, sf001).collect())
    src = spark.read.parquet(f"{sf001}/readings.parquet").where("sensor_id IS NOT NULL").orderBy("seq").collect()
    want, state = [], {}
    for r in src:
        st = state.setdefault(r.sensor_id, {"prev": 0, "timer": None})
        if st["timer"] is not None and r.ts is not None and r.ts > st["timer"][1]:
            want.append((r.sensor_id, st["timer"][0], "silence", st["timer"][1]))
        if r.vc is not None:
            if abs(r.vc - st["prev"]) > 10:
                want.append((r.sensor_id, r.seq, "jump", r.vc))
            st["prev"] = r.vc
        if r.ts is not None:
            st["timer"] = (r.seq, r.ts + 10000)
    assert got == sorted(want)


def test_keyed_process_hands_state_from_slice_to_slice(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/readings.parquet").where("sensor_id IS NOT NULL").select("seq", "sensor_id", "ts", "vc")
    schema = "sensor_id STRING, seq LONG, kind STRING, value LONG"
    run = lambda size: udfs.keyed_process(rows, ["sensor_id"], ["seq"], udfs.jump_and_silence_fold(), schema, rows_per_slice=size)
    whole, sliced = run(10**9), run(rows.count() // 4)
    assert sliced.schema == whole.schema and len(sliced.inputFiles()) > 1
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, whole.collect()))


def test_committed_decode_matches_python(spark, odd):
    got = {(r.partition, r.offset): (r.key, r.value) for r in outputs.kafka_ingest_committed(spark, odd).collect()}
    src = spark.read.parquet(f"{odd}/sensor_messages.parquet").where(
        "topic = 'sensor-readings' AND (txn IS NULL OR txn <> 'aborted')").collect()
    want = {
        (r.partition, r.offset): (
            None if r.key is None else bytes(r.key).decode("utf-8", "replace"),
            None if r.value is None else bytes(r.value).decode("utf-8", "replace"),
        )
        for r in src
    }
    assert got == want


def test_sql_source_to_sink_filter(spark, tiny):
    from tidewater.operators import tables

    src = generators.generate_table(spark, 500, seed=3)
    got = tables.insert_source_into_sink(spark, src, tempfile.mkdtemp(prefix="sink-") + "/t", id_filter=1,
                                         sink_name="sink_probe")
    assert got.count() == src.where("id = 1").count() and got.where("id <> 1").count() == 0
