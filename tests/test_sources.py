"""Line readers, literal tables, broker options and record parsing by schema."""

import os
import tempfile

from tidewater.sources import kafka, lines
from tidewater.sources.messages import parse_records


def test_read_lines_round_trip(spark, tiny):
    src = spark.read.parquet(f"{tiny}/text_lines.parquet").where("line IS NOT NULL AND line NOT LIKE '%\\n%'")
    out = tempfile.mkdtemp(prefix="lines-") + "/t"
    src.select("line").write.text(out)
    back = lines.read_lines(spark, out)
    assert back.exceptAll(src.select("line")).count() == 0 and src.select("line").exceptAll(back).count() == 0


def test_stream_lines_reads_appended_files(spark):
    folder = tempfile.mkdtemp(prefix="appended-")
    # made-up text lines
    for i, text in enumerate(["alpha beta", "gamma"]):
        with open(os.path.join(folder, f"f{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
    out = tempfile.mkdtemp(prefix="appended-out-")
    q = lines.stream_lines(spark, folder).writeStream.format("parquet").option("path", f"{out}/d").option(
        "checkpointLocation", f"{out}/cp").trigger(availableNow=True).start()
    q.awaitTermination(120)
    assert sorted(r.line for r in spark.read.parquet(f"{out}/d").collect()) == ["alpha beta", "gamma"]


def test_literal_table(spark):
    df = lines.literal_table(spark, [(1,), (2,), (3,), (4,), (5,)], "n int")
    assert [r.n for r in df.orderBy("n").collect()] == [1, 2, 3, 4, 5]


def test_kafka_options():
    opts = kafka.kafka_options("t", "broker:9092", start="earliest", committed_only=True)
    assert opts["subscribe"] == "t" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.isolation.level"] == "read_committed"
    assert kafka.kafka_options("t", "b", start=1700000000000)["startingTimestamp"] == "1700000000000"


def test_parse_records_by_schema(spark):
    # made-up employee lines: good, extra field, bad number, missing field
    rows = [("7001,Ann,10,1000",), ("7002,Bo,20,2000,extra",), ("x,Cy,10,3000",), ("7004,Di",)]
    df = spark.createDataFrame(rows, "line string")
    got = {r.line: r for r in parse_records(df, "empno BIGINT, ename STRING, deptno BIGINT, ts BIGINT").collect()}
    assert got["7001,Ann,10,1000"].ok and got["7001,Ann,10,1000"].deptno == 10
    assert got["7002,Bo,20,2000,extra"].ok
    assert got["x,Cy,10,3000"].error == "empno"
    assert got["7004,Di"].error == "deptno"
