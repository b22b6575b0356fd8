import pytest

from tidewater.functions import split_words, string_hash, utf16_length
from tidewater.functions.hashing import register_string_hash
from tidewater.operators.formatting import format_time
from tidewater.sources.messages import parse_messages


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_split(s: str) -> list[str]:
    parts = s.split(" ")
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize(
    "text, expected",
    [("", 0), ("s1", 3614), ("sensor_1", 1262115052), ("polygenelubricants", -2147483648), ("数据😀", 799846881)],
)
def test_string_hash_fixtures(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(string_hash("s")).first()[0] == expected
    name = register_string_hash(spark, "hash_probe")
    df.createOrReplaceTempView("hash_probe_input")
    assert spark.sql(f"SELECT {name}(s) FROM hash_probe_input").first()[0] == expected


def test_string_hash_matches_python_on_odd_ids(spark, odd):
    ids = [r[0] for r in spark.read.parquet(f"{odd}/readings.parquet").select("sensor_id").distinct().collect()]
    df = spark.createDataFrame([(i,) for i in ids], "s string").select("s", string_hash("s").alias("h"))
    for s, h in df.collect():
        assert h == (None if s is None else java_hash(s))


@pytest.mark.parametrize(
    "line, expected",
    [("a  b  ", ["a", "", "b"]), ("", [""]), ("  ", []), (" a", ["", "a"]), ("a\tb c", ["a\tb", "c"]), (None, None)],
)
def test_split_words_fixtures(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_words("line")).first()[0] == expected


def test_split_words_matches_java_split_on_odd_lines(spark, odd):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet").select("line")
    for line, words in lines.select("line", split_words("line")).collect():
        assert words == (None if line is None else java_split(line))


def test_utf16_length(spark):
    df = spark.createDataFrame([("hello",), ("数据😀",), ("",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [5, 4, 0]


def test_parse_boundaries(spark):
    # made-up message values exercising each parse check
    values = [b"s1,1,2,extra", b"s1,1", b"s1,x,2", b"s1, 12,3", b",1,2", b"\xffbad,1,2", None, b"", b"s1,+5,-3",
              b"s1,1,99999999999"]
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    got = {r.offset: (r.sensor_id, r.ts, r.vc, r.error) for r in parse_messages(df).collect()}
    assert got[0] == ("s1", 1, 2, None)
    assert got[1][3] == "fields"
    assert got[2][3] == "ts"
    assert got[3][3] == "ts"
    assert got[4][3] == "empty_id"
    assert got[5][3] == "decode"
    assert got[6][3] == "null"
    assert got[7][3] == "fields"
    assert got[8] == ("s1", 5, -3, None)
    assert got[9][3] == "vc"


def test_format_time_ignores_session_time_zone(spark, tiny):
    readings = spark.read.parquet(f"{tiny}/readings.parquet")
    utc = sorted(format_time(readings).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(format_time(readings).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
    assert any(r.event_ms is None for r in utc) or all(len(r.event_ms) == 23 for r in utc)
