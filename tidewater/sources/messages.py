"""Message-log handling: committed-read filtering, text decoding and reading parsing.

Messages look like broker records: ``topic, partition, offset, key, value, timestamp, txn``.
Values carry readings as ``id,ts,vc`` text. Parsing is all Column expressions, so bad rows
never raise: each gets an ``error`` naming the first failed check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT64_PATTERN = r"^[+-]?[0-9]+\z"

# Parse errors, in the order the checks run.
PARSE_ERRORS = ("null", "decode", "fields", "empty_id", "ts", "vc")


def decode_text(b: Column | str) -> Column:
    """UTF-8 decode with every invalid byte sequence replaced by U+FFFD; null stays null."""
    c = F.col(b) if isinstance(b, str) else b
    return F.make_valid_utf8(c.cast("string"))


def committed(messages: DataFrame, topic: str | None = None, start=None, committed_only: bool = True) -> DataFrame:
    """Messages of ``topic`` at or after ``start`` (an instant), without aborted transactions.

    Null ``txn`` marks a non-transactional write and is kept, like a read_committed consumer.
    """
    out = messages
    if topic is not None:
        out = out.where(F.col("topic") == F.lit(topic))
    if start is not None and start != "earliest":
        out = out.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if committed_only:
        out = out.where(F.col("txn").isNull() | (F.col("txn") != F.lit("aborted")))
    return out


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per message with parsed ``sensor_id, ts, vc``, ``ok`` and ``error``.

    Checks, first failure wins: null value, invalid UTF-8, fewer than three comma fields,
    empty id, ts not a 64-bit integer, vc not a 32-bit integer. Fields are not trimmed and
    fields after the third are ignored. The split and the casts are computed once, in
    their own projections, before the error and the outputs refer to them.
    """
    text = F.col("value").cast("string")
    staged = messages.select(*keep, F.col("value").alias("_v"), F.split(text, ",", -1).alias("_f"),
                             F.is_valid_utf8(text).alias("_utf8"))
    f2, f3 = F.get(F.col("_f"), 1), F.get(F.col("_f"), 2)
    staged = staged.select(
        *keep, "_v", "_f", "_utf8",
        F.when(f2.rlike(INT64_PATTERN), f2.try_cast("bigint")).alias("_ts"),
        F.when(f3.rlike(INT64_PATTERN), f3.try_cast("int")).alias("_vc"),
    )
    error = (
        F.when(F.col("_v").isNull(), F.lit("null"))
        .when(~F.col("_utf8"), F.lit("decode"))
        .when(F.size("_f") < 3, F.lit("fields"))
        .when(F.get(F.col("_f"), 0) == F.lit(""), F.lit("empty_id"))
        .when(F.col("_ts").isNull(), F.lit("ts"))
        .when(F.col("_vc").isNull(), F.lit("vc"))
    )
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.select(
        *keep,
        F.when(ok, F.get(F.col("_f"), 0)).alias("sensor_id"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_vc")).alias("vc"),
        ok.alias("ok"),
        "error",
    )


def parse_records(lines: DataFrame, schema: str, column: str = "line", sep: str = ",") -> DataFrame:
    """Parse ``sep``-separated text into the typed fields of ``schema`` (a DDL string).

    Fields are taken in order; extra fields are ignored; a missing or unparsable field makes
    the row a reject with ``error`` naming the first bad field. Strings are kept as they are.
    """
    from pyspark.sql.types import StringType, StructType

    struct = StructType.fromDDL(schema)
    staged = lines.withColumn("_f", F.split(F.col(column), sep, -1))
    values, error = [], None
    for i, field in enumerate(struct.fields):
        raw = F.get(F.col("_f"), i)
        if isinstance(field.dataType, StringType):
            v = raw
            bad = raw.isNull()
        else:
            v = raw.try_cast(field.dataType)
            bad = v.isNull() | ~raw.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
        values.append(v.alias(field.name))
        error = F.when(bad, F.lit(field.name)) if error is None else error.when(bad, F.lit(field.name))
    staged = staged.select("*", *values, error.alias("error"))
    ok = F.col("error").isNull()
    return staged.select(
        *[F.when(ok, F.col(f.name)).alias(f.name) for f in struct.fields], ok.alias("ok"), "error", F.col(column)
    )
