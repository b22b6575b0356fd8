"""Employee and department records as comma-separated lines, parsed by their feed's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.messages import INT64_PATTERN

# Fields of each feed, in order.
FEEDS = {"emp": ("empno", "ename", "deptno", "ts"), "dept": ("deptno", "dname", "ts")}
NAMES = ("ename", "dname")
FIELDS = {"empno": "bigint", "ename": "string", "deptno": "bigint", "dname": "string", "ts": "bigint"}


def parse_feed_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "feed")) -> DataFrame:
    """One row per line: ``keep``, all fields, ``ok`` and ``error``.

    ``lines`` has ``feed`` and ``line``. The first failed check is the error: ``null``, an unknown
    ``feed``, too few ``fields``, or the first number field that is no 64-bit integer, by name.
    Lines are split at every comma and nothing is trimmed; fields beyond the schema are ignored.
    """
    staged = lines.withColumn("_f", F.split("line", ",", -1))
    # each number is read once, and both the checks and the outputs refer to it
    for feed, fields in FEEDS.items():
        for i, name in enumerate(fields):
            raw = F.get("_f", F.lit(i))
            value = raw if name in NAMES else F.when(raw.rlike(INT64_PATTERN), raw.try_cast("bigint"))
            staged = staged.withColumn(f"_{feed}_{name}", value)
    error = F.when(F.col("line").isNull(), "null").when(F.col("feed").isNull() | ~F.col("feed").isin(*FEEDS), "feed")
    for feed, fields in FEEDS.items():
        error = error.when((F.col("feed") == feed) & (F.size("_f") < len(fields)), "fields")
        for name in fields:
            if name not in NAMES:
                error = error.when((F.col("feed") == feed) & F.col(f"_{feed}_{name}").isNull(), name)
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    values = []
    for name, kind in FIELDS.items():
        value = F.lit(None).cast(kind)
        for feed, fields in FEEDS.items():
            if name in fields:
                value = F.when(F.col("feed") == feed, F.col(f"_{feed}_{name}")).otherwise(value)
        values.append(F.when(ok, value).alias(name))
    return staged.select(*keep, *values, ok.alias("ok"), "error")
