"""The 32-bit string hash over UTF-16 code units (h = 31 * h + c, wrapped to signed 32 bits).

Spark's own ``hash`` is Murmur3 and differs, so the polynomial hash is written as a
higher-order expression: the string is encoded as UTF-16BE, cut into 16-bit units and
folded with ``aggregate``. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MOD = 4294967296  # 2^32


def _fold_sql(arg: str) -> str:
    units = (
        f"transform(regexp_extract_all(hex(encode({arg}, 'UTF-16BE')), '(.{{4}})', 1), "
        "u -> CAST(conv(u, 16, 10) AS BIGINT))"
    )
    return (
        f"aggregate({units}, 0L, (h, c) -> pmod(h * 31 + c, {_MOD}L), "
        f"h -> CAST(IF(h >= 2147483648L, h - {_MOD}L, h) AS INT))"
    )


def string_hash_sql(arg: str) -> str:
    """SQL text of the hash of the SQL expression ``arg``; null gives null."""
    return _fold_sql(arg)


def string_hash(col: Column | str) -> Column:
    """Column of the signed 32-bit string hash of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), F.lit(1)),
        lambda u: F.conv(u, 16, 10).cast("bigint"),
    )
    return F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + u, F.lit(_MOD)),
        lambda h: F.when(h >= F.lit(2147483648), h - F.lit(_MOD)).otherwise(h).cast("int"),
    )


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> str:
    """Register the hash as a SQL function ``name(s STRING) RETURNS INT``.

    It is a SQL function, so Spark inlines its body into each query plan: no Python runs.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
        f"RETURN {string_hash_sql('s')}"
    )
    return name
