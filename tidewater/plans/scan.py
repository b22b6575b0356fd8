"""Ordered scans that stay parallel when one key holds a large share of the rows.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key
in one task, so a sensor holding a third of the data becomes a third of the job in one
task. Instead every row gets a *bucket*: a monotone function of its order column that cuts
the order range into slices of about ``rows_per_bucket`` rows. Then

1. each ``(key, bucket)`` slice is scanned on its own (bounded size, many tasks);
2. a per-slice summary (one row per slice, built with map-side partial aggregation) is
   scanned per key over buckets to give the *carry*: the aggregate of all earlier slices;
3. the carry is joined back on ``(key, bucket)`` and combined with the in-slice result.

This is the classic two-level parallel prefix scan. Only associative aggregates (count,
sum, max, max of a struct, last non-null) are carried. Without a key the same steps give a
global scan whose summary has one row per bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Most ranges of equal row count that the order column is cut into before even slicing.
MOST_RANGES = 1_000
# About the most rows that one task sorts when slices are dealt out with `spread`.
ROWS_PER_TASK = 1_000_000
BUCKET = "_bucket"
# Session setting that overrides the default slice size, e.g. to size slices for a cluster.
ROWS_PER_BUCKET_CONF = "tidewater.scan.rowsPerBucket"


def add_bucket(
    df: DataFrame,
    order: Column,
    rows_per_bucket: int | None = None,
    name: str = BUCKET,
) -> DataFrame:
    """Add a bucket column that is a non-decreasing function of the long ``order``.

    The order column is first cut at its quantiles, so that outlying values and gaps do not
    crowd all other rows into one slice. The row count stays in the column's metadata. Beyond ``MOST_RANGES`` slices, each range between two
    quantiles is cut evenly. Only the row count, the ends and the quantiles reach the driver.
    """
    configured = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    target = int(configured) if configured else (rows_per_bucket or DEFAULT_ROWS_PER_BUCKET)
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(order).alias("n")).first()
    buckets = math.ceil(stats["n"] / target)
    counted = {"rows": stats["n"]}
    if buckets <= 1:
        return df.withColumn(name, F.when(order.isNotNull(), F.lit(0).cast("bigint"))).withMetadata(name, counted)
    ranges = min(buckets, MOST_RANGES)
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = df.agg(F.percentile_approx(order, shares, 10 * MOST_RANGES)).first()[0]
    # the search compares doubles, so cuts that are equal as doubles count once
    starts = sorted({float(cut): cut for cut in cuts if float(cut) > float(stats["lo"])}.values())
    splits = [-math.inf, *map(float, starts), math.inf]
    starts = [stats["lo"], *starts]
    if len(starts) == 1:
        return df.withColumn(name, F.when(order.isNotNull(), F.lit(0).cast("bigint"))).withMetadata(name, counted)
    found, value = f"{name}_range", f"{name}_value"
    search = Bucketizer(splits=splits, inputCol=value, outputCol=found, handleInvalid="keep")
    located = search.transform(df.withColumn(value, order.cast("double"))).drop(value)
    bucket = F.col(found).cast("bigint")
    parts = math.ceil(buckets / ranges)
    if parts > 1:
        ends = [*starts[1:], stats["hi"] + 1]
        widths = [max(1, -(-(end - start) // parts)) for start, end in zip(starts, ends, strict=True)]
        at = F.col(found).cast("int")
        part = F.floor((order - F.get(F.lit(starts), at)) / F.get(F.lit(widths), at))
        bucket = bucket * parts + F.greatest(F.lit(0), F.least(F.lit(parts - 1), part))
    return located.withColumn(name, F.when(order.isNotNull(), bucket.cast("bigint"))).drop(found).withMetadata(name, counted)


def spread(rows: DataFrame, keys: list[str], bucket: str = BUCKET) -> DataFrame:
    """Deal the (keys, bucket) slices out to as many tasks as the row count asks for.

    The session's number of shuffle partitions is fixed, and small compressed partitions are
    merged, so without this the rows that one task sorts would grow with the table.
    """
    n = rows.schema[bucket].metadata.get("rows", 0)
    if n <= ROWS_PER_TASK:
        return rows
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, math.ceil(n / ROWS_PER_TASK)), *keys, bucket)


def slice_window(keys: list[str], order: list, bucket: str = BUCKET) -> Window:
    """Running frame inside one (keys, bucket) slice."""
    return (
        Window.partitionBy(*keys, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def slice_window_before(keys: list[str], order: list, bucket: str = BUCKET) -> Window:
    """Frame of the rows strictly before the current one inside its slice."""
    return Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def slice_order(keys: list[str], order: list, bucket: str = BUCKET) -> Window:
    return Window.partitionBy(*keys, bucket).orderBy(*order)


def earlier_buckets(keys: list[str], bucket: str = BUCKET) -> Window:
    """Frame over the summaries of a key's earlier buckets (the carry)."""
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return spec.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)


def all_buckets(keys: list[str], bucket: str = BUCKET) -> Window:
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return spec.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def bucket_order(keys: list[str], bucket: str = BUCKET) -> Window:
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return spec.orderBy(bucket)


def with_neighbour(
    df: DataFrame, keys: list[str], order: str, value: Column, name: str, after: bool = False, rows_per_bucket: int | None = None
) -> DataFrame:
    """Add ``value`` of the key's row just before (or ``after``) each row, null where there is none.

    ``order`` is a long column, unique for each key. ``value`` must not be null; wrap it in a
    struct if it can be.
    """
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    rows = add_bucket(df, F.col(order), rows_per_bucket).withColumn("_value", value)
    inner = spread(rows, keys).withColumn(name, step("_value").over(slice_order(keys, [order])))
    edges = rows.groupBy(*keys, BUCKET).agg(edge("_value", order).alias("_edge"))
    carry = edges.select(*keys, BUCKET, step("_edge").over(bucket_order(keys)).alias("_carry"))
    return join_carry(inner, carry, keys).withColumn(name, F.coalesce(name, "_carry")).drop("_value", "_carry", BUCKET)


def join_carry(rows: DataFrame, carry: DataFrame, keys: list[str], bucket: str = BUCKET) -> DataFrame:
    """Attach each slice's carry. Both sides are clustered on (keys, bucket), so the large
    side keeps the partitioning of its slice windows and only the summary moves."""
    return rows.join(carry, [*keys, bucket], "left")
