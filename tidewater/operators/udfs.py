"""User functions: a scalar hash, a word-splitting table function, a weighted-average
aggregate, a mapper with per-task setup, and a user fold per key.

Where Spark can run the logic natively the function is registered as a SQL function, whose
body Spark inlines into each plan, so SQL callers get JVM code. Python forms are kept for
logic Spark cannot express (a user's fold) and as extension points.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegralType, StructField, StructType

from tidewater.functions.hashing import register_string_hash  # re-exported for callers
from tidewater.plans import scan
from tidewater.plans.session import written

__all__ = [
    "keyed_process",
    "map_with_setup",
    "register_split_words",
    "register_string_hash",
    "register_weighted_avg_udaf",
    "weighted_avg",
]

# Most rows that a keyed fold sorts at once. Each slice costs a pass over all keys, so few are made.
ROWS_PER_SLICE = 50_000_000
SLICE, STATE = "_slice", "_state"

_SPLIT_BODY = (
    "SELECT CAST(p AS INT), w, CAST(octet_length(encode(w, 'UTF-16BE')) / 2 AS INT) FROM (SELECT {explode}("
    "CASE WHEN s IS NULL THEN NULL "
    "WHEN s <> '' AND TRIM(TRAILING ' ' FROM s) = '' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(TRIM(TRAILING ' ' FROM s), ' ', -1) END) AS (p, w))"
)


def register_split_words(spark: SparkSession, name: str = "split_words") -> tuple[str, str]:
    """Register SQL table functions ``name(s)`` and ``name_outer(s)`` returning
    ``(pos INT, word STRING, length INT)``: pieces between single spaces, trailing empty
    pieces dropped, length in UTF-16 units.

    ``name_outer`` yields one all-null row for a line without pieces, so a plain lateral
    join keeps every line. It is the same result as ``LEFT JOIN LATERAL name(s) ON true``,
    which Spark would otherwise plan as a join on the line text.
    """
    schema = "TABLE (pos INT, word STRING, length INT)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS {schema} "
        f"RETURN {_SPLIT_BODY.format(explode='posexplode')}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_outer(s STRING) RETURNS {schema} "
        f"RETURN {_SPLIT_BODY.format(explode='posexplode_outer')}"
    )
    return name, f"{name}_outer"


WEIGHTED_AVG_SQL = """
SELECT name, counted_rows(score, weight, copies) AS n, weighted_avg(score, weight, copies) AS wavg
FROM (SELECT name, score, weight, count(*) AS copies FROM {scores} WHERE name IS NOT NULL GROUP BY name, score, weight)
GROUP BY name
"""


def weighted_avg(scores: DataFrame) -> DataFrame:
    """Per name, ``sum(score * weight) / sum(weight)`` over rows with both present, by SQL.

    Equal rows are counted first, so the registered aggregates get only a name's distinct
    pairs of score and weight, however frequent the name is.
    """
    spark = scores.sparkSession
    register_weighted_avg(spark)
    return spark.sql(WEIGHTED_AVG_SQL, scores=scores)


def register_weighted_avg(spark: SparkSession) -> None:
    """Register the aggregates ``weighted_avg`` and ``counted_rows`` for SQL.

    Both take (score, weight, copies) and skip rows with a null score or weight. Sums are
    64-bit. The average is null without rows or where the weights sum to 0.
    """

    def known(score: pd.Series, weight: pd.Series, copies: pd.Series) -> list[pd.Series]:
        keep = score.notna() & weight.notna()
        return [column[keep].astype("int64") for column in (score, weight, copies)]

    @F.pandas_udf("double")
    def average(score: pd.Series, weight: pd.Series, copies: pd.Series) -> float:
        score, weight, copies = known(score, weight, copies)
        total = int((weight * copies).sum())
        return float(int((score * weight * copies).sum()) / total) if total else None

    @F.pandas_udf("bigint")
    def counted(score: pd.Series, weight: pd.Series, copies: pd.Series) -> int:
        return int(known(score, weight, copies)[2].sum())

    spark.udf.register("weighted_avg", average)
    spark.udf.register("counted_rows", counted)


def map_with_setup(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, dict], pd.DataFrame],
    schema: str,
    setup: Callable[[int], dict] | None = None,
    teardown: Callable[[dict], None] | None = None,
) -> DataFrame:
    """Map Arrow batches with ``fn(batch, ctx)``; ``setup(task_index)`` runs once per task
    before its rows and ``teardown(ctx)`` once after, also after an error."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        tc = TaskContext.get()
        task = tc.partitionId() if tc is not None else 0
        ctx = setup(task) if setup else {}
        ctx.setdefault("task", task)
        try:
            for batch in batches:
                yield fn(batch, ctx)
        finally:
            if teardown:
                teardown(ctx)

    return df.mapInPandas(run, schema)


def prefix_mapper(prefix: str) -> Callable[[pd.DataFrame, dict], pd.DataFrame]:
    """The example mapper: ``value = prefix || sensor_id`` with the task index."""

    def fn(batch: pd.DataFrame, ctx: dict) -> pd.DataFrame:
        value = batch["sensor_id"].map(lambda s: None if s is None else prefix + s, na_action="ignore")
        return pd.DataFrame({"seq": batch["seq"], "value": value, "task": ctx["task"]})

    return fn


def _fold_in_order(fold: Callable, keys: list[str], columns: list[str], out_columns: list[str] | None) -> Callable:
    """Stream sorted rows through ``fold``. With ``out_columns`` each key's state comes in as a row
    ahead of the key's others, and goes out as a row of its own."""

    kept = [*[f"{STATE}_{k}" for k in keys], STATE]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, finished = None, {}, []

        def states() -> pd.DataFrame:
            rows = pd.DataFrame(finished, columns=kept, dtype=object)
            finished.clear()
            return rows.assign(**dict.fromkeys(c for c in out_columns if c not in kept))[out_columns]

        for batch in batches:
            if batch.empty:
                continue
            key_frame = batch[keys]
            change = (key_frame != key_frame.shift()).any(axis=1)
            for _, rows in batch.groupby(change.cumsum(), sort=False):
                key = tuple(rows[k].iloc[0] for k in keys)
                if key != current:
                    if out_columns and current is not None:
                        finished.append((*current, pickle.dumps(state)))
                    current, state = key, {}
                if out_columns:
                    if rows[STATE].iloc[0] is not None:
                        state, rows = pickle.loads(rows[STATE].iloc[0]), rows.iloc[1:]
                    rows = rows[columns]
                out = fold(key, state, rows) if len(rows) else None
                if out is not None and len(out):
                    yield out.assign(**dict.fromkeys(kept))[out_columns] if out_columns else out
            if finished:
                yield states()
        if out_columns and current is not None:
            finished.append((*current, pickle.dumps(state)))
            yield states()

    return run


def keyed_process(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    fold: Callable[[tuple, dict, pd.DataFrame], pd.DataFrame],
    schema: str,
    partitions: int | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run a user fold over each key's rows in ``order``, with per-key state kept across
    Arrow batches.

    Rows are hash-partitioned by key and sorted within partitions, then streamed through
    ``fold(key, state, rows)`` batch by batch. A user fold is sequential by nature, so each key
    is one task: prefer the built-in operators when the logic is associative.

    A table of more than ``rows_per_slice`` rows is cut into slices of its first order column, if
    that is a whole number. They run one after the other, and each key's state, which must be
    picklable, is handed on in a stored table. So no task ever sorts all rows of a key.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    last = 0
    if isinstance(df.schema[order[0]].dataType, IntegralType):
        sliced = scan.add_bucket(df, F.col(order[0]), rows_per_slice, SLICE)
        if sliced.schema[SLICE].metadata["rows"] > rows_per_slice:
            # rows without an order value sort first
            sliced = written(sliced.withColumn(SLICE, F.coalesce(SLICE, F.lit(0))), "slices", (SLICE,))
            last = sliced.agg(F.max(SLICE)).first()[0]
    if not last:
        sorted_rows = df.repartition(n, *keys).sortWithinPartitions(*keys, *order)
        return sorted_rows.mapInPandas(_fold_in_order(fold, keys, df.columns, None), schema)

    result = spark.createDataFrame([], schema).schema
    kept = [StructField(f"{STATE}_{k}", df.schema[k].dataType) for k in keys]
    slice_schema = StructType([*result.fields, *kept, StructField(STATE, BinaryType())])
    run = _fold_in_order(fold, keys, df.columns, slice_schema.names)

    def carried(field: StructField) -> Column:
        if field.name in keys:
            return F.col(f"{STATE}_{field.name}").alias(field.name)
        # a null would turn the whole numbers of a pandas column into floats
        whole = isinstance(field.dataType, IntegralType | BooleanType)
        return F.lit(0 if whole else None).cast(field.dataType).alias(field.name)

    states, parts = None, []
    for number in range(last + 1):
        rows = sliced.where(F.col(SLICE) == number).select(*df.columns, F.lit(None).cast("binary").alias(STATE))
        if states is not None:
            rows = rows.unionByName(states.select(*map(carried, df.schema.fields), STATE))
        rows = rows.repartition(n, *keys).sortWithinPartitions(*keys, F.col(STATE).isNull(), *order)
        done = written(rows.mapInPandas(run, slice_schema), "folded")
        parts.append(done.where(F.col(STATE).isNull()).select(*result.names))
        states = done.where(F.col(STATE).isNotNull())
    return reduce(DataFrame.unionByName, parts)


def jump_and_silence_fold(limit: int = 10, silence_ms: int = 10_000) -> Callable:
    """Example fold: a value state (the previous level, starting at 0) raises ``jump`` when
    the level moves by more than ``limit``; an event-time timer set ``silence_ms`` after each
    reading fires ``silence`` when the sensor's next reading comes later than it."""

    def fold(key, state, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for seq, ts, vc in zip(rows["seq"], rows["ts"], rows["vc"]):
            timer = state.get("timer")
            if timer is not None and ts is not None and not pd.isna(ts) and ts > timer[1]:
                out.append((key[0], timer[0], "silence", int(timer[1])))
            if vc is not None and not pd.isna(vc):
                prev = state.get("prev", 0)
                if abs(int(vc) - prev) > limit:
                    out.append((key[0], int(seq), "jump", int(vc)))
                state["prev"] = int(vc)
            if ts is not None and not pd.isna(ts):
                state["timer"] = (int(seq), int(ts) + silence_ms)
        return pd.DataFrame(out, columns=["sensor_id", "seq", "kind", "value"])

    return fold
