"""A user-written partitioned reader, as a Python data source usable by ``read`` and
``readStream``.

The reader splits indexes ``0..n-1`` into ``partitions`` contiguous ranges, whose number is the
column ``part``. Long ranges are read by several tasks, which emit Arrow batches (not single
rows) so the Python side stays cheap.
The stream form offers the same indexes in offset ranges; a cancelled query has committed
only whole ranges, so restarting resumes without gaps or repeats.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

SCHEMA = "index BIGINT, value STRING, part INT"
BATCH_ROWS = 65536
MOST_TASKS = 10_000


class RangePartition(InputPartition):
    def __init__(self, part: int, start: int, end: int):
        super().__init__(part)
        self.part, self.start, self.end = part, start, end


def _ranges(n: int, partitions: int, base: int = 0) -> list[RangePartition]:
    p = max(1, partitions)
    rows_each = max(BATCH_ROWS, -(-n // MOST_TASKS))
    pieces = []
    for i in range(p):
        start, end = base + i * n // p, base + (i + 1) * n // p
        pieces += [RangePartition(i, lo, min(end, lo + rows_each)) for lo in range(start, max(end, start + 1), rows_each)]
    return pieces


def _emit(part: RangePartition, prefix: str):
    schema = pa.schema([("index", pa.int64()), ("value", pa.string()), ("part", pa.int32())])
    for lo in range(part.start, part.end, BATCH_ROWS):
        hi = min(part.end, lo + BATCH_ROWS)
        idx = pa.array(range(lo, hi), pa.int64())
        values = pa.array([f"{prefix}{i}" for i in range(lo, hi)], pa.string())
        parts = pa.array([part.part] * (hi - lo), pa.int32())
        yield pa.RecordBatch.from_arrays([idx, values, parts], schema=schema)


class LabelledRangeReader(DataSourceReader):
    def __init__(self, options):
        self.n = int(options.get("n", "0"))
        self.partitions_wanted = int(options.get("partitions", "1"))
        self.prefix = options.get("prefix", "")

    def partitions(self):
        return _ranges(self.n, self.partitions_wanted)

    def read(self, partition):
        yield from _emit(partition, self.prefix)


class LabelledRangeStreamReader(DataSourceStreamReader):
    """Offers indexes ``0..n-1``; each micro-batch reads the range between two committed
    offsets, split over the partitions, so a restart resumes after the last commit."""

    def __init__(self, options):
        self.n = int(options.get("n", "0"))
        self.partitions_wanted = int(options.get("partitions", "1"))
        self.prefix = options.get("prefix", "")

    def initialOffset(self):
        return {"index": 0}

    def latestOffset(self):
        return {"index": self.n}

    def partitions(self, start, end):
        lo, hi = start["index"], end["index"]
        return [
            RangePartition(r.part, r.start, r.end)
            for r in _ranges(hi - lo, self.partitions_wanted, base=lo)
        ]

    def read(self, partition):
        yield from _emit(partition, self.prefix)

    def commit(self, end):
        pass


class LabelledRangeSource(DataSource):
    """``spark.read.format("labelled_range").option("n", ...).option("partitions", ...)``."""

    @classmethod
    def name(cls):
        return "labelled_range"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return LabelledRangeReader(self.options)

    def streamReader(self, schema):
        return LabelledRangeStreamReader(self.options)


def register(spark) -> str:
    spark.dataSource.register(LabelledRangeSource)
    return LabelledRangeSource.name()


def labelled_range(spark, n: int, partitions: int = 1, prefix: str = ""):
    """Read ``n`` labelled records through the user reader."""
    register(spark)
    return (
        spark.read.format("labelled_range")
        .option("n", n).option("partitions", partitions).option("prefix", prefix)
        .load()
    )
