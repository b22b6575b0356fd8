"""Stored tables of a streaming job that all change at once.

A batch writes its rows into new folders. Then one small manifest file names the folders that
make up every table, and its arrival is the moment at which all tables change. Readers take the
newest manifest, so they see a batch whole or not at all. A batch that a manifest already covers
is skipped when it runs again after a failure; folders that no manifest names are never read.

A keyed table is a base and the changes of later batches. Its ``merge`` makes one row for each
key out of them: the newest version, or a sum. When many changes have gathered, the batch writes
a new base instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyarrow import fs
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.storage import open_storage

# Folders that a table may gather before they are merged into a new base.
MOST_PARTS = 8
# The table of all rows that an ordered job has read.
LOG = "log"


@dataclass(frozen=True)
class Table:
    """Columns of a stored table, and what a batch's rows do to it.

    They are added to it. With ``merge`` rows of one key then become one. With ``replace`` they
    are the whole new table, as for the state that a job hands from batch to batch.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    replace: bool = False
    partition_by: tuple[str, ...] = ()


def latest(keys: list[str], version: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps each key's row with the greatest ``version`` columns, compared in order."""

    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys and c not in version]
        best = rows.groupBy(*keys).agg(F.max(F.struct(*version, *others)).alias("best"))
        return best.select(*[c if c in keys else F.col(f"best.{c}").alias(c) for c in rows.columns])

    return merge


def latest_groups(keys: list[str], version: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps all rows of a key's greatest ``version``, so a batch replaces a whole group."""

    def merge(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*keys).agg(F.max(version).alias(version))
        return rows.join(newest, [*keys, version], "left_semi").select(*rows.columns)

    return merge


class TableStore:
    """The tables of one job under the folder ``base``, by name."""

    def __init__(self, spark: SparkSession, base: str, tables: dict[str, Table]):
        self.spark = spark
        self.base = base.rstrip("/")
        self.tables = tables
        self.files, self.manifests = open_storage(f"{self.base}/manifests")
        self.manifest = self._newest()
        self.held: list[DataFrame] = []

    def _newest(self) -> dict:
        found = self.files.get_file_info(fs.FileSelector(self.manifests, allow_not_found=True))
        names = [info.path for info in found if info.path.endswith(".json")]
        if not names:
            return {"batch": -1, "tables": {}, "facts": {}}
        with self.files.open_input_stream(max(names)) as stream:
            return json.loads(stream.read())

    def covers(self, batch_id: int) -> bool:
        return batch_id <= self.manifest["batch"]

    @property
    def facts(self) -> dict:
        """Single values that the last batch left, such as a watermark."""
        return self.manifest["facts"]

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.tables[name].schema)

    def read(self, name: str) -> DataFrame:
        """The table as the newest manifest has it: one row for each key if it is keyed."""
        parts, table = self.manifest["tables"].get(name, []), self.tables[name]
        if not parts:
            return self.empty(name)
        rows = self.spark.read.schema(table.schema).parquet(*[f"{self.base}/{part}" for part in parts]).select(*self.empty(name).columns)
        return table.merge(rows) if table.merge and len(parts) > 1 else rows

    def _write(self, name: str, rows: DataFrame) -> str:
        part = f"{name}/{uuid.uuid4().hex}"
        rows.select(*self.empty(name).columns).write.partitionBy(*self.tables[name].partition_by).parquet(f"{self.base}/{part}")
        return part

    def hold(self, rows: DataFrame) -> DataFrame:
        """``rows`` of a batch that several later steps read: computed once, and kept on disk until the batch ends."""
        self.held.append(rows.persist(StorageLevel.DISK_ONLY))
        return rows

    def release(self) -> None:
        while self.held:
            self.held.pop().unpersist()

    def commit(self, batch_id: int, changes: dict[str, DataFrame], facts: dict | None = None, anew: bool = False) -> None:
        """Apply a batch's ``changes`` to all tables at once; ``anew`` starts all of them but the log over."""
        tables = dict(self.manifest["tables"])
        for name, rows in changes.items():
            table = self.tables[name]
            before = [] if table.replace or (anew and name != LOG) else tables.get(name, [])
            rows = table.merge(rows) if table.merge else rows
            if table.merge and len(before) >= MOST_PARTS:
                rows, before = table.merge(self.read(name).unionByName(rows)), []
            tables[name] = [*before, self._write(name, rows)]
        self._switch({"batch": batch_id, "tables": tables, "facts": facts if facts is not None else self.facts})

    def _switch(self, manifest: dict) -> None:
        self.files.create_dir(self.manifests)
        number = manifest["version"] = self.manifest.get("version", 0) + 1
        name = f"{self.manifests}/{number:012d}"
        with self.files.open_output_stream(f"{name}.part") as stream:
            stream.write(json.dumps(manifest).encode())
        self.files.move(f"{name}.part", f"{name}.json")
        self.manifest = manifest

    def settle(self) -> TableStore:
        """Merge every keyed table into one base that holds one row for each key."""
        tables = dict(self.manifest["tables"])
        several = [name for name, parts in tables.items() if self.tables[name].merge and len(parts) > 1]
        for name in several:
            tables[name] = [self._write(name, self.read(name))]
        if several:
            self._switch({**self.manifest, "tables": tables})
        return self


def start(stream: DataFrame, store: TableStore, step: Callable[[DataFrame, int], None], trigger: dict | None = None, checkpoint: str | None = None):
    """Run ``step(batch, batch_id)`` once for each batch; it commits to ``store``.

    The checkpoint lies beside the tables unless given.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if store.covers(batch_id):
            return
        batch.persist()
        try:
            step(batch, batch_id)
        finally:
            store.release()
            batch.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint or f"{store.base}/checkpoint")
        .foreachBatch(run)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_ordered(
    stream: DataFrame,
    store: TableStore,
    order: list[str],
    step: Callable[[DataFrame, Callable[[str], DataFrame], dict], tuple[dict[str, DataFrame], dict]],
    trigger: dict | None = None,
):
    """Run a job whose result depends on the order of its rows, whatever batches they come in.

    ``step(rows, before, facts)`` gets the rows that follow all earlier ones in ``order`` (long
    columns), the stored tables and the facts. It returns the changes of the tables and the new
    facts. All rows are kept in the table ``log`` too. If a batch holds rows that belong before
    some that are done, the tables are made anew from the log: ``step`` then gets all rows, and
    empty tables.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        ends = batch.agg(F.min(F.struct(*order)).alias("low"), F.max(F.struct(*order)).alias("high")).first()
        if ends["low"] is None:
            return
        low, high, done = list(ends["low"]), list(ends["high"]), store.facts.get("done")
        follows = done is None or low > done
        if follows:
            changes, facts = step(batch, store.read, store.facts)
        else:
            rows = store.read(LOG).unionByName(batch.select(*store.empty(LOG).columns))
            changes, facts = step(rows, store.empty, {})
        done = high if follows else max(high, done)
        store.commit(batch_id, {**changes, LOG: batch}, {**facts, "done": done}, anew=not follows)

    return start(stream, store, run, trigger)
