"""A user-written sink: one connection per task, one insert per row.

The writer is a Python data source. Spark calls :meth:`RowStoreWriter.write` once per task
with that task's rows; the writer opens its connection there, inserts row by row and
closes it in ``finally``, so it is closed after an error too. The example connection
appends JSON lines to a file of its own under a shared folder; each task's file name
carries the task and attempt, and only committed files count.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    DataSourceWriter,
    WriterCommitMessage,
)

from tidewater.sinks.storage import open_storage


@dataclass
class FileCommit(WriterCommitMessage):
    path: str
    rows: int


class FileConnection:
    """The example connection: an open file in ``folder``; ``insert`` writes one row."""

    def __init__(self, folder: str):
        files, root = open_storage(folder)
        files.create_dir(root)
        self.path = f"{root}/.pending-{uuid.uuid4().hex}.jsonl"
        self.handle = files.open_output_stream(self.path)
        self.rows = 0

    def insert(self, row: dict) -> None:
        self.handle.write(json.dumps(row).encode() + b"\n")
        self.rows += 1

    def close(self) -> None:
        self.handle.close()


class RowStoreWriter(DataSourceWriter):
    def __init__(self, options):
        self.folder = options["path"]

    def write(self, iterator):
        conn = FileConnection(self.folder)
        try:
            for row in iterator:
                conn.insert({"id": row["id"], "ts": row["ts"], "vc": row["vc"]})
        finally:
            conn.close()
        return FileCommit(conn.path, conn.rows)

    def commit(self, messages):
        files, _ = open_storage(self.folder)
        for m in messages:
            if m is not None:
                files.move(m.path, m.path.replace("/.pending-", "/part-"))

    def abort(self, messages):
        files, _ = open_storage(self.folder)
        for m in messages:
            if m is not None:
                files.delete_file(m.path)


class RowStoreStreamWriter(DataSourceStreamWriter):
    def __init__(self, options):
        self.inner = RowStoreWriter(options)

    def write(self, iterator):
        return self.inner.write(iterator)

    def commit(self, messages, batchId):
        self.inner.commit(messages)

    def abort(self, messages, batchId):
        self.inner.abort(messages)


class RowStoreSink(DataSource):
    """``df.write.format("row_store").option("path", folder).mode("append").save()``."""

    @classmethod
    def name(cls):
        return "row_store"

    def schema(self):
        return "id STRING, ts BIGINT, vc INT"

    def writer(self, schema, overwrite):
        return RowStoreWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return RowStoreStreamWriter(self.options)


def register(spark) -> str:
    spark.dataSource.register(RowStoreSink)
    return RowStoreSink.name()


def read_store(spark, folder: str):
    """What the writer stored: committed files only."""
    return spark.read.schema("id STRING, ts BIGINT, vc INT").option("pathGlobFilter", "part-*.jsonl").json(folder)
