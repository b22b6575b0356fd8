"""Readers for the input tables, by name, from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = (
    "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, arrival_time TIMESTAMP, source STRING"
)
MESSAGES_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
    "timestamp TIMESTAMP, txn STRING"
)
TEXT_LINES_SCHEMA = "line_id BIGINT, source STRING, received_at TIMESTAMP, line STRING"
EMP_SCHEMA = "empno BIGINT, ename STRING, deptno BIGINT, ts BIGINT"
DEPT_SCHEMA = "deptno BIGINT, dname STRING, ts BIGINT"
THRESHOLDS_SCHEMA = "change_id BIGINT, sensor_id STRING, threshold INT, set_at TIMESTAMP"
SCORES_SCHEMA = "name STRING, score INT, weight INT"
RECORD_LINES_SCHEMA = "line_id BIGINT, feed STRING, received_at TIMESTAMP, line STRING"

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sensor_messages": MESSAGES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "emp_events": EMP_SCHEMA,
    "dept_events": DEPT_SCHEMA,
    "thresholds": THRESHOLDS_SCHEMA,
    "scores": SCORES_SCHEMA,
    "record_lines": RECORD_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (nothing is inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay table ``name`` as a stream of its files.

    One batch takes all files unless ``max_files_per_trigger`` limits it. A table stored as
    one file is streamed from its parent folder with a file-name filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.replace("file:", "", 1) if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(os.path.dirname(local))
    return reader.parquet(path)
