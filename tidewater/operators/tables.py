"""SQL surface: declared tables over files, renamed views, and insert jobs into sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def declare_readings_table(spark: SparkSession, path: str, name: str = "sensor_table") -> DataFrame:
    """Declare ``name (id STRING, ts BIGINT, vc INT)`` over readings Parquet files.

    The file table is declared with explicit types (nothing inferred) and exposed under
    ``name`` with ``sensor_id`` renamed to ``id``; both are session catalog entries.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name}_files (sensor_id STRING, ts BIGINT, vc INT) "
        f"USING parquet OPTIONS (path '{path}')"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT sensor_id AS id, ts, vc FROM {name}_files")
    return spark.sql(f"SELECT * FROM {name}")


def readings_view(readings: DataFrame, name: str = "sensor_view") -> str:
    """Register readings as view ``name`` with columns ``id, ts, vc``."""
    readings.select("sensor_id", "ts", "vc").toDF("id", "ts", "vc").createOrReplaceTempView(name)
    return name


def view_query(spark: SparkSession, view: str, sensor: str = "sensor_1") -> DataFrame:
    """A filtering query over the renamed view; on a streaming view the result is a stream."""
    return spark.sql(f"SELECT id, ts, vc FROM {view} WHERE id = :sensor", args={"sensor": sensor})


def insert_source_into_sink(
    spark: SparkSession, source: DataFrame, sink_location: str, id_filter: int | None = None,
    source_name: str = "gen_source", sink_name: str | None = None,
) -> DataFrame:
    """Declare ``sink_name`` (a new name by default) ``(id INT, ts BIGINT, vc INT)`` at ``sink_location``, insert the
    source's rows (only ``id = id_filter`` when given) and return the sink's content."""
    source.createOrReplaceTempView(source_name)
    sink_name = sink_name or f"gen_sink_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {sink_name} (id INT, ts BIGINT, vc INT) USING parquet LOCATION '{sink_location}'"
    )
    where = "" if id_filter is None else f" WHERE id = {int(id_filter)}"
    spark.sql(f"INSERT INTO {sink_name} SELECT id, ts, vc FROM {source_name}{where}")
    return spark.sql(f"SELECT id, ts, vc FROM {sink_name}")
