"""Relational database output through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def jdbc_rows(readings: DataFrame) -> DataFrame:
    """Rows as bound to the insert: ``id = sensor_id``, ``ts``, ``vc`` as decimal text."""
    return readings.select(F.col("sensor_id").alias("id"), "ts", F.col("vc").cast("string").alias("vc"))


def write_jdbc(
    rows: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
    batch_size: int = 5, driver: str | None = None,
) -> None:
    """Append rows with plain inserts, flushed every ``batch_size`` rows and at the end of
    each task. Connection settings are arguments; nothing is de-duplicated."""
    w = rows.write.mode("append").option("batchsize", batch_size)
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    w.jdbc(url, table, properties=props)


def stream_jdbc(rows: DataFrame, url: str, table: str, checkpoint: str, **kwargs):
    """The streaming form: each micro-batch is appended through :func:`write_jdbc`."""
    return (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: write_jdbc(batch, url, table, **kwargs))
        .start()
    )
