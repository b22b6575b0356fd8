"""Display text of records, the text form of results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_text(c: Column | str, null_text: str = "") -> Column:
    """Decimal or string text of a field; a null becomes ``null_text``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(null_text))


def display_reading(id_col: str = "sensor_id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """``WaterSensor{id='…', ts=…, vc=…}`` with null fields written as ``null``."""
    return F.concat(
        F.lit("WaterSensor{id='"),
        field_text(id_col, "null"),
        F.lit("', ts="),
        field_text(ts_col, "null"),
        F.lit(", vc="),
        field_text(vc_col, "null"),
        F.lit("}"),
    )


def reading_line(id_col: str = "sensor_id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """``id,ts,vc`` with an empty field for a null, the line format of readings."""
    return F.concat_ws(",", field_text(id_col), field_text(ts_col), field_text(vc_col))
