"""Text forms of results: record display strings and UTC time text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.records import display_reading
from tidewater.functions.timefmt import MS_PATTERN, S_PATTERN, utc_text_from_micros, utc_text_from_ms


def format_records(readings: DataFrame) -> DataFrame:
    return readings.select("seq", display_reading().alias("text"))


def format_time(readings: DataFrame) -> DataFrame:
    """Event time at ms and s precision and arrival time at ms precision, in UTC whatever
    the session time zone."""
    return readings.select(
        "seq",
        utc_text_from_ms("ts", MS_PATTERN).alias("event_ms"),
        utc_text_from_ms("ts", S_PATTERN).alias("event_s"),
        utc_text_from_micros(F.unix_micros("arrival_time"), MS_PATTERN).alias("arrival_ms"),
    )
