"""Column expressions: text splitting, string hashing, time conversion and display text.

All are built from Spark SQL functions, so they run inside the JVM and keep whole-stage
code generation where Spark supports it.
"""

from tidewater.functions.hashing import string_hash, string_hash_sql
from tidewater.functions.text import split_words, utf16_length
from tidewater.functions.timefmt import (
    epoch_ms_to_timestamp,
    floor_to,
    utc_day,
    utc_text_from_micros,
    utc_text_from_ms,
)
from tidewater.functions.records import (
    display_reading,
    field_text,
    reading_line,
)

__all__ = [
    "display_reading",
    "epoch_ms_to_timestamp",
    "field_text",
    "floor_to",
    "reading_line",
    "split_words",
    "string_hash",
    "string_hash_sql",
    "utc_day",
    "utc_text_from_micros",
    "utc_text_from_ms",
    "utf16_length",
]
