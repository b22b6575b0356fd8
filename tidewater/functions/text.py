"""Word splitting with the semantics of a Java ``String.split(" ")``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column | str) -> Column:
    """Split on the space character U+0020 only.

    Leading and inner empty pieces are kept and trailing empty pieces are dropped, so
    ``'a  b  '`` gives ``['a', '', 'b']``, an empty line gives ``['']`` and a line of only
    spaces gives ``[]``. Tabs and other white space stay inside words. A null line gives null.
    """
    s = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(s, F.lit(" "))
    return (
        F.when(s.isNull(), F.lit(None))
        .when((s != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units, as Java counts it: an emoji counts 2."""
    c = F.col(s) if isinstance(s, str) else s
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
