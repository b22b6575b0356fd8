"""Files on the storage that all nodes share, opened from Python code in tasks.

A location is a local path or a URI that pyarrow can open (``file:``, ``s3:``, ``gs:``,
``hdfs:``). Spark writes single-slash local URIs (``file:/data``); they are accepted too.
"""

from __future__ import annotations

import re

from pyarrow import fs


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``location`` and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))
