"""Jobs: each reads its input tables from a folder and returns the result DataFrame.

A job function takes ``(spark, folder)``, where ``folder`` holds one Parquet table per
input name (``readings.parquet`` and so on), and returns a lazily planned DataFrame.
Parameters keep the defaults of the operator they call. Some jobs carry a reference SQL
text (a ``.sql`` file beside this module) that states the same result for DuckDB over the
same tables; the test suite compares both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
