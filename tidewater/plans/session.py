"""Session-level helpers: shared work folders and time-zone independence."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Folders made for local sessions that name no shared folder, by application id.
_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path, so it is read from the session.
    Only a local-mode session without the setting gets a fresh private folder, which this
    module remembers so that later calls in the same application agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        context = spark.sparkContext
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = _LOCAL_DIRS.get(context.applicationId)
        if path is None:
            path = _LOCAL_DIRS[context.applicationId] = tempfile.mkdtemp(prefix="tidewater-")
            context.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_parent(path: str) -> None:
    """Create the parent of a local path (remote stores need no folders)."""
    if is_local_path(path):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)


def written(df, name: str, partition_by: tuple[str, ...] = ()):
    """Write ``df`` as a Parquet table in a new shared folder and return it read back.

    Reading the written table back also cuts the lineage: later steps start from files
    in shared storage, not from a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
