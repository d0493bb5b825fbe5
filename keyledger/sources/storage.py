"""Shared storage for jobs: where intermediate and versioned tables live.

Jobs write to the folder that the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster), never to a machine-local folder of
their own choosing.  Each run takes a fresh sub-folder, so a job never has
to remove anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class StorageNotConfiguredError(RuntimeError):
    """No shared folder for job output was configured on the session."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfiguredError(
            "set spark.checkpoint.dir to a shared folder before running keyledger jobs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/keyledger/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back.

    This cuts the lineage of long plans (a replayed merge reads its target
    several times) and leaves a table that survives the loss of executors.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
