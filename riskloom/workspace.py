"""Shared scratch storage that is accessible to all executors and survives executor loss.

Each Spark application gets one directory under `spark.checkpoint.dir`. Lazily evaluated results may
read from it until the application ends, so nothing is deleted here; use the storage system's
retention policy to expire the directories of finished applications.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the workspace."""
    return f"{shared_root(spark)}/riskloom-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a Parquet table in the workspace and read it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so a join broadcasts it only when it really is small.
    """
    path = new_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
