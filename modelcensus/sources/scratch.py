"""Scratch space on shared storage, where intermediate results survive executor loss."""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from modelcensus.session import is_local
from modelcensus.sources.files import join_path, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Folder = str | os.PathLike | None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelcensus-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_folder = f"modelcensus-{spark.sparkContext.applicationId}"
    return join_path(
        get_shared_folder(spark), app_folder, f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, out: Folder) -> str:
    """Return a job's output folder: ``out`` if provided, otherwise a new scratch path."""
    return new_scratch_path(spark, "output") if out is None else os.fspath(out)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, using ``spark`` or its own session.

    This truncates the lineage, so losing an executor reruns one task rather than all upstream work.
    Unlike a checkpoint, it also gives the optimizer accurate sizes and allows column pruning.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
