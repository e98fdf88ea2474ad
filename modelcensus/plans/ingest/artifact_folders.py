"""Ingest model documents from an artifact store."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from modelcensus.functions.values import named
from modelcensus.sources.artifact_tree import read_artifact_tree, list_run_folders
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import publish


def artifact_folder_scan(
    spark: SparkSession,
    root: str | os.PathLike,
    *,
    run_ids: DataFrame | None = None,
    out: Folder = None,
) -> DataFrame:
    """Load each run's manifest and feature spec from a folder tree without reading other files.

    Writes the ``run_artifacts`` table to ``out`` and returns each file's size and checksum.
    On a mounted file system, run folders are discovered by listing ``root``. For other stores,
    pass ``run_ids``: any DataFrame with a ``run_id`` column, such as the versions table.
    """
    root = os.fspath(root)
    run_folders = (
        list_run_folders(spark, root)
        if run_ids is None
        else run_ids.select("run_id").distinct()
    )
    artifacts = publish(
        read_artifact_tree(root, run_folders),
        resolve_output_folder(spark, out),
        "run_artifacts",
    )
    metadata_columns = named(
        size_bytes=length("content").cast("long"), sha256=sha2("content", 256)
    )
    return artifacts.select("run_id", "path", *metadata_columns)
