"""Read model documents from an artifact store laid out as ``<root>/<run_id>/<path>``.

Spark's file source would first list every file in the tree, including weights and checkpoints,
and hold that listing on the driver. Instead, each task opens only the known paths for its runs.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from modelcensus.session import shuffle_partitions
from modelcensus.sources.files import resolve_arrow_path
from modelcensus.sources.schemas import RUN_ARTIFACTS
from modelcensus.vocabulary import DOCUMENT_PATHS

# Each listing task scans the whole directory, so more tasks would only add file server load.
MAX_LISTING_TASKS = 16
PAGE_NAMES = 10_000


def list_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the names of the immediate subfolders of ``root`` in a ``run_id`` column.

    On a mounted file system, several tasks scan the directory. Each handles its own hash bucket
    of names and yields them in pages, holding at most one page in memory. Arrow can't paginate
    listings of other file systems, so callers must supply the run ids for those instead.
    """
    file_system, base = resolve_arrow_path(spark, root)
    if not isinstance(file_system, fs.LocalFileSystem):
        raise ValueError(f"{root} can't be listed page by page; name the runs to read")
    num_tasks = min(shuffle_partitions(spark), MAX_LISTING_TASKS)
    page_size = PAGE_NAMES

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = {bucket for batch in batches for bucket in batch["id"].to_pylist()}
        with os.scandir(os.fsencode(base)) as entries:
            names = (
                e.name
                for e in entries
                if zlib.crc32(e.name) % num_tasks in buckets and e.is_dir()
            )
            while page := list(islice(names, page_size)):
                yield pa.record_batch(
                    {"run_id": [name.decode(errors="replace") for name in page]}
                )

    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        list_folders, "run_id string"
    )


def read_artifact_tree(root: str, run_ids: DataFrame) -> DataFrame:
    """Read the non-empty manifests and feature specs of the given runs into an artifacts table.

    ``run_ids`` must already be deduplicated.
    """
    spark = run_ids.sparkSession
    file_system, base = resolve_arrow_path(spark, root)
    schema = to_arrow_schema(RUN_ARTIFACTS)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                (run, path) for run in batch[0].to_pylist() for path in DOCUMENT_PATHS
            ]
            files = file_system.get_file_info(
                [f"{base}/{run}/{path}" for run, path in candidates]
            )
            rows = []
            for (run, path), file in zip(candidates, files, strict=True):
                if file.is_file and file.size:
                    with file_system.open_input_file(file.path) as stream:
                        rows.append(
                            {"run_id": run, "path": path, "content": stream.read()}
                        )
            yield pa.RecordBatch.from_pylist(rows, schema)

    # Drop ids that aren't plain folder names to prevent path traversal outside the root.
    valid_ids = run_ids.select("run_id").where(
        r"run_id NOT RLIKE '\\A\\.{0,2}\\z|[/\\x00]'"
    )
    # The ids are tiny relative to the I/O they trigger, so set the partition count explicitly.
    num_partitions = shuffle_partitions(spark)
    return valid_ids.repartition(num_partitions, "run_id").mapInArrow(
        read_documents, RUN_ARTIFACTS
    )
