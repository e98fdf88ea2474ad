"""Helpers for reading tables as streams and writing micro-batches to keyed tables."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from modelcensus.sources import files
from modelcensus.sources.registry import Source, open_registry, with_tag_lists
from modelcensus.sources.schemas import TABLES
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import PARTITION_COLUMN, KeyedTable

# Target number of micro-batches per backlog. More are used if a batch would exceed BATCH_BYTES.
BATCHES = 3
BATCH_BYTES = 4 * 2**30

# Target maximum rows per inbox file. One task reads each file, so larger batches use several files.
INBOX_FILE_ROWS = 50_000

# Tables are hash partitioned so that a micro-batch reads only the partitions it affects.
NUM_HASH_PARTITIONS = 16

# Columns that sort each table's rows in arrival order.
ARRIVAL_ORDER = {
    "version_updates": ["received_at", "update_id"],
    "run_fetches": ["fetched_at", "fetch_id"],
    "run_artifacts": ["path", "run_id"],
}

BatchHandler = Callable[[DataFrame, int], object]


class StreamJob:
    """A streaming job's source export and the directory for its checkpoint and tables."""

    def __init__(
        self, spark: SparkSession, source: Source, out: Folder, name: str, batches: int
    ):
        if batches < 1:
            raise ValueError(f"a backlog takes at least one batch, not {batches}")
        self.spark = spark
        self.registry = open_registry(spark, source)
        self.folder = files.join_path(resolve_output_folder(spark, out), name)
        self.batches = batches

    def feed(self, table: str) -> DataFrame:
        """Read an export table as a streaming DataFrame.

        A directory is monitored for new files. A single file or a DataFrame is first staged as
        multiple files in an inbox directory, because a file can't be split across micro-batches.
        """
        if table in self.registry.tables:
            revision = uuid.uuid4().hex
        else:
            revision = files.file_revision(self.spark, self.registry.path(table))
        if revision is None:
            source_dir = self.registry.path(table)
            file_format = self.registry.file_format
            backlog_dir = source_dir
            schema = self.registry.declared_schema(table)
        else:
            source_dir = files.join_path(self.folder, "inbox", table)
            file_format = "parquet"
            backlog_dir = files.join_path(source_dir, revision)
            schema = TABLES[table]
            self._deliver(table, backlog_dir)
        bytes_per_batch = (
            files.get_size_bytes(self.spark, backlog_dir) // self.batches + 1
        )
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=min(bytes_per_batch, BATCH_BYTES),
            recursiveFileLookup=True,
        )
        stream = reader.load(files.escape_glob(source_dir), file_format, schema)
        return with_tag_lists(stream, table)

    def _deliver(self, table: str, staging_dir: str) -> None:
        """Stage a table as Parquet files. Retrying an interrupted write only adds duplicates."""
        if not files.exists(self.spark, files.join_path(staging_dir, "_SUCCESS")):
            df = self.registry.table(table)
            files_per_batch = math.ceil(df.count() / (self.batches * INBOX_FILE_ROWS))
            num_files = self.batches * max(files_per_batch, 1)
            df.repartitionByRange(num_files, *ARRIVAL_ORDER[table]).write.parquet(
                staging_dir, "append"
            )

    def table(
        self, name: str, keys: Sequence[str], schema: StructType | None = None
    ) -> KeyedTable:
        """Return a job table that is upserted by ``keys``, or append-only if ``keys`` is empty."""
        return KeyedTable(self.spark, files.join_path(self.folder, name), keys, schema)

    def run(self, stream: DataFrame, batch_handler: BatchHandler) -> None:
        """Call ``batch_handler`` with the new or updated rows and ID of each available micro-batch.

        On restart, an unfinished batch is replayed with the same rows and ID. If no file has
        arrived yet, the handler receives an empty batch 0 so that the output tables are created.
        """
        checkpoint = files.join_path(self.folder, "checkpoint")
        writer = stream.writeStream.outputMode("update").trigger(availableNow=True)
        query = writer.foreachBatch(batch_handler).start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not files.glob_paths(self.spark, checkpoint, "offsets/*"):
            batch_handler(self.spark.createDataFrame([], stream.schema).limit(0), 0)

    def maintain(
        self, name: str, keys: Sequence[str], aggregates: DataFrame
    ) -> DataFrame:
        """Upsert a streaming aggregation into a table by ``keys`` and return the table's rows."""
        table = self.table(name, keys)
        self.run(aggregates, table.replace_keys)
        return table.read()


def hash_partition(*keys: str) -> Column:
    """Return the partition column computed by hashing the key columns."""
    return pmod(xxhash64(*keys), lit(NUM_HASH_PARTITIONS)).alias(PARTITION_COLUMN)


def collect_partition_ids(df: DataFrame) -> list[int]:
    """Collect the distinct partition IDs in ``df``, at most one per partition directory."""
    return [
        partition_id
        for (partition_id,) in df.select(PARTITION_COLUMN).distinct().collect()
    ]
