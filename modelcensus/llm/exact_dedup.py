"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

Each text is keyed by its 64-bit hash. The directory maps a key's leading bits to a bucket, so each
bucket covers a key range (Fagin et al., "Extendible Hashing", 1979). The directory doubles,
splitting only oversized buckets, until each bucket fits in one task. That task chains texts with
the same key, resolves collisions by comparing bytes and writes the bucket's file.

Splitting cannot fix skew from a hot key with many duplicates. Its rows are salted across overflow
pages, each with its own partition, and only their chain heads are compared afterwards.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from modelcensus.functions.values import named
from modelcensus.llm.frames import broadcast_if_small, deduplicate_by_group, row_key
from modelcensus.operators.joins import lookup_join
from modelcensus.session import shuffle_partitions
from modelcensus.sources.files import join_path
from modelcensus.sources.scratch import Folder, materialize, resolve_output_folder
from modelcensus.sources.tables import StoredTable, publish

BUCKET_BYTES = 64 * 2**20

# Per-entry overhead, excluding the text.
ENTRY_BYTES = 64

# Matches whitespace runs other than a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


class HashIndex:
    """An index stored as ``directory`` and ``buckets`` tables in a folder shared by all executors.

    Texts are compared byte for byte after collapsing each whitespace run to one space. Null is
    treated as empty. Only ``doc_id`` and ``text`` are read. Empty input produces an empty index.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.directory = StoredTable(spark, join_path(folder, "directory")).read()
        self.entries = StoredTable(spark, join_path(folder, "buckets")).read()

    @staticmethod
    def key(text: Column) -> Column:
        """Hash a text. Collisions affect performance but not correctness."""
        return xxhash64(text)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: Folder = None, bucket_bytes: int = BUCKET_BYTES
    ) -> "HashIndex":
        """Index all documents in ``folder``, defaulting to a new folder on shared storage."""
        spark = docs.sparkSession
        folder = resolve_output_folder(spark, folder)
        keyed_docs = cls._keyed(docs)
        key_bytes = F.sum(octet_length("text") + ENTRY_BYTES).alias("load")
        key_sizes = materialize(keyed_docs.groupBy("key").agg(key_bytes))
        total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 1
        capacity = min(
            bucket_bytes, math.ceil(2 * total_bytes / shuffle_partitions(spark))
        )
        is_hot_key = col("load") > capacity / 4
        depth = max(math.ceil(math.log2(total_bytes / capacity)), 1)
        directory, depth = _grow_directory(
            key_sizes.filter(~is_hot_key), capacity, depth
        )
        directory = publish(directory, folder, "directory")

        pages_per_key = ceil(col("load") / (capacity / 2)).alias("pages")
        hot_keys = materialize(
            key_sizes.filter(is_hot_key).select("key", pages_per_key)
        )
        page_count = hot_keys.agg(F.sum("pages")).first()[0] or 1
        salt = pmod(xxhash64("doc_id", spark_partition_id()), col("pages"))
        page = (pmod("key", lit(page_count)) + salt) % page_count
        partition_id = coalesce(2**depth + page, col("bucket")).cast("int")
        bucketed = lookup_join(
            _with_bucket(keyed_docs, directory, depth),
            broadcast_if_small(hot_keys),
            "key",
        )
        partitioned = bucketed.withColumn("owner", partition_id).repartitionById(
            2**depth + page_count, "owner"
        )
        publish(_build_collision_chains(partitioned), folder, "buckets")
        return cls(spark, folder)

    @classmethod
    def _keyed(cls, docs: DataFrame) -> DataFrame:
        text = regexp_replace(
            coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
        ).alias("text")
        return docs.select("doc_id", row_key(), text).withColumn(
            "key", cls.key(col("text"))
        )

    def verdicts(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, text_sha256 and row_key for each indexed row.

        Exactly one row per group of equal texts is marked ``kept``: the one with the smallest
        ``doc_id``, nulls last. If that row is duplicated, only one copy is marked.
        """
        overflow = self.entries.filter("overflows")
        chain_heads = overflow.filter("kept")
        first_owner = min_by("owner", struct(isnull("doc_id"), "doc_id", "owner"))
        aggregates = named(
            keep_id=F.min("keep_id"), group_size=F.sum("group_size"), first=first_owner
        )
        join_keys = ["owner", "key", "link"]
        merged = lookup_join(
            chain_heads.select(*join_keys, "text"),
            chain_heads.groupBy("text").agg(*aggregates),
            "text",
        )
        resolved = lookup_join(
            overflow.drop("keep_id", "group_size"), merged.drop("text"), join_keys
        )
        resolved = resolved.withColumn(
            "kept", col("kept") & (col("owner") == col("first"))
        )
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key"]
        return (
            self.entries.filter("NOT overflows")
            .select(columns)
            .union(resolved.select(columns))
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up documents in the index, returning doc_id, an ``indexed`` flag and keep_id."""
        (depth,) = self.directory.agg(F.max("depth")).first()
        join_keys = ["bucket", "key", "text"]
        indexed = self.entries.filter("kept").groupBy(join_keys)
        indexed = indexed.agg(*named(keep_id=F.min("keep_id"), found=lit(True)))
        matched = lookup_join(
            _with_bucket(self._keyed(docs), self.directory, depth), indexed, join_keys
        )
        return matched.select("doc_id", isnotnull("found").alias("indexed"), "keep_id")


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth).alias("slot")


def _with_bucket(df: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    return lookup_join(
        df.select("*", _directory_slot(depth)), broadcast_if_small(directory), "slot"
    )


def _grow_directory(
    key_sizes: DataFrame, capacity: int, depth: int
) -> tuple[DataFrame, int]:
    """Double the directory until all buckets fit ``capacity``. Return it with its global depth.

    Each ``slot`` maps to a ``bucket``, identified by its first slot, and its local ``depth``.
    """
    slots = key_sizes.sparkSession.range(2**depth)
    directory = slots.select(named(slot="id", bucket="id", depth=lit(depth)))
    while True:
        slot_sizes = key_sizes.groupBy(_directory_slot(depth)).agg(
            F.sum("load").alias("load")
        )
        # Buckets left unsplit are within capacity, so an oversized bucket is always a single slot.
        oversized = slot_sizes.filter(col("load") > capacity)
        if oversized.isEmpty():
            return directory, depth
        child_slots = explode(array(2 * col("slot"), 2 * col("slot") + 1)).alias("half")
        needs_split = isnotnull("load")
        child_columns = named(
            slot="half",
            bucket=when(needs_split, col("half")).otherwise(2 * col("bucket")),
            depth=col("depth") + needs_split.cast("int"),
        )
        directory = (
            directory.join(oversized, "slot", "left")
            .select("*", child_slots)
            .select(child_columns)
        )
        directory = materialize(directory)
        depth = depth + 1


def _build_collision_chains(partitioned: DataFrame) -> DataFrame:
    """Build one index entry per row.

    ``link`` numbers the distinct texts of a key. Only the first row of each stores the text.
    """
    key_window = Window.partitionBy("owner", "key").orderBy("text")
    text_window = Window.partitionBy("owner", "key", "text").orderBy(
        asc_nulls_last("doc_id")
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = partitioned.withColumns(
        {
            "kept": row_number().over(text_window) == 1,
            "keep_id": F.min("doc_id").over(unbounded_window),
            "group_size": count("*").over(unbounded_window),
        }
    )
    return flagged.withColumn("link", dense_rank().over(key_window)).select(
        *(
            "bucket",
            "owner",
            "key",
            "link",
            "doc_id",
            "row_key",
            "keep_id",
            "group_size",
            "kept",
        ),
        *named(
            overflows=isnotnull("pages"),
            text_sha256=sha2("text", 256),
            text=when(col("kept"), col("text")),
        ),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``HashIndex.verdicts``, preserving all columns and original text."""
    duplicates = HashIndex.build(docs).verdicts().filter("group_size > 1")
    return deduplicate_by_group(
        docs, duplicates.withColumnRenamed("text_sha256", "group")
    )
