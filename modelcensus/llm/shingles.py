"""Build word shingle sets from texts and count the shingles unique to each set.

Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from modelcensus.llm.batches import (
    to_binary_array,
    flat_bytes,
    mix64,
    counts_to_offsets,
    run_start_mask,
    slices,
    split_words,
    to_numpy,
    window_hashes,
)
from modelcensus.llm.frames import map_text_batches, sanitize_text
from modelcensus.session import shuffle_partitions

# Target number of shingles per UDF call. Each call makes several passes to keep hash tables small.
SHINGLES_PER_BUCKET = 2_000_000
NUM_PASSES = 4

SET_FIELDS = {"node": pa.int64(), "size": pa.int64(), "shingles": pa.list_(pa.int64())}
PACKED_BATCH_SCHEMA = "bucket long, nodes binary, numbers binary"


class ShingleSets(NamedTuple):
    """Sorted, distinct ``shingles`` per text, with each set's hash in ``nodes``."""

    nodes: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build ASCII-lowercased shingles of ``width`` words. A shorter text yields one shingle."""
    words = split_words(texts)
    words = words._replace(vocabulary=pc.ascii_lower(words.vocabulary))
    hashes = mix64(window_hashes(words.hashes(), words.offsets, width)).view(np.int64)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        sorted_hashes = np.sort(
            hashes[start : min(max(stop - width + 1, start + 1), stop)]
        )
        sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    nodes = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)
    return ShingleSets(
        nodes, np.concatenate(sets), counts_to_offsets([len(s) for s in sets])
    )


def shingle_set_column(width: int, *fields: str) -> Column:
    """Return a struct column with the requested ``SET_FIELDS`` computed from ``text``."""

    def compute_fields(texts: pa.Array) -> pa.Array:
        nodes, shingles, offsets = build_shingle_sets(texts, width)
        shingle_lists = pa.ListArray.from_arrays(offsets, shingles)
        columns = {"node": nodes, "size": np.diff(offsets), "shingles": shingle_lists}
        return pa.StructArray.from_arrays([columns[name] for name in fields], fields)

    return map_text_batches(
        compute_fields, pa.struct({name: SET_FIELDS[name] for name in fields})
    )


def count_private_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return a lower bound per ``node`` on its ``private`` shingles, those found in no other set.

    ``total_shingles`` is the approximate shingle count across all documents. Shingles are shuffled
    as 32-bit hashes packed by bucket; a collision only causes an undercount. Each batch emits a
    shingle once, so even one that occurs in every document doesn't skew its bucket.
    """
    num_buckets = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            nodes, shingles, offsets = build_shingle_sets(batch["text"], width)
            shingles, owners = _find_unique_owners(
                shingles, np.repeat(nodes, np.diff(offsets))
            )
            yield _pack_by_bucket(
                (shingles >> 32) % num_buckets, owners, shingles.astype(np.int32)
            )

    def count_by_owner(packed: pa.Table) -> pa.Table:
        owners, shingles = _unpack_batches(packed)
        pass_masks = (shingles % NUM_PASSES == i for i in range(NUM_PASSES))
        owners = np.concatenate(
            [
                _find_unique_owners(shingles[mask], owners[mask])[1]
                for mask in pass_masks
            ]
        )
        nodes, counts = np.unique(owners[owners != 0], return_counts=True)
        return pa.table(
            _pack_by_bucket(nodes % num_buckets, nodes, counts.astype(np.int32))
        )

    def sum_counts(packed: pa.Table) -> pa.Table:
        nodes, counts = _unpack_batches(packed)
        grouped = pa.table({"node": nodes, "n": counts}).group_by(
            "node", use_threads=False
        )
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "private"})

    packed_shingles = docs.select(sanitize_text()).mapInArrow(
        emit_shingles, PACKED_BATCH_SCHEMA
    )
    partial_counts = _group_by_bucket(packed_shingles, num_buckets).applyInArrow(
        count_by_owner, PACKED_BATCH_SCHEMA
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "node long, private long"
    )


def _group_by_bucket(packed: DataFrame, num_buckets: int):
    df = packed.withColumn("bucket", col("bucket").cast("int"))
    return df.repartitionById(num_buckets, "bucket").groupBy("bucket")


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in first-seen order, each with its owner, or 0 if shared."""
    encoded = pc.dictionary_encode(pa.array(shingles))
    codes = encoded.indices.to_numpy()
    unique_owners = np.zeros(len(encoded.dictionary), np.int64)
    unique_owners[codes] = owners
    unique_owners[codes[unique_owners[codes] != owners]] = 0
    return encoded.dictionary.to_numpy(), unique_owners


def _pack_by_bucket(
    buckets: np.ndarray, nodes: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    order = to_numpy(pc.sort_indices(buckets))
    buckets = buckets[order]
    offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
    packed = [to_binary_array(column[order], offsets) for column in (nodes, values)]
    return pa.record_batch(
        [buckets[offsets[:-1]], *packed], ["bucket", "nodes", "numbers"]
    )


def _unpack_batches(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    columns = (packed[name].combine_chunks() for name in ("nodes", "numbers"))
    (nodes, _), (values, _) = map(flat_bytes, columns)
    return nodes.view(np.int64), values.view(np.int32)
