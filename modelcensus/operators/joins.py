"""A skew-tolerant many-to-one join shared by all jobs, and a Bloom prefilter for joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

KEY_HASH_COL = "_key_hash"

# Maximum Bloom filter size in 64-bit words. Each key sets three bits in a single word.
FILTER_WORDS = 2**19


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Spark broadcasts a side only if it considers it small. Otherwise adaptive query execution
    splits a hot key of ``df``, including the null key, across as many tasks as its size requires.
    That applies only if both sides are shuffled specifically for this join and the next step
    doesn't reuse the partitioning, which rules out most joins adjacent to an aggregation. Adding
    the key's hash as a join key makes the partitioning unique to the join, so both conditions
    always hold.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    left = df.withColumn(KEY_HASH_COL, key_hash)
    right = lookup_df.withColumn(KEY_HASH_COL, key_hash)
    return left.join(right, [KEY_HASH_COL, *join_keys], how).drop(KEY_HASH_COL)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    Use it before an exact join. Only a Bloom filter of bounded size is broadcast. Its false
    positive rate is 5% at five million keys and increases beyond that.
    """
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 18) % FILTER_WORDS
    mask = lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return df.join(broadcast(bloom_filter), may_match, "semi")
