"""Select documents that resemble a target corpus using importance resampling.

Two generative models are fitted on hashed unigram and bigram counts, one on the target corpus and
one on the raw corpus. Their likelihood ratio is each document's importance weight. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in proportion
to their weights (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, when, xxhash64

from modelcensus.functions.values import named
from modelcensus.llm.batches import (
    remaining_in_row,
    row_sums,
    slices,
    split_words,
    window_hashes,
)
from modelcensus.llm.frames import (
    map_text_batches,
    rank_within_groups,
    row_key,
    sanitize_text,
)
from modelcensus.sources.scratch import materialize

# Hash buckets per model, independent of corpus size.
NUM_BUCKETS = 2**16

# Average pseudocount per bucket, used to smooth the target model toward the raw model.
PRIOR_PER_BUCKET = 1.0

WEIGHT_TYPE = pa.struct({"n_words": pa.int64(), "log_weight": pa.float64()})


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    *,
    seed: int = 0,
    buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return doc_id, n_words, log_weight, zero-based ``draw`` order and ``selected`` for each row.

    The first ``share`` of the draws, rounded to a whole row count, is selected. Noise is derived
    from the seed, ``doc_id`` and text, so task retries are deterministic. Texts that are null or
    have no words get log weight 0 and are drawn last. Duplicate rows get consecutive draws. An empty
    target gives a uniform sample, empty input returns no rows, and other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    ratios = log_ratios(count_ngrams(target, buckets), count_ngrams(docs, buckets))
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    def compute_weights(texts: pa.Array) -> pa.Array:
        unigrams, bigrams, has_bigram, offsets = _hash_ngrams(texts, buckets)
        weights = row_sums(
            model.value[unigrams] + model.value[bigrams] * has_bigram, offsets
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), weights], fields=list(WEIGHT_TYPE)
        )

    weighted = docs.select(
        "doc_id",
        row_key(),
        map_text_batches(compute_weights, WEIGHT_TYPE).alias("weight"),
    )
    weighted = materialize(weighted.select("doc_id", "row_key", "weight.*"))
    uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / 2**52
    gumbel_score = col("log_weight") - log(-log(uniform))
    sort_key = when(col("n_words") > 0, -gumbel_score).otherwise(float("inf"))
    ranked = rank_within_groups(
        weighted.withColumn("order", sort_key), [], ["order", "row_key"]
    )
    selection_columns = named(
        draw="rank", selected=col("rank") < round(share * weighted.count())
    )
    return ranked.select("doc_id", "n_words", "log_weight", *selection_columns)


def count_ngrams(docs: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            unigrams, bigrams, has_bigram, _ = _hash_ngrams(batch["text"], buckets)
            counts += np.bincount(
                np.append(unigrams, bigrams[has_bigram]), minlength=buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw corpus probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_target = target_counts + PRIOR_PER_BUCKET * len(raw_probs) * raw_probs
    return np.log(smoothed_target / smoothed_target.sum() / raw_probs)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, ...]:
    """Return unigram buckets, bigram buckets, a mask of words that start a bigram, and offsets."""
    words = split_words(texts)
    hashes = words.hashes()
    unigrams, bigrams = (
        ((ngram_hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
            np.int64
        )
        for ngram_hashes in (hashes, window_hashes(hashes, words.offsets, 2))
    )
    return unigrams, bigrams, remaining_in_row(words.offsets) > 1, words.offsets
