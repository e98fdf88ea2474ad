"""Language identification for documents that may mix several languages.

Each language is a multinomial over the hashed byte n-grams of words. A document is a series of
short spans, each written in one language, in unknown proportions. Expectation-maximisation (EM)
estimates those proportions, and a language is added to the document's mixture only if it raises
the likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents", 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelcensus.llm.batches import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    TokenizedTexts,
    chunk_rows,
    flat_bytes,
    remaining_in_row,
    counts_to_offsets,
    row_sums,
    row_indices,
    slices,
    split_words,
    to_numpy,
)
from modelcensus.llm.frames import map_text_batches, sanitize_text

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
SMOOTHING = 0.1

# A model takes half a megabyte per language. More labels than this are rejected as invalid input.
MAX_LANGUAGES = 500

SPAN_WORDS = 6
EM_ITERATIONS = 12

# Each additional language must raise the log likelihood by this factor times log(1 + words).
LANGUAGE_PENALTY = 2.0

MIXTURE_COMPONENT_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(MIXTURE_COMPONENT_TYPE),
    }
)


class LanguageModel(NamedTuple):
    """The log probability of each n-gram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on every ``text`` with a non-null ``lang``, including duplicate rows."""
    labelled_df = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text()
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket long, n double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts = np.zeros((2**BUCKET_BITS, len(languages)))
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["n"].to_numpy()
    # Smooth over observed n-grams, not all buckets, to avoid penalizing low-resource languages.
    denominators = counts.sum(axis=0) + SMOOTHING * counts.any(axis=1).sum()
    return LanguageModel(
        languages, np.log((counts + SMOOTHING) / denominators).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Return each row's doc_id, lang_pred, score and language ``mixture`` by descending ``share``.

    Predictions depend only on the text. ``lang_pred`` is the language with the largest share of
    words, with ties broken by name. ``score`` is that share, discounted by how well a language
    outside the mixture would explain the text. A text that is null or has no letters is ``und``
    with score 0, as is every text if the model has no languages. Empty input returns no rows.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def identify_batch(texts: pa.Array) -> pa.Array:
        words = _extract_alphabetic_words(texts)
        shares = np.zeros((len(texts), max(len(languages), 1)))
        confidence = np.zeros(len(texts))
        nonempty_rows = np.flatnonzero(np.diff(words.offsets))
        if languages and len(nonempty_rows):
            spans = _score_spans(
                words._replace(offsets=np.unique(words.offsets)),
                broadcast_log_probs.value,
            )
            shares[nonempty_rows], confidence[nonempty_rows] = _select_languages(
                spans, penalty
            )
        return _build_result_array(shares, confidence, languages)

    max_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // max(len(languages), 1))
    prediction = map_text_batches(identify_batch, RESULT_TYPE, max_bytes).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def _extract_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, offsets = split_words(texts.cast(pa.string()))
    has_letter = to_numpy(pc.match_substring_regex(vocabulary, r"\pL"))[codes]
    padded = pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ")
    return TokenizedTexts(
        padded, codes[has_letter], counts_to_offsets(row_sums(has_letter, offsets))
    )


def _hash_ngrams(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per order, the bucket of the n-gram at each byte and whether it fits in its word."""
    remaining_bytes = remaining_in_row(offsets)
    ngrams = np.ones(len(data), np.uint64)
    for step in range(MAX_NGRAM_ORDER):
        ngrams = ngrams << np.uint64(8) | np.roll(data, -step)
        yield (ngrams * GOLDEN_GAMMA >> np.uint64(64 - BUCKET_BITS)).view(
            np.int64
        ), remaining_bytes > step


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(2**BUCKET_BITS))
    for batch in slices(batches, max_bytes=2 * SLICE_BYTES):
        for lang in batch["lang"].unique():
            words = _extract_alphabetic_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            data, offsets = flat_bytes(words.vocabulary)
            frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))[
                row_indices(offsets)
            ]
            for buckets, in_word in _hash_ngrams(data, offsets):
                totals[lang.as_py()] += np.bincount(
                    buckets, frequencies * in_word, 2**BUCKET_BITS
                )
    for lang, counts in totals.items():
        used_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(used_buckets)),
                "bucket": used_buckets,
                "n": counts[used_buckets],
            }
        )


class _Spans(NamedTuple):
    """Per-span word counts and relative language likelihoods for a batch of texts."""

    likelihood: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    def of(self, text_mask: np.ndarray) -> "_Spans":
        counts = np.diff(self.offsets)
        span_mask = np.repeat(text_mask, counts)
        return _Spans(
            self.likelihood[span_mask],
            self.words[span_mask],
            counts_to_offsets(counts[text_mask]),
        )


def _score_spans(words: TokenizedTexts, log_probs: np.ndarray) -> _Spans:
    data, offsets = flat_bytes(words.vocabulary)
    byte_scores = sum(
        log_probs.take(buckets, axis=0) * in_word[:, None]
        for buckets, in_word in _hash_ngrams(data, offsets)
    )
    # All n-gram orders cover the same bytes, so their scores are averaged instead of summed.
    word_scores = row_sums(byte_scores, offsets) / MAX_NGRAM_ORDER
    bounds, span_offsets = chunk_rows(words.offsets, SPAN_WORDS)
    span_scores = row_sums(word_scores.take(words.codes, axis=0), bounds).astype(
        np.float64
    )
    # Clip so that every language has a nonzero likelihood and all logarithms stay finite.
    relative_likelihood = np.exp(
        np.maximum(span_scores - span_scores.max(axis=1, keepdims=True), -300)
    )
    return _Spans(relative_likelihood, np.diff(bounds), span_offsets)


def _estimate_shares(
    spans: _Spans, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's word shares over its ``allowed`` languages, and its log likelihood."""
    span_counts = np.diff(spans.offsets)
    proportions = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_ITERATIONS):
        responsibility = spans.likelihood * np.repeat(proportions, span_counts, axis=0)
        evidence = np.einsum("ij->i", responsibility)
        responsibility /= evidence[:, None]
        proportions = row_sums(responsibility, spans.offsets) / span_counts[:, None]
    word_counts = row_sums(responsibility * spans.words[:, None], spans.offsets)
    return word_counts / word_counts.sum(axis=1, keepdims=True), row_sums(
        np.log(evidence), spans.offsets
    )


def _select_languages(spans: _Spans, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Greedily add languages by full-mixture share while the likelihood gain exceeds the penalty."""
    monolingual_scores = row_sums(np.log(spans.likelihood), spans.offsets)
    full_shares, _ = _estimate_shares(spans, np.ones(monolingual_scores.shape, bool))
    ranks = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
    min_gain = penalty * np.log1p(row_sums(spans.words, spans.offsets))
    shares = (ranks == 0).astype(float)
    best_scores = monolingual_scores[ranks == 0]
    active_rows = np.arange(len(monolingual_scores))
    for num_languages in range(2, monolingual_scores.shape[1] + 1):
        new_shares, new_scores = _estimate_shares(
            spans, ranks[active_rows] < num_languages
        )
        improved = new_scores - min_gain[active_rows] > best_scores[active_rows]
        active_rows = active_rows[improved]
        spans = spans.of(improved)
        shares[active_rows], best_scores[active_rows] = (
            new_shares[improved],
            new_scores[improved],
        )
        if not len(active_rows):
            break
    primary_scores = np.take_along_axis(
        monolingual_scores, shares.argmax(axis=1)[:, None], axis=1
    )
    excluded_log_odds = np.logaddexp.reduce(
        np.where(shares == 0, monolingual_scores - primary_scores, -np.inf), axis=1
    )
    return shares, np.exp(-np.logaddexp(0, excluded_log_odds))


def _build_result_array(
    shares: np.ndarray, confidence: np.ndarray, languages: list[str]
) -> pa.Array:
    labels = pa.array([*languages, UNDETERMINED])
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    present = shares > 0
    components = [labels.take(order[present]), shares[present]]
    mixture = pa.ListArray.from_arrays(
        counts_to_offsets(present.sum(axis=1)),
        pa.StructArray.from_arrays(components, fields=list(MIXTURE_COMPONENT_TYPE)),
    )
    lang_pred = labels.take(np.where(present[:, 0], order[:, 0], len(languages)))
    columns = [lang_pred, shares[:, 0] * confidence, mixture]
    return pa.StructArray.from_arrays(columns, fields=list(RESULT_TYPE))
