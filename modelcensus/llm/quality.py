"""Quality rules with adaptive thresholds per language and source.

Typical word length and symbol ratio differ between, say, German legal text and English code. Each
signal therefore gets a quantile sketch per language and source, and a document is rejected if it
falls outside its group's interquartile range (IQR) outlier bounds. Unlike a fixed percentile
cutoff, this rejects nothing from a clean group and is robust until 25% of a group shares a defect.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from modelcensus.functions.values import named
from modelcensus.llm import sketches
from modelcensus.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    remaining_in_row,
    mix64,
    row_sums,
    row_indices,
    split_words,
    to_numpy,
    window_hashes,
)
from modelcensus.llm.frames import broadcast_if_small, map_text_batches
from modelcensus.operators.joins import lookup_join
from modelcensus.sources.scratch import materialize

# Fixed thresholds for the base rules, which apply to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

SYMBOL_PATTERN = r"[#*$%&|<>]"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
COUNT_COLUMNS = (
    *BASE_COUNT_COLUMNS,
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_stutters",
)

# Outlier bounds (Tukey fences) lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0

# Smaller groups fall back to language-level thresholds, then to corpus-level thresholds.
MIN_GROUP_SIZE = 50


class QualityRule(NamedTuple):
    """A rule on the ratio of two counts. ``min_spread`` is the minimum IQR used for its bounds."""

    part: str
    whole: str
    min_spread: float
    two_sided: bool = False


QUALITY_RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.75, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.04),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.15),
    "capitals": QualityRule("n_capital_words", "n_words", 0.08),
    "letterless_words": QualityRule("n_letterless_words", "n_words", 0.08),
    "stutters": QualityRule("n_stutters", "n_words", 0.06),
}


def evaluate_quality(
    docs: DataFrame,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return doc_id, ``BASE_COUNT_COLUMNS``, base_failed, kept and broken_rules for each row.

    ``broken_rules`` lists the names of the violated rules. Null text has no words and fails the
    base rules. A null ``lang`` or ``source`` is a regular grouping value, duplicate rows are
    counted and evaluated individually, and bounds are inclusive. Other columns are ignored, and
    empty input returns no rows.
    """
    metrics = materialize(_compute_metrics(docs, "doc_id"))
    evaluated = _apply_rules(
        metrics, _compute_thresholds(metrics, iqr_multiplier, min_group_size)
    )
    return evaluated.select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def filter_by_quality(
    docs: DataFrame,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    Metrics are computed twice to avoid shuffling the text in a join with the evaluation results.
    """
    thresholds = _compute_thresholds(
        _compute_metrics(docs), iqr_multiplier, min_group_size
    )
    evaluated = _apply_rules(
        _compute_metrics(docs, struct("*").alias("row")), thresholds
    )
    return evaluated.filter("kept").select("row.*")


def _compute_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    counts = map_text_batches(
        _compute_text_counts, pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64()))
    )
    group = array(col("lang").cast("string"), col("source").cast("string"))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    df = docs.select(*passthrough_cols, *named(group=group, counts=counts)).select(
        "*", "counts.*"
    )
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return df.drop("counts").withColumn("base_failed", base_failed)


def _quality_signals() -> Column:
    ratios = [try_divide(rule.part, rule.whole) for rule in QUALITY_RULES.values()]
    return map_from_arrays(lit(list(QUALITY_RULES)), array(*ratios))


def _compute_thresholds(
    metrics: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    """Compute rule bounds (``fences``) per ``group`` from documents that pass the base rules."""
    signals = metrics.filter("NOT base_failed")
    signals = signals.select(
        "group", explode(_quality_signals()).alias("rule", "value")
    )
    group_sketches = materialize(
        sketches.build_sketches(signals, ["group", "rule"], "value")
    )
    scope = explode(array(*(F.slice("group", 1, n) for n in range(3)))).alias("scope")
    keys = ["scope", "rule"]
    merged = sketches.merge(group_sketches.select("*", scope), keys)
    quartiles = sketches.estimate_quantiles(merged, keys, lower=0.25, upper=0.75)
    quartiles = quartiles.filter(
        (col("count") >= min_group_size) | (size("scope") == 0)
    )

    def get_rule_setting(name: str) -> Column:
        settings = [getattr(rule, name) for rule in QUALITY_RULES.values()]
        return map_from_arrays(lit(list(QUALITY_RULES)), lit(settings))[col("rule")]

    margin = iqr_multiplier * greatest(
        col("upper") - col("lower"), get_rule_setting("min_spread")
    )
    low = when(get_rule_setting("two_sided"), col("lower") - margin).otherwise(0.0)
    bounds = struct("rule", *named(low=low, high=col("upper") + margin))
    group_scopes = group_sketches.select("group", "rule").distinct().select("*", scope)
    candidates = lookup_join(group_scopes, quartiles, keys, "inner").groupBy(
        "group", "rule"
    )
    most_specific = candidates.agg(max_by(bounds, size("scope")).alias("fence"))
    group_bounds = sort_array(collect_list("fence")).alias("fences")
    return materialize(most_specific.groupBy("group").agg(group_bounds))


def _apply_rules(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    violations = F.filter(
        "fences", lambda x: ~_quality_signals()[x["rule"]].between(x["low"], x["high"])
    )
    broken_rules = coalesce(violations["rule"], array())
    df = lookup_join(metrics, broadcast_if_small(thresholds), "group")
    df = df.withColumn("broken_rules", broken_rules)
    return df.withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    """Compute ``COUNT_COLUMNS`` for each text, evaluating word features once per distinct word."""
    words = split_words(texts)
    vocabulary, codes, offsets = words

    def sum_per_text(per_word: pa.Array) -> np.ndarray:
        return row_sums(to_numpy(per_word)[codes], offsets)

    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": np.diff(offsets),
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": row_sums(_in_repeated_window(words), offsets),
        "n_lines": n_lines,
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_stutters": row_sums(
            (codes == np.roll(codes, -1)) & (remaining_in_row(offsets) > 1), offsets
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = pc.dictionary_encode(lines.flatten()).indices.filter(has_word).to_numpy()
    distinct_line_rows = np.unique(row_ids << 32 | codes) >> 32
    return np.bincount(row_ids, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    Hashes only identify candidates, which are compared word by word to rule out collisions.
    """
    row_ids = row_indices(words.offsets)
    starts = np.flatnonzero(remaining_in_row(words.offsets) >= REPEAT_WINDOW)
    hashes = window_hashes(
        mix64(words.codes.astype(np.uint64)), words.offsets, REPEAT_WINDOW
    )
    hashes = (hashes + row_ids.astype(np.uint64))[starts]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    candidates = starts[
        to_numpy(pc.is_in(pa.array(hashes), pa.array(duplicate_hashes)))
    ]
    positions = candidates[:, None] + np.arange(REPEAT_WINDOW)
    ngrams = np.column_stack(
        [row_ids[candidates].astype(np.int32), words.codes[positions]]
    )
    ngram_offsets = np.arange(len(ngrams) + 1) * ngrams.shape[1]
    ngram_ids = pc.dictionary_encode(
        to_binary_array(ngrams.ravel(), ngram_offsets)
    ).indices.to_numpy()
    is_repeated = np.zeros(len(row_ids), bool)
    is_repeated[positions[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return is_repeated
