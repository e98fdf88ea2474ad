"""Counts match a Python reference, sketches merge losslessly, and thresholds adapt per group."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from modelcensus.llm import sketches
from modelcensus.llm.quality import (
    BASE_COUNT_COLUMNS,
    filter_by_quality,
    evaluate_quality,
)
from modelcensus.llm.queries import adaptive_quality_rules, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support.compare import collect, table, values


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "é#", "\n", "\r\n", " \n", "<|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    rows = (
        make_document_rows([*texts, *["1 2 3 4 5 6 7 8"] * 2, "x " * 8, "x " * 9])
        + EDGE_CASE_ROWS
    )
    actual = values(
        evaluate_quality(documents(spark, rows)),
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed"
    )
    assert Counter(actual) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text, *_ in rows
    )


def test_merged_sketches_estimate_global_quantiles(spark):
    numbers = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), [0.0] * 500)
    df = table(spark, [(i % 7, x) for i, x in enumerate(numbers)], "part int, x double")
    merged_df = sketches.merge(sketches.build_sketches(df, ["part"], "x"), [])
    assert values(merged_df) == values(sketches.build_sketches(df, [], "x"))
    ((count, *estimates),) = values(
        sketches.estimate_quantiles(merged_df, [], low=0.1, middle=0.5, high=0.99)
    )
    exact = np.quantile(numbers, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert count == 3500
    assert estimates == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_documents_are_evaluated_against_group_thresholds(spark, as_on_a_cluster):
    def make_code_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", "& ", 30)

    rows = make_document_rows(generate_text(seed, 60) for seed in range(400))
    rows += [(1000 + seed, make_code_text(seed), "en", "code") for seed in range(60)]
    rows += [(2000 + seed, make_code_text(seed), "xx", None) for seed in range(60)]
    outliers = {3001: ("en", "web"), 3002: ("en", "rare"), 3003: ("zz", "rare")}
    rows += [(doc_id, make_code_text(0), *group) for doc_id, group in outliers.items()]
    rows += [(3004, make_code_text(0), "xx", "rare")]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert values(rejected_df, "doc_id", "broken_rules") == [
        (i, ["symbols"]) for i in outliers
    ]


def test_adaptive_rules_agree_with_quality_labels(spark, samples):
    sample_dir = samples / "sf0.1"
    labels_df = read_table(spark, sample_dir, "labels")
    evaluated_df = adaptive_quality_rules(spark, sample_dir).join(labels_df, "doc_id")
    pass_rate = avg(col("kept").cast("int"))
    rates = dict(
        evaluated_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(pass_rate)
        .collect()
    )
    assert rates[0] < 0.02
    assert rates[1] > 0.995


def test_filter_returns_passing_rows_unchanged(spark):
    docs = documents(
        spark,
        make_document_rows(generate_text(seed, 15 + seed) for seed in range(20))
        + EDGE_CASE_ROWS,
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == values(
        evaluate_quality(docs).filter("kept"), "doc_id"
    )
    assert Counter(values(filtered_df)) < Counter(values(docs))


def test_empty_input_returns_no_rows(spark):
    assert collect(evaluate_quality(documents(spark, []))) == []
    assert collect(filter_by_quality(documents(spark, []))) == []
