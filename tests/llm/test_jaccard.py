"""Tests that the Jaccard similarity join matches brute force without comparing all pairs."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from modelcensus.llm import jaccard
from modelcensus.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support.compare import collect, values


def shingles(text: str | None, width: int) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text, *_ in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    component_doc_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min(doc_ids, default=None), len(component))
        for row, shingle_set, doc_ids, component in zip(
            rows, shingle_sets, component_doc_ids, components, strict=True
        )
    ]


def run_jaccard_grouping(spark, rows: list[tuple], **options) -> Counter:
    result = jaccard_join(documents(spark, rows), **options).documents
    return Counter(
        values(result, "doc_id", "n_shingles", "component_id", "component_size")
    )


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_components_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(3)
    words = [f"n{i}" for i in range(400)]
    texts = [
        edited(generate_text(seed % 12, 40 + 20 * (seed % 12)), seed % 5, rng)
        for seed in range(300)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(f"t{n}" for n in range(length)) for length in (104, 84, 67)]
    texts += ["a b", "A\tB", "a b c", "É", "é", edited(EDGE_CASE_ROWS[4][1], 500, rng)]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    assert run_jaccard_grouping(spark, rows) == Counter(brute_force(rows))


@pytest.mark.parametrize("threshold", ["0.6", "0.8"])
def test_dense_sets_over_small_vocabulary_match_brute_force(spark, threshold):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwx"[: 24 if threshold == "0.6" else 14]
    rows = make_document_rows(
        " ".join(rng.sample(letters, rng.randint(1, 10))) for _ in range(250)
    )
    expected = brute_force(rows, 1, threshold)
    assert 20 < len({component_id for _, _, component_id, _ in expected}) < 240
    assert run_jaccard_grouping(
        spark, rows, width=1, threshold=float(threshold)
    ) == Counter(expected)


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    candidate_counts = []
    original_verified = jaccard._verified

    def verified_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verified_spy)
    rng = random.Random(7)
    rows = make_document_rows(
        edited(generate_text(1, 150), 1, rng) for _ in range(2000)
    )
    assert {row[2:] for row in run_jaccard_grouping(spark, rows)} == {(0, 2000)}
    assert sum(candidate_counts) < 3 * 2000


def test_many_near_threshold_documents_match_brute_force(spark):
    rng = random.Random(11)
    rows = make_document_rows(
        edited(generate_text(1, 150), 1 + i % 5, rng) for i in range(700)
    )
    assert run_jaccard_grouping(spark, rows) == Counter(brute_force(rows))


def test_all_links_returns_every_similar_pair_across_prefix_lengths(spark, monkeypatch):
    required_match_counts = set()
    original_prefixes = jaccard._prefixes

    def prefixes_spy(*args):
        required_match_counts.update(
            values(prefixes := original_prefixes(*args), "matches")
        )
        return prefixes

    monkeypatch.setattr(jaccard, "_prefixes", prefixes_spy)
    rng = random.Random(13)
    texts = [
        edited(generate_text(min(n // 2, 5), 120), n % 4, rng)[: -1 - 9 * (n % 7)]
        for n in range(90)
    ]
    result = jaccard_join(documents(spark, make_document_rows(texts)), all_links=True)
    shingle_sets = {
        node: shingles(texts[doc_id], 5)
        for doc_id, node in values(result.documents, "doc_id", "node")
    }
    pairs = combinations(sorted(shingle_sets), 2)
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    assert values(result.links) == [link for link in scored_pairs if link[2] >= 0.8]
    assert len(required_match_counts) > 2


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rng = random.Random(9)
    texts = [edited(generate_text(i % 3, 200), 1, rng) for i in range(9)]
    docs = documents(spark, make_document_rows(texts) + EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(values(deduplicated)) < Counter(values(docs))
    expected = [None, None, 0, 1, 2, *range(9001, 9008), 9007]
    assert [doc_id for (doc_id,) in values(deduplicated, "doc_id")] == expected


def test_empty_input_returns_no_rows(spark):
    assert collect(jaccard_join(documents(spark, [])).documents) == []
