"""Tests for exact deduplication: SQL parity, hash collisions and bucket size limits."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length, shiftrightunsigned, xxhash64

from modelcensus.jobs import load_equivalent_sql
from modelcensus.llm.exact_dedup import ENTRY_BYTES, HashIndex, drop_exact_duplicates
from modelcensus.llm.queries import exact_duplicates, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect, physical_plan, values

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "\na b",
    "A b",
    "a b",
    "a b ",
]
ROWS = make_document_rows(
    [
        *WHITESPACE_VARIANTS,
        *(generate_text(n % 150, 20) for n in range(400)),
        *[generate_text(0, 20)] * 300,
    ]
)
ROWS += EDGE_CASE_ROWS


class CollidingIndex(HashIndex):
    @staticmethod
    def key(text):
        return xxhash64(length(text))


def run_reference_sql(docs) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        result = connection.execute(load_equivalent_sql(exact_duplicates))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


@pytest.mark.parametrize("kind", [HashIndex, CollidingIndex])
def test_dedup_results_match_reference_sql(spark, as_on_a_cluster, kind):
    docs = documents(spark, ROWS)
    index = kind.build(docs, bucket_bytes=20_000)
    assert_same_rows(index.verdicts().drop("row_key"), run_reference_sql(docs))
    assert index.entries.filter("link > 1").isEmpty() == (kind is HashIndex)


def test_query_matches_reference_sql(spark, samples):
    result = exact_duplicates(spark, samples / "sf0.01")
    assert_same_rows(
        result, run_reference_sql(read_table(spark, samples / "sf0.01", "documents"))
    )
    assert not re.search("Python|Arrow", physical_plan(result))


def test_only_oversized_buckets_split_and_duplicates_overflow(spark):
    class SkewedIndex(HashIndex):
        @staticmethod
        def key(text):
            return shiftrightunsigned(xxhash64(text), 2)

    texts = [f"{n:036d}" for n in range(1000)] + ["x" * 36] * 500
    index = SkewedIndex.build(
        documents(spark, make_document_rows(texts)), bucket_bytes=10_000
    )
    directory = values(index.directory, "slot", "bucket", "depth")
    global_depth = max(depth for *_, depth in directory)
    assert [slot for slot, *_ in directory] == list(range(2**global_depth))
    assert min(depth for *_, depth in directory) < global_depth
    assert all(
        bucket == slot >> global_depth - depth << global_depth - depth
        for slot, bucket, depth in directory
    )
    entries_per_owner = Counter(values(index.entries, "owner"))
    assert max(entries_per_owner.values()) * (36 + ENTRY_BYTES) <= 10_000
    assert values(index.verdicts().filter("kept AND group_size > 1"), "doc_id") == [
        (1000,)
    ]


def test_persisted_index_finds_duplicates_in_new_documents(spark, tmp_path):
    HashIndex.build(documents(spark, ROWS), tmp_path)
    new_docs = documents(
        spark, make_document_rows(["a\n\nb", "unseen", generate_text(0, 20), None])
    )
    expected = [
        (0, True, 0),
        (1, False, None),
        (2, True, len(WHITESPACE_VARIANTS)),
        (3, True, 9001),
    ]
    assert values(HashIndex(spark, str(tmp_path)).find(new_docs)) == expected


def test_keeps_one_complete_row_per_duplicate_group(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(values(deduplicated)) < Counter(values(docs))
    expected = Counter(
        (row["doc_id"],) for row in run_reference_sql(docs) if row["kept"]
    )
    assert Counter(values(deduplicated, "doc_id")) == expected


def test_empty_input_builds_empty_index(spark):
    assert collect(HashIndex.build(documents(spark, [])).verdicts()) == []
