"""Shards are balanced, slots are contiguous, and linked documents are colocated."""

import random
import zlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from modelcensus.llm.queries import linked_shards, read_table
from modelcensus.llm.sharding import link_by_column, plan_quotas, shard_linked_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows
from tests.support.compare import collect, table, values

ROUTES = st.tuples(st.integers(0, 3), st.integers(0, 3)).filter(
    lambda route: route[0] != route[1]
)


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


@given(
    st.dictionaries(ROUTES, st.integers(1, 50)),
    st.lists(st.integers(-5, 20), min_size=4),
)
def test_quotas_respect_shard_capacity(demand, free_capacity):
    quotas = plan_quotas(demand, free_capacity)
    assert all(0 < quota <= demand[route] for route, quota in quotas.items())
    for shard in range(4):
        net_inflow = sum(
            quota * ((dst == shard) - (src == shard))
            for (src, dst), quota in quotas.items()
        )
        assert net_inflow <= max(free_capacity[shard], 0)


def test_full_shards_can_swap_documents():
    assert plan_quotas({(0, 1): 5, (1, 0): 3}, [0, 0]) == {(0, 1): 3, (1, 0): 3}


def test_duplicate_sample_texts_are_colocated(spark, samples):
    rows = collect(linked_shards(spark, samples / "sf0.01"))
    texts = dict(
        values(read_table(spark, samples / "sf0.01", "documents"), "doc_id", "text")
    )
    assert_balanced_and_contiguous(rows, 40)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    shards_by_text = defaultdict(set)
    for row in rows:
        text = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shards_by_text[text].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_communities_are_colocated_when_all_shards_are_full(spark):
    rng = random.Random(1)
    links = [(n, n % 40 + 40 * rng.randrange(15)) for n in range(600) for _ in range(4)]
    links += [(rng.randrange(600), rng.randrange(600)) for _ in range(60)]
    docs = documents(spark, make_document_rows([""] * 600))
    rows = collect(
        shard_linked_documents(docs, table(spark, links, "src long, dst long"), 4)
    )
    assert_balanced_and_contiguous(rows, 4)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.15 * len(links)


def test_oversized_group_spans_few_shards_and_edge_case_rows_are_preserved(
    spark, as_on_a_cluster
):
    texts = [
        *["hot"] * 300,
        *(f"group {n % 60}" for n in range(180)),
        *map(str, range(420)),
    ]
    docs = documents(spark, make_document_rows(texts) + EDGE_CASE_ROWS)
    invalid_links_df = table(
        spark, [(1, 1), (1, None), (2, 77_777)], "src long, dst long"
    )
    sharded_df = shard_linked_documents(
        docs, link_by_column(docs, "text").union(invalid_links_df), 12
    )
    rows = collect(sharded_df)
    assert_balanced_and_contiguous(rows, 12)
    assert values(sharded_df, *docs.columns) == values(docs)
    assert len({row["shard"] for row in rows if row["text"] == "hot"}) <= 6
    assert (
        len(
            {
                (r["text"], r["shard"])
                for r in rows
                if str(r["text"]).startswith("group")
            }
        )
        == 60
    )


def test_oversized_group_does_not_prevent_colocating_small_groups(spark):
    star_groups = [range(start, start + 6) for start in (4000, 5000)]
    links = [(n, 0) for n in range(3000)] + [
        (n, group[-1]) for group in star_groups for n in group
    ]
    docs = documents(spark, make_document_rows([""] * 9000))
    rows = collect(
        shard_linked_documents(docs, table(spark, links, "src long, dst long"), 12)
    )
    assert_balanced_and_contiguous(rows, 12)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert [len({shard_by_doc[n] for n in group}) for group in star_groups] == [1, 1]


def test_fewer_rows_than_shards(spark):
    for texts in ([], ["a", "a", "b"]):
        docs = documents(spark, make_document_rows(texts))
        rows = collect(shard_linked_documents(docs, link_by_column(docs, "text"), 5))
        assert len(rows) == len(texts)
        assert_balanced_and_contiguous(rows, 5)
