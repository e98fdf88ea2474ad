"""Tests for sequence packing against the tokenizer and a reference best-fit decreasing packer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelcensus.llm import packing
from modelcensus.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from modelcensus.llm.queries import build_packing_layout, resolve_tokenizer_path
from modelcensus.operators import running
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.compare import collect, values
from tests.support.work import stored_rows

ROWS = (
    make_document_rows(
        [*(generate_text(seed, 3 * seed) for seed in range(120)), "a ~ b~ ~~"]
    )
    + EDGE_CASE_ROWS
)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def expected_chunks(tokenizer_file: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text, *_ in ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_matches_best_fit_decreasing(lengths):
    loads, placed_counts = Counter(), Counter()
    for run in plan_slots(Counter(lengths), 24):
        assert run.first_rank == placed_counts[run.length]
        placed_counts[run.length] += run.sequences * run.per_sequence
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.sequences
        ):
            assert loads[sequence_id] == run.first_offset
            loads[sequence_id] += run.per_sequence * run.length
    assert placed_counts == Counter(lengths)
    assert sorted(loads.values()) == best_fit_loads(lengths, 24)


def test_plan_size_is_bounded_for_large_corpus():
    assert len(plan_slots({n: 10**12 // n for n in range(1, 2049)}, 2048)) < 20_000


def test_plan_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        plan_slots({9: 1}, 8)


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5000)
    rng = random.Random(0)
    latin_chars = [chr(code) for code in range(0x250)]
    edge_cases = [*"    \n.,!'s1ΣİK漢\u0301\u00a0\u2028", "'ll", "<|endoftext|>"] * 20
    encoder = packing._Encoder(
        Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json")).to_str()
    )
    for _ in range(6):
        texts = [
            "".join(rng.choices(latin_chars + edge_cases, k=rng.randrange(90)))
            for _ in range(1000)
        ]
        assert encoder.by_word(pa.array(texts)) == encoder.by_text(pa.array(texts))


def test_layout_contains_every_token_once_without_gaps(spark, as_on_a_cluster):
    layout = build_packing_layout(documents(spark, ROWS))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks("word_bpe_49k.json", 2048)
    ]
    rows = values(layout, "sequence_id", "offset", *layout.columns[:5])
    assert Counter(row[2:] for row in rows) == Counter(expected)
    loads = defaultdict(int)
    for sequence_id, offset, _, _, _, length, _ in rows:
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads.values()) == best_fit_loads(
        [chunk[3] for chunk in expected], 2048
    )


def test_sequences_preserve_token_ids_with_another_tokenizer(spark):
    docs = documents(spark, ROWS)
    chunks = tokenize_into_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), capacity=256
    )
    actual = Counter()
    for row in collect(assemble_sequences(pack_pieces(chunks, 256))):
        assert len(row["ids"]) <= 4 * 256
        sequence_chunks = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        actual.update(
            zip(
                row["doc_ids"],
                (chunk.tobytes() for chunk in sequence_chunks),
                strict=True,
            )
        )
    assert actual == Counter(
        (chunk[0], chunk[4]) for chunk in expected_chunks("byte_bpe_50k.json", 256)
    )


def test_ranking_does_not_rematerialize_token_ids(spark, monkeypatch):
    docs = documents(
        spark, 2 * make_document_rows([generate_text(seed, 20) for seed in range(5)])
    )
    chunks = tokenize_into_pieces(docs, resolve_tokenizer_path("word_bpe_49k.json"))
    ranking_columns = {
        packing.PIECE_NUMBER_COL,
        running.SLICE_COL,
        "length",
        "row_key",
        "piece",
    }
    with stored_rows(
        monkeypatch, running, lambda columns: not ranking_columns.issuperset(columns)
    ) as wide_writes:
        packed = pack_pieces(chunks)
    assert wide_writes == []
    assert values(packed, *chunks.columns) == values(chunks)
    assert len(set(values(packed, "sequence_id", "offset"))) == 10


def test_empty_input_returns_empty_layout(spark):
    assert collect(build_packing_layout(documents(spark, []))) == []
