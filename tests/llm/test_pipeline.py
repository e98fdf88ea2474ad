"""End-to-end tests that every corpus pipeline stage is reflected in the packed output."""

import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from modelcensus.llm.packing import SEQUENCE_LENGTH, assemble_sequences
from modelcensus.llm.pseudonyms import pseudonymize
from modelcensus.llm.queries import (
    DEMO_KEY,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.compare import collect, values


def test_filters_deduplicates_pseudonymizes_and_packs_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(60)]
    # This is a dummy card number.
    pii_text = f"{generate_text(99, 100)} 4111 1111 1111 1111"
    rejected_texts = [
        clean_texts[0].replace(" ", "  "),
        clean_texts[1] + " more",
        generate_text(77, 200).replace(" ", "## "),
    ]
    docs = documents(
        spark,
        make_document_rows([*clean_texts, pii_text, *rejected_texts]) + EDGE_CASE_ROWS,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    first_chunks = values(
        corpus_pipeline.run(spark, tmp_path).filter("piece = 0"), "doc_id", "ids_crc32"
    )

    assert [doc_id for doc_id, _ in first_chunks] == [
        None,
        *range(61),
        9005,
        9007,
        9007,
    ]
    ((pseudonymized_text,),) = values(
        pseudonymize(docs.filter("doc_id = 60"), DEMO_KEY), "text"
    )
    token_ids = (
        Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
        .encode(pseudonymized_text)
        .ids
    )
    assert pseudonymized_text != pii_text
    assert dict(first_chunks)[60] == zlib.crc32(np.array([*token_ids, 0], "<u4"))


def test_assembled_sequences_contain_every_token(spark, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(20)]
    documents(spark, make_document_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    actual = []
    for sequence in collect(assemble_sequences(corpus_pipeline.run(spark, tmp_path))):
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= SEQUENCE_LENGTH
        chunks = [
            chunk.tolist() for chunk in np.split(token_ids, sequence["offsets"][1:])
        ]
        actual += zip(sequence["doc_ids"], chunks, strict=True)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    assert sorted(actual) == [
        (doc_id, [*tokenizer.encode(text).ids, 0]) for doc_id, text in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect(corpus_pipeline.run(spark, tmp_path)) == []
