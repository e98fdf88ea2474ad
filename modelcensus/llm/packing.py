"""Histogram-based best-fit packing of tokenized documents into training sequences.

Best-fit decreasing treats pieces of equal length alike (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021), so it can run on a length histogram, at a cost that
depends on the capacity rather than the corpus size. A join then assigns pieces to their slots.
"""

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from modelcensus.functions.values import named
from modelcensus.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    to_binary_array,
    chunk_rows,
    positions_in_row,
    row_indices,
    slices,
    split_words,
    to_numpy,
)
from modelcensus.llm.frames import rank_within_groups, row_key, sanitize_text
from modelcensus.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = (
    "doc_id long, row_key long, piece int, start long, length long, ids binary"
)
PIECE_NUMBER_COL = "_piece_number"

# Each task clears its token id cache once it holds more than this many words.
REMEMBERED_WORDS = 1_000_000

LATIN_CODEPOINT_LIMIT = 0x250

# A word that ends in a letter followed by one of these is cached without the punctuation.
PUNCTUATION = ".,;:!?"


class SlotRun(NamedTuple):
    """Slots in consecutive sequences for pieces of one length, starting at ``first_rank``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    *,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it only if it exceeds ``capacity``.

    Returns rows of ``PIECE_SCHEMA``, with ``ids`` as little-endian unsigned 32-bit integers. A null
    or empty text yields only ``end_id``. Duplicate rows and rows with a null ``doc_id`` are kept,
    and other columns are ignored.

    ``by_word`` encodes each distinct word once per task, which is many times faster. Use it for
    tokenizers that split on and drop whitespace, and also split between letters and punctuation.
    """
    broadcast_tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(broadcast_tokenizer_json.value)
        for batch in slices(batches, max_bytes=2 * SLICE_BYTES):
            id_lists = (encoder.by_word if by_word else encoder.by_text)(batch["text"])
            offsets = id_lists.offsets.to_numpy()
            ids = np.insert(
                id_lists.flatten().to_numpy().astype("<u4"), offsets[1:], end_id
            )
            bounds, piece_offsets = chunk_rows(
                offsets + np.arange(len(offsets)), capacity
            )
            rows = row_indices(piece_offsets)
            piece_indices = positions_in_row(piece_offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "row_key": batch["row_key"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), row_key(), sanitize_text())
    return texts_df.mapInArrow(tokenize_batches, PIECE_SCHEMA)


class _Encoder:
    """Encodes texts as lists of token ids."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spellings = _build_latin_char_map(self.tokenizer)
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(map(self._encode, to_numpy(texts))), self.ids.type)

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts.cast(pa.string()))
        prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, -1)
        last_chars = pc.utf8_slice_codeunits(words.vocabulary, -1)
        punct_suffixes = [
            chr(codepoint) + punct
            for codepoint in self.spellings
            for punct in PUNCTUATION
        ]
        suffixes = pc.utf8_slice_codeunits(words.vocabulary, -2)
        has_trailing_punct = pc.is_in(suffixes, pa.array(punct_suffixes, pa.string()))
        separated = pc.binary_join_element_wise(prefixes, last_chars, " ")
        parts = split_words(pc.if_else(has_trailing_punct, separated, words.vocabulary))
        return _concat_word_ids(
            _concat_word_ids(self._ids_of(parts.vocabulary), parts), words
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
        # Building the hash table from this batch's words is cheaper than from the whole cache.
        matches = pc.index_in(self.words, words.cast(self.words.type))
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses).cast(self.words.type))
        return self.ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        tokenize = self.tokenizer.model.tokenize
        letters = set(map(chr, self.spellings))
        id_lists = (
            (
                [token.id for token in tokenize(word.translate(self.spellings))]
                if letters.issuperset(word)
                else self._encode(word)
            )
            for word in to_numpy(words)
        )
        self.ids = pa.concat_arrays(
            [self.ids, pa.array(id_lists, self.ids.type, size=len(words))]
        )
        self.words = pa.concat_arrays([self.words, words])

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _build_latin_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that never splits a word to its normalized, pre-tokenized form.

    Words made of these letters can go directly to the tokenizer's model, at a third of the cost.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    char_map = {}
    for letter in filter(str.isalpha, map(chr, range(LATIN_CODEPOINT_LIMIT))):
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(f"a{letter}a"))
        if len(pre_tokens) == 1 and (match := re.fullmatch("a(.+)a", pre_tokens[0][0])):
            char_map[ord(letter)] = match[1]
    return char_map


def _concat_word_ids(ids: pa.Array, words: TokenizedTexts) -> pa.Array:
    """Concatenate the token ids of each text's words, given the ids of each vocabulary entry."""
    id_lists = ids.take(words.codes)
    return pa.LargeListArray.from_arrays(
        id_lists.offsets.take(words.offsets), id_lists.values
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout form one range. Each length adds at most two ranges, and a range
    holds under sqrt(2 * capacity) distinct lengths, which bounds the plan size for any corpus.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    # Each range is (free space, first sequence, sequence count). Empty sequences never run out.
    ranges = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, available = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            used = min(available, (count - rank) // per_sequence)
            plan.append(
                SlotRun(
                    length,
                    rank,
                    first_sequence,
                    used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first_sequence, used))
            if used < available:
                insort(ranges, (free_space, first_sequence + used, available - used))
    return plan


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add a ``sequence_id`` and ``offset``, both gapless, to each row of ``tokenize_into_pieces``.

    Ranking uses only ``length``, with ``row_key`` and ``piece`` as tiebreakers. The other columns
    are materialized once and shuffled at most once, to join with their slot assignments. Drop
    ``ids`` first if only the layout is needed. Empty input returns no rows.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    # Duplicate rows share their keys, so add a surrogate key and materialize to keep it stable.
    pieces_df = materialize(
        input_df.withColumn(PIECE_NUMBER_COL, monotonically_increasing_id())
    )
    plan = plan_slots(
        dict(pieces_df.groupBy("length").count().take(capacity + 1)), capacity
    )
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRun._fields)).T
    slots_df = pieces_df.sparkSession.createDataFrame(
        pa.table(list(columns), names=SlotRun._fields)
    )
    keys_df = pieces_df.select(PIECE_NUMBER_COL, "length", "row_key", "piece")
    slot = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    candidates_df = rank_within_groups(keys_df, ["length"], ["row_key", "piece"]).join(
        broadcast(slots_df), "length"
    )
    assignments_df = candidates_df.filter(
        slot.between(0, col("sequences") * per_sequence - 1)
    ).select(
        PIECE_NUMBER_COL,
        *named(
            sequence_id=col("first_sequence")
            + call_function("div", slot, per_sequence),
            offset=col("first_offset") + slot % per_sequence * col("length"),
        ),
    )
    return pieces_df.join(assignments_df, PIECE_NUMBER_COL).drop(PIECE_NUMBER_COL)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = named(ids=ids, doc_ids="pieces.doc_id", offsets="pieces.offset")
    return packed_df.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)
