"""SentencePiece segmentation sampling and lossless decoding.

The pieces that match a text form a lattice. A forward pass sums the weights of all paths to each
position, and a backward pass samples pieces in proportion to those weights. This samples exactly
from the distribution over all segmentations (Kudo, "Subword Regularization", 2018).

The lattice splits into independent chunks at byte pairs that occur in no piece. The forward pass
therefore runs once per distinct chunk in a batch, and all occurrences are then sampled together.
Each random number is a hash of the row key and a position, so it is independent of partitioning.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from modelcensus.llm.batches import (
    to_binary_array,
    flat_bytes,
    remaining_in_row,
    mix64,
    counts_to_offsets,
    positions_in_row,
    row_sums,
    row_indices,
    run_start_mask,
    slices,
    to_numpy,
)

# Smoothing exponent on path probabilities: 0 samples uniformly, higher values favour likely paths.
ALPHA = 0.5

SPACE_MARKER = "▁"
ENCODED_SCHEMA = pa.schema({"ids": pa.list_(pa.int32()), "lossless": pa.bool_()})

# Probabilities are fixed-point integers at this scale, so rounding is independent of the batch.
PROBABILITY_SCALE = 2**32


class Vocabulary(NamedTuple):
    """Surface bytes and log probability per token id, byte fallback ids, and the dummy prefix."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes


def load_vocabulary(model_file: str | os.PathLike) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model that has byte fallback.

    Unigram scores are log probabilities. BPE scores are merge ranks, which are converted to
    probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=os.fspath(model_file))
    ids = list(range(model.vocab_size()))
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if not all(model.is_byte(byte_ids.tolist())):
        raise ValueError(
            "only a model with byte fallback can encode every text without loss"
        )
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_text = ~np.any([check(ids) for check in special_token_checks], axis=0)
    surfaces = [
        piece.replace(SPACE_MARKER, " ").encode() if is_text_piece else b""
        for piece, is_text_piece in zip(model.id_to_piece(ids), is_text, strict=True)
    ]
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    scores = np.array(model.get_score(ids))[is_text]
    if np.array_equal(scores, np.round(scores)):
        zipf = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf / zipf.sum())
    log_probabilities = np.full(len(ids), -np.inf)
    log_probabilities[is_text] = scores
    prefix = (
        b" " if model.encode("a", out_type=str)[0].startswith(SPACE_MARKER) else b""
    )
    return Vocabulary(surfaces, log_probabilities, byte_ids, prefix)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: str = "doc_id",
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``key``, sampled token ``ids`` and a ``lossless`` round-trip flag.

    Sampling is deterministic for a given key, text and seed, including null keys. Text is not
    normalised, and out-of-vocabulary characters fall back to bytes. Null text yields null ids and
    empty text yields an empty array. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*broadcast_vocab.value)
        sampler = _Sampler(vocab, alpha)
        surfaces = pa.array(vocab.surfaces)
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary())
            ids = sampler.sample(texts, batch["seed"].to_numpy())
            lossless = pc.equal(
                _decode_ids(ids, surfaces, vocab.prefix), texts
            ).fill_null(True)
            yield pa.record_batch(
                [batch["key"], ids, lossless], [key, *ENCODED_SCHEMA.names]
            )

    row_seed = xxhash64(key, lit(seed)).alias("seed")
    df = docs.select(col(key).alias("key"), row_seed, col("text").cast("binary"))
    return df.mapInArrow(
        encode, StructType([docs.schema[key], *from_arrow_schema(ENCODED_SCHEMA)])
    )


def decode_segmentations(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` by decoding ``ids``, skipping control ids and preserving nulls."""
    broadcast_surfaces = encoded.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.surfaces)
    )
    prefix = vocabulary.prefix

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, broadcast_surfaces.value, prefix)

    return encoded.withColumn("text", decode("ids").cast("string"))


def _decode_ids(ids: pa.ListArray, surfaces: pa.Array, prefix: bytes) -> pa.Array:
    data, piece_offsets = flat_bytes(surfaces.take(ids.flatten()))
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    texts = to_binary_array(data, piece_offsets[counts_to_offsets(counts)])
    stripped = pc.binary_replace_slice(texts, 0, len(prefix), b"")
    return pc.if_else(
        ids.is_null(), None, pc.if_else(pc.starts_with(texts, prefix), stripped, texts)
    )


class _Lattice(NamedTuple):
    """Lattice edges (pieces) grouped by end byte. ``first`` maps each byte to its first edge."""

    first: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    cumulative_chances: np.ndarray


class _Sampler:
    """Forward-filtering, backward-sampling over lattices built from a trie of the pieces."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        is_text = np.isfinite(vocabulary.log_probabilities)
        self.weights = alpha * np.where(is_text, vocabulary.log_probabilities, 0)
        self.byte_ids = vocabulary.byte_ids
        self.prefix = vocabulary.prefix
        piece_to_id = {
            vocabulary.surfaces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_text)
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.next_state = np.zeros(
            (len(prefixes), 256), np.min_scalar_type(len(prefixes))
        )
        self.adjacent = np.zeros((256, 256), bool)
        self.adjacent[:, 0x80:0xC0] = True
        for prefix in prefixes[1:]:
            self.next_state[states[prefix[:-1]], prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self.adjacent[prefix[-2], prefix[-1]] = True

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text and return its token ids."""
        prefixed = pc.binary_join_element_wise(self.prefix, texts, b"")
        data, offsets = flat_bytes(
            pc.if_else(pc.equal(texts, b""), b"", prefixed).fill_null(b"")
        )
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self.adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        chunks = pc.dictionary_encode(to_binary_array(data, bounds))
        chunk_bytes, chunk_offsets = flat_bytes(chunks.dictionary)
        ends = (chunk_offsets[1:] - 1)[chunks.indices.to_numpy()]
        chunk_seeds = np.repeat(
            seeds - offsets[:-1], np.diff(np.searchsorted(bounds, offsets))
        )
        lattice = self._filter_forward(chunk_bytes, chunk_offsets)
        sampled_ids = _sample_backward(lattice, ends, bounds, chunk_seeds)
        is_piece = sampled_ids >= 0
        counts = row_sums(is_piece, offsets)
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), sampled_ids[is_piece], mask=texts.is_null()
        )

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the last byte position, length and id of every piece match within a chunk."""
        remaining = remaining_in_row(offsets)
        is_char_start = (data & 0xC0 != 0x80) | (positions_in_row(offsets) == 0)
        starts = char_starts = np.flatnonzero(is_char_start)
        widths = np.zeros(len(data), np.int64)
        widths[char_starts] = np.diff(char_starts, append=len(data))
        has_piece = np.zeros(len(data), bool)
        states = np.zeros(len(starts), np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            states = self.next_state.take(
                states << 8 | data[starts + length - 1]
            ).astype(np.int64)
            ids = self.piece_at[states]
            match_starts = starts[ids >= 0]
            has_piece[match_starts[widths[match_starts] == length]] = True
            matches.append(
                (
                    match_starts + length - 1,
                    np.full(len(match_starts), length),
                    ids[ids >= 0],
                )
            )
            can_extend = (states > 0) & (remaining[starts] > length)
            starts = starts[can_extend]
            states = states[can_extend]
        fallbacks = np.flatnonzero(
            np.repeat(~has_piece[char_starts], widths[char_starts])
        )
        matches.append(
            (
                fallbacks,
                np.ones(len(fallbacks), np.int64),
                self.byte_ids[data[fallbacks]],
            )
        )
        return [np.concatenate(column) for column in zip(*matches, strict=True)]

    def _filter_forward(self, data: np.ndarray, offsets: np.ndarray) -> _Lattice:
        """Compute each piece's probability, conditional on a piece boundary at its end position."""
        ends, lengths, ids = self._matches(data, offsets)
        depths = positions_in_row(offsets)
        order = to_numpy(pc.sort_indices(ends))
        order = order[to_numpy(pc.sort_indices(depths[ends[order]]))]
        ends = ends[order]
        lengths = lengths[order]
        ids = ids[order]
        edge_offsets = np.append(np.flatnonzero(run_start_mask(ends)), len(ends))
        nodes = ends[edge_offsets[:-1]]
        # The last entry is a sentinel that stays 0 and represents the start of a chunk.
        forward = np.zeros(len(data) + 1)
        predecessors = np.where(lengths > depths[ends], -1, ends - lengths)
        probs = np.empty(len(ends))
        for low, high in pairwise(
            [*np.flatnonzero(run_start_mask(depths[nodes])), len(nodes)]
        ):
            edges = slice(edge_offsets[low], edge_offsets[high])
            starts = edge_offsets[low:high] - edge_offsets[low]
            counts = np.diff(edge_offsets[low : high + 1])
            scores = forward[predecessors[edges]] + self.weights[ids[edges]]
            max_scores = np.maximum.reduceat(scores, starts)
            exp_scores = np.exp(scores - np.repeat(max_scores, counts))
            totals = np.add.reduceat(exp_scores, starts)
            forward[nodes[low:high]] = max_scores + np.log(totals)
            probs[edges] = exp_scores / np.repeat(totals, counts)
        prefix_sums = counts_to_offsets((probs * PROBABILITY_SCALE).astype(np.int64))
        cumulative = (
            prefix_sums[1:] - prefix_sums[edge_offsets[:-1]][row_indices(edge_offsets)]
        )
        cumulative[edge_offsets[1:] - 1] = PROBABILITY_SCALE
        first_edge = np.zeros(len(data), np.int64)
        first_edge[nodes] = edge_offsets[:-1]
        return _Lattice(first_edge, ids, lengths, cumulative)


def _sample_backward(
    lattice: _Lattice, nodes: np.ndarray, bounds: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the id of the sampled piece starting at each byte, or -1 if none starts there."""
    sampled_ids = np.full(bounds[-1], -1, np.int32)
    starts, positions = bounds[:-1], bounds[1:]
    while len(nodes):
        draws = (mix64((seeds + positions).view(np.uint64)) >> np.uint64(32)).view(
            np.int64
        )
        edges = lattice.first[nodes]
        to_advance = np.flatnonzero(draws >= lattice.cumulative_chances[edges])
        while len(to_advance):
            edges[to_advance] += 1
            to_advance = to_advance[
                draws[to_advance] >= lattice.cumulative_chances[edges[to_advance]]
            ]
        lengths = lattice.lengths[edges]
        nodes, positions = nodes - lengths, positions - lengths
        sampled_ids[positions] = lattice.ids[edges]
        active = np.flatnonzero(positions > starts)
        nodes, positions, starts, seeds = (
            a[active] for a in (nodes, positions, starts, seeds)
        )
    return sampled_ids
