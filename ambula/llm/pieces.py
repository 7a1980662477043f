"""Reproducible, lossless sampling of SentencePiece segmentations.

Each segmentation of a text is a path through a lattice. Forward filtering sums the weights of the paths into each node,
and backward sampling then draws a path with probability exactly proportional to its weight (Kudo, ACL 2018). The random
number at each node is a hash of the seed, the row key and the node's offset in the text, so results are unaffected by
partitioning or task retries.

A text can be split wherever two bytes are never adjacent in any piece, giving independent *segments*, mostly words.
Each task runs forward filtering once per distinct segment in a batch, and samples every occurrence independently.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from ambula.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from ambula.llm.tasks import annotate
from ambula.llm.texts import Texts

_SPACE_MARK = "▁"
_CHUNK_BYTES = 2 << 20
_DEAD_END, _ROOT = 0, 1


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary converted to lookup tables for use in tasks.

    Attributes:
        spellings: the bytes of each piece id; empty for control pieces.
        byte_ids: the byte fallback id for each byte value, used for characters that have no piece.
        trie, trie_ids: a trie of the pieces indexed by nibble, and the piece id that ends at each node, or -1.
        joined: for each byte pair, whether it can occur inside a piece or a character.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    trie: np.ndarray
    trie_ids: np.ndarray
    joined: np.ndarray
    adds_space: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file, which must have byte fallback. Normalisation is skipped because it is lossy.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    spellings = []
    byte_ids = np.full(256, -1)
    trie = array("i", [_DEAD_END] * 32)
    trie_ids = {}
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece_id in range(processor.get_piece_size()):
        piece, piece_bytes = processor.id_to_piece(piece_id), b""
        if processor.is_byte(piece_id):
            piece_bytes = bytes.fromhex(piece[3:5])
            byte_ids[piece_bytes[0]] = piece_id
        elif not (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            piece_bytes, node = piece.replace(_SPACE_MARK, " ").encode(), _ROOT
            for nibble in (
                nibble for byte in piece_bytes for nibble in divmod(byte, 16)
            ):
                if trie[node << 4 | nibble] == _DEAD_END:
                    trie[node << 4 | nibble] = len(trie) >> 4
                    trie.extend([_DEAD_END] * 16)
                node = trie[node << 4 | nibble]
            trie_ids[node] = piece_id
            joinable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        spellings.append(piece_bytes)
    if (byte_ids < 0).any():
        raise ValueError(
            f"{path} has no byte fallback, so it cannot encode every text without loss."
        )

    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(spellings))]
    )
    if (scores == scores.round()).all():
        normal_ids = np.array(sorted(trie_ids.values()))
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
            zipf_weights / zipf_weights.sum()
        )
    scores[byte_ids] = scores.min()
    terminal_ids = np.array(
        [trie_ids.get(node, -1) for node in range(len(trie) >> 4)], np.int32
    )
    adds_space = processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    vocabulary = pa.array(spellings, pa.large_binary())
    return PieceModel(
        vocabulary,
        scores,
        byte_ids,
        np.array(trie, np.int32),
        terminal_ids,
        joinable.ravel(),
        adds_space,
    )


def encode(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample one segmentation per row as ``piece_ids``, with a ``lossless`` flag for whether it round-trips.

    A segmentation is sampled in proportion to the product of its piece probabilities raised to ``alpha``: 0 samples
    uniformly, and a high value gives the most likely segmentation. Rows with the same text and ``key`` (including a
    null key) get the same ids; change ``seed`` for each epoch. An empty text yields no pieces, a null text yields null,
    and empty input yields empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch["text"])
        if model.adds_space:
            is_nonempty = texts.lengths > 0
            prefixed = np.insert(texts.data, texts.offsets[:-1][is_nonempty], ord(" "))
            texts = Texts(prefixed, texts.offsets + lengths_to_offsets(is_nonempty))
        ids, offsets = _sample_piece_ids(
            texts, mix64(batch["_seed"].to_numpy().view(np.uint64)), model, alpha
        )
        piece_ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=batch["text"].is_null()
        )
        return [
            piece_ids,
            pc.equal(_decode_pieces(piece_ids, model), batch["text"]).fill_null(True),
        ]

    seeded = docs.withColumn("_seed", xxhash64(key, lit(seed)))
    return annotate(
        seeded,
        encode_batch,
        "piece_ids array<int>, lossless boolean",
        keep,
        ("text", "_seed"),
        _CHUNK_BYTES,
    )


def decode(
    encoded: DataFrame, model: PieceModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each row's ``piece_ids`` to ``text``. A null array decodes to null.

    Control pieces, null ids and out-of-range ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    return annotate(
        encoded,
        lambda batch: [_decode_pieces(batch["piece_ids"], model)],
        "text string",
        keep,
        ("piece_ids",),
    )


def _decode_pieces(piece_ids: pa.Array, model: PieceModel) -> pa.Array:
    ids = pc.list_flatten(piece_ids).fill_null(-1).to_numpy()
    pieces = Texts.of(
        model.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(model.spellings)))
        )
    )
    texts = Texts(
        pieces.data,
        pieces.offsets[
            lengths_to_offsets(pc.list_value_length(piece_ids).fill_null(0).to_numpy())
        ],
    )
    if model.adds_space:
        has_prefix = pc.starts_with(texts.binary(), " ").to_numpy(zero_copy_only=False)
        texts = Texts(
            np.delete(texts.data, texts.offsets[:-1][has_prefix]),
            texts.offsets - lengths_to_offsets(has_prefix),
        )
    return pc.if_else(piece_ids.is_valid(), texts.strings(), None)


def _find_piece_matches(
    segments: Texts, model: PieceModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, length and id of every matching piece, with byte fallback for characters that have none."""
    data = segments.data
    char_starts = np.flatnonzero(
        (data & 0xC0 != 0x80) | changes(offsets_to_segment_ids(segments.offsets))
    )
    char_widths = np.diff(char_starts, append=len(data))
    has_piece = np.zeros(len(char_starts), bool)
    max_lengths = (
        segments.offsets[1:][offsets_to_segment_ids(segments.offsets)[char_starts]]
        - char_starts
    )
    active = np.arange(len(char_starts))
    nodes = np.full(len(char_starts), _ROOT, np.int32)
    length = 0
    matches = []
    while len(active):
        byte = data[char_starts[active] + length]
        nodes = model.trie[model.trie[nodes << 4 | byte >> 4] << 4 | byte & 15]
        length += 1
        ids = model.trie_ids[nodes]
        hits = np.flatnonzero(ids >= 0)
        matched_chars = active[hits]
        has_piece[matched_chars[char_widths[matched_chars] == length]] = True
        matches.append(
            (
                char_starts[matched_chars],
                np.full(len(hits), length, np.int32),
                ids[hits],
            )
        )
        still_active = np.flatnonzero(
            (nodes != _DEAD_END) & (max_lengths[active] > length)
        )
        active = active[still_active]
        nodes = nodes[still_active]
    fallback_idx = concat_ranges(char_starts[~has_piece], char_widths[~has_piece])
    matches.append(
        (
            fallback_idx,
            np.ones(len(fallback_idx), np.int32),
            model.byte_ids[data[fallback_idx]].astype(np.int32),
        )
    )
    starts, lengths, ids = map(np.concatenate, zip(*matches))
    return starts, lengths, ids


class _Lattice:
    """Forward-filtered lattices for a batch of segments. Each node is indexed by the offset of the byte before it.

    Attributes:
        first_edge: the index of each node's first incoming edge. A node's edges are contiguous, longest first.
        ids, lengths, chances: each edge's piece id, byte length, and probability given that the path reaches its target.
    """

    def __init__(self, segments: Texts, model: PieceModel, alpha: float) -> None:
        n_nodes = len(segments.data)
        depths = np.arange(n_nodes) - np.repeat(segments.offsets[:-1], segments.lengths)
        node_ranks = np.empty(n_nodes, np.int64)
        node_ranks[
            np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
        ] = np.arange(n_nodes)

        starts, lengths, ids = _find_piece_matches(segments, model)
        edges = np.arange(len(ids))
        order = (
            len(ids)
            - 1
            - (
                np.sort(node_ranks[starts + lengths - 1] << 32 | edges[::-1])
                & 0xFFFFFFFF
            )
        )
        starts = starts[order]
        self.lengths = lengths[order]
        self.ids = ids[order]
        targets = starts + self.lengths - 1
        sources = np.where(depths[starts] == 0, n_nodes, starts - 1)
        edge_offsets = np.append(np.flatnonzero(changes(targets)), len(ids))
        nodes = targets[edge_offsets[:-1]]
        self.first_edge = np.zeros(n_nodes, np.intp)
        self.first_edge[nodes] = edge_offsets[:-1]

        # Forward filtering, one depth at a time across all segments. The last log weight is the shared start node.
        log_weights = np.zeros(n_nodes + 1)
        self.chances = (alpha * model.log_probabilities)[self.ids]
        depth_offsets = np.append(
            np.flatnonzero(changes(depths[nodes])), len(nodes)
        ).tolist()
        for lo, hi in zip(depth_offsets, depth_offsets[1:]):
            edge_slice = slice(edge_offsets[lo], edge_offsets[hi])
            group_starts = edge_offsets[lo:hi] - edge_slice.start
            sizes = edge_offsets[lo + 1 : hi + 1] - edge_offsets[lo:hi]
            path_scores = self.chances[edge_slice] + log_weights[sources[edge_slice]]
            max_scores = np.maximum.reduceat(path_scores, group_starts)
            path_scores = np.exp(path_scores - max_scores.repeat(sizes))
            totals = np.add.reduceat(path_scores, group_starts)
            log_weights[nodes[lo:hi]], self.chances[edge_slice] = max_scores + np.log(
                totals
            ), path_scores / totals.repeat(sizes)
        # Each node's last edge absorbs any floating-point rounding error.
        self.chances[edge_offsets[1:] - 1] = np.inf

    def draw(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample an incoming edge for each node by inverse transform sampling, given uniform values in [0, 1)."""
        edges = self.first_edge[nodes]
        residual = uniform - self.chances[edges]
        pending = np.arange(len(edges))
        while len(advancing := np.flatnonzero(residual >= 0)):
            pending = pending[advancing]
            edges[pending] += 1
            residual = residual[advancing] - self.chances[edges[pending]]
        return edges


def _sample_piece_ids(
    texts: Texts, seeds: np.ndarray, model: PieceModel, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation of each text, and return the flattened piece ids with per-text offsets."""
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int32), texts.offsets
    is_boundary = np.pad(~model.joined[data[:-1].astype(np.uint16) << 8 | data[1:]], 1)
    is_boundary[texts.offsets] = True
    segments = Texts(data, np.flatnonzero(is_boundary))
    encoded = segments.binary().dictionary_encode()
    distinct_segments = Texts.of(encoded.dictionary)
    lattice = _Lattice(distinct_segments, model, alpha)

    # Backward sampling from the end of all segments at once. Each piece id is stored at the offset of its last byte.
    sampled_ids = np.full(len(data), -1, np.int32)
    positions, remaining = segments.offsets[1:] - 1, segments.lengths
    nodes = distinct_segments.offsets[1:][encoded.indices.to_numpy()] - 1
    counters = positions + np.repeat(
        seeds.view(np.int64) - texts.offsets[:-1],
        np.diff(np.searchsorted(segments.offsets, texts.offsets)),
    )
    while len(positions):
        edges = lattice.draw(
            nodes, (mix64(mix64(counters.view(np.uint64))) >> 11) * 2.0**-53
        )
        sampled_ids[positions], lengths = lattice.ids[edges], lattice.lengths[edges]
        active = np.flatnonzero(remaining > lengths)
        lengths = lengths[active]
        positions, remaining, nodes, counters = (
            column[active] - lengths
            for column in (positions, remaining, nodes, counters)
        )
    piece_ends = np.flatnonzero(sampled_ids >= 0)
    return sampled_ids[piece_ends], np.searchsorted(piece_ends, texts.offsets)
