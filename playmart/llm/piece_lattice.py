"""Sample subword segmentations of texts using a SentencePiece vocabulary.

A text's lattice has a node at each byte boundary and an edge for each matching piece. The forward pass sums the
probabilities of all paths into each node; backward sampling then starts at the end and picks each edge in proportion to
its contribution. This samples whole segmentations from their exact distribution. See Kudo, "Subword Regularization"
(2018).

Every path passes through any boundary that no piece can span. Texts are split at these boundaries into chunks, mostly
words, and the forward pass runs once per distinct chunk in a batch.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from playmart.llm.words import GOLDEN_GAMMA, positions_within_runs, mix64, text_bytes

# Sentinel byte that never occurs in UTF-8 text, and therefore never in a piece.
_STOP_BYTE = 0xFF

# Probabilities are quantised to integers at this scale so their sums do not depend on the rest of the batch.
_PROBABILITY_SCALE = 1 << 30


class _Edges(NamedTuple):
    """Lattice edges sorted by end node. A node's edges start at index ``first`` and cover the cumulative probability
    range from ``floor`` to ``floor + total``; ``ceiling`` is each edge's exclusive upper bound in that range.
    """

    piece: np.ndarray
    length: np.ndarray
    ceiling: np.ndarray
    first: np.ndarray
    floor: np.ndarray
    total: np.ndarray


class PieceDecoder:
    """Decodes piece ids to bytes."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        piece_bytes = _spellings(vocabulary) | {
            piece: bytes([byte]) for byte, piece in enumerate(_byte_ids(vocabulary))
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(len(vocabulary))],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, removing the leading space added during encoding."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids.flatten())), b""
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


class PieceLattice:
    """Segmentation sampler for a vocabulary with byte fallback, weighting pieces by ``probability ** alpha``.

    A unigram model provides piece probabilities; a BPE model only provides ranks, so a Zipf distribution is assumed.
    Texts are not normalised, and a literal U+2581 is encoded as bytes, so decoding is lossless.
    """

    def __init__(self, model: bytes, alpha: float):
        vocabulary = SentencePieceProcessor(model_proto=model)
        self._byte_ids = np.array(_byte_ids(vocabulary), np.int32)
        self._build_trie(piece_bytes := _spellings(vocabulary))
        scores = np.array(vocabulary.get_score(list(range(len(vocabulary)))))
        if (scores == np.rint(scores)).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf[list(piece_bytes)].sum())
        self.log_weights = alpha * scores

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text. The result depends only on the text and its 64-bit seed."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = text_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        edges, last_nodes = self._filter_forward(chunks.dictionary)

        # Each text has its own random stream, indexed by byte offset within the text.
        streams = np.repeat(
            mix64(seeds) - text_offsets[:-1].view(np.uint64) * GOLDEN_GAMMA,
            np.diff(chunk_offsets.searchsorted(text_offsets)),
        )
        node = last_nodes[chunks.indices.to_numpy()]
        start = chunk_offsets[:-1]
        end = chunk_offsets[1:]
        piece_at = np.full(len(data), -1, np.int32)
        while len(node):
            edge = _sample_edges(
                edges, node, mix64(streams + end.view(np.uint64) * GOLDEN_GAMMA)
            )
            length = edges.length[edge]
            node, end = node - length, end - length
            piece_at[end] = edges.piece[edge]
            active = np.flatnonzero(end > start)
            node = node[active]
            start = start[active]
            end = end[active]
            streams = streams[active]
        starts = np.flatnonzero(piece_at >= 0)
        return pa.ListArray.from_arrays(
            starts.searchsorted(text_offsets), piece_at[starts]
        )

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie, with node 0 as root and dead state. ``_joinable`` flags byte pairs that an edge may span."""
        prefixes = sorted(
            {
                encoded[:end]
                for encoded in piece_bytes.values()
                for end in range(len(encoded) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._onward = np.zeros(len(nodes) << 8, np.min_scalar_type(len(nodes)))
        self._onward[
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = np.arange(1, len(nodes))
        self._piece_of_node = np.full(len(nodes), -1, np.int32)
        self._piece_of_node[[nodes[encoded] for encoded in piece_bytes.values()]] = (
            list(piece_bytes)
        )
        self._joinable = _is_continuation(np.arange(1 << 16))
        self._joinable[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True

    def _find_edges(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each matching piece, with byte fallback for unknown characters."""
        matches = []
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start):
            length = len(matches) + 1
            node = self._onward[node << 8 | data[start + (length - 1)]]
            active = np.flatnonzero(node)
            start = start[active]
            node = node[active].astype(np.int64)
            piece = self._piece_of_node[node]
            terminal = np.flatnonzero(piece >= 0)
            matches.append(
                (start[terminal], np.full(len(terminal), length), piece[terminal])
            )

        char_index = np.cumsum(~_is_continuation(data))
        is_piece = np.zeros(len(data) + 1, bool)
        for start, length, _ in matches[:4]:
            is_piece[
                char_index[start][char_index[start] == char_index[start + length - 1]]
            ] = True
        fallback = np.flatnonzero(~is_piece[char_index] & (data != _STOP_BYTE))
        matches.append(
            (fallback, np.ones(len(fallback), np.int64), self._byte_ids[data[fallback]])
        )
        return tuple(map(np.concatenate, zip(*matches)))

    def _filter_forward(self, chunks: pa.Array) -> tuple[_Edges, np.ndarray]:
        """Run the forward pass and return all edges with their probabilities, plus each chunk's final node."""
        content, offsets = text_bytes(chunks)
        data = np.insert(content, offsets[1:], _STOP_BYTE)
        depth = positions_within_runs(np.diff(offsets) + 1)
        start, length, piece = self._find_edges(data)
        end = start + length
        order = np.argsort(
            (depth[end] * len(data) + end) * (length.max(initial=0) + 1) - length
        )
        start = start[order]
        end = end[order]
        piece = piece[order]
        group_starts = np.flatnonzero(np.diff(end, prepend=-1))
        nodes = end[group_starts]
        group_ends = np.append(group_starts, len(end))[1:]

        # Process all nodes at the same depth within their chunks in one vectorised step.
        log_forward = np.zeros(len(data))
        edge_scores = self.log_weights[piece]
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(depth[nodes], prepend=-1)), len(nodes)]
        ):
            incoming = slice(group_starts[low], group_ends[high - 1])
            edge_scores[incoming] += log_forward[start[incoming]]
            log_forward[nodes[low:high]] = np.logaddexp.reduceat(
                edge_scores[incoming], group_starts[low:high] - group_starts[low]
            )

        scaled_probs = np.rint(
            np.exp(edge_scores - log_forward[end]) * _PROBABILITY_SCALE
        ).astype(np.int64)
        ceiling = np.cumsum(scaled_probs)
        first, floor, total = np.zeros((3, len(data)), np.int64)
        first[nodes], floor[nodes] = (
            group_starts,
            ceiling[group_starts] - scaled_probs[group_starts],
        )
        total[nodes] = ceiling[group_ends - 1] - floor[nodes]
        return _Edges(piece, end - start, ceiling, first, floor, total), offsets[
            1:
        ] + np.arange(len(chunks))


def _byte_ids(vocabulary: SentencePieceProcessor) -> list[int]:
    ids = [vocabulary.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(vocabulary.is_byte(ids)):
        raise ValueError("Only a vocabulary with byte fallback can encode every text")
    return ids


def _spellings(vocabulary: SentencePieceProcessor) -> dict[int, bytes]:
    """Map each non-special piece id to its UTF-8 bytes."""
    special_checks = (
        vocabulary.is_byte,
        vocabulary.is_control,
        vocabulary.is_unknown,
        vocabulary.is_unused,
    )
    normal_pieces = (
        piece
        for piece in range(len(vocabulary))
        if not any(check(piece) for check in special_checks)
    )
    return {
        piece: vocabulary.id_to_piece(piece).replace("▁", " ").encode()
        for piece in normal_pieces
    }


def _sample_edges(
    edges: _Edges, node: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    target = edges.floor[node] + (
        (random_bits >> 32).view(np.int64) * edges.total[node] >> 32
    )
    edge = edges.first[node]
    active = np.flatnonzero(edges.ceiling[edge] <= target)
    while len(active):
        edge[active] += 1
        active = active[edges.ceiling[edge[active]] <= target[active]]
    return edge


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
