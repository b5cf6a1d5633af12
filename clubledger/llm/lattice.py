"""Segmentation lattice for tokenising texts with a SentencePiece vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from clubledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    dictionary_encode_chunks,
    from_binary_array,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
)

_WORD_BOUNDARY_MARKER = "▁"
# Contains whitespace, a ligature and a rare character, which any normalising or lossy model would change.
_ROUND_TRIP_TEST_TEXT = "  a  ﬁ\t\U00013000 "


class Vocabulary:
    """A model's pieces as UTF-8 bytes, with their log-probabilities. The word boundary marker maps to a space.

    The model must be lossless: byte fallback and no normalisation. Unigram models provide log-probabilities.
    BPE models only provide ranks, so their probabilities are derived from those ranks using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        if (
            processor.decode(processor.encode(_ROUND_TRIP_TEST_TEXT))
            != _ROUND_TRIP_TEST_TEXT
        ):
            raise ValueError(
                "The SentencePiece model must have byte fallback and must not normalise text"
            )
        ids = range(processor.get_piece_size())
        self.prefix = (
            " "
            if processor.encode("a", out_type=str)[0].startswith(_WORD_BOUNDARY_MARKER)
            else ""
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        piece_bytes = {
            piece: processor.id_to_piece(piece)
            .replace(_WORD_BOUNDARY_MARKER, " ")
            .encode()
            for piece in regular_ids
        }
        self._index(piece_bytes)
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in ids], pa.large_binary()
        )

        self.log_probabilities = np.array([processor.get_score(piece) for piece in ids])
        if np.all(self.log_probabilities % 1 == 0):
            weights = 1 / np.arange(1, len(regular_ids) + 1)
            self.log_probabilities[regular_ids] = np.log(weights / weights.sum())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to UTF-8 bytes, skipping control pieces."""
        data, piece_offsets = from_binary_array(self._spellings.take(ids))
        texts = to_binary_array(data, piece_offsets[offsets])
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts)

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        """Build a double-array trie, where the child of ``node`` for a byte, if any, is at ``base[node] + byte``."""
        transitions: dict[bytes, set[int]] = {}
        self.joinable = np.zeros((256, 256), bool)
        for piece in piece_bytes.values():
            for prefix_length, byte in enumerate(piece):
                transitions.setdefault(piece[:prefix_length], set()).add(byte)
        nodes, bases, next_free = {b"": 0}, {}, 256
        for prefix, next_bytes in transitions.items():
            bases[prefix] = next_free - min(next_bytes)
            next_free = bases[prefix] + max(next_bytes) + 1
            nodes |= {
                prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes
            }
            if prefix:
                self.joinable[prefix[-1], list(next_bytes)] = True

        self.base = np.zeros(next_free + 256, np.int32)
        self.parent, self.piece = np.full((2, next_free + 256), -1, np.int32)
        self.base[[nodes[prefix] for prefix in bases]] = list(bases.values())
        self.parent[list(nodes.values())[1:]] = [
            nodes[prefix[:-1]] for prefix in nodes if prefix
        ]
        self.piece[[nodes[piece] for piece in piece_bytes.values()]] = list(piece_bytes)


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of piece probabilities to the power ``alpha``.

    Texts are split into independent chunks between bytes that are never adjacent within a piece, and identical
    chunks share a sublattice. A node represents a distinct chunk and its number of remaining bytes. Nodes are
    ordered by remaining bytes, so the first ``end_nodes`` are terminal. The outgoing edges of a node are
    ``first_edge[node]:first_edge[node + 1]``, longest first. Each edge has a ``piece``, a ``target`` node and a
    ``log_probability`` conditional on its source node.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        prefix = pa.scalar(vocabulary.prefix, texts.type)
        separator = pa.scalar("", texts.type)
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(prefix, texts, separator),
        )
        data, self.text_bounds = from_binary_array(prefixed)
        is_boundary = ~vocabulary.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        unique_chunks, chunk_ids, self._chunk_bounds = dictionary_encode_chunks(
            data, self.text_bounds, is_boundary
        )

        chunk_bytes, offsets = from_binary_array(unique_chunks)
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes)
        ranks = np.empty_like(longest_first)
        ranks[longest_first] = np.arange(len(sizes))
        level_sizes = np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1]
        level_offsets = sizes_to_offsets(level_sizes)
        self.end_nodes = len(sizes)
        self._start_nodes = (level_offsets[sizes] + ranks).take(chunk_ids)

        remaining = offsets_to_row_indices(level_offsets)
        node_ranks = concat_ranges(0, level_sizes)
        self._add_edges(
            vocabulary,
            chunk_bytes,
            offsets[1:][longest_first][node_ranks] - remaining,
            remaining,
        )
        sources = offsets_to_row_indices(self.first_edge)
        self.target = level_offsets.take(
            remaining.take(sources) - self.length
        ) + node_ranks.take(sources)
        self._normalise(
            alpha * vocabulary.log_probabilities.take(self.piece),
            level_offsets,
            sources,
        )

    def sample(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, vectorised over chunks. Return the edges and their starting byte offsets.

        Each draw depends only on the text's seed and the position in the text, not on the rest of the batch.
        """
        positions = self._chunk_bounds[:-1]
        nodes = self._start_nodes
        text_keys = seeds - self.text_bounds[:-1].astype(np.uint64) * GOLDEN_GAMMA
        keys = np.repeat(
            text_keys, np.diff(self._chunk_bounds.searchsorted(self.text_bounds))
        )
        sampled_edges = np.full(self.text_bounds[-1], -1, np.int32)
        while len(nodes):
            draws = (
                mix64(keys + positions.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(11)
            ).view(np.int64) * 2.0**-53
            edges = self._choose(nodes, draws)
            sampled_edges[positions] = edges
            active = np.flatnonzero(self.target.take(edges) >= self.end_nodes)
            edges = edges.take(active)
            keys = keys.take(active)
            positions = positions.take(active) + self.length.take(edges)
            nodes = self.target.take(edges)
        starts = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges.take(starts), starts

    def edges(self, node: int) -> range:
        return range(self.first_edge[node], self.first_edge[node + 1])

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first_edge.take(nodes)
        draws -= self._share.take(edges)
        pending = np.flatnonzero(draws >= 0)
        draws = draws.take(pending)
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            draws -= self._share.take(next_edges)
            still_pending = np.flatnonzero(draws >= 0)
            pending = pending.take(still_pending)
            draws = draws.take(still_pending)
        return edges

    def _add_edges(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        remaining: np.ndarray,
    ) -> None:
        """Build edges by traversing the trie from all nodes at once. Nodes with no matching piece use byte fallback."""
        nodes = np.arange(self.end_nodes, len(remaining))
        states = np.zeros(len(nodes), np.int32)
        edge_counts = np.zeros(len(remaining), np.int32)
        matches = []
        while len(nodes):
            length = len(matches) + 1
            children = vocabulary.base.take(states) + data.take(
                offsets.take(nodes) + (length - 1)
            )
            exists = vocabulary.parent.take(children) == states
            pieces = vocabulary.piece.take(children)
            complete = np.flatnonzero(exists & (pieces >= 0))
            sources = nodes.take(complete)
            edge_counts[sources] = running_counts = edge_counts.take(sources) + 1
            matches.append((sources, running_counts, pieces.take(complete)))
            active = np.flatnonzero(exists & (remaining.take(nodes) > length))
            nodes = nodes.take(active)
            states = children.take(active)

        fallback_nodes = np.flatnonzero(edge_counts == 0)[self.end_nodes :]
        edge_counts[fallback_nodes] = 1
        self.first_edge = sizes_to_offsets(edge_counts)
        self.piece, self.length = np.ones((2, self.first_edge[-1]), np.int32)
        self.piece[self.first_edge[fallback_nodes]] = vocabulary.byte_ids[
            data[offsets[fallback_nodes]]
        ]
        for length, (sources, running_counts, pieces) in enumerate(matches, 1):
            edges = self.first_edge.take(sources + 1) - running_counts
            self.piece[edges], self.length[edges] = pieces, length

    def _normalise(
        self, scores: np.ndarray, level_offsets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Run the backward pass, weighting each edge by the total score of all paths from its target."""
        log_totals = np.zeros(level_offsets[-1])
        for start, end in zip(level_offsets[1:-1].tolist(), level_offsets[2:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            scores[edges] += log_totals.take(self.target[edges])
            log_totals[start:end] = np.logaddexp.reduceat(
                scores[edges], self.first_edge[start:end] - edges.start
            )
        self.source = sources
        self.log_probability = scores - log_totals.take(sources)
        # The last edge of each node absorbs any rounding error.
        self._share = np.exp(self.log_probability)
        self._share[self.first_edge[self.end_nodes + 1 :] - 1] = np.inf
