"""Lattice of all segmentations of byte strings into the pieces of a SentencePiece vocabulary."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from firmlake.llm.batches import to_list_array, sizes_to_offsets, get_utf8_buffers

# Costs are negative log probabilities stored as integer millionths of a nat, so sums and tie checks are exact.
COST_UNIT = 1e-6
NO_PATH_COST = 2**62
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Array representation of a SentencePiece vocabulary.

    ``arcs`` is a byte trie rooted at node 0. The arc ``256 * node + byte`` at index i leads to node i + 1, and
    ``node_pieces[i + 1]`` is the ID of the piece ending there, or -1 if there is none. ``joined[256 * a + b]`` is true
    if byte b can follow byte a within a piece or a UTF-8 character.
    """

    surfaces: pa.Array
    costs: np.ndarray
    byte_pieces: np.ndarray
    arcs: pd.Index
    node_pieces: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model, which must have byte fallback enabled.

        Unigram model scores are log probabilities. BPE model scores are merge ranks, which are converted to
        probabilities by applying Zipf's law to the piece order. Fallback bytes get the cost of the rarest piece.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(byte_pieces.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in piece_ids
            if not any(check(piece) for check in reserved_checks)
        ]
        surface_by_id = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }

        neg_log_probs = -np.array(model.get_score(normal_ids))
        if np.array_equal(neg_log_probs, np.round(neg_log_probs)):
            ranks = np.arange(1, len(normal_ids) + 1)
            neg_log_probs = np.log(ranks) + math.log(np.sum(1 / ranks))
        costs = np.full(len(piece_ids), round(neg_log_probs.max() / COST_UNIT))
        costs[normal_ids] = np.round(neg_log_probs / COST_UNIT)

        arcs: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        can_follow = np.zeros((256, 256), bool)
        can_follow[:, 0x80:0xC0] = True
        for piece, surface in surface_by_id.items():
            node = 0
            for byte in surface:
                node = arcs.setdefault(256 * node + byte, len(arcs) + 1)
            piece_by_node[node] = piece
            can_follow[list(surface[:-1]), list(surface[1:])] = True
        surface_by_id |= {
            piece: bytes([byte]) for byte, piece in enumerate(byte_pieces.tolist())
        }
        node_pieces = np.array(
            [piece_by_node.get(node, -1) for node in range(len(arcs) + 1)], np.int32
        )
        surfaces = pa.array([surface_by_id.get(piece, b"") for piece in piece_ids])
        return cls(
            surfaces,
            costs,
            byte_pieces,
            pd.Index(list(arcs)),
            node_pieces,
            can_follow.ravel(),
        )


class Lattice:
    """Concatenated lattices for a batch of non-empty strings, with their forward Viterbi costs.

    Nodes are byte offsets and edges are pieces. An edge's ``slack`` is the extra cost of taking it compared with the
    best path to its end node: the forward cost at its start, plus the edge cost, minus the forward cost at its end.
    """

    def __init__(self, strings: pa.Array, vocabulary: Vocabulary):
        data, self.offsets = get_utf8_buffers(strings)
        self.owners = np.repeat(np.arange(len(strings)), np.diff(self.offsets))
        starts, ends, pieces = _find_edges(
            data, self.offsets[1:][self.owners], vocabulary
        )
        depths = starts - self.offsets[self.owners[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = pieces[order]

        # Vectorize the forward pass across all strings, one byte per step. Unpickled arrays miss the ``ufunc.at``
        # fast path; the view restores it.
        path_costs = vocabulary.costs.view(np.int64)[self.pieces]
        forward_costs = np.full(len(data) + 1, NO_PATH_COST)
        step_offsets = sizes_to_offsets(np.bincount(depths)).tolist()
        for step in map(slice, step_offsets, step_offsets[1:]):
            if step.start:
                path_costs[step] += forward_costs[self.starts[step]]
            np.minimum.at(forward_costs, self.ends[step], path_costs[step])
        self.slack = path_costs - forward_costs[self.ends]
        self.costs = forward_costs[self.offsets[1:]]

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray]:
        """Return the piece IDs on each string's lowest-cost path, and the cost margin to its second-best path.

        The margin is ``NO_PATH_COST`` if there is no second path. Ties go to the path with the longer last piece.
        """
        size = self.offsets[-1] + 1
        best_edges = np.full(size, NO_PATH_COST)
        margins = np.full(size, NO_PATH_COST)
        tight = np.flatnonzero(self.slack == 0)
        np.minimum.at(best_edges, self.ends[tight], tight)
        np.minimum.at(
            margins,
            self.ends,
            np.where(
                best_edges[self.ends] == np.arange(len(self.ends)),
                NO_PATH_COST,
                self.slack,
            ),
        )
        on_path = np.zeros(size, bool)
        frontier = self.offsets[1:]
        on_path[0] = True
        while len(frontier):
            on_path[frontier] = True
            frontier = self.starts[best_edges[frontier]]
            frontier = frontier[~on_path[frontier]]
        path = np.flatnonzero(on_path)[1:]
        offsets = np.searchsorted(path, self.offsets, side="right")
        return to_list_array(
            np.diff(offsets), self.pieces[best_edges[path]]
        ), np.minimum.reduceat(margins[path], offsets[:-1])

    def paths(self, start: int, stop: int) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(extra_cost, edges)`` for every path through the strings in ``[start, stop)``, lowest cost first.

        Runs A* backwards from the last node with the forward cost as the heuristic, so a partial path's priority is
        the sum of its edge slacks. The heuristic is exact and ties go to the path closest to the goal, so only nodes
        on yielded paths are expanded.
        """
        edge_offsets, edges, starts, slack = self._incoming
        goal = int(self.offsets[start])
        tiebreaker = count()
        heap = [(0, int(self.offsets[stop]), 0, None)]
        while heap:
            extra_cost, node, _, tail = heapq.heappop(heap)
            if node > goal:
                for i in range(edge_offsets[node], edge_offsets[node + 1]):
                    heapq.heappush(
                        heap,
                        (
                            extra_cost + slack[i],
                            starts[i],
                            next(tiebreaker),
                            (edges[i], tail),
                        ),
                    )
                continue
            path = []
            while tail:
                edge, tail = tail
                path.append(edge)
            yield extra_cost, path

    @cached_property
    def _incoming(self) -> tuple[list[int], ...]:
        order = np.argsort(self.ends, kind="stable")
        edge_offsets = sizes_to_offsets(np.bincount(self.ends, minlength=1))
        return tuple(
            values.tolist()
            for values in (edge_offsets, order, self.starts[order], self.slack[order])
        )


def _find_edges(
    data: np.ndarray, string_ends: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the start, end and ID of every matching piece by traversing the trie from all characters at once.

    ``string_ends`` holds the end offset of the string containing each byte. Characters without a single-character
    piece use byte fallback.
    """
    is_char_start = np.append((data & 0xC0) != 0x80, True)
    char_indices = np.cumsum(is_char_start) - 1
    has_piece = np.zeros(char_indices[-1], bool)
    starts = np.flatnonzero(is_char_start[:-1])
    nodes, edges = np.zeros(len(starts), np.int64), []
    for length in count(1):
        if not len(starts):
            break
        nodes = vocabulary.arcs.get_indexer(256 * nodes + data[starts + length - 1]) + 1
        pieces = vocabulary.node_pieces[nodes]
        matches = np.flatnonzero(pieces >= 0)
        match_starts = starts[matches]
        edges.append((match_starts, match_starts + length, pieces[matches]))
        first_chars = char_indices[match_starts]
        has_piece[
            first_chars[char_indices[match_starts + length] == first_chars + 1]
        ] = True
        active = np.flatnonzero((nodes > 0) & (starts + length < string_ends[starts]))
        starts, nodes = starts[active], nodes[active]
    fallback_starts = np.flatnonzero(~has_piece[char_indices[:-1]])
    edges.append(
        (
            fallback_starts,
            fallback_starts + 1,
            vocabulary.byte_pieces[data[fallback_starts]],
        )
    )
    return tuple(map(np.concatenate, zip(*edges, strict=True)))
