"""A trie of sorted sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

_ONE = np.uint64(1)


@dataclass
class _Node:
    edge: np.ndarray  # Tokens on the edge from the parent to this node.
    smallest: int  # Minimum size of any set in this subtree.
    longest: int  # Maximum number of tokens after the edge for any set in this subtree.
    members: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class SetTrie:
    """A trie of sets stored as ascending arrays of token ranks. Common prefixes share a path.

    A set's size may exceed its number of listed tokens: tokens unique to one set can be omitted,
    since they only contribute to the union.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._root = _Node(np.empty(0, np.int64), 0, 0)
        for set_index, tokens in enumerate(sets):
            self._insert(set_index, tokens)

    def search(
        self,
        probe_sets: Sequence[np.ndarray],
        probe_sizes: np.ndarray,
        threshold_pct: int,
        owned_tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) with Jaccard similarity >= ``threshold_pct``.

        ``owned_tokens`` is a mask over token ranks. A pair is reported only if its first common
        token is flagged, so overlapping searches can partition the pairs without duplicates.
        """
        probes = _BitMatrix(probe_sets, len(owned_tokens))
        owned_bits = _BitMatrix([np.flatnonzero(owned_tokens)], len(owned_tokens)).bits[
            0
        ]

        def meets_threshold(
            overlap: np.ndarray, candidates: np.ndarray, size: int
        ) -> np.ndarray:
            return overlap * (100 + threshold_pct) >= threshold_pct * (
                probe_sizes[candidates] + size
            )

        all_probes = np.arange(len(probe_sets))
        zero_overlap = np.zeros(len(probe_sets), np.int64)
        stack = [
            (child, all_probes, zero_overlap) for child in self._root.children.values()
        ]
        while stack:
            node, candidates, parent_overlap = stack.pop()
            # Count the overlap along an edge once for all sets in its subtree.
            words, masks = _to_sparse_bitset(node.edge)
            intersection = probes.bits[candidates[:, None], words] & masks
            overlap = parent_overlap + np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )

            max_suffix_overlap = np.minimum(
                probes.count_after(candidates, node.edge[-1]), node.longest
            )
            can_match = meets_threshold(
                overlap + max_suffix_overlap, candidates, node.smallest
            )
            first_hit_rows = np.flatnonzero(
                can_match & (parent_overlap == 0) & (overlap > 0)
            )
            if len(first_hit_rows):
                first_word = (intersection[first_hit_rows] != 0).argmax(axis=1)
                bits = intersection[first_hit_rows, first_word]
                can_match[first_hit_rows] = (
                    bits & ~(bits - _ONE) & owned_bits[words[first_word]]
                ) != 0

            candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates):
                for set_index in node.members:
                    yield set_index, candidates[
                        meets_threshold(overlap, candidates, self._sizes[set_index])
                    ]
                stack.extend(
                    (child, candidates, overlap) for child in node.children.values()
                )

    def _insert(self, set_index: int, tokens: np.ndarray) -> None:
        node = self._root
        size = int(self._sizes[set_index])
        while len(tokens):
            first_token = int(tokens[0])
            child = node.children.setdefault(first_token, _Node(tokens, size, 0))
            prefix_length = _common_prefix_length(child.edge, tokens)
            if prefix_length < len(child.edge):
                prefix, child.edge = (
                    child.edge[:prefix_length],
                    child.edge[prefix_length:],
                )
                children = {int(child.edge[0]): child}
                child = _Node(
                    prefix,
                    child.smallest,
                    child.longest + len(child.edge),
                    [],
                    children,
                )
                node.children[first_token] = child
            node, tokens = child, tokens[prefix_length:]
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, len(tokens)
            )
        node.members.append(set_index)


class _BitMatrix:
    """A matrix of bitsets with one row of 64-bit words per set."""

    def __init__(self, sets: Sequence[np.ndarray], universe_size: int):
        self.bits = np.zeros((len(sets), universe_size // 64 + 1), np.uint64)
        for row, tokens in zip(self.bits, sets):
            words, masks = _to_sparse_bitset(tokens)
            row[words] = masks
        cumulative_counts = np.bitwise_count(self.bits).cumsum(axis=1, dtype=np.int32)
        self._after_word = cumulative_counts[:, -1:] - cumulative_counts

    def count_after(self, rows: np.ndarray, token: int) -> np.ndarray:
        word, bit = divmod(int(token), 64)
        count_in_word = np.bitwise_count(
            self.bits[rows, word] >> np.uint64(bit) >> _ONE
        )
        return self._after_word[rows, word] + count_in_word


def _to_sparse_bitset(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending tokens to 64-bit word indices and a bit mask for each word."""
    words = tokens >> 6
    starts = np.flatnonzero(words != np.append(-1, words[:-1]))
    return words[starts], np.bitwise_or.reduceat(
        _ONE << (tokens & 63).astype(np.uint64), starts
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
