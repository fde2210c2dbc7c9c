"""Balanced parentheses tree with range min-max blocks (Navarro and Sadakane, 2014)."""

from __future__ import annotations

import numpy as np

from marketloom.llm.arrays import offsets

_BLOCK_SIZE = 8


class BalancedParenthesesTree:
    """Tree encoded as a depth-first bit vector, where true opens a node and false closes one.

    A node is identified by its opening position, and all operations are vectorized over arrays of
    positions. The excess at a position is the number of nodes still open before it. Each block of
    excess values is summarized by its minimum and maximum, recursively, so searches skip whole
    subtrees and run in logarithmic time.
    """

    def __init__(self, bits: np.ndarray) -> None:
        self.nodes = np.flatnonzero(bits)
        self._opened = offsets(bits)
        self._leaves = offsets(bits[:-1] & ~bits[1:])
        self._excess = (2 * self._opened - np.arange(len(bits) + 1)).astype(np.int32)
        self._levels = [(_pad_to_blocks(self._excess),) * 2]
        while len(self._levels[-1][0]) > 1:
            min_excess, max_excess = self._levels[-1]
            self._levels.append(
                (
                    _pad_to_blocks(min_excess.min(axis=1)),
                    _pad_to_blocks(max_excess.max(axis=1)),
                )
            )

    def depth(self, nodes: np.ndarray) -> np.ndarray:
        return self._excess[nodes]

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's closing position. Its subtree lies between its two parentheses."""
        return self._search(nodes, self.depth(nodes), direction=1) - 1

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the parent of each node. ``nodes`` must not include the root."""
        return self._search(nodes, self.depth(nodes) - 1, direction=-1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes opened before each position. For a node, this is its preorder index."""
        return self._opened[positions]

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, or ``()`` pairs, opened before each position."""
        return self._leaves[positions]

    def _search(
        self, starts: np.ndarray, excess: np.ndarray, direction: int, level: int = 0
    ) -> np.ndarray:
        """Find the nearest entry at ``level`` past each start whose range contains ``excess``."""
        min_excess, max_excess = self._levels[level]

        def contains_excess(blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
            return (min_excess[blocks] <= targets[:, None]) & (
                targets[:, None] <= max_excess[blocks]
            )

        blocks, start_offsets = np.divmod(starts, _BLOCK_SIZE)
        entry_offsets = np.arange(_BLOCK_SIZE)
        matches = contains_excess(blocks, excess) & (
            entry_offsets * direction > start_offsets[:, None] * direction
        )
        if (unmatched := ~matches.any(axis=1)).any():
            blocks[unmatched] = self._search(
                blocks[unmatched], excess[unmatched], direction, level + 1
            )
            matches[unmatched] = contains_excess(blocks[unmatched], excess[unmatched])
        return (
            blocks * _BLOCK_SIZE
            + entry_offsets[::direction][matches[:, ::direction].argmax(axis=1)]
        )


def _pad_to_blocks(entries: np.ndarray) -> np.ndarray:
    return np.pad(entries, (0, -len(entries) % _BLOCK_SIZE), "edge").reshape(
        -1, _BLOCK_SIZE
    )
