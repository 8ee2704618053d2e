"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Token start positions form a doubly linked list. Each leaf stores ``rank * width + position`` for the
pair starting at that position, and each internal node stores the minimum of its children, so the root
is the leftmost pair of lowest rank. A merge updates three leaves, each in logarithmic time. Short
pieces are merged in vectorized batches, one tree per row; long pieces are merged individually.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Mapping

import numpy as np

from faultcast.llm.arrays import positions_in_runs

# Sentinel for a missing token or an unmergeable pair. Greater than every token id.
NO_RANK = 1 << 22

PairRanks = Callable[[np.ndarray, np.ndarray], np.ndarray]


def merge_many(
    byte_ids: np.ndarray, lengths: np.ndarray, width: int, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to a batch of pieces and return their token counts and concatenated token ids.

    Each piece has at most ``width`` bytes, which must be a power of two no greater than 256.
    """
    # Each piece occupies 2 * width slots in all four arrays, so the same offset indexes all of them.
    shape = (len(lengths), 2 * width)
    offsets = np.arange(len(lengths)) * 2 * width
    tokens = np.full(shape, NO_RANK, np.int32).ravel()
    positions = positions_in_runs(lengths)
    slots = np.repeat(offsets, lengths) + positions
    tokens[slots] = byte_ids
    next_slot = np.arange(1, tokens.size + 1)
    prev_slot = np.arange(-1, tokens.size - 1)

    trees = np.full(shape, NO_RANK * width, np.int32)
    tree = trees.ravel()
    tree[slots + width] = pair_ranks(byte_ids, tokens[slots + 1]) * width + positions
    level_sizes = [width >> shift for shift in range(1, width.bit_length())]
    for n in level_sizes:
        trees[:, n : 2 * n] = np.minimum(
            trees[:, 2 * n : 4 * n : 2], trees[:, 2 * n + 1 : 4 * n : 2]
        )

    def update(offsets: np.ndarray, slots: np.ndarray, ranks: np.ndarray | int) -> None:
        node = slots - offsets
        min_key = ranks * width + node
        node += width
        for _ in level_sizes:
            index = offsets + node
            tree[index] = min_key
            min_key = np.minimum(min_key, tree[index ^ 1])
            node >>= 1
        tree[offsets + 1] = min_key

    while len(offsets := offsets[tree[offsets + 1] < NO_RANK * width]):
        rank, pos = np.divmod(tree[offsets + 1], width)
        left = offsets + pos
        right = next_slot[left]
        successor = next_slot[right]
        tokens[left], tokens[right] = rank, NO_RANK
        next_slot[left], prev_slot[successor] = successor, left
        update(offsets, right, NO_RANK)
        update(offsets, left, pair_ranks(rank, tokens[successor]))
        has_predecessor = pos > 0
        predecessor = prev_slot[left[has_predecessor]]
        update(
            offsets[has_predecessor],
            predecessor,
            pair_ranks(tokens[predecessor], rank[has_predecessor]),
        )
    is_token = tokens < NO_RANK
    return is_token.reshape(shape).sum(axis=1), tokens[is_token]


def merge_one(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    size = len(piece)
    width = 1 << size.bit_length()
    next_pos = array("q", range(1, size + 2))
    prev_pos = array("q", range(-1, size))
    tree = array("q", [NO_RANK * width]) * (2 * width)

    def update(pos: int, rank: int) -> None:
        node, min_key = width + pos, rank * width + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    def get_pair_rank(pos: int) -> int:
        right = next_pos[pos]
        return (
            ranks.get(piece[pos : next_pos[right]], NO_RANK)
            if right < size
            else NO_RANK
        )

    for pos in range(size):
        update(pos, get_pair_rank(pos))
    while tree[1] < NO_RANK * width:
        left = tree[1] % width
        right = next_pos[left]
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        update(right, NO_RANK)
        update(left, get_pair_rank(left))
        if left:
            update(prev_pos[left], get_pair_rank(prev_pos[left]))

    token_ids, pos = [], 0
    while pos < size:
        token_ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return token_ids
