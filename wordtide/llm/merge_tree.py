"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

The leaf at each token's start position stores the rank of merging that token with the next, with the position
packed into the low bits. Each internal node stores the minimum of its children, so the root identifies the leftmost
pair with the lowest rank. A merge updates three leaves: those of the two merged tokens and of the preceding token.
Encoding a piece of n bytes therefore takes O(n log n) time.
"""

from collections.abc import Callable, Mapping

import numpy as np

NO_RANK = (1 << 23) - 1
# Maximum width at which a rank and a position can be packed into 31 bits.
MAX_FOREST_WIDTH = 256


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    size = len(piece)
    height = (len(piece) - 1).bit_length()
    width = 1 << height
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    tree = [NO_RANK << height] * (2 * width)

    def get_pair_rank(start: int) -> int:
        right_start = next_pos[start]
        return (
            ranks.get(piece[start : next_pos[right_start]], NO_RANK)
            if right_start < size
            else NO_RANK
        )

    def update(position: int, rank: int) -> None:
        node = width + position
        tree[node] = rank << height | position
        while node := node >> 1:
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    tree[width : width + size] = [
        get_pair_rank(position) << height | position for position in range(size)
    ]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] >> height != NO_RANK:
        start = tree[1] & (width - 1)
        right_start = next_pos[start]
        next_pos[start], next_pos[right_start] = next_pos[right_start], 0
        prev_pos[next_pos[start]] = start
        update(right_start, NO_RANK)
        update(start, get_pair_rank(start))
        if start:
            update(prev_pos[start], get_pair_rank(prev_pos[start]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_pos) if end]


def merge_forest(
    byte_ids: np.ndarray, get_pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply vectorized BPE merges to a batch of short pieces, with one tree per piece and one merge per tree per step.

    ``byte_ids`` has one row per piece, right-padded with at least one -1 to a power-of-two width.
    ``get_pair_ranks`` returns the merged id for each pair of ids, or ``NO_RANK`` if they cannot merge or either is -1.
    The result has each token's id at the position of its first byte, and -1 elsewhere.
    """
    n_pieces, width = byte_ids.shape
    height = width.bit_length() - 1
    ids = byte_ids.flatten()
    # Each row's trailing -1 is also a sentinel before the next row's first token, so no pair spans two pieces.
    next_pos = np.arange(1, len(ids) + 1)
    prev_pos = np.arange(-1, len(ids) - 1)
    forest = np.empty((n_pieces, 2 * width), np.int32)
    forest[:, width:] = get_pair_ranks(ids, np.roll(ids, -1)).reshape(
        n_pieces, width
    ) << height | np.arange(width)
    for level in (width >> step for step in range(1, height + 1)):
        children = forest[:, 2 * level : 4 * level]
        forest[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    nodes = forest.ravel()

    def update(flat_positions: np.ndarray, ranks: np.ndarray | int) -> None:
        position = flat_positions & (width - 1)
        tree_offset = 2 * (flat_positions - position)
        node = width + position
        flat_idx = tree_offset + node
        min_values = (ranks << height | position).astype(np.int32)
        nodes[flat_idx] = min_values
        for _ in range(height):
            np.minimum(min_values, nodes[flat_idx ^ 1], out=min_values)
            node >>= 1
            flat_idx = tree_offset + node
            nodes[flat_idx] = min_values

    row_offsets = np.arange(n_pieces) * width
    while len(
        row_offsets := row_offsets[nodes[2 * row_offsets + 1] >> height != NO_RANK]
    ):
        roots = nodes[2 * row_offsets + 1]
        start = row_offsets + (roots & (width - 1))
        right_start = next_pos[start]
        next_start = next_pos[right_start]
        ids[start], ids[right_start] = roots >> height, -1
        next_pos[start], prev_pos[next_start] = next_start, start
        update(right_start, NO_RANK)
        update(start, get_pair_ranks(ids[start], ids[next_start]))
        interior_start = start[start != row_offsets]
        prev_start = prev_pos[interior_start]
        update(prev_start, get_pair_ranks(ids[prev_start], ids[interior_start]))
    return ids.reshape(n_pieces, width)
