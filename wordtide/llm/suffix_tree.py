"""Build subtrees of a word-level suffix tree from sorted leaves and extract repeats from the deep internal nodes.

Only the path from the root to the latest leaf is kept in memory. A node is finalized, and its repeats emitted, as
soon as a leaf outside its subtree is added.
"""

from dataclasses import dataclass
from typing import NamedTuple


class Repeat(NamedTuple):
    """A span of ``length`` words, found at each of ``starts`` in a document, that also occurs in an earlier one."""

    doc_id: int
    starts: list[int]
    length: int


@dataclass(slots=True)
class Node:
    """A node ``depth`` words below the root, with its earliest document and its path label's positions there."""

    depth: int
    doc_id: int
    starts: list[int]


class SubtreeBuilder:
    """Finds each leaf's deepest ancestor, at ``min_depth`` or deeper, that is shared with an earlier document."""

    def __init__(self, min_depth: int):
        self.min_depth = min_depth
        self._path: list[Node] = []
        self._label = b""
        self._repeats: list[Repeat] = []

    def add(self, label: bytes, doc_id: int, starts: list[int], n_words: int) -> None:
        """Add the next leaf in ``label`` order. The label consists of ``n_words`` words, each followed by a space."""
        self._climb(
            n_words
            if label == self._label
            else count_common_prefix_words(self._label, label)
        )
        self._path.append(Node(n_words, doc_id, starts))
        self._label = label

    def finish(self) -> None:
        """Finalize all open nodes."""
        self._climb(0)

    def take_repeats(self) -> list[Repeat]:
        """Return and clear the repeats found since the last call."""
        repeats, self._repeats = self._repeats, []
        return repeats

    def _climb(self, depth: int) -> None:
        """Finalize nodes below the next leaf's branching ``depth``, keeping a node there if it meets ``min_depth``."""
        path = self._path
        while len(path) > 1 and path[-2].depth >= depth:
            child = path.pop()
            self._adopt(path[-1], child)
        if depth < self.min_depth:
            path.clear()
        else:
            # Split the edge. The new node has only one child so far and inherits its earliest document.
            path[-1].depth = depth

    def _adopt(self, parent: Node, child: Node) -> None:
        """Merge ``child`` into ``parent``, keeping the earlier document and emitting a repeat for the later one."""
        if child.doc_id == parent.doc_id:
            parent.starts += child.starts
        elif child.doc_id > parent.doc_id:
            self._repeats.append(Repeat(child.doc_id, child.starts, parent.depth))
        else:
            self._repeats.append(Repeat(parent.doc_id, parent.starts, parent.depth))
            parent.doc_id, parent.starts = child.doc_id, child.starts


def count_common_prefix_words(label: bytes, other: bytes) -> int:
    """Count the complete words in the longest common prefix of two labels."""
    n_bytes = min(len(label), len(other))
    diff_bits = int.from_bytes(label[:n_bytes]) ^ int.from_bytes(other[:n_bytes])
    return label.count(b" ", 0, n_bytes - (diff_bits.bit_length() + 7) // 8)
