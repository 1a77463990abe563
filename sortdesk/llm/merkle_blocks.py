"""An aligned subtree of a Merkle tree, stored in van Emde Boas layout.

The subtree is split at half its height. The top subtree is stored first, followed by each bottom subtree, and each
is laid out recursively. A leaf-to-root path therefore touches few contiguous memory regions, regardless of cache
line or page size (Prokop, "Cache-Oblivious Algorithms", 1999). The layout is pointer-free: a node's offset is
computed from its level and its index within that level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import Self

import numpy as np

DIGEST_DTYPE = np.dtype("V32")
_HEX_DIGITS = 2 * DIGEST_DTYPE.itemsize


def node_count(arity: int, levels: int) -> int:
    """Return the number of nodes in a perfect tree with the given number of levels."""
    return (arity**levels - 1) // (arity - 1)


def tree_height(arity: int, width: int) -> int:
    """Return the number of hashing rounds needed to reduce ``width`` nodes to a single root."""
    height = 0
    while arity**height < width:
        height += 1
    return height


def node_offsets(
    arity: int, levels: int, depth: int, indices: np.ndarray
) -> np.ndarray:
    """Return the storage offsets of the nodes at ``indices``, ``depth`` levels below the root of a ``levels`` tree."""
    offsets = np.zeros_like(indices)
    while depth:
        top_levels = levels // 2
        if depth < top_levels:
            levels = top_levels
        else:
            levels = levels - top_levels
            depth = depth - top_levels
            subtree_index, indices = np.divmod(indices, arity**depth)
            offsets += node_count(arity, top_levels) + subtree_index * node_count(
                arity, levels
            )
    return offsets


@dataclass(frozen=True)
class MerkleBlock:
    """``height`` levels of digests over ``width`` inputs. A parent is the SHA-256 of its children's hex digests.

    The last node of a level may have fewer than ``arity`` children, or only one. Unused slots are zero-filled.
    """

    arity: int
    height: int
    width: int
    nodes: np.ndarray

    @classmethod
    def build(cls, arity: int, height: int, digests: Sequence[bytes]) -> Self:
        block = cls(
            arity,
            height,
            len(digests),
            np.zeros(node_count(arity, height + 1), DIGEST_DTYPE),
        )
        block.nodes[block._level(0)] = np.frombuffer(b"".join(digests), DIGEST_DTYPE)
        for level in range(height):
            children, stride = (
                block.nodes[block._level(level)].tobytes().hex().encode(),
                arity * _HEX_DIGITS,
            )
            parents = b"".join(
                sha256(children[i : i + stride]).digest()
                for i in range(0, len(children), stride)
            )
            block.nodes[block._level(level + 1)] = np.frombuffer(parents, DIGEST_DTYPE)
        return block

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def paths(self, slots: np.ndarray) -> list[list[tuple[str, str]]]:
        """Return each input slot's proof path: the left and right siblings' hex digests at every level, bottom up."""
        paths = [[] for _ in slots]
        for level in range(self.height):
            parent, offset = np.divmod(slots // self.arity**level, self.arity)
            children = parent[:, None] * self.arity + np.arange(self.arity)
            hex_digests = self.nodes[self._addresses(level, children)].tobytes().hex()
            first = np.arange(len(slots)) * self.arity
            n_children = (children < self._width_at(level)).sum(axis=1)
            bounds = (
                np.column_stack(
                    [first, first + offset, first + offset + 1, first + n_children]
                )
                * _HEX_DIGITS
            )
            for path, (start, node_start, node_end, end) in zip(paths, bounds.tolist()):
                path.append((hex_digests[start:node_start], hex_digests[node_end:end]))
        return paths

    def _width_at(self, level: int) -> int:
        return -(-self.width // self.arity**level)

    def _level(self, level: int) -> np.ndarray:
        return self._addresses(level, np.arange(self._width_at(level)))

    def _addresses(self, level: int, indices: np.ndarray) -> np.ndarray:
        return node_offsets(self.arity, self.height + 1, self.height - level, indices)
