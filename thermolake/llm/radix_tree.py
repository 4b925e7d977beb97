"""An adaptive radix tree over byte strings.

Inner nodes grow with their number of children: a short sorted list, then an
index of 256 bytes into a list, then a list with a place for every byte. Bytes
that all keys below a node share are kept in the node, not in nodes of their
own.
"""

from __future__ import annotations

from collections.abc import Iterator

_LISTED = 16
_INDEXED = 48


def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    short = min(len(a), len(b))
    if a[:short] == b[:short]:
        return short
    low, high = 0, short  # a[:low] is shared, a[:high] is not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class RadixNode:
    """``path`` are the bytes shared below the byte that leads here, ``item``
    the number of the key that ends here or None, ``sample`` the number of some
    key at or below the node."""

    __slots__ = ("path", "item", "sample", "_bytes", "_children")

    def __init__(self, path: bytes, item: int | None, sample: int) -> None:
        self.path, self.item, self.sample = path, item, sample
        self._bytes: bytearray | None = bytearray()
        self._children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self._bytes is None:
            return self._children[byte]
        if len(self._bytes) == 256:
            place = self._bytes[byte]
            return self._children[place - 1] if place else None
        place = self._bytes.find(byte)
        return self._children[place] if place >= 0 else None

    def put(self, byte: int, node: RadixNode) -> None:
        """Adds a child, or replaces the one at ``byte``."""
        if self._bytes is not None and len(self._bytes) < 256:
            place = self._bytes.find(byte)
            if place >= 0:
                self._children[place] = node
                return
            if len(self._bytes) < _LISTED:
                self._bytes.append(byte)
                self._children.append(node)
                return
            index = bytearray(256)
            for place, key in enumerate(self._bytes):
                index[key] = place + 1
            self._bytes = index
        if self._bytes is not None:
            place = self._bytes[byte]
            if place:
                self._children[place - 1] = node
                return
            if len(self._children) < _INDEXED:
                self._children.append(node)
                self._bytes[byte] = len(self._children)
                return
            self._children = [self._children[place - 1] if place else None for place in self._bytes]
            self._bytes = None
        self._children[byte] = node

    def children(self) -> Iterator[RadixNode]:
        return (node for node in self._children if node is not None)


class RadixTree:
    """Keys are numbered in the order in which they are added."""

    def __init__(self) -> None:
        self.root: RadixNode | None = None
        self.size = 0

    def add(self, key: bytes) -> int:
        """Adds a key that the tree does not have yet and returns its number."""
        item, self.size = self.size, self.size + 1
        if self.root is None:
            self.root = RadixNode(key, item, item)
            return item
        above, branch, node, at = None, 0, self.root, 0
        while True:
            shared = common_length(node.path, key[at : at + len(node.path)])
            if shared < len(node.path):
                split = RadixNode(node.path[:shared], None, node.sample)
                split.put(node.path[shared], node)
                node.path = node.path[shared + 1 :]
                if above is None:
                    self.root = split
                else:
                    above.put(branch, split)
                node = split
            at += shared
            if at == len(key):
                node.item = item
                return item
            below = node.child(key[at])
            if below is None:
                node.put(key[at], RadixNode(key[at + 1 :], item, item))
                return item
            above, branch, node, at = node, key[at], below, at + 1
