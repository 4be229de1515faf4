"""An adaptive radix tree over byte keys, with compressed paths and node layouts that grow with their children."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

_LIST_SIZE = 16    # up to so many children: a sorted list of their first bytes
_INDEX_SIZE = 48   # up to so many: a 256-byte index into the children; above: one slot a byte


class Node:
    """The bytes on the way to it from its parent, the value of the key that ends here, and its children."""

    __slots__ = ("path", "value", "keys", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.keys: bytearray | None = bytearray()
        self.children: list = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        if len(self.keys) == 256:
            return self.children[self.keys[byte] - 1] if self.keys[byte] else None
        at = self.keys.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child, or take the place of the one that starts with the same byte."""
        byte = node.path[0]
        if self.keys is None:
            self.children[byte] = node
        elif len(self.keys) == 256:
            if self.keys[byte]:
                self.children[self.keys[byte] - 1] = node
            elif len(self.children) < _INDEX_SIZE:
                self.children.append(node)
                self.keys[byte] = len(self.children)
            else:
                slots: list = [None] * 256
                for other in [*self.children, node]:
                    slots[other.path[0]] = other
                self.keys, self.children = None, slots
        else:
            at = bisect_left(self.keys, byte)
            if at < len(self.keys) and self.keys[at] == byte:
                self.children[at] = node
                return
            self.keys.insert(at, byte)
            self.children.insert(at, node)
            if len(self.keys) > _LIST_SIZE:
                index = bytearray(256)
                for place, first in enumerate(self.keys, 1):
                    index[first] = place
                self.keys = index

    def in_order(self) -> Iterator[Node]:
        """The children by their first byte."""
        if self.keys is not None and len(self.keys) == 256:
            return (self.children[place - 1] for place in self.keys if place)
        return (node for node in self.children if node is not None)


def _common(a: bytes, b: memoryview) -> int:
    """How many leading bytes are equal."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:
        middle = (low + n) // 2
        low, n = (middle, n) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Store a value, which is not None, under a key."""
        node, rest = self.root, memoryview(key)
        while rest:
            below = node.child(rest[0])
            if below is None:
                node.put(Node(bytes(rest), value))
                return
            shared = _common(below.path, rest)
            if shared < len(below.path):
                fork = Node(below.path[:shared])
                below.path = below.path[shared:]
                fork.put(below)
                node.put(fork)
                below = fork
            node, rest = below, rest[shared:]
        node.value = value
