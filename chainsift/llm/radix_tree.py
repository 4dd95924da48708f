"""Adaptive radix tree over byte keys.

A node holds its children in one of four layouts that grow with their number:
4 and 16 sorted key bytes, a 256-byte index into 48 places, or 256 places.
Bytes without a branch are compressed into the node's ``prefix``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix


class Sorted:
    """Up to ``size`` children behind a sorted list of their key bytes."""

    __slots__ = ("bytes", "nodes", "size")

    def __init__(self, size: int):
        self.size = size
        self.bytes = bytearray()
        self.nodes: list[Node] = []

    def get(self, byte: int) -> Node | None:
        place = self.bytes.find(byte)
        return self.nodes[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        place = bisect_left(self.bytes, byte)
        if place < len(self.bytes) and self.bytes[place] == byte:
            self.nodes[place] = node
        else:
            self.bytes.insert(place, byte)
            self.nodes.insert(place, node)

    def full(self) -> bool:
        return len(self.nodes) == self.size

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children, found through one index byte for each key byte."""

    __slots__ = ("index", "nodes")
    size = 48

    def __init__(self):
        self.index = bytearray(b"\xff" * 256)
        self.nodes: list[Node] = []

    def get(self, byte: int) -> Node | None:
        place = self.index[byte]
        return self.nodes[place] if place != 255 else None

    def put(self, byte: int, node: Node) -> None:
        place = self.index[byte]
        if place != 255:
            self.nodes[place] = node
        else:
            self.index[byte] = len(self.nodes)
            self.nodes.append(node)

    def full(self) -> bool:
        return len(self.nodes) == self.size

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[place]) for byte, place in enumerate(self.index) if place != 255)


class Direct:
    """One place for each of the 256 key bytes."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        self.nodes[byte] = node

    def full(self) -> bool:
        return False

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


def _larger(layout: Sorted | Indexed) -> Sorted | Indexed | Direct:
    grown = {4: lambda: Sorted(16), 16: Indexed, 48: Direct}[layout.size]()
    for byte, node in layout.items():
        grown.put(byte, node)
    return grown


class Node:
    """A branch or the end of a key; ``value`` belongs to the key that ends here."""

    __slots__ = ("prefix", "children", "value")

    def __init__(self, prefix: bytes, value=None):
        self.prefix = prefix
        self.children: Sorted | Indexed | Direct = Sorted(4)
        self.value = value

    def add(self, byte: int, node: Node) -> None:
        if self.children.get(byte) is None and self.children.full():
            self.children = _larger(self.children)
        self.children.put(byte, node)


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Set the value of a key."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.add(key[at], Node(key[at:], value))
                return
            rest = key[at : at + len(child.prefix)]
            if rest != child.prefix:
                shared = len(commonprefix((rest, child.prefix)))
                fork = Node(child.prefix[:shared])
                child.prefix = child.prefix[shared:]
                fork.add(child.prefix[0], child)
                node.add(key[at], fork)
                child = fork
            node, at = child, at + len(child.prefix)
        node.value = value

    def bottom_up(self) -> Iterator[tuple[Node, int]]:
        """Every node with the length of its key, children before parents."""
        stack = [(self.root, 0, False)]
        while stack:
            node, length, done = stack.pop()
            if done:
                yield node, length
                continue
            stack.append((node, length, True))
            stack.extend((child, length + len(child.prefix), False) for _, child in node.children.items())
