"""An adaptive radix tree: keys of bytes, inner nodes whose layout grows with their children, and compressed paths."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator


class Few:
    """Up to 16 children beside their sorted key bytes."""

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Few | Some:
        at = self.keys.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.keys) == 16:
            return Some(self).put(byte, node)
        else:
            at = bisect(self.keys, byte)
            self.keys.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.keys, self.nodes)


class Some:
    """Up to 48 children, found through an index with a place for each byte."""

    __slots__ = ("index", "nodes")

    def __init__(self, smaller: Few):
        self.index, self.nodes = bytearray(256), list(smaller.nodes)
        for place, byte in enumerate(smaller.keys, 1):
            self.index[byte] = place

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.index[byte] - 1] if self.index[byte] else None

    def put(self, byte: int, node: Node) -> Some | Many:
        if self.index[byte]:
            self.nodes[self.index[byte] - 1] = node
        elif len(self.nodes) == 48:
            return Many(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.index[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.index) if place)


class Many:
    """A place for each of the 256 possible children."""

    __slots__ = ("nodes",)

    def __init__(self, smaller: Some):
        self.nodes: list[Node | None] = [None] * 256
        for byte, node in smaller.items():
            self.nodes[byte] = node

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Many:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


class Node:
    """The bytes that lead here from the parent, the children, and the value of the key that ends here."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, value: int | None = None):
        self.label, self.children, self.value = label, Few(), value


def common_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that are equal."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], value))
                return
            if not key.startswith(child.label, at):  # the paths part within the label
                same = common_length(child.label, key[at:at + len(child.label)])
                upper = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children = upper.children.put(child.label[0], child)
                node.children = node.children.put(key[at], upper)
                child = upper
            node, at = child, at + len(child.label)
        node.value = value

    def nodes(self) -> list[tuple[Node, int, int]]:
        """(node, end of its label in the key, place of its parent in this list), parents before children, siblings in order."""
        found = [(self.root, 0, -1)]
        for place, (node, end, _) in enumerate(found):
            found.extend((child, end + len(child.label), place) for _, child in node.children.items())
        return found
