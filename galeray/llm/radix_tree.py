"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Each node branches on one byte and uses the smallest of four layouts that fits its children. Path compression stores
a non-branching run of bytes in the `prefix` of the node below it. Keys may be prefixes of one another.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence


class _Listed:
    """Node4 and Node16 layouts: parallel arrays of up to 4 or 16 sorted key bytes and their children."""

    __slots__ = ("capacity", "children", "keys")

    def __init__(self, capacity: int = 4) -> None:
        self.capacity = capacity
        self.keys = bytearray()
        self.children = []

    def get(self, byte: int) -> "Node | None":
        return self.children[slot] if (slot := self.keys.find(byte)) >= 0 else None

    def put(self, byte: int, child: "Node") -> None:
        slot = bisect_left(self.keys, byte)
        self.keys.insert(slot, byte)
        self.children.insert(slot, child)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return zip(self.keys, self.children, strict=True)

    def larger(self) -> "_Listed | _Indexed":
        return _Listed(16) if self.capacity < 16 else _Node48()


class _Node48:
    """Node48 layout: up to 48 children, with a lookup table from key byte to 1-based slot."""

    __slots__ = ("children", "slots")
    capacity = 48

    def __init__(self) -> None:
        self.slots, self.children = bytearray(256), [None]

    def get(self, byte: int) -> "Node | None":
        return self.children[self.slots[byte]]

    def put(self, byte: int, child: "Node") -> None:
        self.slots[byte] = len(self.children)
        self.children.append(child)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return (
            (byte, self.children[slot]) for byte, slot in enumerate(self.slots) if slot
        )

    def larger(self) -> "_Direct":
        return _Direct()


class _Direct:
    """Node256 layout: an array of children indexed directly by key byte."""

    __slots__ = ("children",)
    capacity = 256

    def __init__(self) -> None:
        self.children = [None] * 256

    def get(self, byte: int) -> "Node | None":
        return self.children[byte]

    def put(self, byte: int, child: "Node") -> None:
        self.children[byte] = child

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return ((byte, child) for byte, child in enumerate(self.children) if child)


class Node:
    """A tree node with a compressed `prefix`, the `values` of the key that ends at this node, and its children."""

    __slots__ = ("fanout", "layout", "prefix", "values")

    def __init__(self, prefix: bytes = b"") -> None:
        self.prefix = prefix
        self.values = []
        self.layout = _Listed()
        self.fanout = 0

    def _adopt(self, byte: int, child: "Node") -> "Node":
        if self.fanout == self.layout.capacity:
            old_layout, self.layout = self.layout, self.layout.larger()
            for item in old_layout.items():
                self.layout.put(*item)
        self.layout.put(byte, child)
        self.fanout += 1
        return child

    def _cut_prefix(self, length: int) -> None:
        """Split the prefix at `length`, moving the remainder, values and children to a new child node."""
        byte = self.prefix[length]
        child = Node(self.prefix[length + 1 :])
        child.values, child.layout, child.fanout = self.values, self.layout, self.fanout
        self.prefix, self.values, self.layout, self.fanout = (
            self.prefix[:length],
            [],
            _Listed(),
            0,
        )
        self._adopt(byte, child)

    def insert(self, key: bytes, value: object) -> None:
        """Append `value` to the values stored under `key`."""
        node, position = self, 0
        while True:
            if not key.startswith(node.prefix, position):
                node._cut_prefix(common_prefix_length(node.prefix, key[position:]))
            position += len(node.prefix)
            if position == len(key):
                node.values.append(value)
                return
            node = node.layout.get(key[position]) or node._adopt(
                key[position], Node(key[position + 1 :])
            )
            position += 1

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, Sequence]]:
        """Yield `(depth, values)` in key order for each distinct prefix of length `depth * width` bytes.

        An aligned prefix may end inside a compressed path. Values at unaligned nodes are skipped.
        """
        stack = [(self, -1)]
        while stack:
            node, branch_offset = stack.pop()
            end = branch_offset + 1 + len(node.prefix)
            for depth in range(branch_offset // width + 1, end // width + 1):
                yield depth, node.values if depth * width == end else ()
            stack += reversed([(child, end) for _, child in node.layout.items()])


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length in bytes of the longest common prefix of two keys."""
    mismatches = (
        i for i, (a, b) in enumerate(zip(first, second, strict=False)) if a != b
    )
    return next(mismatches, min(len(first), len(second)))
