"""An adaptive radix tree over byte keys.

Each inner node skips the bytes that all keys below it share (path compression), and keeps
its branches in the smallest of four layouts that holds them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

# Branches that each layout holds. The first two list the branches' bytes in order, the
# third has a place for each byte value, and the fourth a branch for each.
SMALL, MEDIUM, LARGE, FULL = 4, 16, 48, 256
NO_PLACE = 255


class Node:
    """The bytes skipped before it, a value if a key ends here, and its branches."""

    __slots__ = ("skipped", "value", "room", "places", "branches")

    def __init__(self, skipped: bytes, value: object = None):
        self.skipped, self.value = skipped, value
        self.room, self.places, self.branches = SMALL, bytearray(), []

    def branch(self, byte: int) -> Node | None:
        """The branch for the next byte of a key."""
        if self.room == FULL:
            return self.branches[byte]
        if self.room == LARGE:
            place = self.places[byte]
            return None if place == NO_PLACE else self.branches[place]
        place = self.places.find(byte)
        return None if place < 0 else self.branches[place]

    def put(self, byte: int, node: Node) -> None:
        """Set the branch for a byte, in a larger layout if this one is full."""
        if self.room == FULL:
            self.branches[byte] = node
        elif self.room == LARGE:
            if self.places[byte] != NO_PLACE:
                self.branches[self.places[byte]] = node
            elif len(self.branches) < LARGE:
                self.places[byte] = len(self.branches)
                self.branches.append(node)
            else:
                self.branches = [self.branch(b) for b in range(256)]
                self.room, self.places = FULL, bytearray()
                self.branches[byte] = node
        else:
            place = bisect_left(self.places, byte)
            if place < len(self.places) and self.places[place] == byte:
                self.branches[place] = node
            elif len(self.places) < self.room:
                self.places.insert(place, byte)
                self.branches.insert(place, node)
            elif self.room == SMALL:
                self.room = MEDIUM
                self.put(byte, node)
            else:
                places = bytearray([NO_PLACE]) * 256
                for i, b in enumerate(self.places):
                    places[b] = i
                self.room, self.places = LARGE, places
                self.put(byte, node)

    def below(self) -> Iterator[tuple[int, Node]]:
        """The branches with their bytes, in order."""
        if self.room == FULL:
            return ((b, node) for b, node in enumerate(self.branches) if node is not None)
        if self.room == LARGE:
            return ((b, self.branches[place]) for b, place in enumerate(self.places) if place != NO_PLACE)
        return zip(self.places, self.branches)


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from their start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size
    while high - low > 1:
        half = (low + high) // 2
        low, high = (half, high) if a[low:half] == b[low:half] else (low, half)
    return low


class RadixTree:
    """Values by byte keys, which may be prefixes of one another."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        """Set the value (not None) of a key."""
        above, byte, node, at = None, 0, self.root, 0
        while True:
            same = _common(node.skipped, key[at:at + len(node.skipped)])
            if same < len(node.skipped):
                fork = Node(node.skipped[:same])
                fork.put(node.skipped[same], node)
                node.skipped = node.skipped[same + 1:]
                if above is None:
                    self.root = fork
                else:
                    above.put(byte, fork)
                node = fork
            at += same
            if at == len(key):
                node.value = value
                return
            following = node.branch(key[at])
            if following is None:
                node.put(key[at], Node(key[at + 1:], value))
                return
            above, byte, node, at = node, key[at], following, at + 1
