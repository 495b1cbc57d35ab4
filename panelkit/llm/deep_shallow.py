"""Sorting strings with long common beginnings.

Multikey quicksort orders the strings by their first bytes.  Those still tied at
a set depth go into a blind trie, which keeps only the places where strings
branch: adding a string takes one comparison in full, however long the part
that it shares with the others.
"""

from __future__ import annotations

SHALLOW = 64
BLOCK = 8


def common_start(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class _Branch:
    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict[int, object]):
        self.depth, self.children = depth, children


def _byte(s: bytes, at: int) -> int:
    return s[at] if at < len(s) else -1


def blind_trie_order(strings: list[bytes], members: list[int]) -> list[int]:
    """``members`` (indices into ``strings``) in order."""
    root: object = [members[0]]  # a leaf holds the members with one string
    for m in members[1:]:
        s = strings[m]
        node = root
        while isinstance(node, _Branch):  # blind: only the branching bytes are looked at
            node = node.children.get(_byte(s, node.depth)) or next(iter(node.children.values()))
        other = strings[node[0]]
        shared = common_start(s, other)
        if shared == len(s) == len(other):
            node.append(m)
            continue
        above, node = None, root
        while isinstance(node, _Branch) and node.depth < shared:
            above, node = node, node.children[_byte(s, node.depth)]
        if isinstance(node, _Branch) and node.depth == shared:
            node.children[_byte(s, shared)] = [m]
            continue
        new = _Branch(shared, {_byte(s, shared): [m], _byte(other, shared): node})
        if above is None:
            root = new
        else:
            above.children[_byte(s, above.depth)] = new
    order: list[int] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack.extend(child for _, child in sorted(node.children.items(), key=lambda c: -c[0]))
        else:
            order.extend(node)
    return order


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """Indices of ``strings`` in order; equal strings keep no particular order."""
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) < 2:
            order.extend(members)
        elif depth >= SHALLOW:
            order.extend(blind_trie_order(strings, members))
        else:
            blocks = [strings[m][depth : depth + BLOCK] for m in members]
            pivot = blocks[len(blocks) // 2]
            less = [m for m, b in zip(members, blocks) if b < pivot]
            same = [m for m, b in zip(members, blocks) if b == pivot]
            more = [m for m, b in zip(members, blocks) if b > pivot]
            stack.append((more, depth))
            if len(pivot) < BLOCK:  # these strings end here and are equal
                stack.extend(([m], depth) for m in same)
            else:
                stack.append((same, depth + BLOCK))
            stack.append((less, depth))
    return order
