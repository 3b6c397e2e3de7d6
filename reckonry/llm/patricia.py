"""A compressed radix trie of byte strings that tracks each key's smallest identifier and can spill subtrees."""

from collections.abc import Iterator
from dataclasses import dataclass, field

# Approximate Python object sizes, used for the memory budget.
_NODE_BYTES, _ENTRY_BYTES = 400, 150


@dataclass(slots=True, eq=False)
class Node:
    """A trie node. Terminal nodes have ``entries``, with one ``(identifier, *payload)`` tuple per insertion."""

    label: bytes
    weight: int = 0
    children: dict[int, "Node"] = field(default_factory=dict)
    entries: list[tuple] = field(default_factory=list)
    owner: int | None = None
    is_spilled: bool = False


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    """Return the length in bytes of the common prefix of ``label`` and ``key[start:]``."""
    if key.startswith(label, start):
        return len(label)
    size = min(len(label), len(key) - start)
    if not key.startswith(label[:16], start):
        size = min(size, 16)
    diff_bits = int.from_bytes(label[:size]) ^ int.from_bytes(key[start : start + size])
    return size - (diff_bits.bit_length() + 7) // 8


def _iter_terminals(root: Node, prefix: bytes) -> Iterator[tuple[bytes, Node]]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.entries:
            yield key, node
        stack.extend((key, child) for child in node.children.values())


class PatriciaTrie:
    def __init__(self) -> None:
        self._root = Node(b"")

    @property
    def weight(self) -> int:
        """Estimated memory usage of the trie, in bytes."""
        return self._root.weight

    def insert(self, key: bytes, identifier: int | None, *payload: int) -> bool:
        """Insert an occurrence of ``key``, or return False if its subtree spilled. A ``None`` identifier sorts last."""
        node = self._root
        path = [self._root]
        offset = 0
        added_bytes = _ENTRY_BYTES
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = node.children[key[offset]] = Node(key[offset:])
                added_bytes += _NODE_BYTES + len(child.label)
            elif child.is_spilled:
                return False
            elif (prefix_len := _common_prefix_length(child.label, key, offset)) < len(
                child.label
            ):
                split_node = Node(
                    child.label[:prefix_len],
                    child.weight,
                    {child.label[prefix_len]: child},
                )
                child.label, child.weight = (
                    child.label[prefix_len:],
                    child.weight - prefix_len,
                )
                child = node.children[key[offset]] = split_node
            node, offset = child, offset + len(child.label)
            path.append(node)
        node.entries.append((identifier, *payload))
        if identifier is not None and (node.owner is None or identifier < node.owner):
            node.owner = identifier
        for ancestor in path:
            ancestor.weight += added_bytes
        return True

    def terminals(self) -> Iterator[tuple[bytes, Node]]:
        """Iterate over every stored key and its terminal node."""
        return _iter_terminals(self._root, b"")

    def spill(self) -> list[tuple[bytes, Node]]:
        """Evict the largest subtree of at most half the trie's weight and return its keys and terminal nodes.

        Later inserts into that subtree are rejected. The trie is never emptied, so each pass leaves fewer keys to
        reinsert elsewhere.
        """
        heavy_path, candidates = [self._root], []
        for depth, node in enumerate(heavy_path):
            for child in node.children.values():
                if 2 * child.weight > self.weight:
                    heavy_path.append(child)
                elif not child.is_spilled:
                    candidates.append((child, depth))
        if not candidates:
            return []
        victim, depth = max(candidates, key=lambda candidate: candidate[0].weight)
        path = heavy_path[: depth + 1]
        path[-1].children[victim.label[0]] = Node(victim.label[:1], is_spilled=True)
        for ancestor in path:
            ancestor.weight -= victim.weight
        return list(
            _iter_terminals(victim, b"".join(ancestor.label for ancestor in path))
        )
