"""A compressed trie of whole texts that knows the smallest id of each text."""

from __future__ import annotations


def _shared_length(edge: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``edge`` equal ``text`` from ``at`` on."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Radix trie of byte strings.

    Texts that begin alike share the nodes of their common beginning, and a chain of
    nodes without a branch is one node with a longer edge. The node at which a text ends
    holds the smallest id it was inserted with.
    """

    def __init__(self) -> None:
        self.edges: list[bytes] = [b""]
        self.children: list[dict[int, int]] = [{}]
        self.smallest: list[int | None] = [None]
        self.n_bytes = 0

    def _add(self, edge: bytes, children: dict[int, int]) -> int:
        self.edges.append(edge)
        self.children.append(children)
        self.smallest.append(None)
        return len(self.edges) - 1

    def _end_node(self, text: bytes) -> int:
        node, at = 0, 0
        while at < len(text):
            child = self.children[node].get(text[at])
            if child is None:
                self.n_bytes += len(text) - at
                child = self.children[node][text[at]] = self._add(text[at:], {})
                return child
            edge = self.edges[child]
            if not text.startswith(edge, at):
                # The lower part keeps its number, so nodes that were returned stay valid.
                shared = _shared_length(edge, text, at)
                self.edges[child] = edge[shared:]
                child = self.children[node][text[at]] = self._add(edge[:shared], {edge[shared]: child})
                edge = edge[:shared]
            node, at = child, at + len(edge)
        return node

    def insert(self, text: bytes, doc_id: int) -> int:
        """Add a text; returns the number of the node that holds its smallest id."""
        node = self._end_node(text)
        known = self.smallest[node]
        if known is None or doc_id < known:
            self.smallest[node] = doc_id
        return node
