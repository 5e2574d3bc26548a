"""Deep-shallow suffix sorting within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004): multikey
quicksort orders most suffixes by their leading bytes, and blind tries resolve the remaining ties with one full
comparison per suffix, regardless of common prefix length.
"""

from collections.abc import Iterator

import numpy as np

_SYMBOL_BYTES = 8
_SHALLOW_SYMBOLS = 8


def _multikey_quicksort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows and the start offset of each group of equal rows in that order.

    Each pass applies a three-way partition around a pivot symbol to every unsorted group. Rows equal to the
    pivot advance to their next symbol.
    """
    count, length = symbols.shape
    order = np.arange(count)
    depth = np.zeros(count, np.int64)
    is_group_start = np.arange(count) == 0
    rng = np.random.default_rng(0)
    active = np.arange(count)
    while len(active):
        starts = np.flatnonzero(is_group_start[active])
        sizes = np.diff(starts, append=len(active))
        symbol = symbols[order[active], depth[active]]
        pivot = np.repeat(symbol[starts + rng.integers(sizes)], sizes)
        partition = (
            np.repeat(3 * np.arange(len(starts)), sizes)
            + (symbol >= pivot)
            + (symbol > pivot)
        )
        permutation = np.argsort(partition, kind="stable")
        order[active], partition = order[active[permutation]], partition[permutation]
        is_group_start[active] = np.diff(partition, prepend=-1) > 0
        depth[active] += partition % 3 == 1
        active = active[
            (np.bincount(partition)[partition] > 1) & (depth[active] < length)
        ]
    return order, np.flatnonzero(is_group_start)


class _BlindTrie:
    """A compacted trie of equal-length strings that stores only the bytes at which they branch.

    An internal node is ``(depth, children keyed by byte)``. A leaf is ``(string length, indices of equal strings)``.
    """

    def __init__(self, strings: list[bytes]):
        self._strings = strings
        self._length = len(strings[0])
        self._top = {0: (self._length, [0])}
        for index in range(1, len(strings)):
            self._insert(index)

    def _insert(self, index: int) -> None:
        string = self._strings[index]
        depth, entries = self._top[0]
        while depth < self._length:
            depth, entries = entries.get(string[depth]) or next(iter(entries.values()))
        closest = self._strings[entries[0]]
        if closest == string:
            entries.append(index)
            return
        lcp_length = (
            8 * self._length
            - (int.from_bytes(string) ^ int.from_bytes(closest)).bit_length()
        ) // 8
        children, byte = self._top, 0
        while children[byte][0] < lcp_length:
            depth, children = children[byte]
            byte = string[depth]
        if children[byte][0] > lcp_length:
            children[byte] = (lcp_length, {closest[lcp_length]: children[byte]})
        children[byte][1][string[lcp_length]] = (self._length, [index])

    def __iter__(self) -> Iterator[int]:
        stack = [self._top[0]]
        while stack:
            depth, entries = stack.pop()
            if depth == self._length:
                yield from entries
            else:
                stack.extend(entries[byte] for byte in sorted(entries, reverse=True))


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and their longest common prefix (LCP) array."""
    count, length = suffixes.shape
    prefixes = np.zeros((count, _SHALLOW_SYMBOLS * _SYMBOL_BYTES), np.uint8)
    prefixes[:, :length] = suffixes[:, : prefixes.shape[1]]
    order, starts = _multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
    sizes = np.diff(starts, append=count)
    for start, size in zip(
        starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True
    ):
        group = order[start : start + size].tolist()
        order[start : start + size] = [
            group[index]
            for index in _BlindTrie([suffixes[row].tobytes() for row in group])
        ]
    mismatches = np.ones((count, length + 1), bool)
    mismatches[1:, :length] = suffixes[order[1:]] != suffixes[order[:-1]]
    return order, mismatches.argmax(axis=1)
