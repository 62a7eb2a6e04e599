"""Deep-shallow sorting of many strings: by words first, then with blind tries where they agree for long."""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 4


def deep_shallow_order(strings: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Row order of `strings` (n x width bytes, ends padded with 0) by group, then by string.

    Multikey quicksort splits the rows by eight bytes at a time, and only rows that still agree go
    on. Those that agree after SHALLOW_WORDS of them have long common prefixes; a blind trie
    orders each such bucket.
    """
    n, width = strings.shape
    order = np.argsort(group, kind="stable")
    bucket = group[order]
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    words = padded.view(">u8")
    tied = _in_ties(bucket)
    for depth in range(min(SHALLOW_WORDS, words.shape[1])):
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        rows = order[at]
        value = words[rows, depth].astype(np.uint64)
        by = np.lexsort((value, bucket[at]))
        order[at], value, own = rows[by], value[by], bucket[at][by]
        fresh = np.r_[True, (own[1:] != own[:-1]) | (value[1:] != value[:-1])]
        # A bucket is named by its first place, so names stay unique and in order.
        bucket = np.where(tied, 0, np.arange(n))
        bucket[at] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        tied = _in_ties(bucket)
    at = np.flatnonzero(tied)
    for part in np.split(at, np.flatnonzero(np.diff(bucket[at])) + 1) if len(at) else []:
        rows = order[part]
        order[part] = rows[blind_trie_order([strings[r].tobytes() for r in rows])]
    return order


def _in_ties(bucket: np.ndarray) -> np.ndarray:
    same = bucket[1:] == bucket[:-1]
    return np.r_[same, False] | np.r_[False, same]


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Order equally long strings with a trie that keeps only the places where they branch.

    A search looks at the branching bytes alone, compares the whole string once with the leaf it
    ends at, and thereby learns where the string leaves the trie.
    """
    width = len(strings[0])
    numbers = [int.from_bytes(s, "big") for s in strings]
    # A leaf is the list of rows with one string; an inner node is (place, {byte: child}).
    root: list | tuple = [0]
    for row in range(1, len(strings)):
        text, node = strings[row], root
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differs = numbers[row] ^ numbers[node[0]]
        if not differs:
            node.append(row)
            continue
        place, other = width - (differs.bit_length() + 7) // 8, strings[node[0]]
        above, node = None, root
        while isinstance(node, tuple) and node[0] < place:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == place:
            node[1][text[place]] = [row]
            continue
        fork = (place, {other[place]: node, text[place]: [row]})
        if above:
            above[1][text[above[0]]] = fork
        else:
            root = fork
    out: list[int] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out += node
    return out


def neighbour_prefixes(strings: np.ndarray, length: np.ndarray, group: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the order, how many bytes its string shares with the one before; -1 where a group begins."""
    a, b = order[:-1], order[1:]
    differ = strings[a] != strings[b]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    shared = np.minimum(shared, np.minimum(length[a], length[b]))
    return np.r_[-1, np.where(group[a] == group[b], shared, -1)]
