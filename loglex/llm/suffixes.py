"""Suffix sorting with a difference cover."""

from __future__ import annotations

import numpy as np

#: Three names fit one sort key up to this many symbols.
NAME_BITS = 21
MOST_SYMBOLS = 3_000_000


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (integers from 1) in sorted order.

    The positions 1 and 2 modulo 3 cover every difference, so any two
    suffixes meet at sampled ones after at most two symbols:

    1. sort the sampled positions by their triples and name each distinct triple;
    2. if names repeat, sort the string of names the same way;
    3. sort the remaining suffixes by their first symbol and the rank after it;
    4. merge both by how many sampled suffixes precede each remaining one.
    """
    n = len(symbols)
    if n > MOST_SYMBOLS:
        raise ValueError(f"at most {MOST_SYMBOLS} symbols fit one suffix array")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    s = np.zeros(n + 3, dtype=np.uint64)
    s[:n] = symbols
    bits = np.uint64(NAME_BITS)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    triples = s[sampled] << (bits + bits) | s[sampled + 1] << bits | s[sampled + 2]
    order = np.argsort(triples)
    ranked = triples[order]
    names = np.concatenate([[1], 1 + np.cumsum(ranked[1:] != ranked[:-1])])
    if names[-1] < len(sampled):
        string = np.empty(len(sampled), dtype=np.int64)
        string[order] = names
        order = suffix_array(string)
    sampled = sampled[order]
    rank = np.zeros(n + 3, dtype=np.uint64)
    rank[sampled] = np.arange(1, len(sampled) + 1, dtype=np.uint64)

    rest = np.arange(0, n, 3)
    by_one = lambda i: s[i] << np.uint64(32) | rank[i + 1]
    by_two = lambda i: s[i] << np.uint64(2 * NAME_BITS + 1) | s[i + 1] << np.uint64(NAME_BITS + 1) | rank[i + 2]
    rest = rest[np.argsort(by_one(rest))]
    sampled = sampled[sampled < n]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(by_one(first), by_one(rest)) + np.searchsorted(by_two(second), by_two(rest))
    place = np.arange(len(rest)) + before
    out = np.empty(n, dtype=np.int64)
    taken = np.zeros(n, dtype=bool)
    out[place], taken[place] = rest, True
    out[~taken] = sampled
    return out


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the positions ``starts`` of ``text`` begin a string of ``length`` that another one begins too.

    ``text`` holds integers from 1 to 256. Equal prefixes lie side by side in
    the suffix array, so neighbours are compared, eight symbols at a time.
    """
    wanted = np.zeros(len(text), dtype=bool)
    wanted[starts] = True
    order = suffix_array(text)
    order = order[wanted[order]]
    words = np.zeros(len(text) + length, dtype=np.uint64)
    padded = np.concatenate([text - 1, np.zeros(length + 8, dtype=text.dtype)]).astype(np.uint64)
    for k in range(8):
        words |= padded[k : k + len(words)] << np.uint64(8 * k)
    left, right = order[:-1], order[1:]
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = words[left + offset] == words[right + offset]
        left, right = left[same], right[same]
    found = np.zeros(len(text), dtype=bool)
    found[left] = found[right] = True
    return found[starts]
