"""Words of many texts at once, as numpy arrays instead of one Python string each."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np

SPACE, WORD, OTHER = 0, 1, 2
#: Characters looked at together. Texts are only cut at white space.
CHUNK = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """One entry per word, in the order of the texts."""

    text: np.ndarray  # index of its text
    kind: np.ndarray  # WORD: letters, digits and underscores; OTHER: any other signs
    hash: np.ndarray  # of its lower-case letters, 64 bits
    capitals: np.ndarray  # whether it has several letters, all of them capitals
    prefixes: np.ndarray  # one column per asked length: the hash of its first letters, or of all if it has fewer


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, lower case and capital marks of every code point."""
    chars = [chr(i) for i in range(0x110000)]
    kind = np.fromiter((SPACE if c.isspace() else WORD if c.isalnum() or c == "_" else OTHER for c in chars), np.uint8, len(chars))
    lower = np.fromiter((ord(low) if len(low := c.lower()) == 1 else ord(c) for c in chars), np.uint32, len(chars))
    capital = np.fromiter((1 if c.isupper() else 2 if c.islower() else 0 for c in chars), np.uint8, len(chars))
    return kind, lower, capital


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    power = lambda base: np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, dtype=np.uint64))])
    return power(BASE), power(np.uint64(pow(int(BASE), -1, 1 << 64)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _scan(codes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """Start and further entries of the words in ``codes``."""
    kinds, lowers, capitals = _tables()
    kind, lower, n = kinds[codes], lowers[codes], len(codes)
    edges = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [n]])
    start, end = edges[:-1], edges[1:]
    found = kind[start] != SPACE
    start, end = start[found], end[found]
    power, inverse = _powers(1 << max(17, int(n).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((lower + np.uint32(1)).astype(np.uint64) * power[:n])])
    hashed = mixed((sums[end] - sums[start]) * inverse[start])
    stop = [np.minimum(start + n, end) for n in lengths]
    first = [mixed((sums[to] - sums[start]) * inverse[start]) for to in stop]
    first = np.stack(first, 1) if first else np.zeros((len(start), 0), dtype=np.uint64)
    marks = capitals[codes]
    small, large = (np.concatenate([[0], np.cumsum(marks == m, dtype=np.int64)]) for m in (2, 1))
    loud = (small[end] == small[start]) & (large[end] > large[start]) & (end - start > 1)
    return start, kind[start], hashed, loud, first


def words_of(texts: list[str | None], lengths: tuple[int, ...] = ()) -> Words:
    """The words of ``texts``; null texts have none. What a word gets does not depend on other texts."""
    texts = [t or "" for t in texts]
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    parts, at = [], 0
    while at < len(codes):
        to = min(at + CHUNK, len(codes))
        while to < len(codes):  # on to the next white space
            spaces = np.flatnonzero(_tables()[0][codes[to:to + 4096]] == SPACE)
            if len(spaces):
                to += int(spaces[0]) + 1
                break
            to = min(to + 4096, len(codes))
        start, *rest = _scan(codes[at:to], lengths)
        parts.append((start + at, *rest))
        at = to
    if not parts:
        return Words(*(np.zeros(0, dtype=t) for t in (np.int64, np.uint8, np.uint64, bool)), np.zeros((0, len(lengths)), dtype=np.uint64))
    start, *rest = (np.concatenate(p) for p in zip(*parts))
    return Words(np.searchsorted(ends, start, side="right"), *rest)
