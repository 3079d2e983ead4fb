"""Periodic runs of words: passages that repeat themselves several times in a row.

Each text is read word by word. The suffix automaton's tree of suffix links holds, for every word
sequence read so far, the place where it ended last. Reading word ``i`` gives all endings of the
text up to ``i`` the new place ``i``: the way from their deepest node to the root is recoloured, as in
the access operation of a link-cut tree. An ending of ``n`` words that was last seen at ``e`` is a
repetition with period ``i - e`` if ``n`` is at least that long, and it reaches ``n + i - e`` words back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts whose words are looked at together.
TEXTS = 500
#: A word's distance to the same word before it, where there is none.
NEVER = np.iinfo(np.int32).max

SCHEMA = "words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix."""
    moves, link, length, ends, last = [{}], [-1], [0], [], 0
    for word in words:
        new = len(link)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            to = moves[at][word]
            if length[to] != length[at] + 1:  # only the shorter sequences of ``to`` end here as well
                part = len(link)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = part
                while at >= 0 and moves[at].get(word) == to:
                    moves[at][word] = part
                    at = link[at]
                to = part
            link[new] = to
        ends.append(new)
        last = new
    return link, length, ends


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top of each state's path, where paths go on to the child with most descendants.

    Any way to the root crosses few paths, as with the preferred paths of a link-cut tree, but since
    the whole tree is known they need no balancing.
    """
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        up = link[state]
        size[up] += size[state]
        if not heavy[up] or size[state] > size[heavy[up]]:
            heavy[up] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: Sequence, power: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``power`` (2 or more) periods.

    A run can't be extended by a neighbouring word without losing its period. Runs shorter than
    ``shortest`` words are left out.
    """
    link, length, ends = _automaton(words)
    top = _heavy_paths(link, length)
    colours: dict[int, list[tuple[int, int]]] = {}  # by path, from its lower end up: length of the deepest state, last end
    found: dict[tuple[int, int], int] = {}
    for i, state in enumerate(ends):
        below = -1
        while state > 0:
            path, reach, newest = colours.setdefault(top[state], []), length[state], below
            while path:
                deepest, end = path[-1]
                n, period = min(deepest, reach), i - end
                # The part of a segment that lies on a path further up says nothing new.
                if end != below and n >= (power - 1) * period and n + period >= shortest:
                    found[i - n - period + 1, period] = i
                newest = max(newest, end)
                if deepest <= reach:
                    path.pop()
                if deepest >= reach:
                    break
            path.append((reach, i))
            state, below = link[top[state]], newest
    return sorted((start, end - start + 1, period) for (start, period), end in found.items())


def _gaps(words: list[bytes]) -> list[int]:
    """Distance of each word to the same word before it."""
    last, gaps = {}, []
    for i, word in enumerate(words):
        gaps.append(i - last[word] if word in last else NEVER)
        last[word] = i
    return gaps


def _spans(gaps: np.ndarray, edges: np.ndarray, power: int, shortest: int) -> list[list[tuple[int, int]]]:
    """Parts of each text outside of which no run can lie, with a word to spare on both sides.

    After its first period, each word of a run was last seen at most one period ago. So words with
    such small gaps must follow each other for as long as the other periods last. ``edges`` are the
    places in ``gaps`` where texts begin, and the end.
    """
    inside, scale = np.zeros(len(gaps) + 1, dtype=np.int32), 1
    while scale <= np.diff(edges).max(initial=0):
        near = np.concatenate([[False], gaps <= scale, [False]])
        turns = np.flatnonzero(near[1:] != near[:-1])
        start, end = turns[::2], turns[1::2]
        long = end - start >= max(shortest - scale, (power - 1) * (scale // 2 + 1))
        start, end = start[long], end[long]
        text = np.searchsorted(edges, start, side="right") - 1
        np.add.at(inside, np.maximum(start - scale - 1, edges[text]), 1)
        np.add.at(inside, np.minimum(end + 1, edges[text + 1]), -1)
        scale *= 2
    covered = np.cumsum(inside[:-1]) > 0
    spans = []
    for a, b in zip(edges[:-1], edges[1:]):
        turns = np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False)) if covered[a:b].any() else []
        spans.append([(int(s), int(e)) for s, e in zip(turns[::2], turns[1::2])])
    return spans


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", power: int = 4, shortest: int = 6) -> DataFrame:
    """The runs of each text, and the text with each run collapsed to its first period.

    Returns the key, the number of ``words`` (anything between ASCII white space), ``runs`` (start in
    words from 0, length, period; by start, then period) and ``collapsed``, the words left, joined by
    single blanks. A word goes if any run holds it after the run's first period.

    One row is returned per input row, whatever its key; other columns are not carried. Null and
    empty texts have no words, no runs and an empty ``collapsed``; an empty table gives an empty one.
    Texts are never cut, so a task needs memory in proportion to its longest text.
    """

    def scan(texts: list[bytes | None]) -> Iterator[tuple[int, list[dict], bytes]]:
        words = [(t or b"").split() for t in texts]
        edges = np.cumsum([0, *map(len, words)])
        gaps = np.fromiter((gap for w in words for gap in _gaps(w)), np.int32, edges[-1])
        for some, spans in zip(words, _spans(gaps, edges, power, shortest)):
            runs = [(a + start, n, period) for a, b in spans for start, n, period in runs_of(some[a:b], power, shortest)]
            if runs:
                left = np.ones(len(some), dtype=bool)
                for start, n, period in runs:
                    left[start + period:start + n] = False
                kept = [some[i] for i in np.flatnonzero(left)]
            yield len(some), [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(kept if runs else some)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                words, runs, left = zip(*scan(some.column(1).cast(pa.binary()).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(words, pa.int64()), pa.array(runs, kind), pa.array(left, pa.binary()).cast(pa.string())],
                    names=[key, "words", "runs", "collapsed"])

    return docs.select(key, text).mapInArrow(find, f"`{key}` {dict(docs.dtypes)[key]}, {SCHEMA}")
