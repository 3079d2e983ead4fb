"""Remove passages that repeat across documents, whatever surrounds them.

Most word windows of a corpus occur once, and none of those needs to be shuffled. A count-min sketch
tells them apart: every few thousand documents give a sketch of their own, the sketches are merged,
and the merged counts are never too small. Only windows that it counts twice or more are then
grouped exactly.

What is counted is a window's mark, the least hash of the short word groups in it. Equal windows have
equal marks, so the count of its mark is at least that of the window, and since neighbouring windows
mostly share their mark, there are four times fewer of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from scenetrack.llm.words import BASE, mixed

#: Texts whose windows are counted or looked up together.
TEXTS = 2_000
#: Counters in each of the two rows of the sketch, as a power of two, 16 or more. Both rows are sent to every worker with one bit a
#: counter, 32 MB in all. This many tell about half as many marks apart, those of 2 GB of text. With more, ever more
#: windows that occur once are grouped as well, which costs time but changes no result.
SKETCH_LOG2 = 27
#: Counters that are merged together.
SEGMENT_LOG2 = 16


class Windows(NamedTuple):
    """One entry per window, in the order of the texts."""

    text: np.ndarray  # index of its text
    start: np.ndarray  # number of its first word
    hash: np.ndarray
    mark: np.ndarray


def windows_of(texts: list[bytes | None], size: int) -> Windows:
    """All windows of ``size`` words between ASCII white space."""
    words = [(t or b"").split() for t in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, lengths.sum())
    text = np.repeat(np.arange(len(texts)), lengths)
    start = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def groups(n: int) -> np.ndarray:
        found = np.zeros(max(len(hashes) - n + 1, 0), dtype=np.uint64)
        for i in range(n):
            found = found * BASE + hashes[i:len(hashes) - n + 1 + i]
        return mixed(found)

    short = size // 2 + 1
    whole, parts = groups(size), groups(short)
    mark = parts[:len(whole)].copy()
    for i in range(1, size - short + 1):
        np.minimum(mark, parts[i:len(whole) + i], out=mark)
    inside = np.flatnonzero((start + size <= np.repeat(lengths, lengths))[:len(whole)])
    return Windows(text[inside], start[inside], whole[inside], mark[inside])


def _counters(mark: np.ndarray, log2: int) -> np.ndarray:
    """The mark's counter in each row of the sketch."""
    row, low = np.uint64(log2), np.uint64((1 << log2) - 1)
    return np.stack([mark & low, ((mark >> row) & low) + (low + np.uint64(1))])


def _sketch(docs: DataFrame, text: str, size: int, log2: int) -> np.ndarray:
    """One bit per counter: whether it reached two."""
    segment = np.uint64(SEGMENT_LOG2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                found = windows_of(batch.slice(at, TEXTS).column(0).cast(pa.binary()).to_pylist(), size)
                new = np.ones(len(found.mark), dtype=bool)
                new[1:] = (found.mark[1:] != found.mark[:-1]) | (found.text[1:] != found.text[:-1])
                counters = np.sort(_counters(found.mark[new], log2).ravel())
                more = np.zeros(len(counters), dtype=bool)
                more[2:] = counters[2:] == counters[:-2]  # two are as good as more
                counters = counters[~more]
                segments, first = np.unique(counters >> segment, return_index=True)
                yield pa.RecordBatch.from_pydict({"segment": segments.astype(np.int32), "counters": pa.array(
                    [c.astype("<u2").tobytes() for c in np.split(counters, first[1:])] if len(segments) else [], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((s, c) for batch in batches for s, c in zip(*(column.to_pylist() for column in batch.columns)))
        for number, some in groupby(rows, lambda row: row[0]):
            total = np.zeros(1 << SEGMENT_LOG2, dtype=np.uint8)
            for _, counters in some:
                added = np.bincount(np.frombuffer(counters, dtype="<u2"), minlength=len(total))
                total = np.minimum(total + added, 2).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"segment": pa.array([number], pa.int32()), "bits": [np.packbits(total > 1).tobytes()]})

    parts = docs.select(text).mapInArrow(count, "segment int, counters binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary")
    bits = np.zeros((2 << log2 >> SEGMENT_LOG2, (1 << SEGMENT_LOG2) // 8), dtype=np.uint8)
    for row in merged.collect():  # 32 MB at most, however large the corpus
        bits[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.ravel()


def _repeats(docs: DataFrame, key: str, text: str, size: int, log2: int) -> DataFrame:
    """``doc``, ``check`` (of its text) and ``starts``, the first words of windows that a smaller key has too."""
    docs = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(docs, text, size, log2))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                found, keys = windows_of(some.column(2).cast(pa.binary()).to_pylist(), size), some.column(0).to_numpy()
                rows = np.ones(len(found.mark), dtype=bool)
                for counter in _counters(found.mark, log2):
                    rows &= (bits[counter >> np.uint64(3)] >> (np.uint8(7) - (counter & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
                doc, start, hashed = keys[found.text[rows]], found.start[rows], found.hash[rows]
                # Of the documents at hand only the least needs to be compared with others.
                order = np.lexsort((doc, hashed))
                same = np.concatenate([[0], np.cumsum(hashed[order][1:] != hashed[order][:-1])]) if len(order) else order
                first = np.searchsorted(same, np.arange(same[-1] + 1 if len(same) else 0))
                settled = doc[order] > doc[order][first][same]
                # Settled windows belong to no group any more and are spread evenly.
                group = np.where(settled, mixed(hashed[order] + doc[order].astype(np.uint64) * BASE), hashed[order])
                checks = some.column(1).to_numpy()[found.text[rows]]
                yield pa.RecordBatch.from_pydict({"doc": doc[order], "at": (checks[order] << 31) + start[order], "hash": group.astype(np.int64), "settled": settled})

    texts = docs.select(F.col(key).cast("bigint"), F.crc32(F.col(text).cast("binary")), text)
    found = texts.mapInArrow(look_up, "doc bigint, at bigint, hash bigint, settled boolean")
    least = F.min("doc").over(Window.partitionBy("hash", "settled"))
    later = found.withColumn("least", least).where("settled OR doc > least")
    return later.groupBy("doc", F.shiftright("at", 31).alias("check")).agg(
        F.collect_list(F.col("at").bitwiseAND(F.lit((1 << 31) - 1)).cast("int")).alias("starts"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13,
                   sketch_log2: int = SKETCH_LOG2) -> DataFrame:
    """Texts without the words of any window of ``size`` words that also starts in a document with a smaller key.

    Returns one row per input row: the key (a whole number), ``words``, ``removed`` (how many of them)
    and ``kept``, the words left, joined by single blanks. Windows are judged on the input, not on
    what is left, so the document with the smallest key keeps a passage. Windows count as equal if their
    64-bit hashes are.

    Null and short texts have no windows. Documents with a null key lose nothing and take nothing from
    others; of repeated keys neither takes from the other. Other columns are not carried. A text is
    never cut, so a task needs memory in proportion to its longest one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some, rows = batch.slice(at, TEXTS), []
                for content, starts in zip(some.column(1).cast(pa.binary()).to_pylist(), some.column(2)):
                    words = (content or b"").split()
                    kept, n = words, len(words)
                    if starts.is_valid:
                        open_ = np.zeros(n + 1, dtype=np.int64)
                        begin = starts.values.to_numpy()
                        np.add.at(open_, begin, 1)
                        np.add.at(open_, begin + size, -1)
                        kept = [words[i] for i in np.flatnonzero(np.cumsum(open_[:-1]) == 0)]
                    rows.append((n, n - len(kept), b" ".join(kept)))
                words, removed, left = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                    names=[key, "words", "removed", "kept"])

    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    repeats = _repeats(own, "key", "text", size, sketch_log2)
    joined = own.join(repeats, (F.col("key") == F.col("doc")) & (F.crc32(F.col("text").cast("binary")) == F.col("check")), "left")
    return joined.select("key", "text", "starts").mapInArrow(cut, f"`{key}` {dict(own.dtypes)['key']}, words bigint, removed bigint, kept string")
