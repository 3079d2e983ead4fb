"""Pack tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from scenetrack.llm.sides import kept
from scenetrack.llm.tokens import encoder

#: Pieces that one task packs together.
GROUP_PIECES = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 4096, end: int = 1) -> DataFrame:
    """Tokens of each document with ``end`` after them, in pieces of ``length`` tokens at most.

    Returns the key, piece (from 0), start (tokens of the document before it), length and ids
    (little-endian unsigned 32-bit). A null text is empty and so consists of ``end`` alone.
    ``tokenizer`` is a file that every executor can open.
    """
    kind = dict(docs.dtypes)[key]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                rows = [(row, n, ids[n * 4 * length:(n + 1) * 4 * length]) for row, ids in enumerate(encode(some.column(1).to_pylist(), end))
                        for n in range(-(-len(ids) // (4 * length)))]
                row, piece, ids = zip(*rows)
                piece = np.array(piece, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row)), pa.array(piece), pa.array(piece * np.int64(length)),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "piece", "start", "length", "ids"])

    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float],
             measure: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest pieces first.

    A bin holds tokens, documents and attention cost (the sum of squared lengths) up to
    ``capacity``. Of the open bins with room for all three, ``norm`` takes the one whose weighted
    residual is shortest afterwards, ``dot`` the one whose weighted residual points most in the
    direction of the piece; without one a new bin opens. Shares of the capacities are compared.
    """
    size = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / np.array(capacity, dtype=float)
    if len(size) and size.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    order, least = np.argsort(-lengths, kind="stable"), size.min(0, initial=1)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room, used, names = np.zeros((len(lengths), 3)), np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    w, still, opened, slack = np.array(weights, dtype=float), 0, 0, 1e-12
    for item in order:
        need = size[item]
        left = room[:still] - need
        fits = np.flatnonzero((left >= -slack).all(1))
        if len(fits):
            rank = ((left[fits] * w) ** 2).sum(1) if measure == "norm" else -(room[fits] * w) @ need
            at = fits[rank.argmin()]
        else:
            at, still = still, still + 1
            room[at], used[at], names[at] = 1, 0, opened
            opened += 1
        bins[item], offsets[item] = names[at], used[at]
        room[at] -= need
        used[at] += lengths[item]
        if (room[at] < least - slack).any():  # nothing fits any more: the last open bin takes its place
            still -= 1
            room[at], used[at], names[at] = room[still], used[still], names[still]
    return bins, offsets


def pack_pieces(pieces: DataFrame, tokens: int = 4096, documents: int = 4096, attention: float = 4096.0 ** 2,
                weights: tuple[float, float, float] = (1.0, 1.0, 1.0), measure: str = "norm", group: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place in its sequence, gapless from 0.

    No sequence exceeds ``tokens``, ``documents`` or ``attention`` (the sum of squared piece
    lengths). Pieces are dealt at random into groups of about ``group``, each packed in the memory of
    one task; a group wastes room in its last sequences only. Rows that are equal in all columns are
    copies of one piece: no sequence holds two of them. The input is kept once in the checkpoint
    folder, and only its lengths pass through Python. Input columns with the names of the added ones
    are replaced; an empty table gives an empty one.
    """
    pieces = kept(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // group))
    names = [c for c in pieces.columns if "map<" not in dict(pieces.dtypes)[c]]
    numbered = pieces.select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row"))
    dealt = numbered.select("row", "piece.length", F.xxhash64(F.lit(13), *[F.col("piece")[c] for c in names]).alias("draw"))
    copy = F.row_number().over(Window.partitionBy("draw").orderBy("row")) - 1
    dealt = dealt.withColumn("group", copy.cast("bigint") * groups + F.pmod("draw", F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("draw", kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), (tokens, documents, attention), weights, measure)
        return pd.DataFrame({"of": rows["row"], "sequence_id": (rows["group"].to_numpy() << 32) + sequence, "offset": offset})

    packed = dealt.groupBy("group").applyInPandas(pack, "of bigint, sequence_id bigint, offset bigint")
    return numbered.join(packed, F.col("row") == F.col("of")).select("piece.*", "sequence_id", "offset")
