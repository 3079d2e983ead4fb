"""Join documents whose word n-gram sets are alike, by MinHash bands and exact verification.

Texts of equal words are one class from the start. Classes that agree in a whole band of
MinHash values meet in a bucket, and their full n-gram sets are compared there. A pair counts in
the first band that it shares and nowhere else, so links are counted without listing pairs.
Buckets give a spanning forest of their links, from which connected components follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from scenetrack.llm.components import connected_components
from scenetrack.llm.sides import kept
from scenetrack.llm.words import WORD, mixed, words_of

#: Texts looked at together, and classes of a bucket that one task compares with each other.
TEXTS, BLOCK = 200, 1000


def band_plan(threshold: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``threshold`` with probability ``recall``.

    Of the plans with at most ``hashes`` values the one with the longest bands, which lets the
    fewest unlike pairs meet.
    """
    plans = [(math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)), rows) for rows in range(1, 20)]
    return max((p for p in plans if p[0] * p[1] <= hashes), key=lambda p: p[1])


def shingles(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all ``n``-grams of words, each text's number of them, and a fingerprint of its words.

    A text with fewer than ``n`` words has one n-gram, all of them; one without words has none.
    """
    words = words_of(texts)
    letters = words.kind == WORD
    text, h = words.text[letters], words.hash[letters]
    size = np.bincount(text, minlength=len(texts))
    start = np.cumsum(size) - size
    place = (np.arange(len(h)) - start[text]).astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(h + place * np.uint64(0x9E3779B97F4A7C15)))])
    fingerprint = mixed(sums[start + size] - sums[start] + size.astype(np.uint64))
    gram = np.zeros(len(h), dtype=np.uint64)
    for i in range(n):
        ahead = np.zeros(len(h), dtype=np.uint64)
        ahead[:len(h) - i] = h[i:]
        gram = gram * np.uint64(0x100000001B3) + np.where(place + np.uint64(i) < size[text].astype(np.uint64), ahead, np.uint64(0))
    whole = place.astype(np.int64) < np.maximum(size[text] - n + 1, 1)
    return mixed(gram[whole]), np.where(size > 0, np.maximum(size - n + 1, 1), 0), fingerprint


def band_hashes(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band of its MinHash values; rows of texts without n-grams mean nothing."""
    rng = np.random.default_rng(23)
    factor, shift = rng.integers(0, 2 ** 32, (2, bands * rows), dtype=np.uint32)
    out = np.zeros((len(counts), bands), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    x, starts = (grams >> np.uint64(32)).astype(np.uint32), (np.cumsum(counts) - counts)[full]
    for i in range(bands * rows):
        least = np.minimum.reduceat(x * (factor[i] | np.uint32(1)) + shift[i], starts)
        out[full, i // rows] = mixed(out[full, i // rows] + least + np.uint64(i))
    return out


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``node`` (a fingerprint of all words) and ``bands`` of every document."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.iloc[at:at + TEXTS]
                grams, counts, fingerprint = shingles(some["text"].tolist(), n)
                hashes = band_hashes(grams, counts, bands, rows).astype(np.int64)
                known = some["id"].notna() & (counts > 0)
                yield pd.DataFrame({"id": some["id"], "node": fingerprint.astype(np.int64), "bands": [h if k else None for h, k in zip(hashes, known)]})

    return docs.mapInPandas(sign, "id bigint, node bigint, bands array<bigint>")


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of sorted rows, also where they run over several batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.iloc[a:b]
            if rest and (rest[-1][keys].iloc[-1].to_numpy() != values[a]).any():
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(part)
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of ``sets``, by products of parts of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    out = np.full((len(sets), len(sets)), float((df == len(sets)).sum()), dtype=np.float32)
    shared = (df > 1) & (df < len(sets))  # the others add nothing, or one to every pair
    number = np.cumsum(shared) - 1
    taken = shared[column]
    owner, column = owner[taken], number[column[taken]]
    order = column.argsort(kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), min(4096, int(shared.sum()) - at)), dtype=np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        out += part @ part.T
    return out


def _linked(group: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """For each class of one group with links: how many documents it links to, and the least class it reaches."""
    band, x, y = (int(group[c].iloc[0]) for c in ("band", "x", "y"))
    sets = [np.frombuffer(g, dtype="<u4") for g in group["grams"]]
    size, common = np.array([len(s) for s in sets], dtype=np.float32), common_grams(sets)
    linked = common >= threshold * (size[:, None] + size - common) - 1e-3
    hashes = np.stack(group["bands"])
    for earlier in range(band):
        linked &= hashes[:, None, earlier] != hashes[None, :, earlier]
    np.fill_diagonal(linked, False)
    if x != y:
        side = group["block"].to_numpy()
        linked &= side[:, None] != side
    if not linked.any():
        return None
    node, root = group["node"].to_numpy(), np.arange(len(group))
    links = linked @ group["copies"].to_numpy()
    order = node.argsort()
    done = np.zeros(len(group), dtype=bool)
    for i in order:  # from the least class on, so each component gets its least one
        front = np.array([i]) if not done[i] else np.zeros(0, dtype=int)
        done[front] = True
        while len(front):
            root[front] = i
            front = np.flatnonzero(linked[front].any(0) & ~done)
            done[front] = True
    some = links > 0
    return pd.DataFrame({"node": node[some], "links": links[some], "root": node[root[some]]})


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8,
                      recall: float = 0.999) -> DataFrame:
    """``key``, ``class_id`` and ``links`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of word ``n``-grams is
    ``threshold`` or more; letters' case and signs between words don't count. ``links`` is the
    number of documents that a document is linked to, and ``class_id`` the least key of its
    connected component, which is its own if it has no links. A pair at the threshold is found with
    probability ``recall``, closer ones more surely. Null texts and texts without words have no
    links, nor have documents with a null key, whose class is null. Keys are integers and should be
    unique; a repeated one keeps its rows. An empty table gives an empty one.
    Whole texts count, however long, and other columns are not carried.

    Buckets of more than ``BLOCK`` classes are compared block by block, in as many tasks as needed.
    """
    bands, rows = band_plan(threshold, recall)
    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = kept(_signatures(source, n, bands, rows))
    classes = kept(signed.where("bands IS NOT NULL").groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")))

    # Buckets with several classes; of those with the same classes only the one of the first band.
    placed = classes.select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = placed.groupBy("band", "hash").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).where("size > 1")
    buckets = buckets.groupBy("size", "members").agg(F.min(F.struct("band", "hash")).alias("b")).select(
        "size", F.col("b.band").alias("in_band"), F.col("b.hash").alias("in_hash"))
    met = kept(placed.join(buckets, (F.col("band") == F.col("in_band")) & (F.col("hash") == F.col("in_hash"))).select("node", "band", "hash", "size"))

    wanted = met.select(F.col("node").alias("wanted")).distinct().join(classes, F.col("wanted") == F.col("node")).select("node", "first_id", "copies", "bands")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.iloc[at:at + TEXTS]
                grams, counts, fingerprint = shingles(some["text"].tolist(), n)
                parts = np.split((grams >> np.uint64(32)).astype("<u4"), np.cumsum(counts)[:-1])
                found = some.drop(columns="text").assign(grams=[np.unique(p).tobytes() for p in parts])
                yield found[fingerprint.astype(np.int64) == found["node"]]  # not another text under a repeated key

    texts = source.join(wanted, F.col("id") == F.col("first_id")).select("node", "copies", "bands", "text")
    grams = texts.mapInPandas(read, "node bigint, copies bigint, bands array<bigint>, grams binary")

    # Blocks of a large bucket meet in pairs: cell (x, y) compares blocks x and y.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64(F.lit(3), "node"), blocks).cast("int")
    cells = met.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.col("node").alias("at"), "band", "hash", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    place = ["band", "hash", "x", "y"]
    groups = cells.join(grams, F.col("at") == F.col("node")).drop("at").repartition(*place).sortWithinPartitions(*place)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, place):
            group = group.drop_duplicates("node")
            found = _linked(group, threshold) if len(group) > 1 else None
            if found is not None:
                yield found

    found = kept(groups.mapInPandas(compare, "node bigint, links bigint, root bigint"))
    components = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "full")
    counted = classes.join(counted, "node", "left").select(
        F.col("node").alias("of"), "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    least = counted.groupBy(F.col("component").alias("in")).agg(F.min("first_id").alias("class_id"))
    counted = counted.join(least, F.col("component") == F.col("in")).select("of", "class_id", "links")
    alone = F.col("bands").isNull()
    return signed.join(counted, (F.col("node") == F.col("of")) & ~alone, "left").select(
        F.col("id").alias(key), F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies or equal texts, the one of smallest key; a null key is the last choice.

    Rows are told apart by a number of their own, since a key may be null or repeated. Texts without
    words have no near copies, but equal ones are copies all the same. An empty table stays empty.
    """
    rows = kept(docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("number")))
    found = similar_documents(rows.select("number", "text"), key="number").withColumnRenamed("number", "found")
    named = rows.select("number", F.col("key").isNull().alias("unnamed"), "key", F.xxhash64(F.coalesce("text", F.lit(""))).alias("same"))
    group = F.when(F.col("links") > 0, F.col("class_id")).otherwise(F.col("same"))
    first = named.join(found, F.col("number") == F.col("found")).groupBy((F.col("links") > 0).alias("linked"), group.alias("group")).agg(
        F.min(F.struct("unnamed", "key", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")
