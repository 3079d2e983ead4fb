"""Ranked search for the documents that share most with given items, without an index of documents.

An Aho-Corasick automaton of all terms of the items reads each text once and counts them. Each term
stands between blanks in it, and so do the terms of the text, so only whole terms match.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from scenetrack.llm.sides import kept

#: A term: ASCII letters and digits, and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every byte of a text as the automaton sees it: small letters, and a blank for what parts terms.
BYTES = bytes(ord(" ") if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256))
#: Terms of items that are searched for together, counted once per item.
BLOCK_TERMS = 50_000
#: Texts that are counted or scored together.
TEXTS = 1_000
#: Scores of documents for items that a task holds at once.
SCORES = 1_000_000


def item_terms(text: Column) -> Column:
    """The different terms of a text; only A to Z are lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(TERM), F.lit(0)))


@functools.lru_cache(maxsize=1)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def _count_terms(docs: DataFrame, key: str, text: str, terms: Broadcast) -> DataFrame:
    """Per document with any term: its terms in all (``n``), and which of ``terms`` it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(terms.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                texts = [b" %b " % (t or b"").translate(BYTES) for t in some.column(1).cast(pa.binary()).to_pylist()]
                n = np.array([len(t.split()) for t in texts], dtype=np.int64)
                hits = [[number for _, number in automaton.iter(t.decode())] for t in texts]
                row = np.repeat(np.arange(len(texts)), [len(h) for h in hits])
                pairs, times = np.unique(row * len(terms.value) + np.array([i for h in hits for i in h], dtype=np.int64), return_counts=True)
                row, found = np.divmod(pairs, max(len(terms.value), 1))
                edges = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(values, pa.int32())) for values in (found, times)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(n), *lists], names=["doc", "n", "terms", "times"]).filter(pa.array(n > 0))

    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(count, "doc bigint, n bigint, terms array<int>, times array<int>")


def _best(counted: DataFrame, weights: list[int], items_of: list[list[int]], items: int, documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item among those of each task: ``item``, ``doc``, ``score``."""
    sent = counted.sparkSession.sparkContext.broadcast((
        np.array(weights, dtype=np.int64), np.array([len(i) for i in items_of]), np.array([i for some in items_of for i in some], dtype=np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, fans, fan = sent.value
        first = np.cumsum(fans) - fans
        top, docs = np.zeros((0, items)), np.zeros((0, items), dtype=np.int64)
        step = max(1, min(TEXTS, SCORES // items))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                term, times = (some.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                row = np.repeat(np.arange(some.num_rows), some.column(2).value_lengths().to_numpy())
                # The length's share in the damping, in whole numbers of any size.
                damp = np.array([10 + 90 * n * documents // length for n in some.column(1).to_pylist()], dtype=np.int64)
                part = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * damp[row]))
                # Each term adds to all items that hold it. Sums stay below 2 ** 53, so doubles are exact.
                fanned = np.repeat(np.arange(len(term)), fans[term])
                item = fan[first[term][fanned] + np.arange(len(fanned)) - (np.cumsum(fans[term]) - fans[term])[fanned]]
                sums = np.bincount(row[fanned] * items + item, part[fanned], some.num_rows * items).reshape(-1, items)
                top = np.concatenate([top, sums])
                docs = np.concatenate([docs, np.broadcast_to(some.column(0).to_numpy()[:, None], sums.shape)])
                order = np.lexsort((docs, -top), axis=0)[:k]
                top, docs = np.take_along_axis(top, order, 0), np.take_along_axis(docs, order, 0)
        rank, item = np.nonzero(top)
        yield pa.RecordBatch.from_pydict({"item": item, "doc": docs[rank, item], "score": top[rank, item].astype(np.int64)})

    return counted.where("doc IS NOT NULL").mapInArrow(score, "item bigint, doc bigint, score bigint")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10, item_key: str = "item_id", item_text: str = "text",
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item key, ``rank``, key, ``score``.

    A term's weight grows as fewer documents hold it. A document scores, for each different term that
    it shares with the item, the weight times a share that nears 1 as the term is repeated, more slowly in
    long documents. Ties go to the smaller key, a whole number. Statistics cover all documents.

    Items are searched for in blocks, so any number of them is possible, but one item's terms must
    fit in memory. Rows with the same item key are one item. Null or empty texts have no terms: such
    items find nothing, such documents are never found. Documents with a null key count in the
    statistics only; repeated keys are listed apart. Other columns are not carried.
    """
    spark = docs.sparkSession
    pairs = kept(items.select(F.col(item_key).alias("item"), F.explode(item_terms(F.col(item_text))).alias("term")).distinct())
    blocks = -(-pairs.count() // BLOCK_TERMS)
    found = spark.createDataFrame([], f"item {dict(pairs.dtypes)['item']}, doc bigint, score bigint")
    for block in range(blocks):
        rows = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        names, terms = list(dict.fromkeys(r.item for r in rows)), tuple(sorted({r.term for r in rows}))
        number, place = {name: i for i, name in enumerate(names)}, {term: i for i, term in enumerate(terms)}
        items_of = [[] for _ in terms]
        for r in rows:
            items_of[place[r.term]].append(number[r.item])
        counted = kept(_count_terms(docs, key, text, spark.sparkContext.broadcast(terms)))
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        if not documents or not terms:
            continue
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))]
        best = _best(counted, weights, items_of, len(names), documents, length, k)
        named = spark.createDataFrame(list(enumerate(names)), f"number bigint, name {dict(pairs.dtypes)['item']}")
        found = found.unionByName(best.join(F.broadcast(named), F.col("item") == F.col("number")).select(F.col("name").alias("item"), "doc", "score"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_key), "rank", F.col("doc").alias(key), "score")
