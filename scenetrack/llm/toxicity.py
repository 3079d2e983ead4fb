"""Toxic passages by maximum-scoring segments, and a calibrated score per document.

Words count by their beginnings of several lengths, so inflected and coined forms share evidence;
the strongest counts. A word scores its log-odds between the words of toxic and of clean documents,
less a small charge that every word pays, so that scores fall outside toxic passages. Maximal segments of this sum are the passages. In clean
text the best segment of n words follows an extreme-value law, which makes documents of all
lengths comparable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from scenetrack.llm.sides import kept
from scenetrack.llm.words import WORD, mixed, words_of

#: Texts that are looked at together.
TEXTS = 200
#: Lengths of the beginnings that words are known by; the last one takes in whole words.
STEMS = (3, 4, 5, 6, 7, 1000)
#: Parts of the labelled rows that are scored with the words of the others.
FOLDS = 4


@dataclass
class ToxicityModel:
    """What scoring needs: the words that point to toxicity, the law of clean text, the calibration."""

    stems: np.ndarray  # sorted
    odds: np.ndarray
    charge: float = 0.02  # a toxic word makes up for some 150 others, since toxic words lie scattered
    decay: float = 1.0  # in clean text, segments above a score get rarer at this rate,
    rate: float = 1e-3  # and so many begin per word
    slope: float = 1.0  # of the logistic curve from surprise to probability
    shift: float = -5.0

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How far a best segment exceeds what clean text of that length holds: the standard extreme-value figure."""
        return self.decay * best - np.log(self.rate * np.maximum(words, 1) + 1)

    def probability(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.surprise(best, words) + self.shift, -30, 30)))


def segments(marked: list[tuple[int, float]], charge: float) -> list[tuple[float, int, int]]:
    """All maximal segments (score, first word, last word) of a text, in one pass.

    ``marked`` holds the scoring words by place; every word costs ``charge``. A candidate joins the
    ones before it as long as that raises the score of the whole; each is merged once.
    """
    found: list[tuple[float, float, int, int]] = []  # sum before it, sum at its end, first, last
    total, place = 0.0, -1
    for at, odds in marked:
        before = total - charge * (at - place - 1)
        total, place = before + odds - charge, at
        new = (before, total, at, at)
        while True:
            earlier = len(found) - 1
            while earlier >= 0 and found[earlier][0] >= new[0]:
                earlier -= 1
            if earlier < 0 or found[earlier][1] >= new[1]:
                break
            new = (found[earlier][0], new[1], found[earlier][2], new[3])
            del found[earlier:]
        found.append(new)
    return [(end - start, first, last) for start, end, first, last in found if end > start]


def passages(texts: list[str | None], model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[float, int, int]]]]:
    """For each whole text its number of words and its maximal segments."""
    words = words_of(texts, STEMS)
    letters = words.kind == WORD
    text, stems = words.text[letters], words.prefixes[letters]
    size = np.bincount(text, minlength=len(texts))
    # Most words are ruled out by 16 bits of their hashes.
    known = np.zeros(1 << 16, dtype=bool)
    known[model.stems & np.uint64(0xFFFF)] = True
    hits = np.flatnonzero(known[stems & np.uint64(0xFFFF)].any(1))
    at = np.minimum(np.searchsorted(model.stems, stems[hits]), max(len(model.stems) - 1, 0))
    odds = np.where(model.stems[at] == stems[hits], model.odds[at], 0).max(1) if len(hits) else np.zeros(0)
    hits, odds = hits[odds > 0], odds[odds > 0]
    # A word said several times in a row counts once, or any repeated word would outweigh a passage.
    word = stems[hits, -1]
    new = np.concatenate([[True], (word[1:] != word[:-1]) | (hits[1:] != hits[:-1] + 1) | (text[hits[1:]] != text[hits[:-1]])])[:len(hits)]
    hits, odds = hits[new], odds[new]
    marked: list[list[tuple[int, float]]] = [[] for _ in texts]
    first = np.cumsum(size) - size
    for t, place, score in zip(text[hits].tolist(), (hits - first[text[hits]]).tolist(), odds.tolist()):
        marked[t].append((place, score))
    return size, [segments(m, model.charge) for m in marked]


def stem_counts(prefixes: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of different words, their stems, and how many of the words have each stem."""
    _, first = np.unique(prefixes[:, -1], return_index=True)
    stems = np.sort(prefixes[first], axis=1)
    new = np.ones(stems.shape, dtype=bool)
    new[:, 1:] = stems[:, 1:] != stems[:, :-1]  # a short word is its own beginning at several lengths
    return len(first), *np.unique(stems[new], return_counts=True)


def different(labelled: DataFrame) -> DataFrame:
    """``fold``, ``label``, ``words`` and ``stems`` of a bounded table of ``fold``, ``text`` and ``label``, near copies once.

    ``words`` is the number of different words, and ``stems`` tells how many of them begin with each stem.
    Copies share their smallest hash of three words in a row. Counted each, a group of copies would
    make its own words look toxic or clean.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(0, len(rows), TEXTS):
                some = rows.iloc[i:i + TEXTS]
                for fold, label, text in zip(some["fold"], some["label"], some["text"]):
                    words = words_of([text], STEMS)
                    letters = words.kind == WORD
                    h = words.hash[letters]
                    three = mixed(h[:-2] + np.uint64(3) * h[1:-1] + np.uint64(5) * h[2:]) if len(h) > 2 else h
                    size, stem, times = stem_counts(words.prefixes[letters])
                    yield pd.DataFrame({"fold": [fold], "label": [label], "mark": [int(three.min(initial=np.uint64(2 ** 64 - 1)) >> np.uint64(1))],
                                        "words": [size], "stem": [stem.astype(np.int64)], "times": [times]})

    read_rows = labelled.select("fold", "text", "label").mapInPandas(
        read, "fold int, label int, mark bigint, words bigint, stem array<bigint>, times array<bigint>")
    read_rows = read_rows.withColumn("stems", F.arrays_zip("stem", "times")).drop("stem", "times")
    return read_rows.dropDuplicates(["fold", "label", "mark"])


def word_odds(stems: np.ndarray, counts: np.ndarray, sizes: np.ndarray, prior: float = 4.0, least: float = 2.5) -> ToxicityModel:
    """The stems that point to toxic documents, with their log-odds from ``least`` on.

    ``counts`` has the words with each stem in clean and in toxic documents, ``sizes`` all words of
    both. Words count once per document. A Dirichlet prior adds ``prior`` words to every stem, shared
    between clean and toxic as all words are, so a rare stem stays near zero whatever its few words are.
    """
    if not sizes.all():
        return ToxicityModel(stems[:0], np.zeros(0))
    clean, toxic = ((counts + prior * sizes / sizes.sum()) / sizes).T
    odds = np.log(toxic / clean)
    return ToxicityModel(stems[odds >= least], odds[odds >= least])


def logistic(x: np.ndarray, label: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton's method."""
    a = np.stack([x, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2)
        step = np.linalg.solve(hessian, a.T @ (label - p) - ridge * w)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def _best(found: list[list[tuple[float, int, int]]]) -> np.ndarray:
    return np.array([max((s for s, _, _ in f), default=0.0) for f in found])


def fit_toxicity(labelled: DataFrame, least_documents: int = 3) -> ToxicityModel:
    """A model from a bounded table of ``text`` and ``label`` (1: toxic).

    Words are weighed on all rows. The law of clean text and the calibration come from rows scored
    with the words of other rows, so they hold for unseen documents. Without both labels no word
    counts and every score is low. Stems in fewer than ``least_documents`` toxic texts say too little
    about others and don't count.
    """
    rows = kept(labelled.select("text", "label", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")))
    documents = kept(different(rows))
    sizes = np.zeros((FOLDS, 2))
    for r in documents.groupBy("fold", "label").agg(F.sum("words").alias("words")).collect():
        sizes[r["fold"], r["label"]] = r["words"]
    cells = [F.sum(F.when((F.col("fold") == f) & (F.col("label") == y), F.col("times")).otherwise(0)).alias(f"n{f}_{y}")
             for f in range(FOLDS) for y in (0, 1)]
    counted = documents.select("fold", "label", F.inline("stems")).groupBy("stem").agg(*cells, F.sum("label").alias("toxic"))
    counted = counted.where(F.col("toxic") >= least_documents).drop("toxic").toPandas().sort_values("stem", key=lambda c: c.astype("uint64"))
    stems = counted["stem"].to_numpy().astype(np.uint64)
    counts = counted.iloc[:, 1:].to_numpy(dtype=float).reshape(-1, FOLDS, 2)
    model = word_odds(stems, counts.sum(1), sizes.sum(0))
    others = [word_odds(stems, counts.sum(1) - counts[:, f], sizes.sum(0) - sizes[f]) for f in range(FOLDS)]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, some in batch.groupby("fold"):
                size, found = passages(some["text"].tolist(), others[fold])
                yield pd.DataFrame({"label": some["label"], "words": size, "best": _best(found), "number": [len(f) for f in found],
                                    "total": [sum(s for s, _, _ in f) for f in found]})

    seen = rows.mapInPandas(score, "label int, words bigint, best double, number bigint, total double").toPandas()
    clean = seen[seen["label"] == 0]
    if seen["label"].nunique() == 2:
        model.decay = float((clean["number"].sum() + 1) / (clean["total"].sum() + 1))
        model.rate = float((clean["number"].sum() + 1) / (clean["words"].sum() + 1))
        surprise = np.minimum(model.surprise(seen["best"].to_numpy(), seen["words"].to_numpy()), 30)
        slope, shift = logistic(surprise, seen["label"].to_numpy())
        if slope > 0:  # else too few toxic documents to tell
            model.slope, model.shift = slope, shift
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", significant: float = 0.7) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``passages``, its significant segments.

    A passage has the places of its first and last word and its own score; those of ``significant``
    at least are listed. Null texts count as empty. Input columns with these names are replaced.
    Whole texts count, however long; repeated rows are scored alike, and an empty table gives an empty one.
    """
    @F.pandas_udf("struct<score: double, passages: array<struct<first: int, last: int, score: double>>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, lists = [np.zeros(0)], []
        for at in range(0, len(texts), TEXTS):
            size, found = passages(texts.iloc[at:at + TEXTS].tolist(), model)
            scores.append(model.probability(_best(found), size))
            for n, f in zip(size, found):
                each = model.probability(np.array([s for s, _, _ in f]), n) if f else []
                lists.append([{"first": a, "last": b, "score": float(p)} for p, (_, a, b) in zip(each, f) if p >= significant])
        return pd.DataFrame({"score": np.concatenate(scores), "passages": lists})

    scored = docs.drop("score", "passages").withColumn("_scored", score(F.col(text)))
    return scored.select(*[c for c in docs.columns if c not in ("score", "passages")], "_scored.score", "_scored.passages")
