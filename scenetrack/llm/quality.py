"""A quality classifier on random-indexing word vectors.

Every token has a fixed sparse random vector, its index vector. A word's vector is the mean of its
neighbours' index vectors over a sample of texts, so words used alike get similar vectors without
any matrix factorisation. A document is pooled into the mean and the spread of its words' vectors,
and a network of two layers turns that into a probability, calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from scenetrack.llm.words import Words, words_of

#: Tokens share this many vectors by their hash, so the model's size does not depend on the texts.
BUCKETS, WIDTH, NEIGHBOURS = 8192, 32, 2
#: Texts that are looked at together.
TEXTS = 200


def index_vectors(seed: int = 41) -> np.ndarray:
    """Sparse random vectors with four entries of 1 and four of -1."""
    place = np.random.default_rng(seed).random((BUCKETS, WIDTH)).argsort(1)
    return (place < 4).astype(np.float32) - ((place >= 4) & (place < 8))


def buckets(words: Words) -> np.ndarray:
    """Bucket of each token: 0 for words in capitals, 1 for one that repeats the token before, else by hash."""
    found = np.where(words.capitals, 0, 2 + (words.hash % np.uint64(BUCKETS - 2)).astype(np.int64))
    again = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    found[1:][again] = 1
    return found


def neighbour_sums(ids: np.ndarray, text: np.ndarray, index: np.ndarray) -> np.ndarray:
    """For each token the sum of the index vectors of its neighbours in the same text."""
    x, out = index[ids], np.zeros((len(ids), WIDTH), dtype=np.float32)
    for step in range(1, NEIGHBOURS + 1):
        same = (text[step:] == text[:-step])[:, None]
        out[step:] += x[:-step] * same
        out[:-step] += x[step:] * same
    return out


@dataclass
class QualityModel:
    """Word vectors, the network with the scaling of its input, and its temperature."""

    vectors: np.ndarray
    mean: np.ndarray = None
    scale: np.ndarray = None
    layers: list = field(default_factory=list)
    temperature: float = 1.0

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """Mean and spread of each text's word vectors, and its length; zeros for a text without words."""
        words = words_of(texts)
        ids, size = buckets(words), np.bincount(words.text, minlength=len(texts))
        out = np.zeros((len(texts), 2 * WIDTH + 1))
        full = np.flatnonzero(size)
        starts = (np.cumsum(size) - size)[full]
        for row, at, n in zip(full, starts, size[full]):
            for i in range(at, at + n, 65536):
                x = self.vectors[ids[i:min(i + 65536, at + n)]]
                out[row, :WIDTH] += x.sum(0)
                out[row, WIDTH:-1] += np.einsum("ij,ij->j", x, x)
        out[full, :-1] /= size[full, None]
        out[:, WIDTH:-1] = np.sqrt(np.maximum(out[:, WIDTH:-1] - out[:, :WIDTH] ** 2, 0))
        out[:, -1] = np.log1p(size)
        return out

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return (np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(model: QualityModel, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 5) -> None:
    """Fit the network by Adam on four fifths of the rows, then its temperature on the rest."""
    rng = np.random.default_rng(seed)
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-6
    rest = rng.random(len(x)) < 0.2
    if len(np.unique(y[rest])) < 2 or len(np.unique(y[~rest])) < 2:
        rest = np.zeros(len(x), dtype=bool)
    z, t = (x[~rest] - model.mean) / model.scale, y[~rest].astype(float)
    w = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(2 / hidden), (hidden, 1)), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(epochs):
        order = rng.permutation(len(z))
        for at in range(0, len(z), 256):
            rows = order[at:at + 256]
            h = np.maximum(z[rows] @ w[0] + w[1], 0)
            error = (1 / (1 + np.exp(-np.clip((h @ w[2] + w[3])[:, 0], -30, 30))) - t[rows])[:, None] / len(rows)
            back = error @ w[2].T * (h > 0)
            step += 1
            for i, g in enumerate((z[rows].T @ back + 1e-4 * w[0], back.sum(0), h.T @ error + 1e-4 * w[2], error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g ** 2
                w[i] = w[i] - 2e-3 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model.layers = w
    held = x[rest] if rest.any() else x
    truth, logits = (y[rest] if rest.any() else y), model.logits(held)
    options = np.geomspace(0.25, 8, 40)
    loss = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in options]
    model.temperature = float(options[int(np.argmin(loss))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Each bucket's mean neighbourhood, less the mean of all tokens. Tasks add up their own texts."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, total, seen = index_vectors(), np.zeros((WIDTH, BUCKETS)), np.zeros(BUCKETS)
        for rows in batches:
            for at in range(0, len(rows), TEXTS):
                words = words_of(rows["text"].iloc[at:at + TEXTS].tolist())
                ids = buckets(words)
                near = neighbour_sums(ids, words.text, index)
                seen += np.bincount(ids, minlength=BUCKETS)
                for i in range(WIDTH):
                    total[i] += np.bincount(ids, weights=near[:, i], minlength=BUCKETS)
        yield pd.DataFrame({"sums": [np.vstack([total, seen]).tobytes()]})

    parts = texts.select("text").repartition(12).mapInPandas(add, "sums binary").collect()  # 12 matrices of 2 MB
    sums = np.sum([np.frombuffer(p["sums"]).reshape(WIDTH + 1, BUCKETS) for p in parts], axis=0)
    total, seen = sums[:-1].T, sums[-1][:, None]
    return (total / np.maximum(seen, 1) - total.sum(0) / max(seen.sum(), 1)).astype(np.float32)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """A model from a bounded table of ``text`` and ``label`` (1: good). Without both labels, all scores are the share of good ones."""
    model = QualityModel(word_vectors(labelled))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), TEXTS):
                some = rows.iloc[at:at + TEXTS]
                yield pd.DataFrame({"label": some["label"], "x": list(model.pooled(some["text"].tolist()))})

    rows = labelled.mapInPandas(pool, "label int, x array<double>").toPandas()
    rows = rows.iloc[np.lexsort((rows["x"].map(lambda x: x[0]), rows["label"]))]  # the same order in every run
    if rows["label"].nunique() < 2:
        share = rows["label"].mean() if len(rows) else 0.5
        model.mean, model.scale = np.zeros(2 * WIDTH + 1), np.ones(2 * WIDTH + 1)
        model.layers = [np.zeros((2 * WIDTH + 1, 1)), np.zeros(1), np.zeros((1, 1)), np.array([np.clip(np.log((share + 1e-6) / (1 - share + 1e-6)), -9, 9)])]
    else:
        train(model, np.stack(rows["x"]), rows["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is a good one. Null texts count as empty.

    An input column named ``score`` is replaced. Whole texts count, however long; repeated rows are
    scored alike, and an empty table gives an empty one.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.probability(model.pooled(texts.iloc[at:at + TEXTS].tolist())) for at in range(0, len(texts), TEXTS)]
        return pd.Series(np.concatenate([*parts, np.zeros(0)]))

    return docs.withColumn("score", score(F.col(text)))
