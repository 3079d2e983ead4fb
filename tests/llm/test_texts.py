"""Quality, toxicity, near copies, mixing, sharding and chat on small tables made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from scenetrack.llm import chat, mixing, ngram_join, quality, sharding, toxicity, words

ODD = [(None, "a b c d e f"), (1, None), (2, ""), (3, "   \n"), (4, "word " * 30_000), (4, "word " * 30_000), (5, "\U0001f600 ퟿ é")]


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS score", "'y' AS source", "1 AS copies", "2 AS slot", "3 AS links")


def _labelled(spark, bad):
    """Good texts are words; bad ones are made by ``bad``."""
    rows = [(" ".join(_words(i, 60)), 1) for i in range(80)] + [(bad(i), 0) for i in range(80)]
    return spark.createDataFrame(rows, "text string, label int")


def test_quality_separates_unseen_texts(spark):
    model = quality.fit_quality(_labelled(spark, lambda i: " ".join(w.upper() + "!!" for w in _words(i + 500, 60))))
    new = _docs(spark, [(i, " ".join(_words(i + 900, 60))) for i in range(10)] + [(i, " ".join(w.upper() + "!!" for w in _words(i + 900, 60))) for i in range(10, 20)])
    got = {r.doc_id: r.score for r in quality.score_quality(new, model).collect()}
    assert min(got[i] for i in range(10)) > 0.7 and max(got[i] for i in range(10, 20)) < 0.3


@pytest.mark.parametrize("label", [None, 1])
def test_classifiers_take_odd_rows_and_one_sided_labels(spark, label):
    one_sided = spark.createDataFrame([("some text", label)] if label else [], "text string, label int")
    docs = _docs(spark, ODD)
    for scored in (quality.score_quality(docs, quality.fit_quality(one_sided)), toxicity.score_toxicity(docs, toxicity.fit_toxicity(one_sided))):
        rows = scored.collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
        assert scored.where("doc_id < 0").count() == 0


def test_toxic_passages_are_found_in_unseen_texts(spark):
    insult = lambda i, seed: " ".join(_words(seed, 40) + [f"zzvile{'abc'[i % 3]}", "zzrotten"] + _words(seed + 1, 40))
    rows = [(" ".join(_words(i, 80)), 0) for i in range(300)] + [(insult(i, i + 1000), 1) for i in range(100)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    docs = _docs(spark, [(i, insult(i, 5000 + i)) for i in range(10)] + [(i, " ".join(_words(6000 + i, 80))) for i in range(10, 40)])
    got = toxicity.score_toxicity(docs, model).collect()
    assert all((r.score >= 0.7) == (r.doc_id < 10) for r in got)
    assert all(p.first in (40, 41) and p.last in (40, 41) for r in got for p in r.passages)


def test_scattered_toxic_words_with_a_common_stem_count_together(spark):
    """Each word is new and stands alone; clean texts hold one of them now and then."""
    def text(seed, toxic):
        rng, words = random.Random(seed), _words(seed, 150)
        for at in rng.sample(range(150), toxic):
            words[at] = "zzvile" + "".join(rng.choices("abcdefghij", k=3))
        return " ".join(words)

    rows = [(text(i, int(i % 5 == 0)), 0) for i in range(400)] + [(text(i, 4), 1) for i in range(1000, 1060)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    docs = _docs(spark, [(i, text(5000 + i, 4 if i < 10 else i % 2)) for i in range(40)])
    assert all((r.score >= 0.7) == (r.doc_id < 10) for r in toxicity.score_toxicity(docs, model).collect())


def test_one_insult_in_several_passages_counts_each_time():
    stem = lambda word: words.words_of([word], toxicity.STEMS).prefixes[0, -1]
    model = toxicity.ToxicityModel(np.array([stem("zzvile")]), np.array([3.0]), charge=0.1)
    apart = " ".join(["zzvile", *_words(1, 50), "zzvile zzvile zzvile", *_words(2, 50), "zzvile"])
    _, (found, last) = toxicity.passages([apart, "zzvile"], model)
    assert [(a, b) for _, a, b in found] == [(0, 0), (51, 51), (104, 104)] and len(last) == 1


def test_segments_equal_a_search_over_all_of_them():
    rng = random.Random(3)
    for _ in range(200):
        marked = [(i, rng.choice([1.0, 2.0, 4.0])) for i in sorted(rng.sample(range(30), 6))]
        score = [dict(marked).get(i, 0) - 0.5 for i in range(30)]
        best = max(sum(score[a:b + 1]) for a, b in itertools.combinations_with_replacement(range(30), 2))
        found = toxicity.segments(marked, 0.5)
        assert max(s for s, _, _ in found) == pytest.approx(best)
        assert all(s == pytest.approx(sum(score[a:b + 1])) for s, a, b in found)


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng, rows = random.Random(5), []
    for group in range(12):
        base = _words(group, rng.choice([4, 30, 120]))
        for _ in range(rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, t) for i, (_, t) in enumerate(ODD[1:])]
    grams = {}
    for i, text in rows:
        w = re.findall(r"\w+", (text or "").lower())
        grams[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = {i: {j for j in grams if i != j and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in grams}
    group = {}
    for i in sorted(grams):
        front = [i] if i not in group else []
        while front:
            group[j := front.pop()] = i
            front += [k for k in linked[j] if k not in group]
    got = {r.doc_id: (r.class_id, r.links) for r in ngram_join.similar_documents(_docs(spark, rows)).collect()}
    assert got == {i: (group[i], len(linked[i])) for i in grams}
    assert ngram_join.similar_documents(_docs(spark, [])).count() == 0


def test_one_row_of_each_text_stays(spark):
    base = " ".join(_words(1, 100))
    rows = [(7, base), (7, base), (None, base), (3, base + " more"), (None, "no key"), (None, "no key"), (9, "\U0001f600 !"), (8, "\U0001f600 !"),
            (6, "?"), (5, None), (4, ""), (7, "another text with that key")]
    got = corpus_pipeline.keep_one_of_each(spark, _docs(spark, rows), "")
    assert sorted(((r.doc_id or 0), r.text) for r in got.collect()) == [
        (0, "no key"), (3, base + " more"), (4, ""), (6, "?"), (7, "another text with that key"), (8, "\U0001f600 !")]


def test_large_buckets_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    base = _words(1, 100)
    docs = _docs(spark, [(i, " ".join(base + [f"end{i}"])) for i in range(40)])
    got = ngram_join.similar_documents(docs).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 39)}


def test_mix_meets_targets_and_stops_at_the_cap(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), s) for i, s in enumerate(["a"] * 300 + ["b"] * 100 + ["c"] * 600 + [None] * 50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "9 AS size", "8 AS target")
    got = mixing.mix_sources(docs).toPandas()
    by = got.assign(taken=got["copies"] * got["size"]).groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    # Water filling by hand: redistribute what exceeds twice a source's size until nothing does.
    size, weight = by["size"].to_numpy(), np.array([5, 2, 1, 5.0])
    target, open_ = np.zeros(4), np.ones(4, dtype=bool)
    while True:
        share = (1.5 * size.sum() - (2 * size * ~open_).sum()) * weight / weight[open_].sum()
        over = open_ & (share > 2 * size)
        if not over.any():
            break
        open_ &= ~over
    target = np.where(open_, share, 2 * size)
    assert np.allclose(by["target"], target) and (abs(by["taken"] - target) <= 7).all() and got["copies"].max() <= 2
    assert mixing.repeated(mixing.mix_sources(docs)).count() == got["copies"].sum()
    assert mixing.mix_sources(_docs(spark, ODD)).count() == len(ODD) and mixing.mix_sources(_docs(spark, [])).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = _docs(spark, ODD + [(i, "t") for i in range(10, 500)])
    got = sharding.shuffle_into_shards(docs, ["doc_id"], shards=6).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert len(got) == len(ODD) + 490 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["nunique"]).all()
    again = sharding.shuffle_into_shards(docs.repartition(5), ["doc_id"], shards=6).toPandas()
    place = lambda t: sorted(map(tuple, t.loc[t["doc_id"] >= 10, ["doc_id", "shard", "slot"]].to_numpy().tolist()))
    assert place(got) == place(again)
    assert sharding.shuffle_into_shards(_docs(spark, []), ["doc_id"]).count() == 0


def test_communication_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)])
    assert abs(drawn.mean() - 6) < 0.15 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    matrix = np.array(sharding.communication_matrix([5, 0, 17], [11, 11], 3))
    assert matrix.sum(0).tolist() == [11, 11] and matrix.sum(1).tolist() == [5, 0, 17]
    assert 0 <= sharding.hypergeometric(rng, 10**12, 10**12, 10**11) <= 10**11


def test_only_the_longest_snapshot_of_a_conversation_is_rendered(spark):
    # Chat turns made up for the test.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "")]
    logged = {1: said[:2], 2: said, 3: said, 4: [("user", "hi"), ("assistant", "<|end|>")], 5: [(None, "hi")]}
    rows = [(c, n, r, t) for c, turns in logged.items() for n, (r, t) in enumerate(turns)] + [(2, 0, "user", "hi"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS position")
    got = {r.conv_id: (r.turns, r.text) for r in chat.render_conversations(turns).collect()}
    assert set(got) == {2, 4, 5} and got[2][0] == 4
    assert got[4][1] == "<|user|>\nhi<|end|>\n<|assistant|>\n< |end|><|end|>\n" and got[5][1] == "<|unknown|>\nhi<|end|>\n"
    assert chat.render_conversations(turns.where("false")).count() == 0
