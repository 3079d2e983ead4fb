"""Repeated passages, periodic runs and ranked search against plain versions, on small tables made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from scenetrack.llm import periodic_runs, repeated_passages, term_search

WORD, TERM = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [(100, None), (101, ""), (102, " \n\t"), (103, "a b \x1c c\x85d \U0001f600 é É A1_b"), (104, "word " * 20_000), (105, "word " * 20_000)]


def _docs(spark, rows):
    """A table with columns named like those that the operators add."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS words", "2 AS rank", "3 AS starts", "4 AS doc", "5 AS score")


def _plain_runs(words, power, shortest):
    found = []
    for q in range(1, len(words) // power + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            if len(run) >= max(shortest, power * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                found.append((start, len(run), q))
            i += 1
    return sorted(found)


@pytest.mark.parametrize("power, shortest", [(2, 1), (3, 2), (4, 6)])
def test_runs_equal_a_search_over_all_periods(power, shortest):
    rng = random.Random(power)
    for _ in range(600):
        words = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(0, 50))
        for _ in range(rng.randint(0, 2)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 6)
            words[at:at + 30] = (words[at:at + period] * 30)[:rng.randint(0, 30)]
        assert periodic_runs.runs_of(words, power, shortest) == _plain_runs(words, power, shortest)


def test_runs_are_found_and_collapsed_in_whole_texts(spark):
    rng, rows = random.Random(4), list(ODD)
    for i in range(60):
        words = rng.choices([f"w{k}" for k in range(200)], k=300)
        at, period = rng.randrange(300), rng.randint(1, 70)
        words[at:] = (words[at:at + period] * 300)[:rng.randint(0, 300)]
        rows.append((i % 50, " ".join(words)))
    got = periodic_runs.find_runs(_docs(spark, rows)).collect()
    want = []
    for key, text in rows:
        words = WORD.findall(text or "")
        runs = _plain_runs(words, 4, 6) if len(words) < 20_000 else [(0, 20_000, 1)]
        gone = {i for start, n, period in runs for i in range(start + period, start + n)}
        want.append((key, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted((r.doc_id, r.words, [tuple(run) for run in r.runs], r.collapsed) for r in got) == sorted(want)
    assert periodic_runs.find_runs(_docs(spark, [])).count() == 0


def test_windows_of_earlier_documents_are_removed(spark):
    rng, rows = random.Random(6), list(ODD)
    shared = [rng.choices("abcdefgh", k=rng.choice([12, 13, 14, 60])) for _ in range(12)]
    for i in range(200):
        parts = [rng.choice(shared) if rng.random() < 0.4 else rng.choices([f"w{k}" for k in range(3000)], k=rng.randint(1, 40)) for _ in range(4)]
        rows.append((rng.randrange(50), " ".join(w for part in parts for w in part)))
    least = {}
    for key, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - 12):
            least[tuple(words[i:i + 13])] = min(key, least.get(tuple(words[i:i + 13]), key))
    want = []
    for key, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 12):
            if least[tuple(words[i:i + 13])] < key:
                gone.update(range(i, i + 13))
        want.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = repeated_passages.remove_repeats(_docs(spark, rows).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and sum(w[2] for w in want) > 1000
    unnamed = repeated_passages.remove_repeats(_docs(spark, [(None, "a " * 20), (1, "a " * 20), (2, "a " * 20)])).collect()
    assert sorted((r.doc_id or 0, r.removed) for r in unnamed) == [(0, 0), (1, 0), (2, 20)]
    assert repeated_passages.remove_repeats(_docs(spark, [])).count() == 0


def test_a_full_sketch_changes_no_result(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=5_000)) + f" end{i}" + " x" * 15 * (i % 2)) for i in range(60)]
    got = repeated_passages.remove_repeats(_docs(spark, rows), sketch_log2=16).collect()
    assert {r.doc_id: r.removed for r in got} == {i: 15 * (i % 2) * (i > 1) for i in range(60)}


def _plain_ranking(items, rows, k):
    small = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    counts = [(key, Counter(TERM.findall(small(text)))) for key, text in rows]
    counts = [(key, c) for key, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    ranked = []
    for item, text in items:
        scores = []
        for key, c in counts:
            damp = 10 + 90 * sum(c.values()) * len(counts) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damp))
                                for t in set(TERM.findall(small(text))) if t in c), key))
        ranked += [(item, n + 1, key, -score) for n, (score, key) in enumerate(sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k])]
    return sorted(ranked)


@pytest.mark.parametrize("block", [50_000, 60])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, block):
    monkeypatch.setattr(term_search, "BLOCK_TERMS", block)
    rng, vocabulary = random.Random(9), ["a", "aa", "Aa", "b2", "É", "é", "straße", "ǅ", " ", "x_y", "don't"] + [f"t{i}" for i in range(80)]
    text = lambda n: rng.choice([" ", "  ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    rows = ODD + [(i, text(rng.randint(1, 60))) for i in range(300)] + [(i + 400, "same text t1") for i in range(15)] + [(None, "t1 t2 t3")]
    items = [(i, text(rng.randint(1, 12))) for i in range(30)] + [(40, None), (41, "?!"), (42, "unheard-of"), (43, "same text")]
    table = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "0 AS term", "1 AS rank")
    got = term_search.rank_documents(table, _docs(spark, rows).repartition(4)).collect()
    assert sorted(map(tuple, got)) == _plain_ranking(items, rows, 10)
    assert term_search.rank_documents(table, _docs(spark, [])).count() == 0
    assert term_search.rank_documents(table.where("false"), _docs(spark, rows)).count() == 0
