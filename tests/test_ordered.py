"""The ordered scans split a hot key across blocks and still agree with brute force."""

import random

from pyspark.sql import functions as F

from scenetrack.functions import ordered
from scenetrack.operators import admission


def _rows(n_hot=3000, n_cold=6000, seed=3):
    rnd = random.Random(seed)
    rows = [("hot", i * 2, rnd.random() < 0.3) for i in range(n_hot)]
    rows += [(f"k{i % 500}", i * 2 + 1, rnd.random() < 0.3) for i in range(n_cold)]
    return rows


def test_later_minimum_matches_brute_force_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, seq long, flag boolean")
    got = {(r.k, r.seq): r.nxt for r in ordered.later_minimums(
        df, ["k"], "seq", {"nxt": F.col("flag")}, blocks=16).collect()}
    by_key = {}
    for k, seq, flag in rows:
        by_key.setdefault(k, []).append((seq, flag))
    want = {}
    for k, items in by_key.items():
        items.sort()
        nxt = None
        for seq, flag in reversed(items):
            want[(k, seq)] = nxt
            if flag:
                nxt = seq
    assert got == want


def test_hot_key_is_cut_into_balanced_blocks(spark):
    # One key holds a third of the rows.
    df = spark.createDataFrame(_rows(), "k string, seq long, flag boolean")
    blocks = ordered._blocks(df, [F.col("k"), F.col("seq")], 16)
    sizes = [r["count"] for r in blocks.groupBy("_block").count().collect()]
    hot_blocks = blocks.filter("k = 'hot'").select("_block").distinct().count()
    assert hot_blocks >= 4
    assert max(sizes) <= 3 * (sum(sizes) / len(sizes))


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id long, v long")
    got = ordered.global_rank(df, [F.col("v"), F.col("id")], blocks=8).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [r.v for r in got] == sorted(r.v for r in got)


def test_first_rows_are_selected_by_sorting_few(spark, monkeypatch):
    rnd = random.Random(5)
    rows = [(i, None if i % 50 == 0 else rnd.randrange(4000)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, v long").selectExpr("id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, v / 1000) AS at")
    in_order = [i for i, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))]
    sizes, rank = [], admission.global_rank
    monkeypatch.setattr(admission, "global_rank", lambda part, *a, **k: (sizes.append(part.count()), rank(part, *a, **k))[1])
    for k in (1, 399, 400, 7777, 19_999, 20_000, 30_000):
        got = {r.id for r in admission.admit_first(df, ["at", "id"], k).collect() if r.admitted}
        assert got == set(in_order[:k])
    assert len(sizes) == 5 and max(sizes) <= 400  # 400 rows without a time; nothing is sorted where every row fits


def test_replayed_stream_batch_keeps_its_first_outputs(spark, tmp_path):
    from scenetrack.streaming.jobs import _once
    calls = []
    guarded = _once(spark, str(tmp_path), lambda df, i: calls.append(i))
    batch = spark.createDataFrame([(1,)], "x int")
    guarded(batch, 0)
    guarded(batch, 0)
    guarded(batch, 1)
    assert calls == [0, 1]
