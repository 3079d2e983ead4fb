"""Vector search, packing and token files against plain versions, on tables made up for the tests."""

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scenetrack.llm import multi_index, packing, token_files, tokens, voronoi_join
from scenetrack.llm.tokens import Encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [(7, "Some  text, isn't it?\tÉá\n<|endoftext|> x"), (3, None), (5, ""), (1, "long " * 9000), (2, "again and again"), (9, "again and again")]


def _vectors(spark, copies=0):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-9, 9, (400, 6)).astype(float))] + [(1000 + i, [1.0] * 6) for i in range(copies)]
    odd = [(2000, None), (2100, [float("nan")] * 6), (2200, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2300, [1.0]), (2400, [float("inf")] * 6), (2500, [])]
    return rows, spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>").selectExpr("*", "1 AS part", "2 AS block")


def _best(rows, query, score):
    own = dict(rows)[query]
    return [i for _, i in sorted((score(np.array(own), np.array(v)), i) for i, v in rows if i != query)[:10]]


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


@pytest.mark.parametrize("block", [16_384, 60])
def test_highest_products_are_exact_with_many_copies(spark, monkeypatch, block):
    monkeypatch.setattr(voronoi_join, "DATA_ROWS", block)
    rows, vectors = _vectors(spark, copies=150)
    got = _found(voronoi_join.highest_products(vectors, vectors.where("vec_id % 100 = 0"), pivots=8))
    assert got == {q: _best(rows, q, lambda a, b: -(a @ b)) for q, _ in rows if q % 100 == 0}
    assert voronoi_join.highest_products(vectors.where("false"), vectors).count() == 0


def test_products_beyond_doubles_stay_exact():
    a, b = np.array([2.0 ** 40, 1.0]), np.array([[2.0 ** 22, 1.0], [2.0 ** 40, 0.0]])
    assert voronoi_join.inner_products(a, b).tolist() == [2 ** 62 + 1, 2 ** 63 - 1]


def test_index_finds_most_neighbours_and_scores_them_exactly(spark):
    rows, vectors = _vectors(spark)
    away = lambda a, b: float(np.sqrt(((a - b) ** 2).sum()))
    found = multi_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), centres=8)
    got = _found(found)
    hits = [len(set(got[q]) & set(_best(rows, q, away))) for q in (0, 100, 200, 300)]
    assert sum(hits) >= 36 and set(got) == {0, 100, 200, 300}
    values = dict(rows)
    assert all(r.score == pytest.approx(away(np.array(values[r.query_id]), np.array(values[r.vec_id])), rel=1e-15) for r in found.collect())
    assert _found(multi_index.nearest_neighbours(vectors, vectors.where("vec_id = 0"), visit=1.0)) == {0: _best(rows, 0, away)}
    assert multi_index.nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_encoder_equals_the_tokenizer():
    plain = Tokenizer.from_file(FILE)
    texts = [t for _, t in TEXTS]
    want = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in Encoder(FILE).encode(texts, 1)] == want


def test_packed_pieces_cover_every_token_once(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string").selectExpr("*", "5 AS offset")
    pieces = packing.token_pieces(docs, FILE, length=1000)
    rows = packing.pack_pieces(pieces, tokens=1000, documents=3).toPandas().sort_values(["sequence_id", "offset"])
    for i, ids in zip([i for i, _ in TEXTS], Encoder(FILE).encode([t for _, t in TEXTS], 1)):
        assert b"".join(rows[rows["doc_id"] == i].sort_values("piece")["ids"].map(bytes)) == ids
    for _, one in rows.groupby("sequence_id"):
        assert one["offset"].tolist() == (one["length"].cumsum() - one["length"]).tolist() and one["length"].sum() <= 1000 and len(one) <= 3
    assert packing.pack_pieces(packing.token_pieces(docs.where("false"), FILE)).count() == 0


def test_the_packed_corpus_holds_the_tokens_of_every_document(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string")
    rows = corpus_pipeline.pack(spark, docs, "").toPandas().sort_values(["doc_id", "piece"])
    for i, ids in zip([i for i, _ in TEXTS], Encoder(FILE).encode([t for _, t in TEXTS], 1)):
        assert b"".join(rows[rows["doc_id"] == i]["ids"].map(bytes)) == ids


def test_stages_keep_all_columns_and_copies_go_to_different_sequences(spark):
    rows = [(i, f"text number {i} " * (1 + i % 40), "ab"[i % 2]) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr(
        "*", "'s' AS score", "doc_id AS size", "-1 AS target", "'c' AS copies", "doc_id + 1 AS copy", "7 AS links", "8 AS class_id")
    given = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == given
    mixed = corpus_pipeline.mix(spark, docs, "")
    taken = [tuple(r) for r in mixed.collect()]
    assert mixed.columns == docs.columns and set(taken) <= given and len(taken) > len(set(taken))
    packed = corpus_pipeline.pack(spark, mixed, "").toPandas()
    assert len(packed) == len(taken) and packed["sequence_id"].nunique() < 20
    assert not packed.duplicated(["sequence_id", "doc_id"]).any()


def test_encoder_equals_the_tokenizer_on_random_signs_and_letters(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 3000)
    plain, rng = Tokenizer.from_file(FILE), random.Random(3)
    signs = "abcXYZΣσςéÉßẞİıſKǅﬁñÑ가日e\u0301\u030a.,;:!?'\"*$)-_ \t\n\r  012<|endoftext|>"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(4000)]
    one = Encoder(FILE)
    got = [ids for at in range(0, len(texts), 400) for ids in one.encode(texts[at:at + 400], 1)]
    assert [np.frombuffer(b, "<u4").tolist() for b in got] == [plain.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_attention_decides_between_sequences_with_equal_room_for_tokens(spark):
    pieces = spark.createDataFrame([(n,) for n in (2500, 2400, 1650, 800, 750, 40)], "length bigint")
    place = {r.length: r.sequence_id for r in packing.pack_pieces(pieces).collect()}
    assert place[2500] == place[800] == place[750] and place[2400] == place[1650] == place[40] != place[2500]


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_best_fit_keeps_all_three_capacities(measure):
    lengths = np.random.default_rng(4).integers(1, 60, 500)
    bins, offsets = packing.best_fit(lengths, (100, 5, 4000.0), (1.0, 0.2, 0.5), measure)
    for b in np.unique(bins):
        inside = lengths[bins == b]
        assert inside.sum() <= 100 and len(inside) <= 5 and (inside ** 2).sum() <= 4000
        assert sorted(offsets[bins == b]) == sorted(np.cumsum(inside[(o := offsets[bins == b].argsort())]) - inside[o])


def test_token_files_read_back_as_written(spark):
    docs = spark.createDataFrame(TEXTS + [(None, "no key")], "doc_id bigint, text string").selectExpr("*", "5 AS part")
    folder = f"{tempfile.mkdtemp(prefix='tokens-')}/new"
    token_files.write_tokens(docs, folder, FILE)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    order = sorted(TEXTS + [(None, "no key")], key=lambda r: (r[0] is not None, r[0]))
    want = Encoder(FILE).encode([t for _, t in order], 1)
    assert [r.doc_id for r in rows] == [i for i, _ in order] and [r.ids_crc32 for r in rows] == [zlib.crc32(w) for w in want]
    assert [r.start for r in rows] == (np.cumsum([len(w) // 4 for w in want]) - [len(w) // 4 for w in want]).tolist()
    empty = f"{tempfile.mkdtemp(prefix='tokens-')}/none"
    token_files.write_tokens(docs.where("false"), empty, FILE)
    assert token_files.read_tokens(spark, empty).count() == 0
