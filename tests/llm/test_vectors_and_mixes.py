"""Vector search, source mix and quality model, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlens.llm import blocks, mixing, neighbours, quality, topk


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = [(n, rng.normal(size=6).round(1).tolist()) for n in range(600)]
    rows[7] = (7, None)
    rows[9] = (9, [float("nan")] * 6)
    rows[11] = (11, [None] * 6)
    rows[13] = (13, [0.0] * 6)
    rows[20] = (20, rows[40][1])
    rows[21] = (21, rows[40][1])
    rows[22] = (22, [1e6] * 6)
    return rows


def usable(rows, zero):
    return [(n, np.array(v)) for n, v in rows if v is not None and None not in v and np.isfinite(v).all() and (zero or any(v))]


@pytest.mark.parametrize("search", [neighbours.nearest_neighbours, topk.top_scores])
def test_search_equals_brute_force(spark, vectors, search):
    near = search is neighbours.nearest_neighbours
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("dim", F.lit("extra"))
    rows = usable(vectors, zero=not near)
    whole = {n: np.floor(1024 * v).astype(int) for n, v in rows}
    expected = []
    for q, v in (r for r in rows if r[0] % 20 == 0):
        scored = sorted((float(np.sqrt(((x - v) ** 2).sum())) if near else -int(whole[n] @ whole[q]), n) for n, x in rows if n != q)[:10]
        expected += [(q, k + 1, n, s if near else -s) for k, (s, n) in enumerate(scored)]
    assert sorted(map(tuple, search(table, F.col("vec_id") % 20 == 0).collect())) == expected


@pytest.mark.parametrize("search", [neighbours.nearest_neighbours, topk.top_scores])
def test_few_or_no_candidates(spark, search):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (20, [3.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in search(table, F.col("vec_id") == 0).collect()] == [1]
    assert search(table.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_mix_comes_near_its_targets(spark, documents):
    rng = random.Random(6)
    sources = [rng.choice(["a"] * 6 + ["b", "c", None]) for _ in range(400)]
    docs = documents([None if n == 5 else "w " * rng.randint(0, 300) for n in range(400)], sources)
    rows = mixing.mix(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()))
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(sources[r.doc_id], []).append(r)
    words = sum(r.size for r in rows)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * words)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.03)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_targets_stop_at_twice_the_source(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, source_size long")
    # Weights 3, 1, 2, 3 over 3150 words: a and the null source stop at 20 and 180, c at 2000, and b gets the rest.
    targets = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    assert targets == pytest.approx({"a": 20, "b": 2950 / 3, "c": 2 * 2950 / 3, None: 180})


def test_mix_of_nothing(spark, documents):
    assert mixing.mix(documents([None]).where("doc_id < 0")).count() == 0
    assert [(r.size, r.taken) for r in mixing.mix(documents([None, ""])).collect()] == [(0, 0), (0, 0)]


def test_quality_model_on_held_out_rows(spark, documents):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(6))
    bad = lambda: rng.choice([" ".join(w + "$$$" for w in good().split()), (word() + " ") * 60, good().upper()])
    labels = [n % 2 for n in range(400)]
    docs = documents([good() if y else bad() for y in labels])
    table = spark.createDataFrame(list(enumerate(labels)) + [(None, 1), (9999, 0), (0, None)], "doc_id long, quality int")
    model = quality.fit_on_labels(docs, table.where("doc_id % 4 != 0 or doc_id is null"))
    scored = docs.where("doc_id % 4 = 0").select("doc_id", quality.quality_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == labels[r.doc_id] for r in scored]) > 0.95
    assert model.paired


def test_quality_of_odd_texts_and_without_labels(spark, documents):
    docs = documents([None, "", "x" * 50_000])
    model = quality.fit_on_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()] == [0.5, 0.5, 0.5]


@pytest.mark.parametrize("search", [neighbours.nearest_neighbours, topk.top_scores])
def test_search_over_many_blocks_equals_brute_force(spark, vectors, search, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 300)
    monkeypatch.setattr(blocks, "LEAST_ROWS", 20)
    test_search_equals_brute_force(spark, vectors, search)


def test_few_rows_are_scored_where_vectors_lie_in_clusters():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(50, 64))
    x = centres[rng.integers(0, 50, 8000)] + rng.normal(0, 0.1, (8000, 64))
    ids, scored = np.arange(8000), []
    n, found, _ = topk.highest_in_block(ids[:40], x[:40], np.full(40, np.nan), ids, x, 10, scored)
    whole = np.floor(1024 * x).astype(np.int64)
    for q in range(40):
        score = whole @ whole[q]
        assert found[n == q].tolist() == [i for i in np.lexsort((ids, -score)).tolist() if i != q][:10]
    assert np.mean(scored) < 0.2 * len(x)
