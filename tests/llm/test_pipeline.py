"""The corpus pipeline and each of its stages on small tables. All texts, names and addresses are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from pitchlens.session import checkpoint_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "found"]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    """Good prose and junk of bars and digits, with labels for some; one text twice, one null and one empty."""
    rng = random.Random(1)
    words = ["river", "stone", "garden", "letter", "window", "quiet", "morning", "walks", "under", "bright", "the", "a", "of"]
    prose = lambda: " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(12))
    junk = lambda: " | ".join(str(rng.randint(0, 999)) for _ in range(80))
    texts = [prose() if n % 2 else junk() for n in range(120)]
    texts[21] = texts[11]
    texts[31] += " Write to ab@example.org."
    texts[40], texts[42] = None, ""
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(texts, ["s"] * 80 + ["t"] * 38 + [None] * 2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, n % 2, 0) for n in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_acts_on_what_the_one_before_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, tables)
    assert good.columns == COLUMNS and {r.doc_id for r in good.collect()} == set(range(1, 120, 2))
    single = corpus_pipeline.keep_one_near_duplicate(spark, good, tables)
    assert single.columns == COLUMNS and {r.doc_id for r in single.collect()} == set(range(1, 120, 2)) - {21}
    masked = corpus_pipeline.mask_personal_data(spark, single, tables)
    texts = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert masked.columns == COLUMNS and len(texts) == 59
    assert texts[31][0].endswith("Write to <email>.") and texts[31][1] == len(texts[31][0])
    mixed = corpus_pipeline.mix_sources(spark, masked, tables)
    ids = [r.doc_id for r in mixed.collect()]
    assert mixed.columns == COLUMNS and set(ids) <= set(texts) and max(map(ids.count, ids)) <= 2


def test_stages_take_odd_and_no_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = docs.where("doc_id in (40, 42)").unionByName(docs.where("doc_id = 42")).unionByName(docs.where("doc_id = 1").selectExpr(
        "cast(null as long) doc_id", "text", "lang", "cast(null as string) source", "n_chars", "found"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("doc_id < 0"), tables).count() == 0, name
        assert stage(spark, odd, tables).count() <= 2 * odd.count(), name


def test_run_leaves_only_its_result(spark, tables):
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    tokens = corpus_pipeline.run(spark, tables)
    assert len(set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before) == 1
    assert tokens.count() > 0 and tokens.where("n_tokens = 0 or ids is null").count() == 0
