"""Training-data jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitchlens.llm import bpe, codes, credentials, importance, licences, lines, mixing, neighbours, pii, quality, simhash, substrings, topk
from pitchlens.session import materialised

#: Every so many vectors one is searched for.
QUERY_STEP = 100


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, to measure the model."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, with digests of its token ids and of the text they decode to."""
    spec = tokenizer_json()
    docs = _table(spark, folder, "documents").select("doc_id", bpe.encoder(spec)("text").alias("ids"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(bpe.decoder(spec)("ids"), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return credentials.secret_report(_table(spark, folder, "documents"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 50 words and more that an earlier document has."""
    kept = substrings.without_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.mix(_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    found = licences.licences(_table(spark, folder, "documents"), licences.known_licences(spark))
    return found.select("doc_id", "licence", F.array_join("notices", ",").alias("notices"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, from a model of the labels that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_on_labels(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product with every hundredth one."""
    return topk.top_scores(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors of its label, and a digest of the codebooks."""
    coded, codebooks = codes.compressed(_table(spark, folder, "embeddings"))
    coded = materialised(coded, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten or more documents have."""
    docs = _table(spark, folder, "documents")
    index = lines.add_documents(lines.empty_index(spark), docs)
    return lines.without_common_lines(index, docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the rank of those drawn by it."""
    return importance.importance_draw(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
