"""From raw documents to packed token ids of a deduplicated, masked and mixed corpus.

Each stage takes what the one before kept and returns documents with the same
columns; the last returns token ids. run() writes every stage's result to the
shared folder, and deletes all but the last once that is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlens.llm import bpe, mixing, pii, quality, queries, simhash
from pitchlens.session import last_result_kept, materialised


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~queries.held_out(F.col("doc_id")))
    model = quality.fit_on_labels(docs, labels)
    return docs.withColumn("_score", quality.quality_score(model, F.col("text"))).where("_score >= 0.5").select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with placeholders for personal data."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document."""
    ids = docs.select("doc_id", "source", bpe.encoder(queries.tokenizer_json())("text").alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_near_duplicate),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with last_result_kept(spark):
        for name, stage in STAGES:
            docs = materialised(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
