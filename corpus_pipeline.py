"""From raw documents to token ids for language-model training.

Each stage gets what the one before it kept, written as Parquet in the shared folder and read again:
toxic documents go, one document of each group of near copies stays, documents that hold benchmark
items go, secrets are blanked out, and what is left is encoded. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, jaccard, pieces, secrets, toxicity
from quarry.session import stored

CATEGORIES = ("quality", "toxic")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier chain trained on ``labels`` does not reject."""
    chain = toxicity.fit_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), CATEGORIES)
    return toxicity.classify(docs, chain, CATEGORIES).where(~F.col("is_toxic")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones; rows without an id stay."""
    copies = stored(jaccard.linked_groups(docs).where("doc_id <> component_id").select("doc_id"), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy of any item of ``benchmark``."""
    found = decontaminate.find_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and the length brought up to date."""
    clean = docs.withColumn("text", secrets.redact_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document; the model lies in the folder that TOKENIZER_DIR names."""
    return pieces.encode(docs, pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", blank_secrets),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs
