"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import chat, clusters, decontaminate, divergence, jaccard, packing, personal, pieces, repeats, secrets, topk, toxicity, warc, wordbpe
from quarry.session import checkpoint_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, addresses, card and phone numbers of every document."""
    return personal.personal_report(table(spark, folder, "documents"))


def exact_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector by integer inner product."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), topk.whole_numbers(F.col("embedding")).alias("vector"))
    return topk.top_k(rows.where(F.col("id") % 50 == 0), rows, 5)


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is no snapshot of a longer one, rendered as chat text."""
    return chat.chat_texts(table(spark, folder, "conversations"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in every document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive in the shared folder, and report on what is read back."""
    archive = checkpoint_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archive(table(spark, folder, "pages"), archive, "2024-01-01T00:00:00Z")
    return warc.archive_report(warc.read_archive(spark, archive))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity probabilities of every document, and whether it counts as toxic."""
    docs, categories = table(spark, folder, "documents"), ("quality", "toxic")
    chain = toxicity.fit_chain(docs, table(spark, folder, "labels"), categories)
    return toxicity.classify(docs.select("doc_id", "text"), chain, categories).drop("text")


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the item and the alignment score."""
    return decontaminate.find_copies(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.linked_groups(table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the model from the folder named by TOKENIZER_DIR."""
    return pieces.encode(table(spark, folder, "documents"), pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the word sequences that earlier documents have."""
    return repeats.without_repeats(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that set each apart."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids.

    The vocabulary is read from the folder named by TOKENIZER_DIR; id 1 ends each document.
    """
    encode = wordbpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    return packing.pack(table(spark, folder, "documents").select("doc_id", "text"), 2048, encode).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all vectors with 64 usable components, after three rounds."""
    rows = table(spark, folder, "embeddings").where(F.size("embedding") == 64)
    return clusters.cluster_vectors(rows.select(F.col("vec_id").alias("id"), topk.whole_numbers(F.col("embedding"), 64).alias("vector")))
