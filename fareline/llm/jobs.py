"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    divergence,
    grades,
    hash_tree,
    language_model,
    line_runs,
    mixture,
    neighbours,
    outliers,
    pieces,
    repeats,
    simhash,
)
from fareline.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a trigram model trained on nine in ten."""
    return language_model.held_out_scores(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixture.mix_report(read(spark, tables_dir, "documents"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, learnt from the rated ones."""
    docs = read(spark, tables_dir, "documents")
    model = grades.fit_on_ratings(docs, read(spark, tables_dir, "labels"))
    return grades.grade_documents(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "expected_grade", "p_good", "kept"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that came before."""
    return repeats.passage_report(read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and where it goes if a shard is added."""
    return hash_tree.shard_documents(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return pieces.token_digests(read(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of lines that an earlier one has."""
    found = line_runs.delete_repeated_runs(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "text", "n_lines", "n_removed", "n_runs")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for each vector whose id 20 divides."""
    return neighbours.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def text_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's text and whether the quality rules keep it."""
    return outliers.check_documents(read(spark, tables_dir, "documents"))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return divergence.source_divergences(read(spark, tables_dir, "documents"))
