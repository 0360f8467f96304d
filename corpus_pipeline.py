"""Preparing a training corpus: five stages from landed documents to token ids.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import grades, line_runs, mixture, pieces, simhash
from fareline.operators.sizing import materialize
from fareline.sources.tables import table_path


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns in order, with the length of the text brought up to date."""
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return docs.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents that the grade model, fitted on the rated ones, takes for good."""
    model = grades.fit_on_ratings(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return grades.grade_documents(docs, model).where("kept").select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that came before; those with nothing left go."""
    found = line_runs.delete_repeated_runs(docs)
    left = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    texts = left.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
    return _with_text(texts, docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id (null
    last), and only one row of it where rows have the same id."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))
    # Written, since rows are numbered anew whenever they are computed.
    rows = materialize(rows, "rows")
    key = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), F.col("doc.text").alias("text")))
    first = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that a mix by source weights takes, repeated where it takes them again."""
    return _with_text(mixture.mixed_documents(docs), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every text."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("simhash near-dedup", one_of_each_group),
    ("source mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
