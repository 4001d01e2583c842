"""Prepare a table of documents for language-model training, stage by stage.

Each stage takes (spark, docs, folder of input tables) and returns the documents it keeps; the last one
returns their token ids.  Every stage's result is written as Parquet and read again by the next.

    from corpus_pipeline import run
    run(spark, "/path/to/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.benchmarks import benchmark_indexes, leaks_column
from strata.llm.language import train_language_model
from strata.llm.minhash import near_duplicates
from strata.llm.pieces import encode_documents, load_piece_model
from strata.llm.quality import train_quality_model
from strata.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; drop texts without letters or below 0.5."""
    found = train_language_model(docs).column("text")
    return docs.where(found["score"] >= 0.5)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score 0.3 or more by the quality labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return docs.where(train_quality_model(docs, labels).column("text") >= 0.3)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: five-word shingles, similarity 0.8.

    Rows without a doc_id are kept; rows that share one are the same document and stay together.
    """
    copies = near_duplicates(docs, shingle_words=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    indexes = benchmark_indexes(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks_column(indexes, "text")) == 0)


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(docs, load_piece_model()).select("doc_id", "ids")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", free_of_benchmarks),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token ids of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
