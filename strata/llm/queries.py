"""The operators applied to whole tables: each query takes (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.archives import read_archives, write_archives
from strata.llm.benchmarks import benchmark_indexes, leaks_column
from strata.llm.codebooks import codebooks_digest, compress_vectors
from strata.llm.language import train_language_model
from strata.llm.licences import licence_column
from strata.llm.lm import score_texts
from strata.llm.minhash import near_duplicates
from strata.llm.pieces import encode_documents, load_piece_model
from strata.llm.quality import train_quality_model
from strata.llm.shards import jump_shard, read_shards, write_shards
from strata.llm.tokens import read_token_blocks, write_token_blocks
from strata.llm.vectors import linked_vectors
from strata.llm.whitening import whiten_vectors
from strata.session import materialize, new_work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of each document, for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, with one fold in four held out from training."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = train_language_model(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", model.column("text").alias("p")).select("doc_id", "held_out", "p.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, with one fold in five held out from training."""
    docs = _table(spark, sf_dir, "documents")
    labels = _table(spark, sf_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = train_quality_model(docs, labels)
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.column("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over three-word shingles at a Jaccard similarity of 0.85."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of every document, with one fold in seven held out from training."""
    docs = _table(spark, sf_dir, "documents")
    scored = score_texts(docs, _fold(7) != 2)
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives back the text."""
    encoded = encode_documents(_table(spark, sf_dir, "documents"), load_piece_model())
    return encoded.withColumn("n_pieces", F.size("ids"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document as compressed blocks and list what the files hold."""
    path = new_work_dir(spark, "tokens")
    write_token_blocks(_table(spark, sf_dir, "documents"), path)
    return read_token_blocks(spark.read.parquet(path))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list the records read back from the archives."""
    return read_archives(write_archives(_table(spark, sf_dir, "pages"), new_work_dir(spark, "archives")))


def duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return linked_vectors(_table(spark, sf_dir, "embeddings"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states, with the place of each statement."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", licence_column("text").alias("found"))
    return docs.select("doc_id", F.array_distinct("found.licence").alias("licences"), "found")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, one row for each passage."""
    indexes = benchmark_indexes(_table(spark, sf_dir, "benchmark"))
    docs = _table(spark, sf_dir, "documents").select("doc_id", leaks_column(indexes, "text").alias("leaks"))
    return docs.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 32 principal components of all, scaled to unit variance, a row for each."""
    found, model, error = whiten_vectors(_table(spark, sf_dir, "embeddings"))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error that this makes for it and for all of its label."""
    found, books = compress_vectors(_table(spark, sf_dir, "embeddings"), keep=("label",))
    found = materialize(found, "codes")
    labels = materialize(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """All documents written to shards by their id, and where each would be with one more shard."""
    docs, path = _table(spark, sf_dir, "documents"), new_work_dir(spark, "shards")
    write_shards(docs, path, shards)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path, docs.schema).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", jump_shard(shards + 1, "doc_id").alias("grown_shard"))
