"""Files in storage: what a folder holds, and text files read as numbered lines by many tasks."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize


def below(path: Column, folder: str) -> Column:
    """The part of a file's path that follows ``folder``."""
    return F.substring_index(path, urlparse(folder).path.rstrip("/") + "/", -1)


def stored_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Files at any depth of ``folder`` whose name matches ``pattern``: path (below it), modified, size_bytes.

    No file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
    return files.select(
        below(F.col("path"), folder).alias("path"), F.col("modificationTime").alias("modified"), F.col("length").alias("size_bytes"))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of uncompressed text files: file_path, line_no (from 0), line and modified.

    Only a newline ends a line; one at the end of a file begins no further line.  A file of any size is
    read in blocks by many tasks.  The lines of each block are counted while they are written to a working table,
    and adding up the counts of earlier blocks gives every block its first line number.
    """
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    read = spark.read.option("lineSep", "\n").text(paths).select(
        file.alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = materialize(read, "lines")
    blocks = lines.groupBy("file_path", "block").agg(
        F.count("*").alias("n"), F.min("place").alias("first"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("bytes"))
    file_blocks = Window.partitionBy("file_path")
    earlier = file_blocks.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a byte-order mark: then a file has two or three bytes more than its lines.
    starts = materialize(blocks.select(
        "file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        (F.col("size") - F.sum("bytes").over(file_blocks) >= 2).alias("marked")), "blocks")
    number = F.col("place") + F.col("shift")
    return lines.join(starts, ["file_path", "block"]).select(
        "file_path", number.alias("line_no"),
        F.when(F.col("marked") & (number == 0), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"), "modified")
