"""Shards by jump consistent hashing: a row's key and the number of shards decide where it goes.

No table of shards is kept.  When shards are appended, a row either stays where it is or moves to a new
shard, and only the share of rows moves that the new shards need to be as full as the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import materialize

# A key jumps about ln(shards) times.  Stopping after this many keeps every promise above; the chance that
# a key would have jumped once more is under 1e-20 for a million shards.
MOST_JUMPS = 80


def jump_shard(shards: int, *key: str | Column) -> Column:
    """The shard, from 0 to ``shards`` - 1, of the row whose key columns are ``key``.

    The key seeds a fixed series of random numbers; each one says how many shards there must be before the
    row moves again, and to which new shard it goes.  Null keys are equal, so they share a shard.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")

    def jump(state: Column, step: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(*key, step), 33) + 1) / F.lit(2.0**31)
        moved = F.struct(state["next"].alias("shard"), F.floor((state["next"] + 1) / share).alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    zero = F.lit(0).cast("long")
    jumps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(jumps, F.struct(zero.alias("shard"), zero.alias("next")), jump, lambda s: s["shard"].cast("int"))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write every row of ``docs`` to the folder ``path``/shard=<number> that its key belongs to.

    A shard has as many files as its size needs, so one with very many rows, or a key that many rows share,
    is written by several tasks.  A column named shard is replaced.
    """
    placed = docs.withColumn("shard", jump_shard(shards, key))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of written shards, with ``shard`` and their ``slot`` in it: 0, 1, ... without gaps.

    ``schema`` is that of the rows.  Slots follow the order of a shard's files and the rows in them, so they
    need no sorting and stay as they are until the shard is written again.
    """
    columns = StructType([f for f in schema if f.name.lower() not in ("shard", "slot")]).add("shard", "integer")
    stored = spark.read.schema(columns).parquet(path)
    file, place = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.select("shard", file.alias("file")).groupBy("shard", "file").agg(F.count("*").alias("n"))
    # Written first: Spark then knows its size when it chooses how to join it.
    starts = materialize(sizes.select(
        F.col("shard").alias("_shard"), F.col("file").alias("_file"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")), "shard-files")
    rows = stored.select("*", file.alias("_name"), place.alias("_place"))
    joined = rows.join(starts, (F.col("shard") == F.col("_shard")) & (F.col("_name") == F.col("_file")))
    return joined.select(*[f"`{f.name}`" for f in columns], (F.col("_start") + F.col("_place")).alias("slot"))
