"""The feature table kept current while bronze rows and manifest rows stream in.

Both streams are merged into one (a ``kind`` column tells them apart) so one micro-batch function
sees them in order.  Per micro-batch, with every write keyed by the batch id so a replay overwrites
its own output:

1. the batch's rows and manifest rows of the preset datasets are added to a staging store in one write.  They
   lie by dataset and snapshot there, so that a newly chosen snapshot is read without the others;
2. the preset datasets' newest visible snapshots are chosen from all manifest rows seen so far
   (a snapshot counts only once its manifest rows have arrived);
3. silver is kept for the chosen snapshots: a newly chosen snapshot is cleaned in full, otherwise
   only the batch's new rows of chosen snapshots are cleaned and added.  Cleaning uses the lenient
   rules (a fractional year drops its row), since while manifest rows are still arriving an older
   snapshot can be the newest seen so far; on snapshots the strict rules accept, both agree;
4. the entities affected are those of the newly cleaned rows, or all of them when a choice or the
   table's year bounds changed; the feature table is rebuilt only for the hash buckets holding
   affected entities and those buckets are replaced in place.

Entities are assigned to ``buckets`` hash buckets, the partition column of the feature table, so
rebuilding an entity rewrites its bucket and never touches the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import panel as P
from strata.operators.silver import clean_rows, measure_keys_of
from strata.operators.snapshots import SNAPSHOT_KEYS, latest_snapshots, pair_filter
from strata.presets import FEATURE_PRESET, GOLD_COLUMNS
from strata.sources.bronze_store import MANIFEST_COLUMNS, ROW_COLUMNS

PRESET = [p.dataset_name for p in FEATURE_PRESET]
ARRIVED_SCHEMA = (
    "row struct<source_file:string,line_no:bigint,record:map<string,string>>, "
    "man struct<path:string,fetched_at:timestamp,source_url:string,record_count:bigint,rejected_count:bigint,"
    "columns:array<string>,tags:struct<pipeline:string,layer:string,source:string>,modified:timestamp>, "
    "kind string, dataset_name string, snapshot_id string, batch bigint"
)
SILVER_SCHEMA = (
    "dataset_name string, snapshot_id string, country string, year bigint, value double, "
    "is_aggregate_region boolean, batch bigint"
)
STATE_SCHEMA = "dataset_name string, snapshot_id string, since bigint, lo bigint, hi bigint"


def merged_stream(rows_stream: DataFrame, manifest_stream: DataFrame) -> DataFrame:
    """Bronze rows and manifest rows as one stream with a ``kind`` column ('row' or 'manifest')."""
    row = F.struct(*ROW_COLUMNS)
    man = F.struct(*MANIFEST_COLUMNS)
    row_type = rows_stream.select(row.alias("row")).schema["row"].dataType
    man_type = manifest_stream.select(man.alias("man")).schema["man"].dataType
    r = rows_stream.select(F.lit("row").alias("kind"), row.alias("row"), F.lit(None).cast(man_type).alias("man"))
    m = manifest_stream.select(F.lit("manifest").alias("kind"), F.lit(None).cast(row_type).alias("row"), man.alias("man"))
    return r.unionByName(m)


def bucket_of(country, buckets: int):
    return F.pmod(F.xxhash64(country), F.lit(buckets)).cast("int")


class GoldMaintainer:
    """The per-batch update of the feature table; the folders live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, gold_path: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gold_path = gold_path
        self.buckets = buckets

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            return self.spark.createDataFrame([], schema)

    def state(self, batch_id: int) -> DataFrame:
        """Chosen preset snapshots (with the batch since which their silver is valid) and year bounds."""
        return self._read(f"{self.root}/state/batch={batch_id}", STATE_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        keys = [F.coalesce(f"row.{c}", f"man.{c}").alias(c) for c in SNAPSHOT_KEYS]
        bodies = [F.col(c).dropFields(*SNAPSHOT_KEYS).alias(c) for c in ("row", "man")]
        arrived = batch.select(*bodies, "kind", *keys, F.lit(batch_id).alias("batch")).where(F.col("dataset_name").isin(PRESET))
        arrived.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "kind", *SNAPSHOT_KEYS, "batch").parquet(f"{self.root}/arrived")
        stored = self._read(f"{self.root}/arrived", ARRIVED_SCHEMA).where(F.col("batch") <= batch_id)
        all_rows = stored.where(F.col("kind") == "row").select(*SNAPSHOT_KEYS, "row.*", "batch")
        rows = all_rows.where(F.col("batch") == batch_id)
        all_man = stored.where(F.col("kind") == "manifest").select(*SNAPSHOT_KEYS, "man.*")

        prev = {r["dataset_name"]: (r["snapshot_id"], r["since"]) for r in self.state(batch_id - 1).collect()}
        prev_bounds = next(((r["lo"], r["hi"]) for r in self.state(batch_id - 1).limit(1).collect()), (None, None))
        chosen = {r["dataset_name"]: r["snapshot_id"] for r in latest_snapshots(all_man).collect()}
        if set(chosen) != set(PRESET):
            self._write_state(batch_id, [], (None, None))
            return
        since = {ds: (prev[ds][1] if ds in prev and prev[ds][0] == sid else batch_id) for ds, sid in chosen.items()}
        fresh = sorted((ds, sid) for ds, sid in chosen.items() if since[ds] == batch_id)
        kept = sorted((ds, sid) for ds, sid in chosen.items() if since[ds] != batch_id)
        keys = measure_keys_of(FEATURE_PRESET)
        new_rows = all_rows.where(pair_filter(fresh)) if fresh else all_rows.limit(0)
        if kept:
            new_rows = new_rows.unionByName(rows.where(pair_filter(kept)))
        cleaned = clean_rows(new_rows.drop("batch"), keys, strict=False).withColumn("batch", F.lit(batch_id).cast("long"))
        cleaned.write.mode("overwrite").parquet(f"{self.root}/silver/batch={batch_id}")

        silver = self._read(f"{self.root}/silver", SILVER_SCHEMA).where(F.col("batch") <= batch_id)
        valid = None
        for ds, sid in chosen.items():
            c = (F.col("dataset_name") == ds) & (F.col("snapshot_id") == sid) & (F.col("batch") >= since[ds])
            valid = c if valid is None else valid | c
        silver = silver.where(valid)
        bounds = tuple(silver.agg(F.min("year"), F.max("year")).first())
        self._write_state(batch_id, [(ds, chosen[ds], since[ds]) for ds in PRESET], bounds)

        everything = bool(fresh) or bounds != prev_bounds
        if not everything:
            touched = spark.read.parquet(f"{self.root}/silver/batch={batch_id}").select(bucket_of(F.col("country"), self.buckets).alias("b"))
            affected = sorted({r["b"] for r in touched.distinct().collect()})
            if not affected:
                return
            silver = silver.where(bucket_of(F.col("country"), self.buckets).isin(affected))
        gold = P.gold_features(silver.drop("batch"), bounds=bounds).withColumn("bucket", bucket_of(F.col("country"), self.buckets))
        mode = "static" if everything else "dynamic"
        gold.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("bucket").parquet(self.gold_path)

    def _write_state(self, batch_id: int, chosen, bounds) -> None:
        data = [(ds, sid, since, bounds[0], bounds[1]) for ds, sid, since in chosen]
        self.spark.createDataFrame(data, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/state/batch={batch_id}")

    def gold(self) -> DataFrame:
        """The current feature table."""
        return self.spark.read.parquet(self.gold_path).select(*GOLD_COLUMNS)


def start_gold(
    rows_stream: DataFrame, manifest_stream: DataFrame, maintainer: GoldMaintainer, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query maintaining ``maintainer``'s feature table from the two streams."""
    writer = merged_stream(rows_stream, manifest_stream).writeStream.foreachBatch(maintainer.update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
