"""Bronze ingestion of landed CSV lines that arrive as a stream.

Lines of one file can be spread over several micro-batches and can arrive before their header.  What is
known of a file, its header and the lines counted so far, is kept as state, so a batch parses only its own lines.
Lines whose header is still missing wait in files of their own, and are parsed with the batch that brings it.

Every write of a batch is keyed by its id and replaces what an earlier attempt at the same batch
left, so a record is stored exactly once however often the query restarts.  A file's manifest row is replaced
as its lines arrive and is final once the last one is in.  The stream must bring each line once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.stamps import stamp_in_path
from strata.plans.ingest import chunk_name, run_modified
from strata.presets import BRONZE_TAGS
from strata.session import materialize
from strata.sources import landed
from strata.sources.bronze_store import BronzeStore
from strata.sources.tables import DatasetSpec, registry_frame

FILES = "file_path string, dataset_name string, landed_at timestamp, header string, records bigint, rejected bigint, batch bigint"
LINES = "file_path string, line_no bigint, dataset_name string, line string, landed_at timestamp"
FULL_EVERY = 32


class LineIngest:
    """The work of each micro-batch; state and waiting lines live under ``staging_path``."""

    def __init__(self, registry: list[DatasetSpec], store: BronzeStore, staging_path: str, run_time: datetime):
        self.registry, self.store, self.staging, self.run_time = registry, store, staging_path.rstrip("/"), run_time
        self.spark: SparkSession = store.spark

    def files_before(self, batch_id: int) -> DataFrame:
        """What was known of every file before a batch.

        A batch writes the files it touched, and every so often one writes all of them, so that only the
        batches since then are read.
        """
        since = max(0, (batch_id - 1) // FULL_EVERY * FULL_EVERY)
        folders = [f"{self.staging}/files/{b}" for b in range(since, batch_id)]
        if not folders:
            return self.spark.createDataFrame([], FILES)
        newest = F.max_by(F.struct(*[c.split()[0] for c in FILES.split(", ")]), "batch")
        return self.spark.read.schema(FILES).parquet(*folders).groupBy("file_path").agg(newest.alias("f")).select("f.*")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        enabled = [s.dataset_name for s in self.registry if s.enabled]
        lines = batch.where(F.col("dataset_name").isin(enabled)).select(*[c.split()[0] for c in LINES.split(", ")])
        lines = lines.dropDuplicates(["file_path", "line_no"]).persist(StorageLevel.MEMORY_AND_DISK)
        known = self.files_before(batch_id)
        touched = lines.groupBy("file_path").agg(
            F.first("dataset_name").alias("dataset_name"), F.min("landed_at").alias("landed_at"),
            F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"))
        before = known.select("file_path", *[F.col(c).alias(f"old_{c}") for c in ("landed_at", "header", "records", "rejected", "batch")])
        files = materialize(touched.join(before, "file_path", "left").select(
            "file_path", "dataset_name", F.least("landed_at", "old_landed_at").alias("landed_at"),
            F.coalesce("old_header", "header").alias("header"),
            F.coalesce("old_records", F.lit(0)).alias("records"), F.coalesce("old_rejected", F.lit(0)).alias("rejected"),
            (F.col("old_batch").isNotNull() & F.col("old_header").isNull() & F.col("header").isNotNull()).alias("awaited")), "files")

        ready, waiting = files.where("header IS NOT NULL"), files.where("header IS NULL")
        lines.join(waiting, "file_path", "left_semi").withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.staging}/waiting")
        body = lines.where("line_no > 0").join(ready, "file_path", "left_semi")
        awaited = files.where("awaited")
        if not awaited.isEmpty():
            waited = self.spark.read.schema(LINES + ", batch bigint").parquet(f"{self.staging}/waiting").where(F.col("batch") < batch_id)
            body = body.unionByName(waited.drop("batch").join(awaited, "file_path", "left_semi"))
        heads = ready.select("file_path", F.lit(0).alias("line_no"), F.col("header").alias("line"))
        parsed = landed.parse_lines(body, header_lines=heads).select(
            "file_path", "line_no", "dataset_name", "accepted", "record").persist(StorageLevel.MEMORY_AND_DISK)
        self._write_rows(parsed.where("accepted"), batch_id)

        counts = parsed.groupBy("file_path").agg(
            F.count_if("accepted").alias("more_records"), F.count_if(~F.col("accepted")).alias("more_rejected"))
        now = files.join(counts, "file_path", "left").select(
            "file_path", "dataset_name", "landed_at", "header",
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("records", "rejected")],
            F.lit(batch_id).cast("long").alias("batch"))
        state = f"{self.staging}/files/{batch_id}"
        if batch_id % FULL_EVERY == 0:
            now = now.unionByName(known.join(touched, "file_path", "left_anti"))
        now.write.mode("overwrite").parquet(state)
        self._write_manifest(self.spark.read.schema(FILES).parquet(state).where((F.col("batch") == batch_id) & F.col("header").isNotNull()))
        parsed.unpersist()
        lines.unpersist()

    def _write_rows(self, records: DataFrame, batch_id: int) -> None:
        """A batch's records get a folder of their own beside those of earlier batches of the chunk."""
        stamp, chunk = stamp_in_path(F.col("file_path")), chunk_name(F.col("file_path"))
        self.store.write_rows(records.select(
            self.store.chunk_folder(F.col("dataset_name"), stamp, chunk).alias("source_file"), "line_no", "record",
            F.col("file_path").alias("landed_file"), "dataset_name", stamp.alias("snapshot_id"),
            F.concat(chunk, F.lit(f"-batch-{batch_id}")).alias("chunk")))

    def _write_manifest(self, files: DataFrame) -> None:
        stamp, chunk = stamp_in_path(F.col("file_path")), chunk_name(F.col("file_path"))
        urls = registry_frame(self.spark, self.registry).select("dataset_name", "source_url")
        self.store.write_manifest(files.join(urls, "dataset_name", "left").select(
            "dataset_name", stamp.alias("snapshot_id"), self.store.chunk_folder(F.col("dataset_name"), stamp, chunk).alias("path"),
            F.col("landed_at").alias("fetched_at"), "source_url", F.col("records").alias("record_count"),
            F.col("rejected").alias("rejected_count"), landed.split_fields(F.col("header")).alias("columns"),
            F.struct(*[F.lit(v).alias(k) for k, v in BRONZE_TAGS.items()]).alias("tags"),
            run_modified(self.run_time, stamp).alias("modified")))


def start_ingest(
    lines_stream: DataFrame,
    registry: list[DatasetSpec],
    store: BronzeStore,
    staging_path: str,
    checkpoint: str,
    run_time: datetime,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query writing into ``store``; see the module docstring."""
    ingest = LineIngest(registry, store, staging_path, run_time)
    writer = lines_stream.writeStream.foreachBatch(ingest.process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
