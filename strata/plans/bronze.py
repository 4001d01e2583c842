"""Jobs over the bronze tables: snapshot listing and choice, counts, reconciliation with the stored
rows and the object listing, orphaned runs, header drift, compaction and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit
from strata.operators.snapshots import SNAPSHOT_KEYS, latest_snapshots, pair_filter, ranked_snapshots
from strata.operators.snapshots import snapshot_listing as listing_of
from strata.session import materialize, new_work_dir
from strata.sources.bronze_store import ROW_COLUMNS, BronzeStore
from strata.sources.published import PublishedTables
from strata.sources.tables import load_registry, read_table


def _rows(spark, root):
    return read_table(spark, root, "bronze_rows")


def _manifest(spark, root):
    return read_table(spark, root, "bronze_manifest")


def record_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored records of every visible snapshot (0 when its data is gone) against the manifest's claim."""
    return audit.record_counts(_rows(spark, root), _manifest(spark, root))


def snapshot_listing(spark: SparkSession, root: str) -> DataFrame:
    """Visible snapshots with times and file counts; fails naming a registered dataset with none."""
    registered = [s.dataset_name for s in load_registry(read_table(spark, root, "indicator_sources"))]
    return listing_of(_manifest(spark, root), registered)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's newest visible snapshot by modification time, and whether the stamp disagrees."""
    return latest_snapshots(_manifest(spark, root))


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest file's claimed record count against the rows stored for it."""
    return audit.manifest_reconciliation(_manifest(spark, root), _rows(spark, root))


def orphan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with stored rows but no manifest row, left by runs that stopped before publishing."""
    return audit.orphan_snapshots(_rows(spark, root), _manifest(spark, root))


def verify_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Whether every file named by the manifest exists in the object listing, per file and snapshot.

    The overall result, one row saying whether all are present, is published beside the files.
    """
    release = PublishedTables(spark, new_work_dir(spark, "verification")).begin()
    files = release.write("files", audit.verify_snapshots(_manifest(spark, root), read_table(spark, root, "object_listing")))
    release.write("overall", audit.all_present(files))
    release.publish()
    return files


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Header columns that appear or disappear between consecutive snapshots of a dataset."""
    return audit.schema_drift(_manifest(spark, root))


def compact(store: BronzeStore) -> None:
    """Remove rows that retried writes stored twice; every snapshot switches to its distinct rows at once."""
    store.replace(audit.dedup_bronze(store.rows(), extra=("landed_file",)), store.manifest(), together=True)


def bronze_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bronze without the copies retried writes left: one row per distinct row, records compared whole."""
    store = BronzeStore(spark, new_work_dir(spark, "bronze_dedup"), _rows(spark, root), _manifest(spark, root))
    compact(store)
    return store.rows().select(*ROW_COLUMNS)


def retention_plan(rows: DataFrame, manifest: DataFrame, listing: DataFrame, keep: int) -> DataFrame:
    """What becomes of every bronze snapshot: 'kept', 'expired' or 'unpublished', and what it takes up.

    Kept are each dataset's ``keep`` newest visible snapshots, in the order of ranked_snapshots.  ``records``
    counts stored rows, ``files`` the distinct paths that rows or manifest name, and ``size_bytes`` sums up
    those that ``listing`` (path, size_bytes) knows.
    """
    stored = rows.groupBy(*SNAPSHOT_KEYS, F.col("source_file").alias("path")).agg(F.count("*").alias("n"))
    named = manifest.select(*SNAPSHOT_KEYS, "path").distinct().withColumn("n", F.lit(0).cast("long"))
    paths = stored.unionByName(named).groupBy(*SNAPSHOT_KEYS, "path").agg(F.sum("n").alias("n"))
    sizes = paths.join(listing.select("path", "size_bytes"), "path", "left").groupBy(*SNAPSHOT_KEYS).agg(
        F.sum("n").alias("records"), F.count("path").alias("files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size_bytes"))
    ranks = ranked_snapshots(manifest).select(*SNAPSHOT_KEYS, "rank")
    action = F.when(F.col("rank") <= keep, "kept").when(F.col("rank") > keep, "expired").otherwise("unpublished")
    return sizes.join(ranks, list(SNAPSHOT_KEYS), "left").select(
        *SNAPSHOT_KEYS, action.alias("action"), "records", "files", "size_bytes")


def expire_snapshots(store: BronzeStore, listing: DataFrame, keep: int = 2) -> DataFrame:
    """Remove all but each dataset's ``keep`` newest visible snapshots from ``store``; what went and what stayed.

    The kept rows and manifest rows are copied unchanged into a new version of the store, which is then
    published: a run that stops before that has removed nothing and can be repeated, and the superseded
    version is one folder for the storage to clean up.  No ingestion may run meanwhile.
    """
    if keep < 1:
        raise ValueError("at least one snapshot of each dataset must be kept")
    plan = materialize(retention_plan(store.rows(), store.manifest(), listing, keep), "retention")
    kept = pair_filter([tuple(r) for r in plan.where("action = 'kept'").select(*SNAPSHOT_KEYS).collect()])
    if not plan.where("action <> 'kept'").isEmpty():
        store.replace(store.rows().where(kept), store.manifest().where(kept))
    return plan


def bronze_retention(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Superseded and never published snapshots removed from bronze, with the fate of every snapshot."""
    store = BronzeStore(spark, new_work_dir(spark, "bronze_retention"), _rows(spark, root), _manifest(spark, root))
    return expire_snapshots(store, read_table(spark, root, "object_listing"), keep)
