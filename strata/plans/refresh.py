"""Refresh and scheduled runs: silver and gold rebuilt from bronze, and the daily ingest-then-refresh.

A refresh chooses every snapshot, validates every record and writes all tables before readers see any of it:
silver tables, drop audit, quarantine, feature table and summary are published in one release.  A run that
stops earlier leaves the previous tables in place.  Rerunning on the same bronze gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import panel as P
from strata.operators.silver import newest_pairs
from strata.operators.snapshots import pair_filter
from strata.plans.gold import write_features
from strata.plans.ingest import IngestResult, ingest, ingest_report, overall
from strata.plans.silver import silver_table, write_silver
from strata.presets import FEATURE_PRESET, GOLD_COLUMNS, PresetDataset
from strata.session import new_work_dir
from strata.sources.bronze_store import BronzeStore
from strata.sources.published import PublishedTables, Release
from strata.sources.tables import DatasetSpec, load_registry, read_table


def rebuild(
    chosen: DataFrame, pairs: list[tuple[str, str]], specs: list[DatasetSpec] | tuple[PresetDataset, ...], release: Release
) -> None:
    """Add silver, features and a summary to ``release``, from the bronze rows of one snapshot per dataset.

    ``pairs`` names the snapshots (dataset_name, snapshot_id).  The summary has one row; ``snapshots`` says
    which snapshot each silver table came from and how many rows it has.
    """
    spark = chosen.sparkSession
    write_silver(chosen, specs, release)
    features = write_features(P.gold_features(release.read(*[silver_table(p) for p in FEATURE_PRESET])), release)
    silver = release.read(*[silver_table(s) for s in specs])
    counts = silver.groupBy("dataset_name").agg(F.count("*").alias("row_count"))
    names = spark.createDataFrame(pairs, "dataset_name string, snapshot_id string")
    snapshots = release.write("snapshots", names.join(counts, "dataset_name", "left").fillna(0, ["row_count"]))
    silver_rows = snapshots.agg(F.sum("row_count")).first()[0]
    release.write("summary", P.summarize(features, len(GOLD_COLUMNS)).withColumn("silver_rows", F.lit(silver_rows).cast("long")))


def full_refresh_run(
    rows: DataFrame, manifest: DataFrame, specs: list[DatasetSpec], out_root: str, **others: DataFrame
) -> PublishedTables:
    """Replace the silver tables of every registered dataset and the feature table under ``out_root``.

    ``others`` are further tables to publish with them.
    """
    names = [s.dataset_name for s in specs]
    missing = [p.dataset_name for p in FEATURE_PRESET if p.dataset_name not in names]
    if missing:
        raise LookupError(f"feature preset dataset(s) not registered: {', '.join(missing)}")
    pairs = newest_pairs(manifest, names)
    tables = PublishedTables(rows.sparkSession, out_root)
    release = tables.begin()
    rebuild(rows.where(pair_filter(pairs)), pairs, specs, release)
    for name, df in others.items():
        release.write(name, df)
    release.publish()
    return tables


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver and gold rebuilt from the newest bronze snapshots, and one summary row of the result."""
    rows = read_table(spark, root, "bronze_rows")
    manifest = read_table(spark, root, "bronze_manifest")
    specs = load_registry(read_table(spark, root, "indicator_sources"))
    return full_refresh_run(rows, manifest, specs, new_work_dir(spark, "full_refresh")).read("summary")


@dataclass
class DailyResult:
    """What a daily run ingested, and the tables it published: those of a refresh and ``ingest_status``."""

    ingest: IngestResult
    tables: PublishedTables


def daily_run_job(lines: DataFrame, specs: list[DatasetSpec], store: BronzeStore, out_root: str, run_time: datetime) -> DailyResult:
    """Ingest today's landed files into ``store``, then refresh silver and gold from the whole store.

    Ingestion finishes (rows, manifest and verification) before the refresh reads the store.
    """
    ing = ingest(lines, specs, store, run_time)
    ing.check()
    return DailyResult(ing, full_refresh_run(store.rows(), store.manifest(), specs, out_root, ingest_status=ing.status))


def next_run_time(manifest: DataFrame, lines: DataFrame) -> datetime:
    """A run time after every existing manifest write and landed file (one minute past the latest)."""
    a = manifest.agg(F.max("modified")).first()[0]
    b = lines.agg(F.max("landed_at")).first()[0]
    latest = max(t for t in (a, b) if t is not None)
    return latest + timedelta(minutes=1)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run over the given tables: a working store is layered over the existing bronze,
    today's landed files are ingested into it, then silver and gold are refreshed from all of it."""
    lines = read_table(spark, root, "landed_lines")
    rows = read_table(spark, root, "bronze_rows")
    manifest = read_table(spark, root, "bronze_manifest")
    specs = load_registry(read_table(spark, root, "indicator_sources"))
    work = new_work_dir(spark, "daily_run")
    store = BronzeStore(spark, f"{work}/bronze", base_rows=rows, base_manifest=manifest)
    return daily_run_job(lines, specs, store, f"{work}/out", next_run_time(manifest, lines)).tables.read("snapshots")


def _fresh_ingest(spark: SparkSession, root: str) -> tuple[IngestResult, list[DatasetSpec]]:
    lines = read_table(spark, root, "landed_lines")
    specs = load_registry(read_table(spark, root, "indicator_sources"))
    store = BronzeStore(spark, f"{new_work_dir(spark, 'bronze_ingest')}/bronze")
    run_time = lines.agg(F.max("landed_at")).first()[0] + timedelta(minutes=1)
    return ingest(lines, specs, store, run_time), specs


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file of an enabled dataset ingested into a fresh bronze store; the stored records.

    The run's status (datasets succeeded and in all, failed names) is published beside the store.
    """
    result, _ = _fresh_ingest(spark, root)
    result.check()
    PublishedTables(spark, new_work_dir(spark, "ingest-status")).replace(status=result.status)
    return result.records


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every enabled dataset after ingesting all landed files and reading storage back.

    The overall result is published beside the report; a failed verification is reported, not raised.
    """
    release = PublishedTables(spark, new_work_dir(spark, "ingest-report")).begin()
    report = release.write("report", ingest_report(*_fresh_ingest(spark, root)))
    release.write("overall", overall(report))
    release.publish()
    return report
