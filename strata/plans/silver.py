"""The silver stage and the jobs that profile cleaned tables.

``write_silver`` cleans chosen bronze snapshots.  One pass over their rows writes every record with its
verdict to a staging table, which is where a fractional year or a missing column fails the job.  The silver
tables, the drop audit and the quarantine are then written from it as parts of a release, so readers keep
the previous tables until the whole release is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.snapshots import latest_snapshots, ranked_snapshots, rows_of
from strata.operators import audit
from strata.operators.panel import region_of
from strata.operators.silver import annotate, clean_rows, measure_keys_of, newest_rows, silver_all_snapshots as all_snapshots
from strata.presets import PresetDataset
from strata.session import materialize, new_work_dir
from strata.sources.published import PublishedTables, Release
from strata.sources.tables import DatasetSpec, load_registry, lookup_map, read_table

SILVER_TABLE_COLUMNS = ("dataset_name", "snapshot_id", "country", "year", "value", "is_aggregate_region")


def silver_table(spec: DatasetSpec | PresetDataset) -> str:
    """The name a dataset's silver table is published under."""
    return f"silver/{spec.silver_name}"


def write_silver(chosen: DataFrame, specs: list[DatasetSpec] | tuple[PresetDataset, ...], release: Release) -> None:
    """Clean the bronze rows of one snapshot per dataset and add the results to ``release``.

    Its tables: ``silver/<silver name>`` for every dataset (dataset_name, snapshot_id, country, year, value,
    is_aggregate_region), ``drop_audit`` and ``quarantine``.
    """
    staged = materialize(annotate(chosen, measure_keys_of(specs), strict=True), "silver-staging")
    names = {s.dataset_name: s.silver_name for s in specs}
    name = F.try_element_at(lookup_map(names), F.col("dataset_name")).alias("silver_name")
    kept = staged.where(F.col("reason").isNull()).select(*SILVER_TABLE_COLUMNS, name)
    release.write_each("silver", kept, "silver_name", sorted(names.values()))
    release.write("drop_audit", audit.drop_audit(staged))
    release.write("quarantine", audit.quarantine(staged))


def publish_silver(spark: SparkSession, root: str, out_root: str | None = None) -> PublishedTables:
    """Clean every registered dataset's newest visible snapshot and replace the silver tables."""
    rows, manifest, specs = _inputs(spark, root)
    tables = PublishedTables(spark, out_root or new_work_dir(spark, "silver"))
    release = tables.begin()
    write_silver(newest_rows(rows, manifest, [s.dataset_name for s in specs]), specs, release)
    release.publish()
    return tables


def _inputs(spark: SparkSession, root: str):
    rows = read_table(spark, root, "bronze_rows")
    manifest = read_table(spark, root, "bronze_manifest")
    specs = load_registry(read_table(spark, root, "indicator_sources"))
    return rows, manifest, specs


def silver_clean(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of every registered dataset's newest visible snapshot, as published."""
    tables = publish_silver(spark, root)
    return tables.read(*tables.names("silver/")).select("dataset_name", "country", "year", "value", "is_aggregate_region")


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of all registered datasets (the rules of write_silver), computed lazily."""
    rows, manifest, specs = _inputs(spark, root)
    names = [s.dataset_name for s in specs]
    return clean_rows(newest_rows(rows, manifest, names), measure_keys_of(specs), strict=True)


def drop_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: the newest snapshot's records before cleaning, kept, dropped, and why."""
    rows, manifest, specs = _inputs(spark, root)
    chosen = newest_rows(rows, manifest, [s.dataset_name for s in specs])
    counts = audit.drop_audit(annotate(chosen, measure_keys_of(specs), strict=True)).drop("snapshot_id")
    newest = latest_snapshots(manifest).where(F.col("dataset_name").isin([s.dataset_name for s in specs]))
    return newest.select("dataset_name", "snapshot_id").join(counts, "dataset_name", "left").fillna(0)


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshots' records that cleaning drops, with the reason and raw texts."""
    return publish_silver(spark, root).read("quarantine")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Entity-year keys repeated in the cleaned tables, the precondition of the feature windows."""
    return audit.duplicate_keys(silver_rows(spark, root))


def coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and year: reporting entities, aggregates and rows in the cleaned tables."""
    return audit.coverage_by_year(silver_rows(spark, root))


def entity_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and entity: first and last year, distinct years, rows and gaps."""
    return audit.entity_year_range(silver_rows(spark, root))


def entity_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Entity names equal after Unicode folding, lower-casing and collapsing white space."""
    return audit.case_collisions(silver_rows(spark, root))


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct cleaned entity name with its health region (OTHER when unmapped)."""
    names = silver_rows(spark, root).select("country").distinct()
    return names.select("country", region_of(F.col("country")).alias("who_region"))


def silver_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every visible snapshot cleaned with lenient rules: a typed history of all published versions."""
    rows, manifest, specs = _inputs(spark, root)
    out = all_snapshots(rows, manifest, specs)
    return out.select("dataset_name", "snapshot_id", "country", "year", "value", "is_aggregate_region")


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Values the newest snapshot of each dataset added, removed or revised against the previous one."""
    rows, manifest, specs = _inputs(spark, root)
    compared = ranked_snapshots(manifest).where("rank <= 2")
    history = materialize(all_snapshots(rows_of(rows, compared), manifest, specs), "silver-history")
    return audit.snapshot_revisions(history, manifest)
