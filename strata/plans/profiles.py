"""Tables for models and dashboards, from the values that countries reported.

A year is reported if it has a finite value; its value is the mean of the distinct ones.  Both jobs publish
their table over that of the run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.panel import finite, region_of
from strata.plans.silver import silver_rows
from strata.presets import ENTITY, PERIOD
from strata.session import materialize, new_work_dir
from strata.sources.published import PublishedTables
from strata.sources.tables import load_registry, read_table

TARGET_DATASET = "malaria_death_rate"
BUCKETS = 64
PROFILE = ("dataset_name", "who_region", "unit", "latest_year", "latest_value", "years", "history", "compared", "place")


def reported_values(silver: DataFrame) -> DataFrame:
    """One row per dataset, country and reported year: its value, and whether the name is an aggregate's."""
    return silver.where(finite(F.col("value")).isNotNull()).groupBy(
        "dataset_name", ENTITY, PERIOD, "is_aggregate_region").agg(F.expr("avg(DISTINCT value)").alias("value"))


def earlier_values(reported: DataFrame, datasets: list[str], target: str = TARGET_DATASET) -> DataFrame:
    """Each reported value of ``target`` with the latest value of every dataset from the years before.

    Columns: country, year, target, features (dataset name to value) and ages (dataset name to the years passed
    since).  A dataset without an earlier value has no entry.  Aggregates are left out.
    """
    cells = [
        F.max(F.when(F.col("dataset_name") == name, F.struct(F.col(PERIOD).alias("at"), "value"))).alias(f"cell_{k}")
        for k, name in enumerate(datasets)]
    wanted = F.max(F.when(F.col("dataset_name") == target, F.col("value"))).alias("target")
    years = reported.where("NOT is_aggregate_region").groupBy(ENTITY, PERIOD).agg(wanted, *cells)
    before = Window.partitionBy(ENTITY).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    found = F.array(*[
        F.struct(F.lit(name).alias("name"), F.last(f"cell_{k}", ignorenulls=True).over(before).alias("cell"))
        for k, name in enumerate(datasets)])
    rows = years.select(ENTITY, PERIOD, "target", found.alias("found")).where("target IS NOT NULL")
    entries = F.filter("found", lambda x: x["cell"].isNotNull())
    return rows.select(
        ENTITY, PERIOD, "target",
        F.map_from_entries(F.transform(entries, lambda x: F.struct(x["name"], x["cell"]["value"]))).alias("features"),
        F.map_from_entries(F.transform(entries, lambda x: F.struct(x["name"], F.col(PERIOD) - x["cell"]["at"]))).alias("ages"))


def with_folds(rows: DataFrame, test_years: int) -> DataFrame:
    """Mark the rows of the latest ``test_years`` distinct years 'test' and all others 'train'."""
    first = rows.select(PERIOD).distinct().orderBy(F.desc(PERIOD)).limit(test_years).agg(F.min(PERIOD)).first()[0]
    return rows.withColumn("fold", F.when(F.col(PERIOD) >= F.lit(first), "test").otherwise("train"))


def training_set(spark: SparkSession, root: str, test_years: int = 3) -> DataFrame:
    """Publish the training table of death-rate models: what was known of a country before each of its rates."""
    datasets = sorted({s.dataset_name for s in load_registry(read_table(spark, root, "indicator_sources"))})
    rows = materialize(earlier_values(reported_values(silver_rows(spark, root)), datasets), "training-rows")
    tables = PublishedTables(spark, new_work_dir(spark, "training-set"))
    return tables.replace(training_set=with_folds(rows, test_years)).read("training_set")


def places(values: DataFrame, group: list[str], value: str = "value") -> DataFrame:
    """For each distinct value of a group: its place from the greatest (ties share one) and the group's rows.

    Values are sorted over all tasks, and a task counts only its own slice of a group, so a group may hold
    any share of all rows.
    """
    counts = values.groupBy(*group, value).agg(F.count("*").alias("same"))
    counts = materialize(
        counts.repartitionByRange(*group, F.desc(value)).withColumn("slice", F.spark_partition_id()), "places")
    of_group = Window.partitionBy(*group)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy(*group, "slice").agg(F.sum("same").alias("size")).select(
        *group, "slice", F.sum("size").over(of_group).alias("compared"),
        F.coalesce(F.sum("size").over(earlier(of_group.orderBy("slice"))), F.lit(0)).alias("ahead"))
    in_slice = earlier(Window.partitionBy(*group, "slice").orderBy(F.desc(value)))
    ranked = counts.withColumn("greater", F.coalesce(F.sum("same").over(in_slice), F.lit(0)))
    return ranked.join(slices, [*group, "slice"]).select(
        *group, value, "compared", (F.col("ahead") + F.col("greater") + 1).alias("place"))


def profiles(reported: DataFrame, units: DataFrame) -> DataFrame:
    """Each country's history of every dataset, and its place in its health region in the latest year.

    ``units`` has dataset_name and unit.  Aggregates have a history but no place, and are not compared with.
    """
    cells = materialize(reported.withColumn("who_region", region_of(F.col(ENTITY))), "reported")
    series = F.sort_array(F.collect_list(F.struct(PERIOD, "value")))  # one entry a year
    rows = cells.groupBy(ENTITY, "dataset_name", "who_region", "is_aggregate_region").agg(series.alias("series"))
    rows = rows.withColumn("latest", F.element_at("series", -1)).select(
        "*", F.col(f"latest.{PERIOD}").alias("latest_year"), F.col("latest.value").alias("latest_value"))
    ranked = places(cells.where("NOT is_aggregate_region"), ["dataset_name", "who_region", PERIOD])
    ranked = ranked.withColumnsRenamed({PERIOD: "latest_year", "value": "latest_value"}).withColumn("is_aggregate_region", F.lit(False))
    units = units.groupBy("dataset_name").agg(F.max("unit").alias("unit"))
    return (
        rows.join(ranked, ["dataset_name", "who_region", "latest_year", "latest_value", "is_aggregate_region"], "left")
        .join(units, "dataset_name", "left")
        .withColumns({"years": F.col(f"series.{PERIOD}"), "history": F.col("series.value")})
        .select(ENTITY, *PROFILE))


def publish_profiles(tables: PublishedTables, rows: DataFrame) -> None:
    """Publish one document per country with all its indicators, in buckets by the country's hash."""
    documents = rows.groupBy(ENTITY).agg(F.sort_array(F.collect_list(F.struct(*PROFILE))).alias("indicators"))  # one a dataset
    release = tables.begin()
    release.write("profiles", documents.withColumn("bucket", _bucket(F.col(ENTITY))).repartition("bucket"), ("bucket",))
    release.publish()


def _bucket(country):
    return F.pmod(F.xxhash64(country), F.lit(BUCKETS)).cast("int")


def profile_of(tables: PublishedTables, country: str) -> DataFrame:
    """The published document of one country, read from its own bucket."""
    return tables.read("profiles").where((F.col("bucket") == _bucket(F.lit(country))) & (F.col(ENTITY) == country)).drop("bucket")


def country_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Publish a profile of every country and list the profiles, one row for each indicator."""
    rows = profiles(reported_values(silver_rows(spark, root)), read_table(spark, root, "indicator_sources"))
    tables = PublishedTables(spark, new_work_dir(spark, "profiles"))
    publish_profiles(tables, rows)
    return tables.read("profiles").select(ENTITY, F.inline("indicators"))
