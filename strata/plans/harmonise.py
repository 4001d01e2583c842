"""One name for each entity across all datasets, found by its published code.

Datasets spell names differently or leave them out.  Rows that share a code take the name that most named rows
with it carry (ties: the smallest by code point).  A code that stands for several names within one dataset is
ambiguous: its rows keep their names, and it is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import normalize_name, strip_ws
from strata.operators.silver import annotate, measure_keys_of, newest_rows
from strata.presets import AGGREGATE_NAMES
from strata.session import materialize, new_work_dir
from strata.sources.published import PublishedTables, Release
from strata.sources.tables import load_registry, read_table

COLUMNS = ("dataset_name", "source_country", "code", "country", "year", "value", "is_aggregate_region")


def text_under(key: str) -> Column:
    """The trimmed text of a record's last header that reads ``key`` once normalised; null if absent or empty."""
    headers = F.reverse(F.transform(F.map_keys("record"), normalize_name))
    at = F.array_position(headers, F.lit(key)).cast("int")
    return F.nullif(strip_ws(F.when(at > 0, F.try_element_at(F.reverse(F.map_values("record")), at))), F.lit(""))


def names_of_codes(rows: DataFrame) -> DataFrame:
    """How many named rows of each dataset carry a code with each name: dataset_name, code, source_country, n."""
    return rows.where("named AND code IS NOT NULL").groupBy("dataset_name", "code", "source_country").agg(F.count("*").alias("n"))


def ambiguous_codes(names: DataFrame) -> DataFrame:
    """The codes with several names in one dataset, a row for each name."""
    several = names.groupBy("dataset_name", "code").agg(F.count("*").alias("names")).where("names > 1")
    return names.join(several.select("dataset_name", "code"), ["dataset_name", "code"], "left_semi")


def harmonised(rows: DataFrame, names: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """``rows`` (dataset_name, source_country, code, year, value) with the one ``country`` of each code."""
    totals = names.groupBy("code", "source_country").agg(F.sum("n").alias("n"))
    common = totals.groupBy("code").agg(F.min(F.struct(-F.col("n"), "source_country"))["source_country"].alias("common"))
    common = common.join(ambiguous.select("code").distinct(), "code", "left_anti")
    country = F.coalesce("common", "source_country")
    return rows.join(common, "code", "left").withColumn("country", country).withColumn(
        "is_aggregate_region", F.col("country").isin(list(AGGREGATE_NAMES))).select(*COLUMNS)


def write_harmonised(chosen: DataFrame, specs: list, release: Release) -> None:
    """Clean bronze rows and add one table a dataset, ``harmonised/<dataset>``, and ``ambiguous_codes``."""
    read = chosen.withColumns({"code": F.upper(text_under("code")), "named": text_under("entity").isNotNull()})
    cleaned = materialize(annotate(read, measure_keys_of(specs), keep=("code", "named")), "harmonise")
    rows = cleaned.where("reason IS NULL").withColumnRenamed("country", "source_country")
    names = materialize(names_of_codes(rows), "names-of-codes")
    ambiguous = release.write("ambiguous_codes", ambiguous_codes(names))
    out = harmonised(rows, names, ambiguous).withColumn("table", F.col("dataset_name"))
    release.write_each("harmonised", out, "table", sorted({s.dataset_name for s in specs}))


def harmonised_silver(spark: SparkSession, root: str) -> DataFrame:
    """Publish every registered dataset's newest snapshot, cleaned, with one name for each code."""
    specs = load_registry(read_table(spark, root, "indicator_sources"))
    chosen = newest_rows(
        read_table(spark, root, "bronze_rows"), read_table(spark, root, "bronze_manifest"), [s.dataset_name for s in specs])
    tables = PublishedTables(spark, new_work_dir(spark, "harmonised"))
    release = tables.begin()
    write_harmonised(chosen, specs, release)
    release.publish()
    return tables.read(*tables.names("harmonised/"))
