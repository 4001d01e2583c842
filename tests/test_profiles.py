"""Training tables and country profiles on small tables made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.plans.profiles import earlier_values, places, profile_of, profiles, publish_profiles, reported_values, with_folds
from strata.sources.published import PublishedTables

SILVER = "dataset_name string, country string, year long, value double, is_aggregate_region boolean"
ROWS = [
    ("rate", "Kenya", 2000, 5.0, False), ("rate", "Kenya", 2000, 7.0, False), ("rate", "Kenya", 2000, 7.0, False),
    ("rate", "Kenya", 2003, 4.0, False), ("rate", "Kenya", 2004, float("inf"), False), ("rate", "World", 2003, 9.0, True),
    ("cases", "Kenya", 2001, 10.0, False), ("cases", "Kenya", 2003, 30.0, False), ("rate", "Ghana", 2003, 4.0, False),
    ("rate", "kenya", 2003, 1.0, False)]


def known(silver):
    rows = earlier_values(reported_values(silver), ["cases", "rate", "unused"], "rate").collect()
    return {(r["country"], r["year"]): (r["target"], r["features"], r["ages"]) for r in rows}


def test_features_come_from_earlier_years_only(spark):
    found = known(spark.createDataFrame(ROWS, SILVER))
    assert found == {
        ("Kenya", 2000): (6.0, {}, {}), ("Kenya", 2003): (4.0, {"cases": 10.0, "rate": 6.0}, {"cases": 2, "rate": 3}),
        ("Ghana", 2003): (4.0, {}, {}), ("kenya", 2003): (1.0, {}, {})}
    later = [(d, c, y, v * 100 if y >= 2003 else v, a) for d, c, y, v, a in ROWS]
    changed = known(spark.createDataFrame(later, SILVER))
    assert {k: v[1:] for k, v in changed.items()} == {k: v[1:] for k, v in found.items()}


def test_folds_take_the_latest_years(spark):
    rows = spark.createDataFrame([(y,) for y in (1990, 1995, 1995, 2000, 2001)], "year long")
    for years, wanted in ((0, set()), (2, {2000, 2001}), (9, {1990, 1995, 2000, 2001})):
        assert {r["year"] for r in with_folds(rows, years).where("fold = 'test'").collect()} == wanted
    assert with_folds(rows.limit(0), 2).count() == 0


def test_places_of_a_group_that_spans_many_slices(spark):
    values = [random.Random(3).choice([0.0, k / 7, float(k % 50)]) for k in range(3000)]
    rows = spark.createDataFrame([("all" if k % 3 else "few", v) for k, v in enumerate(values)], "g string, value double")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")
    found = places(rows, ["g"]).collect()
    spark.conf.set(joined, "true")
    for name in ("all", "few"):
        own = [v for k, v in enumerate(values) if ("all" if k % 3 else "few") == name]
        got = {r["value"]: (r["place"], r["compared"]) for r in found if r["g"] == name}
        assert got == {v: (1 + sum(x > v for x in own), len(own)) for v in set(own)}


def test_a_country_document_is_replaced_and_read_alone(spark, work_dir):
    silver, units = spark.createDataFrame(ROWS, SILVER), spark.createDataFrame([("rate", "per 100k")], "dataset_name string, unit string")
    tables = PublishedTables(spark, work_dir)
    publish_profiles(tables, profiles(reported_values(silver), units))
    document, = profile_of(tables, "Kenya").collect()
    cases, rate = document["indicators"]
    assert (rate["unit"], rate["years"], rate["history"], rate["compared"], rate["place"]) == ("per 100k", [2000, 2003], [6.0, 4.0], 2, 1)
    assert (cases["unit"], cases["latest_value"], cases["place"]) == (None, 30.0, 1)
    assert profile_of(tables, "World").first()["indicators"][0]["place"] is None
    files = profile_of(tables, "Kenya").select(F.input_file_name()).distinct().count()
    plan = profile_of(tables, "Kenya")._jdf.queryExecution().toString()
    assert files == 1 and "PartitionFilters: [isnotnull(bucket" in plan
    publish_profiles(tables, profiles(reported_values(silver.where("country = 'Ghana'")), units))
    assert tables.read("profiles").count() == 1 and profile_of(tables, "Kenya").count() == 0
