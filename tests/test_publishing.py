"""Versioned tables, snapshot retention and releases on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.plans.refresh import full_refresh_run
from strata.sources.published import PublishedTables
from strata.sources.tables import load_registry, read_table

NOW = dt.datetime(2027, 1, 1, 6)


def test_readers_keep_the_old_table_until_the_switch(spark, work_dir):
    tables = PublishedTables(spark, work_dir)
    with pytest.raises(LookupError):
        tables.read("numbers")
    tables.replace(numbers=spark.range(3), other=spark.range(1))
    open_reader = tables.read("numbers")
    stopped = tables.begin()  # writes, but never publishes
    stopped.write("numbers", spark.range(100))
    assert tables.read("numbers").count() == 3 and tables.unused() == []
    release = tables.begin()
    release.write("numbers", spark.range(5))
    assert release.read("numbers").count() == 5 and tables.read("numbers").count() == 3
    assert release.publish() == 2
    assert PublishedTables(spark, work_dir).read("numbers").count() == 5
    assert open_reader.count() == 3 and tables.read("other").count() == 1
    assert len(tables.unused()) == 1


def test_one_table_for_each_value(spark, work_dir):
    tables = PublishedTables(spark, work_dir)
    release = tables.begin()
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "name string, n int")
    release.write_each("t", rows, "name", ["a", "b", "none"])
    release.publish()
    assert tables.names("t/") == ["t/a", "t/b", "t/none"]
    assert sorted(r["n"] for r in tables.read("t/a", "t/b", "t/none").collect()) == [1, 2, 3]
    assert tables.read("t/none").columns == ["n"] and tables.read("t/none").count() == 0


def test_a_failed_refresh_changes_no_table(spark, sf0001, work_dir):
    rows, manifest = (read_table(spark, sf0001, name) for name in ("bronze_rows", "bronze_manifest"))
    specs = load_registry(read_table(spark, sf0001, "indicator_sources"))
    tables = full_refresh_run(rows, manifest, specs, work_dir)
    before = tables.current()
    broken = rows.selectExpr("dataset_name", "snapshot_id", "source_file", "line_no", "map('Entity', 'x') AS record")
    with pytest.raises(Exception, match="lacks an entity, year or measure column"):
        full_refresh_run(broken, manifest, specs, work_dir)
    assert tables.current() == before
    assert {r["dataset_name"] for r in tables.read("drop_audit").collect()} == {s.dataset_name for s in specs}
