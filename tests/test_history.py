"""Feature releases and run reports on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from strata.plans.refresh import ingest_run_report

FEATURES = "country string, year long, deaths double, who_region string, year_normalized double"


def test_ingest_report_has_every_enabled_dataset(spark, sf0001):
    sources = spark.read.parquet(f"{sf0001}/indicator_sources.parquet")
    report = ingest_run_report(spark, sf0001).collect()
    assert sorted(r["dataset_name"] for r in report) == sorted(r[0] for r in sources.where("enabled").select("dataset_name").collect())
    landed = spark.read.parquet(f"{sf0001}/landed_lines.parquet").where("line_no = 0")
    files = {r["dataset_name"]: r["n"] for r in landed.selectExpr("dataset_name", "file_path").distinct().groupBy("dataset_name").agg({"*": "count"}).toDF("dataset_name", "n").collect()}
    for r in report:
        assert r["files"] == files.get(r["dataset_name"], 0)
        assert r["succeeded"] == (r["files"] > 0) == r["verified"]
        assert r["stored"] == r["records"]
