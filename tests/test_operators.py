"""Operators without reference SQL, checked against brute-force Python versions on small rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from strata.sources.tables import PARSE_TASKS, read_table
from strata.operators import audit
from strata.operators.ordering import with_position
from strata.operators.panel import approx_summary
from strata.operators.snapshots import latest_snapshots

MANIFEST_SCHEMA = "dataset_name string, snapshot_id string, path string, fetched_at timestamp, modified timestamp"
D = dt.datetime


def manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def test_latest_snapshot_uses_modification_time_and_breaks_ties_by_id(spark):
    m = manifest(
        spark,
        [
            ("x", "20240101_000000", "a", D(2024, 1, 1), D(2024, 3, 1)),  # re-uploaded after the newer one
            ("x", "20240102_000000", "b", D(2024, 1, 2), D(2024, 1, 2)),
            ("y", "20240105_000000", "c", D(2024, 1, 5), D(2024, 1, 5)),
            ("y", "20240104_000000", "d", D(2024, 1, 4), D(2024, 1, 5)),  # same time, smaller id wins
            ("y", "20240104_000000", "d", D(2024, 1, 4), D(2024, 1, 5)),  # repeated manifest row
        ],
    )
    got = {r["dataset_name"]: (r["snapshot_id"], r["by_stamp"], r["stale"]) for r in latest_snapshots(m).collect()}
    assert got == {"x": ("20240101_000000", "20240102_000000", True), "y": ("20240104_000000", "20240105_000000", True)}


def test_latest_snapshot_as_of_ignores_later_manifest_rows(spark):
    m = manifest(
        spark,
        [
            ("x", "s1", "a", D(2024, 1, 1), D(2024, 1, 1)),
            ("x", "s2", "b", D(2024, 1, 2), D(2024, 1, 2)),
            ("x", "s1", "a2", D(2024, 1, 1), D(2024, 1, 3)),
        ],
    )
    got = latest_snapshots(m, as_of=F.lit(D(2024, 1, 2, 12))).collect()
    assert [(r["snapshot_id"], r["modified"]) for r in got] == [("s2", D(2024, 1, 2))]


def test_position_matches_a_full_sort(spark):
    rnd = random.Random(7)
    names = ["World", "world", "Kenya", "Kaléta", "", "Zambia", "a b"]
    data = [(rnd.choice(names), rnd.randint(1990, 2000)) for _ in range(500)]
    df = spark.createDataFrame(data, "country string, year bigint").repartition(5)
    got = sorted((r["position"], r["country"], r["year"]) for r in with_position(df, ["country", "year"]).collect())
    assert [p for p, _, _ in got] == list(range(1, 501))
    expected = sorted(data, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert [(c, y) for _, c, y in got] == expected


def test_approximate_distinct_is_exact_for_small_sets_and_close_for_large(spark):
    small = [(2000, f"c{i}") for i in range(50)] * 3
    large = [(2001, f"district {i}") for i in range(20_000)]
    df = spark.createDataFrame(small + large, "year bigint, country string")
    got = {r["year"]: (r["row_count"], r["countries_estimate"]) for r in approx_summary(df).collect()}
    assert got[2000] == (150, 50.0)
    assert got[2001][0] == 20_000
    assert abs(got[2001][1] - 20_000) <= 0.05 * 20_000


ROWS_SCHEMA = "dataset_name string, snapshot_id string, source_file string, line_no bigint, record map<string,string>"


def test_dedup_compares_records_as_whole_maps(spark):
    a = {"Entity": "Kenya", "Year": "2000", "v": "1"}
    reordered = {"v": "1", "Year": "2000", "Entity": "Kenya"}
    data = [
        ("d", "s", "f", 1, a),
        ("d", "s", "f", 1, reordered),  # the same record written again with keys in another order
        ("d", "s", "f", 2, a),
        ("d", "s", "f", 3, {"Entity": "Kenya", "Year": "2000", "v": "2"}),  # same key, other value
        ("d", "s", "f", 4, {"Entity": None, "Year": "2000", "v": "1"}),
        ("d", "s", "f", 4, {"Entity": None, "Year": "2000", "v": "1"}),
    ]
    out = audit.dedup_bronze(spark.createDataFrame(data, ROWS_SCHEMA)).collect()
    brute = {(r[0], r[1], r[2], r[3], frozenset(r[4].items())) for r in data}
    assert len(out) == len(brute)
    assert {(r[0], r[1], r[2], r[3], frozenset(r[4].items())) for r in out} == brute


def test_case_collisions_fold_case_and_spacing_but_keep_accents(spark):
    names = ["Côte  d'Ivoire", "côte d'ivoire", "Kaléta", "Kaleta", "ＫＥＮＹＡ", "kenya", "Peru"]
    df = spark.createDataFrame([(n,) for n in names for _ in range(2)], "country string")
    got = sorted((r["folded"], r["country"], r["row_count"]) for r in audit.case_collisions(df).collect())
    assert got == sorted(
        [("côte d'ivoire", "Côte  d'Ivoire", 2), ("côte d'ivoire", "côte d'ivoire", 2), ("kenya", "ＫＥＮＹＡ", 2), ("kenya", "kenya", 2)]
    )


SILVER_SCHEMA = "dataset_name string, snapshot_id string, country string, year bigint, value double, is_aggregate_region boolean"


def test_snapshot_revisions_against_brute_force(spark):
    old = {("A", 2000): 1.0, ("A", 2001): 2.0, ("B", 2000): 3.0, ("C", 2000): 5.0}
    new = {("A", 2000): 1.0, ("A", 2001): 2.5, ("D", 2000): 4.0, ("C", 2000): 6.0}
    rows = [("x", "old", c, y, v, False) for (c, y), v in old.items()] + [("x", "new", c, y, v, False) for (c, y), v in new.items()]
    rows.append(("x", "new", "C", 2000, 7.0, False))  # a repeated key is left out
    m = manifest(spark, [("x", "old", "p1", D(2024, 1, 1), D(2024, 1, 1)), ("x", "new", "p2", D(2024, 1, 2), D(2024, 1, 2))])
    got = {(r["country"], r["year"]): (r["old_value"], r["new_value"], r["change"]) for r in audit.snapshot_revisions(spark.createDataFrame(rows, SILVER_SCHEMA), m).collect()}
    assert got == {("A", 2001): (2.0, 2.5, "revised"), ("B", 2000): (3.0, None, "removed"), ("D", 2000): (None, 4.0, "added")}


def test_schema_drift_ignores_case_and_padding(spark):
    schema = "dataset_name string, snapshot_id string, path string, columns array<string>"
    data = [
        ("x", "s1", "p1", ["Entity", "Year", "v"]),
        ("x", "s2", "p2", [" entity", "YEAR ", "v"]),
        ("x", "s3", "p3", ["Entity", "Year", "v_new", "Notes"]),
        ("x", "s3", "p0", ["Entity", "Year", "v_new", "Notes"]),
    ]
    got = [(r["snapshot_id"], r["previous_id"], r["added"], r["removed"]) for r in audit.schema_drift(spark.createDataFrame(data, schema)).collect()]
    assert got == [("s3", "s2", ["notes", "v_new"], ["v"])]


def test_late_landings_without_pairs(spark):
    files = spark.createDataFrame(
        [
            ("f1", "x", "20240101_000000", D(2024, 1, 3)),
            ("f2", "x", "20240102_000000", D(2024, 1, 2)),
            ("f3", "x", "20240103_000000", D(2024, 1, 4)),
            ("g1", "y", "20240101_000000", D(2024, 1, 1)),
        ],
        "file_path string, dataset_name string, snapshot_id string, landed_at timestamp",
    )
    m = manifest(spark, [("y", "20240101_000000", "p", D(2024, 1, 1), D(2024, 1, 1))])
    got = {r["file_path"]: (r["older_than_bronze"], r["out_of_order"]) for r in audit.late_landings(files, m).collect()}
    brute = {}
    f = files.collect()
    for a in f:
        ooo = any(b["dataset_name"] == a["dataset_name"] and b["snapshot_id"] > a["snapshot_id"] and b["landed_at"] < a["landed_at"] for b in f)
        older = a["dataset_name"] == "y" and a["snapshot_id"] <= "20240101_000000"
        if ooo or older:
            brute[a["file_path"]] = (older, ooo)
    assert got == brute == {"f1": (False, True), "g1": (True, False)}


def test_reconciliation_counts_line_numbers_in_blocks(spark):
    lines = [*range(1, 131), 5, 64, 7_000_000_000]
    rows = spark.createDataFrame([("f", n) for n in lines], "source_file string, line_no bigint")
    manifest = spark.createDataFrame([("d", "s", "f", 131)], "dataset_name string, snapshot_id string, path string, record_count bigint")
    out = audit.manifest_reconciliation(manifest, rows)
    assert [tuple(r) for r in out.select("stored", "lines", "status").collect()] == [(133, 131, "ok")]
    assert "distinct" not in out._jdf.queryExecution().executedPlan().toString()


def test_compaction_shuffles_the_rows_of_many_files_once(spark, work_dir):
    data = [("d", "s", f"f{n % 4}", n, {"Entity": "A", "Year": str(n)}) for n in range(40)]
    spark.createDataFrame(data * 2, ROWS_SCHEMA).repartition(4).write.parquet(f"{work_dir}/bronze_rows.parquet")
    spark.conf.set(PARSE_TASKS, "4")
    try:
        found = audit.dedup_bronze(read_table(spark, work_dir, "bronze_rows"))
    finally:
        spark.conf.unset(PARSE_TASKS)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(tuple(r) for r in found.drop("record").collect()) == sorted(r[:4] for r in data)
