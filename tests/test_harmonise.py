"""Names found by code, on bronze records made up for the test."""

from __future__ import annotations

from types import SimpleNamespace

from strata.plans.harmonise import write_harmonised
from strata.sources.published import PublishedTables

BRONZE = "dataset_name string, snapshot_id string, source_file string, line_no long, record map<string,string>"


def record(entity, code, year="2000"):
    return {"Entity ": entity, " CODE": code, "Year": year, "Rate": "1"}


def test_rows_of_a_code_share_its_most_common_name(spark, work_dir):
    records = [
        ("a", record("Kenya", "KEN")), ("a", record("Kenya", "ken ")), ("b", record("KENYA", "KEN")), ("b", record(None, "KEN")),
        ("a", record("Ghana", "GHA")), ("b", record("Gana", "GHA")),  # a tie
        ("a", record("North", "X")), ("a", record("South", "X")), ("b", record("N.", "X")),  # ambiguous in one dataset
        ("a", record("Lone", "")), ("b", {"Entity": "Lone", "Year": "2000", "Rate": "2"}), ("b", record(" ", "NON")),
        ("a", record("Kenia", "KEN", "never"))]
    rows = spark.createDataFrame([(d, "s", "f", k, r) for k, (d, r) in enumerate(records)], BRONZE)
    tables = PublishedTables(spark, work_dir)
    specs = [SimpleNamespace(dataset_name=d, measure_column="Rate") for d in "abc"]
    for chosen in (rows.where("line_no < 2"), rows):  # the second run replaces the tables of the first
        release = tables.begin()
        write_harmonised(chosen, specs, release)
        release.publish()
    found = [(r["dataset_name"], r["source_country"], r["code"], r["country"]) for r in tables.read(*tables.names("harmonised/")).collect()]
    assert sorted(found, key=str) == sorted([
        ("a", "Kenya", "KEN", "Kenya"), ("a", "Kenya", "KEN", "Kenya"), ("b", "KENYA", "KEN", "Kenya"), ("b", "None", "KEN", "Kenya"),
        ("a", "Ghana", "GHA", "Gana"), ("b", "Gana", "GHA", "Gana"),
        ("a", "North", "X", "North"), ("a", "South", "X", "South"), ("b", "N.", "X", "N."),
        ("a", "Lone", None, "Lone"), ("b", "Lone", None, "Lone"), ("b", "", "NON", "")], key=str)
    assert {(r["dataset_name"], r["code"], r["source_country"]) for r in tables.read("ambiguous_codes").collect()} == {
        ("a", "X", "North"), ("a", "X", "South")}
    assert tables.read("harmonised/c").count() == 0
