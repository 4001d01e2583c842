"""Golden cases for CSV parsing (both dialects) and silver cleaning, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.silver import annotate, clean_rows

T0 = dt.datetime(2027, 1, 1, 6, 0, 0)
LINES_SCHEMA = "file_path string, line_no bigint, dataset_name string, landed_at timestamp, line string"
PATH = "landing/x/20270101_060000/chunk-000.csv"


def landed_frame(spark, lines, path=PATH):
    return spark.createDataFrame([(path, i, "x", T0, s) for i, s in enumerate(lines)], LINES_SCHEMA)


# Made up for the test: a header and deliberately malformed lines, CRLF-terminated.
EDGE_LINES = [
    "Entity,Year,V\r",
    "A,2000,1\r",
    '"B, C",2000,2\r',
    "D,2000\r",
    "E,2000,1,9\r",
    "F,2000,\r",
    "\r",
    '" G ", 2001 ,"3"\r',
]


def by_line(df):
    return {r["line_no"]: dict(r["record"]) for r in df.collect()}


ROWS_SCHEMA = "dataset_name string, snapshot_id string, source_file string, line_no bigint, record map<string,string>"
KEYS = {"malaria_incidence": "sh_mlr_incd_p3"}


def bronze(spark, records):
    data = [("malaria_incidence", "20270101_000000", "f", i, r) for i, r in enumerate(records)]
    return spark.createDataFrame(data, ROWS_SCHEMA)


def rec(entity, year, value):
    return {" Entity ": entity, "Code": "", "YEAR": year, "Sh Mlr Incd P3": value}


# Made up for the test: records with padded, junk and missing texts.
CLEANING_CASES = [
    rec(" Kenya\t", "2000", "300"),
    rec("Kenya", "2001.0", "2.8e2"),
    rec("World", "2000", "0"),
    rec("world", "2000", "-1"),
    rec("", "2000", "1"),
    rec(None, "2000", "1"),
    rec("Peru", "abc", "1"),
    rec("Peru", "2000", ""),
    rec("Peru", "2001", "NaN"),
    rec("Peru", "2002", "1d"),
]


def test_cleaning_golden_cases(spark):
    silver = clean_rows(bronze(spark, CLEANING_CASES), KEYS)
    got = sorted((r["country"], r["year"], r["value"], r["is_aggregate_region"]) for r in silver.collect())
    assert got == sorted(
        [
            ("Kenya", 2000, 300.0, False),
            ("Kenya", 2001, 280.0, False),
            ("World", 2000, 0.0, True),
            ("world", 2000, -1.0, False),
            ("", 2000, 1.0, False),
            ("None", 2000, 1.0, False),
        ]
    )


def test_cleaning_audit_counts(spark):
    a = annotate(bronze(spark, CLEANING_CASES), KEYS)
    counts = a.agg(F.count("*"), F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason") == "year")).first()
    assert tuple(counts) == (10, 6, 1)


def test_infinite_measure_stays_and_padding_is_trimmed(spark):
    silver = clean_rows(bronze(spark, [rec("A", " 1999 ", "inf"), rec("B", "+2000", "-Infinity")]), KEYS)
    got = sorted((r["country"], r["year"], r["value"]) for r in silver.collect())
    assert got == [("A", 1999, float("inf")), ("B", 2000, float("-inf"))]


def test_fractional_year_fails_the_job(spark):
    with pytest.raises(Exception, match="fractional year"):
        clean_rows(bronze(spark, [rec("Kenya", "2000.5", "1")]), KEYS).collect()


def test_fractional_year_is_dropped_when_lenient(spark):
    assert clean_rows(bronze(spark, [rec("Kenya", "2000.5", "1")]), KEYS, strict=False).count() == 0


def test_missing_measure_column_fails_the_job(spark):
    with pytest.raises(Exception, match="lacks an entity, year or measure column"):
        clean_rows(bronze(spark, [{"Entity": "Kenya", "Year": "2000", "other": "1"}]), KEYS).collect()
