"""Landed files read in blocks and ingested once; files made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from strata.sources.files import read_lines

NOW = dt.datetime(2027, 1, 2)


def put(folder, name, content: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)


@pytest.fixture()
def small_blocks(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "10"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    yield
    for name in sizes:
        spark.conf.unset(name)


def test_line_numbers_do_not_depend_on_blocks(spark, work_dir, small_blocks):
    files = {
        "a b+c.csv": "\ufeffh1,h2\r\n" + "".join(f"é{i}\n" * (i % 3) + "\n" for i in range(200)) + "x" * 2000 + "\nlast",
        "bom.csv": "\ufeffh1,h2",
        "plain.csv": "h1\n\n",
        "one.csv": "\n",
    }
    for name, text in files.items():
        put(work_dir, name, text.encode())
    put(work_dir, "empty.csv", b"")
    rows = read_lines(spark, work_dir).collect()
    assert spark.read.text(work_dir).rdd.getNumPartitions() > 5
    for name, text in files.items():
        want = text.removesuffix("\n").split("\n")
        got = sorted((r["line_no"], r["line"]) for r in rows if r["file_path"].endswith("/" + name))
        assert got == list(enumerate(want)), name
    assert not [r for r in rows if r["file_path"].endswith("empty.csv")]
