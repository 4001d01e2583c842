"""Archives read back what was written; linked vectors equal a brute-force comparison."""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pandas as pd

from strata.llm.archives import read_archives, stored_members, write_archives
from strata.llm.vectors import COPIES, linked_vectors, portions
from strata.session import new_work_dir


def test_pages_round_trip(spark):
    # Made up for the test.
    pages = [(1, "http://a", "x" * 1000), (2, None, "x" * 1000), (3, "http://c\r\nd", "x" * 999), (4, "u", "x" * 999),
             (5, "u", None), (6, "u", "é\r\n\r\n" * 400), (7, "u", "x" * 1000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in read_archives(write_archives(table, new_work_dir(spark, "zip")), True).collect()}
    assert len(found) == 7 and {k: r["refers_to"] for k, r in found.items() if r["refers_to"]} == {1: 7, 2: 7}
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert row["payload"] is None if page_id in (1, 2) else bytes(row["payload"]) == data
    assert read_archives(write_archives(table.limit(0), new_work_dir(spark, "zip"))).count() == 0


def test_zip_directories_with_and_without_64_bit_fields():
    for many in (3, 70_000):  # more than 65,535 members need a ZIP64 directory
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("packed", b"no" * 100, zipfile.ZIP_DEFLATED)
            for k in range(many):
                archive.writestr(f"m{k}", b"%d" % k)
        members = stored_members(file)
        assert len(members) == many
        file.seek(members[-1].offset)
        assert file.read(members[-1].size) == b"%d" % (many - 1)


def test_vectors_equal_brute_force(spark):
    random = np.random.default_rng(8)
    base = random.normal(size=(40, 8))
    rows = [*base, *(base[:20] + random.normal(0, 0.25, (20, 8))), *(base[:5] * 3), *base[:5]]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [1.0, 2.0], []]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(100 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    component = np.arange(len(rows))
    for _ in rows:
        component = np.array([component[line].min() for line in near])
    found = {r["vec_id"]: r for r in linked_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == component.tolist()
    assert all(found[100 + i]["n_links"] == 0 and found[100 + i]["kept"] for i in range(len(odd)))
    assert linked_vectors(table.limit(0)).count() == 0


def test_vectors_are_copied_in_bounded_portions():
    parts = [pd.DataFrame({"rep": range(10_000)}), pd.DataFrame({"rep": range(10_000, 10_003)})]
    found = list(portions(iter(parts), 150))
    assert max(len(part) for part in found) * 150 <= COPIES
    assert pd.concat(found)["rep"].tolist() == list(range(10_003))
    assert [len(part) for part in portions(iter(parts[1:]), 10 * COPIES)] == [1, 1, 1]
