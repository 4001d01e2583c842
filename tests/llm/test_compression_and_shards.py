"""Sharding, vector codes and whitening on small made-up rows, against plain Python versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.archives import read_archives, write_archives
from strata.llm.codebooks import codebooks_digest, compress_vectors, exact_products
from strata.llm.shards import jump_shard, read_shards, write_shards
from strata.llm.tokens import read_token_blocks, write_token_blocks
from strata.llm.whitening import whiten_vectors
from strata.session import new_work_dir

VECTORS = "vec_id long, embedding array<double>, label int"
ODD = [None, [], [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1.0, 2.0]]


def vectors(spark, rows, width=4):
    odd = [(None if k else -5, v, None) for k, v in enumerate(ODD)]
    return spark.createDataFrame([(i, [float(x) for x in v], i % 3 or None) for i, v in rows] + odd, VECTORS)


def test_appended_shards_only_take_rows(spark):
    ids = spark.range(20_000)
    found = ids.select(*[jump_shard(n, "id").alias(f"s{n}") for n in range(1, 13)]).toPandas().to_numpy()
    assert (found[:, 0] == 0).all()
    for n in range(1, 12):
        before, after = found[:, n - 1], found[:, n]
        moved = before != after
        assert (after[moved] == n).all() and abs(moved.mean() - 1 / (n + 1)) < 0.02
        assert np.bincount(after, minlength=n + 1).min() > 0.85 * 20_000 / (n + 1)
    with pytest.raises(ValueError):
        jump_shard(0, "id")


def test_shards_keep_every_row_in_a_slot_of_its_own(spark):
    rows = [(i, f"text {i}", 7) for i in range(500)] + [(1, "a key with many rows", 7)] * 400 + [(None, None, None)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, Slot int").repartition(9)
    path = new_work_dir(spark, "shards")
    write_shards(table, path, 5)
    found = read_shards(spark, path, table.schema).toPandas()
    assert list(found.columns) == ["doc_id", "text", "shard", "slot"]
    assert sorted(found["text"].fillna("")) == sorted(t or "" for _, t, _ in rows)
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (found.groupby("doc_id", dropna=False)["shard"].nunique() == 1).all()
    empty = new_work_dir(spark, "shards")
    write_shards(table.limit(0), empty, 5)
    assert read_shards(spark, empty, table.schema).count() == 0


def test_products_of_large_integers_are_exact():
    random = np.random.default_rng(3)
    for top in (100, 2**20, 2**29):
        a, b = random.integers(-top, top, (50, 8)), random.integers(-top, top, (30, 8))
        want = [[sum(x * y for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]
        assert exact_products(a, b).tolist() == want


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks with Python's own integers."""
    width = len(rows[0]) // parts
    cut = [[r[p * width : (p + 1) * width] for p in range(parts)] for r in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda c, p: min(range(len(books[p])), key=lambda k: (far(c[p], books[p][k]), k))
    for _ in range(rounds):
        chosen = [[choose(c, p) for p in range(parts)] for c in cut]
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [c[p] for c, ch in zip(cut, chosen) if ch[p] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    codes = [[choose(c, p) for p in range(parts)] for c in cut]
    return codes, [sum(far(c[p], books[p][k]) for p, k in enumerate(ch)) for c, ch in zip(cut, codes)], books


def test_vector_codes_equal_plain_integers(spark):
    random = np.random.default_rng(5)
    rows = np.round(random.normal(0, 2, (120, 4)), 2)
    rows[60:80] = rows[40:60]  # equal vectors and ties
    found, books = compress_vectors(vectors(spark, enumerate(rows)).repartition(5), scale=16, parts=2, entries=10, keep=("label",))
    codes, errors, want = plain_codes(np.floor(rows * 16).astype(int).tolist(), 2, 10, 4)
    assert books.tolist() == want
    got = {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()}
    assert got == {i: ("".join(f"{k:02x}" for k in c), e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_vector_codes_of_few_or_no_vectors(spark):
    found, books = compress_vectors(vectors(spark, [(3, [1, 2, 3, 4]), (1, [5, 6, 7, 8])]))
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == {1: ("00000000", 0), 3: ("01010101", 0)}
    found, books = compress_vectors(vectors(spark, []).where("embedding IS NULL"))
    assert found.count() == 0 and len(codebooks_digest(books)) == 64


def test_whitening_equals_the_eigenvectors(spark):
    random = np.random.default_rng(7)
    rows = random.normal(size=(300, 6)) @ np.diag([9, 5, 4, 3, 2, 1])
    rows[100:150] = rows[:50]
    table = vectors(spark, enumerate(rows)).where("size(embedding) <> 4").repartition(4)
    found, model, error = whiten_vectors(table, components=4)
    x = np.floor(64 * rows).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    got = {r["vec_id"]: r for r in found.collect()}
    whitened = np.array([got[i]["whitened"] for i in range(300)])
    assert np.allclose(whitened * np.sign((whitened * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(model.variances / model.total_variance, values[:1:-1] / values.sum()) and error < 1e-9
    deviations = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [got[i]["deviation"] for i in range(300)] == deviations.tolist()


def test_whitening_without_full_rank(spark):
    equal = np.vstack([np.eye(4), -np.eye(4)])  # four equal variances
    found, model, error = whiten_vectors(vectors(spark, enumerate(equal)))
    assert len(model.components) == 4 and np.allclose(model.variances, 64**2 / 4) and error < 1e-9
    flat = [(i, [i, 2 * i, 5, 5]) for i in range(9)]  # all on one line
    found, model, error = whiten_vectors(vectors(spark, flat))
    assert len(model.components) == 1 and error < 1e-9 and {len(r["whitened"]) for r in found.collect()} == {1}
    for same in ([(1, [1, 2, 3, 4])] * 3, []):
        found, model, error = whiten_vectors(vectors(spark, same).where("size(embedding) = 4 AND embedding[0] < 9"))
        assert [r["whitened"] for r in found.collect()] == [[]] * len(same) and error == 0


def test_texts_without_new_words(spark):
    for rows in (["one"] * 600, [""] * 3, [None], ["  "], ["one"]):
        table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
        for _ in range(2):  # a worker remembers the words of the first run
            path = new_work_dir(spark, "tokens")
            write_token_blocks(table, path)
            found = read_token_blocks(spark.read.parquet(path)).orderBy("doc_id").toPandas()
            assert len(found) == len(rows) and found["start"].iloc[0] == 0
            assert (found["n_tokens"].iloc[0] > 1) == bool(rows[0])


def test_large_page_ids_survive(spark):
    top = 2**60 + 1
    pages = spark.range(3).select((F.col("id") + top).alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("x"), 1000).alias("html"))
    found = {r["page_id"]: r["refers_to"] for r in read_archives(write_archives(pages, new_work_dir(spark, "zip"))).collect()}
    assert found == {top: top + 2, top + 1: top + 2, top + 2: None}
