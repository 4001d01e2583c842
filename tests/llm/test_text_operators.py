"""Text operators on small made-up rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import itertools
import json
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.benchmarks import benchmark_indexes, leaks_column
from strata.llm.language import train_language_model
from strata.llm.licences import RULES, licences_in
from strata.llm.lm import CLASSES, CODES, WIDTH, LogBilinearModel, _blocks, pack_codes, score_texts, unpack_codes
from strata.llm.minhash import near_duplicates
from strata.llm.pieces import decode_column, encode_documents, load_piece_model
from strata.llm.quality import train_quality_model
from strata.llm.queries import document_languages, document_quality
from strata.llm.tokens import TokenEncoder, compress, decode_range, expand, read_token_blocks, write_token_blocks
from strata.llm.words import CHUNK, word_hashes
from strata.session import new_work_dir

# Made up for the tests.
ODD = ["", None, " ", "\n\t", "a", "a  b", "x   y \n z", "é ü  ", "▁ under ▁▁", "日本語 テキスト", "don't  'll", "w" * 5000, "1 2 3 !!"]


def texts(spark, rows, start=0):
    return spark.createDataFrame([(start + i, t, f"extra {i}") for i, t in enumerate(rows)], "doc_id long, text string, rep string")


def sentences(seed, n, words=60):
    random = np.random.default_rng(seed)
    return [" ".join(f"w{k}" for k in random.integers(0, 5000, words)) for _ in range(n)]


def test_words_are_hashed_alike_alone_together_and_across_chunks():
    rows = [b"One two\tONE", b"", b" ", b"x" * (2 * CHUNK + 5) + b" one", b"ab " * CHUNK, None]
    together = [h for h, _ in word_hashes(rows)]
    for text, hashes in zip(rows, together):
        (alone, last), = word_hashes([text])
        assert (alone == hashes).all()
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or b"").lower())
        assert len(words) == len(hashes) and len(set(words)) == len(set(hashes.tolist()))
        assert last.tolist() == [w[-1] for w in words]
    assert together[0][0] == together[0][2] == together[3][1]


def test_near_duplicates_equal_brute_force(spark):
    base = sentences(1, 12)
    rows = list(base) + base[:4] + ODD + ["A b c d", "a B c D"]
    for k, text in enumerate(base):
        words = text.split()
        for edits in (1, 2, 3, 4):  # copies at and around the threshold
            for at in range(edits):
                words[(7 * at + 3 * k) % len(words)] = f"new{k}{at}"
            rows.append(" ".join(words))
    sets = []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(texts(spark, rows)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == component
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert near_duplicates(texts(spark, [])).count() == 0


def test_repeated_ids_are_one_document(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, None), (2, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(rows).collect()} == {(1, 1, 1, True), (2, 1, 1, False)}


def test_language_of_held_out_texts(spark, sf001):
    languages = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, sf001).where("held_out").join(languages, "doc_id").select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)] * 3, "text string, lang string")
    model = train_language_model(docs)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert model.predict("the dog")[0] == "en" and model.predict("die katze")[0] == "de"
    assert train_language_model(docs.limit(0)).predict("the") == ("und", 0.0)
    assert texts(spark, ODD).select(model.column("text")).count() == len(ODD)


def test_quality_of_held_out_texts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").select(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.92


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = texts(spark, ODD)
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {r[0] for r in docs.select(model.column("text")).collect()} == {0.5}


def test_language_model_counts_and_normalisation(spark):
    rows = sentences(3, 40) + ODD
    docs = texts(spark, rows)
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 7 != 2, vocabulary=10).collect()}
    counts, total = {}, 0
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in rows]
    for k, text in enumerate(words):
        for word in text if k % 7 != 2 else []:
            counts[word], total = counts.get(word, 0) + 1, total + 1
    for k, text in enumerate(words):
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in text)
        row = found[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(w in counts for w in text), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] <= 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_frequent_words_have_small_codes_that_compress(spark):
    docs = texts(spark, sentences(3, 40)).select("doc_id", F.lit(True).alias("training"), F.col("text").cast("binary").alias("text"))
    listed = docs.coalesce(1).mapInPandas(_blocks, CODES).where("kind = 1").orderBy("code").collect()
    counts = [r["n"] for r in listed]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]
    parts = [np.array([0, 255, 256]), np.array([70_000]), np.arange(1000) % 200]
    packed = [pack_codes(part) for part in parts]
    assert unpack_codes(packed).tolist() == np.concatenate(parts).tolist()
    assert not any(packed[2][1000:])


def test_language_model_equals_a_plain_softmax_over_groups_and_members():
    random = np.random.default_rng(1)
    words = np.sort(random.integers(-2**62, 2**62, 9)).astype(np.int64)
    model = LogBilinearModel.untrained(words, random.integers(0, 50, len(words) + CLASSES))
    n, size = len(words) + CLASSES, model.group_size
    untrained = model.log_probabilities(np.arange(n, dtype=np.int32), np.arange(n))
    assert np.exp(untrained) == pytest.approx(model.shares, rel=0.5)
    symbols = random.integers(0, n, 3000).astype(np.int32)
    changed = model.learn(symbols, np.arange(0, 3000, 10), random)
    end = len(words)  # the end of a text is no frequent word here, so it is the first class
    assert changed[end] and changed[n + end]  # learned as what comes before a text

    def plain(far, near, symbol):
        context = model.rows[near, :WIDTH] + model.rows[n + far, :WIDTH]
        scores = [float(context @ row[:WIDTH] + row[WIDTH]) for row in model.rows[2 * n :]]
        first = symbol // size * size
        members, groups = scores[:n][first : first + size], scores[n:]
        return sum(np.log(np.exp(s[k]) / np.exp(s).sum()) for s, k in ((members, symbol - first), (groups, symbol // size)))

    text = [end, end, *symbols[:40]]
    wanted = [plain(*text[k : k + 3]) for k in range(40)]
    for batch in (7, 1000):
        assert model.log_probabilities(symbols[:40], np.zeros(1, int), batch) == pytest.approx(wanted, abs=1e-4)
    assert sum(np.exp(plain(3, 5, s)) for s in range(n)) == pytest.approx(1)


def test_language_model_learns_word_order(spark):
    rows = [" ".join(f"w{(k + i) % 40}" for i in range(200)) for k in range(120)]
    docs = texts(spark, rows).repartition(20)  # more tasks than are added up at once
    held_out = score_texts(docs, F.col("doc_id") % 6 != 0).where("NOT training").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.8 * held_out[1]


def test_pieces_round_trip(spark):
    model = load_piece_model()
    rows = ODD + sentences(4, 3) + ["word" * 300 + "\U0001f600" * 40]
    found = encode_documents(texts(spark, rows), model).withColumn("back", decode_column(model, "ids")).orderBy("doc_id").collect()
    assert [r["back"] for r in found] == [t or "" for t in rows] and all(r["round_trip"] for r in found)


def test_streaming_search_equals_search_over_the_whole_text():
    model = load_piece_model()
    text = "▁" + "thequickbrownfox" * 20
    assert list(model.search(text)) == [model.pieces[piece][1] for piece in model.merged(text)]


def test_pieces_equal_the_library(spark, sf001):
    model = load_piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model.model_file)
    assert library.decode(model.encode("the government").tolist()[:1]) == "the"
    rows = [t or "" for t, in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    rows += [t or "" for t in ODD] + ["thequickbrownfox" * 200, " " * 37 + "x" + " " * 50, "word" * 300 + "\U0001f600" * 40]
    rows = [t for t in rows if "▁" not in t]  # the library reads this character as a space
    assert [model.encode(t).tolist() for t in rows] == [library.encode(t) for t in rows]


def byte_bpe() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_a_word_is_encoded_once_whatever_follows_it():
    words, ends = [f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(100)], [f"{a}{b}" for a in ".,;:!" for b in " -\n)\""]
    encoder = TokenEncoder(byte_bpe())
    encoder.encode([" ".join(word + end + "so" for word in words for end in ends)])
    assert len(encoder.known) < 400


def test_pieces_give_the_ids_of_whole_texts():
    # Made-up texts of characters at which a tokenizer may split.
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", "\0", "\x1c", "\x85", "\u00a0", "\u2003", "\u200b", "'", "'s", "'re", "a", "Foo", "\u00e9",
             "e\u0301", "\u4e2d\u6587", "\u0416", "7", "\u00b2", "_", ".", ",", "\U0001f642", "<|endoftext|>", "\u00ad", "\x7f"]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    encoder = TokenEncoder(byte_bpe())
    whole = [found.ids for found in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == whole
    assert [ids.tolist() for ids in encoder.encode(texts[::-1])] == whole[::-1]
    prefixed = json.loads(byte_bpe())
    prefixed["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TokenEncoder(json.dumps(prefixed))
    assert encoder.encode(["a b", None])[0].tolist() == encoder.tokenizer.encode("a b", add_special_tokens=False).ids


def test_token_blocks_equal_the_plain_tokenizer(spark):
    rows = ODD + sentences(5, 30) + ["a b \n c  d　 e ", "  lead", "<|endoftext|> x"]
    path = new_work_dir(spark, "token-test")
    write_token_blocks(texts(spark, rows).orderBy(F.rand(1)), path)
    found = read_token_blocks(spark.read.parquet(path)).orderBy("doc_id").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    start = 0
    for row, text in zip(found, rows, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_gives_back_any_range():
    ids = np.random.default_rng(6).zipf(1.4, 60_000) % 500
    rules, lengths, sequence = compress(ids, 500)
    assert len(sequence) < len(ids) and (expand(sequence, 500, rules) == ids).all()
    for start, stop in ((0, 1), (17, 4000), (59_990, 60_000)):
        assert (decode_range(sequence, 500, rules, lengths, start, stop) == ids[start:stop]).all()


def test_runs_and_rare_pairs_are_shortened():
    run = np.full(100_001, 7)
    rare = np.tile(np.random.default_rng(8).permutation(500), 6)
    for ids, most in ((run, 16), (rare, 60), (np.concatenate([run, rare, run]), 100)):
        rules, _, sequence = compress(ids, 500)
        assert len(sequence) <= most and (expand(sequence, 500, rules) == ids).all()


def test_licences():
    notice = "Intro.\nReleased under the MIT License.\nMore text\n# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided that the following conditions are met:\n"
    source = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
    binary = "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    assert [x for x, _, _ in licences_in(notice + source + binary)] == ["MIT", "BSD-2-Clause"]
    assert [x for x, _, _ in licences_in(notice + binary + source)] == ["MIT"]  # out of order
    (_, start, end), = licences_in(notice)
    assert notice[start:end] == "Released under the MIT License"
    assert licences_in(None) == licences_in("") == licences_in("a driving licence") == []


def test_every_licence_rule_finds_its_full_text():
    for licence, parts in RULES:
        whole = " ".join(f"Licensed under {p}." if re.fullmatch(r"[\w.-]+", p) else p.replace("*", "the University") + "\n\n" for p in parts)
        assert [x for x, _, _ in licences_in(whole)] == [licence], whole


def test_standard_notices():
    gnu = "# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n"
    apache = "Licensed under the Apache License, Version 2.0 (the \"License\");"
    rest = "\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n"
    for notice, licence in [
        (gnu.format(":", "General Public License", ",", 3), "GPL-3.0-or-later"),
        (gnu.format(";", "General Public License", ";", 2), "GPL-2.0-or-later"),
        (apache, "Apache-2.0"), (apache + rest, "Apache-2.0"),
    ]:
        assert [x for x, _, _ in licences_in(notice)] == [licence]


def test_grants_by_name():
    for notice, licences in [
        ("This project is licensed under the MIT License", ["MIT"]),
        ("Released under the GNU General Public License, version 3", ["GPL-3.0"]),
        ("Foo may be used as it is. It is distributed under the terms of the GNU Lesser General Public License v2.1 or later.", ["LGPL-2.1-or-later"]),
        ("Licensed under the GNU Affero General Public License v3.0.", ["AGPL-3.0"]),
        ("made available under the terms of the Eclipse Public License 2.0 which", ["EPL-2.0"]),
        ("Licensed under either of Apache License 2.0 or MIT license.", ["Apache-2.0", "MIT"]),
        ("This is not licensed under the MIT License.", []),
    ]:
        assert [x for x, _, _ in licences_in(notice)] == licences


def test_benchmark_passages(spark):
    items = sentences(7, 30, 30) + ["", None, "two words"]
    changed = items[2].split()
    changed[29] = "other"
    rows = ["Before. " + items[0].upper() + "! After", " ".join(changed), " ".join(items[3].split()[:15]), "so two words here", *ODD]
    indexes = benchmark_indexes(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = texts(spark, rows).select("doc_id", F.explode(leaks_column(indexes, "text")).alias("x")).select("doc_id", "x.item_id", "x.first_word")
    assert {tuple(r) for r in found.collect()} == {(0, 0, 1), (1, 2, 0), (3, 32, 1)}
    assert benchmark_indexes(spark.createDataFrame([], "item_id long, text string")) == []
