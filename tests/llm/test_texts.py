"""Operators on single texts, against brute-force versions.  All texts are made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orbitlens.llm import decontamination, language, licenses, packing, quality, token_files
from orbitlens.llm.tokens import TextEncoder

ODD_TEXTS = ["", None, " ", "\n", " a  b ", "x\r\ny \n\n z", "!\x1c! \x1f", "tab\t\tq", "end ", "it's  'S we'LL ß İ Σας",
             "a\x00 b\n", "　 x", "é ́x", "<|endoftext|> ok", "same same same", "same same same", "word " * 3000]
SCHEMA = "doc_id long, text string, found string, row int, kept boolean"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a null and a repeated id, and columns whose names operators use themselves."""
    rows = [(i, t, "x", None, True) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [(None, "no id", None, 1, None), rows[4]], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_ids(name):
    own = TextEncoder(tokenizer(name))
    ids, bounds = own.encode(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == own._tokenizer.encode(text or "", add_special_tokens=False).ids


def test_measures_match_a_plain_count(spark):
    text = "a b c d e f\na b c d e\n \na b c d e\nÜber #1 <x>! a b c d e"
    texts = [*ODD_TEXTS, text, "p q r s t " * 4, "a a a a a a a"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", quality.measures(F.col("text")).alias("m")).collect()
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.m.n_words, row.m.word_chars, row.m.n_dup_lines, row.m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_keeps_prose_and_drops_junk(spark, docs):
    prose = [f"Plain sentence number {chr(97 + i % 26)} tells a calm story about rivers, hills and the people there." for i in range(60)]
    junk = [" ".join(f"{w}%%% &&&" for w in p.split()) for p in prose[:8]] + [" ".join(f"{w}!!" for w in p.upper().split()) for p in prose[:8]]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(prose + junk)], "doc_id long, text string")
    assert sorted(r.doc_id for r in quality.keep_good(table).collect()) == list(range(60))
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_packing_covers_each_id_once(spark, docs):
    own = TextEncoder(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json"), end_id=0, capacity=64, partitions=3).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        total = sum(p.length for p in parts)
        assert total <= 64 and total & (total - 1) == 0
    by_doc = {}
    for p in sorted(pieces, key=lambda p: p.start):
        by_doc.setdefault(p.key, b"")
        by_doc[p.key] += bytes(p.ids)
    for i, text in enumerate(ODD_TEXTS):
        if i != 4:
            ids = own._tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            assert np.frombuffer(by_doc[i], "<u4").tolist() == ids
    assert packing.pack(docs.limit(0), tokenizer("byte_bpe_50k.json"), end_id=0).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = packing.hilbert_index(cells, 3)
    path = cells[np.argsort(index)]
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_token_files_round_trip(spark, docs, tmp_path):
    own = TextEncoder(tokenizer("word_bpe_49k.json"))
    shards = token_files.write_token_files(docs, str(tmp_path), tokenizer("word_bpe_49k.json"), end_id=1)
    rows = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    expected = sorted([(-1, "no id"), *enumerate(ODD_TEXTS), (4, ODD_TEXTS[4])], key=lambda r: r[0])
    start = 0
    for row, (key, text) in zip(rows, expected, strict=True):
        ids = own._tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.key if row.key is not None else -1, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (key, start, ids)
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path), tokenizer("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(empty).count() == 0


def test_single_documents_are_read_without_the_others(spark, docs, tmp_path):
    shards = token_files.write_token_files(docs, str(tmp_path), tokenizer("word_bpe_49k.json"), end_id=1)
    whole = {(r.key, r.start): r for r in token_files.read_token_files(shards).collect()}
    wanted = spark.createDataFrame([(4, 0), (9, 0), (9, 1), (16, 0), (99, 0), (None, 0)], "doc_id long, key int")
    expected = sorted((r for r in whole.values() if r.key in (4, 9, 16)), key=lambda r: r.start)
    assert sorted(token_files.read_documents(shards, wanted).collect(), key=lambda r: r.start) == expected and len(expected) == 4
    # All frames but the wanted ones are overwritten.
    for shard in shards.collect():
        with token_files._Shard(shard.asDict()) as own:
            others = [(int(a), int(n)) for key, a, n in zip(own.keys.to_pylist(), own.offset, own.size) if key not in (4, 9, 16)]
        with open(shard.path, "r+b") as file:
            for at, size in others:
                file.seek(at)
                file.write(bytes(size))
    assert sorted(token_files.read_documents(shards, wanted).collect(), key=lambda r: r.start) == expected
    assert token_files.read_documents(shards.limit(0), wanted).count() == 0


def test_a_common_opening_does_not_stand_for_a_language(spark):
    opening = "all rights reserved " * 20
    rows = [(opening + f"{word} " * 400, word) for word in ("uno", "dos", "tres")] * 3 + [(None, "uno"), ("x", None)]
    learned = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample_chars=100)
    assert {k: len(v) <= 100 for k, v in learned.items()} == {"uno": True, "dos": True, "tres": True}
    assert sum(k.encode() in v for k, v in learned.items()) >= 2


def test_passages_match_brute_force_in_one_pass_or_many(spark):
    docs = ["a b c", "", None, "x Y z the quick brown fox jumps over it 7 é q", "Fox", "b c", "a-b-c b c a b"]
    items = [(1, "b c"), (2, "FOX"), (3, None), (3, "y z the quick brown fox jumps over it 7 é"), (None, "a"), (4, "--")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for key, text in items:
        words = word.findall((text or "").lower())
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).update([] if key is None else [str(key)])
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (100, 2):
        found = decontamination.find_passages(table, benchmark, block_windows=block)
        assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
        for row in found.collect():
            words, hit, found = word.findall((row.text or "").lower()), set(), set()
            for w, holders in windows.items():
                for i in range(len(words) - len(w) + 1):
                    if tuple(words[i:i + len(w)]) == w:
                        hit.update(range(i, i + len(w)))
                        found |= holders
            assert (row.found.n_words, row.found.n_hit, row.found.items) == (len(words), len(hit), sorted(found))


def test_contaminated_documents_go(spark, docs):
    benchmark = spark.createDataFrame([(1, "tab q")], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    unnamed = spark.createDataFrame([(None, "tab q")], "item_id long, text string")
    assert decontamination.remove_contaminated(docs, unnamed).count() == docs.count() - 1


def test_license_notices(spark, docs):
    text = "Some words.\nLicensed under the Apache Licence, Version 2.0.\nMore of the same. Released under the MIT License."
    table = spark.createDataFrame([(1, text), (2, "a license to chill"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(table).collect()}
    assert [m.license for m in got[1]] == ["MIT"] and got[2] == got[3] == []
    assert text.encode()[got[1][0].start:got[1][0].end] == b"Released under the MIT License"
    exact = spark.createDataFrame([(i, f"x {t} y") for i, (_, t) in enumerate(licenses.TEMPLATES)], "doc_id long, text string")
    for row in licenses.find_licenses(exact).collect():
        assert licenses.TEMPLATES[row.doc_id][0] in {m.license for m in row.licenses}
    assert licenses.find_licenses(docs).columns == [*docs.columns, "licenses"]


def test_changed_and_repeated_license_notices(spark):
    permission = next(t for n, t in licenses.TEMPLATES if n == "MIT" and t.startswith("Permission")).split()
    short = "Released under the MIT License."
    texts = [" ".join([*permission[:35], "quite", "freely", *permission[35:]]), f"{short} {short}\n{short}",
             f"Sold under the old rules. {short}", f"under the {short} under the mit"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(table).collect()}
    assert [[m.license for m in got[i]] for i in range(4)] == [["MIT"], ["MIT"] * 3, ["MIT"], ["MIT"]]
    assert got[0][0].score > 0.95 and [m.score for i in (1, 2, 3) for m in got[i]] == [1.0] * 5


def test_license_versions_and_full_texts(spark):
    free = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as " \
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        "GPL-2.0-or-later": free.format("program", "General", 2), "GPL-3.0-or-later": free.format("program", "General", 3),
        "LGPL-2.1-or-later": free.format("library", "Lesser General", 2.1),
        "AGPL-3.0-or-later": free.format("program", "Affero General", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "EPL-2.0": "SPDX-License-Identifier: EPL-2.0", "CC0-1.0": "SPDX-License-Identifier: CC0-1.0"}
    texts = [(name, text) for name, text in licenses.TEMPLATES if len(text) > 600]
    assert len(texts) > 20
    rows = [*notices.items(), *((name, f"Copyright 2020 A. Writer\n\n{text}\nThe end.") for name, text in texts)]
    for row in licenses.find_licenses(spark.createDataFrame(rows, "name string, text string")).collect():
        assert [m.license for m in row.licenses] == [row.name]


def test_license_matches_equal_those_of_all_stretches(spark):
    rng = np.random.default_rng(5)
    templates = [("A", "a b a b c"), ("B", "b c d a"), ("C", "a b c d a b c a b d d c")]
    texts = [" ".join(rng.choice(list("abcdx"), size, p=[.25, .25, .2, .2, .1])) for size in range(2, 62)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in licenses.find_licenses(table, templates=templates, least=0.7).collect():
        words, options = row.text.split(), []
        for name, template in templates:
            wanted = Counter(zip(template.split(), template.split()[1:]))
            for a in range(len(words) - 1):
                for b in range(a + 2, len(words) + 1):
                    own = Counter(zip(words[a:b], words[a + 1:b]))
                    options.append((2 * (own & wanted).total() / (own.total() + wanted.total()), b - a, -a, name))
        free, scores = np.ones(len(words), bool), []
        for score, size, start, name in sorted(options, key=lambda o: (-o[0], -o[1], -o[2], o[3])):
            if score >= 0.7 and free[-start:size - start].all():
                free[-start:size - start] = False
                scores.append((-start, size, name, score))
        assert [(len(row.text[:m.start].split()), len(row.text[m.start:m.end].split()), m.license, m.score)
                for m in row.licenses] == sorted(scores)


def test_language_by_compression(spark, data_dir, docs):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    learned = language.learn_languages(table.filter("doc_id % 5 != 0"))
    held_out = language.identify(table.filter("doc_id % 5 = 0"), learned).filter("lang is not null").collect()
    assert np.mean([r.lang == r.language.lang for r in held_out]) > 0.95
    odd = {r.text: r.language.lang for r in language.identify(docs, learned).collect()}
    assert odd[None] == odd[""] == odd[" "] == "und" and odd["same same same"] in learned
    assert {r.language.lang for r in language.identify(docs, {}).collect()} == {"und"}


def test_digest_of_no_items_is_that_of_the_empty_string(spark):
    row = spark.range(1).select(F.sha2(F.array_join(F.array().cast("array<string>"), ","), 256).alias("d")).first()
    assert row.d == hashlib.sha256(b"").hexdigest()
