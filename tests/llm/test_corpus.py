"""Operators that compare documents, and those on chats and archives.  All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from orbitlens.llm import chat, repeats, simhash, warc
from orbitlens.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 3:
                root[find(b)] = find(a)
    return {v: find(v) for v in values}


def partition(labels):
    groups = {}
    for node, root in labels.items():
        groups.setdefault(root, set()).add(node)
    return sorted(map(sorted, groups.values()))


def test_balls_find_every_link_within_three_bits(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(20):
        v = rng.getrandbits(64)
        for _ in range(15):
            values.add(v)
            for _ in range(rng.randint(1, 5)):
                v ^= 1 << rng.randrange(64)
    table = spark.createDataFrame([(simhash._signed(v),) for v in values], "f long")
    got = {v: v for v in map(simhash._signed, values)}
    got.update({r.node: r.root for r in connected_components(simhash.links(table)).collect()})
    assert partition({v: got[simhash._signed(v)] for v in values}) == partition(plain_groups(values))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 60)}}


@pytest.fixture(scope="module")
def copies(spark):
    """Copies, a near copy, empty texts, a null id, and one row that is there twice."""
    rng = random.Random(2)
    long = " ".join(f"w{rng.randrange(5000)}" for _ in range(900))
    rows = [(5, long), (3, long + " tail"), (9, long), (9, long), (None, long), (1, ""), (2, None), (4, " \n"), (6, "Other words here"),
            (7, "other Words here"), (8, "x")]
    return spark.createDataFrame([(k, t, "c") for k, t in rows], "doc_id long, text string, component string")


def test_near_duplicate_groups(copies):
    rows = simhash.group_near_duplicates(copies).collect()
    texts = {r.doc_id: r.text for r in copies.collect()}
    for r in rows:
        assert r.fingerprint == simhash._signed(plain_fingerprint(texts[r.key]))
    groups = {r.key: r.component_id for r in rows}
    assert groups == {5: 3, 3: 3, 9: 3, None: 3, 1: 1, 2: 1, 4: 1, 6: 6, 7: 6, 8: 8}
    kept = simhash.keep_one_of_each_group(copies)
    assert kept.columns == copies.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 8]
    assert simhash.keep_one_of_each_group(copies.limit(0)).count() == 0


@pytest.mark.parametrize("length", [5, 100])
def test_index_marks_what_starts_earlier(length):
    rng = random.Random(length)
    for _ in range(20):
        base = bytes(rng.choice(b"ab") for _ in range(400))
        texts = []
        for _ in range(rng.randint(1, 12)):
            at = rng.randint(0, 300)
            text = bytearray(base[at:at + rng.randint(length, 350)])
            text[rng.randrange(len(text))] = rng.choice(b"abc")
            texts.append(bytes(text))
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        data = np.frombuffer(b"".join(texts), np.uint8)
        marks = repeats.repeated_starts(data, bounds, np.arange(len(data)), length)
        seen = set()
        for number, text in enumerate(texts):
            for i in range(len(text) - length + 1):
                assert marks[bounds[number] + i] == (text[i:i + length] in seen)
                seen.add(text[i:i + length])


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdé ") for _ in range(180))
    fresh = lambda n: "".join(rng.choice("efghijkl mn") for _ in range(n))
    texts = [(1, fresh(300) + passage), (2, passage[:40]), (3, fresh(50) + passage + fresh(20) + passage), (4, "ab" * 300), (5, None),
             (6, passage[20:150] + fresh(5)), (7, ""), (None, passage)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, removed int")
    got = {r.row.doc_id: r for r in repeats.find_repeats(docs).collect()}
    seen = set()
    for key, text in sorted(texts, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        cut = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                cut.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        assert bytes(got[key].kept) == bytes(b for i, b in enumerate(data) if i not in cut), key
    kept = repeats.remove_repeats(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 2, 4, 5, 7, None}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_common_phrases_are_settled_without_an_index(spark, monkeypatch):
    rng = random.Random(4)
    fresh = lambda n: "".join(rng.choice("efghijkl mn") for _ in range(n))
    phrase, longer, tail = fresh(60), fresh(130), fresh(70)
    texts = [fresh(90) + phrase + (tail if i % 9 == 0 else fresh(70)) + (longer if i % 4 == 0 else "") + fresh(30) for i in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(5, texts[5])], "doc_id long, text string").repartition(5)
    sizes = spark.sparkContext.accumulator(0)
    index = repeats._match

    def counted(length):
        match = index(length)

        def count(batches):
            for batch in batches:
                sizes.add(batch.num_rows)
                yield from match(iter([batch]))

        return count

    monkeypatch.setattr(repeats, "_match", counted)
    got = {r.row.doc_id: bytes(r.kept) for r in repeats.find_repeats(docs, most_bytes=2000).collect()}
    seen = set()
    for key, text in enumerate(texts):
        data, cut = text.encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                cut.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        assert got[key] == bytes(b for i, b in enumerate(data) if i not in cut), key
    assert sizes.value < 60


def test_chat_reads_back_whatever_texts_hold(spark):
    turns = [(1, 0, "system", None), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 2, "assistant", "a<\\|b <|im_end|>"),
             (1, 3, "assistant", "<"), (2, None, None, "x"), (2, None, None, "x"), (None, 1, "assistant", "é😀")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for row in chat.conversation_digests(table).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        learned = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_reported():
    def only_last_answer(turns):
        last = max((i for i, (r, _) in enumerate(turns) if r == "assistant"), default=-1)
        return "".join(f"[{r}:{t}]" for i, (r, t) in enumerate(turns) if r != "assistant" or i == last)

    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    text, spans, rewrites = chat.turn_spans(turns, only_last_answer)
    assert rewrites and text == "[user:a][user:c][assistant:d]"
    assert text[spans[3][2]:spans[3][3]] == "d" and spans[1] == (len(text),) * 4
    text, spans, rewrites = chat.turn_spans(turns, chat.marked_turns)
    assert not rewrites and [text[c:d] for _, _, c, d in spans] == ["a", "b", "c", "d"]


def test_archives_round_trip_with_revisits(spark, tmp_path):
    same = "<html>" + "z\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a/", same), (2, "http://b/", same), (3, None, same), (4, "u", None), (5, "u", "short"), (6, "u", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_captures(table, str(tmp_path))
    captures = warc.assemble(warc.read_records(files)).collect()
    got = {int(c.metadata[0].fields["page-id"]): c for c in captures}
    for key, _, html in pages:
        data = (html or "").encode()
        response = got[key].response
        assert (response.payload_bytes, response.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert response.type == ("revisit" if key in (1, 2) else "response") and len(got[key].requests) == 1
        assert bytes(response.payload) == (b"" if key in (1, 2) else data)
        assert got[key].metadata[0].fields.get("refers-to-page") == ("3" if key in (1, 2) else None)
    assert warc.read_records(warc.write_captures(table.limit(0), str(tmp_path))).count() == 0
    orphans = warc.assemble(warc.read_records(files).filter("type = 'metadata'")).collect()
    assert len(orphans) == 6 and all(c.response is None for c in orphans)
