"""Periodic runs, overlap groups and collocations against brute force over small rows, odd ones included."""

import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from orbitlens.llm import overlap
from orbitlens.llm.collocations import collocations
from orbitlens.llm.grammar import Grammar
from orbitlens.llm.periodic import find_runs
from orbitlens.llm.tries import Trie

SPACE = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_grammar_tells_how_far_equal_parts_reach():
    rng = np.random.default_rng(1)
    for trial in range(60):
        kinds, size = rng.integers(1, 5), rng.integers(2, 90)
        middle = np.resize(rng.integers(0, kinds, rng.integers(1, 9)), size) if trial % 2 else rng.integers(0, kinds, size)
        s = np.concatenate([[kinds], middle, [kinds + 1]])
        x, y = np.array([(a, b) for a, b in itertools.permutations(range(1, size + 1), 2)][::5]).T
        grammar = Grammar(s)
        for step in (1, -1):
            for a, b, reach in zip(x, y, grammar.extend(x, y, step)):
                expected = 0
                while s[a + step * expected] == s[b + step * expected]:
                    expected += 1
                assert reach == expected


def runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(6, 4 * period) and j > i:
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "  " * 7 + "x", "a b " * 5000, "a a b " * 9 + "a b " * 9]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randrange(60))]
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 6)
        texts.append(" ".join(words[:at] + (words[at:at + period] * 6)[:rng.randrange(1, 30)] + words[at:]))
    rows = [(i, t, "extra") for i, t in enumerate(texts + texts[-3:])]
    got = {r.key: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        words, r = re.findall(SPACE, text or ""), got[key]
        expected = runs(words)
        assert r.n_words == len(words) and [(x.start, x.period, x.length) for x in r.runs] == expected, text
        best = min(expected, key=lambda x: (-Fraction(x[2], x[1]), x[0], x[1]), default=None)
        assert (r.strongest and (r.strongest.start, r.strongest.period, r.strongest.length)) == best
        again = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def shingles(text):
    words = re.findall(SPACE, lower(text))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Groups of copies with few or many changed words, a passage that all share, and odd rows."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    common, rows = rng.choices(words, k=40), [None, "", "  ", "One", "one", "one two", "One two", "one two three four", "one two three four five"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([8, 30, 60, 200, 400]))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy + common * rng.choice([0, 0, 1])))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("task_shingles", [1 << 22, 700])
def test_overlap_groups_match_brute_force(spark, texts, task_shingles):
    sets, root = {k: shingles(t) for k, t in texts}, {k: k for k, _ in texts}
    for a, b in itertools.combinations(root, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, node int")
    got = overlap.group_by_overlap(docs, task_shingles=task_shingles).collect()
    assert len(got) == len(texts) and len(set(root.values())) < len(texts) - 20
    assert {r.key: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), root[k]) for k in root}


def test_sets_from_slices_of_a_larger_batch():
    import pyarrow as pa

    from orbitlens.llm.words import slices

    texts = [f"Wort{i} über ÄRGER {i}" for i in range(200)]
    parts = list(slices(iter([pa.record_batch([pa.array(texts)], ["text"])]), 0, size=300))
    assert len(parts) > 5
    sets = [s for part in parts for s in overlap.shingle_sets(part.column(0), 2)]
    whole = overlap.shingle_sets(pa.array(texts), 2)
    assert all((a == b).all() for a, b in zip(sets, whole, strict=True))


def test_trie_counts_phrases_at_all_places():
    rng = np.random.default_rng(3)
    symbols = np.append(0, np.unique(rng.integers(-2**62, 2**62, 300)))
    codes = np.minimum(rng.zipf(1.4, 4000), 299) * (rng.random(4000) > 0.1)
    counts = Counter(tuple(codes[i:i + k].tolist()) for k in range(2, 6) for i in range(len(codes) - k + 1) if codes[i:i + k].all())
    chosen = list(counts)[::3]
    phrases = np.zeros((len(chosen), 5), np.int64)
    for row, phrase in zip(phrases, chosen):
        row[:len(phrase)] = symbols[list(phrase)]
    assert Trie(phrases).count(symbols, codes).tolist() == [counts[p] for p in chosen]


@pytest.mark.parametrize("most", [1 << 20, 300])
def test_tasks_hand_on_common_phrases_once_and_leave_out_rare_ones(most):
    import pyarrow as pa

    from orbitlens.llm.collocations import _PLACES, _added_up, _without_rare

    rng, spare = random.Random(2), 3
    # 50 slices share 40 common phrases and have 60 others each, most of them found nowhere else.
    slices = [{**{(i, i + 1, 0, 0, 0): rng.randrange(1, 9) for i in range(1, 41)},
               **{(rng.randrange(100, 200), rng.randrange(100, 200), 7, 0, 0): 1 for _ in range(60)}} for _ in range(50)]
    batches = (pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in zip(*found)), pa.array(found.values(), pa.int64())],
                                          [*_PLACES, "n"]) for found in slices)
    rows = [tuple(r.values()) for b in _added_up(_without_rare(batches, spare), most) for r in b.to_pylist()]
    total, got = sum(map(Counter, slices), Counter()), Counter()
    for *phrase, n in rows:
        got[tuple(phrase)] += n
    assert all(n - spare <= got[phrase] <= n for phrase, n in total.items()) and got.keys() <= total.keys()
    assert sum(r[0] <= 40 for r in rows) == 40
    assert len(rows) < sum(map(len, slices)) / 2
    assert {phrase for phrase, n in total.items() if n > spare} <= got.keys()


@pytest.mark.parametrize("least, size", [(8, 300), (40, 2000)])
def test_collocations_match_brute_force(spark, least, size):
    rng = random.Random(9)
    phrases = ["New York city", "as well as", "in the", "Straße frei", "a b c d e f"]
    rows = [("odd", None, None), ("", "en", None), ("x", None, None)]
    for i in range(size):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(rng.randrange(30))]
        rows.append(("".join(p + rng.choice([" ", " ", "\t", ", ", ".\n", "  "]) for p in parts), rng.choice(["en", "de", None]), i))
    top, counts, total, expected = 40, defaultdict(Counter), Counter(), []
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and often[p[i:j]] <= a}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, cut = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                     for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    got = collocations(spark.createDataFrame(rows, "text string, lang string, n int"), top, least).collect()
    assert len(expected) > 40 and sorted(map(tuple, got)) == sorted(expected)


def test_cut_texts_keep_their_own_replacement_characters(spark):
    from orbitlens.llm import repeats

    passage = "é" + "".join(random.Random(1).choices("abcdefghij ", k=150)) + "ü"
    # The second text shares only the later byte of its first letter with the passage, so that letter is cut in two.
    rows = [(1, f"first {passage} end"), (2, f"caf� au lait ©{passage[1:]} � 猫 \U0001f408 end")]
    got = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1]
    assert got[2].startswith("caf� au lait ") and got[2].endswith("� 猫 \U0001f408 end") and got[2].count("�") == 2


def test_licence_texts_load_from_a_zip_file(tmp_path):
    import os
    import shutil
    import subprocess
    import sys

    import orbitlens
    from orbitlens.llm.license_templates import license_templates

    package = os.path.dirname(orbitlens.__file__)
    archive = shutil.make_archive(str(tmp_path / "library"), "zip", os.path.dirname(package), "orbitlens")
    code = "from orbitlens.llm import license_templates as t; print(t.__file__); print(len(t.license_templates()))"
    out = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": archive}, cwd=tmp_path, check=True,
                         capture_output=True, text=True).stdout.split()
    assert archive in out[0] and int(out[1]) == len(license_templates())
