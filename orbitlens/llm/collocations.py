"""Collocations: phrases of a language whose words occur together far more often than apart.

A phrase can only be frequent if all phrases inside it are.  Candidates are
searched in that order: pairs of frequent words, then longer phrases made of
frequent pairs.  Sets of frequent words and pairs are known to tasks by a bitmap
of fixed size, which may let others pass but stops none of them.  A phrase that is
rare in every task's share of the texts is rare in all, so tasks add up what they
find and keep rare phrases to themselves.  Candidates are then dealt to tries of
bounded size.  Each trie is broadcast, finds its phrases
at all places of the texts at once, and the counts of all tasks are added up.

Texts are cut at punctuation and line ends, and phrases never cross a cut.  The
texts are read once and kept as word numbers, with the distinct words beside them.

Defined results: a null text counts as empty and a null language as ``und``;
equal rows count each; columns other than the two named are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlens.llm.tries import Trie
from orbitlens.llm.words import slices, split_words
from orbitlens.session import ensure_checkpoint_dir, fresh_dir

LONGEST = 5
_CUTS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_BITS = 24
_PHRASES_PER_TRIE = 1 << 20
_PHRASES_HELD = 1 << 20
_COUNTERS = 1 << 26
_ROW = 64
_PLACES = [f"w{i}" for i in range(LONGEST)]


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, 8 << 20):
        texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        cut = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(
            (data or pa.py_buffer(b"")).to_pybytes().translate(_CUTS))], offset=texts.offset)
        # No word holds a full stop, so it marks the cuts.
        end, none = pa.scalar(".", pa.large_string()), pa.scalar("", pa.large_string())
        marked = pc.replace_substring(pc.binary_join_element_wise(cut, none, end), ".", " . ")
        numbers, bounds, words = split_words(marked)
        known = pc.fill_null(batch.column(0), "und").dictionary_encode()
        langs, words = known.dictionary.to_pylist(), words.to_pylist()
        lang = np.repeat(known.indices.to_numpy(zero_copy_only=False), np.diff(bounds))
        codes, pairs = pd.factorize(np.append(-1, lang.astype(np.int64) * len(words) + numbers))
        distinct = [(langs[p // len(words)], words[p % len(words)]) for p in pairs[1:].tolist()]
        symbols = np.array([0] + [0 if w == "." else xxhash.xxh64_intdigest(f"{l}\0{w}") for l, w in distinct],
                           np.uint64).view(np.int64)
        count = np.bincount(codes, minlength=len(symbols))
        yield pa.RecordBatch.from_arrays(
            [pa.array([codes[1:].astype(np.int32).tobytes()], pa.large_binary()).cast(pa.binary()),
             pa.ListArray.from_arrays([0, len(symbols)], pa.StructArray.from_arrays(
                 [pa.array([None] + [d[0] for d in distinct], pa.string()), pa.array([None] + [d[1] for d in distinct], pa.string()),
                  pa.array(symbols), pa.array(count)], ["lang", "word", "symbol", "n"]))], ["codes", "words"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct symbols and the word numbers of each slice."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(1)[i].values.to_numpy(), np.frombuffer(batch.column(0)[i].as_py(), np.int32)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the one column ``h``, by its lowest bits; 2 MB whatever the number of values."""
    rows = (hashes.groupBy(F.expr(f"shiftright(h, 6) & {(1 << _BITS - 6) - 1}").cast("int").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(h & 63 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(1 << _BITS - 6, np.int64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def _in(bitmap: np.ndarray, h: np.ndarray) -> np.ndarray:
    return (bitmap[h >> 6 & len(bitmap) - 1] >> (h & 63) & 1).astype(bool)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """40 bits for two symbols in a row; another pair with the same bits only adds to the count."""
    return (first ^ second << 1) & (1 << 40) - 1


def _safe_places(symbols: np.ndarray, codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """True where a frequent word is followed by another one."""
    safe = ((symbols != 0) & _in(frequent, symbols))[codes]
    return safe[:-1] & safe[1:]


def _frequent_pairs(coded: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """Hashes ``h`` of the pairs of frequent words that may occur ``least`` times."""
    known = coded.sparkSession.sparkContext.broadcast(frequent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, codes in _texts(batches):
            place = np.flatnonzero(_safe_places(symbols, codes, known.value))
            numbers, distinct = pd.factorize(codes[place].astype(np.int64) << 32 | codes[place + 1])
            h = _pair_hash(symbols[distinct >> 32], symbols[distinct & (1 << 32) - 1])
            yield pa.RecordBatch.from_arrays([pa.array(h), pa.array(np.bincount(numbers, minlength=len(h)))], ["h", "n"])

    found = coded.select("codes", "words.symbol").mapInArrow(find, "h long, n long")
    return found.groupBy("h").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("h")


def _linked_phrases(symbols: np.ndarray, codes: np.ndarray, frequent: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct phrases of two words or more of a slice, all of frequent pairs, and their counts; a batch per length."""
    linked = _safe_places(symbols, codes, frequent)
    linked[linked] = _in(pairs, _pair_hash(symbols[codes[:-1][linked]], symbols[codes[1:][linked]]))
    place, size = np.flatnonzero(linked), 2
    phrase = codes[place].astype(np.int64)
    while len(place):
        # Equal phrases have equal numbers of their start and equal last words.
        phrase, distinct = pd.factorize(phrase << 32 | codes[place + size - 1])
        first = np.empty(len(distinct), np.int64)
        first[phrase] = place
        columns = [symbols[codes[first + i]] if i < size else np.zeros(len(first), np.int64) for i in range(LONGEST)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.bincount(phrase))], [*_PLACES, "n"])
        if size == LONGEST:
            break
        on = place + size - 1 < len(linked)
        on[on] = linked[place[on] + size - 1]
        place, phrase, size = place[on], phrase[on], size + 1


def _without_rare(found: Iterator[pa.RecordBatch], spare: int) -> Iterator[pa.RecordBatch]:
    """What is found, less at most the first ``spare`` occurrences of each phrase.

    Phrases share counters by hash, so others may let a rare phrase pass but never stop a common one.
    """
    seen = np.zeros(_COUNTERS, np.uint8)
    for batch in found:
        *words, n = [c.to_numpy() for c in batch.columns]
        h = words[0]
        for word in words[1:]:
            h = h * 0x5851F42D4C957F2D + word
        shared, counters = pd.factorize(h & _COUNTERS - 1)
        count = np.minimum(seen[counters] + np.bincount(shared, n), 255)
        seen[counters] = count
        yield batch.filter(pa.array(count[shared] > spare))


def _added_up(found: Iterator[pa.RecordBatch], most: int = _PHRASES_HELD) -> Iterator[pa.RecordBatch]:
    """Sums of the counts of equal phrases.

    About ``most`` phrases are held.  When they are more, the rarer half is handed on; common ones stay, to be handed on once.
    """
    held, size = [], 0

    def total() -> tuple[pa.Table, np.ndarray]:
        sums = pa.Table.from_batches(held).group_by(_PLACES, use_threads=False).aggregate([("n", "sum")])
        return sums.select([*_PLACES, "n_sum"]).rename_columns([*_PLACES, "n"]), sums["n_sum"].to_numpy()

    for batch in found:
        held.append(batch)
        size += len(batch)
        if size > most:
            phrases, n = total()
            if len(n) > most // 2:
                few = n <= np.median(n)
                yield from phrases.filter(pa.array(few)).to_batches()
                phrases = phrases.filter(pa.array(~few))
            held, size = phrases.to_batches(), len(phrases)
    if held:
        yield from total()[0].to_batches()


def _candidates(coded: DataFrame, frequent: np.ndarray, pairs: np.ndarray, least: int) -> DataFrame:
    """Phrases of two words or more, all of frequent pairs: each that occurs ``least`` times, and none that occurs less than half as often."""
    context = coded.sparkSession.sparkContext
    known, parts = context.broadcast((frequent, pairs)), context.defaultParallelism
    # All tasks together leave out at most half of ``least`` occurrences of a phrase.
    spare = min(least // (2 * parts), 254)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (batch for text in _texts(batches) for batch in _linked_phrases(*text, *known.value))
        return _added_up(_without_rare(found, spare) if spare else found)

    found = coded.select("codes", "words.symbol").coalesce(parts).mapInArrow(find, ", ".join(f"{c} long" for c in [*_PLACES, "n"]))
    return found.groupBy(_PLACES).agg(F.sum("n").alias("n")).filter(F.col("n") >= least - parts * spare).select(_PLACES)


def _counted(coded: DataFrame, phrases: np.ndarray) -> DataFrame:
    """The number of occurrences of each of these phrases.

    Tasks hand on their counts in rows of ``_ROW`` phrases, so that the sums
    over all tasks need one key for many phrases.
    """
    trie = coded.sparkSession.sparkContext.broadcast(Trie(phrases))
    sums = [f"n{i}" for i in range(_ROW)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(trie.value.count(*text) for text in _texts(batches))
        if np.ndim(total):
            rows = np.append(total, np.zeros(-len(total) % _ROW, np.int64)).reshape(-1, _ROW)
            some = np.flatnonzero(rows.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, rows[some].T.copy())], ["row", *sums])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, *counts = [c.to_numpy() for c in batch.columns]
            at = (row[:, None] * _ROW + np.arange(_ROW)).ravel()
            n = np.stack(counts, axis=1).ravel() if len(row) else at
            at, n = at[n > 0], n[n > 0]
            yield pa.RecordBatch.from_arrays([*map(pa.array, trie.value.phrases[at].T.copy()), pa.array(n)], [*_PLACES, "n"])

    found = coded.select("codes", "words.symbol").mapInArrow(count, ", ".join(f"{c} long" for c in ["row", *sums]))
    total = found.groupBy("row").agg(*[F.sum(c).alias(c) for c in sums])
    return total.mapInArrow(name, ", ".join(f"{c} long" for c in [*_PLACES, "n"]))


def frequent_phrases(docs: DataFrame, least: int = 100, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur ``least`` times in a language, and all words.

    The first table has ``phrase``, an array of word symbols, and ``n``; the second
    has ``symbol``, ``lang``, ``word`` and ``n``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = fresh_dir(docs.sparkSession, "word-numbers")
    docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).mapInArrow(
        _code, "codes binary, words array<struct<lang:string,word:string,symbol:long,n:long>>").write.option(
        "compression", "zstd").parquet(folder)
    coded = docs.sparkSession.read.parquet(folder)
    words = (coded.select(F.explode("words").alias("w")).select("w.*").filter("symbol != 0")
             .groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n")).checkpoint())
    single = words.filter(F.col("n") >= least)
    frequent = _bitmap(single.select(F.col("symbol").alias("h")))
    candidates = _candidates(coded, frequent, _bitmap(_frequent_pairs(coded, frequent, least)), least).checkpoint()
    tries = -(-candidates.count() * 5 // (4 * _PHRASES_PER_TRIE))
    phrases = single.select(F.array("symbol").alias("phrase"), "n")
    for part in range(tries):
        own = candidates.filter(F.pmod(F.xxhash64(*_PLACES), F.lit(tries)) == part).toPandas().to_numpy(np.int64)
        counts = _counted(coded, own) if len(own) else None
        if counts is not None:
            phrases = phrases.union(counts.filter(F.col("n") >= least).select(
                F.filter(F.array(_PLACES), lambda w: w != 0).alias("phrase"), "n").checkpoint())
    return phrases, words


def collocation_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 times the occurrences of the phrase over those expected if its parts were independent, rounded down, exact."""
    wide = [c.cast("decimal(19,0)") for c in (a, n, left, right)]
    return F.call_function("div", (wide[0] * 1000).cast("decimal(19,0)") * wide[1], wide[2] * wide[3])


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to five words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase scores by its weakest cut in two: ``l`` and ``r`` count its parts, ``a``
    the phrase, ``n`` all words of the language.  A phrase that never occurs but
    inside a longer frequent one is left out.
    """
    phrases, words = frequent_phrases(docs, least, text, lang)
    size = F.size("phrase")
    longer = phrases.filter(size > 1)
    # What occurs in a longer phrase only also does so in one that is a word longer.
    inner = F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))
    within = longer.filter(size > 2).select(F.explode(inner).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("most"))
    free = longer.join(within, "phrase", "left").filter("most is null or most < n").select("phrase", F.col("n").alias("a"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    of_lang = words.select(F.col("symbol").alias("first"), "lang")
    cut = (free.join(of_lang, F.col("phrase")[0] == F.col("first")).join(totals, "lang")
           .select("lang", "phrase", "a", "n", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut"))
           .withColumn("left", F.expr("slice(phrase, 1, cut)")).withColumn("right", F.expr("slice(phrase, cut + 1, size(phrase))")))
    scored = (cut.join(phrases.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
              .join(phrases.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
              .withColumn("score", collocation_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    named = (scored.select("*", F.posexplode("phrase").alias("at", "symbol")).join(words.select("symbol", "word"), "symbol")
             .groupBy("lang", "phrase", "a", "n", "worst")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text")))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "text")
    return (named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), F.col("text").alias("phrase"), "a", "worst.l", "worst.r", "n", "worst.score"))
