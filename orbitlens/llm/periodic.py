"""Periodic runs: stretches of words that repeat with a fixed period, such as loops of generated text.

A run is a stretch whose words equal those one period before, with the smallest
such period, which no neighbouring word extends.  A run of ``min_repeats``
periods contains a word at a multiple of ``min_repeats - 1`` periods that equals
the word one period on.  So for each period only those places are candidates,
which is a harmonic sum over the periods.  A grammar (``grammar``) then tells
exactly how far each candidate reaches to both sides.

Texts share a grammar in slices of some megabytes.  A longer text has one of its
own and takes about 100 bytes of memory a word.

Defined results: a null text counts as empty and has no run; equal rows get equal
results; columns other than the two named are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.llm.grammar import Grammar
from orbitlens.llm.words import slices, split_words

_CANDIDATES = 1 << 20


def _candidates(size: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of all candidates, some at a time."""
    periods = size // repeats
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = -(-(size[text] - period) // (period * (repeats - 1)))
    ends, first = np.cumsum(places), 0
    while first < len(text):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _CANDIDATES, side="right")))
        part = np.repeat(np.arange(first, last), places[first:last])
        number = np.arange(len(part)) + before - (ends - places)[part]
        yield text[part], number * period[part] * (repeats - 1), period[part]
        first = last


def runs_of(numbers: np.ndarray, bounds: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows of text, start, length and period, in order of text, start and period.

    ``numbers`` are the words of all texts in a row and ``bounds`` the texts' bounds in them.
    """
    size = np.diff(bounds)
    # A symbol of its own before each text and after the last keeps texts apart.
    marks = int(numbers.max(initial=0)) + 1 + np.arange(len(bounds))
    sequence = np.insert(numbers.astype(np.int64), bounds, marks)
    offset = bounds[:-1] + np.arange(1, len(bounds))
    grammar, found = Grammar(sequence), [np.empty((0, 4), np.int64)]
    for text, place, period in _candidates(np.where(size < min_length, 0, size), min_repeats):
        x = offset[text] + place
        equal = sequence[x] == sequence[x + period]
        text, x, period = text[equal], x[equal], period[equal]
        before = grammar.extend(x - 1, x + period - 1, -1)
        length = before + period + grammar.extend(x, x + period)
        long = length >= np.maximum(min_length, min_repeats * period)
        found.append(np.unique(np.stack([text, x - before - offset[text], length, period], axis=1)[long], axis=0))
    rows = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period find the same stretch again; the smallest comes first.
    rows = rows[np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[:len(rows)]]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def find_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` lists start, length and period, counted in words.  ``strongest`` is
    the run with the most periods, the first of equals, or null.  ``collapsed`` is
    the text, words joined by one space, with a single period left of each run.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            numbers, bounds, words = split_words(batch.column(1))
            rows = runs_of(numbers, bounds, min_length, min_repeats)
            owner, start, length, period = rows.T
            fields = [pa.array(x) for x in (start, length, period)]
            runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            own = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            order = np.lexsort((period, start, -(length % period / period), -(length // period), owner))
            best = pa.array(order[np.minimum(own[:-1], max(len(order) - 1, 0))] if len(order) else own[:-1],
                            mask=own[:-1] == own[1:])
            again = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(again, bounds[owner] + start + period, 1)
            np.add.at(again, bounds[owner] + start + length, -1)
            kept = np.cumsum(again)[:-1] == 0
            left = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(kept))[bounds], words.take(pa.array(numbers[kept])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(own.astype(np.int32), runs),
                 runs.take(best), pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                ["key", "n_words", "runs", "strongest", "collapsed"])

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    run = "struct<start:long,length:long,period:long>"
    return source.mapInArrow(find, f"key {source.schema['key'].dataType.simpleString()}, n_words long, "
                                   f"runs array<{run}>, strongest {run}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs per document, the strongest one, and digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return find_runs(docs).select(
        F.col("key").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda s: F.concat(s, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
