"""Find licence notices in documents by their likeness to templates.

Text and templates are compared as words in lower case.  A stretch of a document
matches if the Dice coefficient of its word pairs and a template's is at least
``least``.  Every stretch counts, whatever stands in it or next to it: the best
match of a text is taken first, then the best of what it leaves free, and so on.
Stretches that hold too few of a template's pairs for that are not compared.
Full licence texts quote notices, so notices are looked for in what they leave free.

Defined results: a null or empty text, or one without a match, has an empty list;
equal rows get equal results; other columns pass through.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.llm.decontamination import Words, slices
from orbitlens.llm.license_templates import license_templates

_SLICE_BYTES = 2 << 20
#: Templates of so many word pairs are full texts, shorter ones notices.
_FULL_TEXT = 90

#: Licence texts and notices with their SPDX identifiers.
TEMPLATES = license_templates()


class Hits:
    """Where the word pairs of one template stand in some texts.

    ``at`` holds their places in order.  A stretch from hit i on counts hit j if
    ``earlier[j] < i``: the template has the pair as often as the stretch up to there.
    """

    def __init__(self, name: str, size: int, at: np.ndarray, pair: np.ndarray, wanted: np.ndarray):
        self.name, self.size, self.at, self.pair, self.wanted = name, size, at, pair, wanted

    @cached_property
    def earlier(self) -> np.ndarray:
        order = np.argsort(self.pair, kind="stable")
        rank = np.arange(len(order)) - self.wanted[order]
        same = (rank >= 0) & (self.pair[order[np.maximum(rank, 0)]] == self.pair[order])
        out = np.full(len(order), -1)
        out[order[same]] = order[rank[same]]
        return out

    def ranges(self, text: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """First and last hits of ranges, no wider than the template, where a match may start."""
        # Dice is 2 i / (length + size) with i pairs shared, and i is neither above the length nor above the size.
        fewest = max(int(np.ceil(least * self.size / (2 - least) - 1e-9)), 1)
        if len(self.at) < fewest:
            return
        first, last = self.at[:len(self.at) - fewest + 1], self.at[fewest - 1:]
        starts = np.flatnonzero((last - first < self.longest(least)) & (text[first] == text[last]))
        if len(starts):
            part = self.at[starts] // self.size
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(text[self.at[starts]]) != 0)) + 1
            yield from zip(starts[np.append(0, cuts)].tolist(), starts[np.append(cuts - 1, len(starts) - 1)].tolist())

    def longest(self, least: float) -> int:
        return int(self.size * (2 - least) / least + 1e-9)

    def scores(self, first: int, stop: int) -> np.ndarray:
        """The Dice coefficients of the stretches from hit ``first`` to each hit up to place ``stop``."""
        last = int(np.searchsorted(self.at, stop))
        shared = np.cumsum(self.earlier[first:last] < first)
        return 2 * shared / (self.at[first:last] - self.at[first] + 1 + self.size)


def best_matches(ranges: list[tuple[Hits, int, int]], stop: int, least: float) -> list[tuple[int, int, float, str]]:
    """First and last pair, score and licence of the matches in one text, whose pairs end before ``stop``.

    A range of starts waits under the highest score that it may hold and is halved
    when its turn comes, so that most starts are never compared.
    """
    # Of equal scores the longest match counts, so ranges are looked into before a match is taken.
    queue = [(hits.size < _FULL_TEXT, -1.0, -stop, 0, i, first, last, -1) for i, (hits, first, last) in enumerate(ranges)]
    heapify(queue)
    taken: list[tuple[int, int, float, str]] = []
    while queue:
        notice, bound, _, _, i, first, last, end = heappop(queue)
        hits = ranges[i][0]
        at = hits.at
        after = bisect(taken, (int(at[first]), stop))
        # Matches share no word, and a pair reaches into the next word.
        begin = taken[after - 1][1] + 2 if after else 0
        free = taken[after][0] - 1 if after < len(taken) else stop
        if not begin <= at[first] < free:
            first = max(first + 1, int(np.searchsorted(at, begin)))
            if first <= last:
                heappush(queue, (notice, bound, -stop, 0, i, first, last, -1))
            continue
        if 0 <= end < free:
            taken.insert(after, (int(at[first]), end, -bound, hits.name))
            continue
        if at[last] >= free:
            cut = int(np.searchsorted(at, free))
            heappush(queue, (notice, bound, -stop, 0, i, cut, last, -1))
            last = cut - 1
        scores = hits.scores(first, min(free, int(at[last]) + hits.longest(least)))
        best = int(scores.argmax())
        if scores[best] >= least:
            end = int(at[first + best])
            heappush(queue, (notice, -float(scores[best]), int(at[first]) - end, int(at[first]), i, first, first, end))
        middle = (first + 1 + last) // 2
        for a, b in ((first + 1, middle), (middle + 1, last)):
            if a <= b:
                # A later start shares no more pairs; only its stretch is shorter, by the distance at most.
                most = float(scores[best]) * (1 + (at[b] - at[first]) * (2 - least) / (2 * hits.size)) + 1e-9
                if most >= least:
                    heappush(queue, (notice, max(bound, -most), -stop, 0, i, a, b, -1))
    return taken


def find_licenses(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                  least: float = 0.8) -> DataFrame:
    """Adds ``licenses``: an array of (license, score, start, end) in bytes, the best matches that don't overlap, in text order."""
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    source = docs.select(row, F.col(f"`{text}`").alias("text"))
    match = pa.struct([("license", pa.string()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    pairs_of = [Words(pa.array([notice])).window_hashes(2) for _, notice in templates]
    every = np.unique(np.concatenate(pairs_of))
    wanted = np.stack([np.bincount(np.searchsorted(every, own), minlength=len(every)) for own in pairs_of]).astype(np.int16)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, _SLICE_BYTES)):
            words = Words(batch.column(1))
            pairs = words.window_hashes(2)
            pair = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
            places = np.flatnonzero((every[pair] == pairs) & (words.text[1:] == words.text[:-1]))
            pair = pair[places]
            ranges: dict[int, list[tuple[Hits, int, int]]] = {}
            for (name, _), counts in zip(templates, wanted):
                count = counts[pair]
                own = np.flatnonzero(count)
                hits = Hits(name, int(counts.sum()), places[own], pair[own], count[own])
                for first, last in hits.ranges(words.text, least):
                    ranges.setdefault(int(words.text[hits.at[first]]), []).append((hits, first, last))
            stops = np.cumsum(words.counts) - 1
            found = [[{"license": name, "score": score, "start": int(words.starts[a] - words.base[i]),
                       "end": int(words.ends[b + 1] - words.base[i])}
                      for a, b, score, name in best_matches(ranges[i], int(stops[i]), least)] if i in ranges else []
                     for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(match))],
                                             ["row", "text", "licenses"])

    out = source.mapInArrow(scan, f"row {source.schema['row'].dataType.simpleString()}, text string, "
                                  "licenses array<struct<license:string,score:double,start:bigint,end:bigint>>")
    return out.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns], "licenses")
