"""Find benchmark passages in training documents.

A benchmark item is known by its windows of ten words.  The windows of the whole
benchmark form a hash set that is broadcast; each document's word windows are
hashed as numpy arrays and looked up in it, and every hit is then compared word
for word.  A benchmark whose windows exceed ``block_windows`` is taken in blocks.  Each
is broadcast for a pass of its own, whose result is written before the next block
is fetched, so only one block is in memory at a time and the result is the same.

Defined results: a null or empty text has no words and is clean; an item without
words has no windows; an item without an id is found like any other but not
listed; items that share an id count once; equal rows get equal results; columns
beside the text pass through as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.session import ensure_checkpoint_dir

WINDOW = 10
_SLICE_BYTES = 2 << 20
_FACTOR, _MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Bytes of words, in lower case: digits, letters and everything beyond ASCII.  All others are 0.
_WORD_BYTE = np.zeros(256, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _WORD_BYTE[_low:_high] = np.arange(_low, _high)
_WORD_BYTE[0x41:0x5B] = np.arange(0x61, 0x7B)


class Words:
    """The words of consecutive texts: their bytes in lower case, bounds, text numbers and hashes."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
        bounds = offsets - offsets[0]
        self.bytes = _WORD_BYTE[raw]
        inside = self.bytes != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        # A text ends its last word and begins a new one.
        edges = bounds[(bounds > 0) & (bounds < len(raw))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.text = np.searchsorted(bounds, self.starts, side="right") - 1
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.base = bounds
        size = self.ends - self.starts
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(size.max(initial=1)), _FACTOR))
            place = np.flatnonzero(inside) - np.repeat(self.starts, size)
            parts = self.bytes[inside] * powers[place]
            begins = np.cumsum(size) - size
            self.hashes = np.add.reduceat(parts, begins) if len(size) else np.empty(0, np.uint64)
            self.hashes = (self.hashes ^ self.hashes >> np.uint64(31)) * _MIX

    def window_hashes(self, size: int) -> np.ndarray:
        """A hash per word for the window that starts there, as if the texts were one."""
        count = max(len(self.hashes) - size + 1, 0)
        return window_hash([self.hashes[k:k + count] for k in range(size)])

    def window(self, at: int, size: int) -> bytes:
        return b" ".join(self.bytes[self.starts[i]:self.ends[i]].tobytes() for i in range(at, at + size))


def window_hash(words) -> np.ndarray:
    """Hashes of windows from the hashes of their first words, second words and so on."""
    out = np.zeros(len(words[0]), np.uint64)
    with np.errstate(over="ignore"):
        for own in words:
            out = (out + own) * _STEP
            out ^= out >> np.uint64(29)
    return out


def benchmark_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every distinct window with the ids (as strings) of the items that hold it; null ids are left out of them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(1))
            begins = np.cumsum(words.counts) - words.counts
            rows = [(int(min(n, window)), words.window(at, int(min(n, window))), i)
                    for i, (n, first) in enumerate(zip(words.counts, begins)) if n
                    for at in range(first, first + max(n - window, 0) + 1)]
            size, content, item = (list(c) for c in zip(*rows)) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(size, pa.int32()), pa.array(content, pa.binary()),
                                              batch.column(0).take(pa.array(item, pa.int64()))], ["size", "window", "item"])

    return (benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
            .mapInArrow(cut, "size int, window binary, item string")
            .groupBy("window", "size").agg(F.collect_set("item").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_windows: int = 200_000) -> DataFrame:
    """Adds a struct ``found`` to each document.

    Fields: ``n_words``; ``runs``, the maximal runs of hit words as (first, last)
    word numbers with the (start, end) bytes they span; ``n_hit``, the words in
    them; and ``items``, the ids of the items found, sorted as strings.
    """
    scanned = _scan(docs, benchmark, text, item_key, item_text, window, block_windows)
    return scanned.select(*_columns(docs, text), "found")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no window of any benchmark item, with their columns as they were."""
    return _scan(docs, benchmark, text).filter("found.n_hit = 0").select(*_columns(docs, text))


def _columns(docs: DataFrame, text: str) -> list[Column]:
    return [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]


def _scan(docs: DataFrame, benchmark: DataFrame, text: str, item_key: str = "item_id", item_text: str = "text",
          window: int = WINDOW, block_windows: int = 200_000) -> DataFrame:
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    windows = benchmark_windows(benchmark, item_key, item_text, window).checkpoint()
    blocks = -(-windows.count() // block_windows) or 1
    run = T.StructType([T.StructField(n, T.LongType()) for n in ("first", "last", "start", "end")])
    found = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                          T.StructField("runs", T.ArrayType(run)), T.StructField("items", T.ArrayType(T.StringType()))])
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    out = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(f"`{text}`").alias("text"),
                      F.lit(None).cast(found).alias("found"))
    for block in range(blocks):
        part = windows.filter(F.pmod(F.hash("window"), F.lit(blocks)) == block).collect() if blocks > 1 else windows.collect()
        known = spark.sparkContext.broadcast(
            ({bytes(r.window): r.items for r in part}, sorted({r.size for r in part})))
        out = out.mapInArrow(_scanner(known), out.schema)
        if block + 1 < blocks:
            out = out.checkpoint()
            known.unpersist()
    return out


def _scanner(known):
    table = []

    def lookup():
        if not table:
            windows, sizes = known.value
            by_size = {}
            for size in sizes:
                own = [w for w in windows if w.count(b" ") == size - 1]
                hashes = Words(pa.array(own, pa.binary())).hashes.reshape(len(own), size)
                by_size[size] = np.unique(window_hash(hashes.T))
            table.append((windows, by_size))
        return table[0]

    def scan_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, by_size = lookup()
        words = Words(batch.column(1))
        change = np.zeros(len(words.starts) + 1, np.int64)
        begins = np.cumsum(words.counts) - words.counts
        items: dict[int, set[str]] = {}
        for i, before in enumerate(batch.column(2)):
            if before.is_valid and before["n_hit"].as_py():
                items[i] = set(before["items"].as_py())
                for r in before["runs"].as_py():
                    change[begins[i] + r["first"]] += 1
                    change[begins[i] + r["last"] + 1] -= 1
        for size, hashes in by_size.items():
            got = words.window_hashes(size)
            near = np.minimum(np.searchsorted(hashes, got), len(hashes) - 1)
            hits = np.flatnonzero(hashes[near] == got)
            hits = hits[words.text[hits] == words.text[hits + size - 1]]
            for at in hits.tolist():
                holders = windows.get(words.window(at, size))
                if holders is not None:
                    change[at] += 1
                    change[at + size] -= 1
                    items.setdefault(int(words.text[at]), set()).update(holders)
        hit = np.cumsum(change[:-1]) > 0
        opens, closes = hit.copy(), hit.copy()
        new_text = np.flatnonzero(np.diff(words.text)) + 1
        opens[1:] &= ~hit[:-1]
        closes[:-1] &= ~hit[1:]
        opens[new_text] = hit[new_text]
        closes[new_text - 1] = hit[new_text - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        owner = words.text[first]
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (
            first - begins[owner], last - begins[owner],
            words.starts[first] - words.base[owner], words.ends[last] - words.base[owner])], ["first", "last", "start", "end"])
        bounds = np.searchsorted(owner, np.arange(len(batch.column(1)) + 1)).astype(np.int32)
        n_hit = np.bincount(words.text[hit], minlength=batch.num_rows)
        result = pa.StructArray.from_arrays(
            [pa.array(words.counts.astype(np.int64)), pa.array(n_hit.astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(bounds), runs),
             pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string()))],
            ["n_words", "n_hit", "runs", "items"])
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), result], ["row", "text", "found"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SLICE_BYTES):
                yield scan_slice(part)

    return scan


def slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts take about ``most`` bytes, at least a row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
