"""Remove long passages that the corpus holds earlier, by run-length BWT indexes.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller key, or further up in the same one.

1. Every string of ``length`` bytes is assigned to the least hash of the short
   substrings in it, its anchor.  Equal strings have equal anchors, and successive
   strings mostly share one, so texts fall into stretches of some 40 strings each.
2. Stretches meet by anchor.  Copies of a whole stretch are settled by their hash:
   all but the first go.  Each task does this for its own batch before anything is
   shuffled, so a passage that very many documents share stays a small group.
3. What differs under one anchor, or may repeat itself, is indexed.  The first copies of such stretches
   form collections of a few megabytes.  Each gets a Burrows-Wheeler transform kept
   as runs, with samples where runs end.  All stretches are streamed through the
   index from their last byte to their first; each step of the walk gives the rows
   whose suffixes match on ``length`` bytes or more, and the earliest of them.
4. An anchor in a common phrase can have more text around it than one index should
   hold.  Its strings are told apart by the hash of the whole string instead, which
   spreads them over all tasks; each batch again settles its own copies first.
5. The marked ranges are merged per document and cut out.

Defined results: a null text is empty; texts shorter than ``length`` stay whole;
null keys come first; documents with equal keys are ordered by a hash of their
text; rows equal in key and text count as one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlens.llm.decontamination import slices
from orbitlens.session import ensure_checkpoint_dir

LENGTH = 100
ANCHOR = 24
_LONGEST = 256
_SLICE_BYTES = 2 << 20
_BLOCK_BYTES = 1 << 20
_PACKED = 7
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xBF58476D1CE4E5B9], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _ODD[3]
    return x ^ x >> np.uint64(29)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16 - len(data) % 8, np.uint8)])
    out = np.empty(len(padded) - 8, np.uint64)
    for shift in range(8):
        part = out[shift::8]
        part[:] = padded[shift:shift + 8 * len(part)].view("<u8")
    return out[:len(data)]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and the bounds of the texts in them."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)), bounds - bounds[0]


def _sliding(pick, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each ``span`` successive values."""
    out, width = values, 1
    while 2 * width <= span:
        out, width = pick(out[:-width], out[width:]), 2 * width
    return pick(out[:len(out) - (span - width)], out[span - width:]) if width < span else out


def document_order(keys: pa.Array, content: pa.Array) -> np.ndarray:
    """The rank of each (key, content) pair, equal for equal pairs, null keys first."""
    table = pa.table({"key": keys, "content": content})
    order = pc.sort_indices(table, [("key", "ascending"), ("content", "ascending")], null_placement="at_start").to_numpy()
    code = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)[order]
    text = content.to_numpy(zero_copy_only=False)[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum((np.diff(code) != 0) | (np.diff(text) != 0))])[:len(order)]
    return rank


def _substrings(data: np.ndarray) -> np.ndarray:
    """The hashes of the short substrings from each position on."""
    eight, count = _eights(data), len(data) - ANCHOR + 1
    return _mix(eight[:count] * _ODD[0] + _mix(eight[8:8 + count] * _ODD[1]) + eight[16:16 + count] * _ODD[2])


def _digests(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Hashes of whole stretches, from those of the substrings that start from ``first`` to before ``last``."""
    plain = np.concatenate([[np.uint64(0)], np.cumsum(hashes)])
    placed = np.concatenate([[np.uint64(0)], np.cumsum(hashes * np.arange(len(hashes), dtype=np.uint64))])
    content = placed[last] - placed[first] - first.astype(np.uint64) * (plain[last] - plain[first])
    return _mix(content + (plain[last] - plain[first]) * _ODD[1] + strings.astype(np.uint64))


def _later_copies(anchor: np.ndarray, hashed: np.ndarray, rank: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks what has an equal at an earlier place in the same batch."""
    order = np.lexsort((start, rank, hashed, anchor))
    same = (anchor[order][1:] == anchor[order][:-1]) & (hashed[order][1:] == hashed[order][:-1])
    group = np.concatenate([[0], np.cumsum(~same)])[:len(order)]
    leader = order[np.concatenate([[0], np.flatnonzero(~same) + 1])[:group[-1] + 1 if len(group) else 0]][group]
    copy = np.zeros(len(order), bool)
    copy[order] = (rank[order] != rank[leader]) | (start[order] != start[leader])
    return copy


def _spread(anchor: np.ndarray, copy: np.ndarray, content: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Settled copies need no meeting; their own place spreads them."""
    with np.errstate(over="ignore"):
        return np.where(copy, _mix(content.astype(np.int64).view(np.uint64) + start.astype(np.uint64) * _ODD[0]), anchor)


def stretches(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Of each stretch: anchor, content hash, text number, first byte, number of strings, may it repeat itself."""
    empty = np.empty(0, np.uint64), np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3, np.empty(0, bool)
    if len(data) < length:
        return empty
    with np.errstate(over="ignore"):
        hashes = _substrings(data)
        span = length - ANCHOR + 1
        least = _sliding(np.minimum, hashes, span)
        sizes = np.maximum(np.diff(bounds) - length + 1, 0)
        text = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[text]
        if not len(starts):
            return empty
        own = least[starts]
        fresh = np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])])
        begins = np.flatnonzero(fresh)
        # Periodic text can keep one anchor for long; such stretches are cut at fixed steps.
        fresh[(np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))) % _LONGEST == 0] = True
        begins = np.flatnonzero(fresh)
        strings = np.diff(np.append(begins, len(own)))
        first = starts[begins]
        last = first + strings + length - ANCHOR
        # Where an anchor stands twice in its stretch, the stretch can repeat itself.
        margin = np.zeros(span - 1, np.uint64)
        picked = np.flatnonzero(_sliding(np.maximum, np.concatenate([margin, least, margin]), span) == hashes)
        values, number = np.unique(hashes[picked], return_inverse=True)
        places = np.sort(number << 40 | picked)
        wanted = np.searchsorted(values, own[begins]) << 40
        twice = np.searchsorted(places, wanted | last) - np.searchsorted(places, wanted | first) > 1
        content = _digests(hashes, first, last, strings)
    return own[begins], content, text[begins], first - bounds[text[begins]], strings, twice


def _occurrences(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 2, _SLICE_BYTES)):
            anchor, hashed, text, start, strings, twice = stretches(*_bytes(batch.column(2)), length)
            rank = document_order(batch.column(0), batch.column(1))[text]
            copy = _later_copies(anchor, hashed, rank, start)
            anchor = _spread(anchor, copy, batch.column(1).to_numpy(zero_copy_only=False)[text], start)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(hashed.view(np.int64)), batch.column(0).take(at),
                 batch.column(1).take(at), pa.array(start), pa.array(strings), pa.array(copy), pa.array(twice)],
                ["anchor", "hash", "key", "content", "start", "strings", "copy", "twice"])

    return find


def _single_strings(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each string of some stretches with its hash; neighbours that are settled as copies form one range."""
        for batch in (part for whole in batches for part in slices(whole, 4, _BLOCK_BYTES)):
            data, bounds = _bytes(batch.column(4))
            sizes = np.diff(bounds) - length + 1
            owner = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = bounds[owner] + inside
            with np.errstate(over="ignore"):
                hashed = _digests(_substrings(data), first, first + length - ANCHOR + 1, np.ones(len(first)))
            anchor = batch.column(0).to_numpy().view(np.uint64)[owner]
            start = batch.column(3).to_numpy()[owner] + inside
            copy = _later_copies(anchor, hashed, document_order(batch.column(1), batch.column(2))[owner], start)
            heads = np.flatnonzero(~copy | np.concatenate([[True], ~copy[:-1] | (owner[1:] != owner[:-1])]))
            end = start[np.append(heads[1:], len(owner)) - 1] + length
            owner, start, copy = owner[heads], start[heads], copy[heads]
            anchor = _spread(anchor[heads], copy, batch.column(2).to_numpy()[owner], start)
            at = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(hashed[heads].view(np.int64)), batch.column(1).take(at),
                 batch.column(2).take(at), pa.array(start), pa.array(end), pa.array(copy)],
                ["anchor", "hash", "key", "content", "start", "end", "copy"])

    return find


class RunLengthIndex:
    """A Burrows-Wheeler transform of some texts, kept as runs of equal bytes.

    ``place`` orders the positions of the texts in the corpus.  Besides the runs,
    the index holds where the groups of rows begin whose suffixes agree on
    ``length`` bytes, and the least place in each group.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, place: np.ndarray, length: int):
        self.count = len(bounds) - 1
        # Each text is followed by an end mark that sorts before all bytes.
        sizes = np.diff(bounds) + 1
        ends = np.cumsum(sizes) - 1
        symbols = np.zeros(len(data) + self.count, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = data.astype(np.int64) + 1
        left = np.repeat(ends, sizes) - np.arange(len(symbols))
        # Sorting starts from several bytes in one integer and doubles the bytes compared each time.
        rank, known, reached = symbols, min(_PACKED, length), None
        for step in range(1, known):
            rank = rank * 257 + np.where(left >= step, np.roll(symbols, -step), 0)
        while True:
            order = np.argsort(rank)
            ordered = rank[order]
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if 2 * known > length and reached is None:
                reached, width = rank.copy(), known
            if known > sizes.max() or (reached is not None and rank.max() == len(rank) - 1):
                break
            ahead = np.where(left >= known, np.roll(rank, -known) + 1, 0)
            rank, known = rank * (len(rank) + 1) + ahead, 2 * known
        # Equal suffixes stay in the order of their texts, as if the end marks differed.
        rows = np.sort(rank << 32 | np.arange(len(rank))) & 0xFFFFFFFF
        before = np.where(np.concatenate([[True], ~inside[:-1]]), 0, np.roll(symbols, 1))[rows]
        self.run_start = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        run_size = np.diff(np.append(self.run_start, len(rows)))
        by_symbol = np.argsort(before[self.run_start], kind="stable")
        self.run_target = np.empty(len(run_size), np.int64)
        self.run_target[by_symbol] = np.cumsum(run_size[by_symbol]) - run_size[by_symbol]
        # Row numbers of half the width make the many lookups of a walk faster.
        if len(rows) < 1 << 31:
            self.run_start, self.run_target = self.run_start.astype(np.int32), self.run_target.astype(np.int32)
        whole = left[rows] >= length
        tail = np.minimum(rows + length - width, len(rows) - 1)
        alike = whole[1:] & whole[:-1] & (reached[rows][1:] == reached[rows][:-1]) & (reached[tail][1:] == reached[tail][:-1])
        self.group_start = np.flatnonzero(np.concatenate([[True], ~alike])).astype(self.run_start.dtype)
        full = np.full(len(symbols), np.iinfo(np.int64).max)
        full[inside] = place
        self.group_first = np.minimum.reduceat(full[rows], self.group_start)

    def walk(self, steps: int) -> Iterator[np.ndarray]:
        """For the texts still given back, the row of the suffix one byte longer, step by step.

        Send the numbers of the texts to go on with.
        """
        row = np.arange(self.count, dtype=self.run_start.dtype)
        for _ in range(steps):
            run = np.searchsorted(self.run_start, row, side="right") - 1
            row = self.run_target[run] + row - self.run_start[run]
            keep = yield row
            row = row[keep]

    def first_place(self, row: np.ndarray) -> np.ndarray:
        """The least place whose text agrees with the suffix of each row on ``length`` bytes."""
        return self.group_first[np.searchsorted(self.group_start, row, side="right") - 1]


def repeated_starts(data: np.ndarray, bounds: np.ndarray, place: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Marks the positions whose next ``length`` bytes also start at an earlier place in these texts."""
    marks = np.zeros(len(data), bool)
    index = RunLengthIndex(data, bounds, place, length)
    text, sizes = np.arange(index.count), np.diff(bounds)
    walk = index.walk(int(sizes.max(initial=0)))
    row = next(walk, None)
    step = 1
    while row is not None:
        live = sizes[text] >= step
        at = bounds[text + 1] - step
        if step >= length:
            seen = live & (index.first_place(row) < place[np.maximum(at, 0)])
            marks[at[seen]] = True
        text, step = text[live], step + 1
        try:
            row = walk.send(live)
        except StopIteration:
            break
    return marks


def _match(length: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Rows of whole anchors, about a block of text at a time; rows come sorted by anchor."""
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.column(4).nbytes
            if size >= _BLOCK_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                anchor = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                text = pc.binary_length(table["text"]).to_numpy().cumsum()
                edges = np.flatnonzero(np.diff(anchor)) + 1
                at = 0
                while at < whole:
                    full = edges[(edges > at) & (text[edges - 1] - (text[at - 1] if at else 0) >= _BLOCK_BYTES)]
                    end = int(min(full[0], whole)) if len(full) else whole
                    yield table.slice(at, end - at)
                    at = end
                held = table.slice(whole).to_batches()
                size = sum(b.column(4).nbytes for b in held)
        if held:
            yield pa.Table.from_batches(held)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            table = table.combine_chunks()
            _, key, content, start, text = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
            data, bounds = _bytes(text)
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.arange(len(data)) - bounds[owner] + start.to_numpy()[owner]
            marks = repeated_starts(data, bounds, document_order(key, content)[owner] << 40 | inside, length)
            edge = np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
            # No string starts in the last bytes of a stretch, so marked runs end before the next one.
            at = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays(
                [key.take(at), content.take(at), pa.array(inside[first]), pa.array(inside[last] + length)],
                ["key", "content", "start", "end"])

    return match


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ranges of each text and take them out."""
    for batch in (part for whole in batches for part in slices(whole, 1, _SLICE_BYTES)):
        spans, left = [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            body = text.as_py() or b""
            merged: list[list[int]] = []
            if ranges.is_valid:
                values = ranges.values
                for a, b in sorted(zip(values.field(0).to_pylist(), values.field(1).to_pylist())):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
            spans.append([{"start": a, "end": b} for a, b in merged])
            at = [0, *(x for span in merged for x in span), len(body)]
            left.append(b"".join(body[a:b] for a, b in zip(at[::2], at[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(spans, batch.schema.field(2).type), pa.array(left, pa.binary())],
            ["row", "text", "removed", "kept"])


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                 most_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """``row`` (the columns of ``docs`` but the text), ``text`` in bytes, ``removed`` (ranges) and ``kept`` (bytes).

    Anchors with more than ``most_bytes`` of differing text around them are not indexed but settled string by
    string; the result is the same.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    source = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(body).alias("content"), body.alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    found = source.mapInArrow(_occurrences(length), f"anchor long, hash long, key {kind}, content long, start long, "
                                                    "strings long, copy boolean, twice boolean")
    own = F.struct("key", "content", "start")
    copies = Window.partitionBy("anchor", "hash").orderBy("key", "content", "start")
    same_anchor = Window.partitionBy("anchor")
    settled = (found.withColumn("copy", F.col("copy") | ~own.eqNullSafe(F.first(own).over(copies)))
               .withColumn("differs", F.col("twice") | (F.min("hash").over(same_anchor) != F.max("hash").over(same_anchor)))
               .withColumn("common", F.sum(F.when(F.col("copy"), 0).otherwise(F.col("strings") + length - 1))
                           .over(same_anchor) > most_bytes)
               .filter("copy or differs").select("anchor", "key", "content", "start", "strings", "copy", "common").checkpoint())

    def place(columns: DataFrame) -> DataFrame:
        return columns.withColumnsRenamed({"key": "_key", "content": "_content"})

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(place(right), F.col("key").eqNullSafe(F.col("_key")) & (F.col("content") == F.col("_content")), how)

    def texts(chosen: DataFrame) -> DataFrame:
        wanted = (chosen.distinct().groupBy("key", "content")
                  .agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("parts")))
        return (joined(source, wanted, "inner")
                .select("key", "content", "text", F.explode("parts").alias("p"))
                .select("p.anchor", "key", "content", "p.start",
                        F.expr(f"substring(text, cast(p.start + 1 as int), cast(p.strings + {length - 1} as int))").alias("text")))

    matched = texts(settled.filter("not copy and not common")).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _match(length), f"key {kind}, content long, start long, end long")
    common = settled.filter("not copy and common")
    if not common.isEmpty():
        single = texts(common).mapInArrow(_single_strings(length), f"anchor long, hash long, key {kind}, content long, "
                                                                   "start long, end long, copy boolean")
        matched = matched.union(single.withColumn("copy", F.col("copy") | ~own.eqNullSafe(F.first(own).over(copies)))
                                .filter("copy").select("key", "content", "start", "end"))
    ranges = (settled.filter("copy").select("key", "content", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
              .union(matched).groupBy("key", "content").agg(F.collect_list(F.struct("start", "end")).alias("removed")))

    # Key, hash and text first: without further columns this is the shuffle that ``texts`` used, and Spark reuses it.
    others = {c: f"_{n}" for n, c in enumerate(docs.columns) if c not in (key, text)}
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(body).alias("content"), body.alias("text"),
                       *[F.col(f"`{c}`").alias(name) for c, name in others.items()])
    row = [F.col(others.get(c, "key")).alias(c) for c in docs.columns if c != text]
    out = joined(rows, ranges, "left").select(F.struct(F.lit(0).alias("_"), *row).alias("row"), "text", "removed")
    return out.mapInArrow(_cut, f"row {out.schema['row'].dataType.simpleString()}, text binary, "
                                "removed array<struct<start:bigint,end:bigint>>, kept binary")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents without repeated passages, with the columns of ``docs``.

    A character of which a part is left stays whole only if all its bytes do.
    Documents that had text and have none left go.
    """
    found = find_repeats(docs, key, text, length)
    kept = F.when(F.size("removed") == 0, F.col("text").cast("string")).otherwise(_valid(F.col("kept")))
    return (found.withColumn("_left", kept).filter((F.size("removed") == 0) | (F.btrim("_left", F.lit(" \t\r\n")) != ""))
            .select(*[F.col("_left").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]))


# In bytes read as Latin-1: a first byte without all that belong to it, and a later one without its first.
_CUT_CHARACTER = (r"[\xC2-\xDF](?![\x80-\xBF])|[\xE0-\xEF][\x80-\xBF]?(?![\x80-\xBF])|[\xF0-\xF4][\x80-\xBF]{0,2}(?![\x80-\xBF])|"
                  r"(?<![\xC2-\xF4])(?<![\xE0-\xF4][\x80-\xBF])(?<![\xF0-\xF4][\x80-\xBF]{2})[\x80-\xBF]")


def _valid(content: Column) -> Column:
    """Text from bytes, without the remains of characters that were cut."""
    whole = F.regexp_replace(F.decode(content, "ISO-8859-1"), _CUT_CHARACTER, "")
    return F.make_valid_utf8(F.encode(whole, "ISO-8859-1").cast("string"))
