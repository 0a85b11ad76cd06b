"""Near-duplicate documents by SimHash and ball hashing.

A document's fingerprint has 64 bits, each the majority vote of the hashes of its
word shingles.  Two fingerprints link if they differ in at most three bits.  They
are found by meeting in the middle: each fingerprint emits the values around it,
and linked fingerprints share one of them.

* All values within one bit are emitted.  Two fingerprints one or two bits apart
  share such a value.
* For three bits, one of the two has an even number of set bits.  It also emits
  values two bits away, and meets the other, which goes one bit.  Of any three
  bits two lie in the same half of the fingerprint, so pairs of bits within a half
  are enough.

Where a value has a fingerprint within one bit, all that emitted it are within
three bits of that one, so they form one group and linking them to the smallest
is exact: no pairs are listed.  Values that only fingerprints two bits away share
link nothing.

Before that, fingerprints that no other resembles in either half are left out: of
two that differ in three bits, one half differs in one bit at most.

Defined results: a null or empty text has fingerprint zero and links like any
other; null ids never name a group, unless it holds no other id; equal rows get
equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlens.llm.components import connected_components
from orbitlens.session import ensure_checkpoint_dir

SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


ONE_BIT = [0] + [1 << i for i in range(64)]
TWO_BITS = [1 << i | 1 << j for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)]


def fingerprint(text: bytes, shingle: int = 3) -> int:
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    line = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(size + 1) - size - 1
    end = (start + size)[shingle - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(start.tolist(), end)], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (a signed 64-bit integer) and ``content``, a hash of the text, per document."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(2).cast(pa.binary()), b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64()), batch.column(1)],
                ["key", "fingerprint", "content"])

    source = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("content"),
                         F.col(f"`{text}`").alias("text"))
    return source.mapInArrow(take, f"key {source.schema['key'].dataType.simpleString()}, fingerprint long, content long")


def _flipped(value: Column, masks: list[int]) -> Column:
    return F.transform(F.lit([_signed(m) for m in masks]).cast("array<bigint>"), lambda m: value.bitwiseXOR(m))


def links(distinct: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within three bits; ``distinct`` has one column ``f``."""
    def half(mask: int, name: int) -> Column:
        own = F.col("f").bitwiseAND(F.lit(_signed(mask)))
        near = _flipped(own, [m for m in ONE_BIT if m & ~mask == 0])
        # Halves one bit apart differ in parity, so one of the two need only stay where it is.
        values = F.when(F.bit_count(own) % 2 == 0, F.array(own)).otherwise(near)
        return F.transform(values, lambda v: F.struct(F.lit(name).alias("half"), v.alias("v")))

    low = (1 << 32) - 1
    emitted = distinct.select("f", F.explode(F.concat(half(low, 0), half(low << 32, 1))).alias("e")).select("f", "e.*")
    shared = Window.partitionBy("half", "v")
    close = (emitted.withColumn("low", F.min("f").over(shared)).withColumn("high", F.max("f").over(shared))
             .filter("low < high").select("f").distinct())

    around = F.when(F.bit_count("f") % 2 == 0, _flipped(F.col("f"), ONE_BIT + TWO_BITS)).otherwise(
        _flipped(F.col("f"), ONE_BIT))
    ball = close.select("f", F.explode(around).alias("v"))
    shared = Window.partitionBy("v")
    near = F.bit_count(F.col("f").bitwiseXOR(F.col("v"))) <= 1
    return (ball.withColumn("b", F.min("f").over(shared)).withColumn("met", F.max(near).over(shared))
            .filter("met and f > b").select(F.col("f").alias("a"), "b").distinct())


def group_near_duplicates(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``fingerprints`` with ``component``, the smallest fingerprint each one reaches, and ``component_id``, the smallest key."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min("key").alias("least")).checkpoint()
    roots = connected_components(links(distinct.select("f")))
    rooted = distinct.join(roots, distinct.f == roots.node, "left").select(
        "f", "least", F.coalesce("root", "f").alias("component"))
    named = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "component").select("f", "component", "component_id")
    return marked.join(groups, marked.fingerprint == groups.f).drop("f")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest key, with its columns as they were."""
    grouped = group_near_duplicates(docs, shingle, key, text)
    chosen = grouped.groupBy("component").agg(F.min(F.struct(F.col("key").isNull(), "key", "content")).alias("c")).select(
        F.col("c.key").alias("_key"), F.col("c.content").alias("_content"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.col(f"`{key}`").alias("_own_key"), F.xxhash64(F.col(f"`{text}`")).alias("_own_content"))
    same = rows._own_key.eqNullSafe(chosen._key) & (rows._own_content == chosen._content)
    return rows.join(chosen, same).dropDuplicates(["_own_key", "_own_content"]).select("_row.*")
