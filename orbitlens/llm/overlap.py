"""Groups documents whose sets of word shingles overlap: a Jaccard join, exact and without listing pairs.

*Bringing documents together.*  Shingles are hashed, and the range of hashes is
cut into parts, half as many again as two linked sets of this size may have
differences.  Then some parts are equal in both, and of those a few come early in
any common order.  So a document only emits that many parts, those with the most
shingles first, and is left out if too few of them occur elsewhere.  Documents that share a part are
candidates for each other, and their connected components are closed under links.
Parts, unlike single shingles, don't bring documents together that only have a
common passage.

*Searching.*  Each component is a T-occurrence problem: which documents occur in
so many of the inverted lists of a document's shingles?  As in DivideSkip, the
short lists are merged, and only documents that occur in enough of them are looked
up in the long lists by binary search.  Documents that are known to be connected
are not compared again.

*Large components* are split into blocks that share one document, and searched
block by block.  What is not connected to the largest class after that is compared
with every block.

Defined results: equal sets are one node and are always linked, except empty ones:
a text without words, or null, is linked with nothing.  Rows with equal keys count
as one document.  Columns other than the two named are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.llm.components import connected_components
from orbitlens.llm.words import slices, split_words
from orbitlens.session import ensure_checkpoint_dir

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_SHINGLES_PER_TASK = 4 << 20


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * _ODD[3]
    return h ^ h >> np.uint64(29)


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; fewer words than a shingle count as one."""
    numbers, bounds, words = split_words(pc.ascii_lower(texts.cast(pa.large_string())))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)
    word = np.append(hashes[numbers] if len(numbers) else hashes[:0], np.zeros(shingle, np.uint64))
    total = np.zeros(len(numbers), np.uint64)
    for i in range(shingle):
        total = _mixed(total + word[i:i + len(numbers)] * _ODD[i % 3])
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= shingle:
            sets.append(np.unique(total[a:b - shingle + 1]))
        else:
            sets.append(np.array([xxhash.xxh64_intdigest(hashes[numbers[a:b]].tobytes())] if b > a else [], np.uint64))
    return sets


class Signatures:
    """Hashes of which two sets share ``need`` (the smaller of the two needs) if ``percent`` of their union is common."""

    def __init__(self, percent: int):
        self.percent = percent
        self.classes = [1]
        while self.classes[-1] < 1 << 40:
            self.classes.append(self.classes[-1] * 3 // 2 + 1)

    def differences(self, a: int, b: int) -> int:
        """How many shingles two linked sets of these sizes may hold apart at most."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def of(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        size = len(hashes)
        partner = size * 100 // self.percent
        if not size or not self.differences(size, partner):
            return 1, hashes[:0]
        own = int(np.searchsorted(self.classes, size, side="right")) - 1
        least, found, alone = 3, [], False
        # Larger partners may lie in the next class, and both use the parts of the larger one.
        for level in range(own, own + 1 + (partner >= self.classes[own + 1])):
            largest = self.classes[level + 1] - 1
            apart = self.differences(size, min(partner, largest))
            parts = 3 * (self.differences(largest, largest) + 1) // 2
            need = 3 if parts >= 16 else 1
            part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            content = _mixed(np.add.reduceat(hashes, first) + (part[first] + np.uint64(level << 40)) * _ODD[0])
            # Documents with a common passage rarely agree on parts of many shingles.
            content = content[np.lexsort((content, -np.diff(np.append(first, size))))]
            if len(content) - apart < need:
                # Too many empty parts: all are emitted, and two such sets meet by a single shingle.
                alone = True
            else:
                content = content[:apart + need]
            least = min(least, need)
            found.append(content)
        if alone:
            least = 1
            found.append(_mixed(hashes[:size + 1 - -(-size * self.percent // 100)] + _ODD[2]))
        return least, np.concatenate(found)


def connect(sets: list[np.ndarray], labels: np.ndarray, queries: np.ndarray, percent: int) -> np.ndarray:
    """Labels of the sets after linking each of the ``queries`` (the last ones) with all sets before it.

    Sets with equal labels count as linked already.
    """
    count, size = len(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    bounds = np.append(0, np.cumsum(size))
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    #: The inverted lists one after another: shingle times number of sets, plus the set.
    postings = np.sort(token * count + np.repeat(np.arange(count), size))
    ends = np.cumsum(np.bincount(token))
    starts, members, labels = np.append(0, ends[:-1]), postings % count, labels.copy()
    for q in queries.tolist():
        lists = token[bounds[q]:bounds[q + 1]]
        length = ends[lists] - starts[lists]
        reach = -(-int(size[q]) * percent // 100)
        longest = int(length.max(initial=1))
        if longest == 1:
            continue
        order = np.argsort(length, kind="stable")
        skipped = min(int(reach / (0.01 * np.log2(longest) + 1)), reach - 1)
        short, long = lists[order[:len(lists) - skipped]], lists[order[len(lists) - skipped:]]
        took = ends[short] - starts[short]
        at = np.repeat(starts[short] - np.append(0, np.cumsum(took)[:-1]), took) + np.arange(took.sum())
        met = np.bincount(members[at], minlength=count)
        open_ = np.flatnonzero(met[:q] >= reach - skipped)
        while True:
            open_ = open_[labels[open_] != labels[q]]
            if not len(open_):
                break
            # One of each class at a time: once it is linked, the others of its class need no look.
            _, one = np.unique(labels[open_], return_index=True)
            tried = open_[one]
            probes = long[:, None] * count + tried
            place = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            common = met[tried] + (postings[place] == probes).sum(axis=0)
            linked = tried[100 * common >= percent * (size[q] + size[tried] - common)]
            labels[np.isin(labels, labels[linked])] = labels[q]
            open_ = np.delete(open_, one)
    return labels


def _search(tasks: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links within each ``task``; rows have ``node``, ``root`` (linked already), ``asks`` and ``text``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def linked() -> pa.RecordBatch:
            known = pa.array(roots, kind).dictionary_encode().indices.to_numpy()
            asks = np.flatnonzero(asking)
            labels = connect(sets, known, asks, percent)
            _, first, of = np.unique(labels, return_index=True, return_inverse=True)
            ends = pa.array(nodes, kind)
            moved = np.flatnonzero(first[of] != np.arange(len(of)))
            return pa.RecordBatch.from_arrays([ends.take(pa.array(moved)), ends.take(pa.array(first[of][moved]))], ["a", "b"])

        task, sets, nodes, roots, asking = None, [], [], [], []
        for batch in slices(batches, 4):
            kind = batch.column(1).type
            rows = zip(batch.column(0).to_pylist(), shingle_sets(batch.column(4), shingle), *(
                batch.column(i).to_pylist() for i in (1, 2, 3)))
            for own, hashes, node, root, asks in rows:
                if own != task:
                    if len(sets) > 1:
                        yield linked()
                    task, sets, nodes, roots, asking = own, [], [], [], []
                for kept, new in ((sets, hashes), (nodes, node), (roots, root), (asking, asks)):
                    kept.append(new)
        if len(sets) > 1:
            yield linked()

    kind = tasks.schema["node"].dataType.simpleString()
    ordered = tasks.repartition("task").sortWithinPartitions("task", "asks").select(
        F.xxhash64("task").alias("task"), "node", "root", "asks", "text")
    return ordered.mapInArrow(find, f"a {kind}, b {kind}").checkpoint()


def _block(blocks: str):
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def group_by_overlap(docs: DataFrame, shingle: int = 4, percent: int = 85, key: str = "doc_id", text: str = "text",
                     task_shingles: int = _SHINGLES_PER_TASK) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to, per document.

    Two documents link if at least ``percent`` of the shingles of either are in both.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(percent)
        for batch in slices(batches, 1):
            sets = shingle_sets(batch.column(1), shingle)
            needs, found = zip(*map(signatures.of, sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(needs, pa.int64()),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32),
                                          pa.array(np.concatenate(found).view(np.int64)))],
                ["key", "n", "content", "need", "signatures"])

    marked = source.mapInArrow(take, f"key {kind}, n long, content binary, need long, signatures array<long>").checkpoint()
    distinct = marked.filter("n > 0").groupBy("content").agg(F.min("key").alias("node"))
    # Key and signatures alone, so that both uses of them share one shuffle.
    emitted = (marked.filter("size(signatures) > 0").join(distinct.select(F.col("node").alias("key")), "key", "left_semi")
               .select(F.col("key").alias("node"), F.explode("signatures").alias("s")))
    shared = emitted.groupBy("s").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").drop("last")
    needs = marked.groupBy(F.col("key").alias("node")).agg(F.max("n").alias("n"), F.min("need").alias("need"))
    met = (emitted.join(shared, "s").groupBy("node").agg(F.count("*").alias("times"), F.collect_set("hub").alias("hubs"))
           .join(needs, "node").filter("times >= need").checkpoint())
    near = connected_components(met.select(F.col("node").alias("a"), F.explode("hubs").alias("b")))
    members = met.select("node", "n").join(near, "node", "left").select("node", "n", F.coalesce("root", "node").alias("group"))
    groups = (members.groupBy("group").agg(F.min("node").alias("pivot"), F.count("*").alias("size"),
                                           F.ceil(F.sum("n") / task_shingles).cast("int").alias("blocks")).filter("size > 1"))
    members = members.join(groups, "group").checkpoint()
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.withColumn("block", F.explode(F.when(F.col("node") == F.col("pivot"), everywhere).otherwise(F.array(_block("blocks")))))
    texts = source.withColumnRenamed("key", "node")
    links = _search(placed.select(F.struct("group", "block").alias("task"), "node", F.col("node").alias("root"),
                                  F.lit(True).alias("asks")).join(texts, "node"), shingle, percent)
    roots = connected_components(links)
    large = members.filter("blocks > 1").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    if not large.isEmpty():
        classes = large.groupBy("group", "root").agg(F.count("*").alias("size")).groupBy("group").agg(F.max_by("root", "size").alias("main"))
        large = large.join(classes, "group").checkpoint()
        rest = large.filter("root != main")
        asking = rest.groupBy("group").agg(F.ceil(F.sum("n") / task_shingles).cast("int").alias("parts"))
        rest, known = rest.join(asking, "group"), large.join(asking, "group")
        task = F.struct("group", "block", "part").alias("task")
        pairs = (known.withColumn("block", _block("blocks")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select(task, "node", "root", F.lit(False).alias("asks"))
                 .union(rest.withColumn("block", F.explode(everywhere)).withColumn("part", _block("parts"))
                        .select(task, "node", "root", F.lit(True).alias("asks"))))
        roots = connected_components(links.union(_search(pairs.join(texts, "node"), shingle, percent)))
    named = distinct.join(roots, "node", "left").select("content", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "content", "left").select(
        "key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
