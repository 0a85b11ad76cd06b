"""Training sequences packed from neighbouring documents.

Documents of like content should share sequences, and little of a sequence may
be padding.  Each document's tokens are hashed into a vector, the vector is
projected to a few dimensions, and the documents are sorted by their position on
a Hilbert curve through that space.  Along the curve they are laid end to end
and cut into sequences, so a document is split only where a sequence ends.

The last tokens of each stretch of the curve go into sequences whose lengths are
powers of two, which need no padding.

Defined results: a null or empty text is its end id alone; a table without rows
gives no piece; repeated rows are packed like any others; columns other than the
two named are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.llm.decontamination import slices
from orbitlens.llm.tokens import encoder

DIMENSIONS, BITS = 4, 10
HASHED = 4096
_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 4 << 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of points on the Hilbert curve; ``cells`` has a row per point with values below 2 ** bits.

    Exclusive-or and exchange steps turn the coordinates into the transposed
    index, whose bits are then interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where((x[n - 1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] >> b & 1)
    return index


def project(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A few coordinates per document: its hashed token counts, scaled to length one, times a fixed random matrix."""
    matrix = np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))
    out = np.zeros((len(bounds) - 1, DIMENSIONS))
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            cell, count = np.unique(ids[a:b].astype(np.uint32) * np.uint32(2654435761) >> np.uint32(20), return_counts=True)
            out[i] = count @ matrix[cell] / np.sqrt(np.square(count, dtype=np.float64).sum())
    return out


def curve_order(points: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Hilbert positions on a grid that covers three deviations on either side of the centre."""
    cells = (points - centre) / spread / 6 + 0.5
    return hilbert_index(np.clip(cells * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, key: str = "doc_id", text: str = "text",
         sample_per_partition: int = 50, partitions: int | None = None) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``capacity`` ids.

    Columns: ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    A sample of about ``sample_per_partition`` documents per partition sets the
    grid and where the curve is cut into partitions; it decides no result beyond
    which documents are neighbours.  Equal positions are spread by a hash of key
    and text, so copies do not meet in one task.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                         (F.xxhash64(key, text).bitwiseAND(F.lit((1 << 20) - 1))).alias("spread"))
    kind = source.schema["key"].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0, _SLICE_BYTES)):
            yield pa.RecordBatch.from_arrays([pa.array(project(*encoder(tokenizer).encode(batch.column(0))).tolist()),
                                              batch.column(1)], ["point", "spread"])

    total = source.count()
    wanted = min(1.0, sample_per_partition * partitions / max(total, 1))
    drawn = (source.sample(wanted, seed=11).select("text", "spread")
             .mapInArrow(sample, "point array<double>, spread long").collect())
    points = np.array([r.point for r in drawn]).reshape(-1, DIMENSIONS)
    centre = points.mean(axis=0) if len(points) else np.zeros(DIMENSIONS)
    width = points.std(axis=0) + 1e-9 if len(points) else np.ones(DIMENSIONS)
    found = np.sort(curve_order(points, centre, width) << 20 | np.array([r.spread for r in drawn], dtype=np.int64))
    cuts = found[np.arange(1, partitions) * len(found) // partitions] if len(found) else found

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, 1, _SLICE_BYTES)):
            ids, bounds = known.encode(batch.column(1))
            at = curve_order(project(ids, bounds), centre, width) << 20 | batch.column(2).to_numpy()
            ids = ids.astype(known.id_type)
            end = np.array([end_id], known.id_type).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(at), pa.array(np.searchsorted(cuts, at, side="right").astype(np.int32)),
                 pa.array([ids[a:b].tobytes() + end for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["key", "at", "partition", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        id_type = encoder(tokenizer).id_type
        sequence = TaskContext.get().partitionId() << 40
        keys, rows, held = [], [], 0
        open_pieces, filled = [], 0

        def close(pieces) -> None:
            nonlocal sequence, held
            offset = 0
            for owner, start, ids, size in pieces:
                keys.append(owner)
                rows.append((start, len(ids), ids.astype("<u4").tobytes(), size, sequence, offset))
                offset += len(ids)
            held += 4 * offset
            sequence += 1

        def batch_of() -> pa.RecordBatch:
            nonlocal held
            columns = [list(c) for c in zip(*rows)]
            out = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys), *map(pa.array, columns[:2]), pa.array(columns[2], pa.binary()),
                 *map(pa.array, columns[3:])],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            keys.clear()
            rows.clear()
            held = 0
            return out

        for batch in batches:
            for i, packed in enumerate(batch.column(1)):
                ids = np.frombuffer(packed.as_buffer(), id_type)
                owner, start = batch.column(0).slice(i, 1), 0
                while start < len(ids):
                    part = ids[start:start + capacity - filled]
                    open_pieces.append((owner, start, part, len(ids)))
                    start, filled = start + len(part), filled + len(part)
                    if filled == capacity:
                        close(open_pieces)
                        open_pieces, filled = [], 0
                if held > _BATCH_BYTES:
                    yield batch_of()
        while filled:
            # The largest power of two that the rest still fills.
            room, taken = 1 << (filled.bit_length() - 1), []
            filled -= room
            while room:
                owner, start, ids, size = open_pieces.pop(0)
                taken.append((owner, start, ids[:room], size))
                if len(ids) > room:
                    open_pieces.insert(0, (owner, start + room, ids[room:], size))
                room -= len(taken[-1][2])
            close(taken)
        if rows:
            yield batch_of()

    return (source.mapInArrow(place, f"key {kind}, at long, partition int, ids binary")
            .repartitionById(partitions, "partition").sortWithinPartitions("at").select("key", "ids")
            .mapInArrow(cut, f"key {kind}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))
