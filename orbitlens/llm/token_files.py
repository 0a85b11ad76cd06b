"""Token-id files whose short documents can be read one by one.

A corpus is written in ascending id order as shards.  Each document is one
zstandard frame of its ids, compressed with a dictionary that all shards share,
so that even a document of a few ids compresses well.  A shard is laid out as

    frames | index | uint64 size of the index | 32-byte SHA-256 of the dictionary | b"TIDS" + id width

where the index is an Arrow stream of (id, offset, size, n_tokens) per frame.
The dictionary lies beside the shards; a reader refuses one with another hash.

Defined results: a null text counts as empty and holds the end id alone; null
ids come first and repeated ids follow each other; columns other than the two
named are not read; an empty table gives no shard and reads back as no row.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.llm.storage import new_file, reader, writer
from orbitlens.llm.tokens import encoder
from orbitlens.session import ensure_checkpoint_dir

MAGIC = b"TIDS"
_BATCH_BYTES = 8 << 20
_INDEX_ROWS = 1 << 16
_FETCHED = 4096
#: What a task needs to know of a shard to read from it.
_SHARD = [("path", pa.string()), ("dictionary", pa.string()), ("start", pa.int64())]


def train_dictionary(docs: DataFrame, tokenizer: str, text: str = "text", sample_docs: int = 1000,
                     sample_bytes: int = 16384, size: int = 65536) -> bytes:
    """A dictionary for id arrays, trained on the start of ``sample_docs`` documents at most.

    The sample only affects how small the files get.  Too few documents to train
    on serve as the dictionary themselves.
    """
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            ids, bounds = known.encode(batch.column(0))
            ids = ids.astype(known.id_type)
            yield pa.RecordBatch.from_arrays([pa.array(
                [ids[a:b].tobytes()[:sample_bytes] for a, b in zip(bounds, bounds[1:])], pa.binary())], ["ids"])

    few = docs.select(F.substring(F.col(text), 1, sample_bytes).alias("text")).orderBy(F.xxhash64("text")).limit(sample_docs)
    samples = [bytes(r[0]) for r in few.mapInArrow(serialize, "ids binary").collect() if r[0]]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the corpus under ``folder`` and return its shards in order.

    The result has one row per shard: ``shard``, ``path``, ``n_docs``,
    ``n_tokens``, the ``start`` of its first id in the corpus, and ``dictionary``,
    the path of the dictionary.  It is what ``read_token_files`` takes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    content = train_dictionary(docs, tokenizer)
    dictionary = new_file(folder, ".dictionary")
    with writer(dictionary) as out:
        out.write(content)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known = encoder(tokenizer)
        frames = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(content))
        keys, sizes, counts = [], [], []
        path = new_file(folder, ".tokens")
        batch = next(batches, None)
        if batch is None:
            return
        with writer(path) as out:
            while batch is not None:
                if batch.num_rows:
                    ids, bounds = known.encode(batch.column(1))
                    ids = ids.astype(known.id_type)
                    end = np.array([end_id], known.id_type).tobytes()
                    packed = [frames.compress(ids[a:b].tobytes() + end) for a, b in zip(bounds, bounds[1:])]
                    out.write(b"".join(packed))
                    keys.append(batch.column(0))
                    sizes.append(np.fromiter(map(len, packed), np.int64, len(packed)))
                    counts.append(np.diff(bounds) + 1)
                batch = next(batches, None)
            if keys:
                size, count = np.concatenate(sizes), np.concatenate(counts)
                index = pa.table({"key": pa.chunked_array(keys), "offset": np.cumsum(size) - size,
                                  "size": size, "n_tokens": count})
                buffer = io.BytesIO()
                with pa.ipc.new_stream(buffer, index.schema) as stream:
                    stream.write_table(index)
                out.write(buffer.getvalue() + np.uint64(len(buffer.getvalue())).tobytes()
                          + hashlib.sha256(content).digest() + MAGIC + bytes([np.dtype(known.id_type).itemsize]))
        if keys:
            yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "path": [path],
                                              "n_docs": [len(size)], "n_tokens": [int(count.sum())]})

    shards = (docs.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
              .mapInArrow(write, "shard long, path string, n_docs long, n_tokens long").checkpoint())
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("*", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
                         F.lit(dictionary).alias("dictionary"))


def read_token_files(shards: DataFrame, key_type: T.DataType | str = "long") -> DataFrame:
    """One row per document of the shards: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned
    32-bit little-endian integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with _Shard(shard) as own:
                yield from own.documents(np.arange(len(own.size)))

    # A given number of tasks, since the few bytes of this table would else all go to one.
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "shard").mapInArrow(read, _documents_schema(key_type))


def read_documents(shards: DataFrame, wanted: DataFrame, key: str = "doc_id", key_type: T.DataType | str = "long") -> DataFrame:
    """The documents whose keys are in ``wanted``, in the form of ``read_token_files``.

    Only the index of each shard is read, and then the frames of these documents.
    Keys that no shard holds give no row, repeated keys count once, and documents
    that share a key all come; a null key finds nothing.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with _Shard(shard) as own:
                keys, count = own.keys, len(own.size)
            for at in range(0, count, _INDEX_ROWS):
                part = keys.slice(at, _INDEX_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(np.arange(at, at + len(part))), *(pa.array([shard[c]] * len(part), t) for c, t in _SHARD)],
                    ["key", "number", *(c for c, _ in _SHARD)])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _Shard(row) as own:
                yield from own.documents(np.sort(np.array(row["numbers"], np.int64)))

    kind = _type_name(key_type)
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = shards.repartition(tasks, "shard").mapInArrow(
        entries, f"key {kind}, number long, path string, dictionary string, start long")
    keys = wanted.select(F.col(f"`{key}`").cast(kind).alias("key")).distinct()
    # A task fetches some thousand neighbouring documents, however many of a shard are wanted.
    found = (index.join(keys, "key", "left_semi")
             .groupBy("path", "dictionary", "start", F.floor(F.col("number") / _FETCHED).alias("part"))
             .agg(F.collect_list("number").alias("numbers")).repartition(tasks, "path", "part"))
    return found.mapInArrow(fetch, _documents_schema(key_type))


def _type_name(key_type: T.DataType | str) -> str:
    return key_type if isinstance(key_type, str) else key_type.simpleString()


def _documents_schema(key_type: T.DataType | str) -> str:
    return f"key {_type_name(key_type)}, start long, n_tokens long, ids binary"


class _Shard:
    """An open shard and its index; ``row`` has the ``path``, ``dictionary`` and ``start`` of it."""

    def __init__(self, row: dict):
        self._row = row

    def __enter__(self) -> _Shard:
        with reader(self._row["dictionary"]) as file:
            content = file.read()
        self._frames = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        self._open = reader(self._row["path"])
        self._file = self._open.__enter__()
        end = self._file.size() - 45
        self._file.seek(end)
        tail = self._file.read()
        if tail[40:44] != MAGIC or tail[8:40] != hashlib.sha256(content).digest():
            raise ValueError(f"{self._row['path']} is damaged or needs another dictionary")
        length = int(np.frombuffer(tail[:8], np.uint64)[0])
        self._file.seek(end - length)
        index = pa.ipc.open_stream(self._file.read(length)).read_all().combine_chunks()
        self._width = tail[44]
        self.keys = pa.concat_arrays(index["key"].chunks)
        self.offset, self.size, self.count = (index[c].to_numpy() for c in ("offset", "size", "n_tokens"))
        self.start = self._row["start"] + np.cumsum(self.count) - self.count
        return self

    def __exit__(self, *error) -> None:
        self._open.__exit__(*error)

    def documents(self, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The documents at these places of the shard, in blocks with so many ids that a batch stays small."""
        block = np.cumsum(self.count[numbers]) * 4 // _BATCH_BYTES
        for part in np.split(numbers, np.flatnonzero(np.diff(block)) + 1):
            yield pa.RecordBatch.from_arrays(
                [self.keys.take(pa.array(part)), pa.array(self.start[part]), pa.array(self.count[part]),
                 pa.array([self._ids(i) for i in part], pa.binary())], ["key", "start", "n_tokens", "ids"])

    def _ids(self, number: int) -> bytes:
        if self._file.tell() != self.offset[number]:
            self._file.seek(int(self.offset[number]))
        frame = self._file.read(int(self.size[number]))
        return np.frombuffer(self._frames.decompress(frame), f"<u{self._width}").astype("<u4").tobytes()
