"""Web archives: write captures as WARC records, read them, and assemble transactions.

A capture is written as a request, a response and a metadata record, each a gzip
member of its own.  Request and metadata name the response in WARC-Concurrent-To.
Where several captures have the same payload, only one stores it; the others are
revisit records that refer to it.

Reading takes any files of this form.  Records that belong together may lie in
different files: they are joined by their identifiers, and every capture comes out
as one nested row.  Requests or metadata whose response is missing still give a row.

Defined results: null html is an empty payload; a null url is an empty target; equal
page ids with equal payloads are captures of their own; no pages give no file.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlens.llm.storage import new_file, reader, writer
from orbitlens.session import ensure_checkpoint_dir

_READ = 1 << 20
_BATCH_BYTES = 8 << 20
_BREAK = b"\r\n\r\n"
SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, target string, date string, "
          "fields map<string,string>, payload binary, payload_bytes long, payload_digest string")


def _record(kind: str, identity: str, date: str, fields: dict[str, str], content: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": identity, "WARC-Date": date, **fields, "Content-Length": str(len(content))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + content + _BREAK) + packer.flush()


def write_captures(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 1000) -> DataFrame:
    """Write the pages (page_id, url, html) as WARC files and return one row per file: ``path`` and ``n_captures``.

    Of equal payloads of at least ``least_bytes`` bytes that with the largest page
    id is stored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), body.alias("payload"),
                        F.sha1(body).alias("digest"), F.length(body).alias("size"))
    stored = (rows.filter(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(stored, (rows.digest == stored._digest) & (rows["size"] >= least_bytes), "left").drop("_digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        path, count = new_file(folder, ".warc.gz"), 0
        with writer(path) as out:
            while batch is not None:
                for page in batch.to_pylist():
                    out.write(b"".join(_capture(page, date, f"{path}#{count}")))
                    count += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_captures": [count]})

    return rows.mapInArrow(write, "path string, n_captures long").checkpoint()


def _identity(*parts: str) -> str:
    h = hashlib.md5("\n".join(parts).encode()).hexdigest()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}>"


def _capture(page: dict, date: str, place: str) -> Iterator[bytes]:
    url = " ".join(page["url"].split())
    own, payload = _identity("response", place), page["payload"]
    revisit = page["stored"] is not None and page["stored"] != page["page_id"]
    target = {"WARC-Target-URI": url}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    yield _record("request", _identity("request", place), date, target | {
        "WARC-Concurrent-To": own, "Content-Type": "application/http; msgtype=request"}, f"GET {url} HTTP/1.1\r\n\r\n".encode())
    digest = target | {"WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
    if revisit:
        yield _record("revisit", own, date, digest | {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, http)
    else:
        yield _record("response", own, date, digest, http + payload)
    notes = {"page-id": page["page_id"], "refers-to-page": page["stored"] if revisit else None}
    yield _record("metadata", _identity("metadata", place), date, target | {
        "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"},
        "".join(f"{k}: {v}\r\n" for k, v in notes.items() if v is not None).encode())


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of each record of a WARC file, gzip members or plain."""
    held, unpack, raw, ended = bytearray(), None, b"", False

    def more() -> bool:
        nonlocal raw, unpack, ended
        if not raw:
            raw = file.read(_READ)
            if not raw:
                ended = True
                return False
        if unpack is None:
            unpack = zlib.decompressobj(wbits=31) if raw[:1] == b"\x1f" else False
        if unpack is False:
            held.extend(raw)
            raw = b""
        else:
            held.extend(unpack.decompress(raw))
            raw = unpack.unused_data
            if unpack.eof:
                unpack = None
        return True

    while True:
        while (split := held.find(_BREAK)) < 0:
            if not more():
                if held.strip():
                    raise ValueError("a WARC file ends inside a record")
                return
        fields = _fields(bytes(held[:split]))
        begin, size = split + len(_BREAK), int(fields["content-length"])
        while len(held) < begin + size + len(_BREAK) and more():
            pass
        if len(held) < begin + size:
            raise ValueError("a WARC file ends inside a record")
        content = bytes(held[begin:begin + size])
        del held[:begin + size + len(_BREAK)]
        yield fields, content


def read_records(files: DataFrame) -> DataFrame:
    """All records of the files in the column ``path``.

    For HTTP messages ``payload`` is the body, and its digest is checked against the
    header; a revisit has the size and digest of the payload that it leaves out.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows):
            types = [pa.string()] * 6 + [pa.map_(pa.string(), pa.string()), pa.binary(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for path in (p.as_py() for b in batches for p in b.column(0)):
            rows, held = [], 0
            with reader(path) as file:
                for head, content in records(file):
                    kind, notes, payload = head["warc-type"], {}, content
                    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if head.get("content-type", "").startswith("application/http"):
                        message, _, payload = content.partition(_BREAK)
                        notes = _fields(message)
                    elif head.get("content-type") == "application/warc-fields":
                        notes = _fields(b"\r\n" + content)
                    size = int(notes.get("content-length", 0)) if kind == "revisit" else len(payload)
                    if kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {path}, record {head['warc-record-id']}")
                    rows.append((head["warc-record-id"], kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"),
                                 head.get("warc-target-uri"), head.get("warc-date"), list(notes.items()), payload, size, digest))
                    held += len(payload)
                    if held > _BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)

    # A given number of tasks, since the few bytes of this table would else all go to one.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks, "path").mapInArrow(read, SCHEMA)


def assemble(found: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    The response may be a revisit.  It is null if only its companions are there.
    A response that is there twice counts once.  Columns that are dropped from
    ``found`` before, such as the payload, are not shuffled.
    """
    kind, row = F.col("type"), F.struct(*found.columns)
    companion = kind.isin("request", "metadata")
    capture = F.when(companion, F.coalesce("concurrent_to", "record_id")).otherwise(F.col("record_id"))
    return (found.filter(companion | kind.isin("response", "revisit")).groupBy(capture.alias("capture_id"))
            .agg(F.get(F.collect_list(F.when(~companion, row)), F.lit(0)).alias("response"),
                 F.collect_list(F.when(kind == "request", row)).alias("requests"),
                 F.collect_list(F.when(kind == "metadata", row)).alias("metadata")))
