"""Web archives: WARC records in ZIP packages, read by range without extraction.

A package holds ``archive/data.warc.gz``, one gzip member for each record, and an index of
their places, both stored uncompressed. So a record lies as one run of bytes in the package: a
reader takes the central directory from its end (in the ZIP64 form where sizes ask for it), the
index, and then only the ranges it wants.

Packages are written and read by tasks through ``pyarrow.fs``: local and mounted folders, HDFS,
S3 and GCS. Every attempt of a task writes a package of its own name, and only the names that
finished tasks returned are read, so lost executors leave nothing wrong behind.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.session import new_work_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/places.jsonl"
#: Payloads under this size are always stored.
MIN_SHARED_BYTES = 1000
#: Records of one package that are read in one piece of work.
RANGE_BYTES = 4 << 20
#: Ranges that one task reads, one after the other, once every core has work.
TASK_RANGES = 32
CAPTURED = "2025-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, revisit: bool) -> bytes:
    """One record as WARC 1.1; a revisit has the HTTP headers but not the payload."""
    target = "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_page_uri(page_id)}",
        f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: {_page_uri(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html); returns their packages
    as rows (path, records).

    Of records with equal payloads of at least ``MIN_SHARED_BYTES`` bytes, that of the largest
    page_id is a response and the others revisit it. Rows that repeat this page are responses
    too. A null html is an empty payload; a null page_id counts as the smallest.
    """
    folder = folder or new_work_folder(pages.sparkSession, "archives")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = settle(
        rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    rows = rows.select(
        "page_id", "url", "digest", F.octet_length("html").alias("size"), revisit.alias("revisit"), "first_page",
        F.when(~revisit, F.col("html")).otherwise("").cast("binary").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.zip"
        index, offset = [], 0
        with store.open_output_stream(f"{place}/{name}") as stream, zipfile.ZipFile(stream, "w") as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                while batch is not None:
                    for k in range(len(batch)):
                        row = {c: batch[c][k].as_py() for c in batch.schema.names}
                        data = _gzip(warc_record(row["page_id"], row["url"], row["payload"], row["digest"], row["size"], row["first_page"], row["revisit"]))
                        records.write(data)
                        index.append(json.dumps({"id": row["page_id"], "offset": offset, "length": len(data)}))
                        offset += len(data)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return settle(rows.mapInArrow(write, "path string, records long"), "packages")


def stored_members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each member of a ZIP package starts, and its size."""
    size = source.size()
    tail_at = max(0, size - (1 << 16) - 98)
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        wide = source.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, found = source.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, stop = at + 46 + name_size, at + 46 + name_size + extra_size
        while extra + 4 <= stop:
            kind, own = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                values = iter(struct.unpack_from(f"<{own // 8}Q", directory, extra + 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra += 4 + own
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", source.read_at(4, header + 26))
            found[name] = (header + 30 + own_name + own_extra, packed)
        at = stop + note_size
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as source:
                members = stored_members(source)
                base, _ = members[RECORDS]
                at, size = members[INDEX]
                lines = source.read_at(size, at).splitlines()
            rows, start, end, lengths = [], base, base, []
            for line in lines:
                lengths.append(json.loads(line)["length"])
                end += lengths[-1]
                if end - start >= RANGE_BYTES:
                    rows.append((path, start, lengths))
                    start, lengths = end, []
            rows += [(path, start, lengths)] if lengths else []
            yield pa.RecordBatch.from_pydict(dict(zip(("path", "start", "lengths"), map(list, zip(*rows))))) if rows else batch.slice(0, 0)


def parse_record(data: bytes) -> dict:
    """What one WARC record says; the payload of a revisit is None."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't have the payload that its digest names")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_bytes": size, "payload_digest": digest,
        "refers_to": _page_id(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


def read_tasks(ranges: int, cores: int) -> int:
    """How many tasks read so many ranges: one for each range while there are cores for them,
    then more ranges a task, and from ``TASK_RANGES`` on more tasks again."""
    return max(1, min(ranges, max(cores, -(-ranges // TASK_RANGES))))


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the packages that column ``path`` names: page_id, url, record_type,
    payload_bytes, payload_digest (hex SHA-1), refers_to and, on request, payload."""
    ranges = settle(packages.select("path").mapInArrow(_ranges, "path string, start long, lengths array<long>"), "ranges")
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    if not with_payload:
        del kinds["payload"]
    schema = pa.schema(list(kinds.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.to_pylist():
                store, place = fs.FileSystem.from_uri(own["path"])
                with store.open_input_file(place) as source:
                    data, at, rows = source.read_at(sum(own["lengths"]), own["start"]), 0, []
                for length in own["lengths"]:
                    rows.append(parse_record(zlib.decompress(data[at : at + length], 31)))
                    at += length
                yield pa.RecordBatch.from_pylist([{name: row[name] for name in kinds} for row in rows], schema)

    kinds_text = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    spread = ranges.repartition(read_tasks(ranges.count(), packages.sparkSession.sparkContext.defaultParallelism))
    return spread.mapInArrow(read, kinds_text + ", payload binary" * with_payload)
