"""Writing pages to WARC archives in shards, and reading the archives back.

Records are sorted by page id in ranges, one range a shard.  A shard's files
depend on its pages alone, so a task that runs twice writes the same bytes.  A
file is written under a temporary name and renamed when it is complete; the
manifest, which Spark commits last, lists the files that count.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.ranges import range_bounds, range_index

#: Compressed size at which a shard goes on in another file.
ROLL_BYTES = 64 << 20
#: Pages in a shard.
SHARD_ROWS = 2048
#: Capture time written to every record, so that the same pages give the same files.
CAPTURED = "2000-01-01T00:00:00Z"

_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [("WARC-Type", kind), *headers, ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that names an equal one."""
    target = re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or f"urn:page:{page_id}")
    headers = [
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", CAPTURED),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", headers, http + payload)
    return _record("revisit", [*headers, ("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")], http)


class ShardWriter:
    """Writes one shard's records to files that roll at a compressed size."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.roll_bytes = shard, roll_bytes
        self.done: list[tuple[str, int, int]] = []
        self.out = None

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.path}/_writing-{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.store.open_output_stream(self.temporary, compression=None), 0, 0
            self._put(_record("warcinfo", [("WARC-Record-ID", f"<urn:shard:{self.shard}:{len(self.done)}>"), ("WARC-Date", CAPTURED),
                                           ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
        self._put(record)
        self.records += 1
        if self.size >= self.roll_bytes:
            self.close()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        """Give the open file its name; a file of that name is an equal one of an earlier try."""
        if self.out is None:
            return
        self.out.close()
        self.out = None
        name = f"{self.shard:06d}-{len(self.done):04d}.warc.gz"
        if self.store.get_file_info(f"{self.path}/{name}").type == fs.FileType.NotFound:
            self.store.move(self.temporary, f"{self.path}/{name}")
        else:
            self.store.delete_file(self.temporary)
        self.done.append((name, self.records, self.size))


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    least_bytes: int = 0, roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Write a record for every page into ``folder`` and return the manifest.

    Of pages with equal payloads of at least ``least_bytes``, the one of
    smallest id becomes a response and the others revisits of it.  A null html
    is an empty payload; a row without id is a response.  Repeated rows get a
    record each, other columns are ignored, and no pages make no files.
    ``folder`` must be new and reachable by all executors.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        F.encode(F.coalesce(html_column, F.lit("")), "UTF-8").alias("payload"),
    )
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    # A copy's note is sorted just before its page, so that pages move once.
    bounds = range_bounds(rows, "page_id", SHARD_ROWS)
    both = rows.unionByName(copies, allowMissingColumns=True).withColumn("shard", range_index(F.col("page_id"), bounds))
    in_order = (
        both.repartition(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last(), "url")
        .select("shard", "page_id", "url", "payload", "digest", "refers_to")
    )
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, notes, noted = None, {}, None
        done: list[tuple[str, int, int]] = []
        for batch in batches:
            for i in range(batch.num_rows):
                shard, page_id, url, payload, digest, refers_to = (column[i].as_py() for column in batch.columns)
                if writer is None or writer.shard != shard:
                    if writer:
                        writer.close()
                        done += writer.done
                    writer = ShardWriter(folder, shard, roll_bytes)
                if noted != page_id:
                    notes, noted = {}, page_id
                if digest is not None:
                    notes[digest] = refers_to
                    continue
                first = notes.get(hashlib.sha1(payload).hexdigest()) if notes else None
                writer.write(page_record(page_id, url, payload, first))
        if writer:
            writer.close()
            done += writer.done
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "records": records, "bytes": size} for name, records, size in done],
            pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]),
        )

    in_order.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def _members(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of a stream."""
    unpack, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(size)):
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the page records of the files that the manifest lists.

    Returns ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload``; the payload is null for revisits, and for all if
    ``payloads`` is false.  A response whose payload doesn't match its digest
    fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for record in _members(stream):
                    head, _, block = record.partition(b"\r\n\r\n")
                    warc = _fields(head)
                    if warc["warc-type"] == "warcinfo":
                        continue
                    http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    if warc["warc-type"] == "response" and sha1_base32(payload) != digest:
                        raise ValueError(f"{warc['warc-record-id']} in {name} does not match its digest")
                    page_id, first = (warc.get(key, "").strip("<>").rpartition(":")[2] for key in ("warc-record-id", "warc-refers-to"))
                    rows.append({
                        "page_id": None if page_id == "None" else int(page_id),
                        "url": warc["warc-target-uri"],
                        "record_type": warc["warc-type"],
                        "refers_to": int(first) if first else None,
                        "payload_digest": digest,
                        "payload_bytes": int(_fields(http)["content-length"]),
                        "payload": payload if payloads and warc["warc-type"] == "response" else None,
                    })
                    held += len(payload)
                    if held > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, _READ)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _READ)

    files = spark.read.parquet(f"{folder}/{_MANIFEST}").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary",
    )


_READ = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
