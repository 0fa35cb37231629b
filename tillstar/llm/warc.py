"""Web pages as WARC archives in seekable Zstandard bundles.

A bundle is a complete ``.warc.zst`` file. Its records are grouped into frames
that can be decompressed on their own; a seek table in a skippable frame at the
end gives the frames' sizes, and an index gives each record's frame and its
place there. Bundles are stored as rows of a Parquet table, which any store
that Spark writes to can hold.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers of a skippable frame with a seek table, and of the table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

BUNDLE = ("bundle string, data binary, "
          "records array<struct<page_id: long, frame: int, offset: int, length: int>>")
_INDEX = pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()),
                             ("offset", pa.int32()), ("length", pa.int32())]))


def records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """page_id, url, payload, digest and refers_to for every page.

    Of equal payloads of ``min_revisit_bytes`` or more, the one with the largest
    page_id is kept as response (``refers_to`` null), and the others refer to it.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload")).select(
                            "*", F.sha1("payload").alias("digest"))
    newest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return rows.join(newest, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("newest") > F.col("page_id"), F.col("newest")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record, names in lower case."""
    def split(part: bytes) -> tuple[dict[str, str], bytes]:
        head, _, rest = part.partition(b"\r\n\r\n")
        lines = [x.partition(":") for x in head.decode().split("\r\n")[1:]]
        return {k.lower(): v.strip() for k, _, v in lines}, rest

    warc, rest = split(record)
    http, payload = split(rest[:int(warc["content-length"])])
    return warc, http, payload


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of the given (compressed, plain) sizes."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def frame_places(data: bytes) -> list[tuple[int, int]]:
    """(start, compressed size) of the frames of a bundle, from its seek table."""
    count, flags, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    width = 12 if flags & 0x80 else 8  # with or without checksums
    table, places, start = data[-9 - count * width:-9], [], 0
    for i in range(count):
        size = struct.unpack_from("<I", table, i * width)[0]
        places.append((start, size))
        start += size
    return places


def read_record(data: bytes, frame: int, offset: int, length: int) -> bytes:
    """One record of a bundle; only its frame is decompressed."""
    start, size = frame_places(data)[frame]
    return zstandard.ZstdDecompressor().decompress(data[start:start + size])[offset:offset + length]


def bundles(rows: DataFrame, date: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 8 << 20) -> DataFrame:
    """Bundles of all ``records``, each closed once its frames reach ``bundle_bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        frames: list[bytes] = []
        sizes: list[tuple[int, int]] = []
        index: list[dict] = []
        open_frame: list[bytes] = []
        used = 0

        def close_frame() -> None:
            nonlocal open_frame, used
            if open_frame:
                frames.append(packer.compress(b"".join(open_frame)))
                sizes.append((len(frames[-1]), used))
                open_frame, used = [], 0

        def close_bundle() -> pa.RecordBatch:
            data = b"".join([*frames, seek_table(sizes)])
            batch = pa.RecordBatch.from_arrays(
                [pa.array([hashlib.sha256(data).hexdigest()]), pa.array([data], pa.binary()),
                 pa.array([index], _INDEX)], ["bundle", "data", "records"])
            for part in (frames, sizes, index):
                part.clear()
            return batch

        for batch in batches:
            for row in zip(*batch.columns):
                values = [x.as_py() for x in row]
                record = record_bytes(*values, date)
                index.append({"page_id": values[0], "frame": len(frames), "offset": used, "length": len(record)})
                open_frame.append(record)
                used += len(record)
                if used >= frame_bytes:
                    close_frame()
                    if sum(c for c, _ in sizes) >= bundle_bytes:
                        yield close_bundle()
        close_frame()
        if index:
            yield close_bundle()

    return rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, BUNDLE)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   min_revisit_bytes: int = 1000) -> None:
    """Archive all pages (page_id, url, html) as a table of bundles at ``path``.

    A null html is an empty payload. Rows with a null page_id are archived as
    responses of their own. Rows that repeat a page_id are each archived.
    """
    bundles(records(pages, min_revisit_bytes), date).write.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """page_id, bundle, frame, offset and length of every record; no payload is read."""
    return spark.read.schema(BUNDLE).parquet(path).select("bundle", F.explode("records").alias("r")).select(
        "r.page_id", "bundle", "r.frame", "r.offset", "r.length")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record: page_id, url, record_type, refers_to, payload (null for a
    revisit), and the size and SHA-1 digest that its header states."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, index in zip(batch.column("data"), batch.column("records")):
                yield from frames(data.as_py(), index.as_py())

    def frames(data: bytes, index: list[dict]) -> Iterator[pa.RecordBatch]:
        unpacker, places, at = zstandard.ZstdDecompressor(), frame_places(data), 0
        for number, (start, size) in enumerate(places):
            plain, rows = unpacker.decompress(data[start:start + size]), []
            while at < len(index) and index[at]["frame"] == number:
                place = index[at]
                rows.append(row(place["page_id"], plain[place["offset"]:place["offset"] + place["length"]]))
                at += 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    def row(page_id: int | None, record: bytes) -> dict:
        warc, http, payload = parse_record(record)
        target = warc.get("warc-refers-to")
        return {"page_id": page_id, "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
                "refers_to": int(target.strip("<>").rpartition(":")[2]) if target else None,
                "payload": None if target else payload, "stated_bytes": int(http["content-length"]),
                "stated_digest": base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex()}

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()), ("stated_bytes", pa.int64()),
                        ("stated_digest", pa.string())])
    return spark.read.schema(BUNDLE).parquet(path).select("data", "records").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload binary, "
             "stated_bytes long, stated_digest string")
