"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in frames that decompress on their own, and ends with
a skippable frame that lists the sizes of the others, so any Zstandard reader can
read it whole and a seeking reader can open one frame. Beside the bundle stands an
index from record id to frame, offset in the frame and length. Bundles are rows of
a table, a few megabytes each, which Spark writes and recovers like any other.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 4 << 20
#: Magic numbers of a skippable frame and of the seek table's end, from the seekable format's description.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
LEAST_SHARED_BYTES = 100
SALTS = 16
CONTROL = re.compile(r"[\x00-\x20\x7f]")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BUNDLE = "bundle string, content binary, records array<struct<id: long, frame: int, offset: int, length: int>>"
RECORD = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def choose_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """``id``, ``url``, ``digest``, ``size``, ``refers_to`` and ``payload``, which is null where another record has the same.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, that of the smallest id
    stays. A null payload is empty; a record without an id always keeps its own.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    firsts = rows.where((F.col("size") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    # Every repeated digest has SALTS rows, so that the copies of one page are joined by several tasks.
    firsts = firsts.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    joined = rows.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(firsts, ["digest", "salt"], "left")
    refers_to = F.when(F.col("id") != F.col("first"), F.col("first"))
    return joined.select("id", "url", "digest", "size", refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("payload")).alias("payload"))


def _record(id_: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes | None, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    named = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {named(id_)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {named(refers_to)}", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and full size of every frame."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_places(content: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed and full size of every frame, read from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("a bundle without a seek table")
    places, at = [], 0
    for small, full in struct.iter_unpack("<II", content[-9 - 8 * count : -9]):
        places.append((at, small, full))
        at += small
    return places


def write_bundles(records: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``bundle`` (named by its content), ``content`` and its ``records`` index, from the rows of ``choose_revisits``.

    A frame closes once it has ``FRAME_BYTES`` and a bundle once it has
    ``BUNDLE_BYTES``; a larger record has a frame of its own size. ``date`` is the
    time of capture, for tables that don't have any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        raw, raw_size = [], 0
        frames, sizes, index = [], [], []

        def close_frame() -> None:
            nonlocal raw, raw_size
            frames.append(packer.compress(b"".join(raw)))
            sizes.append((len(frames[-1]), raw_size))
            raw, raw_size = [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal frames, sizes, index
            content = b"".join([*frames, seek_table(sizes)])
            row = {"bundle": xxhash.xxh3_128_hexdigest(content), "content": content, "records": index}
            frames, sizes, index = [], [], []
            return pa.RecordBatch.from_pylist([row], schema)

        place = pa.struct([("id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())])
        schema = pa.schema([("bundle", pa.string()), ("content", pa.binary()), ("records", pa.list_(place))])
        for batch in batches:
            for i in range(batch.num_rows):
                row = [c[i].as_py() for c in batch.columns]
                record = _record(*row, date)
                index.append({"id": row[0], "frame": len(frames), "offset": raw_size, "length": len(record)})
                raw.append(record)
                raw_size += len(record)
                if raw_size >= FRAME_BYTES:
                    close_frame()
                    if sum(s for s, _ in sizes) >= BUNDLE_BYTES:
                        yield close_bundle()
        if raw:
            close_frame()
        if frames:
            yield close_bundle()

    return records.select("id", "url", "digest", "size", "refers_to", "payload").mapInArrow(run, BUNDLE)


def parse_record(record: bytes) -> dict:
    """One record as a row of ``RECORD``; the digest of a payload is taken anew and must equal the stated one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    numbered = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    own = fields["WARC-Type"] == "response"
    if own and (len(payload) != size or hashlib.sha256(payload).hexdigest() != stated):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "id": numbered("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": numbered("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": stated,
        "payload": payload if own else None,
    }


def read_bundles(bundles: DataFrame, wanted: DataFrame | None = None, with_payload: bool = True) -> DataFrame:
    """The records of bundles as rows of ``RECORD``; a revisit has no payload of its own.

    With ``wanted``, a table with a column ``id``, only those records are read, and
    only the frames that hold them are decompressed.
    """
    places = bundles.select("bundle", F.explode("records").alias("r")).select("bundle", "r.*")
    if wanted is None:
        asked = bundles.select("content", "records")
    else:
        chosen = places.join(wanted.select("id").distinct(), "id", "left_semi").groupBy("bundle").agg(F.collect_list(F.struct("id", "frame", "offset", "length")).alias("records"))
        asked = bundles.select("bundle", "content").dropDuplicates(["bundle"]).join(chosen, "bundle").select("content", "records")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORD.split(", "))])
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(batch.num_rows):
                content, by_frame = batch.column(0)[i].as_py(), {}
                for r in batch.column(1)[i].as_py():
                    by_frame.setdefault(r["frame"], []).append(r)
                frames = frame_places(content)
                for frame, records in by_frame.items():
                    start, small, full = frames[frame]
                    raw = opener.decompress(content[start : start + small], max_output_size=full)
                    rows = [parse_record(raw[r["offset"] : r["offset"] + r["length"]]) for r in records]
                    if not with_payload:
                        rows = [r | {"payload": None} for r in rows]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return asked.mapInArrow(run, RECORD)
