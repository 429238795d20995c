"""Web archives in seekable Zstandard bundles.

Records are grouped into independent compressed frames. A table at the end of
each bundle gives every frame's compressed and plain size, and a separate
index maps a record's identifier to its frame and its place in it, so one record is
read by decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import slices
from crease.session import checkpoint_root, scratch_path

#: The seekable format ends with a skippable frame: its magic, the frame sizes, and a footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record; a revisit names the record that has its payload and holds none itself."""
    kind, body = ("response", payload) if refers_to is None else ("revisit", b"")
    uri = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", *([f"WARC-Target-URI: {uri}"] if uri else []),
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
             *([] if refers_to is None else [
                 f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]),
             "Content-Type: text/html", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def seek_table(sizes: Iterable[tuple[int, int]]) -> bytes:
    """The frame that ends a bundle: compressed and plain size of each frame before it."""
    sizes = list(sizes)
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frames_of(bundle: bytes) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame, from the table at the bundle's end."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    table = struct.iter_unpack("<II", bundle[-9 - 8 * count:-9])
    found, at = [], 0
    for packed, _ in table:
        found.append((at, packed))
        at += packed
    return found


def read_record(bundle: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of the record at an offset within a frame."""
    at, size = frames_of(bundle)[frame]
    return _parse(zstandard.decompress(bundle[at:at + size]), offset)[:2]


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(headers["Content-Length"])
    return headers, data[end + 4:stop], stop + 4


def write_archive(pages: DataFrame, path: str, index_path: str, id_column: str = "page_id", url_column: str = "url",
                  body_column: str = "html", frame_bytes: int = 1 << 18, bundle_bytes: int = 8 << 20,
                  least_bytes: int = 0) -> None:
    """Write one record for every row as bundles under ``path`` and their index under ``index_path``.

    A NULL body is an empty payload. Among records with equal payloads of at
    least ``least_bytes``, the one with the largest id is written in full and
    the others refer to it. Ids must be whole numbers; rows that repeat an id
    are written each, and a repeated row with the largest id is in full each
    time. A bundle closes at about ``bundle_bytes`` of packed data and a frame
    at ``frame_bytes`` of plain data; one larger record has a frame of its own.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(body_column), F.lit("")).alias("body"))
    digested = rows.withColumn("digest", F.unhex(F.sha1(F.col("body").cast("binary"))))
    # The payloads stay where they are; only digests are compared, and only copies get a reference.
    full = (digested.where(F.octet_length("body") >= least_bytes).select("id", "digest")
            .groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("least"))
            .where("first > least").select("digest", "first"))
    linked = digested.join(full, "digest", "left").select(
        "id", "url", "body", "digest",
        F.when((F.octet_length("body") >= least_bytes) & (F.col("first") != F.col("id")), F.col("first")).alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        frame, frames, sizes, index = bytearray(), [], [], []
        packed = 0

        def close_frame() -> None:
            nonlocal frame, packed
            if frame:
                frames.append(packer.compress(bytes(frame)))
                sizes.append((len(frames[-1]), len(frame)))
                packed += len(frames[-1])
                frame = bytearray()

        def bundle() -> pa.RecordBatch:
            nonlocal frames, sizes, index, packed
            name = hashlib.sha1(frames[0] + struct.pack("<q", index[0][0])).hexdigest()[:20]
            ids, numbers, offsets = map(list, zip(*index, strict=True))
            row = pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([b"".join(frames) + seek_table(sizes)], pa.binary()),
                 pa.array([[{"id": i, "frame": f, "offset": o} for i, f, o in zip(ids, numbers, offsets, strict=True)]],
                          pa.list_(pa.struct([("id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64())])))],
                ["bundle", "content", "records"])
            frames, sizes, index, packed = [], [], [], 0
            return row

        for batch in batches:
            for part in slices(batch, "body"):
                for i, url, body, digest, refers_to in zip(*(part[c].to_pylist() for c in (
                        "id", "url", "body", "digest", "refers_to")), strict=True):
                    if len(frame) >= frame_bytes:
                        close_frame()
                        if packed >= bundle_bytes:
                            yield bundle()
                    index.append((i, len(frames), len(frame)))
                    frame += warc_record(i, url, body.encode(), base64.b32encode(digest).decode(), refers_to)
        close_frame()
        if frames:
            yield bundle()

    bundles = linked.mapInArrow(pack, "bundle string, content binary, "
                                      "records array<struct<id: long, frame: int, offset: long>>")
    staged = bundles.checkpoint()
    # Spark's text writer ends each row with the line separator: here the last four bytes of the format.
    (staged.select("bundle", F.expr("cast(substring(content, 1, length(content) - 4) as string)"))
     .write.partitionBy("bundle").option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", SEEKABLE).decode("latin-1")).text(path))
    staged.select("bundle", F.explode("records").alias("r")).select("r.*", "bundle").write.parquet(index_path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the bundles under a folder, without the payloads.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Payloads that are present are checked against their digest.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                bundle = content.as_py()
                rows = []
                for at, size in frames_of(bundle):
                    data, offset = zstandard.decompress(bundle[at:at + size]), 0
                    while offset < len(data):
                        headers, body, offset = _parse(data, offset)
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind, refers_to = headers["WARC-Type"], headers.get("WARC-Refers-To")
                        if kind == "response" and payload_digest(body) != digest:
                            raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
                        rows.append((int(headers["WARC-Record-ID"][10:-1]), int(headers["X-Payload-Length"]), digest,
                                     kind, int(refers_to[10:-1]) if refers_to else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(
        parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages_job(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive every page and list the records read back from the bundles."""
    archive_dir = archive_dir or scratch_path(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{archive_dir}/bundles", f"{archive_dir}/index")
    return read_archive(spark, f"{archive_dir}/bundles")
