"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a series of independent frames of whole records, and a seek table
in a skippable frame at its end.  The index maps every record to its bundle,
frame, and offset inside the frame, so one record costs one frame to read.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import prepare

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "id long, bundle string, frame_start long, frame_bytes long, start long, length long"


def warc_record(key: int, url: str | None, payload: bytes, first: int | None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record; a revisit of record ``first`` leaves the payload out and keeps its digest and length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{key}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_SAME}"]
    body = _HTTP + (payload if first is None else b"")
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists each frame's compressed and full size."""
    entries = b"".join(struct.pack("<II", *frame) for frame in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Frame sizes from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end")
    return list(struct.iter_unpack("<II", bundle[len(bundle) - 9 - 8 * count : -9]))


def _first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(digest, first)`` of the payloads that occur more than once: the largest id answers, the others revisit it."""
    large = pages.where(F.octet_length("html") >= least_bytes)
    return large.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")


def write_bundles(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
) -> DataFrame:
    """Write every page as a record into bundles below ``folder`` and return their index.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a response and the others are revisits of it.  ``folder`` is
    a URI that all executors can write to.  The index is stored beside the
    bundles.  A task that is run again writes a bundle of its own; the index
    names only bundles of tasks that succeeded.

    A null html is an empty payload.  Ids are integers and not null; of rows
    that repeat the largest id and payload all are responses.  Other columns
    are ignored; an empty table gives an empty index.
    """
    spark = pages.sparkSession
    prepare(spark)
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    # Written first, so that the join can split the rows of a page with very many copies.
    first = _first_copies(rows, least_bytes).checkpoint()
    linked = rows.join(first, "digest", "left").select("id", "url", "html", F.when(F.col("first") != F.col("id"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out = f"{uuid.uuid4().hex}.warc.zst", None
        compressor = zstandard.ZstdCompressor(level=3)
        frames: list[tuple[int, int]] = []
        held, waiting, position, size = [], [], 0, 0

        def frame() -> pa.RecordBatch:
            nonlocal position, size
            packed = compressor.compress(b"".join(held))
            out.write(packed)
            frames.append((len(packed), size))
            columns = zip(*((key, name, position, len(packed), start, length) for key, start, length in waiting), strict=True)
            index = pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["id", "bundle", "frame_start", "frame_bytes", "start", "length"]
            )
            position, size = position + len(packed), 0
            held.clear(), waiting.clear()
            return index

        for batch in batches:
            for key, url, html, first in zip(*batch.columns, strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(posixpath.join(root, name), compression=None)
                record = warc_record(key.as_py(), url.as_py(), html.as_py().encode("utf-8", "surrogatepass"), first.as_py())
                waiting.append((key.as_py(), size, len(record)))
                held.append(record)
                size += len(record)
                if size >= frame_bytes:
                    yield frame()
        if held:
            yield frame()
        if out is not None:
            out.write(seek_table(frames))
            out.close()

    index = posixpath.join(folder, "index")
    linked.mapInArrow(write, INDEX).write.parquet(index)
    return spark.read.parquet(index)


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records: one row each with what its headers and payload say.

    Returns ``id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``record_type`` and ``refers_to``.  A response's digest and length are
    taken from its payload, a revisit's from its headers.  Each frame is
    decompressed once, and only the records that ``index`` names are read.
    """
    frames = index.groupBy("bundle", "frame_start", "frame_bytes").agg(F.collect_list(F.struct("start", "length")).alias("records"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        number = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))
        for batch in batches:
            for frame in batch.to_pylist():
                with store.open_input_file(posixpath.join(root, frame["bundle"])) as bundle:
                    bundle.seek(frame["frame_start"])
                    content = zstandard.ZstdDecompressor().decompress(bundle.read(frame["frame_bytes"]))
                rows = []
                for record in frame["records"]:
                    headers, payload = parse_record(content[record["start"] : record["start"] + record["length"]])
                    revisit = headers["WARC-Type"] == "revisit"
                    told = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((
                        number(headers["WARC-Record-ID"]),
                        int(headers["X-Payload-Length"]) if revisit else len(payload),
                        told if revisit else hashlib.sha1(payload).hexdigest(),
                        headers["WARC-Type"],
                        number(headers["WARC-Refers-To"]) if revisit else None,
                    ))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    return frames.mapInArrow(read, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id") -> DataFrame:
    """Write the pages as bundles and describe each from its archived record."""
    return read_bundles(write_bundles(pages, folder, id_col), folder).withColumnRenamed("id", id_col)
