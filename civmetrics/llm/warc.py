"""Web pages as dictionary-compressed WARC archives, written and read by Spark.

An archive is a series of Zstandard frames: first a skippable frame that holds
the dictionary, then one frame for each record. Spark's text writer puts a
separator after every row; here it is an empty skippable frame, which readers
of the format pass over. So any storage that Spark writes to can hold archives,
and failed tasks leave none behind.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_plan(pages: DataFrame, least: int = 1000, page_id: str = "page_id", url: str = "url",
                html: str = "html") -> DataFrame:
    """Pages with their payload, its digest, and the page each revisit refers to.

    Of equal payloads of ``least`` bytes or more, the page with the largest id
    keeps the payload and the others refer to it. Null html is an empty payload.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= least).groupBy("digest")
                .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").drop("copies"))
    revisit = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", revisit.alias("refers_to"))


def train_dictionary(records: DataFrame, size: int = 64_000, sample: int = 600, longest: int = 16_000) -> bytes:
    """A Zstandard dictionary from at most ``sample`` payloads of up to ``longest`` bytes, chosen by digest.

    Equal payloads count once. Digests are chosen first, so that only the chosen
    payloads travel. Empty when there are too few payloads to learn from.
    """
    import zstandard

    useful = records.where("refers_to is null and length(payload) > 0")
    last = useful.select("digest").distinct().orderBy("digest").limit(sample).agg(F.max("digest")).first()[0]
    rows = (useful.where(F.col("digest") <= F.lit(last)).select(F.substring("payload", 1, longest).alias("p"), "digest")
            .dropDuplicates(["digest"]).orderBy("digest").collect())
    try:
        return zstandard.train_dictionary(size, [bytes(r["p"]) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Target-URI: {target}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 3,
                   dictionary: bytes | None = None, archive_bytes: int = 128_000_000) -> None:
    """Write the rows of ``record_plan`` as archives, at least one for each partition of ``records`` that has rows.

    An archive that would exceed ``archive_bytes`` is closed and a new one begins
    with the dictionary; only a single record may be larger. Rows that repeat a
    page id get a record each. A ``dictionary`` trained before saves planning the
    records twice.
    """
    dictionary = train_dictionary(records) if dictionary is None else dictionary
    shared = records.sparkSession.sparkContext.broadcast(dictionary)

    # The writer starts a new file after a number of rows, so each row holds frames up to a number of bytes.
    row_bytes = min(archive_bytes, 4_000_000)
    archive_rows = archive_bytes // row_bytes

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        known = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=known, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value
        row, size, records, rows = [lead], len(lead), 0, 0
        full = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(row)], pa.binary())], ["frame"])
        for batch in batches:
            for at in range(len(batch)):
                frame = packer.compress(_record(*(c[at].as_py() for c in batch.columns), date))
                if records and size + len(frame) > row_bytes:
                    yield full()
                    rows += 1
                    row = [] if rows % archive_rows else [lead]
                    size, records = sum(map(len, row)), 0
                row.append(frame)
                size, records = size + len(frame), records + 1
        if records:
            yield full()

    columns = records.select("page_id", "url", "payload", "digest", "refers_to")
    (columns.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", archive_rows).text(folder))


RECORDS = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, "
           "payload binary")


def _frames(content: memoryview) -> Iterator[bytes]:
    """The uncompressed records of one archive."""
    import zstandard

    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME and size:
                known = zstandard.ZstdCompressionDict(bytes(content[at + 8:at + 8 + size]))
                reader = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + size
            continue
        frame, out = reader.decompressobj(), []
        while not frame.eof:  # in small steps, since the reader copies what follows the frame
            step = content[at:at + (1 << 16)]
            if not step:
                raise ValueError("the archive ends within a record")
            out.append(frame.decompress(step))
            at += len(step)
        at -= len(frame.unused_data)
        yield b"".join(out)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    full = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"],
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), full, page("WARC-Refers-To"), payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``; revisits have an empty payload."""
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in _frames(memoryview(content.as_buffer())):
                    rows.append(_parsed(record))
                    if len(rows) >= 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, RECORDS)
