"""Web archives with a frame of Zstandard for each record and a shared dictionary in front.

An archive starts with a skippable frame that holds the dictionary, itself compressed; each record is a frame of its
own, so it can be read alone. Pages with equal payloads are stored once, the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.llm.tables import arrow, small
from rwaflow.session import materialize, staging_root

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the leading skippable frame
DICTIONARY_BYTES = 32 << 10
SAMPLE_RECORDS, SAMPLE_BYTES = 200, 1 << 20  # records from which an archive's dictionary is made
ARCHIVE_BYTES = 256 << 20  # an archive is closed beyond this size
READ_BYTES = 64 << 10
BATCH_BYTES = 4 << 20
LEAST_SHARED = 1000  # smallest payload that is stored once for several pages
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _files(folder: str):
    """File system and path of a folder named as Spark does."""
    from pyarrow import fs

    folder = re.sub("^file:/+", "/", folder)
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def record(page_id: int | None, url: str | None, payload: bytes, length: int, digest: bytes, refers_to: int | None) -> bytes:
    """A WARC/1.1 record of an HTTP response; a record that refers to another has the HTTP header only."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or name(page_id)[1:-1]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        *([f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"] if refers_to is not None else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode("utf-8").split("\r\n")[1:])}


def parse(data: bytes) -> dict:
    """Fields of a record; raises ValueError if a header, a length or the payload's digest is not as it should be."""
    head, found, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    if not found or not head.startswith(b"WARC/1.") or not {"warc-type", "warc-record-id", "content-length", "warc-payload-digest"} <= fields.keys():
        raise ValueError("not a complete WARC header")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, its header says {length}")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http).get("content-length", -1))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    revisit = fields["warc-type"] == "revisit"
    if not found or (payload if revisit else len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError("the payload does not agree with its header")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": page("warc-record-id"), "payload_bytes": size, "payload_digest": digest.hex(), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"), "payload": payload}


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        files, base = _files(folder)
        done: list[tuple[str, int]] = []

        def dictionary(sample: list[bytes]):
            try:
                return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=3)
            except zstandard.ZstdError:  # too little to learn from
                return None

        def records() -> Iterator[bytes]:
            for batch in batches:
                for i in range(batch.num_rows):
                    page_id, url, payload, length, digest, refers_to = (batch.column(c)[i].as_py() for c in ("page_id", "url", "payload", "payload_bytes", "digest", "refers_to"))
                    yield record(page_id, url, payload, length, bytes.fromhex(digest), refers_to)

        def archive(first: bytes, rest: Iterator[bytes]) -> None:
            sample, held = [first], len(first)
            while held < SAMPLE_BYTES and len(sample) < SAMPLE_RECORDS and (one := next(rest, None)) is not None:
                sample.append(one)
                held += len(one)
            shared = dictionary(sample)
            coder = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
            # A new name for each attempt: only archives that a finished task lists are read.
            path = f"{base}/{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(path) as out:
                size = count = 0
                if shared is not None:
                    packed = zstandard.ZstdCompressor(level=19).compress(shared.as_bytes())
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
                while sample or (size < ARCHIVE_BYTES and (one := next(rest, None)) is not None):
                    frame = coder.compress(sample.pop(0) if sample else one)
                    out.write(frame)
                    size += len(frame)
                    count += 1
            done.append((path, count))

        files.create_dir(base, recursive=True)
        rest = records()
        while (first := next(rest, None)) is not None:
            archive(first, rest)
        yield pa.RecordBatch.from_pydict({"path": pa.array([d[0] for d in done], pa.string()), "records": pa.array([d[1] for d in done], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of pages (page_id, url, html) below `folder`; returns the archives: path, records.

    Of pages with equal payloads of at least LEAST_SHARED bytes, that with the largest page_id holds the payload and
    the others refer to it. Null html is an empty payload; other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha1("payload"))
    equal = pages.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("digest", "payload_bytes").agg(F.max("page_id").alias("holder"), F.count("*").alias("times"))
    equal = materialize(equal.where("times > 1").drop("times"), "equal")
    pages = pages.join(small(equal, 100), ["digest", "payload_bytes"], "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("holder"), F.col("holder")))
    pages = pages.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    return materialize(pages.mapInArrow(_write(folder), "path string, records long"), "archives")


def frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, with the dictionary of its leading skippable frame."""
    import zstandard

    held = stream.read(READ_BYTES)
    shared = None
    if len(held) >= 8 and struct.unpack_from("<I", held)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", held, 4)[0]
        while len(held) < 8 + size:
            more = stream.read(READ_BYTES)
            if not more:
                raise ValueError("the dictionary frame is cut short")
            held += more
        raw, held = held[8 : 8 + size], held[8 + size :]
        if raw[:4] == b"\x28\xb5\x2f\xfd":
            raw = zstandard.ZstdDecompressor().decompress(raw)
        shared = zstandard.ZstdCompressionDict(raw)
    decoder = zstandard.ZstdDecompressor(dict_data=shared)
    while held or (held := stream.read(READ_BYTES)):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            held = held or stream.read(READ_BYTES)
            if not held:
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(held))
            held = frame.unused_data
        yield b"".join(parts)


def _read(with_payload: bool):
    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload]
        for path, count in zip(batch.column("path").to_pylist(), batch.column("records").to_pylist()):
            files, place = _files(path)
            with files.open_input_stream(place) as stream:
                rows, held, total = [], 0, 0
                for data in frames(stream):
                    rows.append(parse(data))
                    held += len(data) if with_payload else 200
                    total += 1
                    if held > BATCH_BYTES:
                        yield {c: [r[c] for r in rows] for c in names}
                        rows, held = [], 0
                if total != count:
                    raise ValueError(f"{path} has {total} records, {count} were written")
                yield {c: [r[c] for r in rows] for c in names}

    return step


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read and check every record of the listed archives (path, records), one task for an archive.

    Returns page_id, payload_bytes, payload_digest (hexadecimal SHA-1), record_type, refers_to and, with
    `with_payload`, payload (empty for records that refer to another). A damaged record fails the read.
    """
    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload
    return arrow(archives.repartition(max(1, archives.count())), _read(with_payload), fields)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and read them back."""
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{staging_root(spark)}/warc-{uuid.uuid4().hex}")
    return read_archives(archives, with_payload=False)
