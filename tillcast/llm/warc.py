"""Web archives (WARC 1.1) compressed with zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; then every
record is a frame of its own, so records can be read one at a time.  Pages
with equal payloads are stored once: the others are ``revisit`` records that
name the record holding the payload.

Archives are written and read by the tasks themselves, through the file system
that the folder's address names, and never pass through the driver.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payloads below this size are always stored, as a revisit would save nothing.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 32 << 10
# The dictionary is trained on the first records of an archive, up to these bounds.
SAMPLE_RECORDS = 256
SAMPLE_BYTES = 8 << 10
LEVEL = 3

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
_CHUNK = 64 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ID = "urn:page:"


class InvalidArchiveError(ValueError):
    """An archive or one of its records breaks the format."""


@dataclass
class Record:
    """A record's headers, by lower-case name, and its payload."""

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


def plan_records(pages: DataFrame) -> DataFrame:
    """Record type of each page (page_id, url, html) and what it refers to.

    Of pages with equal payloads the one with the largest page_id is the
    response.  A null html is an empty payload.  A page without an id is always
    a response, and repeated rows of a page give equal records.
    """
    payloads = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("payload_digest", F.sha1("payload"))
    size = F.octet_length("payload")
    stored = (
        payloads.where(size >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    revisits = F.col("kept_id").isNotNull() & (F.col("page_id") != F.col("kept_id"))
    return payloads.join(stored, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("kept_id")).alias("refers_to"),
    )


def _record_bytes(page_id: str | None, url: str | None, payload: bytes, digest: str, kind: str,
                  refers_to: str | None) -> bytes:
    block = _HTTP % len(payload)
    if kind == "response":
        block += payload
    target = "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url or "")
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{page_id or ''}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        headers += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on a few records; None where they are too few."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, [sample[:SAMPLE_BYTES] for sample in samples], k=200, d=8
        )
    except zstandard.ZstdError:
        return None


def write_archive(file: BinaryIO, records: Iterator[bytes], max_bytes: int) -> tuple[int, int]:
    """Write records until the archive is full; gives their number and its size."""
    first = []
    for record in records:
        first.append(record)
        if len(first) == SAMPLE_RECORDS:
            break
    known = _dictionary(first)
    size = 0
    if known is not None:
        content = known.as_bytes()
        size += file.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        known.precompute_compress(level=LEVEL)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
    count = 0
    for part in (first, records):
        for record in part:
            size += file.write(compressor.compress(record))
            count += 1
            if size >= max_bytes and part is records:
                return count, size
    return count, size


def write_archives(records: DataFrame, folder: str, max_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write planned records as archives below ``folder``; gives the archives.

    A task that is repeated writes new files, and the table of archives, kept
    in the same folder, names only those of tasks that finished.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        rows = (
            _record_bytes(*row) for batch in batches for row in batch.itertuples(index=False)
        )
        task, number = TaskContext.get().partitionId(), 0
        for record in rows:
            name = f"pages-{task:06d}-{number:04d}-{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{root}/{name}", compression=None) as file:
                count, size = write_archive(file, chain([record], rows), max_bytes)
            yield pd.DataFrame({"archive": [name], "records": [count], "bytes": [size]})
            number += 1

    table = f"{folder}/archives"
    # As text, ids stay exact beside nulls.
    texts = {name: F.col(name).cast("string") for name in ("page_id", "refers_to")}
    written = records.select(
        "page_id", "url", "payload", "payload_digest", "record_type", "refers_to"
    ).withColumns(texts).mapInPandas(write, "archive string, records long, bytes long")
    written.write.parquet(table)
    return records.sparkSession.read.parquet(table)


def frames(file: BinaryIO) -> Iterator[bytes]:
    """The decoded records of an archive, one frame each."""
    held = file.read(8)
    known = None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", held[4:])[0]
        content = file.read(size)
        if len(content) != size:
            raise InvalidArchiveError("the dictionary is cut off")
        if content[:4] == struct.pack("<I", FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known = zstandard.ZstdCompressionDict(content)
        held = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    while held := held or file.read(_CHUNK):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (held := held or file.read(_CHUNK)):
                raise InvalidArchiveError("the last frame is cut off")
            try:
                parts.append(frame.decompress(held))
            except zstandard.ZstdError as error:
                raise InvalidArchiveError(f"not a zstandard frame: {error}") from error
            held = frame.unused_data
        yield b"".join(parts)


def parse_record(content: bytes) -> Record:
    """Split a record and check its headers, lengths and payload digest."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidArchiveError(f"a header without a colon: {line[:80]!r}")
        headers[name.lower()] = value.strip()
    needed = {"warc-type", "warc-record-id", "warc-date", "content-length"}
    if not found or not version.startswith("WARC/1.") or not needed <= headers.keys():
        raise InvalidArchiveError(f"not a WARC record: {content[:80]!r}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise InvalidArchiveError(f"{headers['warc-record-id']}: its length isn't {length}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = next((int(line.split(b":")[1]) for line in http.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")), None)
    if headers["warc-type"] == "response":
        digest = hashlib.sha1(payload).hexdigest()
        if stated != len(payload) or headers.get("warc-payload-digest") != f"sha1:{digest}":
            raise InvalidArchiveError(f"{headers['warc-record-id']}: its payload is damaged")
    return Record(headers, payload, stated or 0)


READ = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, url string")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record of the archives that ``write_archives`` gave.

    Size and digest are those of the full payload, also for revisits.  With
    ``payloads`` a last column holds the payload, null for revisits.  A damaged
    archive fails the job.
    """

    def number(uri: str | None) -> int | None:
        digits = (uri or "").strip("<>").removeprefix(_ID)
        return int(digits) if digits else None

    def rows(file: BinaryIO) -> Iterator[tuple]:
        for frame in frames(file):
            record = parse_record(frame)
            headers = record.headers
            kind = headers["warc-type"]
            row = (number(headers["warc-record-id"]), record.payload_bytes,
                   headers["warc-payload-digest"].removeprefix("sha1:"), kind,
                   number(headers.get("warc-refers-to")), headers.get("warc-target-uri") or None)
            yield (*row, record.payload if kind == "response" else None) if payloads else row

    schema = READ + (", payload binary" if payloads else "")
    columns = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = FileSystem.from_uri(folder)
        for batch in batches:
            for archive in batch["archive"]:
                with system.open_input_stream(f"{root}/{archive}", compression=None) as file:
                    held = []
                    for row in rows(file):
                        held.append(row)
                        if len(held) == 1000:
                            yield _frame(held, columns)
                            held = []
                    yield _frame(held, columns)

    return archives.select("archive").mapInPandas(read, schema)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    # Numbers stay exact only if they aren't read as floats first.
    return pd.DataFrame(rows, columns=columns, dtype=object).astype(
        {"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})
