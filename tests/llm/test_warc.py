"""Archives: what is written is read back, and damage is noticed."""

import hashlib
import io
import struct

import pytest

from tillcast.llm.warc import (
    DICTIONARY_MAGIC,
    InvalidArchiveError,
    frames,
    parse_record,
    plan_records,
    read_archives,
    write_archive,
    write_archives,
)

LARGE = "<p>" + "é, text. " * 200


def test_round_trip_with_revisits(spark, scratch_dir):
    pages = [(1, "http://a/ b\r\nX: y", LARGE), (2, None, LARGE), (7, "http://c", LARGE),
             (3, "http://d", "small"), (4, "http://e", "small"), (5, "http://f", None)]
    pages += [(i, f"http://g/{i}", f"<p>{i} " + "word " * i) for i in range(10, 1500)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = f"{scratch_dir}/archives"
    archives = write_archives(plan_records(df), folder, max_bytes=2_000)
    assert archives.count() > 3
    found = {row.page_id: row for row in read_archives(archives, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        row, payload = found[page_id], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        if page_id in (1, 2):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 7, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


def test_large_and_missing_ids_stay_exact(spark, scratch_dir):
    pages = [(2**60 + 1, "a", LARGE), (2**60 + 3, "b", LARGE), (None, "c", LARGE), (None, "d", "x"),
             (5, "e", "x"), (5, "e", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    folder = f"{scratch_dir}/large_ids"
    found = read_archives(write_archives(plan_records(df), folder), folder, payloads=False).collect()
    assert sorted((r.url, r.page_id, r.record_type, r.refers_to) for r in found) == [
        ("a", 2**60 + 1, "revisit", 2**60 + 3), ("b", 2**60 + 3, "response", None),
        ("c", None, "response", None), ("d", None, "response", None),
        ("e", 5, "response", None), ("e", 5, "response", None)]


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"{scratch_dir}/no_archives"
    assert read_archives(write_archives(plan_records(pages), folder), folder).count() == 0


def archive(records):
    file = io.BytesIO()
    write_archive(file, iter(records), 1 << 30)
    return file.getvalue()


def test_one_frame_per_record_behind_the_dictionary():
    records = [f"record {i} ".encode() * 50 for i in range(500)]
    content = archive(records)
    assert struct.unpack("<I", content[:4])[0] == DICTIONARY_MAGIC
    assert list(frames(io.BytesIO(content))) == records
    assert list(frames(io.BytesIO(archive([b"one"])))) == [b"one"]
    assert list(frames(io.BytesIO(b""))) == []
    with pytest.raises(InvalidArchiveError):
        list(frames(io.BytesIO(content[:-3])))
    with pytest.raises(InvalidArchiveError):
        list(frames(io.BytesIO(content + b"no frame here")))


RECORD = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\n"
          b"WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:%s\r\n"
          b"Content-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")


def test_damaged_records_are_refused():
    digest = hashlib.sha1(b"hi").hexdigest().encode()
    good = RECORD % (digest, 40)
    assert parse_record(good).payload == b"hi"
    for bad in (RECORD % (digest, 39), RECORD % (b"0" * 40, 40), good[:-1], b"", good[5:],
                good.replace(b"WARC-Date: ", b"Date: ")):
        with pytest.raises(InvalidArchiveError):
            parse_record(bad)
