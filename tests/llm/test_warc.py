"""Web archives: exact round trips of payloads made up for the test."""

import gzip
import hashlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from campus_lake.llm.warc import _chunks, read_archives, write_archives

SCHEMA = "id long, uri string, payload binary, chunk string"


def digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def payloads() -> dict[int, bytes]:
    long = bytes(range(256)) * 40
    return {
        1: b"<html>one</html>",
        2: b"line\nline\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
        3: b"",
        4: long,
        5: b"\n" * 2500,
        6: b"x" * 1000,
        7: b"x" * 1001 + b"\r\n",
        8: "é".encode() * 999,
        9: b"<html>one</html>",
        10: long,
        11: b"",
    }


def test_round_trip(spark, scratch_dir):
    want = payloads()
    rows = [(i, f"http://example.org/{i} x\n", p, "") for i, p in want.items()] + [(12, None, None, "")]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch_dir}/a", chunk_bytes=1000)
    chunks = read_archives(spark, f"{scratch_dir}/a", chunk_bytes=700).collect()
    found: dict = {}
    for r in sorted(chunks, key=lambda r: (r["record_id"], r["chunk"])):
        found.setdefault(int(r["record_id"][14:-1]), []).append(r)
    first = {1: None, 9: 1, 4: None, 10: 4, 3: None, 11: 3, 12: 3}
    assert sorted(found) == [*range(1, 13)]
    for i, rows in found.items():
        data, last = want.get(i, b""), rows[-1]
        refers = first.get(i)
        assert [r["chunk"] for r in rows] == [*range(len(rows))]
        assert [r["last"] for r in rows] == [False] * (len(rows) - 1) + [True]
        assert (last["record_type"], last["refers_to"]) == (("revisit", f"<urn:x-record:{refers}>") if refers else ("response", None))
        assert (last["payload_bytes"], last["payload_digest"], last["intact"]) == (len(data), digest(data), True)
        if not refers:
            so_far = b""
            for r in rows:
                assert len(r["data"]) <= 700
                so_far += r["data"]
                assert (r["payload_bytes"], r["payload_digest"]) == (len(so_far), digest(so_far))
            assert so_far == data
    short = read_archives(spark, f"{scratch_dir}/a", payloads=False)
    assert short.count() == 12 and short.where("data IS NOT NULL OR NOT last").count() == 0


def test_small_payloads_need_not_be_shared(spark, scratch_dir):
    rows = [(i, "u", b"same", "") for i in (3, 1, 2)] + [(i, "u", b"longer", "") for i in (5, 4)]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a", least_bytes=5)
    got = read_archives(spark, f"{scratch_dir}/a").where("record_type = 'revisit'").collect()
    assert [(r["record_id"], r["refers_to"]) for r in got] == [("<urn:x-record:5>", "<urn:x-record:4>")]


def test_repeated_missing_and_no_ids(spark, scratch_dir):
    rows = [(1, "u", b"a", ""), (1, "u", b"a", ""), (None, "u", b"a", ""), (None, "u", b"b", ""), (None, "u", b"b", "")]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a")
    got = read_archives(spark, f"{scratch_dir}/a").groupBy("record_id", "record_type").count().collect()
    assert {tuple(r) for r in got} == {("<urn:x-record:1>", "response", 2), ("<urn:x-record:>", "revisit", 1), ("<urn:x-record:>", "response", 2)}
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_hot_payload_and_file_format(spark, scratch_dir):
    pages = spark.range(3000).select("id", F.lit("http://example.org/").alias("uri"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).cast("binary").alias("payload"))
    write_archives(pages, f"{scratch_dir}/a")
    got = read_archives(spark, f"{scratch_dir}/a", payloads=False)
    assert got.where("refers_to = '<urn:x-record:0>'").count() == 999
    path = got.where("record_id = '<urn:x-record:0>'").first()["file"].removeprefix("file:")
    text = gzip.open(path).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


@pytest.mark.parametrize("cut", [0, 3])
def test_truncated_and_altered_archives_are_told(cut):
    body = b"HTTP/1.1 200 OK\r\n\r\nhello world"
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest: sha1:" + digest(b"hello world").encode()
    record = head + b"\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: %d\r\n\r\n" % len(body) + body
    lines = record[: len(record) - cut].split(b"\n")
    (row,) = _chunks(iter(lines), "f", 100)
    assert row[5] == b"hello world"[: 11 - cut] + (b"\n" if cut else b"")
    assert row[9] is (cut == 0)
    (row,) = _chunks(iter(record.replace(b"hello", b"jello").split(b"\n")), "f", 100)
    assert row[9] is False
