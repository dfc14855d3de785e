"""Web archives: exact round trips, segments, revisits and damaged records."""

import base64
import hashlib
import pathlib

import pytest
from pyspark.sql import functions as F

from regstar.llm import warc

#: Made up: payloads that spell the start of a record, its end and parts of the framing.
PAGES = ["WARC/1.1\r\nWARC-Type: response\r\n\r\nx", "a\r\n\r\nWARC/1.1", "0\r\n\r\n", "", None, "é€" * 9000,
         "WARC/1.1" * 3000, "same", "same", "<p>x</p>\n", "same"]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(k, None if k == 3 else f"http://x/{k}\r\nWARC/1.1", page) for k, page in enumerate(PAGES, 10)]
    rows += [(None, "http://no-key", "alone"), (30, "u", "twice"), (30, "u", "twice"), (31, "u", "z" * 5000)]
    return spark.createDataFrame(rows + rows[-1:], "page_id long, url string, html string").withColumn("id", F.lit("clash"))


@pytest.mark.parametrize("segment", [7, 100, 16_384])
def test_pages_come_back_whole(spark, pages, scratch, monkeypatch, segment):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 999)
    warc.write_archives(pages, f"{scratch}/archives", segment_bytes=segment)
    found = warc.read_archives(spark, f"{scratch}/archives").withColumns(
        {"key": warc.record_key(F.col("id")).cast("long"), "to": warc.record_key(F.col("refers_to")).cast("long"),
         "made": warc.payload_digest(F.col("payload"))}).collect()
    assert all(r["complete"] for r in found)
    plain = [(r["page_id"], (r["html"] or "").encode()) for r in pages.collect()]
    expected = []
    for key, payload in plain:
        first = min((k for k, p in plain if p == payload and k is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((key, digest, None, first) if key != first else (key, digest, payload, None))
    assert sorted(map(repr, expected)) == sorted(
        repr((r["key"], r["digest"], r["payload"] if r["payload"] is None else bytes(r["payload"]), r["to"]))
        for r in found)
    assert all(r["made"] == r["digest"] for r in found if r["type"] == "response")


@pytest.mark.parametrize("least, types", [(4, {"response": 14, "revisit": 2}), (5, {"response": 16})])
def test_small_payloads_are_not_revisited(spark, pages, scratch, least, types):
    warc.write_archives(pages, f"{scratch}/archives", least_revisit=least)
    found = warc.read_archives(spark, f"{scratch}/archives").groupBy("type").count().collect()
    assert dict(map(tuple, found)) == types


def test_foreign_and_damaged_records(spark, scratch):
    """Records of another writer: plain bodies, other header case, a lost and a cut segment."""
    def record(kind, name, content, length=None, **more):
        fields = {"WARC-Type": kind, "warc-record-id": name, "Content-Length": length or len(content), **more}
        head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
        return f"WARC/1.0\r\n{head}\r\n".encode() + content + b"\r\n\r\n"

    http = b"HTTP/1.0 200 OK\r\n\r\n"
    one = {"WARC_Segment_Number": 1}
    records = [
        record("warcinfo", "<i>", b"software: x"), record("response", "<a>", http + b"\xff\x00plain"),
        record("continuation", "<b3>", b"c", WARC_Segment_Origin_ID="<b>", WARC_Segment_Number=3,
               WARC_Segment_Total_Length=len(http) + 3),
        record("response", "<b>", http + b"a", **one),
        record("continuation", "<b2>", b"b", WARC_Segment_Origin_ID="<b>", WARC_Segment_Number=2),
        record("response", "<lost>", http + b"a", **one),
        record("continuation", "<l3>", b"c", WARC_Segment_Origin_ID="<lost>", WARC_Segment_Number=3,
               WARC_Segment_Total_Length=len(http) + 3),
        record("response", "<chunks>", b"HTTP/1.1 200 OK\r\nTransfer-encoding: Chunked\r\n\r\n3;x=y\r\nabc\r\n0\r\n\r\n"),
        record("response", "<bad>", b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n9\r\nabc\r\n"),
        record("response", "<cut>", http + b"abc", length=999)]
    folder = pathlib.Path(scratch, "foreign")
    folder.mkdir()
    (folder / "a.warc").write_bytes(b"".join(records[:4]))
    (folder / "b.warc").write_bytes(b"".join(records[4:]))
    found = {r["id"]: (r["payload"] and bytes(r["payload"]), r["complete"])
             for r in warc.read_archives(spark, str(folder), "WARC/1.0").collect()}
    assert found == {"<a>": (b"\xff\x00plain", True), "<b>": (b"abc", True), "<lost>": (None, False),
                     "<chunks>": (b"abc", True), "<bad>": (None, False), "<cut>": (None, False)}


def test_no_pages(spark, pages, scratch):
    warc.write_archives(pages.limit(0), f"{scratch}/archives")
    assert warc.read_archives(spark, f"{scratch}/archives").count() == 0
