"""Web archives (WARC): write pages as records, and put segmented records together again.

A page is archived as the HTTP response that delivered it, in chunked transfer framing.
Responses longer than a segment continue in further records. Pages with a payload that is
archived already become revisits, which only refer to it.

Spark's text writer and reader handle the files, with the end and the start of a record as
line ends, so archives of any size are written and read in parallel, and a lost executor
costs only its tasks. For that, no payload may spell the start of a record: chunks are cut
inside such a text, and the framing then stands between its halves.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
START, GAP = f"{VERSION}\r\n", "\r\n\r\n"
#: Longest content of a record; longer responses continue in the next one.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 8192
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_ID = "urn:record:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as archives state it."""
    digits = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, without the start of a record anywhere."""
    starts = [found.start() + 5 for found in re.finditer(re.escape(VERSION.encode()), payload)]
    cuts = sorted({*range(0, len(payload), CHUNK_BYTES), *starts, len(payload)})
    framed = [b"%X\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])]
    return b"".join([*framed, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(;.*)?", body[at:end], re.DOTALL) if end >= 0 else None
        if not size:
            return None
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        at = end + 2 + length
        if body[at:at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2:at])
        at += 2


def http_payload(response: bytes) -> bytes | None:
    """The payload of a whole HTTP response; None if it breaks off."""
    head, gap, body = response.partition(b"\r\n\r\n")
    if not gap:
        return None
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def _header(fields: dict[str, Column]) -> Column:
    """The start of a record: its named fields, without those that are null."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in fields.items()]
    return F.concat(F.lit(VERSION), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(GAP))


def write_archives(df: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit: int = 0, segment_bytes: int = SEGMENT_BYTES, date: datetime | None = None,
                   compression: str = "gzip") -> None:
    """Write a record per row of ``df`` to archives in ``folder``, which must be new.

    Of rows with equal payloads of at least ``least_revisit`` bytes, that with the smallest
    key holds the payload and the others refer to it. A null payload counts as empty; a
    null URL is left out. Rows that share key and payload are equal records, and rows
    without a key refer to one that has a key, if there is any. Each task writes one archive;
    with ``compression`` "none", one archive can be read by many tasks.
    """

    @F.arrow_udf("array<binary>")
    def segments(payloads: pa.Array) -> pa.Array:
        made = []
        for held in payloads:
            response = _HTTP + (b"" if held.as_py() is None else chunked(held.as_py()))
            made.append([response[at:at + segment_bytes] for at in range(0, len(response), segment_bytes)])
        return pa.array(made, pa.list_(pa.binary()))

    rows = df.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                     F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    shared = F.octet_length("payload") >= least_revisit
    firsts = rows.filter(shared).groupBy("digest").agg(F.min("key").alias("first"))
    rows = rows.join(firsts.withColumnRenamed("digest", "its"), (F.col("digest") == F.col("its")) & shared, "left")
    revisit = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))

    def record_id(of: str) -> Column:
        return F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col(of).cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))

    rows = rows.select("url", "digest", record_id("key").alias("id"),
                       F.when(revisit, record_id("first")).alias("refers_to"),
                       segments(F.when(~revisit, F.col("payload"))).alias("segments"))
    rows = rows.withColumns({"count": F.size("segments"), "total": F.aggregate(
        "segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s))})
    rows = rows.select("url", "digest", "id", "refers_to", "count", "total",
                       F.posexplode("segments").alias("at", "content"))
    first, last = F.col("at") == 0, F.col("at") == F.col("count") - 1
    several = F.col("count") > 1
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    safe_url = F.replace(F.regexp_replace("url", r"[\r\n]+", " "), F.lit(VERSION), F.lit("WARC%2F1.1"))
    header = _header({
        "WARC-Type": F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response"),
        "WARC-Record-ID": F.when(first, F.col("id")).otherwise(
            F.concat(F.rtrim(F.col("id"), F.lit(">")), F.lit(":"), F.col("at") + 1, F.lit(">"))),
        "WARC-Date": F.lit(written), "WARC-Target-URI": safe_url,
        "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha1:"), "digest")),
        "WARC-Refers-To": F.when(first, F.col("refers_to")),
        "WARC-Profile": F.when(first & F.col("refers_to").isNotNull(),
                               "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Segment-Number": F.when(several, (F.col("at") + 1).cast("string")),
        "WARC-Segment-Origin-ID": F.when(~first, F.col("id")),
        "WARC-Segment-Total-Length": F.when(several & last, F.col("total").cast("string")),
        "Content-Type": F.when(first, "application/http; msgtype=response"),
        "Content-Length": F.octet_length("content").cast("string")})
    rows.select(F.concat(header, F.col("content").cast("string"))).write.text(folder, compression, GAP)


def _field(name: str) -> Column:
    """A header field's value, whatever the case of its name; null if it is missing."""
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def read_records(spark: SparkSession, folder: str, version: str = VERSION) -> DataFrame:
    """Every record as it stands: id, type, url, refers_to, digest, origin, number, total, content, whole.

    ``origin`` is the record that a segment belongs to and ``number`` its place there.
    ``whole`` tells whether the content has its stated length. Compressed archives are
    read too, each by one task.
    """
    lines = spark.read.option("lineSep", f"{version}\r\n").schema("value string").text(folder)
    lines = lines.filter(F.octet_length("value") > 0).withColumn("header", F.substring_index("value", GAP, 1))
    length = _field("Content-Length").cast("int")
    begin = F.octet_length("header") + len(GAP)
    number = F.coalesce(_field("WARC-Segment-Number").cast("int"), F.lit(1))
    return lines.select(
        _field("WARC-Record-ID").alias("id"), _field("WARC-Type").alias("type"), _field("WARC-Target-URI").alias("url"),
        _field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        F.coalesce(_field("WARC-Segment-Origin-ID"), _field("WARC-Record-ID")).alias("origin"), number.alias("number"),
        _field("WARC-Segment-Total-Length").cast("long").alias("total"),
        _field("WARC-Segment-Number").isNotNull().alias("segmented"),
        F.substring(F.col("value").cast("binary"), begin + 1, length).alias("content"),
        F.coalesce(F.octet_length("value") == begin + length + len(GAP), F.lit(False)).alias("whole"))


def read_archives(spark: SparkSession, folder: str, version: str = VERSION) -> DataFrame:
    """One row per archived response or revisit: id, type, url, refers_to, digest, payload, complete.

    Segments are grouped by the record they continue and ordered by their number; they
    must have every number once and add up to the stated length. ``complete`` is false,
    and the payload null, where that fails, a record breaks off or its framing is broken.
    A revisit has no payload of its own. Records that occur repeatedly stay repeated.
    """

    @F.arrow_udf("binary")
    def payload_of(contents: pa.Array) -> pa.Array:
        return pa.array([http_payload(b"".join(c.as_py())) if c.is_valid else None for c in contents], pa.binary())

    records = read_records(spark, folder, version).filter(F.lower("type").isin("response", "revisit", "continuation"))
    told = ["id", "type", "url", "refers_to", "digest"]
    single = records.filter(~F.col("segmented")).select(*told, F.when(F.col("whole"), F.array("content")).alias("contents"))
    segment = F.struct("number", "content", "whole")
    grouped = records.filter("segmented").groupBy("origin").agg(
        F.max(F.when(F.col("number") == 1, F.struct(*told))).alias("told"),
        F.greatest(F.count_if(F.col("number") == 1), F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set(segment)).alias("segments"), F.max("total").alias("total"))
    contents = F.transform("segments", lambda s: s["content"])
    length = F.aggregate(contents, F.lit(0).cast("long"), lambda n, c: n + F.octet_length(c))
    sound = ((length == F.col("total")) & F.forall("segments", lambda s: s["whole"])
             & (F.transform("segments", lambda s: s["number"]) == F.sequence(F.lit(1), F.size("segments"))))
    joined = grouped.select(*[F.coalesce(F.col(f"told.{c}"), F.col("origin") if c == "id" else F.lit(None)).alias(c)
                              for c in told], F.when(sound, contents).alias("contents"),
                            F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("col")
    revisit = F.lower("type") == "revisit"
    every = single.unionByName(joined).withColumn("payload", payload_of("contents"))
    return every.select(*told, F.when(~revisit, F.col("payload")).alias("payload"),
                        F.when(revisit, F.col("contents").isNotNull()).otherwise(F.col("payload").isNotNull())
                         .alias("complete"))


def record_key(record: Column) -> Column:
    """The key of the row that ``write_archives`` gave this record id; null for other ids."""
    return F.nullif(F.regexp_extract(record, f"^<{_ID}(.*):[^:]*>$", 1), F.lit(""))
