"""Near duplicates by SimHash fingerprints and pigeonhole blocks.

A text's fingerprint holds one bit for each majority among the hashes of its word
shingles, so texts that share most shingles differ in few bits. The 64 bits are split into
``distance + 3`` blocks. Two fingerprints that differ in at most ``distance`` bits agree in
at least three blocks, so they meet under some choice of three blocks; there their Hamming
distance is verified. Three blocks together are 32 bits at the default distance, which keeps
chance meetings rare for billions of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.llm.components import components, contract
from regstar.llm.storage import stored

SHARED_BLOCKS = 3


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The text's 64-bit SimHash, as a signed integer.

    Words are split at ASCII white space, after lower-casing A to Z. A text with fewer
    words than ``shingle`` is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(size) - 1
    starts = (ends - size + 1)[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 200):  # sums of up to 200 bits fit a byte
        bits = np.unpackbits(hashes[at:at + 200].view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint",
                     shingle: int = 3) -> DataFrame:
    """Add the SimHash of the whole text as a long column ``out``."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return df.withColumn(out, of(F.col(text)))


def block_masks(distance: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of three of the ``distance + 3`` blocks."""
    n = distance + SHARED_BLOCKS
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one block that are close, without all pairs.

    From each fingerprint reached, every close one not reached yet is linked; so a group
    of m copies gives m - 1 links.
    """
    rest = prints
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.bitwise_count(rest ^ front[0]) <= distance
            found = rest[near]
            if len(found):
                yield np.full(len(found), front[0]), found
                rest = rest[~near]
            front = np.concatenate([front[1:], found])


def linker(distance: int):
    """A function for sorted partitions of (mask number, masked bits, fingerprint)."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = [np.zeros(0, np.int64)] * 3

        def links_of(block: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            mask, masked, prints = block[0], block[1], block[2].view(np.uint64)  # bits of a negative count too
            if not len(prints):
                return
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (masked[1:] != masked[:-1])) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(prints))
            many = ends - starts > 1
            found = [x for a, b in zip(starts[many], ends[many]) for x in _close(prints[a:b], distance)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[k] for f in found]).view(np.int64)) for k in (0, 1)],
                    ["high", "low"])

        def all_links() -> Iterator[pa.RecordBatch]:
            nonlocal carried
            for batch in batches:
                rows = [np.concatenate([c, batch.column(k).to_numpy()]) for k, c in enumerate(carried)]
                last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) if len(rows[0]) else None
                if last is None:
                    continue
                whole = int(np.argmax(last))  # the last block may go on in the next batch
                yield from links_of([r[:whole] for r in rows])
                carried = [r[whole:] for r in rows]
            yield from links_of(carried)

        yield from contract(all_links())

    return link


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (high, low) that connect the distinct fingerprints at ``distance`` bits or fewer."""
    column = prints.columns[0]
    masks = F.array(*[F.lit(m) for m in block_masks(distance)])
    keyed = (prints.select(F.posexplode(masks).alias("mask", "bits"), F.col(column).alias("print"))
                   .select(F.col("mask").cast("long").alias("mask"),
                           F.col("bits").bitwiseAND(F.col("print")).alias("masked"), "print"))
    return (keyed.repartition("mask", "masked").sortWithinPartitions("mask", "masked")
                 .mapInArrow(linker(distance), "high long, low long"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(key, fingerprint long, component_id): one row per row of ``df``.

    ``component_id`` is the smallest key that can be reached over fingerprints that
    differ in at most ``distance`` bits. Null and empty texts have fingerprint 0 and link
    like any other. Only distinct fingerprints are compared, so a text that a third of
    the rows share costs as much as one.
    """
    rows = stored(with_fingerprint(df.select(F.col(key).alias("key"), F.col(text).alias("text")),
                                   "text", "print", shingle).select("key", "print"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("key").alias("first_key")), "distinct-fingerprints")
    groups = components(close_links(prints.select("print"), distance), "fingerprint-groups")
    linked = prints.join(groups, prints["print"] == groups["node"]).select("print", "first_key", "component")
    least = linked.groupBy("component").agg(F.min("first_key").alias("group_key"))
    of_group = linked.join(least, "component").select("print", "group_key")
    # Stored, so that the join of a much shared fingerprint with its rows can be split.
    named = stored(prints.join(of_group, "print", "left").select(
        "print", F.coalesce("group_key", "first_key").alias("component_id")), "fingerprint-components")
    return rows.join(named, "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")
