"""Exact duplicates by Patricia tries, one per partition of text length and content hash.

Each task first joins the copies it reads in a trie of its own, so a text that a third of
all rows share travels once per task. The distinct texts are then dealt out by length and
hash, and a second trie per partition compares them byte by byte: the end node of each
text holds its smallest identifier. A trie over its memory limit moves its largest
subtrees to files and works them off one by one.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.llm.word_tables import release

_DISTINCT = "text binary, text_sha256 string, keep_id long, group_size long"
#: Bytes of text that one trie holds in memory.
TRIE_BYTES = 64_000_000


class Node:
    """The bytes that lead to it, the nodes below by first byte, and the owner of a text that ends here.

    A spilled node has files instead, each with the path from the node to the texts in it;
    the first takes new texts.
    """

    __slots__ = ("label", "below", "owner", "spilled")

    def __init__(self, label: bytes = b"", owner: tuple | None = None):
        self.label, self.owner = label, owner
        self.below: dict[int, Node] = {}
        self.spilled: list[tuple[bytes, IO[bytes]]] = []


def _joined(a: tuple | None, b: tuple) -> tuple:
    """Owner of two copies: digest, smallest identifier (null only if all are), count."""
    if a is None:
        return b
    keys = [k for k in (a[1], b[1]) if k is not None]
    return a[0], min(keys, default=None), a[2] + b[2]


def _common(text: bytes, at: int, label: bytes) -> int:
    """How many bytes of ``label`` the text has from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text[at + low:at + middle] == label[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie of byte strings with owners, which spills by subtree."""

    def __init__(self, most_bytes: int = TRIE_BYTES):
        self.root, self.most_bytes, self.held = Node(), most_bytes, 0

    def add(self, text: bytes, owner: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = Node(text[at:], owner)
                self.held += len(text) - at + 300
                break
            if not text.startswith(child.label, at):
                cut = _common(text, at, child.label)
                upper = Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.below[child.label[0]] = child
                node.below[text[at]] = child = upper
                self.held += 300
            at += len(child.label)
            if child.spilled:
                pickle.dump((text[at:], owner), child.spilled[0][1])
                return
            node = child
        else:
            node.owner = _joined(node.owner, owner)
        if self.held > self.most_bytes:
            self._spill()

    def _spill(self) -> None:
        """Move the largest subtrees below the first fork to files until half the limit is free."""
        top = self.root
        sizes = {k: sum(len(p) + 300 for p, _ in _ends(n)) for k, n in top.below.items()
                 if n.below and not n.spilled}
        for k in sorted(sizes, key=sizes.get, reverse=True):
            node = top.below[k]
            file = tempfile.TemporaryFile()
            for suffix, owner in _ends(node):
                pickle.dump((suffix, owner), file)
            earlier = [(path + at, old) for path, below in _spilled(node) for at, old in below.spilled]
            node.below, node.owner, node.spilled = {}, None, [(b"", file), *earlier]
            self.held -= sizes[k]
            if self.held < self.most_bytes // 2:
                return
        if sizes:
            return
        self.most_bytes = 2 * self.held  # a few texts longer than the limit: nothing to split

    def texts(self) -> Iterator[tuple[bytes, tuple]]:
        """Every distinct text with its owner; spilled subtrees come last."""
        yield from _ends(self.root)
        for path, node in _spilled(self.root):
            part = Trie(self.most_bytes)
            for at, file in node.spilled:
                file.seek(0)
                while True:
                    try:
                        suffix, owner = pickle.load(file)
                    except EOFError:
                        break
                    part.add(at + suffix, owner)
                file.close()
            for suffix, owner in part.texts():
                yield path + suffix, owner


def _spilled(top: Node) -> Iterator[tuple[bytes, Node]]:
    """The spilled nodes at any depth below ``top``, with the path to each."""
    stack = [(top, b"")]
    while stack:
        node, path = stack.pop()
        if node.spilled:
            yield path, node
        stack += [(n, path + n.label) for n in node.below.values()]


def _ends(top: Node) -> Iterator[tuple[bytes, tuple]]:
    """The texts held in memory below ``top``, without its own label."""
    stack = [(top, b"")]
    while stack:
        node, path = stack.pop()
        if node.owner is not None:
            yield path, node.owner
        stack += [(n, path + n.label) for n in node.below.values() if not n.spilled]


def _owners(with_text: bool, partial: bool):
    """Join equal texts of a partition; ``partial``: give out and start again at the limit."""

    def batch_of(rows: list[tuple[bytes, tuple]]) -> pa.RecordBatch:
        owners = [o for _, o in rows]
        columns = [pa.array([t for t, _ in rows], pa.binary())] if with_text else []
        columns += [pa.array([o[k] for o in owners], kind)
                    for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
        names = ["text"] * with_text + ["text_sha256", "keep_id", "group_size"]
        return pa.RecordBatch.from_arrays(columns, names)

    def out(trie: Trie) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, owner in trie.texts():
            rows.append((text if with_text else b"", owner))
            size += with_text * len(text) + 100
            if size > 8_000_000:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        trie = Trie()
        for batch in batches:
            text, *owner = (batch.column(k) for k in range(4))
            for k in range(len(text)):
                trie.add(text[k].as_py(), tuple(c[k].as_py() for c in owner))
                if partial and trie.held > TRIE_BYTES // 2:
                    yield from out(trie)
                    trie = Trie()
        yield from out(trie)

    return join


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_owners(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text_sha256, keep_id, group_size) of every distinct normalised text."""
    plain = df.select(normalised(F.col(text)).alias("text"), F.col(key).cast("long").alias("key"))
    rows = plain.select(F.col("text").cast("binary").alias("text"), F.sha2("text", 256).alias("text_sha256"),
                        F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    joined = rows.mapInArrow(_owners(with_text=True, partial=True), _DISTINCT)
    dealt = joined.repartition(F.length("text"), F.xxhash64("text"))
    return dealt.mapInArrow(_owners(with_text=False, partial=False), _DISTINCT.split(", ", 1)[1])


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``df`` with keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after joining white space; null counts as
    empty. ``keep_id`` is the smallest key among the copies, and ``kept`` marks its row.
    The key is taken to name a document: repeated rows of one key are kept or dropped
    together. Null keys own a text only if it has no other. Columns of these four names
    are replaced.
    """
    made = ["keep_id", "group_size", "kept", "text_sha256"]
    named = df.withColumn("text_sha256", F.sha2(normalised(F.col(text)), 256))
    named = named.drop(*[c for c in made[:3] if c != key])
    return (named.join(text_owners(df, key, text), "text_sha256")
                 .withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
                 .select(*[c for c in named.columns if c != "text_sha256"], *made))
