"""Token sequences in training order, as binary shards for sequential, resumable reads.

Encoded documents are joined end to end and cut into sequences of one length. A keyed
Feistel permutation gives every sequence a slot among all of them; numbers that it sends
past the end walk the permutation's cycle until they fall inside. So the training order is
random but follows from the key and from how the input is partitioned, as sequences are cut
within partitions. Each shard file holds the sequences of one range of slots, all equally
long, so slot s is found by a seek and a reader resumes anywhere.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstar.llm.sentencepiece_bpe import load_model, read_model
from regstar.llm.storage import stored
from regstar.llm.word_tables import slices

_ROUNDS = 4


def _mixed(half: np.ndarray, key: int, turn: int) -> np.ndarray:
    start = np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2 ** 64)
    x = (half + start) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each number below ``size`` in an order of all of them that ``key`` fixes."""
    bits = np.uint64(max(1, (max(size, 2) - 1).bit_length() + 1 >> 1))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> bits, out[todo] & mask
        for turn in range(_ROUNDS):
            left, right = right, left ^ (_mixed(right, key, turn) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def pack_sequences(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text",
                   length: int = 2048) -> DataFrame:
    """(part, number, tokens, n_tokens, doc_ids): sequences of ``length`` ids, in order within each part.

    Every text ends with the end id. Tokens are little-endian 16-bit ids. Only
    a part's last sequence is shorter; it is filled up with end ids and ``n_tokens`` says
    how many count.
    """
    model = read_model(model_path)
    schema = pa.schema([("part", pa.int32()), ("number", pa.int64()), ("tokens", pa.binary()),
                        ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64()))])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        if pieces.size > 1 << 16:
            raise ValueError("ids of this model don't fit 16 bits")
        part, number = TaskContext.get().partitionId(), 0
        ids, owner = np.zeros(0, np.uint16), np.zeros(0, np.int64)  # owner: row of each id in ``keys``
        keys: list[int | None] = []

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, owner, keys, number
            rows = []
            for at in range(0, len(ids) if last else len(ids) - length + 1, length):
                own, docs = ids[at:at + length], owner[at:at + length]
                full = np.full(length, pieces.end_id, "<u2")
                full[:len(own)] = own
                rows.append({"part": part, "number": number, "tokens": full.tobytes(),
                             "n_tokens": len(own), "doc_ids": keys[docs[0]:docs[-1] + 1]})
                number += 1
            done = len(rows) * length
            ids, owner = ids[done:], owner[done:]
            first = int(owner[0]) if len(owner) else len(keys)
            keys, owner = keys[first:], owner - first
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            named = iter(batch.column(0).to_pylist())
            for texts in slices(batch.column(1).to_pylist()):
                more, ends = pieces.encode(texts, pieces.end_id)
                ids = np.concatenate([ids, more.astype(np.uint16)])
                owner = np.concatenate([owner, len(keys) + np.repeat(np.arange(len(texts)),
                                                                     np.diff(np.append(0, ends)))])
                keys += [next(named) for _ in texts]
                yield from cut(last=False)
        yield from cut(last=True)

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(pack, "part int, number long, tokens binary, n_tokens int, doc_ids array<long>")


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path behind a folder's address; a bare path is a mounted folder."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def write_shards(ordered: DataFrame, folder: str, shard_sequences: int) -> DataFrame:
    """Write one file per shard (a range of slots) from compressed tokens, and return (slot, shard, position, n_tokens, doc_ids) of every sequence.

    A file takes its final name only once it is whole, and a repeated task writes the
    same bytes again, so lost executors do no harm.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        unpacker, now, file, draft = zstandard.ZstdDecompressor(), None, None, ""

        def close() -> None:
            if file:
                file.close()
                system.move(draft, shard_path(path, now))

        for batch in batches:
            for shard, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens").to_pylist()):
                if shard != now:
                    close()
                    now, draft = shard, f"{path}/draft-{uuid.uuid4().hex}"
                    file = system.open_output_stream(draft)
                file.write(unpacker.decompress(tokens))
            yield batch.drop_columns(["tokens"])
        close()

    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    shards = ordered.withColumn("shard", F.expr(f"slot div {shard_sequences}").cast("int")).withColumn(
        "position", F.col("slot") % shard_sequences)
    dealt = shards.repartition("shard").sortWithinPartitions("slot")
    dealt = dealt.select("slot", "shard", "position", "n_tokens", "doc_ids", "tokens")
    return dealt.mapInArrow(write, "slot long, shard int, position long, n_tokens int, doc_ids array<long>")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def read_shard(folder: str, shard: int, length: int = 2048, position: int = 0) -> Iterator[np.ndarray]:
    """The shard's sequences from ``position`` on, read one after the other."""
    system, path = file_system(folder)
    with system.open_input_file(shard_path(path, shard)) as file:
        file.seek(position * length * 2)
        while data := file.read(length * 2):
            yield np.frombuffer(data, "<u2")


def materialise(df: DataFrame, folder: str, model_path: str, key: str = "doc_id", text: str = "text",
                length: int = 2048, shard_sequences: int = 8192, order_key: int = 1) -> DataFrame:
    """Write all texts as shards in training order under ``folder``; return the index of sequences.

    The index has a row per sequence: slot, shard, position in the shard, n_tokens and the
    keys of the documents it holds. Null and empty texts give an end id each; an empty
    table gives no shard.
    """
    packed = stored(pack_sequences(df, model_path, key, text, length), "packed-sequences", "zstd")
    counts = packed.groupBy("part").agg(F.count("*").alias("count"))  # one row per packing task
    every = Window.orderBy("part")
    firsts = counts.select("part", (F.sum("count").over(every) - F.col("count")).alias("first"),
                           F.sum("count").over(Window.partitionBy()).alias("size"))

    @F.arrow_udf("long")
    def slot_of(numbers: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), sizes[0].as_py(), order_key) if len(numbers) else [], pa.int64())

    @F.arrow_udf("binary")
    def packed_small(tokens: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(3)
        return pa.array([packer.compress(t.as_buffer()) for t in tokens], pa.binary())

    # ``firsts`` has one row per packing task, so it goes to all; the tokens move once.
    ordered = packed.join(F.broadcast(firsts), "part").withColumns({
        "slot": slot_of(F.col("first") + F.col("number"), F.col("size")), "tokens": packed_small("tokens")})
    return stored(write_shards(ordered, folder, shard_sequences), "sequence-index")
