"""Faults of chat conversations, and the cheapest edits that make them well-formed.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn can be kept, given another role or deleted, and turns can
be inserted; blank and repeated turns have to go, and truncated ones cost extra if they stay.

What edits cost depends on the turns' roles and faults alone. Those sequences are compressed
by Re-Pair: the most frequent pair of neighbours becomes a new symbol, until no pair occurs
twice. For each symbol a min-plus matrix tells the cheapest edits that lead from one state of
the well-formed pattern to another. A rule's matrix is the product of its two parts', so work
on a passage is done once for all conversations that hold it. Edits are kept as ropes, which
are spelled out only where costs tie and in the end.

Turns are numbered over all conversations and cut into blocks of equal length, so a
conversation of any length is shared among tasks; its parts' matrices are multiplied last.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.functions.keys import number_rows
from regstar.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Turns that one task compresses and evaluates at once.
BLOCK = 65_536
#: ASCII white space; a turn of nothing else is blank.
SPACE = r"\x20\x09-\x0D"
ENDINGS = ".!?"

# States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
#: Where a turn of a role leads from each state; other steps are not well-formed.
_STEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_ROLES = "sua"  # initials; any other is number 3
_FINE, _MUST_GO, _TRUNCATED = range(3)


class Rope:
    """Two texts joined, spelled out on demand."""

    __slots__ = ("parts", "text")

    def __init__(self, left: Rope | str, right: Rope | str):
        self.parts, self.text = (left, right), None

    def __str__(self) -> str:
        if self.text is None:
            spelled, waiting = [], [self]
            while waiting:
                rope = waiting.pop()
                if isinstance(rope, str) or rope.text is not None:
                    spelled.append(rope if isinstance(rope, str) else rope.text)
                else:
                    waiting += reversed(rope.parts)
            self.text, self.parts = "".join(spelled), ()
        return self.text


def joined(left: Rope | str, right: Rope | str) -> Rope | str:
    return left if right == "" else right if left == "" else Rope(left, right)


#: Cheapest (cost, edits) for each (from, to) that edits can lead along.
Matrix = dict[tuple[int, int], tuple[int, Rope | str]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits through both; of equal costs those that sort first.

    Edits of equal cost over the same turns are never a beginning of one another, as one
    would hold more insertions, so the order of the parts is that of the whole.
    """
    best: Matrix = {}
    onward = defaultdict(list)
    for (a, b), found in second.items():
        onward[a].append((b, found))
    for (a, b), (cost, edits) in first.items():
        for c, (more, rest) in onward[b]:
            held = best.get((a, c))
            if held is None or cost + more <= held[0]:
                both = joined(edits, rest)
                if held is None or cost + more < held[0] or str(both) < str(held[1]):
                    best[a, c] = cost + more, both
    return best


def _insertions() -> Matrix:
    """The cheapest insertions, or none, from each state to each other."""
    one = {(a, b): (INSERT_COST, INSERT) for role in "ua" for a, b in _STEPS[role].items()}
    none = {(a, a): (0, "") for a in _STATES}
    return product({**one, **none}, {**one, **none})


INSERTIONS = _insertions()


def turn_matrix(role: int, fault: int) -> Matrix:
    """What one turn's edits cost, with any insertions before it."""
    made: Matrix = {(a, a): (DELETE_COST, DELETE) for a in _STATES}
    if fault != _MUST_GO:
        extra = TRUNCATED_COST if fault == _TRUNCATED else 0
        for initial, steps in _STEPS.items():
            if role == _ROLES.index(initial):
                edit = extra, KEEP
            elif initial != "s":
                edit = extra + REROLE_COST, REROLE
            else:
                continue
            for a, b in steps.items():
                made[a, b] = min(made.get((a, b), edit), edit)
    return product(INSERTIONS, made)


def compress(sequences: Sequence[Sequence[int]], symbols: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: rules (rule k stands for symbol ``symbols + k``) and the sequences in their terms."""
    flat = [s for sequence in sequences for s in (*sequence, -1)]
    after, before = list(range(1, len(flat) + 1)), list(range(-1, len(flat) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for at in range(len(flat) - 1):
        if flat[at] >= 0 and flat[at + 1] >= 0:
            places[flat[at], flat[at + 1]].add(at)
    queue = [(-len(found), pair) for pair, found in places.items()]
    heapq.heapify(queue)
    rules: list[tuple[int, int]] = []
    while queue:
        count, pair = heapq.heappop(queue)
        now = len(places[pair])
        if now < 2:
            continue
        if now != -count:  # the count has changed since it was queued
            heapq.heappush(queue, (-now, pair))
            continue
        made = symbols + len(rules)
        rules.append(pair)
        grown = set()
        for at in sorted(places.pop(pair)):
            right = after[at]
            if flat[at] != pair[0] or flat[right] != pair[1]:
                continue  # overlaps the occurrence before
            left, rest = before[at], after[right]
            if left >= 0 and flat[left] >= 0:
                places[flat[left], flat[at]].discard(left)
                places[flat[left], made].add(left)
                grown.add((flat[left], made))
            if flat[rest] >= 0:
                places[flat[right], flat[rest]].discard(right)
                places[made, flat[rest]].add(at)
                grown.add((made, flat[rest]))
            flat[at], flat[right] = made, -2
            after[at], before[rest] = rest, at
        for found in grown:
            heapq.heappush(queue, (-len(places[found]), found))
    short, at = [], 0
    for sequence in sequences:
        held, end = [], at + len(sequence)
        while at < end:
            held.append(flat[at])
            at = after[at]
        short.append(held)
        at = end + 1
    return rules, short


def sequence_matrices(sequences: Iterable[bytes]) -> dict[bytes, Matrix]:
    """The matrix of every distinct sequence of turns (a byte each: role + 4 * fault)."""
    distinct = sorted(set(sequences))
    rules, short = compress(distinct, 12)
    matrices = [turn_matrix(k % 4, k // 4) for k in range(12)]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    found = {}
    for sequence, terms in zip(distinct, short):
        matrix = matrices[terms[0]]
        for term in terms[1:]:
            matrix = product(matrix, matrices[term])
        found[sequence] = matrix
    return found


def _evaluate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matrix of each conversation's part in a block, from (block, part, n, symbol) in order."""
    held: list[np.ndarray] = []

    def parts() -> pa.RecordBatch:
        part, n, symbol = np.concatenate(held, axis=1)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        ends = np.append(starts[1:], len(part))
        told = symbol.astype(np.uint8).tobytes()
        sequences = [told[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        matrices = {s: [{"from": a, "to": b, "cost": cost, "edits": str(edits)} for (a, b), (cost, edits) in m.items()]
                    for s, m in sequence_matrices(sequences).items()}
        return pa.RecordBatch.from_arrays(
            [pa.array(part[starts]), pa.array(n[starts]), pa.array([matrices[s] for s in sequences], _MATRIX)],
            ["conversation", "n", "matrix"])

    now = None
    for batch in batches:
        columns = np.stack([c.to_numpy() for c in batch.columns])
        for block, run in groupby(range(batch.num_rows), columns[0].__getitem__) if batch.num_rows else ():
            run = list(run)
            if held and block != now:
                yield parts()
                held = []
            now = block
            held.append(columns[1:, run[0]:run[-1] + 1])
    if held:
        yield parts()


_MATRIX = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def turn_edits(edits: str) -> list[str]:
    """What stands in place of each turn: K, U and A for itself as it is, as user or as assistant turn,
    u and a for inserted turns. Roles follow from the end, as the last turn is the assistant's."""
    left, made, now = len(edits) - edits.count(DELETE), [], ""
    for edit in edits:
        if edit == DELETE:
            made.append(now)
            now = ""
            continue
        role = "a" if left % 2 else "u"
        left -= 1
        if edit == INSERT:
            now += role
        else:
            made.append(now + (KEEP if edit == KEEP else role.upper()))
            now = ""
    if now:
        made[-1] += now
    return made


def _combine_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each whole conversation from its parts' matrices, in order."""
    def whole(conversation: int, first: int, matrix: Matrix) -> dict:
        ends = product(matrix, INSERTIONS)
        cost, edits = min((cost, str(edits)) for (a, b), (cost, edits) in ends.items()
                          if a == _START and b in (_START, _ASSISTANT))
        return {"conversation": conversation, "first": first, "cost": cost, "audit": edits, "edits": turn_edits(edits)}

    now, first, matrix = None, 0, {}
    for batch in batches:
        rows = []
        for conversation, n, listed in zip(*(c.to_pylist() for c in batch.columns)):
            part = {(x["from"], x["to"]): (x["cost"], x["edits"]) for x in listed}
            if conversation == now:
                matrix = product(matrix, part)
                continue
            if now is not None:
                rows.append(whole(now, first, matrix))
            now, first = conversation, n
            matrix = {k: found for k, found in part.items() if k[0] == _START}
        yield pa.RecordBatch.from_pylist(rows, _WHOLE)
    if now is not None:
        yield pa.RecordBatch.from_pylist([whole(now, first, matrix)], _WHOLE)


_WHOLE = pa.schema([("conversation", pa.int64()), ("first", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                    ("edits", pa.list_(pa.string()))])


class Repair(NamedTuple):
    """``report`` has a row per conversation, ``turns`` the repaired turns in order of (n, part)."""

    report: DataFrame
    turns: DataFrame


def _judged_turns(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns, numbered by conversation and turn, with role number and first fault."""
    said = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(conv).alias("conv"), F.col(turn).isNotNull().alias("told"), F.col(turn).alias("turn"),
                     F.coalesce(F.col(role), F.lit("")).alias("role"), said.alias("text"),
                     F.left(said, F.lit(100)).alias("opening"), F.sha2(said, 256).alias("digest"))
    rows = stored(number_rows(rows, ["conv", "told", "turn", "role", "opening", "digest"], "n").drop("told", "opening"),
                  "numbered-turns")
    # The first of a conversation's equal turns stands for its digest; the others repeat it.
    firsts = rows.groupBy("conv", "role", "digest").agg(F.min("n").alias("n"), F.lit(True).alias("new")).select("n", "new")
    conversations = rows.groupBy("conv").agg(F.min("n").alias("conversation"))
    last = F.right(F.regexp_replace("text", f"[{SPACE}]+$", ""), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("new").isNull(), "duplicate")
              .when(~F.contains(F.lit(ENDINGS), last), "truncated"))
    judged = rows.drop("digest").join(firsts, "n", "left").withColumn("fault", fault).drop("new")
    its = conversations.withColumnRenamed("conv", "its")
    return stored(judged.join(its, F.col("conv").eqNullSafe(F.col("its"))).drop("its"), "judged-turns")


def _role_number(role: Column) -> Column:
    at = F.instr(F.lit(_ROLES), F.left(role, F.lit(1)))
    return F.when((role == "") | (at == 0), len(_ROLES)).otherwise(at - 1)


def repair_conversations(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> Repair:
    """Find each conversation's faults and its cheapest repair.

    Turns are taken by ``turn`` (null first), those of equal number by role and text. Null
    roles and texts count as empty; rows without a conversation are one. A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text occurred before) or ``truncated``
    (ends without one of ``ENDINGS``). The report also has ``gaps`` (turn numbers missing
    between the first and last), ``illegal`` (neighbours whose roles may not follow one
    another), ``cost`` and ``audit`` (the edits in order, a letter each; of equally cheap
    ones those that sort first). An empty table gives an empty report.
    """
    rows = _judged_turns(df, conv, turn, role, text)
    number = _role_number(F.col("role"))
    kind = F.when(F.col("fault") == "truncated", _TRUNCATED).when(F.col("fault").isNotNull(), _MUST_GO).otherwise(_FINE)
    symbols = rows.select(F.expr(f"n div {BLOCK}").alias("block"), "conversation", "n",
                          (number + 4 * kind).cast("long").alias("symbol"))
    parts = symbols.repartition("block").sortWithinPartitions("n").mapInArrow(
        _evaluate_blocks, "conversation long, n long, matrix array<struct<from:int,to:int,cost:long,edits:string>>")
    whole = stored(parts.repartition("conversation").sortWithinPartitions("conversation", "n").mapInArrow(
        _combine_parts, "conversation long, first long, cost long, audit string, edits array<string>"), "repairs")

    # A turn and the next one meet under the later one's number.
    initial = F.left("role", F.lit(1))
    pairs = rows.select("conversation", "n", initial.alias("later")).join(
        rows.select(F.col("conversation").alias("its"), (F.col("n") + 1).alias("n"), initial.alias("earlier")), "n")
    illegal = pairs.filter((F.col("conversation") == F.col("its"))
                           & ~F.concat("earlier", "later").isin("su", "ua", "au")).groupBy("conversation").agg(
        F.count("*").alias("illegal"))
    counts = rows.groupBy("conversation").agg(
        F.first("conv").alias(conv),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = counts.join(whole.select("conversation", "cost", "audit"), "conversation").join(
        illegal, "conversation", "left").select(
        conv, "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"),
        "cost", "audit")

    edits = whole.select("first", F.posexplode("edits").alias("at", "edit")).select(
        (F.col("first") + F.col("at")).alias("n"), "edit").filter("edit != ''")
    turns = rows.join(edits, "n").select("conv", "n", "role", "text",
                                         F.posexplode(F.regexp_extract_all("edit", F.lit("."), 0)).alias("part", "as"))
    again = F.col("as").isin("K", "U", "A")
    turns = turns.select(
        F.col("conv").alias(conv), "n", "part",
        F.when(F.col("as") == KEEP, F.col("role")).when(F.lower("as") == "u", "user").otherwise("assistant").alias(role),
        F.when(again, F.col("text")).otherwise("").alias(text))
    return Repair(report, turns)


def conversation_digests(turns: DataFrame, conv: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """(conv, sha256) of each conversation's ``role:text`` lines, read through once in order."""
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Hashable = digests  # no conversation yet
        told = None
        for batch in batches:
            done = []
            for key, line in zip(*(c.to_pylist() for c in batch.columns)):
                if told is None or key != now:
                    if told:
                        done.append((now, told.hexdigest()))
                    now, told = key, hashlib.sha256(line.encode())
                else:
                    told.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)],
                                             ["conv", "sha256"])
        if told:
            yield pa.RecordBatch.from_arrays([pa.array([now], kinds[0]), pa.array([told.hexdigest()])],
                                             ["conv", "sha256"])

    lines = turns.select(F.col(conv).cast("long").alias("conv"), "n", "part", F.concat(role, F.lit(":"), text).alias("line"))
    kinds = [pa.int64(), pa.string()]
    dealt = lines.repartition("conv").sortWithinPartitions("conv", "n", "part").select("conv", "line")
    return dealt.mapInArrow(digests, "conv long, sha256 string").withColumnRenamed("conv", conv)
