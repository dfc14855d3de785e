"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import random

import pytest

from regstar.llm import conversation_repair
from regstar.llm.conversation_repair import compress, repair_conversations

ENDS = {"": True, "s": False, "u": False, "a": True}
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def search(turns):
    """(cost, edits, repaired turns) by trying the cheapest edits first; turns are (role, text, fault)."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, edits, at, last, made = heapq.heappop(queue)
        if at == len(turns) and ENDS[last]:
            return cost, edits, list(made)
        for role in ("user", "assistant"):
            if (last, role[0]) in NEXT:
                heapq.heappush(queue, (cost + 5, edits + "I", at, role[0], made + ((role, ""),)))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last, made))
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            for new, edit, price in ((role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                if (last, new[:1]) in NEXT:
                    heapq.heappush(queue, (cost + price + extra, edits + edit, at + 1, new[:1], made + ((new, text),)))


def plain_report(rows):
    """{conversation: (gaps, blank, duplicate, truncated, illegal, cost, edits, repaired turns)}"""
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        seen, turns = set(), []
        for _, _, role, text in own:
            body = text.rstrip(" \t\n\r\v\f")
            turns.append((role, text, "blank" if not body else "duplicate" if (role, text) in seen
                          else None if body[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = {t for told, t, *_ in own if told}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                       *[sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")],
                       sum(p not in ("su", "ua", "au") for p in pairs), *search(turns))
    return found


@pytest.fixture(scope="module")
def rows():
    """Short conversations of made-up turns with every fault, odd roles, null cells and repeated turn numbers."""
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool", "seller"]
    texts = ["Hi.", "Yes!", "Why?", "cut", "", " \n", None, "é.", "end. ", " "]
    made = [(conv, rng.choice([None, k, k, k, k + 2]), rng.choice(roles[:4] if conv % 3 else roles),
             rng.choice(texts[:3] if conv % 2 else texts))
            for conv in range(120) for k in range(rng.randrange(1, 7))]
    return made + [(None, 1, "user", "x." * 200_000), (None, 2, "assistant", "ok.")]


@pytest.mark.parametrize("block", [65_536, 3])
def test_equals_a_search_through_all_edits(spark, rows, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, turns = repair_conversations(df)
    made = {}
    for r in turns.orderBy("n", "part").collect():
        made.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    expected = plain_report(rows)
    assert {r["conv_id"]: (*r[1:], made.get(r["conv_id"], [])) for r in report.collect()} == expected
    digests = {r["conv_id"]: r["sha256"] for r in conversation_repair.conversation_digests(turns).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in r[-1]).encode()).hexdigest()
                       for conv, r in expected.items() if r[-1]}


def test_compression_keeps_the_sequences():
    rng = random.Random(1)
    sequences = [[rng.randrange(3) for _ in range(rng.randrange(1, 40))] for _ in range(60)] + [[0] * 33]
    rules, short = compress(sequences, 3)

    def spelled(symbol):
        return [symbol] if symbol < 3 else [s for part in rules[symbol - 3] for s in spelled(part)]

    assert [[s for symbol in held for s in spelled(symbol)] for held in short] == sequences
    pairs = [pair for held in short for pair in zip(held, held[1:]) if pair[0] != pair[1]]
    assert len(pairs) == len(set(pairs)) and rules


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, turns = repair_conversations(df)
    assert report.count() == turns.count() == conversation_repair.conversation_digests(turns).count() == 0
