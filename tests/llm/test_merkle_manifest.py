"""Merkle manifests against a plain tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from regstar.llm import merkle_manifest

FIELDS = ["doc_id", "text", "lang"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes, fanout):
    """The last remaining node, and for each node the (before, after) siblings of its levels."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            first = k // fanout * fanout
            path.append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + fanout])))
        at = [k // fanout for k in at]
        nodes = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0] if nodes else None, paths


def plain_manifest(rows, fanout):
    groups = {}
    for row in rows:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
        groups.setdefault(row[2], []).append((row[0] is None, row[0] or 0, leaf))
    named = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in named]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return sorted((leaf, subroot, root, tuple(path + rest))
                  for g, (subroot, paths), rest in zip(named, trees, above)
                  for (*_, leaf), path in zip(sorted(groups[g]), paths))


@pytest.fixture(scope="module")
def rows():
    """Groups of 1 to 90 rows, one of them null; null, empty, repeated and very long texts."""
    texts = [None, "", "same", "é" * 70_000, "1:a", "-"]
    made = [(k, texts[k % 6], [None, "b", "a", "é", "Z"][k % 5 if k < 200 else 1]) for k in range(250)]
    return made + [(3, "x", "lone"), (7, "same", "b"), (7, "same", "b"), (None, None, None), (None, "u", "b")]


@pytest.mark.parametrize("fanout, block", [(2, 1024), (2, 4), (3, 9)])
def test_equals_a_plain_tree(spark, rows, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle_manifest, "BLOCK", block)
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    made = merkle_manifest.manifest(df, FIELDS, fanout=fanout)
    told = made.withColumn("again", merkle_manifest.folded(F.col("leaf"), F.col("siblings"))).collect()
    assert all(r["again"] == r["root"] for r in told)
    found = sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["siblings"]))) for r in told)
    assert found == plain_manifest(rows, fanout)


def test_a_changed_row_is_noticed(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("node", F.lit("clash"))
    now = merkle_manifest.leaf_digest([F.col("doc_id"), F.when(F.col("doc_id") == 5, "new").otherwise(F.col("text")),
                                       F.col("lang")])
    made = merkle_manifest.manifest(df.withColumn("now", now), FIELDS, carry=["now", "node"])
    again = merkle_manifest.folded(F.col("now"), F.col("siblings"))
    assert [r["doc_id"] for r in made.filter(again != F.col("root")).collect()] == [5]
    assert {r["node"] for r in made.select("node").distinct().collect()} == {"clash"}


def test_few_rows(spark):
    df = spark.createDataFrame([(1, "only", None)], "doc_id long, text string, lang string")
    row = merkle_manifest.manifest(df, FIELDS).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["siblings"] == []
    assert merkle_manifest.manifest(df.limit(0), FIELDS).count() == 0


def test_proof_digest_joins_siblings_from_left_to_right(spark):
    path = F.expr("array(named_struct('before', 'a', 'after', 'b'), named_struct('before', '', 'after', 'c'))")
    made = spark.range(1).select(merkle_manifest.sibling_digest(path),
                                 merkle_manifest.sibling_digest(F.array().cast(merkle_manifest._PATH))).first()
    assert tuple(made) == (digest("abc"), digest(""))
