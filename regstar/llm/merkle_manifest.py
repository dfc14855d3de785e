"""A Merkle tree over a dataset's rows, with each row's proof against the dataset's root.

Rows are leaves: the digest of their fields. The leaves of each group, in order of their
key, form a tree, and the groups' roots, in order of the group, form one more tree on top.
At each level the children of a parent are spread over as many columns as the tree's
fanout: the columns together are hashed to the parent, and without a child's own column
they are its siblings.

Levels are worked off in blocks of about a thousand neighbouring nodes, each within one
task, so that a tree of any size needs one small shuffle for ten levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.keys import number_rows
from regstar.llm.storage import stored

#: Most nodes of a block.
BLOCK = 1024
#: Columns of a manifest beside the key, the group and those carried along.
MADE = ["leaf", "subroot", "root", "siblings"]
_PATH = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; null as ``-``."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings at each level."""
    return F.aggregate(siblings, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def sibling_digest(siblings: Column) -> Column:
    """Digest of a proof: its siblings level by level, from left to right."""
    return digest(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""))


def _depth(fanout: int, most: int) -> int:
    """Levels to fold in one block: all of a tree of ``most`` nodes, or as many as a block holds."""
    depth = 1
    while fanout ** depth < most and fanout ** (depth + 1) <= BLOCK:
        depth += 1
    return depth


def _fold_blocks(nodes: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Fold every block of ``fanout ** depth`` nodes to one.

    ``nodes`` has tree, at (0, 1, ... in its tree), size (nodes of the tree) and node.
    Adds block, top (the block's last remaining node) and path (the siblings met).
    """
    above = {f"up{k}": F.expr(f"at div {fanout ** k}L") for k in range(1, depth + 1)}
    rows = nodes.withColumns(above | {"up0": F.col("at"), "top": F.col("node")}).repartition("tree", f"up{depth}")
    for k in range(1, depth + 1):
        children = Window.partitionBy("tree", *[f"up{j}" for j in range(depth, k - 1, -1)])
        slot = F.col(f"up{k - 1}") % fanout
        rows = rows.withColumns({f"slot{s}": F.coalesce(F.max(F.when(slot == s, F.col("top"))).over(children),
                                                        F.lit("")) for s in range(fanout)})
        slots = [F.col(f"slot{s}") for s in range(fanout)]
        before = F.concat(F.lit(""), *[F.when(slot > s, c).otherwise("") for s, c in enumerate(slots[:-1])])
        after = F.concat(F.lit(""), *[F.when(slot < s, c).otherwise("") for s, c in enumerate(slots) if s])
        going_on = F.col("size") > fanout ** (k - 1)  # a single node needs no parent
        rows = rows.withColumns({"top": F.when(going_on, digest(*slots)).otherwise(F.col("top")),
                                 f"level{k}": F.when(going_on, F.struct(before.alias("before"), after.alias("after")))})
        rows = rows.drop(*[f"slot{s}" for s in range(fanout)])
    levels = F.array_compact(F.array(*[f"level{k}" for k in range(1, depth + 1)]))
    return (rows.withColumns({"block": F.col(f"up{depth}"), "path": levels.cast(_PATH)})
                .drop(*[f"up{k}" for k in range(depth + 1)], *[f"level{k}" for k in range(1, depth + 1)]))


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Fold all trees. Returns the folded blocks, lowest first, and the last node of each tree."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    passes = []
    while most > 1:
        depth = _depth(fanout, most)
        width = fanout ** depth
        passes.append(_fold_blocks(nodes, fanout, depth))
        tops = passes[-1].filter(F.col("at") % width == 0)
        nodes = stored(tops.select("tree", F.col("block").alias("at"),
                                   F.expr(f"(size + {width - 1}) div {width}L").alias("size"),
                                   F.col("top").alias("node")), "merkle-nodes")
        most = -(-most // width)
    return passes, nodes


def _descend(passes: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Give the lowest nodes their whole path, and what ``ends`` (tree, at, path, ...) tells of their tree."""
    for rows in reversed(passes):
        ends = ends.withColumnsRenamed({"at": "block", "path": "rest"})
        ends = (rows.drop("top").join(ends, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
                    .drop("block", "rest"))
        if rows is not passes[0]:
            ends = ends.drop("node", "size")
    return ends


def manifest(df: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang", fanout: int = 2,
             carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``df``: key, group, leaf, subroot, root, siblings and the columns ``carry``.

    ``siblings`` has an entry for each level from the leaf to the root: the digests
    ``before`` and ``after`` its own, empty where there are none. Leaves ascend by key
    (null last), those of equal keys by their digest, so repeated rows are leaves of their
    own and the root depends on the rows alone. Groups ascend bytewise, and null, a group
    of its own, comes first. An empty table gives an empty manifest.
    """
    named = {f"carried{k}": c for k, c in enumerate(carry)}
    rows = df.select(F.col(group).isNotNull().alias("told"), F.col(group).alias("group"), F.col(key).alias("key"),
                     leaf_digest([F.col(f) for f in fields]).alias("node"),
                     *[F.col(c).alias(name) for name, c in named.items()])
    rows = stored(rows, "merkle-leaves")
    placed = stored(number_rows(rows, ["told", "group", "key", "node"], "place"), "merkle-places")
    trees = placed.groupBy("told", "group").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = stored(trees, "merkle-trees")
    its = trees.withColumnsRenamed({"told": "its_told", "group": "its_group"})
    leaves = placed.join(its, (F.col("told") == F.col("its_told")) & F.col("group").eqNullSafe(F.col("its_group")))
    leaves = leaves.withColumn("at", F.col("place") - F.col("tree")).drop("its_told", "its_group", "told", "place")
    lower, subroots = _climb(leaves, fanout)

    order = number_rows(trees.select("tree"), ["tree"], "number")
    groups = subroots.join(order, "tree").select(
        F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("at"), F.col("tree").alias("its_tree"),
        F.lit(trees.count()).cast("long").alias("size"), "node")
    upper, root = _climb(groups, fanout)
    ends = root.select("tree", "at", F.array().cast(_PATH).alias("path"), F.col("node").alias("root"))
    tops = _descend(upper, ends) if upper else groups.join(ends, ["tree", "at"])
    tops = tops.select(F.col("its_tree").alias("tree"), F.lit(0).cast("long").alias("at"), "path", "root",
                       F.col("node").alias("subroot"))
    found = _descend(lower, tops) if lower else leaves.join(tops, ["tree", "at"])
    return found.select(F.col("key").alias(key), F.col("group").alias(group), F.col("node").alias("leaf"), "subroot",
                        "root", F.col("path").alias("siblings"), *[F.col(c).alias(name) for c, name in named.items()])
