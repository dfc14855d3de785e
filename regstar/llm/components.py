"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.llm.storage import stored

_LINKS = "high long, low long"


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a, b) and the smallest node that each can reach by them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)  # the old roots follow the smaller one too
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return nodes, nodes[root]


def contract(batches: Iterable[pa.RecordBatch], most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Replace the links that a task holds by stars: each node to its smallest reachable one.

    At most ``most`` links are held at once; a longer partition gives several stars.
    """
    held: list[np.ndarray] = []

    def stars() -> pa.RecordBatch:
        a, b = np.concatenate(held, axis=1)
        node, root = roots(a, b)
        other = node != root
        return pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(root[other])], ["high", "low"])

    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(x.shape[1] for x in held) >= most:
            yield stars()
            held = []
    if held:
        yield stars()


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: links of (high, low) with high > low."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    large = (both.join(least, "node").filter("near > node and near > least")
                 .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    kept = least.select("high", F.col("least").alias("low"))
    moved = (large.join(least, "high").filter("low > least")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return kept.union(moved).distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node that a link touches.

    ``links`` has two long columns, in any order and with repeats. The component is the
    smallest node that can be reached. Links are first contracted inside each partition;
    then large-star and small-star steps run until every link points to the smallest
    node of its component. Each step's links are written to the shared folder, and none
    ever meet on the driver.
    """
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low"))
    links = stored(links.mapInArrow(contract, _LINKS).distinct(), name)
    while True:
        step = stored(_star_round(links), name)
        told = [x.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
                for x in (links, step)]
        if told[0] == told[1]:
            break
        links = step
    return (step.select(F.col("high").alias("node"), F.col("low").alias("component"))
                .union(step.select("low", "low").distinct()))
