"""Near-duplicate embeddings by NN-descent over a neighbour graph.

Each vector keeps a list of its nearest neighbours. The lists start from vectors that stand
together in several random orders (sorted by the signs of random projections) and are
refined by joining the neighbours of each vector with one another. Where a whole list is
above the threshold the list is saturated and grows, up to a limit. Links above the
threshold connect vectors into groups.

The recall is measured while searching: noisy copies of some vectors are planted in the
table, each linked to its original by construction, and rounds go on until the wanted share
of them is found. This costs the same however rare links are. The copies leave before
groups are formed.

Only two saturated lists can both lack a link that the search met. So groups that hold such
lists are compared with their neighbouring groups, where their angles allow a link.

Inside a group every pair is compared in blocks, so each vector's number of links is exact,
however many there are. This work grows with the square of a group's distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.llm.components import components
from regstar.llm.ranking import shuffled_ranks
from regstar.llm.storage import stored

_EDGES = "id long, near long, likeness double"
#: Vectors compared with one another in one numpy product.
BLOCK = 256


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of doubles as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, unit): distinct usable vectors in double precision, scaled to length one.

    Vectors that are null, empty or zero, or hold null or non-finite parts, are left out.
    """
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda a, x: a + x * x))
    rows = df.select(F.col(key).cast("long").alias("id"), parts.alias("parts")).filter(
        "id is not null and size(parts) > 0 and not exists(parts, x -> x is null or isnan(x) or abs(x) = double('inf'))")
    largest = F.array_max(F.transform("parts", F.abs))
    rows = rows.withColumn("largest", largest).filter("largest > 0")
    rows = rows.withColumn("parts", F.transform("parts", lambda x: x / F.col("largest")))
    return rows.withColumn("norm", norm).select("id", F.transform("parts", lambda x: x / F.col("norm")).alias("unit"))


def _best(ids: np.ndarray, near: np.ndarray, likeness: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near), pa.array(likeness)], ["id", "near", "likeness"])


def _top_of_block(ids: np.ndarray, units: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` nearest others of each vector among the given ones."""
    likeness = units @ units.T
    np.fill_diagonal(likeness, -2)
    k = min(most, len(ids) - 1)
    top = np.argpartition(-likeness, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    row = np.repeat(np.arange(len(ids)), k)
    return _best(ids[row], ids[top.ravel()], likeness[row, top.ravel()])


def _neighbours_in_order(most: int):
    """Compares the vectors of a sorted partition with those that stand near them."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, units = np.zeros(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            more = _matrix(batch.column(1))
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            units = more if units is None else np.concatenate([units, more])
            while len(ids) >= 2 * BLOCK:
                yield _top_of_block(ids[:BLOCK], units[:BLOCK], most)
                ids, units = ids[BLOCK // 2:], units[BLOCK // 2:]  # half a block overlaps
        for at in range(0, max(1, len(ids) - BLOCK // 2), BLOCK // 2) if len(ids) > 1 else []:
            yield _top_of_block(ids[at:at + BLOCK], units[at:at + BLOCK], most)

    return compare


def _first_lists(units: DataFrame, size: int, orders: int, most: int, seed: int) -> DataFrame:
    """Neighbour candidates from ``orders`` random orders of all vectors."""
    planes = np.random.default_rng(seed).standard_normal((orders, 62, size))
    bits = np.left_shift(np.int64(1), np.arange(61, -1, -1))

    @F.arrow_udf("array<long>")
    def places(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(vectors)
        codes = np.stack([(matrix @ p.T > 0) @ bits for p in planes], axis=1) if len(matrix) else np.zeros((0, orders))
        return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * orders,
                                        pa.array(codes.ravel().astype(np.int64)))

    placed = units.withColumn("codes", places("unit")).select(F.posexplode("codes").alias("number", "code"), "id", "unit")
    dealt = placed.repartitionByRange("number", "code", "id").sortWithinPartitions("number", "code", "id")
    return dealt.select("id", "unit").mapInArrow(_neighbours_in_order(most), _EDGES)


def _shorten(edges: DataFrame, threshold: float, most: int) -> DataFrame:
    """The ``most`` nearest of each list; a list that is above the threshold throughout may hold four times as many."""
    own = Window.partitionBy("id")
    distinct = edges.groupBy("id", "near").agg(F.max("likeness").alias("likeness"))
    ranked = distinct.withColumn("rank", F.row_number().over(own.orderBy(F.desc("likeness"), "near")))
    full = F.count(F.when((F.col("likeness") >= threshold) & (F.col("rank") <= most), 1)).over(own) >= most
    return (ranked.withColumn("full", full)
                  .filter(F.col("rank") <= F.when(F.col("full"), 4 * most).otherwise(most)).drop("rank", "full"))


def _joined_lists(edges: DataFrame, units: DataFrame, floor: float, most: int) -> DataFrame:
    """Candidates among the neighbours of each vector, itself and those that list it included."""

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("near").to_numpy()
        found = _top_of_block(ids, _matrix(group.column("unit").combine_chunks()), 4 * most)
        return pa.Table.from_batches([found]).filter(pa.compute.field("likeness") >= floor)

    lists = _shorten(edges.union(edges.select("near", "id", "likeness")), 2.0, 4 * most).select("id", "near")
    lists = lists.union(edges.select("id", F.col("id").alias("near"))).distinct()
    return (lists.join(units.withColumnRenamed("id", "near"), "near")
                 .groupBy("id").applyInArrow(compare, _EDGES))


def _planted(units: DataFrame, threshold: float, number: int, seed: int) -> DataFrame:
    """(id, unit): noisy copies of ``number`` vectors under ids of their own, each linked to its original."""

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _matrix(batch.column(1))
            rng = np.random.default_rng([seed, len(units)])
            noise = rng.standard_normal(units.shape)
            noise -= (noise * units).sum(axis=1, keepdims=True) * units
            size = np.linalg.norm(noise, axis=1, keepdims=True)
            cosine = np.where(size > 1e-6, rng.uniform(threshold + 1e-9, 1, size.shape), 1)
            made = cosine * units + np.sqrt(1 - cosine ** 2) * noise / np.maximum(size, 1e-6)
            ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(made.ravel()))],
                                             ["id", "unit"])

    drawn = units.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(number)
    named = drawn.select(F.xxhash64(F.lit("planted"), "id").alias("id"), "unit").dropDuplicates(["id"])
    return stored(named.join(units, "id", "left_anti").mapInArrow(copy, "id long, unit array<double>"), "planted-vectors")


def _grouped(units: DataFrame, links: DataFrame) -> DataFrame:
    """(id, unit, component) of all vectors; one without links is a group of its own."""
    groups = components(links, "vector-groups")
    return stored(units.join(groups, units["id"] == groups["node"], "left")
                       .select("id", "unit", F.coalesce("component", "id").alias("component")), "grouped-vectors")


def _angle(a: str, b: str) -> Column:
    """Angle between two columns of unit vectors."""
    cosine = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _bridges(dense: DataFrame, threshold: float, most: int, orders: int, seed: int) -> DataFrame:
    """(id, near): links between groups of vectors with saturated lists, at least one for each two blocks that have any.

    Each group is described by one of its vectors and the widest angle to it. Groups whose
    descriptions are neighbours are compared, without the vectors that are too far from
    the other group, in pairs of blocks.
    """
    wide = float(np.arccos(threshold)) + 1e-6
    side = 2 * BLOCK
    chosen = dense.groupBy("component").agg(F.min_by("unit", "id").alias("centre"))
    reach = (dense.join(chosen, "component").groupBy("component").agg(F.max(_angle("unit", "centre")).alias("reach")))
    chosen = stored(chosen.join(reach, "component"), "dense-groups")
    first = chosen.first()
    centres = chosen.select(F.col("component").alias("id"), F.col("centre").alias("unit"))
    near = _first_lists(centres, len(first["centre"]) if first else 1, orders, 4 * most, seed)
    near = stored(near.union(_joined_lists(near, centres, -1.0, most)), "neighbouring-groups")
    near = near.union(near.select("near", "id", "likeness")).select("id", "near").distinct()
    own = chosen.select(F.col("component").alias("id"), F.col("reach").alias("own_reach"))
    other = chosen.select(F.col("component").alias("near"), F.col("centre").alias("other"), "reach")
    reached = (dense.withColumnRenamed("id", "vector").join(near.join(own, "id").join(other, "near"),
                                                            F.col("component") == F.col("id"))
                    .filter(_angle("unit", "other") <= F.col("reach") + wide)
                    .select(F.least("id", "near").alias("low"), F.greatest("id", "near").alias("high"),
                            (F.col("id") < F.col("near")).alias("lower"), "vector", "unit"))
    reached = stored(reached, "vectors-near-other-groups")
    parts = reached.groupBy("low", "high").agg(
        *[F.ceil(F.count(F.when(F.col("lower") == is_low, 1)) / side).alias(name)
          for name, is_low in (("low_parts", True), ("high_parts", False))]).filter("low_parts > 0 and high_parts > 0")
    drawn = F.xxhash64("vector")
    own_part = F.pmod(drawn, F.when(F.col("lower"), F.col("low_parts")).otherwise(F.col("high_parts")))
    met = F.explode(F.sequence(F.lit(0), F.when(F.col("lower"), F.col("high_parts")).otherwise(F.col("low_parts")) - 1))
    dealt = reached.join(parts, ["low", "high"]).withColumn("own_part", own_part).withColumn("met", met)
    dealt = dealt.select("low", "high", F.when(F.col("lower"), F.col("own_part")).otherwise(F.col("met")).alias("row"),
                         F.when(F.col("lower"), F.col("met")).otherwise(F.col("own_part")).alias("column"),
                         "lower", "vector", "unit")

    def compare(group: pa.Table) -> pa.Table:
        lower = group.column("lower").to_numpy()
        ids, units = group.column("vector").to_numpy(), _matrix(group.column("unit").combine_chunks())
        row, column = np.nonzero(units[lower] @ units[~lower].T >= threshold)
        return pa.table({"id": ids[lower][row[:1]], "near": ids[~lower][column[:1]]})

    return dealt.groupBy("low", "high", "row", "column").applyInArrow(compare, "id long, near long")


def linked_groups(units: DataFrame, threshold: float = 0.95, most: int = 8, orders: int = 8, rounds: int = 8,
                  wanted: float = 0.99, planted: int = 1000, seed: int = 11) -> tuple[DataFrame, float]:
    """(id, unit, component) and the recall: groups of linked vectors, refined until the ``wanted`` recall.

    Lists hold neighbours within two steps of the threshold angle, as only those can lead
    to a link. A round adds new random orders, which find pairs that stand alone, and
    joins the neighbours of neighbours, which completes groups. The recall is the share of
    ``planted`` copies for which a link to the table was found.
    """
    first = units.first()
    if first is None:
        return units.withColumn("component", F.col("id")), 1.0
    floor = max(0.0, 2 * threshold ** 2 - 1)
    copies = _planted(units, threshold, planted, seed)
    searched, number_planted = units.union(copies), copies.count()
    copied = copies.select(F.col("id").alias("copy"))
    edges, recall = None, 1.0
    for number in range(rounds):
        found = _first_lists(searched, len(first["unit"]), orders, most, seed + number).filter(F.col("likeness") >= floor)
        found = stored(_shorten(found if edges is None else found.union(edges), threshold, most), "neighbours")
        edges = stored(_shorten(found.union(_joined_lists(found, searched, floor, most)), threshold, most), "neighbours")
        links = edges.filter(F.col("likeness") >= threshold).select("id", "near")
        both = links.union(links.select("near", "id"))
        told = (both.join(copied, both["id"] == copied["copy"], "left_semi")
                    .join(copied, both["near"] == copied["copy"], "left_anti"))
        recall = told.select("id").distinct().count() / max(1, number_planted)
        if recall >= wanted:
            break
    links = (links.join(copied, links["id"] == copied["copy"], "left_anti")
                  .join(copied, links["near"] == copied["copy"], "left_anti"))
    grouped = _grouped(units, links)
    full = edges.filter(F.col("likeness") >= threshold).groupBy("id").count().filter(F.col("count") >= 4 * most)
    dense = stored(grouped.join(full, "id", "left_semi"), "saturated-vectors")
    if dense.select("component").distinct().limit(2).count() > 1:
        grouped = _grouped(units, links.union(_bridges(dense, threshold, most, orders, seed)))
    return grouped, recall


def _links_in_groups(grouped: DataFrame, threshold: float) -> DataFrame:
    """(id, links): how many vectors of its group each is linked to, copies included.

    Groups are compared in pairs of blocks, so a group of any size is spread over tasks.
    """
    ranked, _ = shuffled_ranks(grouped, "component", "id")
    side = 2 * BLOCK
    blocks = ranked.withColumn("own", F.expr(f"rank div {side}")).withColumn(
        "other", F.explode(F.expr(f"sequence(0L, (total - 1) div {side})")))
    pairs = blocks.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                          "own", "id", "unit", "copies")

    def count(group: pa.Table) -> pa.Table:
        ids, copies, own = (group.column(c).to_numpy() for c in ("id", "copies", "own"))
        units = _matrix(group.column("unit").combine_chunks())
        first = own == own.min()
        near = units[first] @ units[first if first.all() else ~first].T >= threshold
        if first.all():
            np.fill_diagonal(near, False)
            return pa.table({"id": ids, "links": near @ copies})
        return pa.table({"id": np.concatenate([ids[first], ids[~first]]),
                         "links": np.concatenate([near @ copies[~first], near.T @ copies[first]])})

    return (pairs.groupBy("component", "low", "high").applyInArrow(count, "id long, links long")
                 .groupBy("id").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """(key, n_links, component_id, kept, recall): one row per row of ``df``.

    Vectors are linked when their cosine in double precision is at least ``threshold``.
    ``component_id`` is the smallest key that can be reached over links, and ``kept``
    marks its row. Unusable vectors (see ``unit_vectors``) link with nothing. Identical
    vectors are compared as one and linked to each other. The key is taken to name a
    vector. ``recall`` is the measured recall of the search, the same in every row.
    """
    units = stored(unit_vectors(df, key, vector), "unit-vectors")
    distinct = stored(units.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    grouped, recall = linked_groups(distinct.select("id", "unit"), threshold)
    grouped = grouped.join(distinct.select("id", "copies"), "id")
    shared = grouped.groupBy("component").count().filter("count > 1")
    links = _links_in_groups(grouped.join(shared, "component", "left_semi"), threshold)
    told = (grouped.join(links, "id", "left")
                    .select("unit", F.col("component").alias("component_id"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = units.join(told, "unit").select("id", "n_links", "component_id")
    rows = df.select(F.col(key).cast("long").alias("key"))
    return rows.join(found, rows["key"] == found["id"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("key"), F.lit(True)).alias("kept"), F.lit(recall).alias("recall"))
