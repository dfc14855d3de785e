"""Sources interleaved at target weights by Pfair scheduling.

The rows of a source are shuffled and cut into blocks. A source of weight w may place its
block i no earlier than slot i / w (release) and must place it before slot (i + 1) / w
(deadline). Giving every slot to the released block with the earliest deadline keeps each
source less than one block away from its weight at every point of the order.

Weights are whole numbers of slots in a repeating cycle, so only one cycle is scheduled, by
one SQL expression over the list of sources; every block then finds its slot by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.llm.ranking import shuffled_ranks


def _cycle_weights(totals: DataFrame, group: str, weights: dict[str, float] | None, exponent: float,
                   cycle: int) -> DataFrame:
    """(name, slots): whole slots per cycle, at least one each, by largest remainders."""
    if weights is None:
        target: Column = F.pow(F.col("total"), F.lit(exponent))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        target = F.coalesce(F.try_element_at(given, F.coalesce(F.col(group), F.lit(""))), F.lit(1.0))
    every = Window.partitionBy()
    named = totals.select(F.col(group).alias("name"), target.cast("double").alias("target"))
    shared = named.withColumn("length", F.greatest(F.lit(cycle), 2 * F.count("*").over(every)))
    exact = F.col("target") / F.sum("target").over(every) * (F.col("length") - F.count("*").over(every))
    shared = shared.withColumn("exact", exact).withColumn("whole", F.floor("exact"))
    rest = F.col("length") - F.count("*").over(every) - F.sum("whole").over(every)
    place = F.row_number().over(every.orderBy(F.desc(F.col("exact") - F.col("whole")), "name"))
    return (shared.withColumn("rest", rest).withColumn("place", place)
                  .select("name", "length", (1 + F.col("whole") + (F.col("place") <= F.col("rest")).cast("long"))
                          .alias("slots")))


def cycle_schedule(slots: DataFrame) -> DataFrame:
    """(name, slots, length, turn, release, deadline, at): the slot of each source's blocks in one cycle.

    Earliest deadline first among the released blocks; equal deadlines go to the name
    that sorts first.
    """
    listed = slots.groupBy("length").agg(F.expr("""
        transform(array_sort(collect_list(struct(name, slots))),
                  (s, k) -> struct(s.slots as w, k as k, s.name as name))""").alias("sources"))
    # The state holds how many blocks each source has placed, and the order so far. A slot
    # goes to the least (deadline, source) among sources with a released block.
    placed = listed.withColumn("order", F.expr("""
        aggregate(sequence(0L, length - 1),
            named_struct('placed', transform(sources, s -> 0L), 'order', cast(array() as array<int>)),
            (state, t) -> transform(array(array_min(transform(
                    filter(zip_with(sources, state.placed, (s, n) -> struct(s.w as w, s.k as k, n as n)),
                           x -> x.n < x.w and (x.n * length) div x.w <= t),
                    x -> struct(((x.n + 1) * length + x.w - 1) div x.w as deadline, x.k as k)))),
                best -> named_struct(
                    'placed', transform(state.placed, (n, k) -> if(k = best.k, n + 1, n)),
                    'order', concat(state.order, array(best.k))))[0],
            state -> state.order)"""))
    each = placed.select("length", "sources", F.posexplode("order").alias("at", "k"))
    turn = F.row_number().over(Window.partitionBy("k").orderBy("at")) - 1
    return (each.withColumn("source", F.expr("sources[k]")).withColumn("turn", turn.cast("long"))
                .select(F.col("source.name").alias("name"), F.col("source.w").alias("slots"), "length", "turn",
                        F.expr("(turn * length) div source.w").alias("release"),
                        F.expr("((turn + 1) * length + source.w - 1) div source.w").alias("deadline"),
                        F.col("at").cast("long").alias("at")))


def mix_sources(df: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5,
                group: str = "source", key: str = "doc_id", block_rows: int = 16, cycle: int = 1000,
                seed: int = 0) -> DataFrame:
    """Add each row's place in the mixed order: sort by ``slot``, then ``place``.

    ``weights`` gives target weights by source, where a source that isn't named has 1;
    without it they are the sources' row counts to the power ``exponent``, which raises
    small sources. Also adds ``weight`` (the share of slots), ``block``, ``release`` and
    ``deadline``. Every row is placed once: a source that runs out leaves its later slots
    empty, and the others keep their weights. Rows without a source are a source.
    """
    made = ["rank", "total", "weight", "block", "release", "deadline", "slot", "place"]
    rows, totals = shuffled_ranks(df.drop(*[c for c in made if c not in (group, key)]), group, key, seed)
    schedule = cycle_schedule(_cycle_weights(totals, group, weights, exponent, cycle))
    schedule = schedule.toDF(*[f"__{c}" for c in schedule.columns])  # the rows may have columns of these names
    sources = schedule.filter("__turn = 0").select(F.col("__name").alias("__source"), F.col("__slots").alias("__share"))
    rows = rows.withColumn("block", F.expr(f"rank div {block_rows}"))
    rows = rows.join(sources, rows[group].eqNullSafe(sources["__source"])).drop("__source")
    rows = rows.withColumn("__own", F.expr("block % __share")).withColumn("__round", F.expr("block div __share"))
    start = F.col("__round") * F.col("__length")
    return (rows.join(schedule, rows[group].eqNullSafe(schedule["__name"]) & (rows["__own"] == schedule["__turn"]))
                .withColumn("release", start + F.col("__release")).withColumn("deadline", start + F.col("__deadline"))
                .withColumn("weight", F.col("__slots") / F.col("__length"))
                .withColumn("place", (F.col("rank") % block_rows).cast("int")).withColumn("slot", start + F.col("__at"))
                .drop("rank", "total", "__share", "__own", "__round", *schedule.columns))
