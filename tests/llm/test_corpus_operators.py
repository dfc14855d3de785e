"""Mixing, sharding, deduplication and training order against brute-force versions."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regstar.llm import (components, embedding_dedup, exact_dedup, sharding, simhash_dedup, source_mixing,
                         training_order)


def groups(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.fixture(scope="module")
def sourced(spark):
    """A hot source with a third of the rows, small ones, a null source and repeated rows."""
    rows = [(i, "hot" if i % 3 == 0 else None if i % 50 == 1 else f"s{i % 7}") for i in range(3000)] + [(5, "s5")] * 3
    return spark.createDataFrame(rows, "doc_id long, source string").withColumn("total", F.lit("kept?"))


def test_sources_stay_within_a_block_of_their_weight(sourced):
    rows = source_mixing.mix_sources(sourced, block_rows=4, cycle=50).collect()
    assert len(rows) == 3003 and len({(r["slot"], r["place"]) for r in rows}) == 3003
    blocks = defaultdict(dict)
    for r in rows:
        assert r["release"] <= r["slot"] < r["deadline"]
        blocks[r["source"]][r["slot"]] = r["weight"]
    assert len({s for b in blocks.values() for s in b}) == sum(map(len, blocks.values()))
    for slots in blocks.values():
        for placed, slot in enumerate(sorted(slots)):
            assert abs(placed - slot * slots[slot]) < 1 and abs(placed + 1 - (slot + 1) * slots[slot]) < 1


def test_given_weights_set_the_shares(sourced):
    rows = source_mixing.mix_sources(sourced, weights={"hot": 12.0}, block_rows=1, cycle=100).collect()
    first = Counter(r["source"] for r in rows if r["slot"] < 200)
    assert 105 <= first["hot"] <= 125
    assert source_mixing.mix_sources(sourced.limit(0)).count() == 0


def test_columns_named_like_the_schedule_are_kept(sourced):
    names = ["name", "length", "slots", "turn", "at"]
    rows = source_mixing.mix_sources(sourced.limit(50).withColumns({n: F.lit(n) for n in names}), cycle=20).collect()
    assert len(rows) == 50 and all(r[n] == n for r in rows for n in names)


def test_shards_match_the_mixture(sourced):
    rows = sharding.stratified_shards(sourced, shards=8).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
    assert len(rows) == 3003 and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(max(c.values()) - min(c[k] for k in range(8)) <= 2 for c in mixture.values())
    assert sharding.stratified_shards(sourced.limit(3), shards=8).count() == 3
    assert sharding.stratified_shards(sourced.limit(0), shards=8).count() == 0


TEXTS = ["", None, "a", "a b", "a  b", "a\n\tb", "a b ", "ab", "a b c", "é", "x" * 50000, "x" * 50000 + "y", "a\xa0b"]


def test_equal_texts_have_one_owner(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(TEXTS + ["a b"] * 6)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("kept", F.lit("x"))
    same = defaultdict(list)
    for i, t in rows:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in same.values() for i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(df).collect()}
    assert got == want
    assert exact_dedup.exact_duplicates(df.limit(0)).count() == 0


def test_a_trie_over_its_limit_keeps_every_text():
    rng = random.Random(4)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    small, want = exact_dedup.Trie(most_bytes=20_000), {}
    for i, t in enumerate(texts):
        small.add(t, ("", i, 1))
        want[t] = ("", min(i, want.get(t, ("", i))[1]), want.get(t, ("", 0, 0))[2] + 1)
    found = list(small.texts())
    assert len(found) == len(want) and dict(found) == want


def test_texts_that_fork_inside_a_spilled_label_are_kept():
    rng = random.Random(5)
    trie, want = exact_dedup.Trie(most_bytes=20_000), Counter()
    for header in (b"same head", b"same hut", b"same", b"sand", b"s", b"same head"):
        for _ in range(300):
            text = header + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9)))
            trie.add(text, ("", 1, 1))
            want[text] += 1
    found = list(trie.texts())
    assert len(found) == len(want) and {t: o[2] for t, o in found} == want


def test_fingerprints_link_within_three_bits(spark):
    rng = random.Random(6)
    base = [f"w{k}" for k in range(300)]
    texts = [None, "", "  ", "One two", "one TWO", "one two three"]
    for _ in range(60):
        words = list(base) if rng.random() < 0.7 else rng.sample(base, 200)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    prints = {i: simhash_dedup.fingerprint(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3]
    got = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(df).collect()}
    assert got == groups(prints, linked) and len(set(got.values())) < len(texts) - 10
    assert prints[1] == 0 and prints[3] == prints[4]
    assert simhash_dedup.near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (5000, 4999)]
    links += [(rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(200)]
    rng.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    want = groups({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    assert {r["node"]: r["component"] for r in components.components(df).collect()} == want


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(9)
    centre = rng.standard_normal((6, 16))
    vectors = [*(centre[k % 6] + 0.12 * rng.standard_normal(16) for k in range(150)), *rng.standard_normal((150, 16))]
    vectors += [vectors[0]] * 40 + [vectors[1] * 3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    df = spark.createDataFrame(rows + [(1000 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = groups(range(len(unit)), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    want = {i: (int(near[i].sum()), root[i], root[i] == i) for i in root} | {1000 + k: (0, 1000 + k, True) for k in range(6)}
    assert got == want
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_dense_groups_and_rare_links_are_joined(spark):
    rng = np.random.default_rng(3)
    ends = np.eye(32)[0], np.array([0.955, (1 - 0.955 ** 2) ** 0.5] + [0.0] * 30)
    vectors = np.concatenate([e + 0.012 * rng.standard_normal((60, 32)) for e in ends] + [rng.standard_normal((80, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert near[:60, 60:120].any() and (unit[:60] @ unit[:60].T).min() > (unit[:60] @ unit[60:120].T).max()
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    want = {i: (int(near[i].sum()) - 1, 0 if i < 120 else i) for i in range(200)}
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert got == want
    units = embedding_dedup.unit_vectors(df, "vec_id", "embedding")
    drawn, recall = embedding_dedup.linked_groups(units, rounds=1, planted=50)
    assert {r["id"]: r["component"] for r in drawn.collect()} == {i: c for i, (_, c) in want.items()} and recall >= 0.9


def test_rare_pairs_are_found_by_the_neighbour_graph(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((6000, 32))
    vectors[5700:] = vectors[:300] + 0.2 * rng.standard_normal((300, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(unit @ unit.T >= 0.95))) if a < b}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    rows = embedding_dedup.near_duplicate_vectors(df).collect()
    got = {(r["component_id"], r["vec_id"]) for r in rows if not r["kept"]}
    assert len(want) > 200 and got <= want and len(got) >= 0.97 * len(want)
    assert rows[0]["recall"] >= 0.97


def test_the_permutation_hits_every_slot_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        slots = training_order.permuted(np.arange(size), size, key=5)
        assert sorted(slots.tolist()) == list(range(size))
    assert training_order.permuted(np.arange(1000), 1000, 5).tolist() != training_order.permuted(np.arange(1000), 1000, 6).tolist()


def test_shards_hold_all_tokens_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["some words " * (k % 40) for k in range(120)] + [None, "long text " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    index = training_order.materialise(df, f"{scratch}/shards", path, length=64, shard_sequences=20).collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    assert {d for r in index for d in r["doc_ids"]} == set(range(len(texts)))
    from regstar.llm.sentencepiece_bpe import load_model, read_model
    want = Counter(load_model(read_model(path)).encode([t or "" for t in texts], 2)[0].tolist())
    got = Counter()
    for r in index:
        tokens = next(training_order.read_shard(f"{scratch}/shards", r["shard"], 64, r["position"]))
        got.update(tokens[:r["n_tokens"]].tolist())
    assert got == want


def test_the_pipeline_drops_copies_and_keeps_the_rest(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    kept = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    ids = [r["doc_id"] for r in kept.collect()]
    mixed = source_mixing.mix_sources(kept.select("doc_id", "source")).orderBy("slot", "place")
    assert [r["doc_id"] for r in kept.orderBy("slot", "place").collect()] == [r["doc_id"] for r in mixed.collect()]
    assert len(ids) == len(set(ids)) and set(ids) < {r["doc_id"] for r in docs.collect()}
    assert len(ids) > 0.8 * docs.count()
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs.limit(0), data_dir)
        assert out.count() == 0


def test_documents_without_languages_or_ids_are_kept(spark, scratch):
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}x" for _ in range(60)) for _ in range(12)]
    rows = [(k if k % 2 else None, t, None, "s", len(t)) for k, t in enumerate(texts)]
    rows += [(None, texts[1].upper(), None, "s", 1), (50, "12 34 _", None, "s", 7), (51, None, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    told = corpus_pipeline.identify_languages(spark, docs, scratch)
    assert sorted(r["text"] for r in told.collect()) == sorted([*texts, texts[1].upper()])
    assert sorted(r["text"] for r in corpus_pipeline.drop_near_copies(spark, told, scratch).collect()) == sorted(texts)
