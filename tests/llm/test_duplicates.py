"""Exact, near and passage duplicates against brute force."""

from __future__ import annotations

import hashlib
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.embeddings import embedding_groups
from strata.llm.exact import exact_groups
from strata.llm.passages import WINDOWS, _held_earlier, _send_windows, remove_repeated_passages
from strata.llm.simhash import covering_masks, link_fingerprints, simhash_groups


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 3)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    want = smallest_reachable({n for link in links for n in link} - {200}, [k for k in links if k[0] != 200])
    assert got == want
    assert connected_components(table.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_set_of_bits(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(0, 64, 1 if radius < 3 else 3), radius):
        flipped = sum(1 << b for b in bits)
        assert any(mask & flipped == 0 for mask in masks)


@pytest.mark.parametrize("direct_group", [1024, 2])
def test_fingerprint_links_span_all_close_pairs(spark, direct_group):
    rng = np.random.default_rng(1)
    start = rng.integers(0, 2**63, 6)
    prints = {int(s) for s in start}
    for s in start:  # dense clouds of neighbours up to four bits away
        for _ in range(25):
            prints.add(int(s) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, 4))))
    nodes = dict(enumerate(sorted(prints)))
    close = [(a, b) for a, b in combinations(nodes, 2) if (nodes[a] ^ nodes[b]).bit_count() <= 3]
    table = spark.createDataFrame(list(nodes.items()), "doc long, fingerprint long")
    found = [(r.a, r.b) for r in link_fingerprints(table, 3, direct_group).collect()]
    assert smallest_reachable(nodes, found) == smallest_reachable(nodes, close)


def test_near_duplicates_of_the_corpus(corpus, texts, nothing):
    got = {r.doc_id: r for r in simhash_groups(corpus).collect()}
    assert got.keys() == texts.keys()
    prints = {i: r.fingerprint & (2**64 - 1) for i, r in got.items()}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(prints, close)
    assert {got[i].fingerprint for i in (40, 41, 42)} == {0}
    assert {got[i].component_id for i in (50, 55, 60, 62, 93)} == {50}
    assert simhash_groups(nothing).count() == 0


def test_exact_duplicates_of_the_corpus(corpus, texts, nothing):
    groups = {}
    for i, text in texts.items():
        groups.setdefault((text or "").encode().lower(), []).append(i)
    want = {(i, min(g), max(g), len(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_groups(corpus).collect()} == want
    assert exact_groups(nothing).count() == 0


def test_a_text_that_fills_several_partitions_is_one_group(spark):
    rows = [(i, "same" if i % 10 else f"other {i}") for i in range(3000)]
    got = exact_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(9))
    assert got.where("group_size = 2700 and first_id = 1 and last_id = 2999").count() == 2700
    assert got.where("group_size = 1").count() == 300


def test_repeated_passages_are_cut(corpus, texts, nothing):
    first, want = {}, {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        windows = [tuple(words[s : s + 13]) for s in range(len(words) - 12)]
        covered = {s + k for s, w in enumerate(windows) if first.get(w, i) < i for k in range(13)}
        for w in windows:
            first.setdefault(w, i)
        want[i] = (len(words), len(covered), [w for k, w in enumerate(words) if k not in covered])
    cut = remove_repeated_passages(corpus)
    assert cut.columns == ["doc_id", "text", "lang", "component_id", "shard", "score", "n_words", "n_removed"]
    got = {r.doc_id: r for r in cut.collect()}
    assert {i: (r.n_words, r.n_removed, (r.text or "").encode().split()) for i, r in got.items()} == want
    assert all(got[i].text == texts[i] for i in texts if want[i][1] == 0)
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("tree_vectors", [4096, 20])
def test_embedding_links_match_brute_force(spark, tree_vectors):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0.02, 0.1, 0.15) for _ in range(6)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (501, rows[0][1], 0), (502, [2 * x for x in rows[0][1]], 0), (503, rows[0][1], None)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(600 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if k is not None and i < 600}
    links = [(a, b) for a, b in combinations(usable, 2)
             if usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98]
    root = smallest_reachable([r[0] for r in rows], links)
    want = {i: (sum(i in link for link in links), root[i]) for i, _, _ in rows}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(table, 0.98, tree_vectors).collect()}
    assert got == want
    assert embedding_groups(table.limit(0)).count() == 0


def test_almost_equal_vectors_are_told_apart(spark):
    rng = np.random.default_rng(5)
    vector = rng.normal(size=16)
    # made up for the test: one vector at 100 lengths, and one whose small entry differs in its last bits
    scaled = [(i, (vector * (1 + i / 7)).tolist(), 0) for i in range(100)]
    small = np.full(60, 1e-6, np.float32) * (1 + np.arange(60, dtype=np.float32) * np.float32(2e-7))
    close = [(200 + i, [1.0, float(x), *[0.5] * 14], 1) for i, x in enumerate(small)]
    for kind in ("double", "float"):
        table = spark.createDataFrame(scaled + close, f"vec_id long, embedding array<{kind}>, label int")
        got = {(r.vec_id >= 200, r.n_links, r.component_id) for r in embedding_groups(table).collect()}
        assert got == {(False, 99, 0), (True, 59, 200)}


def test_a_shared_passage_reaches_its_hash_range_once_a_task(spark):
    passage = " ".join(map(str, range(20)))
    docs = spark.range(100, numPartitions=2).select("id", F.lit(passage).cast("binary").alias("text"))
    sent = docs.mapInArrow(_send_windows(13, 4), WINDOWS).where("hash_range >= 0")
    assert sent.agg(F.sum(F.length("hashes"))).first()[0] == 2 * 8 * (20 - 13 + 1)


def test_settling_windows_needs_little_memory():
    """Sorting many windows takes a few bytes for each beside the windows themselves."""
    hashes = np.random.default_rng(1).integers(1, 1 << 63, 500_000).astype(np.uint64) << np.uint64(1)
    hashes, docs = np.concatenate([hashes, hashes]), np.repeat(np.arange(2), 500_000)
    tracemalloc.start()
    try:
        held = _held_earlier(hashes, docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert held.tolist() == [False] * 500_000 + [True] * 500_000
    assert peak < 20 * len(hashes)
