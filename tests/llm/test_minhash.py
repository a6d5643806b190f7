"""Signatures and the Hamming join over them. All texts are made up."""

import random

import numpy as np

from ratefold.llm import minhash, sets
from ratefold.llm.sets import list_column


def test_every_pair_within_the_distance_shares_a_key():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 16, (200, minhash.VALUES)).astype(np.uint16)
    for distance in (0, 1, 12, 27, 40):
        other = base.copy()
        for row in other:
            row[rng.permutation(minhash.VALUES)[:distance]] ^= 1
        shared = (minhash.chunk_keys(base, distance) == minhash.chunk_keys(other, distance)).any(axis=1)
        assert shared.all()


def test_close_signatures_are_connected_as_by_all_pairs(spark):
    """Chains of signatures, each a few numbers from the one before, among random ones."""
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 1 << 16, (60, minhash.VALUES)).astype(np.uint16)
    for k in range(1, 40):
        rows[k] = rows[k - 1]
        rows[k, rng.permutation(minhash.VALUES)[: 10 if k % 8 else 30]] ^= 5
    packed = spark.createDataFrame([(k, r.view(np.int64).tolist()) for k, r in enumerate(rows)], "set bigint, signature array<bigint>")
    links = [(r.a, r.b) for r in minhash.close_signatures(packed, 12).collect()]
    pairs = [(a, b) for a in range(60) for b in range(a) if (rows[a] != rows[b]).sum() <= 12]

    def groups(edges):
        group = list(range(60))
        for a, b in edges:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group

    assert len(pairs) > 30 and groups(links) == groups(pairs)


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    token = np.unique(rng.integers(0, 1 << 63, 1000).astype(np.uint64))
    both = np.concatenate([token[:900], np.sort(token[100:])])
    a, b = minhash.signatures(both, np.array([0, 900, 900 + len(token) - 100])).view(np.uint16)
    assert abs((a == b).mean() - 0.8) < 0.2
    assert not minhash.signatures(token[:0], np.array([0, 0, 0])).any()
    assert list_column(token[:0].view(np.int64), np.array([0, 0])).to_pylist() == [[]]


def test_a_large_group_of_near_copies_is_one_group(spark):
    """More members than one block holds; each differs from the base text in one word of its own."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = [" ".join(base[:k % 120] + [f"own{k}"] + base[k % 120 + 1 :]) for k in range(600)]
    found = minhash.near_duplicates(spark.createDataFrame([*enumerate(texts), (600, "other words here")], "doc_id bigint, text string"), n=4).collect()
    assert {r.component_id for r in found if r.doc_id < 600} == {0}
    assert {r.doc_id for r in found if r.kept} == {0, 600}


def test_a_settled_group_is_linked_with_the_rest_as_by_all_pairs(spark, monkeypatch):
    """Numbers on a line are similar next to each other; most are known to be connected."""
    monkeypatch.setattr(sets, "BLOCK_SETS", 4)

    def near(members):
        place = np.array([m[0] for m in members])
        return np.abs(place[:, None] - place[None, :]) <= 1

    places = [*range(0, 30), *range(30, 33), 40, 41, 42, 43, 44, 50, 60]
    rows = [(1, k, 0 if k < 30 else k, [k]) for k in places] + [(2, k, 100, [k]) for k in range(100, 109)]
    found = sets.linked(spark.createDataFrame(rows, "part bigint, set bigint, component bigint, values array<bigint>"), near, known="component").collect()
    group = {k: 0 if k < 30 else k for k in places}
    for r in found:
        low, high = sorted((group[r.a], group[r.b]))
        group = {k: low if g == high else g for k, g in group.items()}
    assert group == {k: 0 if k < 33 else 40 if k < 45 else k for k in places}


def test_links_are_confirmed_at_the_limit(spark):
    rows = [(1, list(range(9))), (2, list(range(1, 10))), (3, list(range(2, 11))), (4, [])]
    known = spark.createDataFrame(rows, "set bigint, values array<bigint>")
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (1, 4)], "a bigint, b bigint")
    assert {(r.a, r.b) for r in minhash.confirmed(links, known, 80).collect()} == {(1, 2), (2, 3)}
