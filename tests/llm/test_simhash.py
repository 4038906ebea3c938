"""SimHash classes against all pairs, computed directly."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from tasador.llm.components import components
from tasador.llm.simhash import close_pairs, gray_rank, linked, near_duplicates, text_fingerprint


def classes(ids, pairs):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def direct_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(x):
    return int(x) - (1 << 64) if int(x) >= 1 << 63 else int(x)


def test_fingerprint_follows_its_definition():
    for text in ("", " \t", "One", "one TWO", "a b c", "a b c a b c a b c", "Ñ Ñ x\x0by\x1cz   ü"):
        assert text_fingerprint(text.encode(), 3) == direct_fingerprint(text), text


def test_documents_with_odd_texts(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base + " end"), (9, base.upper()), (1, None), (2, ""), (4, " \n"), (7, "short"), (8, "Short"),
            (11, base.replace("w7 ", "v7 ")), (12, "x " * 30000), (None, "lost"), (7, "short")]
    docs = spark.createDataFrame([(i, t, 1, "c") for i, t in rows], "doc_id long, text string, fingerprint int, component string")
    got = near_duplicates(docs).collect()
    prints = {i: direct_fingerprint(t) for i, t in rows if i is not None}
    want = classes(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert sorted((r.id, r.fingerprint, r.component) for r in got) == sorted(
        (i, signed(prints[i]), want[i]) for i, _ in rows if i is not None)
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [False, True])
def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch, dense):
    monkeypatch.setattr("tasador.llm.simhash.STRETCH", 200)
    monkeypatch.setattr("tasador.llm.simhash.BLOCK", 64)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 3 if dense else 300, dtype=np.uint64)
    prints = np.repeat(centres, 600 if dense else 6)
    for _ in range(5):
        flip = rng.integers(0, 20 if dense else 64, len(prints)).astype(np.uint64)
        prints = np.where(rng.random(len(prints)) < 0.6, prints ^ (np.uint64(1) << flip), prints)
    prints = np.unique(prints)
    ids = rng.permutation(len(prints)) + 10
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1))
    want = classes(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in near])
    table = spark.createDataFrame([(int(i), signed(p)) for i, p in zip(ids, prints)], "id long, fingerprint long")
    got = {r.node: r.component for r in components(close_pairs(table, 3)).collect()}
    assert {i: got.get(i, i) for i in want} == want
    order = np.argsort(gray_rank(prints))
    label = linked(prints[order], np.zeros(len(prints), np.uint64), 3)
    assert len(set(label.tolist())) == len(set(want.values()))


@pytest.mark.parametrize("partitions, batch", [(2, 10_000), (7, 10_000), (23, 10_000), (3, 150)])
def test_links_reach_across_all_cuts_of_the_order(spark, monkeypatch, partitions, batch):
    monkeypatch.setattr("tasador.llm.simhash.STRETCH", batch)
    monkeypatch.setattr("tasador.llm.simhash.BLOCK", 64)
    rng = np.random.default_rng(partitions)
    prints = []
    for start in (0, 16, 32, 48):  # pairs that have this band alone in common, with few values in it
        others = np.array([s for s in (0, 16, 32, 48) if s != start], np.uint64)
        band = rng.integers(0, 1 << 16, 5, dtype=np.uint64)[rng.integers(0, 5, 300)] << np.uint64(start)
        one = rng.integers(0, 1 << 63, 300, dtype=np.uint64) & ~np.uint64(0xFFFF << start) | band
        flips = np.uint64(1) << (others + rng.integers(0, 16, (300, 3)).astype(np.uint64))
        prints += [one, one ^ np.bitwise_or.reduce(flips, axis=1)]
    prints = np.unique(np.concatenate(prints))
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1))
    want = classes(range(len(prints)), near.tolist())
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": batch}
    before = {k: spark.conf.get(k) for k in settings}
    table = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "id long, fingerprint long")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = [(r.a, r.b) for r in close_pairs(table, 3).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert classes(want, pairs) == want


def test_components_of_long_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(200, 400)] + [(7, 7), (9, 8), (8, 9), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([1, *range(200, 400)], 1), 8: 8, 9: 8}
