"""Ranked search against the score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tasador.llm import jobs, ranked
from tasador.llm.ranked import best_documents
from tasador.sources.tables import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def direct(docs, items, k=20):
    counts = [(i, Counter(words(t))) for i, t in docs if words(t)]
    every, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        asked, found = Counter(words(text)), []
        for i, own in counts:
            m = 75 + 25 * sum(own.values()) * every // total
            score = sum(n * math.floor(1000 * math.log((2 * every + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * m))
                        for w, n in asked.items() if w in own)
            if score > 0:
                found.append((-score, i is None, i, i))
        out += [(item, n, i, -s) for n, (s, _, _, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard,block", [(16, 30), (4096, 500_000)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranked, "SHARD", shard)
    monkeypatch.setattr(ranked, "PASS_WORDS", block)
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice("ab") * rng.randrange(1, 5) + str(int(rng.expovariate(0.2))) for _ in range(n))
    docs = [(i, some(rng.randrange(1, 60))) for i in range(400)] + [(500 + i, "Éa aa1 AA1") for i in range(100)]
    docs += [(None, docs[5][1]), (7, "b0 b0 another"), (900, None), (901, ""), (902, "--- ."), (903, "aa1 " * 30_000)]
    rng.shuffle(docs)
    items = [(i, some(12)) for i in range(15)] + [(20, "Éa éa AA1 aa1"), (21, ""), (22, None), (23, "nowhere"), (20, "Éa éa AA1 aa1")]
    left = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    right = spark.createDataFrame(items, "item_id long, text string")
    got = best_documents(left, right, k=20)
    assert sorted(map(tuple, got.collect()), key=repr) == direct(docs, items[:-1])
    assert best_documents(left.limit(0), right).count() == 0 and best_documents(left, right.limit(0)).dtypes == got.dtypes


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs, items = ([tuple(r) for r in read_table(spark, folder, t).select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.ranked_documents(spark, folder).collect()), key=repr) == direct(docs, items)
