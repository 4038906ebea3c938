"""Top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tasador.llm import inner_product, jobs
from tasador.llm.inner_product import top_inner_products
from tasador.sources.tables import read_table


def direct(rows, asked, k=5):
    ok = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, v in ok.items():
        if asked(q):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in ok.items() if i != q and len(w) == len(v))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard,block,together", [(50, 40, 7), (10_000, 10_000, 10_000)])
def test_results_equal_those_of_all_products(spark, monkeypatch, shard, block, together):
    monkeypatch.setattr(inner_product, "SHARD", shard)
    monkeypatch.setattr(inner_product, "BLOCK", block)
    monkeypatch.setattr(inner_product, "TOGETHER", together)
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 6)).round(1))]
    rows += [(1000 + i, [0.5] * 6) for i in range(200)] + [(2000, None), (2001, []), (2002, [1.0, None]), (2003, [float("nan")] * 6),
             (2004, [float("inf")] * 6), (2010, [1.0, 2.0]), (2020, [3.0, 1.0]), (None, [9.0] * 6), (2030, [1e9] * 6), (3, rows[3][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = top_inner_products(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == direct(rows, lambda q: q % 10 == 0)
    assert top_inner_products(table.limit(0), table).count() == 0
    assert top_inner_products(table, table.limit(0)).count() == 0


def test_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, folder).collect())) == direct(rows, lambda q: q % 50 == 0)
