"""Quality and toxicity models: held-out accuracy on the stored labels, the
field's marginals against all state sequences, and odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tasador.llm import jobs, quality, toxicity
from tasador.sources.tables import read_table


def test_marginals_equal_those_over_all_state_sequences():
    rng = np.random.default_rng(3)
    counts, moves = np.array([4, 1, 3]), rng.normal(size=(2, 2))
    odds = rng.normal(size=8)
    good, pairs = quality.forward_backward(odds, counts, moves)
    want, seen, at = [], np.zeros((2, 2)), 0
    for n in counts:
        states = np.array(list(product((0, 1), repeat=int(n))))
        w = np.exp(states @ odds[at:at + n] + moves[states[:, :-1], states[:, 1:]].sum(1))
        w /= w.sum()
        want += (w @ states).tolist()
        for t in range(n - 1):
            np.add.at(seen, (states[:, t], states[:, t + 1]), w)
        at += n
    assert np.allclose(good, want) and np.allclose(pairs, seen)


def test_features_do_not_depend_on_other_texts():
    texts = [b"", b"One line.\n\nX x x x x x", b"\n", b"AB CD!! 12\nlast | one |"]
    together, _, counts = quality.line_features(texts)
    alone = np.concatenate([quality.line_features([t])[0] for t in texts])
    assert np.allclose(together, alone) and counts.tolist() == [1, 3, 2, 2]


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = jobs.quality_scores(spark, folder)
    found = scores.where("held_out").join(read_table(spark, folder, "labels"), "doc_id").select("predicted", "quality").toPandas()
    bad = found[found.quality == 0]
    assert len(bad) > 50 and (found.predicted == found.quality).mean() > 0.97 and (bad.predicted == 0).mean() > 0.85


@pytest.mark.parametrize("kinds", [0, 2])
def test_toxicity_of_unseen_documents(spark, data_root, kinds):
    folder = f"{data_root}/sf0.1"
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 > 0"), kinds=kinds)
    rest = labels.where("doc_id % 3 = 0").withColumnRenamed("doc_id", "id")
    found = toxicity.score_toxicity(docs, model).join(rest, "id").toPandas()
    caught = found.p_toxic >= 0.5
    assert caught[found.toxic == 1].mean() > 0.8 and caught[found.toxic == 0].mean() < 0.005


def test_later_categories_use_earlier_ones():
    # made-up texts: the second category holds where the first word is there twice over
    texts = [f"alpha w{i % 7}" if i % 2 else f"beta w{i % 5}" for i in range(200)]
    first = np.array([i % 2 for i in range(200)], float)
    chain = toxicity.fit_chain(texts, np.column_stack([first, first]), ["one", "two"])
    assert chain.links[0, 1] > 0 and chain.links[1, 0] == 0
    p = chain.probabilities(["alpha", "beta", ""])
    assert p[0].min() > 0.5 > p[1].max()


def test_kinds_of_toxic_text_are_found():
    # made-up texts: two sets of telling words that don't meet, and plain texts
    rng = np.random.default_rng(0)
    sets = [[f"{letter * 3}{chr(97 + i)}" for i in range(8)] for letter in "xyz"]
    kind = np.array([0] * 240 + [1] * 160 + [2] * 800)
    texts = [" ".join(rng.choice(sets[k], 4)) + " common" for k in kind]
    found = toxicity._kinds(texts, (kind < 2).astype(float), 2)
    assert (found == (kind[:, None] == [0, 1])).all()
    chain = toxicity.fit_chain(texts, np.column_stack([found, kind < 2]), ["kind1", "kind2", "toxic"])
    assert {t[:3] for t in chain.telling("kind2", 5)} == {"yyy"}
    assert toxicity.group_texts(np.zeros((3, 0)), 2).tolist() == [-1] * 3
    assert toxicity.group_texts(np.array([[1.0], [0.0], [1.0]]), 2).tolist() == [0, -1, 0]
    assert not toxicity._kinds(["a b", "c"], np.zeros(2), 2).any()


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows_get_scores(spark, labelled):
    rows = [(1, None), (1, ""), (2, "word " * 50_000), (None, "text\n" * 3), (3, "ok"), (3, "ok")]
    docs = spark.createDataFrame([(i, t, 0.5, 1) for i, t in rows], "doc_id long, text string, score double, p_toxic int")
    labels = spark.createDataFrame([(3, 1, 1), (2, None, 0), (3, 1, 1), (None, 0, 0), (99, 0, 1)] if labelled else [],
                                   "doc_id long, quality int, toxic int")
    field = quality.fit_quality(docs, labels)
    chain = toxicity.fit_toxicity(docs, labels, kinds=2)
    for got, name in ((quality.score_quality(docs, field), "score"), (toxicity.score_toxicity(docs, chain), "p_toxic")):
        found = got.collect()
        assert len(found) == 6 and all(0 <= r[name] <= 1 for r in found)
        assert got.where("id is null").count() == 1
    assert quality.score_quality(docs.limit(0), field).count() == 0
