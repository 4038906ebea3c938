"""Exact repeats against a direct look at every string of the minimum length."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tasador.llm import jobs, repeats
from tasador.sources.tables import read_table


def direct(rows, least=50):
    """``rows`` in the order of their ids."""
    first = {}
    for i, text in rows:
        for s in range(len(text) - least + 1) if i is not None else ():
            first[text[s:s + least]] = min(i, first.get(text[s:s + least], i))
    out = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - least + 1) if i is not None else ():
            if first[text[s:s + least]] < i:
                gone[s:s + least] = True
        out.append((i, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                    bytes(np.frombuffer(text, np.uint8)[~gone])))
    return sorted(out, key=repr)


def found(df):
    return sorted(((r.id, r.bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in df.collect()), key=repr)


def test_suffix_array_and_common_prefixes():
    rng = random.Random(0)
    for trial in range(60):
        text = bytes(rng.choice(b"ab" if trial % 2 else b"abcdefgh") for _ in range(rng.randrange(300))) * (1 + trial % 3) + b"\xff"
        order = repeats.suffix_array(np.frombuffer(text, np.uint8))
        turned = [text[i:] + text[:i] for i in range(len(text))]
        assert order.tolist() == sorted(range(len(text)), key=turned.__getitem__)
        new = repeats.repeated_prefixes(np.frombuffer(text, np.uint8), order, 5)
        assert new[1:].tolist() == [turned[a][:5] != turned[b][:5] for a, b in zip(order, order[1:])]


@pytest.mark.parametrize("hot,block,joined,sampled", [(4096, 1 << 20, 1 << 20, 0.01), (3, 100, 2000, 1.0)])
def test_repeats_equal_those_of_all_strings(spark, monkeypatch, hot, block, joined, sampled):
    for name, value in (("HOT", hot), ("BLOCK", block), ("JOINED", joined), ("SAMPLED", sampled)):
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(hot)
    words = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    common = [words(n, "abcdefgh é") for n in (49, 50, 51, 80, 400)] + ["ab" * 60, "a" * 90]
    rows = [(i, "".join(rng.choice([words(rng.randrange(90), "abcdefgh"), rng.choice(common), rng.choice(common)[7:70]])
                        for _ in range(rng.randrange(7)))) for i in range(250)]
    rows += [(900 + i, rows[i][1]) for i in range(40)] + [(800, None), (801, ""), (802, "a" * 5000), (803, "a" * 3000), (None, common[4]),
                                                          (700, common[4] * 2), (700, common[4] * 2)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int")
    assert found(repeats.drop_repeats(docs)) == direct([(i, (t or "").encode()) for i, t in rows])
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    want = direct([(r.doc_id, (r.text or "").encode()) for r in docs.collect()])
    assert found(repeats.drop_repeats(docs)) == want
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in jobs.repeat_removal(spark, folder).collect()}
    assert got == {w[0]: w[1:4] for w in want}
