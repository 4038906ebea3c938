"""Language prediction: exact code lengths on small texts, accuracy on held-out ones."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tasador.llm import jobs, languages
from tasador.llm.languages import fit_languages, predict_languages
from tasador.sources.tables import read_table


def direct_bits(train: list[bytes], text: bytes) -> float:
    """Code length by the definition, with a context tree as dictionaries."""
    tree = {}
    pad = b"\n" * languages.ORDER
    for known in train:
        for i in range(len(known)):
            for order in range(languages.ORDER + 1):
                before = (pad + known)[i + languages.ORDER - order:i + languages.ORDER]
                tree.setdefault(before, Counter())[known[i]] += 1

    def chance(before: bytes, byte: int, shorter: bool = False) -> float:
        if shorter and not before:
            return 1 / 256
        before = before[1:] if shorter else before
        own = tree.get(before)
        if not own:
            return chance(before, byte, True)
        total = sum(own.values()) + len(own)
        if byte in own:
            return own[byte] / total
        return chance(before, byte, True) * len(own) / total / (1 - sum(chance(before, b, True) for b in own))

    padded = pad + text
    return -sum(math.log2(chance(padded[i:i + languages.ORDER], b)) for i, b in enumerate(text))


def test_code_lengths_equal_the_definition(spark, monkeypatch):
    texts = {"a": ["abracadabra", "bar", "", "a\nb"], "b": ["über größe", "öl"]}
    rows = [(t, n, 1) for n, part in texts.items() for t in part] + [(None, "a", 1), ("zzz", None, 1)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string, language int"), share=0)
    asked = ["abra", "", "größer als", "zzz", "b", "x" * 30, "cadabra\nbar"]
    want = [[direct_bits([t.encode() for t in part], a.encode()) for part in texts.values()] for a in asked]
    assert model.names == ["a", "b"]
    for step in (1 << 20, 7, 1):  # texts of any length are read in steps
        monkeypatch.setattr(languages, "STEP", step)
        assert np.allclose(model.lengths(pa.array(asked)), want, rtol=1e-5)


def test_probabilities_add_up_to_one_where_rare_strings_are_left_out(spark):
    rows = [("the cat sat on the mat and ran " * 3 + str(i), "en") for i in range(30)] + [("le chat noir", "fr")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), share=0.01)
    for before in (b"the", b"xyz", b"\n\n\n", b" ca"):
        every = np.arange(256, dtype=np.uint32) | np.uint32(int.from_bytes(before, "big") << 8)
        assert np.allclose((2.0 ** -model.bits(every).astype(float)).sum(0), 1, atol=1e-4)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "hello there", "en"), (1, None, "en"), (2, "", "fr"), (3, "12 .!", "fr"), (None, "bonjour", "fr")],
                                 "doc_id long, text string, lang string")
    got = sorted((repr(r.id), r.language) for r in predict_languages(docs, fit_languages(docs)).collect())
    assert got == [("1", "en"), ("1", "und"), ("2", "und"), ("3", "und"), ("None", "fr")]
    untaught = fit_languages(docs.limit(0))
    assert [tuple(r) for r in predict_languages(docs.limit(1), untaught).collect()] == [(1, "und", 0.0)]
    assert predict_languages(docs.limit(0), untaught).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.document_languages(spark, folder)
    real = read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = found.join(real, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    assert found.count() == real.count() and all(0.25 < r.score <= 1 for r in rows)
