"""Piece segmentation against a search over all segmentations, and exact
round trips that the SentencePiece library's own decoder confirms."""

from __future__ import annotations

import os

import sentencepiece

from tasador.llm import jobs
from tasador.llm.pieces import MARK, PieceModel, decode, encode
from tasador.sources.tables import read_table


def all_segmentations(word):
    yield from ([word[:i], *rest] for i in range(1, len(word)) for rest in all_segmentations(word[i:]))
    yield [word]


def test_segmentation_is_the_most_probable():
    scores = {MARK: -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, MARK + "a": -4.0, "ba": -4.6, "abb": -5.0, MARK + "ab": -6.5, "bab": -5.1}
    model = PieceModel.of({p: (300 + i, s) for i, (p, s) in enumerate(scores.items())}, tuple(range(256)))
    words = sorted(MARK + format(i, f"0{n}b").replace("0", "a").replace("1", "b") for n in range(1, 8) for i in range(2**n))
    names = {300 + i: p for i, p in enumerate(scores)}
    for word, ids in zip(words, model.segment([w.replace(MARK, " ") for w in words])):
        best = max(sum(scores[p] for p in s) for s in all_segmentations(word) if all(p in scores for p in s))
        assert "".join(names[i] for i in ids) == word and abs(sum(scores[names[i]] for i in ids) - best) < 1e-9


def test_round_trip(spark, data_root):
    model = jobs.piece_model()
    texts = ["", " ", "  a  b ", "tab\tline\n\nend", "ñandú 😀 梦 ① " + MARK + " x" + MARK, "word " * 40_000, None, "\x00\x7f", "same", "same"]
    docs = spark.createDataFrame([(i if i % 5 else None, t, [i]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    got = decode(encode(docs, model), model).collect()
    assert sorted(repr(r.text) for r in got) == sorted(map(repr, texts))
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES))
    for r in got:
        if r.text and MARK not in r.text:
            assert library.decode(list(r.ids)) == r.text
    assert encode(docs.limit(0), model).count() == 0
    folder = f"{data_root}/sf0.001"
    back = jobs.piece_round_trip(spark, folder).select("doc_id", "text")
    assert back.exceptAll(read_table(spark, folder, "documents").select("doc_id", "text")).count() == 0
    assert back.count() == read_table(spark, folder, "documents").count()
