"""String tiling against a direct search for the longest common passage."""

from __future__ import annotations

import random
import time

from tasador.llm import decontaminate
from tasador.llm.decontaminate import contaminations, drop_contaminated, flag_contaminated, tiles


def direct_tiles(doc, item, least):
    doc, item, out = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for j in range(len(item)):
            for i in range(len(doc)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, j, i)
        n, j, i = best
        if n < least:
            return out
        out.append(best)
        doc[i:i + n], item[j:j + n] = [-1] * n, [None] * n


def test_tiling_is_greedy():
    rng = random.Random(5)
    for trial in range(300):
        letters = 2 + trial % 6
        doc = [rng.randrange(letters) for _ in range(rng.randrange(40))]
        item = [rng.randrange(letters) for _ in range(rng.randrange(1, 25))]
        for least in (1, 3):
            assert tiles(doc, item, least) == direct_tiles(doc, item, least), (doc, item, least)


def test_contaminated_documents(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_WORDS", 30)
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words[:20])
    docs = [(1, "x " * 30 + item.upper().replace(" ", ", ") + " y"), (2, " ".join(words[10:20] + ["z"] + words[:10])),
            (3, " ".join(words[:14])), (4, " ".join(words[:20:2])), (5, None), (6, ""), (7, f"{item} " * 2000),
            (8, " ".join(words[:16])), (None, item), (1, "again"), (9, "of the")]
    items = [(10, item), (11, " ".join(words[20:])), (12, None), (13, ""), (14, "of the"), (15, item), (None, " ".join(words[:5]))]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item int")
    items = spark.createDataFrame(items, "item_id long, text string")
    got = flag_contaminated(docs, items.where("item_id is not null"))
    assert got.count() == docs.count()
    hit = {r.id: (r.item, round(r.coverage, 2), r["items"]) for r in got.where("contaminated").collect()}
    assert hit == {1: (10, 1.0, 2), 2: (10, 1.0, 2), 7: (10, 1.0, 2), 8: (10, 0.8, 2), None: (10, 1.0, 2)}
    assert contaminations(docs, items).where("item is null").count() == 6
    assert flag_contaminated(docs, items.limit(0)).where("contaminated").count() == 0
    assert flag_contaminated(docs.limit(0), items).count() == 0
    left = drop_contaminated(docs, items.where("item_id is not null"))
    assert left.dtypes == docs.dtypes and left.exceptAll(docs).count() == 0
    assert sorted(r.text or "" for r in left.select("text").collect()) == sorted(["", "", " ".join(words[:14]), " ".join(words[:20:2]), "again", "of the"])


def test_rows_that_share_an_id_are_judged_alone(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item), (1, "clean"), (None, item), (None, "clean too")], "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    got = sorted((repr(r.id), r.contaminated) for r in flag_contaminated(docs, items).collect())
    assert got == [("1", False), ("1", True), ("None", False), ("None", True)]
    assert {r.text for r in drop_contaminated(docs, items).collect()} == {"clean", "clean too"}


def test_a_phrase_that_many_items_share_costs_little():
    phrase = [f"p{i}" for i in range(6)]
    vocabulary, words = {}, []
    for n in range(2000):
        own = phrase + [f"w{n}-{i}" for i in range(30)]
        words.append([vocabulary.setdefault(w, len(vocabulary)) for w in own])
    known = decontaminate._Items(list(range(2000)), words, vocabulary, 5)
    start = time.perf_counter()
    assert list(known.search(" ".join([*phrase, "z"] * 1600).replace("w", "w "), 0.8)) == []
    assert time.perf_counter() - start < 0.5
