"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when non-overlapping passages
that both share cover enough of the item, in whatever order they stand in the
document.  Items and documents are joined on short runs of words (seeds); each
pair found is tiled: the longest common passages are marked first, found by a
running Karp-Rabin hash whose window shrinks from pass to pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = re.compile(r"\w+")
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
#: Benchmark words searched for in one pass over the documents.
PASS_WORDS = 2_000_000

Tile = tuple[int, int, int]


def _windows(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(start, hash) of each run of ``size`` unmarked words, hashed running."""
    top = pow(_BASE, size, _PRIME)
    value = run = 0
    for i, word in enumerate(words):
        if word < 0 or not free[i]:
            value = run = 0
            continue
        value, run = (value * _BASE + word + 1) % _PRIME, run + 1
        if run > size:
            value = (value - (words[i - size] + 1) * top) % _PRIME
        if run >= size:
            yield i - size + 1, value


def _matches(doc: list[int], item: list[int], doc_free: list[bool], item_free: list[bool], size: int) -> list[Tile]:
    """Common passages of at least ``size`` unmarked words that can't be
    extended on either side, as (length, item start, document start)."""
    places = defaultdict(list)
    for j, value in _windows(item, item_free, size):
        places[value].append(j)
    found = []
    for i, value in _windows(doc, doc_free, size):
        for j in places.get(value, ()):
            if i and j and doc[i - 1] == item[j - 1] and doc_free[i - 1] and item_free[j - 1]:
                continue  # part of a match that starts earlier
            n = 0
            while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                   and doc_free[i + n] and item_free[j + n]):
                n += 1
            if n >= size:
                found.append((n, j, i))
    return found


def tiles(doc: list[int], item: list[int], least: int) -> list[Tile]:
    """Greedy tiling of two word sequences; negative words match nothing.

    Of the common passages left, the longest is always marked first (ties: the
    earliest in the item, then in the document), down to ``least`` words.
    """
    doc_free, item_free = [True] * len(doc), [True] * len(item)
    size, marked = max(least, len(item)), []
    while True:
        found = sorted(_matches(doc, item, doc_free, item_free, size), key=lambda t: (-t[0], t[1], t[2]))
        again = False
        for at, (n, j, i) in enumerate(found):
            if all(doc_free[i:i + n]) and all(item_free[j:j + n]):
                marked.append((n, j, i))
                doc_free[i:i + n] = item_free[j:j + n] = [False] * n
            else:
                again = True  # what is left of it may be longer than the next ones
            if again and at + 1 < len(found) and found[at + 1][0] < n:
                break
        if again:
            continue
        if size == least:
            return marked
        size = max(least, size // 2)


@dataclass
class _Items:
    """Benchmark items of one pass, with their seeds as sorted hashes."""

    ids: list
    words: list[list[int]]
    vocabulary: dict[str, int]
    least: int

    def __post_init__(self):
        self.own = [seeds(np.array(w, np.int64), self.least) for w in self.words]
        flat = np.concatenate(self.own)
        order = np.argsort(flat, kind="stable")
        self.seeds = flat[order]
        self.sizes = np.array([len(w) for w in self.words])
        # the place of each seed's first word among the words of all items
        self.ends = np.cumsum(self.sizes)
        starts = np.repeat(self.ends - self.sizes, [len(g) for g in self.own])
        self.place = (starts + np.concatenate([np.arange(len(g)) for g in self.own]))[order]

    def candidates(self, own: np.ndarray, coverage: float) -> np.ndarray:
        """The items that a text's seeds may cover enough of.  Each distinct
        seed is looked up once, however often the text has it."""
        shared = np.unique(own)
        low, high = np.searchsorted(self.seeds, shared, "left"), np.searchsorted(self.seeds, shared, "right")
        count = np.where(shared == 0, 0, high - low)
        if not count.any():
            return np.zeros(0, int)
        found = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        covered = np.unique(self.place[found][:, None] + np.arange(self.least))
        item, words = np.unique(np.searchsorted(self.ends, covered, "right"), return_counts=True)
        return item[words >= coverage * self.sizes[item]]

    def search(self, text: str, coverage: float) -> Iterator[tuple[int, float, int]]:
        """(item, coverage, passages) of the items that the text contains."""
        known = self.vocabulary
        words = np.array([known.get(w, -1) for w in _WORD.findall(text.lower())], np.int64)
        own = seeds(words, self.least)
        for item in self.candidates(own, coverage).tolist():
            starts = np.flatnonzero(np.isin(own, self.own[item]) & (own != 0))
            near = np.unique(starts[:, None] + np.arange(self.least))
            part = []
            for at, i in enumerate(near.tolist()):
                if at and near[at - 1] != i - 1:
                    part.append(-1)
                part.append(int(words[i]))
            want = self.words[item]
            found = tiles(part, want, self.least)
            share = sum(n for n, _, _ in found) / len(want)
            if share >= coverage:
                yield item, share, len(found)


def seeds(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; 0 where one is negative."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(size):
        part = words[k:k + n]
        value = (value ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        known &= part >= 0
    return np.where(known, value | np.uint64(1), np.uint64(0))


def _passes(items: DataFrame, id_col: str, text_col: str, least: int) -> Iterator[_Items]:
    ids, words, vocabulary, held = [], [], {}, 0
    for row in items.select(F.col(id_col).alias("i"), F.col(text_col).alias("t")).where("t is not null").toLocalIterator():
        own = _WORD.findall(row.t.lower())
        if len(own) < least:
            continue
        ids.append(row.i)
        words.append([vocabulary.setdefault(w, len(vocabulary)) for w in own])
        held += len(own)
        if held >= PASS_WORDS:
            yield _Items(ids, words, vocabulary, least)
            ids, words, vocabulary, held = [], [], {}, 0
    if ids:
        yield _Items(ids, words, vocabulary, least)


def _matched(docs: DataFrame, items: DataFrame, coverage: float, least: int, text_col: str, item_col: str,
             item_text_col: str) -> DataFrame:
    """(row, found) of every document: its columns, and the items its text
    contains as (item, coverage, passages).  Rows stay where they are."""
    spark, kind = docs.sparkSession, items.schema[item_col].dataType
    one = T.StructType().add("item", kind).add("coverage", "double").add("passages", "integer")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def search(known: _Items, names: pa.Array):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [list(known.search(text, coverage)) for text in batch.column("text").to_pylist()]
                at, share, count = zip(*(hit for hits in found for hit in hits)) if any(found) else ((), (), ())
                hits = pa.StructArray.from_arrays([names.take(pa.array(at, pa.int64())), pa.array(share, pa.float64()),
                                                   pa.array(count, pa.int32())], one.names)
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, hits)],
                                                 [*batch.schema.names, f"found_{batch.num_columns}"])

        return run

    for known in _passes(items, item_col, item_text_col, least):
        names = spark.createDataFrame([(i,) for i in known.ids], T.StructType().add("item", kind)).toArrow()["item"].combine_chunks()
        schema = T.StructType([*rows.schema.fields, T.StructField(f"found_{len(rows.columns)}", T.ArrayType(one))])
        rows = rows.mapInArrow(search(known, names), schema)
    return rows.select("row", F.concat(F.array().cast(T.ArrayType(one)), *rows.columns[2:]).alias("found"))


def contaminations(docs: DataFrame, items: DataFrame, coverage: float = 0.8, least: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item it contains: (id, item, coverage,
    passages).

    ``coverage`` is the share of the item's words inside common passages of at
    least ``least`` words.  Case and punctuation don't matter.  Items with
    fewer words than that, and null texts, match nothing.  Items are searched
    for in passes of about ``PASS_WORDS`` words each, so a benchmark of any
    size fits; every pass sees whole documents.  A row that repeats an id
    gives rows of its own.
    """
    found = _matched(docs, items, coverage, least, text_col, item_col, item_text_col)
    return found.select(F.col("row")[id_col].alias("id"), F.explode("found").alias("hit")).select("id", "hit.*")


def flag_contaminated(docs: DataFrame, items: DataFrame, coverage: float = 0.8, least: int = 5, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: (id, contaminated, item, coverage, items), where
    ``item`` is the one covered most (ties: the smallest id) and ``items``
    counts all.  Rows without an item have coverage 0.  Every row is judged by
    its own text, also where its id is null or repeated."""
    found = _matched(docs, items, coverage, least, text_col, item_col, item_text_col)
    best = F.array_min(F.transform("found", lambda hit: F.struct((-hit["coverage"]).alias("rest"), hit["item"].alias("item"))))
    return found.select(F.col("row")[id_col].alias("id"), best.alias("best"), F.size(F.array_distinct("found.item")).alias("items")).select(
        "id", F.col("best").isNotNull().alias("contaminated"), F.col("best.item").alias("item"),
        F.coalesce(-F.col("best.rest"), F.lit(0.0)).alias("coverage"), F.col("items").cast("long").alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, coverage: float = 0.8, least: int = 5, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text contains no item."""
    return _matched(docs, items, coverage, least, text_col, item_col, item_text_col).where(F.size("found") == 0).select("row.*")
