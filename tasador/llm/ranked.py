"""Ranked search by words, with range maxima of the words' impacts.

Documents are searched in shards.  A shard has, for each word asked for, the
documents that hold it in ascending order and what the word adds to each
one's score.  A sparse table over that list gives the largest addition within
any interval of documents, and the sum over a query's words bounds every
document there.  The interval with the highest bound comes first: it is split
at the document with the largest single addition, which is scored, until no
interval left can reach the k best documents found.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasador.session import materialize

#: Words in UTF-8: digits, ASCII letters, and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Query words searched for in one pass, and documents in a shard.
PASS_WORDS, SHARD = 500_000, 4096
_LAST = np.iinfo(np.int64).max


def words(text: str) -> list[bytes]:
    """The words of a text; only A to Z are lower-cased."""
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class Shard:
    """Some documents' additions to scores, by word."""

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, adds: np.ndarray, terms: int):
        """``ids`` ascend; the other arrays have one entry per word and document."""
        self.ids, self.size = ids, len(ids)
        order = np.argsort(term * self.size + doc, kind="stable")
        self.keys, self.adds = (term * self.size + doc)[order], adds[order]
        self.ends = np.searchsorted(self.keys, np.arange(terms + 1) * self.size)
        # peaks[j, i]: where the largest of the 2**j entries from i on stands
        longest = int(np.diff(self.ends).max(initial=1))
        self.peaks = np.tile(np.arange(len(adds), dtype=np.int32), (max(1, longest.bit_length()), 1))
        for j in range(1, len(self.peaks)):
            one, other = self.peaks[j - 1, :-(1 << j - 1)], self.peaks[j - 1, 1 << j - 1:]
            self.peaks[j, :len(one)] = np.where(self.adds[other] > self.adds[one], other, one)

    def peak(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the largest addition of each range of entries stands."""
        level = np.frexp(high - low)[1] - 1
        one, other = self.peaks[level, low], self.peaks[level, high - (1 << level)]
        return np.where(self.adds[other] > self.adds[one], other, one)

    def search(self, terms: np.ndarray, times: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Add the shard's documents to a query's k best, a heap of (score,
        -id).  ``times`` is how often the query has each word."""
        heap, count = [], itertools.count()

        def add(a: int, b: int, terms: np.ndarray, times: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            live = np.flatnonzero(high > low)
            if not len(live):
                return
            terms, times, low, high = terms[live], times[live], low[live], high[live]
            peaks = self.peak(low, high)
            adds = times * self.adds[peaks]
            bound = int(adds.sum())
            if bound > 0 and (len(best) < k or (bound, -int(self.ids[a])) > best[0]):
                split = int(self.keys[peaks[adds.argmax()]] % self.size)
                heapq.heappush(heap, (-bound, next(count), a, b, split, terms, times, low, high))

        add(0, self.size, terms, times, self.ends[terms], self.ends[terms + 1])
        while heap:
            bound, _, a, b, split, terms, times, low, high = heapq.heappop(heap)
            if len(best) == k and (-bound, -int(self.ids[a])) <= best[0]:
                if -bound < best[0][0]:
                    return
                continue
            keys = terms * self.size + split
            place = self.keys.searchsorted(keys)
            held = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
            found = (int((times * self.adds[np.minimum(place, len(self.keys) - 1)])[held].sum()), -int(self.ids[split]))
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
            add(a, split, terms, times, low, place)
            add(split + 1, b, terms, times, place + held, high)


def _passes(items: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[Counter], dict[bytes, int]]]:
    """Items' ids and words, and numbers for the words, a bounded part at a time."""
    ids, asked, known, held = [], [], {}, 0
    for row in items.select(F.col(item_col).alias("i"), F.col(text_col).alias("t")).where("t is not null").distinct().toLocalIterator():
        own = Counter(known.setdefault(w, len(known)) for w in words(row.t))
        ids.append(row.i)
        asked.append(own)
        held += len(own)
        if held >= PASS_WORDS:
            yield ids, asked, known
            ids, asked, known, held = [], [], {}, 0
    if ids:
        yield ids, asked, known


def _counted(docs: DataFrame, known: dict[bytes, int], kind: str) -> DataFrame:
    """(id, n, terms, counts) of every document with a word: its length in
    words, and the words asked for that it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, terms, counts, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1)):
                own = words(text.as_py())
                if own:
                    found = Counter(map(known.get, own))
                    found.pop(None, None)
                    rows.append(row)
                    sizes.append(len(own))
                    terms += found.keys()
                    counts += found.values()
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(part, kind)) for part, kind in
                     ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), *lists],
                                             ["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, f"id {kind}, n long, terms array<int>, counts array<long>")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the k documents with the highest scores above 0
    for each item, equal scores by ascending id.

    A word held by df of the N documents that have words weighs w =
    floor(1000 ln((2N+2)/(2df+1))).  It adds w (10^9 tf div (1000 tf + 12 m)) for
    each time the item has it, with tf its count in the document and m = 75 + 25
    times the document's length over the mean length.

    Ids are integers; null ones come last among equal scores.  Null texts hold
    no word.  A document that repeats an id ranks on its own; so does an item
    with another text, while equal items count once.  Other columns are ignored.
    """
    spark, kind = docs.sparkSession, items.schema[item_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    out = None
    for names, asked, known in _passes(items, item_col, item_text_col):
        counted = materialize(_counted(texts, known, "long"), "counted-words")
        every, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weight = np.zeros(len(known), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most all of known
            weight[term] = math.floor(1000 * math.log((2 * every + 2) / (2 * df + 1)))
        found = counted.where(F.size("terms") > 0).mapInArrow(_search(asked, weight, every, total, k), "at int, id long, score long")
        order = Window.partitionBy("at").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        named = spark.createDataFrame(list(enumerate(names)), f"at int, item {kind}")
        found = materialize(found.join(named, "at").select("item", "rank", "id", "score"), "ranked")
        out = found if out is None else out.union(found)
    return out if out is not None else spark.createDataFrame([], f"item {kind}, rank int, id long, score long")


def _search(asked: list[Counter], weight: np.ndarray, every: int, total: int, k: int):
    """The k best documents of each query among a task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [(np.array(list(own), np.int64), np.array(list(own.values()), np.int64)) for own in asked]
        best = [[] for _ in queries]
        for batch in batches:
            for low in range(0, batch.num_rows, SHARD):
                part = pa.Table.from_batches([batch.slice(low, SHARD)])
                part = part.set_column(0, "id", pa.compute.fill_null(part["id"], _LAST)).sort_by("id").combine_chunks()
                size, term, tf = part["n"].to_numpy(), *(pa.compute.list_flatten(part[c]).to_numpy() for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(size)), pa.compute.list_value_length(part["terms"]).to_numpy())
                m = 75 + 25 * size * every // total
                adds = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
                shard = Shard(part["id"].to_numpy(), term.astype(np.int64), doc, adds, len(weight))
                for (terms, times), own in zip(queries, best):
                    if len(terms):
                        shard.search(terms, times, own, k)
        at, score, ids = (np.array(c, np.int64) for c in
                          (zip(*((at, s, -i) for at, own in enumerate(best) for s, i in own)) if any(best) else ((), (), ())))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(ids, mask=ids == _LAST), pa.array(score)],
                                         ["at", "id", "score"])

    return run
