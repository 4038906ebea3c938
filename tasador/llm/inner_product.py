"""Exact top-k search by inner product with ball trees.

Vectors are dealt to shards and queries to blocks, both of bounded size.  A
task searches one shard for one block: the shard's vectors are arranged as a
balanced tree of balls, and branches whose upper bound (centre times query plus
radius times the query's length) lies below a query's kth score are dropped,
the most promising leaves being searched first.  The shards are searched in a
few rounds, each of several times as many as all before it.  After a round every
query's kth score so far is handed on, so that the next one starts with that bar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tasador.session import materialize

#: Vectors in a shard and queries in a block, on average, and vectors in a leaf.
SHARD, BLOCK, LEAF = 8192, 1 << 16, 64
#: Queries of a block that are searched at a time, in the same tree.
TOGETHER = 8192
#: How many times as many shards a round searches as all rounds before it.
GROWTH = 8
_NONE = np.iinfo(np.int64).min


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def ball_order(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the vectors in which every ball is a stretch, and the ends
    of the balls of each level, from the whole down to the leaves."""
    order, levels = np.arange(len(vectors)), [np.array([0, len(vectors)])]
    while np.diff(levels[-1]).max() > LEAF:
        ends = [0]
        for i, j in zip(levels[-1], levels[-1][1:]):
            part = vectors[order[i:j]]
            # split along the line between two far points
            one = part[np.argmax(((part - part[0]) ** 2).sum(1))]
            other = part[np.argmax(((part - one) ** 2).sum(1))]
            half = (j - i) // 2
            order[i:j] = order[i:j][np.argpartition(part @ (other - one), half)] if j - i > 1 else order[i:j]
            ends += [i + half, j]
        levels.append(np.array(ends))
    return order, levels


class BallTree:
    """Integer vectors of one shard, searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        real = vectors.astype(float)
        order, self.levels = ball_order(real)
        self.ids, self.vectors, real = ids[order], vectors[order], real[order]
        self.balls = []
        for ends in self.levels:
            size = np.maximum(np.diff(ends), 1)[:, None]
            centre = np.add.reduceat(real, ends[:-1]) / size
            far = np.sqrt(((real - np.repeat(centre, np.diff(ends), 0)) ** 2).sum(1))
            self.balls.append((centre, np.maximum.reduceat(far, ends[:-1])))

    def _scores(self, queries: np.ndarray, i: int, j: int) -> np.ndarray:
        part = self.vectors[i:j]
        if float(np.abs(queries).max()) * float(np.abs(part).max()) * part.shape[1] < 2.0**53:
            return (queries.astype(float) @ part.T.astype(float)).astype(np.int64)  # exact, and fast
        return queries @ part.T

    def search(self, ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the k best vectors of each query but itself, ties
        to smaller ids.  What can't reach a query's bar may be missing."""
        best, who = np.full((len(queries), k), _NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
        bars, real = bars.copy(), queries.astype(float)
        length = np.sqrt((real**2).sum(1))

        def look(leaf: int, rows: np.ndarray) -> None:
            i, j = self.levels[-1][leaf], self.levels[-1][leaf + 1]
            scores = self._scores(queries[rows], i, j)
            scores[self.ids[i:j] == ids[rows, None]] = _NONE
            scores = np.concatenate([best[rows], scores], 1)
            names = np.concatenate([who[rows], np.broadcast_to(self.ids[i:j], (len(rows), j - i))], 1)
            top = np.lexsort((names, ~scores))[:, :k]
            best[rows], who[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
            bars[rows] = np.maximum(bars[rows], best[rows, -1])

        def bound(level: int) -> np.ndarray:
            centre, radius = self.balls[level]
            top = real @ centre.T + length[:, None] * radius
            return top + 1e-9 * np.abs(top) + 1e-6  # room for rounding

        # the leaf that each query's best branches lead to sets the first bar
        node = np.zeros(len(queries), int)
        for level in range(1, len(self.levels)):
            two, every = bound(level), np.arange(len(queries))
            node = 2 * node + (two[every, 2 * node + 1] > two[every, 2 * node])
        for leaf in np.unique(node):
            look(leaf, np.flatnonzero(node == leaf))
        open_ = np.ones((len(queries), 1), bool)
        for level in range(len(self.levels)):
            if level:
                open_ = np.repeat(open_, 2, 1)
            limit = bound(level)
            open_ &= limit >= bars[:, None]
        open_[np.arange(len(queries)), node] = False
        for leaf in np.argsort(-np.where(open_, limit, -np.inf).max(0)):
            rows = np.flatnonzero(open_[:, leaf] & (limit[:, leaf] >= bars))
            if len(rows):
                look(leaf, rows)
        return best, who


def _integers(table: pa.Table, scale: float) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(float) * scale).astype(np.int64).reshape(table.num_rows, -1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner
    product for each query, ties to smaller ids.

    Components are turned into floor(scale * x).  A query's own row is no
    candidate.  Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do null ids; vectors of different lengths don't
    meet.  A query with fewer than k candidates gets all of them; equal rows
    that repeat an id count once.  Other columns are ignored.
    """
    kept = lambda df: df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).distinct()
    every, asked = materialize(kept(vectors), "vectors"), materialize(kept(queries), "queries")
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((every, SHARD), (asked, BLOCK)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    length = F.size("vector").alias("length")
    every = every.select(deal(shards).alias("shard"), length, "id", "vector")
    asked = asked.select(deal(blocks).alias("block"), length, "id", "vector")

    def search(theirs: pa.Table, ours: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not theirs.num_rows or not ours.num_rows:
            return schema.empty_table()
        tree = BallTree(theirs["id"].to_numpy(), _integers(theirs, scale))
        found = []
        for at in range(0, ours.num_rows, TOGETHER):
            some = ours.slice(at, TOGETHER)
            ids = some["id"].to_numpy()
            best, who = tree.search(ids, _integers(some, scale), some["bar"].to_numpy(), k)
            real = best > _NONE
            found.append(pa.table([np.repeat(ids, real.sum(1)), who[real], best[real]], schema=schema))
        return pa.concat_tables(found)

    def searched(part: DataFrame, first: int, last: int, asked: DataFrame) -> DataFrame:
        """All blocks of queries against the shards from first to last."""
        ours = asked.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        theirs = part.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        keys = ["shard", "block", "length"]
        return theirs.groupBy(*keys).cogroup(ours.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found, first = None, 0
    while first < shards:
        last = min(shards, (GROWTH + 1) * first + 1)
        if found is None:
            bars = asked.withColumn("bar", F.lit(_NONE))
        else:
            kth = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bar"))
            bars = asked.join(kth, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(_NONE)))
        new = searched(every.where(F.col("shard").between(first, last - 1)), first, last - 1, bars)
        both = new if found is None else new.union(found.select(new.columns))
        found = materialize(both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", F.col("rank").cast(T.IntegerType()), "vec_id", "score"), "nearest")
        first = last
    return found
