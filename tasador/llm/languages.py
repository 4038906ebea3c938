"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes.  A byte is
predicted in the longest context that the tree has.  Where it never followed
that context, an escape leads to the next shorter one; bytes that the longer
context knows are then excluded, so all probabilities add up to one.  The
counts are frozen after training, hence the code length of a byte depends only
on the bytes before it and can be looked up.  The language that codes a text
in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import materialize

#: Longest context in bytes; contexts reach back over a text's start as if line ends stood there.
ORDER = 3
_START = 0x0A0A0A0A
#: Bytes looked at in one step; bounds memory for long texts.
STEP = 1 << 20

UNKNOWN = "und"


def _tail(size: int) -> int:
    return (1 << 8 * size) - 1


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, low: int, high: int) -> np.ndarray:
    """For the places from low to high, each byte with the ORDER bytes before
    it in its text, as one number with the byte itself lowest."""
    found = np.zeros(high - low, np.uint32)
    for back in range(ORDER + 1):
        skip = min(max(0, back - low), len(found))
        found[skip:] |= data[low + skip - back:max(high - back, 0)].astype(np.uint32) << np.uint32(8 * back)
    for since in range(ORDER):
        place = starts + since
        place = place[(place >= low) & (place < high) & (place < ends)] - low
        own = _tail(since + 1)
        found[place] = found[place] & np.uint32(own) | np.uint32(_START & ~own)
    return found


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a column, and where each text starts and ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data and len(data) else np.zeros(0, np.uint8), places[:-1], places[1:]


def _steps(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    for low in range(int(starts[0]), int(ends[-1]), STEP) if len(starts) else ():
        yield low, min(low + STEP, int(ends[-1]))


def count_strings(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(language, string, n): how often each byte follows each full context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch.column(0).unique():
                data, starts, ends = _buffers(batch.column(1).filter(pa.compute.equal(batch.column(0), language)))
                for low, high in _steps(starts, ends):
                    found, n = np.unique(strings(data, starts, ends, low, high), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(language, len(n)), pa.array(found.astype(np.int64)), pa.array(n)],
                                                     ["language", "string", "n"])

    known = docs.select(F.col(lang_col).cast("string").alias("language"), F.col(text_col).cast("binary")).dropna()
    return known.mapInArrow(run, "language string, string long, n long").groupBy("language", "string").agg(F.sum("n").alias("n"))


@dataclass
class Languages:
    """Code lengths in bits: ``costs[k]`` has one row per string of k context
    bytes and the byte after them, with a column per language; ``escapes[k]``
    one per context of k bytes."""

    names: list[str]
    strings: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def bits(self, found: np.ndarray) -> np.ndarray:
        """Code length of the lowest byte of each string, per language."""
        total, rows = np.zeros((len(found), len(self.names)), np.float32), np.arange(len(found))
        for order in reversed(range(len(self.strings))):
            place, known = _places(self.strings[order], found & np.uint32(_tail(order + 1)))
            total[rows[known]] += self.costs[order][place[known]]
            rows, found = rows[~known], found[~known]
            if not len(rows):
                return total
            place, known = _places(self.contexts[order], found >> np.uint32(8) & np.uint32(_tail(order)))
            total[rows[known]] += self.escapes[order][place[known]]
        total[rows] += 8  # a byte that no text had
        return total

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text in bits, per language."""
        data, starts, ends = _buffers(texts)
        total, filled = np.zeros((len(texts), len(self.names))), np.flatnonzero(ends > starts)
        for low, high in _steps(starts, ends):
            found, back = np.unique(strings(data, starts, ends, low, high), return_inverse=True)
            bits = self.bits(found)[back]
            rows = filled[np.searchsorted(ends[filled], low, "right"):np.searchsorted(starts[filled], high, "left")]
            total[rows] += np.add.reduceat(bits, np.maximum(starts[rows], low) - low, 0, np.float64)
        return total


def _places(known: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it does."""
    if not len(known):
        return np.zeros(len(found), int), np.zeros(len(found), bool)
    place = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return place, known[place] == found


def fit_languages(docs: DataFrame, share: float = 1 / 8192, lang_col: str = "lang", text_col: str = "text") -> Languages:
    """Context trees of all languages, counted over every text that has one.

    A tree keeps the strings that make up at least ``share`` of its language's
    bytes, so it has at most 1/share strings of each length however large the
    corpus is; what the others had goes to the escape.  Null languages and
    texts are passed over.
    """
    counted = materialize(count_strings(docs, lang_col, text_col), "strings")
    size = counted.groupBy("language").agg((F.sum("n") * share).alias("least"))
    every = counted.select("language", "n", F.explode(F.array(*(
        F.struct(F.lit(k).alias("order"), F.col("string").bitwiseAND(_tail(k + 1)).alias("string")) for k in range(ORDER + 1)))).alias("s"))
    every = every.groupBy("language", "s.order", "s.string").agg(F.sum("n").alias("n"))
    # a context has at most 256 bytes after it
    follow = every.groupBy("language", "order", F.shiftright("string", 8).alias("context")).agg(
        (F.sum("n") + F.count("n")).alias("total"), F.collect_list(F.struct("string", "n")).alias("next"))
    kept = follow.join(size, "language").withColumn("next", F.filter("next", lambda s: s["n"] >= F.col("least"))).where(F.size("next") > 0)
    rows = kept.select("language", "order", "context", F.explode("next").alias("s"), (F.col("s.n") / F.col("total")).alias("p")).select(
        "language", "order", "context", "s.string", "p").toArrow().to_pandas()
    return _trees(rows)


def _trees(rows) -> Languages:
    model = Languages(sorted(rows["language"].unique()), [], [], [], [])
    rows["column"] = np.searchsorted(np.array(model.names, object), rows["language"]) if len(rows) else 0
    for order, own in rows.groupby("order"):
        found, contexts = (np.unique(own[c]).astype(np.uint32) for c in ("string", "context"))
        row, column = np.searchsorted(found, own["string"]), own["column"].to_numpy()
        context = np.searchsorted(contexts, own["context"])
        shorter = 2.0 ** -model.bits(found).astype(float)
        # what a context's own bytes leave, over what they leave in the shorter context
        left, rest = np.ones((2, len(contexts), len(model.names)))
        np.subtract.at(left, (context, column), own["p"])
        np.subtract.at(rest, (context, column), shorter[row, column])
        escape = np.where(rest > 1e-9, left / np.maximum(rest, 1e-9), 1.0)
        chance = shorter * escape[np.searchsorted(contexts, found >> np.uint32(8))]
        chance[row, column] = own["p"]
        model.strings.append(found)
        model.costs.append(-np.log2(chance).astype(np.float32))
        model.contexts.append(contexts)
        model.escapes.append(-np.log2(escape).astype(np.float32))
    return model


def predict_languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, language, score) of every row.

    ``score`` is the language's probability when all are equally likely before
    the text is read.  Texts that are null or have no letter get ``und`` and 0,
    as do all texts where the model knows no language.  Null and repeated ids
    are kept; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = pa.array([*model.names, UNKNOWN], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = batch.column(2).to_numpy(zero_copy_only=False) & bool(model.names)
            best, score = np.full(len(told), len(model.names)), np.zeros(len(told))
            if told.any():
                bits = model.lengths(batch.column(1).filter(pa.array(told)))
                best[told] = bits.argmin(1)
                score[told] = 1 / (2.0 ** np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), names.take(pa.array(best)), pa.array(score)], ["id", "language", "score"])

    letters = F.coalesce(F.regexp_like(F.col(text_col), F.lit(r"\p{L}")), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")), letters)
    return rows.mapInArrow(run, f"id {kind}, language string, score double")
