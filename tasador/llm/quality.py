"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  What speaks for either are the look of
the line and of its neighbours (letter case, digits, symbols, word lengths,
repeated words) and the state of the line before.  Forward-backward gives each
line's probability of being good; a document's quality is their mean, weighted
by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.fitting import descend, labelled_sample, sigmoid

#: Bytes of text whose lines are looked at together.
BLOCK = 1 << 20

_CLASSES = {"lower": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "digit": b"0123456789", "stop": b".,;:'\"()?-", "other": b"!#$%&*+/<=>@[\\]^_`{|}~"}
_TABLE = np.full(256, len(_CLASSES), np.uint8)
for _i, _members in enumerate(_CLASSES.values()):
    _TABLE[list(_members)] = _i
_MIX = np.random.default_rng(7).integers(0, 1 << 62, 256, dtype=np.uint64) | np.uint64(1)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for each line, line lengths, and lines per text."""
    counts = np.array([x.count(b"\n") + 1 for x in texts])
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = ends - starts
    kind = _TABLE[raw]
    share = []
    for i in range(len(_CLASSES)):
        total = np.concatenate(([0], np.cumsum(kind == i, dtype=np.int32)))
        share.append((total[ends] - total[starts]) / np.maximum(length, 1))
    blank = (raw <= 32)
    first = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    last = np.flatnonzero(~blank & np.concatenate((blank[1:], [True]))) + 1
    words = np.zeros(len(ends), np.int64)
    fresh, capital = words.copy(), words.copy()
    if len(first):
        # a word's hash is the sum of its mixed bytes, weighted by their place in the word
        at = np.arange(len(raw))
        begun = np.zeros(len(raw), np.int64)
        begun[first] = first
        place = (at - np.maximum.accumulate(begun)).astype(np.uint64)
        mixed = np.concatenate(([np.uint64(0)], np.cumsum(_MIX[raw] * (2 * place + 1))))
        line = np.searchsorted(ends, first)
        words = np.bincount(line, minlength=len(ends))
        tags = np.sort((line.astype(np.uint64) << np.uint64(40)) | ((mixed[last] - mixed[first]) >> np.uint64(24)))
        new = np.concatenate(([True], tags[1:] != tags[:-1]))
        fresh = np.bincount((tags[new] >> np.uint64(40)).astype(np.int64), minlength=len(ends))
        capital = np.bincount(line, weights=kind[first] == 1, minlength=len(ends))
    per = np.maximum(words, 1)
    own = np.stack([*share, np.log1p(length) / 5, length / per / 10, fresh / per, capital / per, words == 0,
                    np.minimum(share[4] * 10, 1), share[1] > 0.5, (fresh / per < 0.5) & (words > 3)], 1)
    edge = np.cumsum(counts)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[np.concatenate(([0], edge[:-1]))], after[edge - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], 1), length, counts


def forward_backward(odds: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of moves
    between states.

    ``odds`` are the lines' own log-odds of being good, ``counts`` the lines of
    each text and ``moves`` the 2 x 2 log-weights from state to state.
    """
    starts = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    starts, sizes = starts[order], counts[order]
    alive = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0))  # texts with over t lines
    own = np.stack([1 - (p := sigmoid(odds)), p], 1)
    move = np.exp(moves)
    ahead, back = own.copy(), np.ones_like(own)
    for t, n in enumerate(alive[1:], 1):
        at = starts[:n] + t
        x = (ahead[at - 1] @ move) * own[at]
        ahead[at] = x / x.sum(1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        at = starts[: alive[t]] + t
        x = (own[at] * back[at]) @ move.T
        back[at - 1] = x / x.sum(1, keepdims=True)
    both = ahead * back
    good = both[:, 1] / both.sum(1)
    inner = np.ones(len(odds), bool)
    inner[np.cumsum(counts) - counts] = False
    at = np.flatnonzero(inner)
    pair = ahead[at - 1][:, :, None] * move * (own[at] * back[at])[:, None, :]
    return good, (pair / pair.sum((1, 2), keepdims=True)).sum(0)


def _document_means(good: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
    at = np.cumsum(counts) - counts
    weight = length + 1.0  # so that an empty text has the quality of its one line
    return np.add.reduceat(good * weight, at) / np.add.reduceat(weight, at)


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass(frozen=True)
class LineField:
    """A fitted field: feature weights, log-weights of state changes, and the
    line (slope, shift) that turns a document's log-odds into calibrated ones."""

    weights: np.ndarray
    moves: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Quality from 0 to 1 of each text."""
        if not texts:
            return np.zeros(0)
        features, length, counts = line_features(texts)
        good, _ = forward_backward(features @ self.weights, counts, self.moves)
        slope, shift = self.calibration
        return sigmoid(slope * _log_odds(_document_means(good, length, counts)) + shift)


def fit_lines(texts: list[bytes], good: np.ndarray, steps: int = 80, passes: int = 2) -> LineField:
    """Fit the field when only whole texts are labelled.

    Lines start with their text's label.  After each pass, the lines of a bad
    text that look good are taken as good, but for its worst one: a bad text
    may hold proper lines, a good one holds no bad ones.
    """
    features, length, counts = line_features(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    state = good[owner].astype(float)
    edge = np.zeros(len(owner), bool)
    edge[np.cumsum(counts) - counts] = True
    # lines count by length, as in a document's score
    weight = np.log1p(length)
    weight /= weight.mean() or 1
    size = features.shape[1]
    field = LineField(np.zeros(size), np.zeros((2, 2)))
    for _ in range(passes):
        pairs = np.zeros((2, 2))
        at = np.flatnonzero(~edge)
        np.add.at(pairs, (state[at - 1].astype(int), state[at].astype(int)), 1)

        def gradient(x: np.ndarray) -> np.ndarray:
            moves = x[size:].reshape(2, 2)
            p, seen = forward_backward(features @ x[:size], counts, moves)
            return np.concatenate([features.T @ ((p - state) * weight), (seen - pairs).ravel()]) / len(state) + 1e-4 * x

        x = descend(gradient, size + 4, steps)
        field = LineField(x[:size], x[size:].reshape(2, 2))
        p, _ = forward_backward(features @ field.weights, counts, field.moves)
        worst = np.minimum.reduceat(p, np.cumsum(counts) - counts)[owner]
        state = np.where(good[owner] == 1, 1.0, (p > 0.5) & (p > worst))
    x = _log_odds(_document_means(p, length, counts))

    def slope_gradient(line: np.ndarray) -> np.ndarray:
        off = sigmoid(line[0] * x + line[1]) - good
        return np.array([off @ x, off.sum()]) / len(x) + 1e-3 * (line - [1, 0])

    slope, shift = descend(slope_gradient, 2, 200)
    return replace(field, calibration=(max(float(slope), 0.0), float(shift)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 2500, max_chars: int = 20_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> LineField:
    """Fit on up to ``rows`` labelled documents of up to ``max_chars``
    characters.  Without labels of both kinds, every text scores 0.5 or more
    where only good ones are known, else 0.5 or less."""
    sample = labelled_sample(docs, labels, [label_col], rows, max_chars, id_col, text_col)
    good = np.array(sample[label_col].to_pylist(), int)
    if not len(good):
        return LineField(np.zeros(line_features([b""])[0].shape[1]), np.zeros((2, 2)))
    return fit_lines([x.encode() for x in sample["_text"].to_pylist()], good)


def blocks(texts: list[bytes], size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes; one long text is whole."""
    start = held = 0
    for i, x in enumerate(texts):
        held += len(x)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _scores(texts: list[bytes | None], field: LineField) -> np.ndarray:
    texts = [x or b"" for x in texts]
    return np.concatenate([field.score(texts[i:j]) for i, j in blocks(texts)] or [np.zeros(0)])


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, nulls in either column included; a null text
    scores as an empty one.  Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column(1).to_pylist(), field)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, f"id {kind}, score double")


def keep_good(docs: DataFrame, field: LineField, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores at least ``least``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(_scores(texts, field) >= least))

    return docs.mapInArrow(run, docs.schema)
