"""Toxicity categories from a chain of linear classifiers.

The categories are predicted one after another.  Each logistic model sees which
words and word beginnings a text holds, and the probabilities of all categories
before its own.  In training those come from models fitted on the other folds,
so that a later model learns how far an earlier one can be trusted on new text.

Labels often say only that a text is toxic.  The categories that lead the chain
are then found: toxic texts that share telling words are of one kind.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.fitting import descend, labelled_sample, sigmoid

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features of their own.
_STEMS = (4, 5, 6, 7, 8)


def terms(text: str) -> set[str]:
    """Distinct lower-cased words of a whole text, and their beginnings."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in _STEMS))


class _Known(dict):
    """Places in the vocabulary of a word and its beginnings, found once for
    each word; emptied when it holds too many."""

    def __init__(self, vocabulary: dict[str, int], most: int = 200_000):
        self.vocabulary, self.most = vocabulary, most

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = tuple(self.vocabulary[t] for t in terms(word) if t in self.vocabulary)
        return found


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: a column of term weights per category, its bias, and
    what each category adds to the log-odds of later ones."""

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    links: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per category."""
        known = _Known(self.vocabulary)
        odds = np.empty((len(texts), len(self.categories)))
        for i, text in enumerate(texts):
            found = set(chain.from_iterable(map(known.__getitem__, set(_WORD.findall(text.lower())))))
            odds[i] = self.weights[list(found)].sum(0)
        return _chain(odds + self.bias, self.links)

    def telling(self, category: str, count: int = 10) -> list[str]:
        """The terms that speak most for a category, to see what it stands for."""
        weights = self.weights[:, self.categories.index(category)]
        names = sorted(self.vocabulary, key=lambda t: (-weights[self.vocabulary[t]], t))
        return [t for t in names[:count] if weights[self.vocabulary[t]] > 0]


def _chain(odds: np.ndarray, links: np.ndarray) -> np.ndarray:
    out = np.empty_like(odds)
    for k in range(odds.shape[1]):
        out[:, k] = sigmoid(odds[:, k] + out[:, :k] @ links[:k, k])
    return out


class _Bags:
    """Sparse 0/1 rows of the terms that say most about any label: those whose
    count in labelled texts is at least ``sigmas`` standard deviations off what
    chance would give, so that long texts don't gather noise."""

    def __init__(self, texts: list[str], labels: np.ndarray, size: int, least: int, sigmas: float = 5.0):
        bags = [terms(x) for x in texts]
        all_ = Counter(t for bag in bags for t in bag)
        telling: Counter = Counter()
        for label in labels.T:
            share = label.mean()
            hits = Counter(t for bag, y in zip(bags, label) if y for t in bag)
            for t, n in all_.items():
                if n >= least:
                    telling[t] = max(telling[t], abs(hits[t] - n * share) / np.sqrt(n * share * (1 - share) + 1e-9))
        chosen = sorted((t for t, z in telling.items() if z >= sigmas), key=lambda t: (-telling[t], t))[:size]
        self.vocabulary = {t: i for i, t in enumerate(chosen)}
        found = [[self.vocabulary[t] for t in bag & self.vocabulary.keys()] for bag in bags]
        self.counts = np.array([len(x) for x in found], int)
        self.terms = np.array([t for x in found for t in x], int)
        self.rows = np.repeat(np.arange(len(found)), self.counts)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.terms], len(self.counts))

    def fit(self, label: np.ndarray, earlier: np.ndarray, use: np.ndarray, decay: float, steps: int = 250) -> np.ndarray:
        """Weights of the terms, of earlier categories, and the bias, from the
        rows in ``use``."""
        size, more, n = len(self.vocabulary), earlier.shape[1], max(use.sum(), 1)

        def gradient(x: np.ndarray) -> np.ndarray:
            off = np.where(use, sigmoid(self.dot(x[:size]) + earlier @ x[size:-1] + x[-1]) - label, 0)
            g = np.concatenate([np.bincount(self.terms, off[self.rows], size), off @ earlier, [off.sum()]]) / n
            g[:-1] += decay * x[:-1]
            return g

        return descend(gradient, size + more + 1, steps, rate=0.3)


def fit_chain(texts: list[str], labels: np.ndarray, categories: list[str], vocabulary: int = 2000, least: int = 5,
              folds: int = 3, decay: float = 2e-5) -> ToxicityChain:
    """Fit the chain on texts with a 0/1 column of ``labels`` per category."""
    bags = _Bags(texts, labels, vocabulary, least)
    fold, size, k = np.arange(len(texts)) % folds, len(bags.vocabulary), len(categories)
    earlier = np.zeros((len(texts), 0))
    weights, bias, links = np.zeros((size, k)), np.zeros(k), np.zeros((k, k))
    for i in range(k):
        x = bags.fit(labels[:, i], earlier, np.ones(len(texts), bool), decay)
        weights[:, i], links[:i, i], bias[i] = x[:size], x[size:-1], x[-1]
        if i + 1 < k:
            held_out = np.zeros(len(texts))
            for f in range(folds):
                x = bags.fit(labels[:, i], earlier, fold != f, decay)
                p = sigmoid(bags.dot(x[:size]) + earlier @ x[size:-1] + x[-1])
                held_out[fold == f] = p[fold == f]
            earlier = np.column_stack([earlier, held_out])
    used = np.abs(weights).max(1, initial=0) > 0.01
    names = [t for t, u in zip(bags.vocabulary, used) if u]
    return ToxicityChain(tuple(categories), {t: i for i, t in enumerate(names)}, weights[used], bias, links)


def group_texts(found: np.ndarray, kinds: int) -> np.ndarray:
    """Group of each 0/1 row of terms, the largest being 0, and -1 for rows
    without terms.

    Rows start in the group of the leading direction they lie closest to, and
    move to the group whose mean is most like them until none moves."""
    some = found.any(1)
    group = np.full(len(found), -1)
    if not some.any():
        return group
    unit = found[some] / np.sqrt(found[some].sum(1, keepdims=True))
    own = np.abs(unit @ np.linalg.eigh(unit.T @ unit)[1][:, -kinds:]).argmax(1)
    for _ in range(100):
        means = np.stack([unit[own == g].sum(0) for g in range(kinds)])
        means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
        new = (unit @ means.T).argmax(1)
        if (new == own).all():
            break
        own = new
    largest = np.argsort(-np.bincount(own, minlength=kinds), kind="stable")
    group[some] = np.argsort(largest)[own]
    return group


def _kinds(texts: list[str], toxic: np.ndarray, kinds: int, vocabulary: int = 1000, least: int = 5) -> np.ndarray:
    """A 0/1 column for each kind of toxic text, found from the terms that
    toxic texts hold more often than others."""
    bags = _Bags(texts, toxic[:, None], vocabulary, least)
    found = np.zeros((len(texts), len(bags.vocabulary)), np.float32)
    found[bags.rows, bags.terms] = 1
    speaks = found[toxic > 0].mean(0) > found.mean(0) if toxic.any() else np.zeros(found.shape[1], bool)
    group = np.full(len(texts), -1)
    group[toxic > 0] = group_texts(found[toxic > 0][:, speaks], kinds)
    return (group[:, None] == np.arange(kinds)).astype(float)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", kinds: int = 0,
                 rows: int = 6000, max_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityChain:
    """Fit on up to ``rows`` labelled documents of up to ``max_chars``
    characters.

    ``labels`` says for an id whether its text is toxic, 0 or 1.  So many
    ``kinds`` of toxic text are found in the sample and lead the chain as
    categories kind1, kind2, ..., the most frequent first.  Without labelled
    texts all probabilities are 0.5."""
    categories = [*(f"kind{n}" for n in range(1, kinds + 1)), label_col]
    sample = labelled_sample(docs, labels, [label_col], rows, max_chars, id_col, text_col)
    if not sample.num_rows:
        k = len(categories)
        return ToxicityChain(tuple(categories), {}, np.zeros((0, k)), np.zeros(k), np.zeros((k, k)))
    texts, toxic = sample["_text"].to_pylist(), np.array(sample[label_col].to_pylist(), float)
    led = _kinds(texts, toxic, kinds) if kinds else np.zeros((len(texts), 0))
    return fit_chain(texts, np.column_stack([led, toxic]), categories)


def score_toxicity(docs: DataFrame, model: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, a probability per category) of every row, whole texts read.

    A null text scores as an empty one; null and repeated ids are kept.  Other
    columns of ``docs`` are ignored.
    """
    names = [f"p_{c}" for c in model.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probabilities([x or "" for x in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in p.T)], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, ", ".join([f"id {kind}", *(f"`{n}` double" for n in names)]))
