"""Shapley effects of the inputs of a tree ensemble, against the average row.

A leaf is reached when each input meets the leaf's condition on that input.  The
mean score with some inputs fixed is therefore a sum over leaves: the leaf's
value, if the fixed inputs meet their conditions, times the share of rows whose
other inputs meet theirs.  One pass over the rows counts these shares, one over
the queries adds the leaves up; queries and rows are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = tuple[str, str]


@dataclass
class Leaves:
    """The leaves of an ensemble.  The values of an input fall into classes that
    no node tells apart: ranges between thresholds, or codes.  The last class
    has the missing values."""

    value: np.ndarray
    steps: dict[str, np.ndarray]  # thresholds of the numeric inputs
    reached: dict[str, np.ndarray]  # per input, class x leaf: whether the condition is met

    def met(self, name: str, column: pd.Series) -> np.ndarray:
        """Row x leaf: whether the row's input meets the leaf's condition."""
        table, x = self.reached[name], column.to_numpy(np.float64, na_value=np.nan)
        known = np.where(np.isnan(x), 0, x)
        group = np.searchsorted(self.steps[name], known, "right") if name in self.steps else np.minimum(known, len(table) - 2).astype(int)
        return table[np.where(np.isnan(x), len(table) - 1, group)]


def leaves_of(nodes: Sequence[dict], inputs: Sequence[str]) -> Leaves:
    """The leaves of one ensemble's node table; a damaged tree is refused."""
    steps, classes = {}, {}
    for name in inputs:
        tests = [n for n in nodes if n["feature"] == name]
        thresholds = {float(n["threshold"]) for n in tests if n["threshold"] is not None}
        if thresholds:
            steps[name] = np.array(sorted(thresholds))
            classes[name] = len(thresholds) + 2
        else:  # one class for all codes that no node names
            classes[name] = max((c for n in tests for c in n["left_codes"] or []), default=-1) + 3

    def left(node: dict) -> np.ndarray:
        name = node["feature"]
        goes = np.zeros(classes[name], bool)
        if node["threshold"] is not None:
            goes[: np.searchsorted(steps[name], node["threshold"]) + 1] = True
        else:
            goes[list(node["left_codes"] or [])] = True
        goes[-1] = bool(node["missing_left"])
        return goes

    trees: dict[int, dict[int, dict]] = {}
    for n in nodes:
        trees.setdefault(n["tree"], {})[n["node"]] = n
    values, reached = [], {name: [] for name in inputs}
    for tree in trees.values():
        open_nodes = [(0, {name: np.ones(classes[name], bool) for name in inputs})]
        while open_nodes:
            at, met = open_nodes.pop()
            node = tree.pop(at, None)
            if node is None or node["feature"] is None and node["leaf_value"] is None:
                raise ValueError(f"node {at} is missing, has two parents or is a leaf without a value")
            if node["feature"] is None:
                values.append(node["leaf_value"])
                for name in inputs:
                    reached[name].append(met[name])
                continue
            name, goes = node["feature"], left(node)
            open_nodes += [(node["left_child"], met | {name: met[name] & goes}), (node["right_child"], met | {name: met[name] & ~goes})]
    return Leaves(np.array(values, float), steps, {name: np.array(reached[name]).T for name in inputs})


def _subsets(inputs: Sequence[str]) -> list[frozenset]:
    return [frozenset(c) for size in range(len(inputs) + 1) for c in combinations(inputs, size)]


def _all_met(leaves: Leaves, rows: pd.DataFrame, columns: Mapping[str, str]) -> dict[frozenset, np.ndarray]:
    """For each subset of the inputs, row x leaf: whether all its conditions are met."""
    one = {name: leaves.met(name, rows[column]) for name, column in columns.items()}
    return {s: np.logical_and.reduce([np.ones((len(rows), len(leaves.value)), bool), *(one[name] for name in s)]) for s in _subsets(list(columns))}


def leaf_shares(rows: DataFrame, models: Mapping[Model, Leaves], columns: Mapping[str, str]) -> dict[Model, dict[frozenset, np.ndarray]]:
    """For each model with rows and each subset of the inputs: the share of rows
    that meets all its conditions, per leaf.  What comes back has the size of the
    models."""
    subsets = _subsets(list(columns))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (name, version), own in batch.groupby(["model_name", "version"]):
                if (name, version) in models:
                    met = _all_met(models[name, version], own, columns)
                    n = np.concatenate([met[s].sum(axis=0) for s in subsets])
                    yield pd.DataFrame({"model_name": name, "version": version, "place": np.arange(len(n)), "n": n})

    counts = rows.select("model_name", "version", *columns.values()).mapInPandas(count, "model_name string, version string, place int, n long")
    found: dict[Model, np.ndarray] = {}
    for r in counts.groupBy("model_name", "version", "place").agg(F.sum("n").alias("n")).collect():
        model = r.model_name, r.version
        found.setdefault(model, np.zeros((len(subsets), len(models[model].value))))[divmod(r.place, len(models[model].value))] = r.n
    # all rows meet the conditions of no input
    return {model: dict(zip(subsets, n / n[0])) for model, n in found.items()}


def input_effects(queries: DataFrame, rows: DataFrame, models: Mapping[Model, Leaves], columns: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of each query with ``base`` (the mean score of its
    model's rows), ``score`` and ``<input>_effect``; base and effects add up to
    the score.

    ``columns`` maps the inputs to their columns in both frames, which also have
    ``model_name`` and ``version``.  Without rows, base and effects are null;
    without a model, the score too.
    """
    inputs = list(columns)
    shares = leaf_shares(rows, models, columns)
    names = ["base", "score", *(f"{name}_effect" for name in inputs)]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, own in batch.groupby(["model_name", "version"], dropna=False):
                out = own[list(keep)].assign(**dict.fromkeys(names, np.nan))
                if model in models:
                    leaves, everything = models[model], frozenset(inputs)
                    met = _all_met(leaves, own, columns)
                    out["score"] = met[everything] @ leaves.value
                    if model in shares:
                        mean = {s: met[s] @ (leaves.value * shares[model][everything - s]) for s in met}
                        out["base"] = mean[frozenset()]
                        for name in inputs:
                            out[f"{name}_effect"] = sum((mean[s | {name}] - mean[s]) / (len(inputs) * comb(len(inputs) - 1, len(s)))
                                                        for s in met if name not in s)
                yield out

    kept = queries.select(*keep).schema
    for name in names:
        kept = kept.add(name, "double")
    wanted = dict.fromkeys([*keep, "model_name", "version", *columns.values()])
    return queries.select(*wanted).mapInPandas(explain, kept)
