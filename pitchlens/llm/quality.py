"""A text-quality classifier: a generalised additive model with pairwise interactions.

Each text is reduced to a few shares and lengths, each feature is cut into
bins, and the model holds one number for each bin of a feature and for each
cell of a few feature pairs. Boosting visits the features in turn and adds a
shallow tree over one feature's bins each time; pairs with the most left to
explain are boosted after. A score is then a sum of looked-up numbers.

Null texts are scored as empty ones. If the labelled rows hold one class only,
every score is that class's share.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Most labelled documents used for fitting, chosen by a hash of their ids.
FITTING_ROWS = 20_000

FEATURES = ["words", "letters a word", "distinct words", "repeated neighbours", "capitals", "digits", "marks", "bars", "sentence ends"]

_CAPITALS = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_ENDS = b".,\n"
_MARKS = bytes(b for b in range(33, 127) if b not in _CAPITALS + _LOWER + _DIGITS + _ENDS)


def features_of(text: str | None) -> list[float]:
    """The numbers, in the order of FEATURES, that the model sees of a text."""
    body = (text or "").encode()
    words = body.split()
    n, size = max(len(words), 1), max(len(body), 1)
    share = lambda letters: 1 - len(body.translate(None, letters)) / size
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [np.log1p(len(words)), size / n, len(set(words)) / n ** 0.9, repeated / n, share(_CAPITALS), share(_DIGITS),
            share(_MARKS), share(b"|"), share(_ENDS)]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; score() gives the chance of label 1."""

    cuts: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    paired: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(c, x[:, f], side="right") for f, c in enumerate(self.cuts)]

    def score(self, x: np.ndarray) -> np.ndarray:
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.single, at):
            total += table[b]
        for (f, g), table in self.paired.items():
            total += table[at[f], at[g]]
        return 1 / (1 + np.exp(-total))


def _halves(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut through a row of bins, and where it is."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    cut = int(np.argmax(gain))
    return float(gain[cut]), cut + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A regression tree over a row of bins, as one value for each bin."""
    if depth and len(gradient) > 1:
        gain, cut = _halves(gradient, weight)
        if gain > 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts a table of bins once along one axis, then each part along the other; with its gain."""
    best, out = 0.0, np.zeros_like(gradient)
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        gain, cut = _halves(g.sum(1), w.sum(1))
        table = np.zeros_like(g)
        for rows in (slice(0, cut), slice(cut, None)):
            more, _ = _halves(g[rows].sum(0), w[rows].sum(0))
            gain += more
            table[rows] = _tree(g[rows].sum(0), w[rows].sum(0), 1)
        if gain > best:
            best, out = gain, table.T if turned else table
    return best, out


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 300, pairs: int = 4, rate: float = 0.1) -> AdditiveModel:
    """Fit by boosting one feature after the other, then the pairs that explain most of what is left."""
    share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.5
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for f in range(len(FEATURES))]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts], {})
    if len(np.unique(y)) < 2:
        return model
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.single):
            g, w = residuals()
            tree = rate * _tree(np.bincount(at[f], g, len(table)), np.bincount(at[f], w, len(table)), 2)
            table += tree
            total += tree[at[f]]

    def left_over(f: int, g: int) -> tuple[float, np.ndarray]:
        shape = len(model.single[f]), len(model.single[g])
        cell = at[f] * shape[1] + at[g]
        r, w = residuals()
        return _pair_tree(np.bincount(cell, r, shape[0] * shape[1]).reshape(shape), np.bincount(cell, w, shape[0] * shape[1]).reshape(shape))

    usable = [f for f, table in enumerate(model.single) if len(table) > 1]
    chosen = sorted(combinations(usable, 2), key=lambda p: -left_over(*p)[0])[:pairs]
    for f, g in chosen:
        model.paired[f, g] = np.zeros((len(model.single[f]), len(model.single[g])))
    for _ in range(rounds // 3):
        for f, g in chosen:
            tree = rate * left_over(f, g)[1]
            model.paired[f, g] += tree
            total += tree[at[f], at[g]]
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_rows: int = FITTING_ROWS) -> AdditiveModel:
    """A model of `labels.quality`, fitted on at most so many labelled documents.

    `labels` has doc_id and quality; rows without either are left out.
    """
    chosen = (
        labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    features = F.arrow_udf(lambda texts: pa.array([features_of(t.as_py()) for t in texts], pa.list_(pa.float64())), "array<double>")
    # The chosen rows are at most `most_rows` pairs of numbers, so the texts need not move to find theirs.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", features("text").alias("x"), "quality").collect()
    rows.sort(key=lambda r: (r.doc_id, r.x))
    return fit(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.quality for r in rows], float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The chance that a text is of good quality."""

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([features_of(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.score(x))

    return F.arrow_udf(score, "double").asNondeterministic()(text)
