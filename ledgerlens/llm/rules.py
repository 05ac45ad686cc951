"""Quality rules learned as gradient-boosted trees over text statistics.

Trees are grown on histograms of the statistics.  For chosen statistics the
score may only fall (or only rise) as they grow, whatever the others say.  For
scoring, all trees lie in flat arrays, and every text steps down every tree by
array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.learning import SAMPLE, labelled_sample, sigmoid
from ledgerlens.llm.tables import column
from ledgerlens.llm.textstats import COUNTS, RATIOS, counts, ratios
from ledgerlens.llm.wordspans import slices

#: Direction in which the score may change as a statistic grows.
MONOTONIC = {"symbols": -1, "dup_lines": -1, "repeat_words": -1}
_BINS = 32


@dataclass
class Forest:
    """``feature`` is -1 at a leaf; children of a leaf are the leaf itself."""

    root: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        at = np.tile(self.root, (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[row, self.feature[at]] <= self.cut[at], self.left[at], self.right[at])
        return sigmoid(self.bias + self.value[at].sum(axis=1))


def fit(x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, least: float = 2.0, ridge: float = 1.0) -> Forest:
    """Boost on the logistic loss.  A split on a constrained statistic must order
    its sides' values, and bounds everything below by their mean."""
    n, k = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T if n else np.zeros((k, _BINS - 1))
    binned = np.column_stack([np.searchsorted(cuts[j], x[:, j]) for j in range(k)])
    bias = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    margin = np.full(n, bias)
    nodes: list[list[float]] = []  # feature, cut, left, right, value
    roots = []

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, left_depth: int) -> int:
        me = len(nodes)
        value = float(np.clip(-g[rows].sum() / (h[rows].sum() + ridge), low, high))
        nodes.append([0, np.inf, me, me, rate * value])
        best = (1e-6, None)
        if left_depth:
            for j in range(k):
                gs = np.cumsum(np.bincount(binned[rows, j], g[rows], _BINS))
                hs = np.cumsum(np.bincount(binned[rows, j], h[rows], _BINS))
                a_g, a_h, b_g, b_h = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
                a, b = np.clip(-a_g / (a_h + ridge), low, high), np.clip(-b_g / (b_h + ridge), low, high)
                loss = lambda w, g_, h_: g_ * w + 0.5 * (h_ + ridge) * w * w
                gain = loss(value, gs[-1], hs[-1]) - loss(a, a_g, a_h) - loss(b, b_g, b_h)
                gain[(a_h < least) | (b_h < least) | (monotonic[j] * (b - a) < 0)] = 0
                cut = int(np.argmax(gain))
                if gain[cut] > best[0]:
                    best = (gain[cut], (j, cut, a[cut], b[cut]))
        if best[1] is None:
            margin[rows] += rate * value
            return me
        j, cut, a, b = best[1]
        middle = (a + b) / 2
        lower = binned[rows, j] <= cut
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[int(monotonic[j])]
        nodes[me][:2] = [j, cuts[j, cut]]
        nodes[me][2] = grow(rows[lower], g, h, *bounds[0], left_depth - 1)
        nodes[me][3] = grow(rows[~lower], g, h, *bounds[1], left_depth - 1)
        return me

    for _ in range(trees):
        p = sigmoid(margin)
        roots.append(grow(np.arange(n), p - y, p * (1 - p), -np.inf, np.inf, depth))
    flat = np.array(nodes)
    return Forest(np.array(roots), flat[:, 0].astype(np.int64), flat[:, 1], flat[:, 2].astype(np.int64), flat[:, 3].astype(np.int64), flat[:, 4], depth, bias)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [counts(data, bounds) for _, data, bounds in slices(batch.column("text"))]
        if found:
            columns = [pa.array(c.copy()) for c in np.concatenate(found).T]
            yield pa.RecordBatch.from_arrays([batch.column(1), *columns], [batch.schema.names[1], *COUNTS])


def _described(rows: DataFrame) -> DataFrame:
    """(text, key) rows as (key, statistics)."""
    schema = StructType([rows.schema.fields[1]])
    for c in COUNTS:
        schema = schema.add(c, "long")
    return rows.mapInArrow(_describe, schema)


def train(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Forest:
    """Fit on at most ``rows`` labelled documents (1 is good).  Without labelled
    documents every score is even."""
    got = _described(labelled_sample(docs, labels, [label], rows, id_col, text_col)).toArrow()
    x = ratios(np.column_stack([np.asarray(got.column(c)) for c in COUNTS]))
    return fit(x, np.asarray(got.column("label_0"), np.float64), np.array([MONOTONIC.get(c, 0) for c in RATIOS]))


def apply_rules(docs: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, the statistics ``COUNTS`` and ``score``, the
    probability of label 1.  Null and empty texts have zero counts."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _describe(batches):
            x = ratios(np.column_stack([np.asarray(batch.column(c)) for c in COUNTS]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value(x))], [*batch.schema.names, "score"])

    rows = docs.select(column(text_col).cast("string").alias("text"), column(id_col).alias("id"))
    schema = StructType([rows.schema["id"]])
    for c in COUNTS:
        schema = schema.add(c, "long")
    return rows.mapInArrow(run, schema.add("score", "double")).select(F.col("id").alias(id_col), *COUNTS, "score")
