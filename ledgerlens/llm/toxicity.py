"""Toxicity by a classifier chain over words.

Categories are predicted one after the other.  Each has a linear model over the
words and word beginnings that occur unevenly with and without the category, and
over the probabilities of all earlier categories.  Those come from models that did not
see the document during training (out-of-fold), so a later model learns how far
it can trust them on new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.learning import SAMPLE, add_up, labelled_sample, sigmoid, with_columns
from ledgerlens.llm.tables import column, nest, unnest
from ledgerlens.llm.wordspans import ALPHANUMERIC, Words, find_words, mix, slices

WORD_BITS = 18
FOLDS = 5
BEGINNING = 7  # bytes of a longer word that inflected forms share
REPEATS = (2, 3, 4, 6)
_LEAST_CHI2 = 12.0  # of a word with a category; below, it is left out


@dataclass
class Link:
    """One category's model: weights of words and of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def __call__(self, index: np.ndarray, first: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(add_up(self.words[index], first) + earlier @ self.earlier + self.bias)


def _rows(index: np.ndarray, first: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = np.diff(first)[some]
    ends = np.cumsum(n)
    return index[np.arange(n.sum()) - np.repeat(ends - n, n) + np.repeat(first[some], n)], np.concatenate([[0], ends])


def fit_link(index: np.ndarray, first: np.ndarray, earlier: np.ndarray, y: np.ndarray, steps: int = 80) -> Link:
    """Logistic regression with a ridge penalty, by Adam on all rows at once."""
    size, n, positive = 1 << WORD_BITS, len(y), y.sum()
    seen = np.bincount(index, minlength=size)
    with_y = np.bincount(index, np.repeat(y, np.diff(first)), size)
    expected = seen * positive / max(n, 1)
    spread = np.maximum(expected * (1 - positive / max(n, 1)) * (1 - seen / max(n, 1)), 1e-9)
    used = np.flatnonzero((seen >= 3) & ((with_y - expected) ** 2 / spread >= _LEAST_CHI2))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    at = place[index]
    row = np.repeat(np.arange(n), np.diff(first))[at >= 0]
    at = at[at >= 0]
    w = np.zeros(len(used) + earlier.shape[1] + 1)
    w[-1] = np.log((positive + 1) / (n - positive + 1))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p = sigmoid(np.bincount(row, w[at], n) + earlier @ w[len(used) : -1] + w[-1])
        wrong = p - y
        g = np.concatenate([np.bincount(at, wrong[row], len(used)), wrong @ earlier, [wrong.sum()]]) / max(n, 1)
        g[:-1] += 1e-4 * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.3 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    words = np.zeros(size, np.float32)
    words[used] = w[: len(used)]
    return Link(words, w[len(used) : -1], float(w[-1]))


def fit_chain(index: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[Link]:
    """One model per column of ``labels``, each trained on the out-of-fold
    probabilities of those before it."""
    n = len(first) - 1
    fold = np.random.default_rng(3).integers(0, FOLDS, n)
    earlier, chain = np.zeros((n, 0)), []
    for k in range(labels.shape[1]):
        y = labels[:, k]
        chain.append(fit_link(index, first, earlier, y))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(n)
            for f in range(FOLDS):
                train, test = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                unseen[test] = fit_link(*_rows(index, first, train), earlier[train], y[train])(*_rows(index, first, test), earlier[test])
            earlier = np.column_stack([earlier, unseen])
    return chain


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's different words, of the beginnings of its longer
    words, and of beginnings that it has several times."""
    words = find_words(data, bounds, ALPHANUMERIC, lower=True)
    text = words.text_of
    long = np.flatnonzero(words.end - words.start > BEGINNING)
    start = words.start[long]
    begun = Words(data=words.data, bounds=bounds, start=start, end=start + BEGINNING, first=np.searchsorted(start, bounds))
    shift = np.uint64(64 - WORD_BITS)
    in_text = lambda text, h: (text << WORD_BITS) | (mix(h) >> shift).astype(np.int64)
    beginning = np.sort(in_text(text[long], begun.hashes()))
    found = [in_text(text, words.hashes()), beginning]
    for times in REPEATS:
        again = beginning[times - 1 :][beginning[times - 1 :] == beginning[: len(beginning) - times + 1]]
        bucket = (again & ((1 << WORD_BITS) - 1)).astype(np.uint64)
        found.append(in_text(again >> WORD_BITS, bucket + np.uint64(times << WORD_BITS)))
    key = np.sort(np.concatenate(found))
    key = key[np.diff(key, prepend=-1) != 0]
    return key & ((1 << WORD_BITS) - 1), np.searchsorted(key, np.arange(len(bounds)) << WORD_BITS)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: list[bytes] = []
        for _, data, bounds in slices(batch.column("text")):
            index, first = _words(data, bounds)
            words += [index[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *batch.columns[1:]], ["words", *batch.schema.names[1:]])


def train(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> list[Link]:
    """Fit the chain on at most ``rows`` labelled documents.  ``labels`` has 0 or
    1 in a column per category.  Without labelled documents all models are even."""
    sample = labelled_sample(docs, labels, categories, rows, id_col, text_col)
    schema = StructType().add("words", "binary")
    for f in sample.schema.fields[1:]:
        schema = schema.add(f)
    got = sample.mapInArrow(_features, schema).toArrow()
    parts = [np.frombuffer(w.as_buffer(), np.int32) for w in got.column("words")]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    index = np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    return fit_chain(index, first, np.column_stack([np.asarray(got.column(i + 1), np.float64) for i in range(len(categories))]))


def _score(chain):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[Link] = chain.value
        for batch in batches:
            found = []
            for _, data, bounds in slices(batch.column("text")):
                index, first = _words(data, bounds)
                earlier = np.zeros((len(first) - 1, 0))
                for link in links:
                    earlier = np.column_stack([earlier, link(index, first, earlier)])
                found.append(earlier)
            if found:
                scores = np.concatenate(found)
                yield with_columns(batch, ["row", "text"], **{f"p_{i}": scores[:, i].copy() for i in range(len(links))})

    return run


def _scored(docs: DataFrame, chain: list[Link], text_col: str) -> DataFrame:
    rows = nest(docs, text_col)
    schema = StructType([rows.schema["row"]]).add("text", "string")
    for i in range(len(chain)):
        schema = schema.add(f"p_{i}", "double")
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(chain)), schema)


def toxicity(docs: DataFrame, chain: list[Link], categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and the probability of each category.  Null and
    empty texts have the probability of a text without telling words."""
    found = _scored(docs.select(column(id_col), column(text_col)), chain, text_col)
    return found.select(F.col("row").getField(id_col).alias(id_col), *[F.col(f"p_{i}").alias(c) for i, c in enumerate(categories)])


def drop_toxic(docs: DataFrame, chain: list[Link], threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, whose last category stays below the
    threshold.  Null and empty texts stay."""
    below = (F.col(f"p_{len(chain) - 1}") < threshold) | ~F.coalesce("text", F.lit("")).rlike(r"[^ \t-\r]")
    return unnest(_scored(docs, chain, text_col).where(below), docs.columns, text_col)
