"""Document quality by a factorisation machine.

Inputs are a document's hashed words, its form (:mod:`textstats` ratios, cut at
their quantiles) and numeric columns of the table.  Besides a weight, each input
has a short vector; the dot product of two vectors is the weight of the pair.
All pairs together cost no more than the inputs themselves:
sum of pairs = (square of the sum - sum of the squares) / 2, per dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.learning import SAMPLE, add_up, batches_of, different_words, labelled_sample, sigmoid
from ledgerlens.llm.tables import column
from ledgerlens.llm.textstats import counts, ratios
from ledgerlens.llm.wordspans import SPACE_SEPARATED, find_words, slices

WORD_BITS = 15
RANK = 6
_CUTS = 9  # quantiles that cut each number into one input per range


@dataclass
class Machine:
    cuts: np.ndarray  # per number, its quantiles
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def inputs(self, words: np.ndarray, first: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(input, value, first of each text).  A text's words share a total
        length of one, so long texts weigh no more."""
        n, k = numbers.shape
        ranges = np.column_stack([np.searchsorted(self.cuts[j], numbers[:, j], side="right") for j in range(k)])
        ranges += (1 << WORD_BITS) + np.arange(k) * (_CUTS + 1)
        m = np.diff(first)
        at = np.repeat(first[:-1], k)
        index = np.insert(words, at, ranges.ravel())
        value = np.insert(np.repeat(1 / np.sqrt(np.maximum(m, 1)), m), at, 1.0)
        return index, value, first + k * np.arange(n + 1)

    def margin(self, index: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.factor[index] * value[:, None]
        total = add_up(scaled, first)
        pairs = (total**2 - add_up(scaled**2, first)).sum(axis=1) / 2
        return self.bias + add_up(self.weight[index] * value, first) + pairs, total


def fit(words: list[np.ndarray], numbers: np.ndarray, y: np.ndarray, rounds: int = 6) -> Machine:
    """Logistic loss, by Adagrad over shuffled batches."""
    size = (1 << WORD_BITS) + numbers.shape[1] * (_CUTS + 1)
    cuts = np.quantile(numbers, np.linspace(0, 1, _CUTS + 2)[1:-1], axis=0).T if len(y) else np.zeros((numbers.shape[1], _CUTS))
    factor = np.random.default_rng(11).normal(0, 0.02, (size, RANK))
    model = Machine(cuts, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), np.zeros(size), factor)
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    for rows in batches_of(len(y), 256, rounds, seed=5):
        own = [words[i] for i in rows]
        first = np.concatenate([[0], np.cumsum([len(w) for w in own])]).astype(np.int64)
        index, value, first = model.inputs(np.concatenate(own).astype(np.int64), first, numbers[rows])
        margin, total = model.margin(index, value, first)
        wrong = np.repeat((sigmoid(margin) - y[rows]) / len(rows), np.diff(first)) * value
        by_pair = np.repeat(total, np.diff(first), axis=0) - model.factor[index] * value[:, None]
        g_w = np.bincount(index, wrong, size) + 1e-6 * model.weight
        g_v = np.column_stack([np.bincount(index, wrong * by_pair[:, r], size) for r in range(RANK)]) + 1e-5 * model.factor
        seen_w += g_w**2
        seen_v += g_v**2
        model.weight -= 0.1 * g_w / np.sqrt(seen_w)
        model.factor -= 0.03 * g_v / np.sqrt(seen_v)
    model.weight, model.factor = model.weight.astype(np.float32), model.factor.astype(np.float32)
    return model


def _described(batch: pa.RecordBatch, extra: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(words, first, numbers) of each slice of texts."""
    metadata = [np.nan_to_num(np.asarray(batch.column(f"extra_{i}").fill_null(-1.0)), nan=-1.0) for i in range(extra)]
    for at, data, bounds in slices(batch.column("text")):
        found = find_words(data, bounds, SPACE_SEPARATED)
        hashes = found.hashes()
        n = len(bounds) - 1
        yield *different_words(found, hashes, WORD_BITS), np.column_stack([ratios(counts(data, bounds, found, hashes)), *[m[at : at + n] for m in metadata]])


def _features(extra: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: list[bytes] = []
            rows: list[bytes] = []
            for index, first, numbers in _described(batch, extra):
                words += [index[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
                rows += [x.tobytes() for x in numbers]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(rows, pa.binary()), batch.column("label")], ["words", "numbers", "label"])

    return run


def _numbers(docs: DataFrame, id_col: str, text_col: str, metadata: list[str]) -> DataFrame:
    return docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"), *[column(c).cast("double").alias(f"extra_{i}") for i, c in enumerate(metadata)])


def train(docs: DataFrame, labels: DataFrame, label: str, metadata: list[str] = (), rows: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Machine:
    """Fit on at most ``rows`` labelled documents (1 is good).  A missing number
    counts as -1.  Without labelled documents every score is even."""
    inputs = _numbers(docs, id_col, text_col, list(metadata))
    extras = F.struct(F.lit(0.0).alias("none"), *[F.col(f"extra_{i}") for i in range(len(metadata))])
    both = inputs.select(F.col("id").alias(id_col), F.col("text").alias(text_col), extras.alias("extras"))
    sample = labelled_sample(both, labels, [label], rows, id_col, text_col, keep=["extras"])
    sample = sample.select("text", F.col("label_0").alias("label"), *[F.col("extras").getField(f"extra_{i}").alias(f"extra_{i}") for i in range(len(metadata))])
    got = sample.mapInArrow(_features(len(metadata)), "words binary, numbers binary, label double").toArrow()
    words = [np.frombuffer(w.as_buffer(), np.int32) for w in got.column("words")]
    numbers = np.array([np.frombuffer(x.as_buffer(), np.float64) for x in got.column("numbers")])
    return fit(words, numbers.reshape(len(words), -1) if len(words) else np.zeros((0, 10 + len(metadata))), np.asarray(got.column("label"), np.float64))


def quality_score(docs: DataFrame, model: Machine, metadata: list[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``score``, the probability of label 1.  Null and
    empty texts are scored by their form alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    extra = len(metadata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine: Machine = shared.value
        for batch in batches:
            scores = [sigmoid(machine.margin(*machine.inputs(*x))[0]) for x in _described(batch, extra)]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(scores))], ["id", "score"])

    rows = _numbers(docs, id_col, text_col, list(metadata))
    return rows.mapInArrow(run, StructType([rows.schema["id"]]).add("score", "double")).select(F.col("id").alias(id_col), "score")
