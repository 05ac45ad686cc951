"""Labelled samples and word features shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import column
from ledgerlens.llm.wordspans import Words

#: Labelled documents that a model is fitted on, at most.  They are chosen by a
#: hash of their id, so the choice is the same on every run.
SAMPLE = 12_000


def remainder(id_col: str, n: int) -> Column:
    """crc32 of the id as text, modulo n."""
    return F.crc32(column(id_col).cast("string").cast("binary")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label_cols: list[str], rows: int, id_col: str = "doc_id", text_col: str = "text", keep: list[str] = ()) -> DataFrame:
    """(text, labels, columns to keep) of at most ``rows`` labelled documents.  Rows without a
    text, an id or one of the labels are left out."""
    known = labels.select(column(id_col).alias("id"), *[column(c).cast("double").alias(f"label_{i}") for i, c in enumerate(label_cols)]).dropna()
    chosen = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"), *keep).dropna(subset=["id", "text"])
    return texts.join(F.broadcast(chosen), "id").select("text", *[f"label_{i}" for i in range(len(label_cols))], *keep)


def different_words(words: Words, hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's different words, text after text, and where each
    text starts in them."""
    key = np.sort((words.text_of << bits) | (hashes >> np.uint64(64 - bits)).astype(np.int64))
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    return key & ((1 << bits) - 1), np.searchsorted(key, np.arange(len(words.first)) << bits)


def add_up(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum rows of ``values`` by text."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), np.float64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(values, first[some], axis=0)
    return out


def with_columns(batch: pa.RecordBatch, keep: list[str], **new: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *[pa.array(v) for v in new.values()]], [*keep, *new])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def batches_of(n: int, size: int, rounds: int, seed: int) -> Iterator[np.ndarray]:
    """Row numbers in shuffled batches, round after round."""
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        order = random.permutation(n)
        yield from (order[i : i + size] for i in range(0, n, size))
