"""Drawing documents that resemble a target text, by hashed n-gram weights.

Every run of one or two words is a feature and falls into one of ``BUCKETS`` buckets by
the CRC-32 of its bytes.  A bucket's gain says how much more frequent it is in the
target than in the documents; a document's weight is its features' mean gain.
Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, in proportion to the exponential of their weights.

CRC-32 is linear over XOR: what a byte adds depends only on its value and its
distance from the end of the feature.  Tasks look these parts up for all bytes of
many texts at once and XOR them by feature; features longer than ``_SPAN`` bytes are
folded block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.learning import add_up
from ledgerlens.llm.tables import column
from ledgerlens.llm.wordspans import ALPHANUMERIC, Words, find_words, slices
from ledgerlens.operators.ranks import numbered

BUCKETS = 10_000
SCALE = 1000  # weights and noise are in thousandths
_SPAN = 64
_U = np.uint32


def _byte_parts() -> np.ndarray:
    """``[d, b]``: what byte ``b`` adds to a CRC register when ``d`` bytes follow it."""
    one = np.arange(256, dtype=_U)
    for _ in range(8):
        one = (one >> _U(1)) ^ (_U(0xEDB88320) * (one & _U(1)))
    parts = np.empty((_SPAN, 256), _U)
    parts[0] = one
    for d in range(1, _SPAN):
        parts[d] = (parts[d - 1] >> _U(8)) ^ one[parts[d - 1] & _U(0xFF)]
    return parts


_PARTS = _byte_parts()
_FLAT = _PARTS.ravel()
#: The CRC of so many zero bytes: what the length alone adds.
_BY_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(_SPAN + 1)], _U)


def _past_block(register: np.ndarray) -> np.ndarray:
    """The register after ``_SPAN`` more zero bytes."""
    return (
        _PARTS[_SPAN - 1][register & _U(0xFF)] ^ _PARTS[_SPAN - 2][(register >> _U(8)) & _U(0xFF)]
        ^ _PARTS[_SPAN - 3][(register >> _U(16)) & _U(0xFF)] ^ _PARTS[_SPAN - 4][register >> _U(24)]
    )


def span_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start[i]:end[i]]`` for spans in order that do not overlap,
    none of them empty."""
    if not len(start):
        return np.zeros(0, _U)
    length = end - start
    blocks = -(-length // _SPAN)
    first = np.cumsum(blocks) - blocks
    # The first block of a span is the short one, so that the others are whole.
    cut = np.repeat(end - blocks * _SPAN, blocks) + (np.arange(blocks.sum()) - np.repeat(first, blocks)) * _SPAN
    cut_end = cut + _SPAN
    cut = np.maximum(cut, np.repeat(start, blocks))
    # From the first span's start on, each byte knows the end of its block; bytes
    # between spans belong to the block before and count as nothing.
    a, b = int(start[0]), int(end[-1])
    stretch = np.diff(np.append(cut, b))
    ahead = np.repeat(cut_end, stretch) - np.arange(a + 1, b + 1)
    inside = ahead >= 0
    part = _FLAT[np.where(inside, ahead, 0) * 256 + data[a:b]]
    part[~inside] = 0
    register = np.bitwise_xor.reduceat(part, cut - a)
    whole = register[first]
    constant = _BY_LENGTH[np.minimum(length, _SPAN)]
    long = np.flatnonzero(blocks > 1)
    if len(long):
        # What an empty start adds: the register's initial ones, moved past all bytes.
        ones = _BY_LENGTH[length[long] - (blocks[long] - 1) * _SPAN] ^ _U(0xFFFFFFFF)
        state, left, at = whole[long] ^ ones, blocks[long] - 1, first[long] + 1
        live = np.arange(len(long))
        while len(live):
            state[live] = _past_block(state[live]) ^ register[at[live]]
            left[live] -= 1
            at[live] += 1
            live = live[left[live] > 0]
        whole[long] = state
        constant[long] = _U(0xFFFFFFFF)
    return whole ^ constant


def _joined(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with exactly one space after each, and where each starts and ends."""
    length = words.end - words.start
    end = np.cumsum(length + 1) - 1
    start = end - length
    out = np.full(int(end[-1]) + 1 if len(end) else 0, 0x20, np.uint8)
    place = np.arange(int(length.sum()))
    before = np.cumsum(length) - length
    out[place + np.repeat(start - before, length)] = words.data[place + np.repeat(words.start - before, length)]
    return out, start, end


def feature_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every single word and then of every pair of neighbours, and
    the text each belongs to."""
    data, start, end = _joined(words)
    text = words.text_of
    crcs, texts = [span_crcs(data, start, end)], [text]
    for odd in (0, 1):  # pairs of one kind do not overlap
        i = np.arange(odd, len(start) - 1, 2)
        i = i[text[i] == text[i + 1]]
        crcs.append(span_crcs(data, start[i], end[i + 1]))
        texts.append(text[i])
    return (np.concatenate(crcs) % _U(BUCKETS)).astype(np.int64), np.concatenate(texts)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for i, data, bounds in slices(batch.column("text")):
            yield batch.slice(i, len(bounds) - 1), find_words(data, bounds, ALPHANUMERIC, lower=True)


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket.  Each task sends one row
    a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, np.int64)
        for _, words in _texts(batches):
            n += np.bincount(feature_buckets(words)[0], minlength=BUCKETS)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some])], ["bucket", "n"])

    found = docs.select(column(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows at most
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much more frequent each bucket is in the target, in
    thousandths, with one feature added to every bucket."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    return np.floor(SCALE * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise that depends only on the seed and the id.  A null id counts as
    an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of every row of ``docs``.

    ``percent`` of the documents with ``min_words`` words or more are drawn, those of
    the highest scores, ties to the smaller id; the others have no rank.  A null or
    empty text has no features and weight 0; an empty target or an empty table is
    counted as such and gives its defined gains.  Repeated rows count each time.  Other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _texts(batches):
            bucket, text = feature_buckets(words)
            n = np.bincount(text, minlength=rows.num_rows)
            order = np.argsort(text, kind="stable")
            total = add_up(gains[bucket[order]], np.concatenate([[0], np.cumsum(n)])).astype(np.int64)
            weight = np.where(n > 0, total // np.maximum(n, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("noise"), pa.array(words.per_text), pa.array(n), pa.array(weight)], ["id", "noise", "n_words", "n_features", "weight"]
            )

    texts = docs.select(column(id_col).alias("id"), _noise(id_col, seed).alias("noise"), column(text_col).cast("string").alias("text"))
    weighed = texts.mapInArrow(weigh, f"id {id_type}, noise long, n_words long, n_features long, weight long")
    scored = weighed.select("id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"))
    eligible = F.col("n_words") >= min_words
    placed = numbered(scored.withColumn("out", ~eligible), F.col("out"), F.col("score").desc(), F.col("id"))
    drawn = placed.agg(F.floor(F.count_if(~F.col("out")) * percent / 100)).scalar()
    rank = F.when(~F.col("out") & (F.col("position") <= drawn), F.col("position"))
    return placed.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank.alias("rank"))
