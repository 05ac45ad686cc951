"""Finding benchmark text in documents: a prefix-filtered set join.

A window is a run of consecutive words of a benchmark item, or the whole item
where that is shorter.  A document holds a window only if it holds the window's
rarest word, so that word is the window's prefix: it alone is looked up.  Its
place in the window bounds where the window starts, and the start must leave
room for the whole window in the document.  What is left is compared word by
word, rarest first.

How rare a word is comes from counts over all documents.  Benchmark items come
in blocks of bounded size, so a task holds one block's windows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from ledgerlens.llm.tables import column, nest, unnest, written
from ledgerlens.llm.wordspans import ALPHANUMERIC, find_words, slices, utf8

BLOCK_BYTES = 16 << 20
_U = np.uint64


class Index:
    """Windows of one block of items, by their rarest word."""

    def __init__(self, items: list[str | None], texts: pa.Array, size: int):
        words = find_words(*utf8(texts), ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        owners: dict[bytes, set[str | None]] = {}
        for i, item in enumerate(items):
            own = hashes[words.first[i] : words.first[i + 1]]
            for k in range(max(1, len(own) - size + 1) if len(own) else 0):
                owners.setdefault(own[k : k + size].tobytes(), set()).add(item)
        windows = [np.frombuffer(w, _U) for w in owners]
        self.items = [sorted(x for x in own if x is not None) for own in owners.values()]
        self.length = np.array([len(w) for w in windows], np.int64)
        self.word = np.zeros((len(windows), size), _U)
        for i, w in enumerate(windows):
            self.word[i, : len(w)] = w
        self.vocabulary = np.sort(np.array(list(set(hashes.tolist())), _U))

    def rank(self, counts: np.ndarray) -> None:
        """Order each window's words by rarity; ``counts`` follows ``vocabulary``."""
        common = counts[np.searchsorted(self.vocabulary, self.word) % max(1, len(counts))].astype(np.float64)
        common[np.arange(self.word.shape[1]) >= self.length[:, None]] = np.inf
        self.order = np.argsort(common, axis=1, kind="stable")
        prefix = self.word[np.arange(len(self.word)), self.order[:, 0]]
        self.by_prefix = np.argsort(prefix, kind="stable")
        self.prefix = prefix[self.by_prefix]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.prefix & _U(0xFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray, first: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence in texts' words."""
        at = np.flatnonzero(self.maybe[(hashes & _U(0xFFFF)).astype(np.int64)])
        low = np.searchsorted(self.prefix, hashes[at])
        n = np.searchsorted(self.prefix, hashes[at], side="right") - low
        found = []
        for part in np.array_split(np.arange(len(at)), 1 + int(n.sum()) // (1 << 20)):
            m = n[part]
            window = self.by_prefix[np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(low[part], m)]
            start = np.repeat(at[part], m) - self.order[window, 0]
            text = np.repeat(text_of[at[part]], m)
            fits = (start >= first[text]) & (start + self.length[window] <= first[text + 1])
            start, window = start[fits], window[fits]
            for k in range(1, self.word.shape[1]):
                offset = self.order[window, k]
                same = (k >= self.length[window]) | (hashes[np.minimum(start + offset, len(hashes) - 1)] == self.word[window, offset])
                start, window = start[same], window[same]
            found.append((start, window))
        return tuple(map(np.concatenate, zip(*found)))


def _count(vocabulary):
    """Occurrences of the vocabulary's words in a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        counts = np.zeros(len(known), np.int64)
        maybe = np.zeros(1 << 16, bool)
        maybe[(known & _U(0xFFFF)).astype(np.int64)] = True
        for batch in batches:
            for _, data, bounds in slices(batch.column("text")):
                h = find_words(data, bounds, ALPHANUMERIC, lower=True).hashes()
                h = h[maybe[(h & _U(0xFFFF)).astype(np.int64)]]
                at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                counts += np.bincount(at[known[at] == h], minlength=len(known))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["word", "n"])

    return run


def _union(spans: list[list[int]]) -> list[list[int]]:
    """Disjoint spans over the same words, in order."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([begin, end])
    return out


def _mark(index):
    """Add one block's occurrences to each document's spans and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Index = index.value
        for batch in batches:
            spans, items, counts = batch.column("spans").to_pylist(), batch.column("items").to_pylist(), []
            for at, data, bounds in slices(batch.column("text")):
                words = find_words(data, bounds, ALPHANUMERIC, lower=True)
                counts.append(words.per_text)
                text_of = words.text_of
                for start, window in zip(*known.find(words.hashes(), words.first, text_of)):
                    text = text_of[start]
                    begin = int(start - words.first[text])
                    spans[at + text].append([begin, begin + int(known.length[window])])
                    items[at + text] += known.items[window]
            spans = [_union(x) for x in spans]
            if counts:
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"), batch.column("text"), pa.array(np.concatenate(counts), pa.int64()),
                    pa.array([sum(b - a for a, b in x) for x in spans], pa.int64()),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
                ], ["row", "text", "n_words", "n_hit", "spans", "items"])

    return run


def _marked(docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    spark = docs.sparkSession
    zero = F.lit(0).cast("long")
    rows = nest(docs, text_col, n_words=zero, n_hit=zero, spans=F.array().cast("array<array<long>>"), items=F.array().cast("array<string>"))
    schema = StructType([rows.schema["row"]]).add("text", "string").add("n_words", "long").add("n_hit", "long").add("spans", ArrayType(ArrayType(LongType()))).add("items", ArrayType(StringType()))
    items = benchmark.select(column(item_col).cast("string").alias("item"), column(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        got = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        index = Index(got.column("item").to_pylist(), got.column("text").combine_chunks(), window)
        counts = np.zeros(len(index.vocabulary), np.int64)
        if len(counts):
            known = spark.sparkContext.broadcast(index.vocabulary)
            for r in rows.select("text").mapInArrow(_count(known), "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
                counts[r["word"]] = r["n"]
        index.rank(counts)
        rows = rows.mapInArrow(_mark(spark.sparkContext.broadcast(index)), schema)
        if block + 1 < blocks:
            rows = written(rows, "decontaminate")
    return rows


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``spans`` ([begin, end) of those words, joined where they
    meet) and ``items`` (ids found, as sorted strings).

    Words are lower-cased runs of letters, digits and non-ASCII characters.  Null
    and empty texts have none, and an item without words is never found.  An item
    without an id counts as a hit but is not listed.
    """
    found = _marked(docs.select(column(id_col), column(text_col)), benchmark, window, text_col, item_col, item_text_col)
    return found.select(F.col("row").getField(id_col).alias(id_col), "n_words", "n_hit", "spans", "items")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents, all columns kept, that hold no window of any item.
    Otherwise as :func:`benchmark_hits`."""
    return unnest(_marked(docs, benchmark, window, text_col, item_col, item_text_col).where("n_hit = 0"), docs.columns, text_col)
