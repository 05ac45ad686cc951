"""Removing passages that an earlier document already has.

A window is a run of consecutive words.  A word goes if any window over it
also starts in a document with a smaller id.  Most windows of a corpus occur
once, so two passes share the work over the same chunks of documents:

1. Every chunk sketches its windows in a count-min sketch.  The sketch is cut
   into ranges of cells; a range is merged in one task, which tells each chunk
   which of its cells others have too.  Estimates are never too low, so a window
   estimated once occurs once and is done with.
2. Windows estimated repeated are grouped exactly, by a 96-bit hash, to find
   the smallest document of each.  Within a chunk the later documents of a
   window are settled at once; one document per chunk and window is shuffled,
   so a passage in a third of all documents is no hot key.

The sketch grows with the text, and no task holds more than a range of it.
Texts are shuffled once: all steps read the same exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import column, nest, strings, unnest
from ledgerlens.llm.wordspans import SPACE_SEPARATED, find_words, mix, slices, window_hashes

CHUNK_BYTES = 8 << 20  # text of one chunk, about
RANGE = 1 << 24  # cells of the sketch that one task merges
ROWS = 2
_PER_GROUP = 1 << 22  # windows of the corpus for each exact group
_LATEST = (1 << 63) - 1
_U = np.uint64
_OTHER = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 4096, dtype=_U) * _U(2) + _U(1)


def _in_order(chunk: pa.Table) -> np.ndarray:
    """An order of the chunk's rows that does not depend on how they arrived.
    Rows equal in both columns have the same text."""
    return np.lexsort([np.asarray(chunk[c]) for c in ("key", "id")])


@dataclass
class Windows:
    """The windows of a chunk: hash, first word and text of each, and the hashes of
    all words.  Words are numbered through the chunk."""

    h: np.ndarray
    first: np.ndarray
    text: np.ndarray
    by_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Windows:
        found, before = [], 0
        for at, data, bounds in slices(texts):
            words = find_words(data, bounds, SPACE_SEPARATED)
            by_word = words.hashes()
            h, first = window_hashes(words, size, by_word)
            found.append((h, first + before, words.text_of[first] + at, by_word))
            before += len(words)
        return cls(*map(np.concatenate, zip(*found)))

    def cells(self, row: int, cells: int) -> np.ndarray:
        return ((mix(self.h) if row else self.h) & _U(cells - 1)).astype(np.int64)


def _different(cell: np.ndarray) -> np.ndarray:
    """Sorted, each once.  Sorting is several times faster here than np.unique, which hashes."""
    cell.sort()
    return cell[np.diff(cell, prepend=-1) != 0]


def _ranges(cell: np.ndarray, row: int, cells: int) -> list[tuple[int, np.ndarray]]:
    """Sorted cells of a row by range: (number of the range, places in it)."""
    number = cell // RANGE
    cuts = np.flatnonzero(np.diff(number, prepend=-1))
    parts = np.split(cell % RANGE, cuts[1:])
    return [(row * (cells // RANGE) + int(k), part) for k, part in zip(number[cuts], parts) if len(part)]


def _packed(places: np.ndarray) -> bytes:
    """Gaps between places, byte plane by byte plane: the upper ones compress to nothing."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.int64)


def _sketch(size: int, cells: int):
    """The different cells of a chunk's windows, one row per range."""

    def run(chunk: pa.Table) -> pa.Table:
        windows = Windows.of(chunk["text"], size)
        found = [part for row in range(ROWS) for part in _ranges(_different(windows.cells(row, cells)), row, cells)]
        return pa.table({
            "part": pa.array([k for k, _ in found], pa.int32()), "chunk": pa.array([chunk["chunk"][0].as_py()] * len(found), pa.int32()),
            "cells": pa.array([_packed(places) for _, places in found], pa.binary()),
        })

    return run


def _merge(sketches: pa.Table) -> pa.Table:
    """One range over all chunks: a bit for each cell of a chunk, set if another
    chunk has it too."""
    each = [_unpacked(v.as_buffer()) for v in sketches["cells"]]
    once, twice = np.zeros(RANGE, bool), np.zeros(RANGE, bool)
    for places in each:
        twice[places[once[places]]] = True
        once[places] = True
    return pa.table({"chunk": sketches["chunk"], "part": sketches["part"], "shared": pa.array([np.packbits(twice[places]).tobytes() for places in each], pa.binary())})


def estimated_repeated(windows: Windows, cells: int, shared: dict[int, bytes]) -> np.ndarray:
    """The windows that every row of the merged sketch counts more than once."""
    some = np.ones(len(windows.h), bool)
    for row in range(ROWS):
        cell, of_window, n = np.unique(windows.cells(row, cells), return_inverse=True, return_counts=True)
        bits = [np.unpackbits(np.frombuffer(shared[k], np.uint8), count=len(places)) for k, places in _ranges(cell, row, cells)]
        if bits:
            some &= ((n > 1) | (np.concatenate(bits) > 0))[of_window]
    return np.flatnonzero(some)


def _smallest(ids: np.ndarray, order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Per entry, the smallest id of its run; runs of ``order`` start at ``new``."""
    out = np.empty_like(ids)
    starts = np.flatnonzero(new)
    out[order] = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(order))))
    return out


_SENT = {"h": _U, "other": np.uint32, "id": np.int64, "first": np.int32}


def _candidates(size: int, cells: int, groups: int):
    """Windows estimated repeated, packed by exact group.  Those known to start in an
    earlier document of the same chunk are settled and carry no hash."""

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        order = _in_order(chunk)
        windows = Windows.of(chunk["text"].combine_chunks().take(pa.array(order)), size)
        some = estimated_repeated(windows, cells, dict(zip(answers["part"].to_pylist(), answers["shared"].to_pylist())))
        number, parts = chunk["chunk"][0].as_py(), []
        if len(some):
            h, first, ids = windows.h[some], windows.first[some], np.asarray(chunk["id"])[order][windows.text[some]]
            other = np.zeros(len(h), _U)
            for j in range(size):
                other += windows.by_word[first + j] * _OTHER[j % len(_OTHER)]
            other = (mix(other) >> _U(32)).astype(np.uint32)
            by_hash = np.argsort(h)
            later = ids > _smallest(ids, by_hash, np.concatenate([[True], np.diff(h[by_hash]) != 0]))
            if later.any():
                parts.append((number % groups, h[:0], other[:0], ids[:0], first[later]))
            rest = np.flatnonzero(~later)
            group = ((h[rest] >> _U(8)) % _U(groups)).astype(np.int64)
            by_group = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
            for at in np.split(rest[by_group], cuts[1:]):
                parts.append((int((h[at[0]] >> _U(8)) % _U(groups)), h[at], other[at], ids[at], first[at]))
        columns = {c: pa.array([p[i + 1].astype(kind).tobytes() for p in parts], pa.binary()) for i, (c, kind) in enumerate(_SENT.items())}
        return pa.table({"part": pa.array([p[0] for p in parts], pa.int32()), "chunk": pa.array([number] * len(parts), pa.int32()), **columns})

    return run


def _later_starts(found: pa.Table) -> pa.Table:
    """Of one group of windows: first words of those that also start in a document
    with a smaller id, by chunk."""
    h, other, ids, first = ([np.frombuffer(v.as_buffer(), kind) for v in found[c]] for c, kind in _SENT.items())
    chunk = np.asarray(found["chunk"])
    open_ = [i for i in range(len(h)) if len(h[i])]
    out = [(chunk[i], first[i]) for i in range(len(h)) if not len(h[i])]
    if open_:
        lengths = [len(h[i]) for i in open_]
        h, other, ids, first = (np.concatenate([c[i] for i in open_]) for c in (h, other, ids, first))
        order = np.lexsort((other, h))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(h[order]) != 0) | (np.diff(other[order]) != 0)
        later = ids > _smallest(ids, order, new)
        ends = np.cumsum(lengths)
        out += [(chunk[i], first[e - n : e][later[e - n : e]]) for i, n, e in zip(open_, lengths, ends)]
    out = [(c, f) for c, f in out if len(f)]
    return pa.table({"chunk": pa.array([c for c, _ in out], pa.int32()), "first": pa.array([f.tobytes() for _, f in out], pa.binary())})


def _cut(size: int):
    """Drop covered words, each with the white space after it."""

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        order = pa.array(_in_order(chunk))
        given = chunk["text"].combine_chunks().take(order)
        starts = np.sort(np.concatenate([np.zeros(0, np.int32), *[np.frombuffer(v.as_buffer(), np.int32) for v in found["first"]]]))
        texts, counts, removed, before = [], [], [], 0
        for _, data, bounds in slices(given):
            words = find_words(data, bounds, SPACE_SEPARATED)
            n = len(words)
            own = starts[np.searchsorted(starts, before) : np.searchsorted(starts, before + n)] - before
            before += n
            gone = np.cumsum(np.bincount(own, minlength=n + 1) - np.bincount(own + size, minlength=n + 1))[:n] > 0
            counts.append(words.per_text)
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
            keep = np.ones(len(data), bool)
            if gone.any():
                until = np.minimum(np.append(words.start[1:], len(data)), bounds[words.text_of + 1])
                edge = np.zeros(len(data) + 1, np.int8)
                edge[words.start[gone]] += 1
                np.subtract.at(edge, until[gone], 1)
                keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            texts.append(strings(data, keep, bounds))
        kept = pa.concat_arrays(texts)
        if given.null_count:
            kept = pc.if_else(given.is_valid(), kept, None)
        return pa.table({"row": chunk["row"].combine_chunks().take(order), "text": kept, "n_words": pa.array(np.concatenate(counts), pa.int64()), "n_removed": pa.array(np.concatenate(removed), pa.int64())})

    return run


def _cut_repeats(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    rows = nest(docs, text_col, id=F.coalesce(column(id_col).cast("long"), F.lit(_LATEST)), key=F.xxhash64(column(text_col)))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(RANGE, 1 << (size // 4).bit_length())
    chunks, groups = size // CHUNK_BYTES + 1, max(1, size // 6 // _PER_GROUP)
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "key"), F.lit(chunks)).cast("int")).repartition(chunks, "chunk")
    texts = dealt.groupBy("chunk")
    shared = texts.applyInArrow(_sketch(window, cells), "part int, chunk int, cells binary").groupBy("part").applyInArrow(_merge, "chunk int, part int, shared binary")
    repeated = texts.cogroup(shared.groupBy("chunk")).applyInArrow(_candidates(window, cells, groups), "part int, chunk int, h binary, other binary, id binary, first binary")
    starts = repeated.groupBy("part").applyInArrow(_later_starts, "chunk int, first binary")
    schema = StructType([rows.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return texts.cogroup(starts.groupBy("chunk")).applyInArrow(_cut(window), schema)


def passage_report(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``kept_text``, ``n_words`` and ``n_removed``.

    Ids are whole numbers.  Words are runs of anything but ASCII white space.  Null and empty texts have
    none, and a null stays null.  A null id counts as later than any other.
    Rows that repeat an id do not remove words from each other; rows that repeat
    both id and text are handled in one task.
    """
    cut = _cut_repeats(docs.select(column(id_col), column(text_col)), window, id_col, text_col)
    return cut.select(F.col("row").getField(id_col).alias(id_col), F.col("text").alias("kept_text"), "n_words", "n_removed")


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, without passages that an earlier one
    has.  A document of which nothing is left goes; one that had no words to
    begin with stays.  Otherwise as :func:`passage_report`."""
    cut = _cut_repeats(docs, window, id_col, text_col)
    return unnest(cut.where("n_removed = 0 or n_removed < n_words"), docs.columns, text_col)
