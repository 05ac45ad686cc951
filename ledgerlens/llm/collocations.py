"""Phrases whose words occur together far more often than alone.

The texts are cut into shards of some million words, and a phrase counts over all of
them.

1. Every shard counts its words.  A phrase holds only words that are frequent, and
   those get numbers that all shards share.
2. Every shard cuts a window at each place where two frequent words stand side by side:
   these and what follows, up to ``LONGEST`` words.  Equal windows of a shard are one
   with a count.
3. Windows that begin alike meet in one group.  Each phrase is the beginning of as many
   windows as it has occurrences, so the group counts phrases of all lengths exactly,
   and only frequent ones leave it.

So at most one window a word travels, whatever share of the text is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import column
from ledgerlens.llm.wordspans import Words, find_words, mix, slices
from ledgerlens.session import written

LONGEST = 5
SHARD_BYTES = 16 << 20
WORDS_PER_GROUP = 2_000_000
#: Words as common as this would fill a group: their windows are dealt by the next word too.
BUSY = 500_000
CLASSES = 1 << 14
SALTS = 64
_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E), *b".,;:!?"]] = False
_END = np.zeros(256, bool)  # what ends a piece of text
_END[[*range(0x0A, 0x0E), *b".,;:!?"]] = True
_U = np.uint64
_KEYS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _texts_at(words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    start, length = words.start[chosen], words.end[chosen] - words.start[chosen]
    ends = np.concatenate([[0], np.cumsum(length)])
    data = words.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)]
    return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte plane by byte plane: small numbers compress well so."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _shard(shard: int, data: np.ndarray, bounds: np.ndarray, langs: pa.DictionaryArray) -> Iterator[pa.RecordBatch]:
    """One row with the texts as word numbers from 1, commonest first, with 0 wherever
    a phrase ends; and one row per different word with its count."""
    words = find_words(data, bounds, _WORD, lower=True)
    if not len(words):
        return
    lang = np.asarray(langs.indices)
    text = words.text_of.astype(np.int32)
    h = words.hashes()
    h ^= mix(lang.astype(_U) + _U(1))[text]
    _, seen, number, n = np.unique(h, return_index=True, return_inverse=True, return_counts=True)
    del h
    order = np.argsort(-n, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(1, len(order) + 1)
    piece = np.searchsorted(np.flatnonzero(_END[data]), words.start).astype(np.int32)
    new = np.zeros(len(words), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    at = np.cumsum(new, dtype=np.int32)
    sequence = np.zeros(len(words) + int(at[-1]), np.int32)
    sequence[at + np.arange(len(words), dtype=np.int32)] = place[number]
    yield pa.RecordBatch.from_pydict({
        "shard": [shard], "numbers": pa.array([_packed(sequence)], pa.binary()), "number": pa.nulls(1, pa.int32()), "lang": pa.nulls(1, pa.string()),
        "word": pa.nulls(1, pa.string()), "n": pa.nulls(1, pa.int64()),
    })
    first = seen[order]
    yield pa.RecordBatch.from_pydict({
        "shard": np.full(len(order), shard), "numbers": pa.nulls(len(order), pa.binary()), "number": pa.array(np.arange(1, len(order) + 1, dtype=np.int32)),
        "lang": langs.dictionary.take(pa.array(lang[text[first]])), "word": _texts_at(words, first), "n": pa.array(n[order]),
    })


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for i, data, bounds in slices(batch.column("text"), SHARD_BYTES):
            shard += 1
            yield from _shard(shard, data, bounds, batch.column("lang").slice(i, len(bounds) - 1).dictionary_encode())


def windows(sequence: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different windows of a sequence of numbers up to ``words``, in which 0 ends
    a phrase: (one column per window, with 0 after its end; counts)."""
    at = np.flatnonzero((sequence[:-1] > 0) & (sequence[1:] > 0))
    padded = np.pad(sequence, (0, LONGEST))
    found = np.empty((LONGEST, len(at)), np.int32)
    rest = np.zeros(len(at), _U)
    for i in range(LONGEST):
        found[i] = padded[at + i]
        if i > 1:
            found[i][found[i - 1] == 0] = 0
            rest = mix(rest + found[i].astype(_U))
    # By the first two words; a hash brings equal windows together.
    bits = _U(words.bit_length())
    order = np.argsort((((found[0].astype(_U) << bits) | found[1].astype(_U)) << (_U(64) - _U(2) * bits)) | (rest >> (_U(2) * bits)))
    found = found[:, order]
    first = np.flatnonzero(np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))[: len(at)])
    return found[:, first], np.diff(np.append(first, len(at)))


def frequent_phrases(found: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What at least ``least`` windows begin with, from 2 words on: (one row of words per
    phrase, counts), length after length.  A window with a negative count has its
    first two words counted elsewhere."""
    apart, n = n < 0, np.abs(n)
    key, weight = (found[0].astype(np.int64) << 32) | found[1], np.where(apart, 0, n)
    for length in range(2, LONGEST + 1):
        # Most phrases are rare, and few share a cell with enough others to stay.
        cell = (mix(key.view(_U)) & _U((1 << max(10, len(key).bit_length())) - 1)).view(np.int64)
        stays = np.flatnonzero((np.bincount(cell, weight)[cell] >= least) | apart) if len(key) else np.zeros(0, np.int64)
        found, n, apart, weight = found[:, stays], n[stays], apart[stays], weight[stays]
        _, first, group = np.unique(key[stays], return_index=True, return_inverse=True)
        total = np.bincount(group, weight, len(first)).astype(np.int64)
        enough = total >= least
        yield found[:length, first[enough]].T, total[enough]
        if length < LONGEST:
            grows = np.flatnonzero((enough[group] | apart) & (found[length] > 0))
            found, n = found[:, grows], n[grows]
            key, weight, apart = (group[grows] << 32) | found[length], n, np.zeros(len(n), bool)


def phrases(sequence: np.ndarray, least: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every phrase of a sequence in which 0 ends a phrase, as ``frequent_phrases``."""
    return frequent_phrases(*windows(sequence, int(sequence.max(initial=1))), least)


def _dealt(shard: pa.Table, found: pa.Table, groups: int) -> pa.Table:
    """A shard's windows in the words' shared numbers, packed for each group."""
    out = []
    if shard.num_rows and found.num_rows:
        found = found.sort_by("id")
        shared, busy = np.append(0, np.asarray(found["id"])), np.append(False, np.asarray(found["f"]) >= BUSY)
        old = _unpacked(shard["numbers"][0].as_py())
        new = np.zeros(int(old.max()) + 1, np.int32)
        new[np.asarray(found["number"])] = np.arange(1, len(shared))
        window, n = windows(new[old], len(shared))
        # Two busy words are counted here, so that the third can deal out their windows.
        apart = np.flatnonzero(busy[window[0]] & busy[window[1]] & (window[2] > 0))
        pair = window[:2, apart]
        first = np.flatnonzero(np.append(True, (pair[:, 1:] != pair[:, :-1]).any(axis=0))[: len(apart)])
        pairs = np.zeros((LONGEST, len(first)), np.int32)
        pairs[:2] = pair[:, first]
        together = np.add.reduceat(n[apart], first) if len(first) else n[:0]
        n[apart] *= -1
        window, n = np.concatenate([window, pairs], axis=1), np.append(n, together)

        by = mix(shared.astype(_U))
        place = by[window[0]]
        place = np.where(busy[window[0]], mix(place + by[window[1]]), place)
        place = np.where(n < 0, mix(place + by[window[2]]), place) % _U(groups)
        order = np.argsort(place.astype(np.uint16 if groups <= 1 << 16 else np.uint32), kind="stable")
        place, rows = place[order], np.vstack([shared[window[:, order]], n[order]])
        cuts = np.append(np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)]), len(place))
        out = [(int(place[i]), j - i, pa.compress(_packed(rows[:, i:j].ravel()), "zstd", asbytes=True)) for i, j in zip(cuts[:-1], cuts[1:])]
    group, size, packed = zip(*out) if out else ((), (), ())
    return pa.table({"group": pa.array(group, pa.int64()), "size": pa.array(size, pa.int64()), "windows": pa.array(packed, pa.binary())})


def _counted(dealt: pa.Table, least: int) -> pa.Table:
    """The frequent phrases of one group."""
    parts = []
    for size, packed in zip(dealt["size"].to_pylist(), dealt["windows"]):
        parts.append(_unpacked(pa.decompress(packed.as_buffer(), size * (LONGEST + 1) * 4, "zstd")).reshape(LONGEST + 1, size))
    rows = np.concatenate(parts, axis=1)
    del parts
    out = []
    for phrase, n in frequent_phrases(rows[:LONGEST], rows[LONGEST], least):
        words = [pa.array(phrase[:, i]) if i < phrase.shape[1] else pa.nulls(len(n), pa.int32()) for i in range(LONGEST)]
        out.append(pa.table([*words, pa.array(n)], [*_KEYS, "a"]))
    return pa.concat_tables(out)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is cut into and ``n`` all
    words of the language; the score is 1000 a n / (l r), rounded down, at the cut where
    it is lowest.  Phrases within a longer one that is just as frequent are left out.
    Words are lower-cased (A-Z); phrases never cross punctuation or line ends.  A null
    text has no words, a null language is ``und``.  Repeated rows count each time,
    other columns are ignored, and an empty table has no phrases.
    """
    texts = docs.select(column(text_col).cast("string").alias("text"), F.coalesce(column(lang_col).cast("string"), F.lit("und")).alias("lang"))
    found = written(texts.mapInArrow(_shards, "shard long, numbers binary, number int, lang string, word string, n long"), "phrase-shards")
    shards = found.where(F.col("numbers").isNotNull()).select("shard", "numbers")
    counts = found.where(F.col("number").isNotNull()).drop("numbers")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("words_n"))

    # Sorted once: by classes of words, so that frequent words can be numbered in each.
    sorted_words = counts.withColumn("class", F.pmod(F.hash("lang", "word"), F.lit(CLASSES)))
    same = Window.partitionBy("class", "lang", "word")
    words = sorted_words.withColumns({"f": F.sum("n").over(same), "named": F.min("shard").over(same) == F.col("shard")}).where(F.col("f") >= least)
    rank = F.dense_rank().over(Window.partitionBy("class").orderBy("lang", "word"))
    words = words.withColumn("id", ((rank - 1) * CLASSES + F.col("class") + 1).cast("int"))
    words = written(words.select("shard", "number", "id", "f", *(F.when(F.col("named"), F.col(c)).alias(c) for c in ("lang", "word"))), "phrase-words")
    vocabulary = words.where(F.col("word").isNotNull()).select(F.col("id").alias("key"), "lang", "word", "f")

    groups = (counts.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_GROUP + 1
    numbers = words.select("shard", "number", "id", "f")
    dealt = shards.groupBy("shard").cogroup(numbers.groupBy("shard")).applyInArrow(lambda shard, found: _dealt(shard, found, groups), "group long, size long, windows binary")
    together = dealt.groupBy("group").applyInArrow(lambda windows: _counted(windows, least), ", ".join(f"{c} int" for c in _KEYS) + ", a long")
    together = written(together.select(F.array_compact(F.array(*_KEYS)).alias("words"), "a"), "phrases")
    return _ranked(_scored(together, vocabulary, totals), top)


def _scored(together: DataFrame, vocabulary: DataFrame, totals: DataFrame) -> DataFrame:
    size = F.size("words")
    # A longer phrase never occurs more often, so one word more decides.
    longer = together.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "a")
    closed = together.join(longer.distinct(), ["words", "a"], "left_anti")

    parts = together.unionByName(vocabulary.select(F.array("key").alias("words"), F.col("f").alias("a")))
    cuts = closed.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right")
    )
    cuts = cuts.join(parts.select(F.col("words").alias("left"), F.col("a").alias("l")), "left").join(parts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right")
    named = closed.select("words", F.posexplode("words").alias("i", "key")).join(vocabulary.select("key", "lang", "word"), "key")
    named = named.groupBy("words").agg(F.any_value("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    # One row a language.
    named = named.join(totals, "lang")
    each = cuts.join(named, "words").withColumn("score", F.expr("1000 * cast(a as decimal(18,0)) * cast(words_n as decimal(16,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    best = each.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("words_n").alias("n"))).alias("cut"))
    return best.select("lang", "phrase", "cut.*").drop("k")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """Best of each slice of a language first, so that one language is many tasks."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    salted = scored.withColumn("_salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    few = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_salt").orderBy(*order))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
