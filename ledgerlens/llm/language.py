"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts: how often each byte followed the up
to four bytes before it, within a word.  The code length of a byte is that of
its longest known context.  A byte new to a context costs an escape, with the
probability (different followers / (occurrences + different followers)), and is
then coded by the next shorter context; after the shortest, all bytes are alike.
The language that codes a text in the fewest bits is its language.

Counts are frozen after training, so every context and byte has a fixed code
length per language, held in one table for all languages.  A text's code length
is the sum over its words, and each different word is coded once per task slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.learning import add_up
from ledgerlens.llm.tables import column
from ledgerlens.llm.wordspans import Words, find_words, slices

ORDER = 4
#: Documents per language that the trees are built from, about.
PER_LANGUAGE = 1_500
UNKNOWN = "und"
_HASHES = 1 << 24
_U = np.uint64
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _different(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Position of one word of each different hash, and of each word its place
    among these."""
    h = words.hashes()
    order = np.argsort(h)
    new = np.ones(len(h), bool)
    new[1:] = h[order][1:] != h[order][:-1]
    place = np.empty(len(h), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


def _grams(words: Words, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the chosen words, and the space that ends each: the byte
    with the ``ORDER`` bytes before it as one number, how many of these lie in the
    word (its leading space included), and the word's place among the chosen."""
    length = (words.end - words.start)[some] + 1
    ends = np.cumsum(length)
    inside = np.arange(length.sum()) - np.repeat(ends - length, length)
    word = np.repeat(np.arange(len(some)), length)
    at = words.start[some][word] + inside
    data = np.append(words.data, np.uint8(0x20))
    byte = np.where(inside == length[word] - 1, 0x20, data[np.minimum(at, len(data) - 1)]).astype(_U)
    gram = byte.copy()
    for back in range(1, ORDER + 1):
        before = np.where(inside >= back, data[np.maximum(at - back, 0)], 0x20).astype(_U)
        gram |= np.where(inside + 1 >= back, before, 0).astype(_U) << _U(8 * back)
    return gram, np.minimum(inside + 1, ORDER), word


def _key(gram: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    """The last ``order`` context bytes and the byte, marked with the order."""
    order = np.asarray(order).astype(_U)
    return (gram & ((_U(1) << (_U(8) * (order + _U(1)))) - _U(1))) | (order << _U(48))


@dataclass
class Trees:
    languages: list[str]
    coded: np.ndarray  # keys of known (context, byte), sorted
    bits: np.ndarray  # their code lengths, one column per language
    contexts: np.ndarray  # keys of known contexts, sorted
    escape: np.ndarray  # bits of an escape from each, 0 where a language lacks it

    def lengths(self, gram: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Code length of each byte in each language."""
        out = np.zeros((len(gram), len(self.languages)), np.float32)
        left = np.arange(len(gram))
        for k in range(ORDER, -1, -1):
            now = left[order[left] >= k]
            key = _key(gram[now], k)
            at = np.minimum(np.searchsorted(self.coded, key), len(self.coded) - 1)
            known = self.coded[at] == key
            out[now[known]] += self.bits[at[known]]
            rest = now[~known]
            context = _key(gram[rest] & ~_U(0xFF), k)
            at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
            has = self.contexts[at] == context
            out[rest[has]] += self.escape[at[has]]
            left = np.concatenate([left[order[left] < k], rest])
        out[left] += 8.0
        return out


def build(languages: list[str], keys: list[np.ndarray], counts: list[np.ndarray]) -> Trees:
    """Trees from each language's (context, byte) keys of all orders and counts."""
    merge = lambda parts: np.sort(np.array(list(set().union(*[p.tolist() for p in parts])), _U))
    coded = merge(keys)
    contexts = merge([k & ~_U(0xFF) for k in keys])
    bits, escape = np.zeros((len(coded), len(languages)), np.float32), np.zeros((len(contexts), len(languages)), np.float32)
    order = (coded >> _U(48)).astype(np.int64)
    context = np.searchsorted(contexts, coded & ~_U(0xFF))
    shorter_key = _key(coded, np.maximum(order - 1, 0))
    shorter = np.searchsorted(coded, shorter_key)
    for i, (key, n) in enumerate(zip(keys, counts)):
        count = np.zeros(len(coded))
        count[np.searchsorted(coded, key)] = n
        total = np.bincount(context, count, len(contexts))
        different = np.bincount(context, count > 0, len(contexts))
        known = total > 0
        escape[known, i] = -np.log2(different[known] / (total + different)[known])
        own = np.where(count > 0, -np.log2(np.maximum(count, 1) / np.maximum(total + different, 1)[context]), 0)
        for k in range(ORDER + 1):
            here = np.flatnonzero(order == k)
            below = bits[shorter[here], i] if k else 8.0
            bits[here, i] = np.where(count[here] > 0, own[here], escape[context[here], i] + below)
    return Trees(languages, coded, bits, contexts, escape)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        for at, data, bounds in slices(batch.column("text")):
            words = find_words(data, bounds, _LETTERS, lower=True)
            own = langs[at : at + len(bounds) - 1][words.text_of]
            for lang in set(own.tolist()):
                gram, order, _ = _grams(words, np.flatnonzero(own == lang))
                key = np.sort(np.concatenate([_key(gram[order >= k], k) for k in range(ORDER + 1)]))
                new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                n = np.diff(np.append(new, len(key)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(new)), pa.array(key[new].view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def train(docs: DataFrame, per_language: int = PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Trees:
    """Build the trees from about ``per_language`` documents of each language, or all
    where there are fewer: those whose id has a small hash.  Null texts and languages
    are left out."""
    known = docs.select(column(id_col).alias("id"), column(lang_col).cast("string").alias("lang")).dropna()
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # A share of the range of hashes needs no sorting, however common a language is.
    low = F.pmod(F.xxhash64("id"), F.lit(_HASHES)) * F.col("n") < F.lit(per_language * _HASHES)
    chosen = known.join(sizes, "lang").where(low).select("id", "lang").dropDuplicates(["id"])
    texts = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text")).dropna()
    grams = texts.join(F.broadcast(chosen), "id").select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
    got = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(got["lang"].unique())
    parts = [got[got["lang"] == x] for x in languages]
    return build(languages, [p["gram"].to_numpy().view(_U) for p in parts], [p["n"].to_numpy() for p in parts])


def identify(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``lang_pred`` and ``score``, the language's probability
    if all are equally likely beforehand.  A text that is null or has no letter is
    ``und`` with score 0.  Equal code lengths go to the first name."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Trees = shared.value
        names = np.array(known.languages or [UNKNOWN], object)
        for batch in batches:
            best, score = [], []
            for _, data, bounds in slices(batch.column("text")):
                total = np.zeros((len(bounds) - 1, len(names)))
                words = find_words(data, bounds, _LETTERS, lower=True)
                if known.languages and len(words):
                    some, place = _different(words)
                    gram, order, word = _grams(words, some)
                    by_word = add_up(known.lengths(gram, order), np.searchsorted(word, np.arange(len(some) + 1)))
                    total = add_up(by_word[place], words.first)
                first = total.argmin(axis=1)
                best.append(names[first])
                score.append(1 / np.exp2(np.maximum(total.min(axis=1)[:, None] - total, -1000)).sum(axis=1))
            if best:
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("letters"), pa.array(np.concatenate(best), pa.string()), pa.array(np.concatenate(score))], ["id", "letters", "lang", "score"])

    text = column(text_col).cast("string")
    rows = docs.select(column(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = rows.mapInArrow(run, StructType([rows.schema["id"]]).add("letters", "boolean").add("lang", "string").add("score", "double"))
    return found.select(
        F.col("id").alias(id_col), F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score")
    )
