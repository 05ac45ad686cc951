"""Token counts exactly as a byte-level BPE tokenizer gives them.

Byte-level tokenizers cut a text before white space that follows a letter, digit
or punctuation mark, whatever stands around it.  Between such cuts, pieces are
encoded independently.  Ordinary documents are counted by their different
pieces, so a word costs its encoding once and a look-up afterwards.

Documents of more than ``HUGE_BYTES`` are encoded in overlapping chunks with character
offsets.  Two
neighbouring chunks are spliced where both end a token at such a cut inside
their overlap: tokens on either side cannot depend on what the other chunk
lacks.  If the overlap holds no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.learning import add_up
from ledgerlens.llm.tables import column
from ledgerlens.llm.wordspans import Words, slices

HUGE_BYTES = 1 << 16
CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 256
_KEPT_PIECES = 2_000_000
_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARK = np.zeros(256, bool)
_MARK[0x21:0x7F] = True
#: First bytes of two-byte characters that are never white space.
_LETTER_LEAD = np.zeros(256, bool)
_LETTER_LEAD[0xC3:0xE0] = True


def pieces(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Cut texts before each white space that follows a character surely not
    white space: a visible ASCII character or a letter of two bytes."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        solid = _MARK[data[:-1]]
        solid[1:] |= _LETTER_LEAD[data[:-2]] & (data[1:-1] >= 0x80) & (data[1:-1] < 0xC0)
        cut[1:-1] = solid & _SPACE[data[1:]]
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    return Words(data, bounds, edges[:-1], edges[1:], np.searchsorted(edges[:-1], bounds))


class PieceCounts:
    """Token counts of pieces met so far, by hash; emptied when full."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.hashes, self.counts = np.zeros(0, _U), np.zeros(0, np.int32)
        self.recent: dict[int, int] = {}

    def _known(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(h), bool), np.zeros(len(h), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return self.hashes[at] == h, self.counts[at].astype(np.int64)

    def __call__(self, found: Words) -> np.ndarray:
        """Tokens of each text."""
        h = found.hashes()
        order = np.argsort(h)
        new = np.ones(len(h), bool)
        new[1:] = h[order][1:] != h[order][:-1]
        place = np.empty(len(h), np.int64)
        place[order] = np.cumsum(new) - 1
        some, each = order[new], h[order[new]]
        known, count = self._known(each)
        missing = np.flatnonzero(~known)
        recent = [self.recent.get(x, -1) for x in each[missing].tolist()]
        count[missing] = recent
        missing = missing[np.array(recent, np.int64) < 0] if recent else missing
        if len(missing):
            raw = found.data.tobytes()
            texts = [raw[a:b].decode("utf-8") for a, b in zip(found.start[some[missing]].tolist(), found.end[some[missing]].tolist())]
            count[missing] = [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.recent.update(zip(each[missing].tolist(), count[missing].tolist()))
        if len(self.recent) > 200_000:
            self._settle()
        return add_up(count[place], found.first).astype(np.int64)

    def _settle(self) -> None:
        if len(self.hashes) > _KEPT_PIECES:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        h = np.concatenate([self.hashes, np.fromiter(self.recent, _U, len(self.recent))])
        n = np.concatenate([self.counts, np.fromiter(self.recent.values(), np.int32, len(self.recent))])
        order = np.argsort(h)
        self.hashes, self.counts, self.recent = h[order], n[order], {}


def _splice(text: str, start: int, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last place after ``start`` where both chunks end a token before white
    space that follows a visible ASCII character."""
    for end in np.intersect1d(left, right)[::-1].tolist():
        if end > start and end < len(text) and "!" <= text[end - 1] <= "~" and text[end] in " \t\n\v\f\r":
            return end
    return None


def count_huge(text: str, tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text of any length, from overlapping chunks."""
    ends = lambda a, b: np.array([e for _, e in tokenizer.encode(text[a:b], add_special_tokens=False).offsets], np.int64) + a
    total, begin, stop = 0, 0, chunk
    left = ends(begin, stop)
    while stop < len(text):
        width = overlap
        while True:
            start = max(begin, stop - width)
            right = ends(start, start + width + chunk)
            # The last character of a chunk may be encoded otherwise inside the text.
            at = _splice(text, start, left[left < stop], right)
            if at is not None or start == begin:
                break
            width *= 2
        if at is None:  # no cut in the whole chunk: take it up again, longer
            stop = start + width + chunk
            left = right
            continue
        total += int(np.count_nonzero(left <= at))
        left = right[right > at]
        begin, stop = at, start + width + chunk
    return total + len(left)


def counted(batches: Iterator[pa.RecordBatch], tokenizer) -> Iterator[pa.RecordBatch]:
    """Bytes and tokens of each text.  A long one is counted in chunks, whatever texts
    are around it."""
    by_piece = PieceCounts(tokenizer)
    for batch in batches:
        size, tokens = [], []
        for _, data, bounds in slices(batch.column("text")):
            size.append(np.diff(bounds))
            huge = np.flatnonzero(size[-1] > HUGE_BYTES)
            for a, b in zip([0, *(huge + 1)], [*huge, len(bounds) - 1]):  # the texts between huge ones
                if a < b:
                    tokens.append(by_piece(pieces(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])))
                if b < len(bounds) - 1:
                    tokens.append(np.array([count_huge(data[bounds[b] : bounds[b + 1]].tobytes().decode("utf-8"), tokenizer)]))
        if size:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(size)), pa.array(np.concatenate(tokens))], ["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes`` and ``n_tokens`` of the whole text, without
    special tokens around it.  Null and empty texts have none.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer.  The driver
    reads it and sends it to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        yield from counted(batches, tokenizer)

    rows = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(run, StructType([rows.schema["id"]]).add("n_bytes", "long").add("n_tokens", "long"))
    return found.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
