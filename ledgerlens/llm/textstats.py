"""Counts that describe the form of texts, for many texts at once."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.wordspans import SPACE_SEPARATED, Words, find_words, window_hashes

_LINE = np.ones(256, bool)
_LINE[0x0A] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True

#: What :func:`counts` returns, in this order.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_different", "n_upper", "n_digits", "n_stops", "n_bytes"]
#: What :func:`ratios` returns, in this order.
RATIOS = ["log_words", "word_length", "symbols", "dup_lines", "repeat_words", "line_words", "different", "upper", "digits", "stops"]


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _distinct(text: np.ndarray, h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the number of different hashes; the order that sorts by text and
    hash; where runs of equal ones start in it."""
    order = np.lexsort((h, text))
    t, v = text[order], h[order]
    new = np.ones(len(order), bool)
    new[1:] = (t[1:] != t[:-1]) | (v[1:] != v[:-1])
    return np.bincount(t[new], minlength=n), order, np.flatnonzero(new)


def counts(data: np.ndarray, bounds: np.ndarray, words: Words | None = None, hashes: np.ndarray | None = None) -> np.ndarray:
    """One row of ``COUNTS`` per text.

    A line that equals an earlier one of its text and has a word is a duplicate
    line.  Words inside a run of five that the text has twice or more, the first
    time included, are repeated words."""
    words = find_words(data, bounds, SPACE_SEPARATED) if words is None else words
    hashes = words.hashes() if hashes is None else hashes
    n = len(bounds) - 1
    text = words.text_of
    inside = SPACE_SEPARATED[data]
    lines = find_words(data, bounds, _LINE)
    has_word = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    line_text = lines.text_of[has_word]
    different_lines, _, _ = _distinct(line_text, lines.hashes()[has_word], n)
    n_lines = np.bincount(line_text, minlength=n)

    h, first = window_hashes(words, 5, hashes)
    _, order, new = _distinct(text[first], h, n)
    run = np.diff(np.append(new, len(order)))
    again = first[order[np.repeat(run, run) > 1]]
    edge = np.zeros(len(words) + 6, np.int64)
    edge[again] += 1
    edge[again + 5] -= 1
    repeated = np.cumsum(edge[: len(words)]) > 0
    return np.column_stack([
        words.per_text, _sums(inside & ((data & 0xC0) != 0x80), bounds), _sums(_SYMBOL[data], bounds), n_lines - different_lines,
        _sums(repeated, words.first), n_lines, _distinct(text, hashes, n)[0], _sums(_UPPER[data], bounds), _sums(_DIGIT[data], bounds),
        _sums(_STOP[data], bounds), np.diff(bounds),
    ]).astype(np.int64)


def ratios(count: np.ndarray) -> np.ndarray:
    """``COUNTS`` as ``RATIOS`` that do not grow with the text, but for the
    logarithm of its words.  A text without words has zeros."""
    c = dict(zip(COUNTS, count.T.astype(np.float64)))
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        np.log1p(c["n_words"] / lines), c["n_different"] / words, c["n_upper"] / chars, c["n_digits"] / chars, c["n_stops"] / words,
    ])
