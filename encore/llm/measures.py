"""Counts over whole texts that quality rules and the quality classifier share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.words import Words, mix, slices, window_hashes, words_of

#: What each text is measured by; all are counts.
FIELDS = [
    "n_words",  # runs without white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_lines",  # lines that hold a word
    "n_dup_lines",  # of those, equal to an earlier line
    "n_repeat_words",  # words in 3-word windows found twice or more in the text
    "n_distinct_words",
    "n_letters",  # a-z and A-Z
    "n_capitals",  # A-Z
    "n_stutters",  # words equal to the word before
]
MEASURES_TYPE = "struct<" + ", ".join(f"{name}: bigint" for name in FIELDS) + ">"

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122))
_IN_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)) | ((_BYTES & 0xC0) == 0x80))
_ROW_SALT = np.uint64(0xD6E8FEB86659FD93)


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between successive bounds."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _seen_before(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices ordered so that equal values of a row are neighbours, and whether each repeats the one before."""
    key = mix(value + row.astype(np.uint64) * _ROW_SALT)
    order = np.argsort(key)
    same = np.zeros(len(key), dtype=bool)
    same[1:] = key[order][1:] == key[order][:-1]
    return order, same


def _lines(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and how many of them repeat an earlier line of the text."""
    breaks = np.flatnonzero(w.data == 10)
    start = np.sort(np.concatenate([w.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, w.offsets[1:]]))
    full = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[full], end[full]
    row = np.searchsorted(w.offsets, start, side="right") - 1
    order, same = _seen_before(row, w.span_hashes(start, end))
    # Lines with one hash count as equal only if they are.
    data, at = w.data.tobytes(), order.tolist()
    for i in np.flatnonzero(same).tolist():
        a, b = at[i - 1], at[i]
        same[i] = data[start[a] : end[a]] == data[start[b] : end[b]]
    texts = len(w.offsets) - 1
    return np.bincount(row, minlength=texts), np.bincount(row[order][same], minlength=texts)


def measure_batch(texts: pa.Array) -> np.ndarray:
    """One column for each of ``FIELDS``, one row for each text."""
    w = words_of(texts)
    row, hashes = w.rows, w.hashes()
    n_texts, n = len(texts), len(hashes)

    grams = window_hashes(hashes, 3)
    inside = row[: len(grams)] == row[2:] if n >= 3 else np.zeros(0, dtype=bool)
    at = np.flatnonzero(inside)
    order, same = _seen_before(row[at], grams[at])
    repeated = same.copy()
    repeated[:-1] |= same[1:]
    cover = np.zeros(n + 3, dtype=np.int64)
    begins = at[order][repeated]
    cover[begins] += 1
    cover[begins + 3] -= 1
    covered = np.cumsum(cover)[:n] > 0

    word_order, word_same = _seen_before(row, hashes)
    stutter = np.zeros(n, dtype=bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    lines, dup_lines = _lines(w)
    return np.stack(
        [
            w.counts,
            _sums(_IN_WORD[w.data], w.offsets),
            _sums(_SYMBOL[w.data], w.offsets),
            lines,
            dup_lines,
            _sums(covered, w.first),
            w.counts - np.bincount(row[word_order][word_same], minlength=n_texts),
            _sums(_LETTER[w.data], w.offsets),
            _sums(_CAPITAL[w.data], w.offsets),
            _sums(stutter, w.first),
        ]
    ).astype(np.int64)


def _measure(texts: pa.Array) -> pa.Array:
    batch = pa.record_batch([texts], names=["text"])
    parts = [measure_batch(part.column(0)) for part in slices(batch)]
    counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(FIELDS), 0), dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in counts], names=FIELDS)


def measures(text: str | Column = "text") -> Column:
    """A struct of ``FIELDS`` for each whole text; all zero for a null or empty one."""
    return F.arrow_udf(_measure, MEASURES_TYPE)(text)
