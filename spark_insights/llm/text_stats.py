"""Whole-document statistics of Arrow text columns, computed for a batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spark_insights.llm.words import NOT_SPACE, byte_set, find_words, span_hashes, text_bytes

_SYMBOLS = byte_set(*b"#*$%&|<>")
_CHARACTER_STARTS = ~byte_set(range(0x80, 0xC0))
_NOT_NEWLINE = ~byte_set(0x0A)
_DIGITS = byte_set(range(0x30, 0x3A))
_UPPER = byte_set(range(0x41, 0x5B))
_STOPS = byte_set(*b".,;:!?")
_BEYOND_ASCII = byte_set(range(0xC0, 0x100))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code, whether its text has it more than once, and whether it isn't the first in sort order."""
    keys = (text.astype(np.uint64) << np.uint64(52)) | (codes >> np.uint64(12))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    later, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, later


def document_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for every text; null counts as empty. At most 4,096 texts at a time.

    ``n_repeat_words`` counts words inside three-word windows that the text holds at least
    twice; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    text, n = words.text_index(), len(texts)
    codes = span_hashes(data, words.starts, words.ends)
    width = np.maximum(len(codes) - 2, 0)
    inside = text[:width] == text[2:]
    window = codes[:width] * np.uint64(3) + codes[1:width + 1] * np.uint64(5) + codes[2:] * np.uint64(7)
    again, _ = _repeats(text[:width][inside], window[inside])
    at = np.flatnonzero(inside)[again]
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[at + i] = True
    distinct = np.bincount(text[~_repeats(text, codes)[1]], minlength=n)

    lines = find_words(data, offsets, _NOT_NEWLINE)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    _, later = _repeats(lines.text_index()[worded], span_hashes(data, lines.starts, lines.ends)[worded])
    return {
        "n_words": np.diff(words.first),
        "n_chars": _per_text(_CHARACTER_STARTS[data], offsets),
        "word_chars": _per_text((_CHARACTER_STARTS & NOT_SPACE)[data], offsets),
        "n_symbols": _per_text(_SYMBOLS[data], offsets),
        "n_digits": _per_text(_DIGITS[data], offsets),
        "n_upper": _per_text(_UPPER[data], offsets),
        "n_stops": _per_text(_STOPS[data], offsets),
        "n_beyond_ascii": _per_text(_BEYOND_ASCII[data], offsets),
        "n_lines": np.bincount(lines.text_index()[worded], minlength=n),
        "n_dup_lines": np.bincount(lines.text_index()[worded][later], minlength=n),
        "n_repeat_words": np.bincount(text[covered], minlength=n),
        "n_distinct_words": distinct,
    }
