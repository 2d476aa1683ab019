"""Words of whole Arrow text columns, found and hashed with NumPy.

Separators are ASCII bytes, so words can be cut on the UTF-8 bytes without decoding.
Every function works on one slice of a batch; memory is bounded by the slice (or by the
longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def byte_set(*members: int | range) -> np.ndarray:
    """A 256-entry table that is true for the given byte values."""
    table = np.zeros(256, bool)
    for m in members:
        table[list(m) if isinstance(m, range) else m] = True
    return table


#: Bytes of words that white space separates.
NOT_SPACE = ~byte_set(0x20, range(0x09, 0x0E))
#: Bytes of words made of digits, letters and anything beyond ASCII.
ALPHANUMERIC = byte_set(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B),
                        range(0x80, 0x100))


class Words(NamedTuple):
    """Word spans of consecutive texts: text ``t`` owns words ``first[t]:first[t + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``max_bytes``; one longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(total, total[at] + max_bytes, "right")) - 1)
        end = min(end, at + 4096)
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes and the offset of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_bytes``, never reaching over the end of a text."""
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


@lru_cache(2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@lru_cache(4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False, block: int = 1 << 17) -> np.ndarray:
    """64-bit hashes of ascending, disjoint byte spans; ``fold_case`` equates A-Z and a-z."""
    codes, out, i = _byte_codes(fold_case), np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + block, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        power, inverse = _powers(max(17, (b - a).bit_length()))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * power[:b - a], out=sums[1:])
        s = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[s]) * inverse[s]
        i = j
    return mix(out ^ (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all ``width``-byte windows of ``data``, one per start."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(max(17, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_byte_codes(False)[data] * power[:len(data)])])
    return mix((sums[width:] - sums[:-width]) * inverse[:len(data) - width + 1])
