"""Vectorised helpers over the UTF-8 bytes of many texts at once.

An Arrow string column already holds its texts back to back in one buffer. The
helpers here work on that buffer and the offsets of its texts, so that words,
n-grams and windows are found with a few numpy operations and no Python loop
over characters.

Hashes are polynomial: each byte has a random 64-bit weight and the hash of a
span is the difference of two prefix sums, scaled by its position. Hashing any
span therefore takes constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
# Texts are worked on in slices of about this many bytes, which bounds memory.
# A longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_weights = np.random.RandomState(20240229)
BYTE_WEIGHTS = _weights.randint(0, 1 << 32, 256, dtype=np.uint64) << np.uint64(32) | _weights.randint(
    0, 1 << 32, 256, dtype=np.uint64
)
FOLDED_WEIGHTS = BYTE_WEIGHTS.copy()
FOLDED_WEIGHTS[ord("A") : ord("Z") + 1] = BYTE_WEIGHTS[ord("a") : ord("z") + 1]

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``length``, kept for the next call."""
    table = _powers.get(name)
    if table is None or len(table) < length:
        table = np.full(max(length, 2 * SLICE_BYTES), np.uint64(base))
        table[0] = 1
        table = _powers[name] = np.multiply.accumulate(table)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """Hashes of arbitrary spans of one byte buffer."""

    def __init__(self, buf: np.ndarray, fold_case: bool = False):
        n = len(buf)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        weighted = (FOLDED_WEIGHTS if fold_case else BYTE_WEIGHTS)[buf]
        weighted *= _power_table("up", int(BASE), n + 1)[:n]
        np.cumsum(weighted, out=self.prefix[1:])
        self.down = _power_table("down", pow(int(BASE), -1, 1 << 64), n + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by its start."""
        diff = self.prefix[length:] - self.prefix[:-length]
        diff *= self.down[: len(diff)]
        return mix(diff)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and where each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    data = texts.buffers()[2]
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return buf[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``size`` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def word_spans(buf: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes that stay inside one text.

    Returns their starts, their ends, and for each text the number of the first
    word that is not before it (one more entry than there are texts).
    """
    inside = in_word[buf]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(buf))]
    start[borders] = inside[borders]
    end[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring offsets."""
    total = np.zeros(len(values) + 1, dtype=dtype)
    np.cumsum(values, out=total[1:], dtype=dtype)
    return np.diff(total[offsets])
