"""Words and word sequences as 64-bit numbers, for tasks that compare texts.

Everything works on the UTF-8 bytes of whole texts inside one task. Two equal
word sequences always get equal numbers; unequal ones differ but for a chance
of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

# Words remembered per task, which bounds the memory of the lookup.
REMEMBERED_WORDS = 300_000
# Text bytes handled at once inside a task.
SLICE_BYTES = 4 << 20
# Session settings under which a task receives two slices at a time, not ten thousand texts.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

# Words of more bytes are hashed one by one.
LONG_WORD = 64

_IN_WORD = np.isin(np.arange(256), list(b" \t\n\v\f\r"), invert=True)
# For 0 to 8 bytes, a mask of the first ones of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class WordNumbers(dict):
    """The number of each word, computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_numbers(text: bytes) -> np.ndarray:
    """One number for each word of a text, in order, without a lookup to keep in memory.

    Words are read in pieces of eight bytes, all words at once; the few long ones
    are hashed one by one.
    """
    padded = b" " + text + b" " * 8
    inside = _IN_WORD[np.frombuffer(padded, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    numbers = lengths.astype(np.uint64)
    for read in range(0, min(lengths.max(initial=0), LONG_WORD), 8):
        longer = np.flatnonzero(lengths > read) if read else slice(None)
        piece = eights[starts[longer] + read] & _FIRST_BYTES[np.minimum(lengths[longer] - read, 8)]
        numbers[longer] = mixed(numbers[longer] * _STEP ^ piece)
    for place in np.flatnonzero(lengths > LONG_WORD).tolist():
        start = int(starts[place])
        numbers[place] = xxhash.xxh64_intdigest(padded[start : start + int(lengths[place])])
    return numbers


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers among these, in order."""
    ordered = np.sort(numbers)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of each number; a fixed one-to-one map on 64-bit values."""
    x = numbers ^ (numbers >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93)


def runs_of(numbers: np.ndarray, length: int) -> np.ndarray:
    """One number for every ``length`` consecutive words (empty when there are fewer)."""
    if len(numbers) < length:
        return np.empty(0, np.uint64)
    powers = _powers(_STEP, len(numbers))
    total = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * powers, out=total[1:])
    sums = total[length:] - total[: len(total) - length]
    return mixed(sums * _powers(_INVERSE, len(sums)))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def slices(
    batches: Iterator[pd.DataFrame], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pd.DataFrame]:
    """Cut batches of rows so that each piece holds about ``most`` text bytes.

    A text longer than that comes alone; no text is cut.
    """
    for batch in batches:
        sizes = batch[column].str.len().fillna(0).to_numpy(np.int64).cumsum()
        if len(sizes) == 0:
            continue
        for _, piece in batch.groupby(sizes // most, sort=False):
            yield piece.reset_index(drop=True)
