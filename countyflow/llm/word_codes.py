"""Whole text columns as 64-bit word codes, computed with numpy inside Arrow tasks.

A word is a run of bytes that are not separators, after lower-casing A-Z. Equal words get
equal codes on every machine and in every run. Texts are taken a few megabytes at a time;
a longer text is a step of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
STEP_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def steps(offsets: np.ndarray, most: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold up to ``most`` bytes together, or one longer text."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(end, last)
        row = end


@dataclass
class Words:
    """The words of texts ``first_row`` and on: text i holds codes[at[i]:at[i + 1]]."""

    first_row: int
    codes: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.at)

    @property
    def rows(self) -> np.ndarray:
        """The text of each word, from 0 within this step."""
        return np.repeat(np.arange(len(self.at) - 1), self.counts)


class WordCoder:
    """Codes words as polynomials over their bytes, read off one running sum."""

    def __init__(self, separators: bytes = SPACE):
        fold = np.arange(256, dtype=np.uint64)
        fold[65:91] += np.uint64(32)
        self.value = mix(fold + np.uint64(0x9E3779B97F4A7C15))
        self.inside = np.ones(256, bool)
        self.inside[np.frombuffer(separators, np.uint8)] = False
        self.base = 0x5851F42D4C957F2D
        self.grow(STEP_BYTES)

    def grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            p = np.full(size + 1, base, np.uint64)
            p[0] = 1
            return np.cumprod(p, dtype=np.uint64)

        self.power, self.inverse = powers(self.base), powers(pow(self.base, -1, 1 << 64))

    def words(self, column: pa.Array) -> Iterator[Words]:
        raw, offsets = text_bytes(column)
        for row, end in steps(offsets):
            text, at = raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            if len(text) >= len(self.power):
                self.grow(len(text))
            inside = self.inside[text]
            before, after = np.zeros_like(inside), np.zeros_like(inside)
            before[1:], after[:-1] = inside[:-1], inside[1:]
            edges = at[(at > 0) & (at < len(text))]
            before[edges], after[edges - 1] = False, False
            start, stop = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
            total = np.zeros(len(text) + 1, np.uint64)
            np.cumsum(self.value[text] * self.power[: len(text)], out=total[1:])
            codes = mix((total[stop] - total[start]) * self.inverse[start])
            yield Words(row, codes, np.searchsorted(start, at))

    def code(self, word: str) -> int:
        """The code of one word."""
        (only,) = self.words(pa.array([word]))
        return int(only.codes[0])


def runs_of(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for the ``length`` words from each position on; shorter by length - 1."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = codes[:n].copy()
    for i in range(1, length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + codes[i : i + n]
    return mix(out + np.uint64(length))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the shingles of each text and where each text's begin.

    A text with fewer words than ``length`` has its whole sequence as its only shingle;
    one without words has none.
    """
    n = words.counts
    many = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(many)])
    out = np.zeros(at[-1], np.uint64)
    full = runs_of(words.codes, length)
    long = n >= length
    index = np.arange(at[-1]) - np.repeat(at[:-1], many) + np.repeat(words.at[:-1], many)
    kept = np.repeat(long, many)
    out[kept] = full[index[kept]]
    for short in range(1, length):
        rows = np.flatnonzero(n == short)
        if len(rows):
            out[at[rows]] = runs_of(words.codes, short)[words.at[rows]]
    return out, at
