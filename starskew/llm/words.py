"""Words of whole text columns, cut and hashed with numpy inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Bytes worked on at once; a longer text is worked on alone and whole.
SLICE_BYTES = 2 << 20
_RADIX = 0x9E3779B97F4A7C15


def between_spaces() -> np.ndarray:
    """For each byte value, whether it belongs to a word when white space ends words."""
    inside = np.ones(256, bool)
    inside[list(SPACE)] = False
    return inside


def letters_and_digits() -> np.ndarray:
    """For each byte value, whether it is an ASCII letter or digit or part of another character."""
    inside = np.zeros(256, bool)
    inside[0x80:] = True
    for first, last in ("09", "AZ", "az"):
        inside[ord(first) : ord(last) + 1] = True
    return inside


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; other characters stay as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table[data]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, to bound a task's memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(radix: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a radix from 0 to 65,535, and those of 65,536 and its multiples up to 2**31.

    The product of one of each is any power, so texts of any length share two small tables.
    """
    tables = []
    for base in (radix, pow(radix, 1 << 16, 1 << 64)):
        factors = np.full(1 << (16 if base == radix else 15), base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors, dtype=np.uint64))
    return tables[0], tables[1]


class SpanHasher:
    """64-bit hashes of any spans of a byte array, equal wherever the bytes are equal.

    One running polynomial sum over the array serves every span: a difference
    of two sums, moved to a common power, depends on the span's bytes alone.
    """

    def __init__(self, data: np.ndarray):
        codes, (low, high) = mix(np.arange(1, 257, dtype=np.uint64)), _powers(_RADIX)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        for block, start in enumerate(range(0, len(data), len(low))):
            part = codes[data[start : start + len(low)]]
            part *= low[: len(part)]
            part *= high[block]
            self._sums[start + 1 : start + 1 + len(part)] = part
        np.cumsum(self._sums, out=self._sums)

    def rough(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes that are as distinct but less evenly spread."""
        low, high = _powers(pow(_RADIX, -1, 1 << 64))
        return (self._sums[ends] - self._sums[starts]) * low[starts & 0xFFFF] * high[starts >> 16]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.rough(starts, ends))


@dataclass
class Words:
    """The words of a text column, text after text."""

    data: np.ndarray
    starts: np.ndarray  # of each word, in data
    ends: np.ndarray
    first: np.ndarray  # of each text, its first word; one more entry for the end

    @property
    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return SpanHasher(self.data)(self.starts, self.ends)


def find_words(texts: pa.Array, inside: np.ndarray, lower: bool = True) -> Words:
    """Cut each text into its longest runs of bytes that ``inside`` marks."""
    data, bounds = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    member = np.zeros(len(data) + 1, bool)
    member[:-1] = inside[data]
    cut = np.zeros(len(data) + 1, bool)  # a text's end ends its last word
    cut[bounds] = True
    before = np.concatenate([[False], member[:-1]])
    starts = np.flatnonzero(member & (~before | cut))
    ends = np.flatnonzero(before & (~member | cut))
    return Words(data, starts, ends, np.searchsorted(starts, bounds))
