"""Words, lines and hashes of whole Arrow text columns, computed with numpy.

The helpers look at all texts of a batch at once as UTF-8 bytes. White space is
the ASCII space and the bytes 0x09 to 0x0D; a word is a maximal run of other
bytes. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: The value that each byte has in hashes.
LETTER_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
LOWER_LETTER_VALUES = LETTER_VALUES.copy()
LOWER_LETTER_VALUES[65:91] = LETTER_VALUES[97:123]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(1 << bits, _BASE, np.uint64)
    down = np.full(1 << bits, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Runs:
    """64-bit hashes of runs ``values[start:end]``; equal runs have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(max(20, int(len(values)).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    def rough(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes for runs of one length, whose low bits are not well spread."""
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.rough(starts, ends) + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts: text number, byte range and hash of each, in order."""

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch holding about ``max_bytes`` of text each (one text at least)."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """The words of each text; ``lower`` hashes A-Z as a-z, ``breaks`` marks the bytes between words."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = Runs((LOWER_LETTER_VALUES if lower else LETTER_VALUES)[data]).hashes(starts, ends)
    return Words(data, offsets, text, starts, ends, hashes)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and text numbers of the distinct ``size``-word runs of each text, sorted by text and hash.

    A text with fewer words has its whole word sequence as its only run; a text
    without words has none.
    """
    n = words.per_text
    first = np.cumsum(n) - n
    at = np.arange(len(words.text))
    whole = (n[words.text] < size) & (at == first[words.text])
    runs = at[whole | (at + size <= (first + n)[words.text])]
    text = words.text[runs]
    hashes = Runs(words.hashes).hashes(runs, np.minimum(runs + size, (first + n)[text]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(text), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], text[keep]
