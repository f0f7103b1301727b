"""Word hashes of whole texts, computed for an Arrow batch at a time with numpy.

Several corpus jobs need the words of every document and nothing else about
them. Splitting and hashing text word by word in Python costs most of their
time, so this module works on the UTF-8 bytes of a batch: one table lookup per
byte, one running sum, and one subtraction per word.

A word is a run of bytes that are not separators. Its hash is a polynomial over
per-byte random values, so equal words (after folding A-Z to a-z) hash equally
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _separators(is_separator) -> np.ndarray:
    return np.array([is_separator(b) for b in range(256)])


#: Words are what stands between spaces, tabs and line ends.
SPACES = _separators(lambda b: b == 32 or 9 <= b <= 13)
#: Words are runs of ASCII letters, digits and non-ASCII characters; punctuation is dropped.
PUNCTUATION = _separators(lambda b: b < 128 and not chr(b).isalnum())

#: Words are runs of letters; digits and punctuation are dropped.
LETTERS = _separators(lambda b: b < 128 and not chr(b).isalpha())


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: neighbouring inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    folded = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
    return mix((folded + np.uint64(1)) * _BASE)


_VALUES = _byte_values()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown to the longest text seen."""
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash per word, or per first ``longest`` bytes of it."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self.sums[ends] - self.sums[self.starts]) * _power_tables(len(self.sums))[1][self.starts])

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset in them; a null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(texts) else data[:0], offsets - offsets[0]


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last bytes of characters of scripts that put no spaces between words, and all bytes of their punctuation."""
    at = np.flatnonzero(data >= 0xE0)
    a, b, c = data[at], data[at + 1], data[at + 2]
    marks = ((a == 0xE3) & (b == 0x80) & ((c < 0x85) | (c > 0x87))) | ((a == 0xEF) & (b == 0xBC) & ((c < 0x90) | ((c > 0x99) & (c < 0xA1))))
    # Kana and Han; Thai and Lao; Burmese; Khmer; rare Han in four bytes.
    letters = ((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xE0) & (b >= 0xB8) & (b <= 0xBB)) | (
        (a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F))) | ((a == 0xF0) & (b >= 0xA0) & (b <= 0xB3))
    letters &= ~marks
    return at[letters], (at + np.where(a >= 0xF0, 3, 2))[letters], (at[marks][:, None] + np.arange(3)).reshape(-1)


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, characters: bool = False) -> Words:
    """The words of each text; with ``characters``, each character of a script without spaces is a word."""
    inside = ~separators[data]
    begins, ends, marks = _unspaced(data) if characters else (np.zeros(0, np.int64),) * 3
    inside[marks] = False
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[begins], last[ends] = True, True
    before, after = begins[begins > 0] - 1, ends[ends < len(data) - 1] + 1
    last[before], first[after] = inside[before], inside[after]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    ends_at = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends_at] = inside[ends_at]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), sums)


def word_chunks(texts: pa.Array, separators: np.ndarray = SPACES, chunk_bytes: int = 1 << 20,
                chunk_texts: int = 1000, characters: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(first, end, words)`` for runs of whole texts of about ``chunk_bytes``.

    Memory is bounded by a chunk, or by the longest single text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1
        end = min(max(end, at + 1), at + chunk_texts, len(texts))
        yield at, end, split_words(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], separators, characters)
        at = end
