"""Sets of word shingles: the distinct runs of consecutive words of a text."""

from __future__ import annotations

import numpy as np

from herald.llm.words import Words, mix

#: Texts are packed into the high bits of a sort key, so a shingle keeps this many bits.
SHINGLE_BITS = 54
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, with each text's offset.

    A text with fewer than ``width`` words has its whole word sequence as its one
    shingle; a text without words has none. Takes at most 1,024 texts at a time.
    """
    hashes, offsets = words.hashes(), words.offsets
    counts = np.diff(offsets)
    owners = words.owners()
    place = np.arange(len(hashes)) - offsets[owners]
    heads = np.flatnonzero(place <= np.maximum(counts[owners] - width, 0))
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    owner = owners[heads]
    joined = np.zeros(len(heads), np.uint64)
    short = counts[owner] < width
    for k in range(width):
        part = padded[heads + k]
        if short.any():
            part = np.where(heads + k < offsets[owner + 1], part, np.uint64(0))
        joined = joined * _STEP + part
    keys = (owner.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (mix(joined) >> np.uint64(64 - SHINGLE_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), bounds
