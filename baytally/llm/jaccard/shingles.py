"""Convert texts to sets of word shingles.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle width
produces a single shingle containing all its words; a text without words produces none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from baytally.llm.batches import (
    hash_strings,
    mix,
    lengths_to_offsets,
    sort_lists,
    concat_ranges,
    split_words,
)


class ShingleSets(NamedTuple):
    """Text ``i`` has the distinct shingles ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class _ShingleWindows(NamedTuple):
    """Word codes padded after each text, with each shingle's start offset and each text's shingle count."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _build_windows(texts: pa.Array, width: int) -> _ShingleWindows:
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    padded = np.insert(codes, np.repeat(offsets[1:], width - 1), len(vocabulary))
    word_counts = np.diff(offsets)
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return _ShingleWindows(
        vocabulary,
        padded,
        concat_ranges(offsets[:-1] + (width - 1) * np.arange(len(word_counts)), counts),
        counts,
    )


def _deduplicate_shingles(values: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = lengths_to_offsets(counts)
    is_duplicate = sort_lists(values, offsets)
    return ShingleSets(
        values[~is_duplicate],
        offsets - np.searchsorted(np.flatnonzero(is_duplicate), offsets),
    )


def hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are consistent across tasks."""
    vocabulary, codes, starts, counts = _build_windows(texts, width)
    word_hashes = np.append(hash_strings(vocabulary), np.uint64(0))[codes]
    combined = np.zeros(len(word_hashes), np.uint64)
    for position, factor in enumerate(mix(np.arange(width)) | 1):
        combined[: len(word_hashes) - position] += word_hashes[position:] * factor
    return _deduplicate_shingles(mix(combined[starts]), counts)


def encode_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Dictionary-encode shingles as collision-free, zero-based IDs that are local to these texts."""
    _, codes, starts, counts = _build_windows(texts, width)
    words = np.stack([codes[starts + position] for position in range(width)], axis=1)
    shingles = pa.Array.from_buffers(
        pa.binary(width * words.itemsize), len(words), [None, pa.py_buffer(words)]
    )
    return _deduplicate_shingles(
        pc.dictionary_encode(shingles).indices.to_numpy().copy(), counts
    )
