"""Text quality heuristics that separate prose from noise in space-delimited languages.

Each heuristic checks the fraction of a text's words with a given feature. They overlap by design, and none is
reliable on its own.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from baytally.llm.batches import (
    EncodedWords,
    hash_strings,
    offsets_to_parent_indices,
    sort_lists,
    split_words,
)
from baytally.llm.label_model import ABSTAIN, BAD, GOOD

# A word's shape has `A` for each run of capitals, `a` for each run of other letters and `0` for each number.
_SHAPE_RUNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)
_SHAPE_TRAITS = {
    "plain": r"^a$",
    "letterless": r"^[^Aa]*$",
    "capitals": r"^[^a]*A[^a]*$",
    "symbols": r"[\pS#%&*@\\_]",
    "piled_marks": r"[^Aa0]{2}",
    "sentence_end": r"[Aa0][.!?]['\")\p{Pf}]?$",
}
_POSITION_BITS = 30


class LabellingFunction(NamedTuple):
    """A rule that votes when the fraction of words with ``trait`` is in the ``good`` or ``bad`` range.

    It abstains outside both ranges and on texts with fewer than ``min_words`` words.
    """

    trait: str
    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int


LABELLING_FUNCTIONS = (
    LabellingFunction("plain", good=(0.5, 0.97), bad=(0, 0.35), min_words=15),
    LabellingFunction("letterless", good=(0, 0.1), bad=(0.3, 1), min_words=8),
    LabellingFunction("capitals", good=(0, 0.1), bad=(0.4, 1), min_words=8),
    LabellingFunction("symbols", good=(0, 0.05), bad=(0.25, 1), min_words=8),
    LabellingFunction("piled_marks", good=(0, 0.05), bad=(0.25, 1), min_words=8),
    LabellingFunction("sentence_end", good=(0.03, 0.3), bad=(0, 0.015), min_words=40),
    LabellingFunction("function_word", good=(0.15, 0.7), bad=(0, 0.06), min_words=30),
    LabellingFunction("stutter", good=(0, 0.1), bad=(0.3, 1), min_words=8),
    LabellingFunction("repeated_word", good=(0, 0.7), bad=(0.85, 1), min_words=15),
    LabellingFunction("repeated_pair", good=(0, 0.3), bad=(0.55, 1), min_words=15),
    LabellingFunction("repeated_phrase", good=(0, 0.2), bad=(0.5, 1), min_words=15),
)


class WordFeatures:
    """Tokenised words, word shapes and boolean word features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words: EncodedWords = split_words(texts)
        self.text_of_word = offsets_to_parent_indices(self.words.offsets)
        self.word_hashes = hash_strings(self.words.vocabulary)[self.words.codes]
        shapes = self.words.vocabulary
        for pattern, replacement in _SHAPE_RUNS:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        encoded = pc.dictionary_encode(shapes)
        self.shapes, self.shape_codes = (
            encoded.dictionary,
            encoded.indices.to_numpy()[self.words.codes],
        )
        self.traits = self._shape_traits() | self._repetitions()

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with 0 at the start of each text."""
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[self.words.offsets] = 0
        return shifted[:-1]

    def _shape_traits(self) -> dict[str, np.ndarray]:
        traits = {
            name: pc.match_substring_regex(self.shapes, pattern).to_numpy(
                zero_copy_only=False
            )[self.shape_codes]
            for name, pattern in _SHAPE_TRAITS.items()
        }
        is_short = pc.utf8_length(self.words.vocabulary).to_numpy() <= 3
        return traits | {"function_word": traits["plain"] & is_short[self.words.codes]}

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        """Flag hashes that occur earlier in the same text. Positions are packed into the low bits before sorting."""
        packed = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        is_duplicate = sort_lists(packed, self.words.offsets, _POSITION_BITS)
        seen = np.zeros(len(hashes), bool)
        seen[packed[is_duplicate] % (1 << _POSITION_BITS)] = True
        return seen

    def _repetitions(self) -> dict[str, np.ndarray]:
        hashes = self.word_hashes
        prev_hashes = self.previous(self.word_hashes)
        bigram_hashes = hashes + 3 * prev_hashes
        return {
            "stutter": hashes == prev_hashes,
            "repeated_word": self._seen_before(hashes),
            "repeated_pair": self._seen_before(bigram_hashes),
            "repeated_phrase": self._seen_before(
                bigram_hashes + 9 * self.previous(self.previous(bigram_hashes))
            ),
        }

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per entry in :data:`LABELLING_FUNCTIONS`."""
        lengths, columns = np.diff(self.words.offsets), []
        for trait, good, bad, min_words in LABELLING_FUNCTIONS:
            ratio = np.bincount(
                self.text_of_word[self.traits[trait]], minlength=len(lengths)
            ) / np.maximum(lengths, 1)
            in_range = [
                (lengths >= min_words) & (low <= ratio) & (ratio <= high)
                for low, high in (good, bad)
            ]
            columns.append(np.select(in_range, [GOOD, BAD], ABSTAIN))
        return np.column_stack(columns).astype(np.int8)
