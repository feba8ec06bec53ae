"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library.

Lists of ids are stored as binary values of little-endian unsigned 32-bit integers: ``np.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from baytally.llm.batches import (
    EncodedWords,
    get_element_indices,
    slice_batches,
    lengths_to_offsets,
    release_memory,
    split_words_by_slice,
    text_slices,
)

ID_TYPE = np.dtype("<u4")

# Larger slices have a lower proportion of distinct words to tokenise.
_VOCABULARY_SLICE_BYTES = 32 << 20
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_STEP = 1 << 16
# The Latin, Greek and Cyrillic letters lie below this code point.
_FIRST_OTHER_SCRIPT = 0x460


class EncodedDocuments(NamedTuple):
    """Tokenised documents, where document ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def _encode_strings(
    tokenizer: Tokenizer, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all strings and the token count of each string."""
    ids, lengths = [np.empty(0, ID_TYPE)], []
    for row_slice in text_slices(strings, _BYTES_PER_CALL):
        inputs = strings[row_slice].to_numpy(zero_copy_only=False).tolist()
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
        lengths.extend(map(len, id_lists))
    return np.concatenate(ids), np.array(lengths, np.int64)


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letter code points to their normalised forms, excluding letters on which the pre-tokenizer splits."""

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    if not tokenizer.pre_tokenizer or pre_tokenize(" Two \n words.") != [
        "two",
        "words",
        ".",
    ]:
        raise ValueError("this tokenizer cannot go word by word")
    probes = {
        codepoint: pre_tokenize(f"a{chr(codepoint)}a")
        for codepoint in range(_FIRST_OTHER_SCRIPT)
        if chr(codepoint).isalpha()
    }
    return {
        codepoint: pieces[0][1:-1]
        for codepoint, pieces in probes.items()
        if len(pieces) == 1
    }


def _encode_letters(
    tokenizer: Tokenizer, letter_map: dict[int, str], words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode letter-only words like :func:`_encode_strings`, calling the model directly as they need no splitting."""
    ids, lengths = array("I"), array("q")
    for row_slice in text_slices(words):
        normalised = " ".join(
            words[row_slice].to_numpy(zero_copy_only=False)
        ).translate(letter_map)
        for tokens in map(tokenizer.model.tokenize, normalised.split(" ")):
            ids.extend([token.id for token in tokens])
            lengths.append(len(tokens))
    return np.array(ids, ID_TYPE), np.array(lengths, np.int64)


def _encode_words(
    tokenizer: Tokenizer, letter_map: dict[int, str], words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like :func:`_encode_strings`, tokenising the letters of ``Word``, ``word`` and ``word,`` only once."""
    word_pattern = (
        f"^(?P<letters>[{''.join(map(chr, letter_map))}]+)(?P<marks>[[:punct:]]*)$"
    )
    letters, punctuation = pc.extract_regex(words, word_pattern).flatten()
    prefixes = pc.ascii_lower(letters).dictionary_encode()
    suffixes = pc.coalesce(punctuation, words).dictionary_encode()
    prefix_ids, prefix_lengths = _encode_letters(
        tokenizer, letter_map, prefixes.dictionary
    )
    suffix_ids, suffix_lengths = _encode_strings(tokenizer, suffixes.dictionary)

    empty_prefix_idx = len(prefix_lengths)
    lengths = np.concatenate([prefix_lengths, [0], suffix_lengths])
    part_idx = np.column_stack(
        [
            prefixes.indices.fill_null(empty_prefix_idx).to_numpy(),
            suffixes.indices.to_numpy() + empty_prefix_idx + 1,
        ]
    )
    ids = np.concatenate([prefix_ids, suffix_ids])
    offsets = lengths_to_offsets(lengths)
    chunks = np.array_split(part_idx, len(part_idx) // _WORDS_PER_STEP + 1)
    id_chunks = [ids[get_element_indices(offsets, chunk.ravel())] for chunk in chunks]
    return np.concatenate(id_chunks), lengths[part_idx].sum(axis=1)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition, an end-of-document token id and an optional letter map for word-by-word encoding."""

    definition: str
    end_id: int
    spellings: dict[int, str] | None = None

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Encoder:
        """Load a tokenizer from a JSON file. Only the calling process needs access to the file.

        Set ``by_word`` for a tokenizer that lowercases, drops whitespace and splits letters from punctuation. Each
        distinct word in a batch is then tokenised once, which produces the same ids many times faster.
        """
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            definition,
            end_id,
            _build_letter_map(Tokenizer.from_str(definition)) if by_word else None,
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedDocuments]:
        """Encode batches of ``doc_id`` and ``text`` in order. Null or empty text is encoded as just ``end_id``."""
        # Each task has one core, and extra threads would each hold their own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = None
        for batch in slice_batches(batches, _VOCABULARY_SLICE_BYTES):
            tokenizer = tokenizer or Tokenizer.from_str(self.definition)
            yield from self._encode_batch(tokenizer, batch)

    def _encode_batch(
        self, tokenizer: Tokenizer, batch: pa.RecordBatch
    ) -> Iterator[EncodedDocuments]:
        texts = batch["text"].fill_null("")
        if self.spellings is None:
            slice_codes = (
                np.arange(row_slice.start, row_slice.stop)
                for row_slice in text_slices(texts)
            )
            slices = [
                EncodedWords(texts, codes, np.arange(len(codes) + 1))
                for codes in slice_codes
            ]
            ids, lengths = _encode_strings(tokenizer, texts)
        else:
            slices = split_words_by_slice(texts)
            ids, lengths = _encode_words(
                tokenizer, self.spellings, slices[0].vocabulary
            )
        release_memory()
        ids = np.append(ids, ID_TYPE.type(self.end_id))
        lengths = np.append(lengths, 1)
        id_offsets = lengths_to_offsets(lengths)

        for row_slice, (vocabulary, codes, offsets) in zip(text_slices(texts), slices):
            codes_with_eos = np.insert(codes, offsets[1:], len(vocabulary))
            doc_offsets = lengths_to_offsets(lengths[codes_with_eos])[
                offsets + np.arange(len(offsets))
            ]
            yield EncodedDocuments(
                batch["doc_id"][row_slice],
                ids[get_element_indices(id_offsets, codes_with_eos)],
                doc_offsets,
            )
