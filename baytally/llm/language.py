"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three, including word boundaries. A text is
assigned the language whose profile has the smallest out-of-place distance to the text's own top n-grams.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.llm.batches import slice_batches
from baytally.llm.frames import unique_column_name

UNDETERMINED = "und"

_BOUNDARY = ord(" ")
_CODE_POINT_BITS = 21
_CHARACTERS_PER_STEP = 1 << 20
_MAX_LANGUAGES = 2000


@cache
def _word_character_bitmap() -> np.ndarray:
    """Return a bitmap over all code points, with bits set for letters and combining marks."""
    return np.packbits(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _count_ngrams(
    text: str, word_char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's sorted distinct n-grams and their counts. Each packs its code points into one integer."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = word_char_mask[code_points]
    keep_mask = is_word_char | np.concatenate([[True], is_word_char[:-1]])
    code_points = np.where(is_word_char, code_points, _BOUNDARY)[keep_mask]

    chunk_counts = []
    for start in range(0, len(code_points), _CHARACTERS_PER_STEP):
        unigrams = code_points[start : start + _CHARACTERS_PER_STEP + 2].astype(
            np.int64
        )
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        in_word = unigrams[1:-1] != _BOUNDARY
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        ngrams = np.concatenate(
            [unigrams[1:-1][in_word], bigrams[:_CHARACTERS_PER_STEP], trigrams[in_word]]
        )
        chunk_counts.append(np.unique(ngrams, return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of ``ngrams[i]`` in ``languages[j]``, or -1 if it is not among the top ``size``."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def closeness(self, ranked_ngrams: np.ndarray) -> np.ndarray:
        """Return each language's similarity score: 1 - out-of-place distance / maximum possible distance."""
        row_idx = np.minimum(
            np.searchsorted(self.ngrams, ranked_ngrams), len(self.ngrams) - 1
        )
        ranks = self.ranks[row_idx]
        in_profile = (self.ngrams[row_idx] == ranked_ngrams)[:, None] & (ranks >= 0)
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(row_idx))[:, None]), self.size
        )
        return 1 - distances.sum(axis=0) / (len(row_idx) * self.size)


def fit_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, from the full ``text`` of labelled rows.

    Frequency ties are broken by length (shorter first), then by code point. Languages with no letters get no profile.
    """
    word_char_bitmap = _word_character_bitmap()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_char_mask = np.unpackbits(word_char_bitmap).view(bool)
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = _count_ngrams(
                    " ".join(texts.to_pylist()), word_char_mask
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )

    counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition, "lang string, ngram long, count long")
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    ranked = totals.select("lang", "ngram", rank.alias("rank")).filter(
        F.col("rank") <= size
    )
    top_ngrams = ranked.limit(_MAX_LANGUAGES * size + 1).toArrow()

    languages, col_idx = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {_MAX_LANGUAGES} values")
    ngrams, row_idx = np.unique(top_ngrams["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[row_idx, col_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def _predict_language(profiles: LanguageProfiles, text_ngrams: int) -> Column:
    word_char_bitmap = _word_character_bitmap()
    max_ngrams = min(text_ngrams, profiles.size)

    def predict(text: str | None, word_char_mask: np.ndarray) -> tuple[str, float]:
        if not (profiles.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, word_char_mask)
        scores = profiles.closeness(
            ngrams[np.argsort(-counts, kind="stable")[:max_ngrams]]
        )
        return profiles.languages[scores.argmax()], float(scores.max())

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        word_char_mask = np.unpackbits(word_char_bitmap).view(bool)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [predict(text.as_py(), word_char_mask) for text in texts], result_type
        )

    return predict_batch("text")


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_ngrams: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, which ranges from 0 (no shared n-grams) to 1 (identical ranks).

    N-grams are counted over the full ``text`` without truncation, and the top ``text_ngrams`` are compared. The
    result is ``und`` with score 0 if the text is null or has no letters, or if there are no profiles. Ties go to the
    language that sorts first. Duplicate rows are preserved, and existing output columns are overwritten.
    """
    temp_col = unique_column_name(docs, "language")
    scored = docs.withColumn(temp_col, _predict_language(profiles, text_ngrams))
    return scored.withColumns(
        {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    ).drop(temp_col)


def keep_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    text_ngrams: int = 300,
) -> DataFrame:
    """Filter to documents that contain a letter and score at least ``min_score`` in some language.

    If there are no profiles to score against, every document that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(profiles, text_ngrams)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
