"""A weakly supervised quality classifier (based on Ratner et al., "Data Programming", 2016).

Heuristic labelling functions vote on every document. Expectation-maximisation over all votes estimates each
function's accuracy, and the resulting soft labels train a linear model on hashed features. That model also scores
documents on which the heuristics abstain or disagree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.llm.batches import (
    SparseVectors,
    hash_strings,
    slice_batches,
    mix,
    lengths_to_offsets,
    release_memory,
    text_slices,
)
from baytally.llm.frames import bounded_sample
from baytally.llm.heuristics import LABELLING_FUNCTIONS, WordFeatures
from baytally.llm.label_model import LabelModel, fit_label_model
from baytally.llm.logistic import fit_sparse_logistic, sigmoid

# Pseudo-count added to the word count when normalising features, so that very short texts score near the prior.
_PRIOR_WORDS = 10


@dataclass(frozen=True)
class QualityModel:
    """The label model (``labels``) and the hashed feature ``weights`` that adjust a text's prior log-odds."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        word_features = WordFeatures(texts)
        word_counts = np.diff(word_features.words.offsets)
        word_scores = sum(
            self.weights[indices]
            for indices in _extract_features(word_features, len(self.weights))
        )
        evidence = np.bincount(word_features.text_of_word, word_scores, len(texts)) / (
            word_counts + _PRIOR_WORDS
        )
        return np.where(
            word_counts > 0, sigmoid(_prior_logit(self.labels) + evidence), 0.0
        )


def _prior_logit(label_model: LabelModel) -> float:
    return float(np.log(label_model.good_share / (1 - label_model.good_share)))


def _extract_features(words: WordFeatures, num_features: int) -> list[np.ndarray]:
    """Return four hashed features per word: the word, its shape, its shape bigram and its repetition flags."""
    shape_hashes = hash_strings(words.shapes)[words.shape_codes]
    repeat_flags = (
        words.traits["stutter"]
        + 2 * words.traits["repeated_pair"]
        + 4 * words.traits["repeated_phrase"]
    )
    hashes = (
        words.word_hashes,
        ~shape_hashes,
        3 * shape_hashes + words.previous(shape_hashes),
        mix(repeat_flags),
    )
    return [((values >> 32) * num_features >> 32).astype(np.int64) for values in hashes]


def _votes_to_arrow(votes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(votes) + 1, dtype=np.int32) * len(LABELLING_FUNCTIONS),
        votes.ravel(),
    )


def _votes_to_matrix(votes: pa.ChunkedArray) -> np.ndarray:
    return (
        votes.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LABELLING_FUNCTIONS))
    )


def estimate_label_model(docs: DataFrame) -> LabelModel:
    """Fit the label model on all documents, collecting only one count per vote pattern to the driver."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            patterns, doc_counts = np.unique(
                WordFeatures(batch["text"]).votes(), axis=0, return_counts=True
            )
            yield pa.record_batch(
                {"votes": _votes_to_arrow(patterns), "documents": doc_counts}
            )

    counts = docs.select("text").mapInArrow(
        count_patterns, "votes array<tinyint>, documents long"
    )
    patterns = (
        counts.groupBy("votes")
        .agg(F.sum("documents").alias("documents"))
        .orderBy("votes")
        .toArrow()
    )
    return fit_label_model(
        _votes_to_matrix(patterns["votes"]), patterns["documents"].to_numpy()
    )


def _fit_scorer(
    texts: DataFrame, label_model: LabelModel, num_features: int
) -> np.ndarray:
    """Fit ``num_features`` hashed feature weights to the label model's posteriors on a bounded sample of texts."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordFeatures(batch["text"])
            occurrences = np.concatenate(
                [
                    words.text_of_word << 32 | idx
                    for idx in _extract_features(words, num_features)
                ]
            )
            pairs, counts = np.unique(occurrences, return_counts=True)
            frequencies = counts / (
                np.diff(words.words.offsets)[pairs >> 32] + _PRIOR_WORDS
            )
            offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "votes": _votes_to_arrow(words.votes()),
                    "features": pa.ListArray.from_arrays(
                        offsets, pairs.astype(np.int32)
                    ),
                    "shares": pa.ListArray.from_arrays(
                        offsets, frequencies.astype(np.float32)
                    ),
                }
            )

    sample = texts.withColumn("draw", F.xxhash64("text"))
    schema = "draw long, votes array<tinyint>, features array<int>, shares array<float>"
    examples = sample.mapInArrow(featurise, schema).toArrow().sort_by("draw")
    indices, frequencies = (
        examples[name].combine_chunks() for name in ("features", "shares")
    )
    offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
    vectors = SparseVectors(
        indices.flatten().to_numpy().astype(np.int64),
        frequencies.flatten().to_numpy(),
        offsets,
    )
    targets = label_model.posterior(_votes_to_matrix(examples["votes"]))
    return fit_sparse_logistic(
        vectors, num_features, targets, _prior_logit(label_model)
    )


def fit_quality(
    docs: DataFrame, max_examples: int = 10_000, num_features: int = 1 << 14
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on a sample of ``max_examples`` distinct texts."""
    label_model = estimate_label_model(docs)
    weights = _fit_scorer(
        bounded_sample(docs.select("text"), max_examples), label_model, num_features
    )
    release_memory()
    return QualityModel(label_model, weights)


def _predict_quality(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.score(texts[row_slice]) for row_slice in text_slices(texts)]
            )
        )

    return score("text")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full, untruncated ``text`` is good-quality prose.

    Text that is null or has no words scores 0. Identical texts get the same score. An existing ``score`` column is
    overwritten.
    """
    return docs.withColumn("score", _predict_quality(model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to documents with a quality score of at least ``min_score``, without adding columns."""
    return docs.filter(_predict_quality(model) >= min_score)
