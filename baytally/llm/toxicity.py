"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence.

Texts are TF-IDF vectors compared by exact cosine similarity. A few insults among hundreds of harmless words barely
affect similarity over the full vocabulary, so supervised feature selection is applied first, as is usual for
nearest-neighbour text categorisation (Yang and Pedersen, 1997). Neighbour votes are weighted by similarity and
calibrated to a probability by logistic regression on cross-validated votes (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.llm.batches import (
    SparseVectors,
    get_element_indices,
    encode_words,
    slice_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    text_slices,
)
from baytally.llm.block_max import BlockMaxIndex
from baytally.llm.frames import bounded_sample, unique_column_name
from baytally.llm.logistic import fit_logistic, sigmoid
from baytally.sources.scratch import Scratch

_STEM_LENGTHS = (4, 5, 6, 7)
_NUM_FOLDS = 5
_EVIDENCE_TYPE = pa.list_(
    pa.struct({"example_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()})
)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for fitting a toxicity model.

    ``max_examples``: the maximum number of labelled documents to sample and index.
    ``max_terms``: the maximum vocabulary size.
    ``min_lift``, ``min_significance``: feature selection thresholds for the ratio of a term's frequency in toxic
    examples to its frequency in non-toxic examples, and for the G-statistic of that difference.
    ``neighbours``: the number of nearest neighbours that vote.
    """

    max_examples: int = 50_000
    max_terms: int = 20_000
    min_lift: float = 25.0
    min_significance: float = 10.83
    neighbours: int = 15


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase alphanumeric terms and prefix stems such as ``idio*``, with each term's source word index."""
    vocabulary, codes, offsets = encode_words(
        pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    )
    full_terms = vocabulary.take(codes)
    word_idx = offsets_to_parent_indices(offsets)
    lengths = pc.utf8_length(full_terms).to_numpy()
    terms, parent_indices = [full_terms], [word_idx]
    for length in _STEM_LENGTHS:
        terms.append(
            pc.utf8_replace_slice(
                full_terms.filter(lengths >= length), length, 1 << 31, "*"
            )
        )
        parent_indices.append(word_idx[lengths >= length])
    return pa.concat_arrays(terms), np.concatenate(parent_indices)


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseVectors]:
    """Return the vocabulary and per-text term counts, building the vocabulary from the texts if none is given."""
    words = split_words(texts)
    terms, word_idx = _extract_terms(words.vocabulary)
    if vocabulary is None:
        vocabulary = terms.unique()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids, word_idx = term_ids[term_ids >= 0], word_idx[term_ids >= 0]
    terms_per_word = np.bincount(word_idx, minlength=len(words.vocabulary))
    term_ids = term_ids[np.argsort(word_idx, kind="stable")]

    has_terms = (terms_per_word > 0)[words.codes]
    codes = words.codes[has_terms]
    text_idx = offsets_to_parent_indices(words.offsets)[has_terms]
    occurrences = (
        np.repeat(text_idx, terms_per_word[codes]) << 32
        | term_ids[get_element_indices(lengths_to_offsets(terms_per_word), codes)]
    )
    pairs, counts = np.unique(occurrences, return_counts=True)
    return vocabulary, SparseVectors(
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )


def _tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised ``(1 + ln count) * idf`` vectors, dropping terms whose ``idf`` is 0."""
    is_selected = idf[counts.terms] > 0
    terms = counts.terms[is_selected]
    text_idx = offsets_to_parent_indices(counts.offsets)[is_selected]
    weights = (1 + np.log(counts.weights[is_selected])) * idf[terms]
    offsets = np.searchsorted(text_idx, np.arange(len(counts.offsets)))
    return SparseVectors(
        terms, weights / np.sqrt(np.bincount(text_idx, weights**2))[text_idx], offsets
    )


def _select_discriminative_terms(
    counts: SparseVectors, toxic: np.ndarray, num_terms: int, settings: TrainingSettings
) -> np.ndarray:
    """Return a mask of the terms that meet the lift and G-test thresholds for the toxic class."""
    class_weights = np.stack([toxic, 1 - toxic])
    totals = class_weights.sum(axis=1, keepdims=True)
    doc_freq = np.stack(
        [
            np.bincount(
                counts.terms,
                weights[offsets_to_parent_indices(counts.offsets)],
                num_terms,
            )
            for weights in class_weights
        ]
    )
    observed = np.stack([doc_freq, totals - doc_freq]) + 1e-9
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / observed.sum(axis=(0, 1))
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    meets_lift = doc_freq[0] * totals[1] >= settings.min_lift * doc_freq[1] * totals[0]
    return meets_lift & (g_statistic >= settings.min_significance)


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier holding indexed examples, their ``toxic`` labels and the ``idf`` of each selected term."""

    idf: np.ndarray
    index: BlockMaxIndex
    toxic: np.ndarray
    neighbours: int

    @classmethod
    def of(
        cls,
        counts: SparseVectors,
        toxic: np.ndarray,
        idf: np.ndarray,
        settings: TrainingSettings,
    ) -> KnnClassifier:
        selected_idf = idf * _select_discriminative_terms(
            counts, toxic, len(idf), settings
        )
        return cls(
            selected_idf,
            BlockMaxIndex.build(_tf_idf(counts, selected_idf), len(idf)),
            toxic,
            settings.neighbours,
        )

    def poll(self, counts: SparseVectors) -> tuple[np.ndarray, SparseVectors]:
        """Return each text's vote features and its nearest examples with their cosine similarities.

        Votes are weighted by cosine similarity. The features are the toxic fraction of the votes, and the toxic and
        non-toxic votes as fractions of the maximum possible total. All are 0 for a text with no neighbours.
        """
        vectors = _tf_idf(counts, self.idf)
        num_texts = len(counts.offsets) - 1
        matches = [(np.empty(0, np.int64), np.empty(0))]
        lengths = np.zeros(num_texts, np.int64)
        for text_idx in np.flatnonzero(np.diff(vectors.offsets)):
            matches.append(self.index.nearest(*vectors.row(text_idx), self.neighbours))
            lengths[text_idx] = len(matches[-1][0])
        nearest = SparseVectors(
            *map(np.concatenate, zip(*matches)), lengths_to_offsets(lengths)
        )
        text_idx = offsets_to_parent_indices(nearest.offsets)
        total_votes = np.bincount(text_idx, nearest.weights, num_texts)
        toxic_votes = np.bincount(
            text_idx, nearest.weights * self.toxic[nearest.terms], num_texts
        )
        features = [
            toxic_votes / np.maximum(total_votes, 1),
            toxic_votes / self.neighbours,
            (total_votes - toxic_votes) / self.neighbours,
        ]
        return np.column_stack(features), nearest


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the vocabulary, example ids, k-NN classifier (``voters``) and calibration coefficients."""

    terms: pa.Array
    example_ids: np.ndarray
    voters: KnnClassifier
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        features, nearest = self.voters.poll(_count_terms(texts, self.terms)[1])
        fields = [
            self.example_ids[nearest.terms],
            nearest.weights,
            self.voters.toxic[nearest.terms],
        ]
        neighbours = pa.StructArray.from_arrays(
            fields, fields=list(_EVIDENCE_TYPE.value_type)
        )
        evidence = pa.ListArray.from_arrays(
            nearest.offsets.astype(np.int32), neighbours
        )
        scores = sigmoid(
            self.calibration[0] + (features * self.calibration[1:]).sum(axis=1)
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them, keeping the smallest ``doc_id`` and the mean label as ``toxic``."""
    sample = bounded_sample(
        labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
        ).dropna(),
        max_examples,
    )
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    min_doc_id = F.min(F.col("doc_id").cast("long"))
    mean_label = F.avg(F.col("toxic").cast("double"))
    return labelled.groupBy("text").agg(
        min_doc_id.alias("doc_id"), mean_label.alias("toxic")
    )


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, settings: TrainingSettings
) -> pa.Array:
    """Return the terms most overrepresented in toxic examples, sorted by term.

    Only a quarter of ``min_lift`` is required here, since a term may reach the full threshold in a single fold.
    """

    def count_examples_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms, counts = _count_terms(batch["text"])
            toxic = batch["toxic"].to_numpy()[offsets_to_parent_indices(counts.offsets)]
            totals = (
                np.bincount(counts.terms, weights, len(terms)).astype(float)
                for weights in (None, toxic)
            )
            yield pa.record_batch([terms, *totals], ["term", "examples", "toxic"])

    counts = examples.mapInArrow(
        count_examples_per_term, "term string, examples double, toxic double"
    )
    totals = counts.groupBy("term").agg(
        F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic")
    )
    excess = (F.col("toxic") - toxic_rate * F.col("examples")) / F.sqrt("examples")
    non_toxic = F.col("examples") - F.col("toxic")
    meets_lift = (
        F.col("toxic") * (1 - toxic_rate)
        >= settings.min_lift / 4 * toxic_rate * non_toxic
    )
    top_terms = (
        totals.filter((excess > 0) & meets_lift)
        .orderBy(excess.desc(), "term")
        .limit(settings.max_terms)
    )
    return top_terms.select("term").toArrow()["term"].combine_chunks().sort()


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all documents."""

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(terms), np.int64)
        for batch in slice_batches(batches):
            doc_freq += np.bincount(
                _count_terms(batch["text"], terms)[1].terms, minlength=len(terms)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "documents": doc_freq[doc_freq > 0]}
        )

    counts = docs.select("text").mapInArrow(
        count_docs_per_term, "term long, documents long"
    )
    totals = counts.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    doc_freq = np.bincount(
        totals["term"].to_numpy(), totals["documents"].to_numpy(), len(terms)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_freq))


def _count_example_terms(
    examples: DataFrame, terms: pa.Array
) -> tuple[pa.Table, SparseVectors]:
    """Collect each example's ``doc_id``, ``toxic``, text hash (``draw``) and term counts, sorted by the hash."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *values, offsets = (
                array.astype(np.int32)
                for array in _count_terms(batch["text"], terms)[1]
            )
            list_columns = (
                pa.ListArray.from_arrays(offsets, column) for column in values
            )
            yield pa.record_batch(
                [*batch.columns[1:], *list_columns],
                ["doc_id", "toxic", "draw", "terms", "counts"],
            )

    hashed = examples.select(
        "text", "doc_id", "toxic", F.xxhash64("text").alias("draw")
    )
    schema = "doc_id long, toxic double, draw long, terms array<int>, counts array<int>"
    table = hashed.mapInArrow(vectorise, schema).toArrow().sort_by("draw")
    term_ids, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    offsets = lengths_to_offsets(term_ids.value_lengths().to_numpy())
    return table, SparseVectors(
        term_ids.flatten().to_numpy(), counts.flatten().to_numpy(), offsets
    )


def _calibrate(
    counts: SparseVectors,
    toxic: np.ndarray,
    idf: np.ndarray,
    settings: TrainingSettings,
) -> np.ndarray:
    """Fit Platt scaling coefficients on out-of-fold votes. Feature selection also excludes the held-out fold."""
    fold_ids = np.arange(len(toxic)) % _NUM_FOLDS
    features = np.zeros((len(toxic), 3))
    for fold in range(_NUM_FOLDS):
        test_idx = np.flatnonzero(fold_ids == fold)
        train_idx = np.flatnonzero(fold_ids != fold)
        features[test_idx], _ = KnnClassifier.of(
            counts.take(train_idx), toxic[train_idx], idf, settings
        ).poll(counts.take(test_idx))
    # With few examples the prior dominates: a tied vote gives probability 0.5, and no votes means non-toxic.
    return fit_logistic(features, toxic, prior=np.array([-3.0, 6.0, 0.0, 0.0]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``), computing document frequencies over all of ``docs``.

    Labels that are null or have no matching document are ignored. Duplicate texts become one example with their mean
    label. With no examples, every text gets the same low score.
    """
    with Scratch(docs.sparkSession, "toxicity-examples") as scratch:
        sample = _sample_examples(docs, labels, settings.max_examples)
        examples, toxic_rate = scratch.materialise_measuring(sample, F.avg("toxic"))
        terms = _select_candidate_terms(examples, toxic_rate or 0.0, settings)
        table, counts = _count_example_terms(examples, terms)
    idf = _compute_idf(docs, terms)
    toxic = table["toxic"].to_numpy()
    classifier = KnnClassifier.of(counts, toxic, idf, settings)
    return ToxicityModel(
        terms,
        table["doc_id"].to_numpy(),
        classifier,
        _calibrate(counts, toxic, idf, settings),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its ``evidence`` to every row.

    The evidence lists the neighbours, nearest first, each with ``example_id``, ``cosine`` and ``toxic``; ties are
    broken by text hash. Null, empty or fully out-of-vocabulary text gets no evidence and the baseline score learned
    for such examples. Identical texts get the same score. Existing ``score`` and ``evidence`` columns are replaced.
    """

    @F.arrow_udf(
        "score double, evidence array<struct<example_id: long, cosine: double, toxic: double>>"
    )
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.score(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    result_col = unique_column_name(docs, "toxicity")
    scored = docs.withColumn(result_col, score("text"))
    return scored.withColumns(
        {field: F.col(result_col)[field] for field in ("score", "evidence")}
    ).drop(result_col)
