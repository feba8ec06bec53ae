"""Tests for the label model on simulated labelling functions and the quality scorer on unseen labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from baytally.llm import quality, queries
from baytally.llm.heuristics import LABELLING_FUNCTIONS, WordFeatures
from baytally.llm.label_model import BAD, GOOD, fit_label_model
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset


def junk(seed):
    tokens = words(Random(seed), 60)
    variants = [
        " ".join(word.upper() + "!!" for word in tokens),
        " | ".join(tokens),
        "### ".join(tokens),
        f"{tokens[0]} " * 60,
    ]
    return variants[seed % len(variants)]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random(100_000) < 0.7, GOOD, BAD)[:, None]
    votes = np.where(
        rng.random((100_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((100_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracies] * 2, abs=0.02
    )


def test_repetitions_are_counted_within_each_text():
    features = WordFeatures(pa.array(["a b a b a b b", None, "b a"])).traits
    expected = {
        "stutter": [6],
        "repeated_word": [2, 3, 4, 5, 6],
        "repeated_pair": [3, 4, 5],
        "repeated_phrase": [5],
    }
    assert {
        name: np.flatnonzero(features[name]).tolist() for name in expected
    } == expected


def test_labelling_functions_accept_prose_overlap_on_junk_and_abstain_on_short_text():
    votes = WordFeatures(
        pa.array([prose(1), "Too short.", *map(junk, range(4))])
    ).votes()
    assert votes[:2].tolist() == [
        [GOOD] * len(LABELLING_FUNCTIONS),
        [0] * len(LABELLING_FUNCTIONS),
    ]
    assert (votes[2:] == BAD).sum(axis=1).min() >= 3


def test_rejects_unseen_junk_and_scores_edge_case_rows(spark):
    training_df = documents(
        spark, [*map(prose, range(300)), *map(junk, range(60)), None, ""]
    )
    model = quality.fit_quality(
        with_conflicting_columns(training_df, "draw votes"), max_examples=200
    )
    good_rows = [
        (1, prose(900)),
        (1, prose(900)),
        (None, "A short one."),
        (2, prose(901, 3000)),
    ]
    bad_rows = [
        (3, None),
        (4, " "),
        (5, prose(902) + junk(904) * 8000),
        *((seed, junk(seed)) for seed in range(900, 904)),
    ]
    docs_df = with_conflicting_columns(documents(spark, good_rows + bad_rows), "score")
    assert collect_multiset(
        quality.filter_by_quality(docs_df, model), "doc_id", "score"
    ) == {(1, "mine"): 2, (None, "mine"): 1, (2, "mine"): 1}
    scores = collect_by_id(quality.score_quality(docs_df, model))
    assert scores[3].score == scores[4].score == 0


@pytest.mark.parametrize(
    ("texts", "kept"), [([], 0), ([None], 0), ([prose(1)], 1), ([prose(1)] * 50, 50)]
)
def test_fits_corpus_without_junk(spark, texts, kept):
    docs_df = documents(spark, texts)
    assert (
        quality.filter_by_quality(docs_df, quality.fit_quality(docs_df)).count() == kept
    )


def test_query_agrees_with_manual_labels(spark, sample_dir):
    labelled_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(labelled_df, "quality", "keep")
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )
