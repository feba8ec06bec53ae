"""Tests for the block-max index against dense dot products, and for toxicity scoring on held-out data."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from baytally.llm import queries
from baytally.llm.batches import SparseVectors, lengths_to_offsets
from baytally.llm.block_max import BlockMaxIndex
from baytally.llm.toxicity import TrainingSettings, fit_toxicity, score_toxicity
from tests.llm.corpus import collect_by_id, documents, prose, with_conflicting_columns

# These words are too short to produce stems, so each maps to exactly one term.
INSULTS = ("zog", "yuk", "wib")


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@settings(deadline=None)
@given(
    st.integers(1, 300), st.integers(1, 20), st.integers(1, 16), st.integers(0, 2**32)
)
def test_index_returns_exact_top_k_dot_products_with_ties(
    num_examples, k, block_size, seed
):
    rng = np.random.default_rng(seed)
    dense = (
        rng.integers(1, 5, (num_examples + 1, 25))
        / 4
        * (rng.random((num_examples + 1, 25)) < 0.2)
    )
    query, dense = dense[0], dense[1:]
    vectors = SparseVectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
    )
    top_indices, scores = BlockMaxIndex.build(vectors, 25, block_size).nearest(
        np.flatnonzero(query), query[query > 0], k
    )
    dot_products = dense @ query
    expected = [
        index
        for index in np.argsort(-dot_products, kind="stable")[:k]
        if dot_products[index] > 0
    ]
    assert (top_indices.tolist(), scores.tolist()) == (
        expected,
        dot_products[expected].tolist(),
    )


@pytest.fixture(scope="module")
def texts():
    """Return 200 texts to label (every fifth is toxic), plus 60 that raise one insult's document frequency."""
    rng = Random(1)
    suffixes = [
        " ".join(rng.choices(INSULTS, k=rng.randint(1, 5))) * (doc_id % 5 == 0)
        for doc_id in range(200)
    ]
    return [f"{prose(doc_id)} {suffix}" for doc_id, suffix in enumerate(suffixes)] + [
        "zog"
    ] * 60


@pytest.fixture(scope="module")
def model(spark, texts):
    rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    dirty_labels_df = with_conflicting_columns(
        labels(spark, [*rows, *rows[:9], (None, 1), (201, None), (999, 1)]), "text draw"
    )
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts), "toxic draw"),
        dirty_labels_df,
        TrainingSettings(min_significance=30),
    )


def test_evidence_lists_nearest_examples_by_corpus_wide_tf_idf(spark, texts, model):
    query = "Zog, zog and YUK!"
    counts = np.array(
        [[text.lower().count(insult) for insult in INSULTS] for text in [*texts, query]]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(counts[:-1], axis=0)))
    weights = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
    cosines = weights[:200] @ weights[-1]

    evidence = score_toxicity(documents(spark, [query]), model).first().evidence
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        sorted(cosines, reverse=True)[:15]
    )
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        [cosines[neighbour.example_id] for neighbour in evidence]
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(900)),
        (3, prose(900)),
        (None, "wib"),
        (4, prose(901, 400_000) + " yuk"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score evidence toxicity"),
        model,
    )
    predictions = collect_by_id(scored_df)
    assert (
        scored_df.count() == 6
        and predictions[1].toxicity == "mine"
        and predictions[1].evidence == []
    )
    assert predictions[1].score == predictions[2].score == predictions[3].score < 0.05
    assert min(predictions[None].score, predictions[4].score) > 0.9


@pytest.mark.parametrize("rows", [[], [(0, 0)], [(0, 0), (0, 1), (1, 1)]])
def test_insufficient_labels_produce_constant_score(spark, rows):
    docs_df = documents(spark, [prose(1), None, "zog"])
    scores = {
        row.score
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, labels(spark, rows))
        ).collect()
    }
    assert len(scores) == 1 and 0 < scores.pop() < 1


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, labels(spark, [(0, 1)]))
        ).collect()
        == []
    )


def test_training_sample_is_capped_at_max_examples(spark, texts):
    labels_df = labels(spark, ((doc_id, 0) for doc_id in range(200)))
    assert (
        len(
            fit_toxicity(
                documents(spark, texts), labels_df, TrainingSettings(max_examples=20)
            ).example_ids
        )
        == 20
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    recall, precision, mean_score, toxic_rate = labelled_df.agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))),
        F.avg(F.when(F.col("predicted") == 1, F.col("toxic"))),
        F.avg("score"),
        F.avg("toxic"),
    ).first()
    assert (
        recall > 0.85
        and precision > 0.9
        and mean_score == pytest.approx(toxic_rate, abs=0.02)
    )
