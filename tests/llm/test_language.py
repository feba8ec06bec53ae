"""Tests for rank-order n-gram language identification against a pure-Python reference and held-out data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from baytally.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset

TRAINING_ROWS = [
    (lang, prose(seed, lang=lang)) for lang in SYLLABLES for seed in range(10)
]


def top_ngrams(texts, size):
    padded = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*TRAINING_ROWS, (None, prose(99)), ("en", None), ("xx", "123")]
    return language.fit_profiles(
        with_conflicting_columns(
            spark.createDataFrame(rows, ["lang", "text"]), "ngram rank"
        ),
        size=200,
    )


@pytest.mark.parametrize("step", [1 << 20, 7])
def test_score_is_derived_from_out_of_place_distance(
    spark, profiles, monkeypatch, step
):
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", step)
    texts = [
        prose(50, lang="de"),
        prose(51, 5, "es"),
        f"{prose(52)} 42 {prose(53, lang='es')}",
        "a",
    ]
    reference_profiles = {
        lang: top_ngrams([text for label, text in TRAINING_ROWS if label == lang], 200)
        for lang in sorted(SYLLABLES)
    }
    predictions = collect_by_id(
        language.identify_languages(documents(spark, texts), profiles, text_ngrams=60)
    )
    for doc_id, text in enumerate(texts):
        doc_ngrams = top_ngrams([text], 60)
        distances = {
            lang: sum(
                abs(profile.index(ngram) - rank) if ngram in profile else 200
                for rank, ngram in enumerate(doc_ngrams)
            )
            for lang, profile in reference_profiles.items()
        }
        expected_lang = min(distances, key=distances.get)
        assert predictions[doc_id].lang_pred == expected_lang
        assert predictions[doc_id].score == pytest.approx(
            1 - distances[expected_lang] / (200 * len(doc_ngrams))
        )


def test_assigns_languages_to_edge_case_rows(spark, profiles):
    mostly_german = prose(1, 2000) + prose(2, 300_000, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "漢字"),
        (5, mostly_german),
        (None, prose(3)),
        (None, prose(3)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score lang_pred language"
    )
    predictions = collect_by_id(language.identify_languages(docs_df, profiles))
    assert [predictions[doc_id].lang_pred for doc_id in (1, 2, 3, 4, 5, None)] == [
        "und",
        "und",
        "und",
        "de",
        "de",
        "en",
    ]
    assert {predictions[doc_id].score for doc_id in (1, 2, 3, 4)} == {
        0
    } and predictions[5].language == "mine"
    assert collect_multiset(
        language.keep_known_languages(docs_df, profiles), "doc_id", "score"
    ) == {(5, "mine"): 1, (None, "mine"): 2}


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_df = documents(spark, []).withColumn("lang", F.lit("en"))
    profiles = language.fit_profiles(empty_df)
    assert language.identify_languages(empty_df, profiles).collect() == []
    assert (
        language.identify_languages(documents(spark, ["text"]), profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert collect_multiset(
        language.keep_known_languages(documents(spark, ["text", "1", None]), profiles)
    ) == {(0, "text"): 1}


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
