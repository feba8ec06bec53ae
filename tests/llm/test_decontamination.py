"""Tests for sliding-window SimHash and benchmark matching, checked against brute-force reference implementations."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from baytally.llm import queries, simhash
from baytally.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.llm.corpus import documents, prose, with_conflicting_columns, words
from tests.support import collect_multiset

RNG = Random(5)
ITEMS = [
    words(RNG, length) for length in (6, 9, 10, 13, 14, 17, 18, 23, 24, 29, 30, 60, 300)
]


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(texts, items, settings):
    def get_shingles(tokens):
        return set(zip(*(tokens[offset:] for offset in range(settings.shingle_words))))

    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )

    def sum_idf(shingles):
        return sum(
            round(1000 * math.log1p(len(items) / item_frequency[shingle]))
            for shingle in shingles
        )

    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        for doc_id, text in enumerate(texts):
            scores = [
                sum_idf(item_shingles & get_shingles(text[start : start + len(item)]))
                for start in range(len(text))
            ]
            if max(scores) / sum_idf(item_shingles) >= settings.min_similarity:
                yield doc_id, item_id, scores.index(max(scores)), max(scores) / sum_idf(
                    item_shingles
                )


def assert_matches_brute_force(spark, texts, items, settings=MatchSettings()):
    expected = Counter(brute_force_matches(texts, items, settings))
    actual = find_benchmark_matches(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, map(" ".join, items)),
        settings,
    )
    actual = collect_multiset(actual, "doc_id", "item_id", "start", "similarity")
    assert len(expected) > len(texts) / 4
    assert actual == expected, f"found {len(actual)} of {len(expected)}"


def test_fingerprint_is_bitwise_majority_of_window_word_hashes(spark):
    widths = [1, 3, 7, 11, 15, 23, 31]
    words_df = spark.range(1).select(F.lit(words(Random(1), 40)).alias("words"))
    hashes = words_df.select(
        F.transform("words", lambda word: F.xxhash64(word))
    ).first()[0]
    fingerprints_df = simhash.with_fingerprints(
        words_df.withColumn("position", F.explode(F.lit(list(range(40))))), widths
    )

    def bitwise_majority(window):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > len(window)
        )

    assert {
        (row.position, row.width): row.fingerprint % 2**64
        for row in fingerprints_df.collect()
    } == {
        (start, width): bitwise_majority(hashes[start : start + width])
        for width in widths
        for start in range(41 - width)
    }


def test_fingerprint_is_independent_of_insertion_position(spark):
    item = words(Random(2), 14)
    rows = [
        ([*item[:position], "inserted", *item[position:]], 0) for position in range(15)
    ]
    fingerprints_df = simhash.with_fingerprints(
        spark.createDataFrame(rows, "words array<string>, position int"), [15]
    )
    assert list(collect_multiset(fingerprints_df, "fingerprint").values()) == [15]


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(spark, radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in fingerprints
    ]

    def to_df(values):
        rows = [(i, 11, value - 2**63) for i, value in enumerate(values)]
        return spark.createDataFrame(rows, "number int, width int, fingerprint long")

    matches_df = simhash.with_block_keys(to_df(neighbours)).join(
        simhash.build_hamming_index(to_df(fingerprints), radius), ["key", "number"]
    )
    assert matches_df.select("number").distinct().count() == 300


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(radius=0, index_rows=1500)]
)
def test_matches_items_of_any_length_at_every_alignment(spark, matching):
    rng, texts, expected = Random(6), [], set()
    for item_id, item in enumerate(ITEMS):
        for prefix_len, suffix_len in ((0, 0), (1, 9), (2, 0), (3, 1), (40, 40)):
            expected.add((len(texts), item_id, prefix_len, 1.0))
            texts.append(
                " ".join(
                    [
                        *words(rng, prefix_len),
                        ",\n ".join(item).title(),
                        *words(rng, suffix_len),
                    ]
                )
            )
    texts += [prose(seed, 500) for seed in range(100, 130)]
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, list(map(" ".join, ITEMS))), matching
    )
    assert (
        collect_multiset(matches_df, "doc_id", "item_id", "start", "similarity").keys()
        == expected
    )


def test_matches_edited_items_but_not_shuffled_items_or_short_quotes(spark):
    rng = Random(7)
    items = [words(rng, 40) for _ in range(30)]
    edit_positions = [set(rng.sample(range(40), 2)) for _ in items]
    edited_texts = [
        ["changed" if i in positions else word for i, word in enumerate(item)]
        for item, positions in zip(items, edit_positions)
    ]
    clean_texts = [
        *(rng.sample(item, 40) for item in items),
        *(item[:15] + words(rng, 40) for item in items),
    ]
    docs = documents(spark, map(" ".join, edited_texts + clean_texts))
    matches_df = find_benchmark_matches(
        docs, benchmark(spark, list(map(" ".join, items)))
    )
    assert collect_multiset(matches_df, "doc_id", "item_id") == {
        (i, i): 1 for i in range(30)
    }


@pytest.mark.parametrize(
    "dropped, added", [(0, 1), (1, 0), (1, 1)], ids=["inserted", "deleted", "replaced"]
)
def test_matches_short_items_with_one_edit_at_every_alignment(spark, dropped, added):
    # The items and their corrupted copies are synthetic test data.
    rng = Random(8)
    items = [words(rng, length) for length in range(14, 31)]
    variants = [
        item[:i] + ["changed"] * added + item[i + dropped :]
        for item in items
        for i in range(len(item))
    ]
    texts = [
        words(rng, prefix_len) + variant + words(rng, 5)
        for variant in variants
        for prefix_len in range(4)
    ]
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(shingle_words=2, min_similarity=0.75)]
)
def test_matches_heavily_edited_and_repetitive_items_that_meet_similarity_threshold(
    spark, matching
):
    # The items and their corrupted copies are synthetic test data.
    rng, texts = Random(9), []
    items = [
        *ITEMS[:-1],
        ["the"] * 8,
        words(rng, 5) * 4,
        rng.choices(["the", "of", "a"], k=25),
    ]
    for item in items * 20:
        text = words(rng, rng.randrange(70))
        for _ in range(rng.randint(1, 2)):
            variant = list(item)
            for _ in range(rng.randint(1, 1 + len(item) // 6)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randrange(3)] = words(
                    rng, rng.randrange(3)
                )
            text += variant + words(rng, rng.randrange(4))
        texts.append(text)
    assert_matches_brute_force(spark, texts, items, matching)


def test_downweights_phrases_common_to_all_items(spark):
    common_prefix = (
        "which one of the following statements about the passage above is true".split()
    )
    items = [
        common_prefix + [f"answer{item_id}x{position}" for position in range(6)]
        for item_id in range(10)
    ]
    texts = [" ".join(common_prefix + ["no"] * 6), " ".join(items[4][:-1] + ["no"])]
    (match,) = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, list(map(" ".join, items)))
    ).collect()
    prefix_weight = 10 * math.log(2)
    unique_weight = math.log(11)
    assert (match.doc_id, match.item_id) == (1, 4)
    assert match.similarity == pytest.approx(
        (prefix_weight + 5 * unique_weight) / (prefix_weight + 6 * unique_weight),
        abs=1e-3,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = " ".join(ITEMS[7])
    benchmark_df = benchmark(
        spark, [(1, None), (2, ""), (3, "of the"), (8, item), (7, item), (7, item)]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, item),
        (None, "clean"),
        (4, f"{prose(1, 200_000)} {item}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "words item key start width text_key picked_key"
    )
    assert collect_multiset(
        flag_contaminated(docs, with_conflicting_columns(benchmark_df, "words item"))
    ) == {
        **{(doc_id, False, 0, None, None, None): 1 for doc_id in (1, 2, None)},
        (3, True, 2, 7, 0, 1.0): 2,
        (None, True, 2, 7, 0, 1.0): 1,
        (4, True, 2, 7, 200_000, 1.0): 1,
    }
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_multiset(
        clean_df, "doc_id", "text"
    ).keys() == {(1, None), (2, ""), (None, "clean")}


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(documents(spark, ["a text"]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, [prose(1)])).collect()
        == []
    )


def test_contamination_query_flags_documents_with_verbatim_items(spark, sample_dir):
    def read_normalised_texts(table_name):
        normalised_text = F.regexp_replace(
            F.lower(F.concat(F.lit(" "), "text", F.lit(" "))), r"[^\p{L}\p{N}]+", " "
        )
        df = queries.read_table(spark, sample_dir, table_name)
        return dict(df.select(df.columns[0], normalised_text).collect())

    items = read_normalised_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalised_texts("documents").items()
    }
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert dict(
        result_df.select("doc_id", "contaminated").collect()
    ) == expected and any(expected.values())
