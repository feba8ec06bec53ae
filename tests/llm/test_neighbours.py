"""Tests for vantage-point tree nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from baytally.llm import neighbours, queries
from baytally.llm.vantage_tree import VantageTree
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def nearest(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def of_many_lengths(rng):
    return rng.normal(size=(1500, 4)) * rng.lognormal(size=(1500, 1))


def with_many_ties(rng):
    return rng.integers(1, 4, size=(1500, 5)) * rng.choice([-1.0, 1.0], size=(1500, 5))


def with_a_third_equal(rng):
    vectors = rng.normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize("make", [of_many_lengths, with_many_ties, with_a_third_equal])
def test_search_without_relaxation_is_exact_across_shards_and_blocks(spark, make):
    vectors = make(np.random.default_rng(1))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    forest = neighbours.build_forest(
        vectors_df, shard_values=vectors.size // 3, leaf_size=8
    )
    neighbours_df = neighbours.search(
        forest,
        vectors_df.filter("vec_id % 20 = 0"),
        k=7,
        block_values=vectors.size // 40,
    )
    assert forest.shards > 2 and sorted(map(tuple, neighbours_df.collect())) == nearest(
        vectors, range(0, 1500, 20), 7
    )


def test_relaxed_search_respects_approximation_bound():
    points = np.random.default_rng(2).normal(size=(4200, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_points, points = points[:200], points[200:]
    tree = VantageTree.build(np.arange(4000), points, 8)
    distances = np.sqrt(2 - 2 * query_points @ points.T)
    kth_distances = {}
    for relaxation in (1, 3):
        query_indices, ids, _ = tree.search(query_points, 10, relaxation)
        remaining_distances = distances.copy()
        remaining_distances[query_indices, ids] = np.inf
        kth_distances[relaxation] = (
            distances[query_indices, ids].reshape(200, 10).max(axis=1)
        )
        assert np.all(
            remaining_distances.min(axis=1) * relaxation >= kth_distances[relaxation]
        )
    assert np.any(kth_distances[3] > kth_distances[1])


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), *valid_rows]
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "shard block dimension rank score"
    )
    assert sorted(
        map(
            tuple,
            neighbours.search(
                neighbours.build_forest(vectors_df), vectors_df, k=5
            ).collect(),
        )
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert (
        neighbours.search(
            neighbours.build_forest(empty_df), single_row_df, k=3
        ).collect()
        == []
    )
    assert (
        neighbours.search(
            neighbours.build_forest(single_row_df), empty_df, k=3
        ).collect()
        == []
    )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    ground_truth = nearest(vectors, range(0, len(vectors), 20), 20)
    exact_df = spark.createDataFrame(
        ground_truth, ["query_id", "rank", "vec_id", "score"]
    )
    neighbours_df = queries.nearest_vectors(spark, str(data_root / "sf0.1"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours.compute_recall(neighbours_df, exact_df) >= 0.9
    assert neighbours.compute_recall(exact_df.filter("rank <= 5"), exact_df) == 0.25


def with_one_long(rng):
    vectors = rng.normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 2
    return vectors


def with_unequal_norms(rng):
    return rng.normal(size=(2000, 64)) * rng.lognormal(sigma=0.3, size=(2000, 1))


@pytest.mark.parametrize("make", [with_one_long, with_unequal_norms])
def test_query_has_full_recall_with_unequal_norms(spark, tmp_path, make):
    vectors = make(np.random.default_rng(3))
    table(spark, enumerate(vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    exact_df = spark.createDataFrame(
        nearest(vectors, range(0, 2000, 20), 20),
        ["query_id", "rank", "vec_id", "score"],
    )
    assert (
        neighbours.compute_recall(
            queries.nearest_vectors(spark, str(tmp_path)), exact_df
        )
        == 1
    )
