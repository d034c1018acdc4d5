"""Tests comparing the Voronoi join with a brute-force k-NN search."""

import math
from dataclasses import replace

import duckdb
import numpy as np
import pytest

from ebbline.llm import jobs
from ebbline.llm.knn import PartitionConfig, VoronoiJoin, top_k_inner_product
from tests.llm.support import save, add_clashing_columns
from tests.support import assert_results_equal, create_df

SMALL_LAYOUT = PartitionConfig(max_pivots=30, group_queries=12, shard_rows=400)


def create_vectors_df(spark, rows, kind: str = "bigint"):
    return create_df(spark, rows, f"vec_id long, vector array<{kind}>")


def search(spark, queries, data, k: int = 5, kind: str = "bigint"):
    input_dfs = (
        add_clashing_columns(create_vectors_df(spark, rows, kind))
        for rows in (queries, data)
    )
    return top_k_inner_product(*input_dfs, k, SMALL_LAYOUT)


def brute_force_knn(queries, data, k: int = 5) -> list[dict]:
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        neighbors += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return neighbors


def make_clustered_vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    points = 1000 * np.eye(8)[rng.integers(8, size=1000)] + rng.normal(0, 15, (1000, 8))
    return list(enumerate(points.astype(int).tolist()))


def test_bounds_prune_distant_clusters_without_changing_results(spark):
    data = make_clustered_vectors()
    queries = data[::10]
    assert_results_equal(search(spark, queries, data), brute_force_knn(queries, data))
    join = VoronoiJoin(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, data),
        5,
        SMALL_LAYOUT,
    )
    num_groups = join.grouped_queries().select("group").distinct().count()
    assert num_groups > 5 and join.replicas().count() < 0.4 * num_groups * len(data)


def test_queries_are_replicated_only_to_their_group_shards(spark):
    data = make_clustered_vectors()
    config = replace(SMALL_LAYOUT, shard_rows=50)
    queries = data[::10]
    total_shards = len(data) // config.shard_rows
    join = VoronoiJoin(
        create_vectors_df(spark, queries), create_vectors_df(spark, data), 5, config
    )
    assert (
        2 * len(queries)
        < join.query_copies().count()
        < 0.4 * total_shards * len(queries)
    )


def test_handles_mixed_norms_ties_and_skew(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (600, 3)) * rng.integers(0, 30, (600, 1))
    points[::3] = [80, 1, -7]
    data = list(enumerate(points.tolist()))
    data += [(700, []), (701, [500]), (702, [1, 1, 1, 900]), *[(703, [0, 400, 0])] * 9]
    queries = data[:600:7] + data[600:604]
    assert_results_equal(
        search(spark, queries + queries[:3], data, 7), brute_force_knn(queries, data, 7)
    )


def test_handles_floating_point_vectors(spark):
    data = list(enumerate(np.random.default_rng(3).normal(size=(300, 2)).tolist()))
    assert_results_equal(
        search(spark, data[:40], data, kind="double"), brute_force_knn(data[:40], data)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    queries = [(0, [2**31, 1])]
    data = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**62, 0])]
    neighbors = search(spark, queries, data).orderBy("rank").collect()
    assert [row[2:] for row in neighbors] == [
        (3, 2**63 - 1),
        (2, 2**62 + 2),
        (1, 2**62 + 1),
    ]


@pytest.mark.parametrize(
    "queries, data", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [0])],) * 2]
)
def test_returns_no_rows_without_candidate_pairs(spark, queries, data):
    assert search(spark, queries, data).collect() == []


def test_job_filters_out_invalid_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (-50, [0.25, 0.0]), (None, [9.0, 9.0])]
    rows += [
        (50, None),
        (100, [None, 1.0]),
        (2, [math.nan, 1.0]),
        (3, [-math.inf, 1.0]),
    ]
    valid_vectors = [(0, [128, -1]), (-50, [64, 0]), (1, [256, 256])]
    result_df = jobs.nearest_embeddings(
        spark, save(spark, tmp_path, rows, "embeddings")
    )
    assert_results_equal(result_df, brute_force_knn(valid_vectors[:2], valid_vectors))


@pytest.mark.sample
def test_job_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'")
    expected = connection.sql(jobs.NEAREST_EMBEDDINGS_SQL).to_arrow_table().to_pylist()
    assert_results_equal(jobs.nearest_embeddings(spark, sample), expected)
