import math

import numpy as np
import pytest

from moodmill.llm import jobs, neighbours
from moodmill.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.llm.corpus import make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def random_rows(count, dim):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, dim)) * rng.lognormal(size=(count, 1))
    return list(enumerate(vectors.tolist()))


def brute_force_knn(queries, candidates, k):
    def get_distinct_valid_rows(rows):
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector and any(vector)
            if all(value is not None and math.isfinite(value) for value in vector)
        }

    result = []
    valid_candidates = get_distinct_valid_rows(candidates)
    for query_id, query in get_distinct_valid_rows(queries):
        eligible = [
            row
            for row in valid_candidates
            if row[0] != query_id and len(row[1]) == len(query)
        ]
        scores = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in eligible
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(result)


@pytest.mark.parametrize("block_bytes", [8 << 20, 5_000])
def test_handles_edge_case_vectors_and_ties(spark, block_bytes):
    rows = [
        *random_rows(100, 4),
        *((vec_id, [5.0, 5.0, 5.0, 5.0]) for vec_id in range(160, 100, -1)),
        *[(200, [9.0, 0.0, 0.0, 1e-9])] * 2,
        (200, [-9.0, 1.0, 1.0, 1.0]),
        (None, [99.0] * 4),
        *enumerate([None, [], [0.0] * 4, [1.0, None, 1.0, 1.0]], 300),
        *enumerate([[math.nan, 1.0, 1.0, 1.0], [-math.inf, 1.0, 1.0, 1.0]], 310),
        *enumerate([[1.0, 2.0], [-3.0, 1e-30], [7.0]], 320),
    ]
    vectors_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS block", "3 AS score"
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df, 5, block_bytes=block_bytes
    ).collect()
    assert sorted(actual) == brute_force_knn(rows, rows, 5)


def test_single_block_batches_process_each_query_once(spark, monkeypatch):
    batches = []
    original_search = neighbours._search_wave

    def search_spy(queries, batch, *args):
        batches.append(batch)
        return original_search(queries, batch, *args)

    monkeypatch.setattr(neighbours, "_search_wave", search_spy)
    monkeypatch.setattr(neighbours, "_MEETINGS_PER_CORE", 0.001)
    rows = random_rows(100, 4)
    vectors_df = make_df(spark, rows, SCHEMA)
    actual = nearest_neighbours(vectors_df, vectors_df, 5, block_bytes=5_000).collect()
    assert sorted(actual) == brute_force_knn(rows, rows, 5) and batches == [
        (0,),
        (1,),
        (2,),
    ]


def test_pruning_across_tiles_preserves_recall(spark):
    rows = random_rows(5_000, 24)
    result_df = nearest_neighbours(
        make_df(spark, rows[:10], SCHEMA), make_df(spark, rows, SCHEMA)
    )
    assert sorted(result_df.collect()) == brute_force_knn(rows[:10], rows, 20)


@pytest.mark.parametrize("width", [1, 64, 2_000])
def test_dot_product_bounds_are_valid_and_tight(width):
    ids, vectors = map(np.array, zip(*random_rows(50, width)))
    quantised = QuantisedVectors.of(ids, vectors)
    lower, upper = quantised.product_bounds(quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()
    assert (upper - lower < 0.05 * np.outer(quantised.norms, quantised.norms)).all()


def test_empty_tables(spark):
    vectors_df = make_df(spark, random_rows(3, 2), SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert nearest_neighbours(vectors_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, vectors_df).collect() == []


def test_job_has_full_recall(spark, sample, sample_rows):
    rows = [(row["vec_id"], row["embedding"]) for row in sample_rows("embeddings")]
    expected = brute_force_knn([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert sorted(jobs.embedding_neighbours(spark, sample.folder).collect()) == expected
