import math
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal
from tests.llm.corpus import run_corpus_sql, add_conflicting_columns
from tillhouse.definitions import load_sql_definition
from tillhouse.errors import ConfigurationError
from tillhouse.llm import queries
from tillhouse.llm.search import quantize, top_k
from tillhouse.runtime import create_small_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("spread", "bins"), [(2, 3), (300, 64), (10**8, 1 << 20)])
def test_tiled_top_k_with_refinement_matches_brute_force(spark, spread, bins):
    rng = random.Random(spread)
    # Every third vector is identical, so most ranks depend on tie-breaking.
    rows = [
        (
            n,
            (
                [spread] * 4
                if n % 3 == 0
                else [rng.randint(-spread, spread) for _ in range(4)]
            ),
        )
        for n in range(200)
    ]
    vectors_df = create_small_df(spark, rows, VECTORS_SCHEMA)
    result = top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 7, bins=bins, block_rows=32
    )
    assert sorted(result.collect()) == brute_force_top_k(rows[::4], rows, 7)


def test_top_k_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(-5, [1, 2]), (0, []), (1, [3]), (2, [0, 0]), (3, [-1, -1, 9])]
    invalid_rows = [(None, [9, 9]), (4, None), (5, [1, None]), (1, [3]), (2, [7, 7])]
    vectors_df = add_conflicting_columns(
        create_small_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA),
        "low",
        "rank",
        "score",
        "row",
    )
    assert sorted(top_k(vectors_df, vectors_df, 10).collect()) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_top_k_returns_no_rows_for_empty_inputs_or_self_matches(spark):
    single_row_df = create_small_df(spark, [(1, [1])], VECTORS_SCHEMA)
    for queries_df, candidates_df in [
        (single_row_df, single_row_df),
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
    ]:
        assert top_k(queries_df, candidates_df, 5).collect() == []


def test_top_k_raises_when_scores_could_overflow(spark):
    large_values_df = create_small_df(
        spark, [(1, [1 << 40]), (2, [1 << 40])], VECTORS_SCHEMA
    )
    with pytest.raises(ConfigurationError):
        top_k(large_values_df, large_values_df, 1)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    quantized_df = create_small_df(
        spark, zip(vectors), "embedding array<float>"
    ).select(quantize(F.col("embedding"), 256))
    assert [row[0] for row in quantized_df.collect()] == [[128, -1], [], *[None] * 5]


def test_nearest_vectors_match_sql_on_sample_embeddings(spark, sample_data):
    expected = run_corpus_sql(load_sql_definition("llm/nearest_vectors"), sample_data)
    assert_tables_equal(queries.nearest_vectors(spark, sample_data).toArrow(), expected)
