from random import Random

import numpy as np
import pytest

from lading.llm import queries
from lading.llm.hamming_search import MultiIndex, find_nearest_neighbours, sign_code
from tests.comparison import assert_matches_sql


def brute_force_top_k(query_rows, corpus_rows, k):
    query_rows, corpus_rows = (
        {r for r in rows if r[0] is not None and r[1]}
        for rows in (query_rows, corpus_rows)
    )
    for query_id, code in query_rows:
        candidates = [
            r for r in corpus_rows - {(query_id, code)} if len(r[1]) == len(code)
        ]
        scored = [
            ((int.from_bytes(code) ^ int.from_bytes(c)).bit_count(), n)
            for n, c in candidates
        ]
        for rank, (distance, neighbour_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, neighbour_id, distance


def create_codes_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, code binary").selectExpr(
        "*", "'extra' AS key"
    )


@pytest.mark.parametrize(
    "count, width, k", [(1, 1, 3), (40, 1, 50), (5000, 8, 10), (300, 19, 4)]
)
def test_multi_index_returns_exact_nearest_neighbours(count, width, k):
    rng = np.random.default_rng(count)
    codes, query_codes = (
        rng.integers(0, 256, (n, width), np.uint8) for n in (count, 60)
    )
    distances, positions = MultiIndex(codes).search(query_codes, k)
    pairwise_distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    assert (positions == pairwise_distances.argsort(axis=1, kind="stable")[:, :k]).all()
    assert (distances == np.sort(pairwise_distances, axis=1)[:, :k]).all()


@pytest.mark.parametrize("shard_rows", [70, 10_000])
def test_sharded_search_matches_brute_force_on_edge_case_rows(spark, shard_rows):
    rng = Random(8)
    rows = [(n, b"same" if n % 3 == 0 else rng.randbytes(4)) for n in range(300)]
    rows = (
        [(None, b"same"), (900, None), (901, b""), (902, b"ab"), (903, b"ac")]
        + rows
        + rows[:9]
    )
    query_rows = rows[:25] + rows[:7] + [(904, b"width")]
    result_df = find_nearest_neighbours(
        create_codes_df(spark, query_rows),
        create_codes_df(spark, rows),
        5,
        shard_rows=shard_rows,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(query_rows, rows, 5)
    )


def test_empty_corpus_or_queries_return_empty_result(spark):
    codes_df = create_codes_df(spark, [(1, b"a")])
    empty_df = create_codes_df(spark, [])
    assert (
        find_nearest_neighbours(codes_df, empty_df, 3).collect()
        == find_nearest_neighbours(empty_df, codes_df, 3).collect()
        == []
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, 2.0, 0.5], [], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    codes = [code for (code,) in vectors_df.select(sign_code("vector")).collect()]
    assert codes == [b"\x87\x80", b"", None]


def test_query_has_full_recall(spark, large_tables):
    result_df = queries.nearest_sign_codes(spark, large_tables)
    assert_matches_sql(result_df, queries.NEAREST_SIGN_CODES_SQL, large_tables)
