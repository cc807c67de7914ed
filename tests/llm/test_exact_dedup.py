from collections import Counter

import pytest
from pyspark.sql import functions as F

from lading.llm import queries
from lading.llm.exact_dedup import (
    PREFIX_CHARS,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from lading.llm.key_filter import KeyFilter
from tests.comparison import assert_matches_sql
from tests.llm.made_up_texts import CLASHING_NAMES, make_documents_df

LONG_TEXT = "x" * PREFIX_CHARS * 2000
ROWS = [
    (1, "Same text"),
    (2, "SAME TEXT"),
    (3, "same  text"),
    (4, "École"),
    (5, "école"),
    (6, None),
    (7, ""),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (10, LONG_TEXT + "A"),
    (11, "repeated"),
    (11, "repeated"),
    (None, "repeated"),
    (None, "nameless"),
]


@pytest.fixture
def docs(spark):
    return make_documents_df(spark, ROWS).withColumn("kept", F.lit("extra"))


def test_keeps_max_id_in_each_duplicate_group(docs):
    marked_df = mark_exact_duplicates(docs)
    assert marked_df.columns == [
        "doc_id",
        *CLASHING_NAMES,
        "kept",
        "keep_id",
        "group_size",
    ]
    actual = marked_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    unique_rows = [(n, n, 1, True) for n in (3, 4, 5, 9, None)]
    pair_rows = [
        (n, b, 2, n == b) for a, b in ((1, 2), (6, 7), (8, 10)) for n in (a, b)
    ]
    triplicate_rows = [(11, 11, 3, True), (11, 11, 3, False), (None, 11, 3, False)]
    assert Counter(map(tuple, actual)) == Counter(
        unique_rows + pair_rows + triplicate_rows
    )


def test_drops_duplicates_and_preserves_schema(docs):
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [2, 3, 4, 5, 7, 9, 10, 11, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_empty_result(docs):
    assert mark_exact_duplicates(docs.limit(0)).isEmpty()
    assert drop_exact_duplicates(docs.limit(0)).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, sample_tables):
    result_df = queries.exact_copies(spark, sample_tables)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result_df, queries.EXACT_COPIES_SQL, sample_tables)


@pytest.mark.parametrize("words, most_passing", [(1, 10_000), (2**12, 1_010)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    marked_df = KeyFilter(spark.range(1000), words).mark(spark.range(10_000), "passes")
    passing_ids = {row.id for row in marked_df.filter("passes").collect()}
    assert set(range(1000)) <= passing_ids and len(passing_ids) <= most_passing
