"""Tests that compare approximate query results with exact results."""

import math
import random

import pytest

from lading.operators import dependencies
from lading.operators.dependencies import measure_dependencies, propose_entities
from lading.queries import profiles
from lading.queries.customers import customer_reach_approx
from lading.queries.shared_sql import with_line_ctes
from lading.schema import REAL, SOURCE_TYPES
from tests.comparison import connect


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(folder):
    with connect(folder) as conn:
        yield lambda sql: conn.sql(sql).fetchall()


def is_within_tolerance(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def test_approx_percentiles_are_within_rank_tolerance(spark, folder, exact):
    summary = profiles.describe_approx(spark, folder).collect()
    assert len(summary) == 27
    for name, count, min_value, *percentiles, max_value in summary:
        finite_sql = (
            f"SELECT {name}::DOUBLE v FROM order_lines WHERE isfinite(v) ORDER BY v"
        )
        values = [value for (value,) in exact(finite_sql)]
        assert count == len(values)
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), percentiles):
            lower = (quantile - 0.001) * count - 1
            upper = (quantile + 0.001) * count + 1
            assert estimate in (
                values[max(math.ceil(lower), 1) - 1 : math.floor(upper)] or [None]
            )


def test_distinct_counts(spark, folder, exact):
    estimates = profiles.distinct_counts_approx(spark, folder).collect()
    assert sorted(row.column_name for row in estimates) == sorted(SOURCE_TYPES)
    for name, non_null_count, estimate in estimates:
        predicate = (
            f"NOT isnan({name})"
            if SOURCE_TYPES[name] == REAL
            else f"{name} IS NOT NULL"
        )
        count_sql = f"SELECT count(*), count(DISTINCT {name}) FROM order_lines WHERE {predicate}"
        [(count, distinct_count)] = exact(count_sql)
        assert non_null_count == count and is_within_tolerance(estimate, distinct_count)
        assert min(count, 1) <= estimate <= count


def test_frequent_values(spark, folder, exact):
    rows = profiles.frequent_values_approx(spark, folder).collect()
    estimates = {(name, value): count for name, value, count in rows}
    [(line_count,)] = exact("SELECT count(*) FROM order_lines")
    counts = exact("""
        SELECT name, value, count(*) FROM (
            UNPIVOT (
                SELECT customer_id::VARCHAR customer_id, product_card_id::VARCHAR product_card_id,
                    order_id::VARCHAR order_id, order_country, order_city, customer_zipcode
                FROM order_lines)
            ON COLUMNS(*))
        GROUP BY ALL""")
    expected = {(name, value): count for name, value, count in counts}
    assert {
        key for key, count in expected.items() if count >= 0.01 * line_count
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            expected[key] >= 0.005 * line_count
            and abs(estimate - expected[key]) <= 0.005 * line_count
        )


def test_customer_reach(spark, folder, exact):
    count_sql = """
        SELECT market, date_trunc('month', order_date)::DATE AS month, count(*),
            count(DISTINCT customer_id)
        FROM accepted WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY CUBE (market, month) HAVING count(*) > 0"""
    expected = {row[:2]: row[2:] for row in exact(with_line_ctes(count_sql))}
    rows = customer_reach_approx(spark, folder).collect()
    assert len(rows) == len(expected)
    for market, month, line_count, estimate in rows:
        expected_lines, expected_customers = expected[market, month]
        assert line_count == expected_lines and is_within_tolerance(
            estimate, expected_customers
        )


@pytest.fixture
def visits(spark):
    """Return synthetic shop visits with 2% incorrect names, some nulls and one hot shop key."""
    rng, rows = random.Random(1), []
    for visit in range(4000):
        shop = rng.choice([0, rng.randrange(200), rng.randrange(200)])
        town = shop * 7 // 200
        name = rng.choices([f"shop {shop}", "typo", None], [93, 2, 5])[0]
        rows.append(
            (
                -visit,
                visit,
                shop,
                shop,
                name,
                town,
                f"town {town}",
                rng.random() < 0.95,
                0,
            )
        )
    columns = [
        "seq",
        "visit",
        "shop",
        "shop_copy",
        "name",
        "town",
        "town_name",
        "paid",
        "dead",
    ]
    return spark.createDataFrame(rows, columns)


def test_hot_key_does_not_mask_functional_dependency(spark):
    customer_expr = "if(id % 3 = 0, -1, id % 40000)"
    df = spark.range(120_000, numPartitions=7).selectExpr(
        f"{customer_expr} AS customer",
        f"pmod(hash(if({customer_expr} < 0, id, {customer_expr})), 5) AS segment",
    )
    strength_df = measure_dependencies(df, ["customer"]).filter(
        "column_name = 'segment'"
    )
    assert "Python" not in strength_df._jdf.queryExecution().executedPlan().toString()
    assert strength_df.first().strength > 0.999


@pytest.mark.parametrize("partitions", [1, 5])
def test_dependency_strength_tolerates_noise_and_corrects_for_chance(
    visits, partitions
):
    rows = measure_dependencies(
        visits.repartition(partitions), ["shop", "town"]
    ).collect()
    strength = {(key, column): value for key, column, value in rows}
    assert strength["shop", "town_name"] == strength["town", "town_name"] == 1
    assert 0.9 < strength["shop", "name"] < 1
    assert abs(strength["shop", "paid"]) < 0.1
    assert strength["town", "shop"] < 0.5
    assert strength["shop", "dead"] is None


def test_assigns_columns_to_coarsest_determinant_key(visits):
    proposal_df = propose_entities(
        visits, ["visit", "shop", "shop_copy", "town"], "seq"
    )
    assert {tuple(row[:4]) for row in proposal_df.collect()} == {
        ("visit", "fact", "visit", "key"),
        ("visit", "fact", "shop", "foreign_key"),
        ("visit", "fact", "paid", "attribute"),
        ("shop", "dimension", "shop", "key"),
        ("shop", "dimension", "shop_copy", "key_copy"),
        ("shop", "dimension", "name", "attribute"),
        ("shop", "dimension", "town", "foreign_key"),
        ("town", "dimension", "town", "key"),
        ("town", "dimension", "town_name", "attribute"),
        (None, None, "dead", "unused"),
    }


def test_batching_and_pruning_preserve_dependency_strengths(visits, monkeypatch):
    rows = measure_dependencies(visits, ["shop", "town"]).collect()
    expected = {(key, column): value for key, column, value in rows}
    calls = []
    original_agreement = dependencies._agreement

    def spy_agreement(df, key, columns):
        calls.append((key, columns))
        result = original_agreement(df, key, columns)
        assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
        assert (
            result._jdf.queryExecution().shuffleCleanupMode().toString()
            == "RemoveShuffleFiles"
        )
        return result

    patches = {
        "GROUPS_PER_ROW": 1,
        "LEAST_GROUPS": 0,
        "FEW_GROUPS": 0,
        "_agreement": spy_agreement,
    }
    for name, value in patches.items():
        monkeypatch.setattr(dependencies, name, value)
    proposal = (
        propose_entities(visits, ["shop", "town"], "seq")
        .filter("role <> 'unused'")
        .collect()
    )

    actual = {(row.entity_key, row.column_name): row.strength for row in proposal}
    shop_pairs = [
        ("shop", name)
        for name in ("shop", "shop_copy", "name", "town", "visit", "paid")
    ]
    pairs = [("town", "town"), ("town", "town_name"), *shop_pairs]
    assert actual == pytest.approx({pair: expected[pair] for pair in pairs})
    assert not any({"seq", "visit"} <= set(columns) for _, columns in calls)
    assert not any("town" in key and "visit" in columns for key, columns in calls)


def test_entity_discovery_covers_all_source_columns(spark, folder):
    proposal = profiles.entity_split_discovery(spark, folder).collect()
    assert {row.column_name for row in proposal} >= set(SOURCE_TYPES)


def test_entity_discovery_recovers_warehouse_schema(spark, large_tables):
    proposal_df = profiles.entity_split_discovery(spark, large_tables).filter(
        "role <> 'foreign_key'"
    )
    entities = {
        row.column_name: (row.entity_key, row.entity_kind)
        for row in proposal_df.collect()
    }
    for key, attribute, kind in [
        ("order_item_id", "order_item_quantity", "fact"),
        ("order_id", "order_date", "fact"),
        ("customer_id", "customer_lname", "dimension"),
        ("product_card_id", "product_name", "dimension"),
        ("category_id", "category_name", "dimension"),
        ("department_id", "department_name", "dimension"),
        ("order_city", "order_country", "dimension"),
    ]:
        assert entities[attribute] == entities[key] and entities[key][1] == kind
