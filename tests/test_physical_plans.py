"""Test the physical plan properties needed to handle large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from lading.operators.dedup import first_per_key
from lading.operators.joins import lookup
from lading.plans.geography import attach_geography_key, number_places
from lading.plans.star import item_view
from lading.queries import cleaning, customers, delivery, landing, profiles, sales, star
from lading.schema import FOREIGN_KEYS, GEOGRAPHY_COLUMNS, TABLE_COLUMNS


def get_executed_plan(df):
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def test_cleaning_has_no_shuffles_joins_or_python_udfs(spark, awkward_tables):
    plan = get_executed_plan(cleaning.clean_orders(spark, awkward_tables))
    assert not re.search("Exchange|Join|Python", plan)


def test_reports_prune_columns_and_filter_rows_before_shuffle(
    spark, configure, awkward_tables
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(delivery.order_volume_by_market(spark, awkward_tables))
    assert set(
        re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    ) == {
        "row_seq",
        "order_id",
        "market",
        "customer_city",
        "customer_state",
    }
    assert re.search(r"PushedFilters: \[.*Not\(EqualNullSafe\(customer_city", plan)
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        star.fact_order_header,
        customers.customer_history,
        customers.reorder_after_late_delivery,
        cleaning.untranslated_countries,
        delivery.late_risk_distribution,
        delivery.open_orders_by_day,
        profiles.crosstab_risk_status,
        profiles.describe_numbers,
        sales.product_sales_ranking,
    ],
)
def test_query_has_no_cross_joins_or_python_udfs(spark, awkward_tables, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(query(spark, awkward_tables))
    )


def test_landing_scan_has_no_shuffles_or_python_udfs(spark, awkward_tables):
    plan = get_executed_plan(landing.csv_latin1_scan(spark, awkward_tables))
    assert "FileScan text" in plan and not re.search("Shuffle|Python", plan)


def test_attach_geography_key_does_not_shuffle_large_input(spark):
    geography_exprs = [f"string(id % 50) AS {name}" for name in GEOGRAPHY_COLUMNS]
    lines_df = spark.range(3_000_000).selectExpr("id AS row_seq", *geography_exprs)
    keyed_df = attach_geography_key(lines_df, number_places(lines_df))
    assert (
        "hashpartitioning"
        not in keyed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_constant_columns_uses_one_scan_and_one_aggregation(spark, awkward_tables):
    plan = get_executed_plan(profiles.constant_columns(spark, awkward_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "Generate" not in plan.split("Exchange")[1]


@pytest.fixture
def no_broadcasts(configure):
    """Disable auto-broadcast and lower AQE size thresholds so small tables behave like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "30",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )


def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, no_broadcasts
):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    dim_df = first_per_key(
        spark.range(60_000).selectExpr("id DIV 2 AS key", "id"), "key", "id"
    )
    aggregated_df = (
        lookup(fact_df, dim_df, ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.max("id"))
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_item_view_uses_skew_join_for_every_foreign_key(spark, no_broadcasts):
    def create_skewed_table(name):
        fk_columns = {column for child, column, _ in FOREIGN_KEYS if child == name}
        skewed_exprs = dict.fromkeys(fk_columns, "if(hash(id) % 3 = 0, 0, id)")
        columns = [
            f"{skewed_exprs.get(column, 'id')} AS {column}"
            for column in TABLE_COLUMNS[name]
        ]
        return spark.range(60_000, numPartitions=8).selectExpr(*columns)

    items_df = item_view({name: create_skewed_table(name) for name in TABLE_COLUMNS})
    plan = get_executed_plan(items_df.select(F.bit_xor(F.xxhash64("*"))))
    assert plan.count("skew=true") == len(FOREIGN_KEYS)
