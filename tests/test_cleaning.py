from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from lading.plans.cleaning import accepted_lines, clean_lines, quarantined_lines
from lading.plans.entities import ENTITY_COLUMNS
from lading.plans.star import StarSchema
from lading.schema import DIM_GEOGRAPHY, FACT_HEADER, PII_COLUMNS, SOURCE_TYPES
from lading.settings import DEFAULT_RULES
from lading.sources.place_names import load_place_names
from lading.sources.spanish_names import BUILT_IN_PLACE_NAMES
from lading.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.made_up import create_order_lines_df, line


def test_only_known_zips_are_repaired(spark):
    lines_df = create_order_lines_df(
        spark,
        line(1, customer_city="CA", customer_state="95758", customer_zipcode=None),
        line(2, customer_city="CA", customer_state="90210", customer_zipcode=None),
    )
    addresses_df = clean_lines(lines_df, {}).select(
        "customer_city", "customer_state", "customer_zipcode"
    )
    assert addresses_df.collect() == [("Unknown", "CA", "95758"), ("CA", "90210", None)]


def test_built_in_translations_distinguish_countries_from_cities(spark):
    raw_line = line(
        1, order_country="Túnez", order_city="Túnez", order_region="US Center "
    )
    cleaned_df = clean_lines(
        create_order_lines_df(spark, raw_line), BUILT_IN_PLACE_NAMES
    )
    places_df = cleaned_df.select("order_country", "order_city", "order_region")
    assert places_df.collect() == [("Tunisia", "Tunis", "Central US")]


def test_place_name_join_matches_inline_lookup(spark, awkward_tables):
    lines_df = read_table(spark, awkward_tables, "order_lines")
    place_names_df = read_table(spark, awkward_tables, "place_names")
    inlined_df = clean_lines(lines_df, load_place_names(place_names_df))
    joined_df = clean_lines(
        lines_df, load_place_names(place_names_df.union(place_names_df), max_inline=3)
    )
    assert joined_df.dtypes == inlined_df.dtypes
    assert_same_rows(joined_df.collect(), inlined_df.collect())


def test_strict_dates_rejects_unparseable_values_but_allows_nulls(spark):
    strict_rules = replace(DEFAULT_RULES, strict_dates=True)
    null_date_df = create_order_lines_df(spark, line(1, order_date=None))
    assert clean_lines(null_date_df, {}, strict_rules).first().order_date is None
    with pytest.raises(SparkRuntimeException, match="Unreadable date: soon"):
        clean_lines(
            create_order_lines_df(spark, line(1, order_date="soon")), {}, strict_rules
        ).collect()


def test_pii_columns_are_dropped_regardless_of_rules(spark):
    rules = replace(DEFAULT_RULES, drop_columns=["no_such_column"])
    output_columns = clean_lines(
        create_order_lines_df(spark, line(1)), {}, rules
    ).columns
    assert "product_image" in output_columns
    assert not set(PII_COLUMNS) & set(output_columns)


def test_every_line_is_accepted_or_quarantined(spark):
    cities = enumerate(["Unknown", "unknown", None])
    lines_df = create_order_lines_df(
        spark, *[line(i, customer_city=c, customer_state=None) for i, c in cities]
    )
    assert [row.row_seq for row in quarantined_lines(lines_df).collect()] == [0]
    assert [row.row_seq for row in accepted_lines(lines_df).collect()] == [1, 2]
    assert accepted_lines(lines_df.select("row_seq")).count() == 3


def test_geography_keys_cover_quarantined_lines_in_first_seen_order(spark):
    star = StarSchema(
        create_order_lines_df(
            spark,
            line(4, order_state="Unknown"),
            line(3, order_state="A", customer_city="Unknown"),
            line(2, order_state=None),
            line(1, order_state="B"),
        )
    )
    geography_df = star.table(DIM_GEOGRAPHY).select("geography_key", "order_state")
    assert sorted(geography_df.collect()) == [(1, "B"), (2, "Unknown"), (3, "A")]
    orders_df = star.table(FACT_HEADER).select("order_id", "geography_key")
    assert sorted(orders_df.collect()) == [(1, 1), (2, 2), (4, 2)]


def test_entities_cover_all_non_pii_columns():
    column_counts = {
        entity: len(set(columns)) for entity, columns in ENTITY_COLUMNS.items()
    }
    assert column_counts == {
        "customer": 10,
        "product": 8,
        "category": 2,
        "department": 2,
        "geography": 6,
        "header": 20,
        "lineitem": 9,
    }
    assert set(SOURCE_TYPES).difference(*ENTITY_COLUMNS.values()) == set(PII_COLUMNS)
