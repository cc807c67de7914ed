"""Detection of untranslated and misspelt place names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.cleaning import translate
from lading.operators.spelling import cluster_spellings, suggest_nearest
from lading.sources.place_names import PlaceNames

COUNTRY_COLUMNS = ["order_country", "customer_country"]


def find_untranslated_countries(
    lines: DataFrame, translations: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find raw country names that match neither a source nor an English name in ``translations``.

    The translation of the nearest entry is suggested for each.
    """
    countries = translations.filter(F.col("kind") == "country").select(
        "source_name", "english_name"
    )
    known_names = countries.select(
        F.explode(F.array("source_name", "english_name")).alias("known_name")
    )
    unmatched_names = (
        lines.unpivot([], COUNTRY_COLUMNS, "column_name", "raw_name")
        .filter(F.isnotnull("raw_name"))
        .groupBy("column_name", "raw_name")
        .agg(F.count("*").alias("line_count"))
        .join(known_names, F.col("raw_name") == F.col("known_name"), "left_anti")
    )
    return suggest_nearest(unmatched_names, "raw_name", countries, max_distance)


def group_city_spellings(lines: DataFrame, place_names: PlaceNames) -> DataFrame:
    """Cluster raw city names within each country and state under their most frequent spelling."""
    place_columns = ["order_country", "order_state", "order_city"]
    translated = translate(
        lines.select(*place_columns).dropna(), {"order_country": place_names["country"]}
    )
    city_counts = translated.groupBy(*place_columns).agg(
        F.count("*").alias("line_count")
    )
    clustered = cluster_spellings(
        city_counts, place_columns[:-1], "order_city", "line_count"
    )
    return clustered.withColumnRenamed("canonical", "canonical_city")
