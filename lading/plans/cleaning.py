"""Clean raw order lines and classify them as accepted or quarantined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.functions.columns import any_of, holds
from lading.functions.dates import parse_timestamp
from lading.functions.delivery import lead_time_deviation
from lading.functions.text import replace_values
from lading.operators.cleaning import (
    cast_to_text,
    fill_missing,
    parse_dates,
    strip_columns,
    translate,
)
from lading.operators.frames import union_all
from lading.schema import PII_COLUMNS, ROW_SEQ, UNKNOWN
from lading.settings import DEFAULT_RULES, CleaningRules
from lading.sources.place_names import PlaceNames

ADDRESS_COLUMNS = ("customer_city", "customer_state", "customer_zipcode")

CLEAN, QUARANTINE = "clean", "quarantine"

# Unparseable dates can't be identified after parsing, so staged lines store their count.
UNREADABLE_DATES = "unreadable_dates"


def clean_lines(
    lines: DataFrame, place_names: PlaceNames, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply every cleaning rule to raw lines, batch or streaming. No line is dropped.

    All steps are row-level projections, so Spark collapses them and prunes unused columns.
    Not idempotent: clean each line only once, as a translated name may itself have a translation.
    """
    return (
        lines.drop(*PII_COLUMNS, *rules.drop_columns)
        .transform(
            parse_dates, rules.date_columns, rules.date_formats, rules.strict_dates
        )
        .transform(cast_to_text, rules.text_columns)
        .transform(repair_misplaced_zips, rules)
        .transform(fill_missing, rules.fill_columns)
        .transform(add_lead_time_deviation)
        .transform(standardise_places, place_names, rules)
    )


def stage_lines(
    lines: DataFrame, place_names: PlaceNames, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean lines and add their unparseable date count and quarantine ``reason``, if any."""
    with_error_count = lines.withColumn(
        UNREADABLE_DATES, count_unreadable_dates(lines, rules)
    )
    cleaned = clean_lines(with_error_count, place_names, rules)
    return cleaned.withColumn("reason", quarantine_reason(cleaned, rules))


def repair_misplaced_zips(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Move known misplaced zip codes from the state column to the zip code column.

    The city is set to unknown because it was lost when the source columns shifted.
    """
    if not set(ADDRESS_COLUMNS) <= set(lines.columns):
        return lines
    state = F.col("customer_state")
    is_misplaced = has_misplaced_zip(rules)
    return lines.withColumns(
        {
            "customer_city": F.when(is_misplaced, UNKNOWN).otherwise(
                F.col("customer_city")
            ),
            "customer_state": replace_values(state, rules.misplaced_zips),
            "customer_zipcode": F.when(is_misplaced, state).otherwise(
                F.col("customer_zipcode")
            ),
        }
    )


def add_lead_time_deviation(lines: DataFrame) -> DataFrame:
    if not {"days_real", "days_scheduled"} <= set(lines.columns):
        return lines
    return lines.withColumn("lead_time_deviation", lead_time_deviation())


def standardise_places(
    lines: DataFrame, place_names: PlaceNames, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Strip and then translate place names. Columns whose kind has no mapping stay untranslated."""
    translations = {
        column: place_names[kind]
        for column, kind in rules.translate_columns.items()
        if kind in place_names
    }
    return translate(strip_columns(lines, rules.strip_columns), translations)


def has_misplaced_zip(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return holds(F.col("customer_state").isin(*rules.misplaced_zips))


def count_unreadable_dates(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Count the non-null dates in each raw line that fail to parse."""
    types = dict(lines.dtypes)
    date_strings = [
        F.col(name) for name in rules.date_columns if types.get(name) == "string"
    ]
    flags = [
        F.isnotnull(c) & parse_timestamp(c, rules.date_formats).isNull()
        for c in date_strings
    ]
    return sum((flag.cast("int") for flag in flags), F.lit(0))


def has_rejected_date(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether the rules reject a raw or staged line for an unparseable date."""
    if not rules.quarantine_bad_dates:
        return F.lit(False)
    is_staged = UNREADABLE_DATES in lines.columns
    return (
        F.col(UNREADABLE_DATES) if is_staged else count_unreadable_dates(lines, rules)
    ) > 0


def has_unknown_city(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether a line's city is unknown, or will be after zip code repair. Never null.

    The result is the same for raw and cleaned lines, so the check can run before cleaning.
    """
    conditions = {
        "customer_city": F.col("customer_city").eqNullSafe(UNKNOWN),
        "customer_state": has_misplaced_zip(rules),
    }
    return any_of(
        condition for column, condition in conditions.items() if column in lines.columns
    )


def is_quarantined(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    return has_unknown_city(lines, rules) | has_rejected_date(lines, rules)


def quarantine_reason(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the reason a line is quarantined, or null if it is accepted."""
    city_reason = F.when(has_unknown_city(lines, rules), "unknown_city")
    return city_reason.when(has_rejected_date(lines, rules), "bad_date")


def accepted_lines(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return lines.filter(~is_quarantined(lines, rules))


def quarantined_lines(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    return lines.filter(is_quarantined(lines, rules))


def destination_table(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the name of the table each line is routed to."""
    return F.when(is_quarantined(lines, rules), QUARANTINE).otherwise(CLEAN)


def build_change_log(
    lines: DataFrame, place_names: PlaceNames, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """List each string changed by cleaning with its new value, line count and first occurrence."""
    rule_cols = {
        *ADDRESS_COLUMNS,
        *rules.fill_columns,
        *rules.strip_columns,
        *rules.translate_columns,
    }
    tracked_cols = [name for name in lines.columns if name in rule_cols]
    with_raw = lines.select(
        ROW_SEQ, *tracked_cols, F.struct(*tracked_cols).alias("raw")
    )

    def change_entry(name: str) -> Column:
        old = F.col("raw")[name].cast("string")
        new = F.col(name).cast("string")
        entry = F.struct(
            F.lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), entry)

    return (
        clean_lines(with_raw, place_names, rules)
        .select(ROW_SEQ, F.inline(F.array(*map(change_entry, tracked_cols))))
        .filter(F.isnotnull("column_name"))
        .groupBy("column_name", "old_value", "new_value")
        .agg(F.count("*").alias("line_count"), F.min(ROW_SEQ).alias("first_row_seq"))
    )


def rank_place_labels(
    lines: DataFrame, place_names: PlaceNames, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rank region and country names by frequency, before and after cleaning.

    Lines are aggregated once by raw name, so only the small aggregate is cleaned and ranked.
    """
    columns = ["order_region", "order_country"]
    raw_counts = lines.groupBy(*columns).count()
    stages = {
        "raw": raw_counts,
        "cleaned": standardise_places(raw_counts, place_names, rules),
    }
    rank_window = Window.partitionBy("column_name", "stage").orderBy(
        F.desc("line_count"), "label"
    )
    return (
        union_all(
            counts.withColumn("stage", F.lit(stage)) for stage, counts in stages.items()
        )
        .unpivot(["stage", "count"], columns, "column_name", "label")
        .filter(F.isnotnull("label"))
        .groupBy("column_name", "stage", "label")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("frequency_rank", F.row_number().over(rank_window).cast("bigint"))
    )
