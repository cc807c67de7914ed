"""Row-level validation rules for raw lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.functions.columns import any_null, any_of, holds, true_condition_names
from lading.functions.dates import day_of
from lading.functions.delivery import is_cancelled
from lading.functions.numbers import is_finite
from lading.operators.cleaning import parse_dates
from lading.operators.dedup import mark_duplicates
from lading.plans.cleaning import (
    ADDRESS_COLUMNS,
    count_unreadable_dates,
    has_misplaced_zip,
    has_rejected_date,
)
from lading.schema import (
    NATURAL_KEYS,
    GEOGRAPHY_COLUMNS,
    LINE_FOREIGN_KEYS,
    PII_COLUMNS,
    ROW_SEQ,
    UNKNOWN,
)
from lading.settings import DEFAULT_RULES, CleaningRules


def with_validation_reasons(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the PII columns and add ``reasons``, listing every rule that the line violates."""
    conditions = {
        "zip_in_state": F.col("customer_state").rlike(r"\A[0-9]{5}\z"),
        "unknown_city": F.col("customer_city") == UNKNOWN,
        "missing_location": any_null(["customer_city", *GEOGRAPHY_COLUMNS]),
        "bad_date": count_unreadable_dates(lines, rules) > 0,
        "null_key": any_null(NATURAL_KEYS.values()),
        "repeated_item": F.col("_repeated"),
    }
    flagged = mark_duplicates(lines, F.col("order_item_id"), ROW_SEQ, "_repeated")
    validated = flagged.withColumn("reasons", true_condition_names(conditions))
    return validated.drop("_repeated", *PII_COLUMNS)


def with_rejection_reason(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the PII columns and add the rejection ``reason``, which is null for valid lines.

    Valid lines satisfy all of the warehouse's key constraints. A line is rejected as a duplicate
    only if an earlier line for the same item is valid.
    """
    has_key_mismatch = any_of(
        F.col(key) != F.col(target) for key, target in LINE_FOREIGN_KEYS.items()
    )
    first_violation = (
        F.when(has_misplaced_zip(rules), "zip_in_state")
        .when(F.col("customer_city") == UNKNOWN, "unknown_city")
        .when(has_rejected_date(lines, rules), "bad_date")
        .when(any_null(NATURAL_KEYS.values()), "null_key")
        .when(has_key_mismatch, "mismatched_key")
    )
    validated = lines.drop(*PII_COLUMNS).withColumn("reason", first_violation)
    valid_item_id = F.when(F.isnull("reason"), F.col("order_item_id"))
    flagged = mark_duplicates(validated, valid_item_id, ROW_SEQ, "_repeated")
    reason = F.when(F.col("_repeated"), "repeated_item").otherwise(F.col("reason"))
    return flagged.withColumn("reason", reason).drop("_repeated")


def find_suspect_addresses(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find lines whose city is a state code or 'Unknown', or whose zip code is missing."""
    city_suspect = F.col("customer_city").isin(
        UNKNOWN, *set(rules.misplaced_zips.values())
    )
    zip_missing = F.col("customer_zipcode").isNull()
    return lines.filter(city_suspect | zip_missing).select(
        ROW_SEQ,
        "customer_id",
        *ADDRESS_COLUMNS,
        holds(city_suspect).alias("city_suspect"),
        zip_missing.alias("zip_missing"),
        has_misplaced_zip(rules).alias("repairable"),
    )


def find_inconsistent_values(
    lines: DataFrame, tolerance: float = 0.02, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find amounts and shipping days that are inconsistent with the line's other columns.

    The default tolerance allows for amounts that were rounded to cents. A rule is skipped if any
    of its inputs is null, NaN or infinite.
    """
    gross = F.col("gross_sales")
    discount = F.col("order_item_discount")
    price = F.col("product_price")
    rate = F.col("order_item_discount_rate")

    def build_check(
        rule_name: str, expected: Column, actual: Column, *inputs: Column
    ) -> Column:
        all_finite = ~any_of(~is_finite(value) for value in (actual, *inputs))
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.when(all_finite, expected).cast("double").alias("expected_value"),
            actual.alias("found_value"),
        )

    days_to_ship = F.datediff(day_of("shipping_date"), day_of("order_date"))
    checks = F.array(
        build_check("gross", price * F.col("order_item_quantity"), gross, price),
        build_check("discount", gross * rate, discount, gross, rate),
        build_check(
            "total", gross - discount, F.col("order_item_total"), gross, discount
        ),
        build_check("days", days_to_ship, F.col("days_real").cast("double")),
    )
    return (
        parse_dates(lines, rules.date_columns, rules.date_formats)
        .select(ROW_SEQ, F.inline(checks))
        .filter(F.abs(F.col("expected_value") - F.col("found_value")) > tolerance)
    )


def check_risk_flags(lines: DataFrame) -> DataFrame:
    """Count how often the late flag agrees with the shipping days, per delivery status.

    The flag should be 1 exactly when a line took longer than scheduled and wasn't cancelled.
    """
    flag = F.col("late_delivery_risk")
    has_null_input = any_null(["late_delivery_risk", "days_real", "days_scheduled"])
    is_late = (F.col("days_real") > F.col("days_scheduled")) & ~is_cancelled()
    return lines.groupBy("delivery_status").agg(
        F.count("*").alias("line_count"),
        F.count_if(has_null_input).alias("unchecked"),
        F.count_if(~has_null_input & (flag == is_late.cast("int"))).alias("consistent"),
        F.count_if(~has_null_input & is_late & (flag != 1)).alias("missed_late"),
        F.count_if(~has_null_input & ~is_late & (flag != 0)).alias("false_late"),
    )
