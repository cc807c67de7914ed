"""Line count reconciliation for each delivered file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.plans.cleaning import UNREADABLE_DATES

# Staging table that holds the line counts of every file ever ingested.
DELIVERIES = "deliveries"

EMPTY = "empty"
LOADED = "loaded"
REFUSED = "refused"


def count_lines_per_file(df: DataFrame, *file_columns: str) -> DataFrame:
    """Return each file's ``status`` and line counts by outcome, excluding the header.

    ``df`` holds both parsed records and non-record lines, after ``stage_lines``. A file is marked
    as refused if it has lines after the header but all of them are malformed.
    """
    is_record = F.isnotnull("record_no")
    is_quarantined = F.isnotnull("reason")
    records = F.count_if(is_record)
    malformed = F.count_if("malformed")
    return df.groupBy(*file_columns).agg(
        F.when(records > 0, LOADED)
        .when(malformed > 0, REFUSED)
        .otherwise(EMPTY)
        .alias("status"),
        (records + malformed).alias("lines_read"),
        malformed.alias("malformed_lines"),
        F.count_if(is_record & ~is_quarantined).alias("staged_rows"),
        F.count_if(is_record & is_quarantined).alias("quarantined_rows"),
        F.zeroifnull(F.sum(UNREADABLE_DATES)).alias(UNREADABLE_DATES),
    )
