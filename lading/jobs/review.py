"""Quarantine lines for review and replay them once corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.plans.cleaning import ADDRESS_COLUMNS, CLEAN, QUARANTINE, quarantine_reason
from lading.plans.file_counts import DELIVERIES
from lading.plans.reviews import RELEASED, apply_reviews
from lading.plans.star import StarSchema
from lading.plans.validation import with_validation_reasons
from lading.schema import DELIVERY, LINEAGE_COLUMNS, ROW_SEQ, SOURCE_FILE
from lading.settings import DEFAULT_RULES, CleaningRules, Settings
from lading.sources.quarantine import QuarantineFolder
from lading.sources.store import TableStore
from lading.workspace import checkpoint

LAST_REPLAY = "last_replay"


def export_quarantine(folder: QuarantineFolder, star: StarSchema) -> None:
    """Write quarantined lines as CSV, overwriting earlier output for the same source files."""
    folder.write(checkpoint(star.quarantine()), star.lines, ROW_SEQ)


def export_staged_quarantine(
    staging: TableStore, files_df: DataFrame, folder: str
) -> None:
    """Sync the CSV for each ``source_file`` in ``files_df`` with the staging quarantine table."""
    quarantined_df = staging.read(QUARANTINE, matching=files_df.select(SOURCE_FILE))
    QuarantineFolder(staging.spark, folder).write(
        quarantined_df, files_df, DELIVERY, "record_no"
    )


def validate_lines(
    store: TableStore, lines_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Route each line, with all failure reasons, to ``clean`` or ``quarantine``, replacing both."""
    target_table = F.when(F.size("reasons") > 0, QUARANTINE).otherwise(CLEAN)
    with store.transaction() as transaction:
        transaction.clear(CLEAN, QUARANTINE)
        transaction.route(
            with_validation_reasons(lines_df, rules), target_table, [CLEAN, QUARANTINE]
        )


def replay_staged_quarantine(
    spark: SparkSession, settings: Settings, reviews: DataFrame
) -> None:
    """Replay the staging quarantine table and update its CSV exports."""
    staging = TableStore(spark, settings.folders.staging)
    replay_quarantine(staging, reviews, settings.cleaning)
    export_staged_quarantine(
        staging, staging.read(DELIVERIES), settings.folders.quarantine
    )


def replay_quarantine(
    store: TableStore, reviews: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Apply reviews to the cleaned lines in ``quarantine`` and move released ones to ``clean``.

    Both tables are updated in one commit, so no line is released twice or lost. ``last_replay``
    records the review outcome for each address. Lines with a rejected date stay quarantined.
    """
    with store.transaction() as transaction:
        quarantined_df = transaction.read(QUARANTINE)
        reviewed_df = checkpoint(apply_reviews(quarantined_df, reviews))
        reviewed_df = reviewed_df.withColumn(
            "reason", quarantine_reason(reviewed_df, rules)
        )
        is_released = (F.col("outcome") == RELEASED) & F.isnull("reason")
        lineage_columns = [
            c
            for c in quarantined_df.columns
            if c in (*LINEAGE_COLUMNS, DELIVERY, "record_no")
        ]
        transaction.clear(QUARANTINE, LAST_REPLAY)
        transaction.append(
            {
                CLEAN: reviewed_df.filter(is_released).select(*quarantined_df.columns),
                QUARANTINE: reviewed_df.filter(~is_released).select(
                    *quarantined_df.columns
                ),
                LAST_REPLAY: reviewed_df.select(
                    *lineage_columns,
                    "customer_id",
                    "review_id",
                    "outcome",
                    *ADDRESS_COLUMNS
                ),
            }
        )
