"""Track review turnaround time for quarantined lines from the line and review streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lading.operators.frames import union_all
from lading.plans.cleaning import quarantined_lines
from lading.plans.reviews import measure_turnaround
from lading.schema import LANDED_AT, ROW_SEQ
from lading.settings import DEFAULT_RULES, CleaningRules
from lading.sources.store import TableStore, Transaction
from lading.streaming.runner import commit_batches

TURNAROUND = "review_turnaround"

_REVIEWS = "reviews"
_LINE_COLUMNS = (ROW_SEQ, "customer_id", LANDED_AT)
_REVIEW_COLUMNS = ("review_id", "customer_id", "reviewed_at", "verdict")


def maintain_review_turnaround(
    lines: DataFrame,
    reviews: DataFrame,
    store: TableStore,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``review_turnaround``: each quarantined line with its earliest review so far.

    A stream-stream join would pair all of a customer's lines with all of their reviews, and its
    watermark would drop late rows. Instead, each batch matches its own lines plus the stored lines
    of customers reviewed in that batch, so a late-arriving review still replaces one with a later
    timestamp. Only new or changed rows are written.
    """
    events = union_all(
        [
            quarantined_lines(lines, rules).select(*_LINE_COLUMNS),
            reviews.dropna(subset=["customer_id", "reviewed_at"]).select(
                *_REVIEW_COLUMNS
            ),
        ]
    )

    def upsert_turnaround(transaction: Transaction, batch: DataFrame) -> None:
        new_lines = batch.filter(F.isnull("reviewed_at")).select(*_LINE_COLUMNS)
        new_reviews = batch.filter(F.isnotnull("reviewed_at")).select(*_REVIEW_COLUMNS)

        transaction.append({_REVIEWS: new_reviews})
        reviewed_customers = new_reviews.select("customer_id")
        existing = transaction.read_or_empty(TURNAROUND, new_lines, reviewed_customers)
        affected_lines = new_lines.union(existing.select(*_LINE_COLUMNS))
        customer_reviews = transaction.read(
            _REVIEWS, matching=batch.select("customer_id")
        )
        updated = measure_turnaround(affected_lines, customer_reviews)
        changed = updated.subtract(existing) if TURNAROUND in transaction else updated
        transaction.upsert(TURNAROUND, changed, ROW_SEQ)

    return commit_batches(events, store, upsert_turnaround, interval)
