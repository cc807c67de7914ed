"""Deduplicate lines that are redelivered unchanged."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lading.functions.text import digest
from lading.operators.dedup import first_per_key
from lading.schema import PII_COLUMNS, REAL, ROW_SEQ, SOURCE_TYPES
from lading.sources.store import TableStore, Transaction
from lading.streaming.runner import commit_batches

DISTINCT_LINES = "distinct_lines"

_DIGEST = "line_digest"


def drop_redeliveries(
    lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate lines on all source columns and append the new ones to ``distinct_lines``.

    Duplicates can arrive arbitrarily late, so the table itself holds the state: each line has a
    32-byte digest, which also covers the PII columns that aren't stored. Duplicates share an item
    ID, so each batch is compared only with the stored digests for its own items.
    """
    # Adding zero normalises -0.0 to 0.0.
    digest_columns = [
        (F.col(name) + 0).alias(name) if dtype == REAL else name
        for name, dtype in SOURCE_TYPES.items()
    ]

    def append_new_lines(transaction: Transaction, batch: DataFrame) -> None:
        hashed = batch.withColumn(_DIGEST, digest(*digest_columns)).drop(*PII_COLUMNS)
        deduped = first_per_key(hashed, _DIGEST, ROW_SEQ)
        # Persist the keys: the lookup uses them twice, and each scan of a batch reads all columns.
        item_ids = batch.select("order_item_id").persist(StorageLevel.DISK_ONLY)
        try:
            existing = transaction.read_or_empty(DISTINCT_LINES, hashed, item_ids)
            new_lines = deduped.join(existing.select(_DIGEST), _DIGEST, "left_anti")
            transaction.append({DISTINCT_LINES: new_lines})
        finally:
            item_ids.unpersist()

    return commit_batches(lines, store, append_new_lines, interval)
