"""Run streaming queries that commit each micro-batch to a table store."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lading.sources.store import TableStore, Transaction


class LostCheckpointError(RuntimeError):
    """Raised when a store has committed batches that are missing from the stream's checkpoint."""


def run_batches(
    stream: DataFrame,
    store: TableStore,
    handle: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handle`` at least once.

    The query triggers every ``interval`` (such as '1 minute'). Without an interval, it processes
    all available data and stops. The checkpoint is kept in the store's folder.
    """
    writer = stream.writeStream.option("checkpointLocation", _checkpoint_path(store))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(handle).start()


def commit_batches(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch exactly once, in its own transaction.

    Spark may replay the last batch after a restart, so batches already committed to the store are
    skipped. A missing, stale or mismatched checkpoint raises :class:`LostCheckpointError`, because
    the stream would reuse committed batch IDs for different rows.
    """
    snapshot = store.snapshot()
    if snapshot.stream_id:
        batch_ids = map(
            int,
            filter(
                str.isdigit, store.files.names(f"{_checkpoint_path(store)}/offsets")
            ),
        )
        if (
            max(batch_ids, default=-1) < snapshot.last_batch
            or _read_stream_id(store) != snapshot.stream_id
        ):
            raise LostCheckpointError(
                f"Restore {_checkpoint_path(store)}, or start again with a new store"
            )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.snapshot().last_batch:
            with store.transaction() as transaction:
                apply_batch(transaction, batch_df)
                transaction.stream_id = transaction.stream_id or _read_stream_id(store)
                transaction.last_batch = batch_id

    return run_batches(stream, store, commit_batch, interval)


def _checkpoint_path(store: TableStore) -> str:
    return f"{store.folder}/checkpoint"


def _read_stream_id(store: TableStore) -> str | None:
    path = f"{_checkpoint_path(store)}/metadata"
    return (
        json.loads(store.files.read_text(path))["id"]
        if store.files.exists(path)
        else None
    )
