"""Test streaming failures, restarts and late-arriving data.

Final results are also checked against reference SQL elsewhere.
"""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lading.jobs.incremental import upsert_items
from lading.plans.cleaning import CLEAN
from lading.queries.shared_sql import PLACE_COLUMNS_SQL, with_line_ctes
from lading.queries.streams import stream_geography_keys
from lading.schema import DIM_GEOGRAPHY, PII_COLUMNS
from lading.sources.store import TableStore, Transaction
from lading.streaming.dedup import DISTINCT_LINES, drop_redeliveries
from lading.streaming.geography import assign_geography_keys
from lading.streaming.ingest import clean_and_route
from lading.streaming.orders import (
    DAILY_DELIVERY,
    ORDER_HEADERS,
    maintain_daily_delivery,
    maintain_order_headers,
)
from lading.streaming.reviews import TURNAROUND, maintain_review_turnaround
from lading.streaming.runner import LostCheckpointError
from tests.comparison import assert_matches_sql
from tests.made_up import create_order_lines_df, line


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends order lines to the source and runs a job on all available data."""

    def append_and_run(job, *lines):
        lines_df = create_order_lines_df(spark, *lines)
        source_dir = str(tmp_path / "feed")
        if lines:
            lines_df.write.parquet(source_dir, mode="append")
        job(
            spark.readStream.schema(lines_df.schema).parquet(source_dir)
        ).awaitTermination()

    return append_and_run


@pytest.fixture(params=["before the commit", "after the commit"])
def run_and_stop(request, run, monkeypatch):
    """Like ``run``, but inject a failure before or after the batch commit, then restart the job."""
    original_commit = Transaction.commit

    def fail_on_commit(transaction):
        if request.param == "after the commit":
            original_commit(transaction)
        raise OSError("stopped")

    def fail_and_restart(job, *lines):
        with monkeypatch.context() as patch:
            patch.setattr(Transaction, "commit", fail_on_commit)
            with pytest.raises(StreamingQueryException, match="stopped"):
                run(job, *lines)
        run(job)

    return fail_and_restart


@pytest.fixture
def turnaround(spark, store, tmp_path):
    """Return a helper that appends reviews to their source and builds the turnaround job.

    Each review is a ``(customer_id, reviewed_at)`` pair.
    """
    source_dir = tmp_path / "reviews"

    def build_job_with_reviews(*reviews):
        rows = [
            (reviewed_at.day, customer_id, reviewed_at, "hold")
            for customer_id, reviewed_at in reviews
        ]
        schema = "review_id long, customer_id long, reviewed_at timestamp_ntz, verdict string"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(source_dir), mode="append"
        )
        stream_df = spark.readStream.schema(schema).parquet(str(source_dir))
        return partial(maintain_review_turnaround, reviews=stream_df, store=store)

    return build_job_with_reviews


def test_batch_is_applied_exactly_once_after_failure(store, run, run_and_stop):
    job = partial(maintain_order_headers, store=store)
    run(job, line(5, order_id=1))
    run_and_stop(job, line(2, order_id=1))
    assert store.read(ORDER_HEADERS).select(
        "first_row_seq", "line_count"
    ).collect() == [(2, 2)]


def test_late_arriving_earlier_review_replaces_match_across_restart(
    store, run, run_and_stop, turnaround
):
    def read_wait_times():
        return sorted(
            store.read(TURNAROUND)
            .select("row_seq", "review_id", "wait_hours")
            .collect()
        )

    run(turnaround((1, datetime(2021, 1, 10, 4))), line(1, customer_city="Unknown"))
    assert read_wait_times() == [(1, 10, 48)]
    run_and_stop(
        turnaround((1, datetime(2021, 1, 9, 4))), line(2, customer_city="Unknown")
    )
    assert read_wait_times() == [(1, 9, 24), (2, 9, 24)]


def test_missing_checkpoint_raises_error(store, run, tmp_path):
    job = partial(maintain_order_headers, store=store)
    run(job, line(1))
    (tmp_path / "store" / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(LostCheckpointError):
        run(job, line(2))


@pytest.mark.parametrize("table", ["items", "headers", "daily", "turnaround"])
def test_small_upsert_does_not_rewrite_large_table(
    spark, store, tmp_path, turnaround, table
):
    def upsert_batch(num_rows, first_row_seq):
        id_columns = dict.fromkeys(
            ("order_id", "order_item_id", "customer_id"), F.col("id")
        )
        city = "Unknown" if table == "turnaround" else "Ely"
        replicated_df = spark.range(num_rows).crossJoin(
            create_order_lines_df(spark, line(0, customer_city=city))
        )
        lines_df = replicated_df.withColumns(
            {**id_columns, "row_seq": F.col("id") + first_row_seq}
        )
        if table == "items":
            return upsert_items(store, lines_df)
        lines_df.write.parquet(str(tmp_path / "feed"), mode="append")
        jobs = {
            "headers": partial(maintain_order_headers, store=store),
            "daily": partial(maintain_daily_delivery, store=store),
            "turnaround": turnaround((num_rows // 2, datetime(2021, 1, 9))),
        }
        stream_df = spark.readStream.schema(lines_df.schema).parquet(
            str(tmp_path / "feed")
        )
        return jobs[table](stream_df).awaitTermination()

    upsert_batch(100_000, 0)
    upsert_batch(10, 100_000)
    written_paths = list((tmp_path / "store" / "data").glob("00000002-*/*"))
    assert (
        10 <= sum(spark.read.parquet(str(path)).count() for path in written_paths) <= 12
    )


def test_late_arriving_earlier_line_updates_order_day(store, run):
    job = partial(maintain_daily_delivery, store=store)

    def read_daily_order_counts():
        return [
            (row.order_day.day, row.orders)
            for row in store.read(DAILY_DELIVERY).collect()
        ]

    run(job, line(5, order_id=1, order_date="1/9/2021 0:00"))
    assert read_daily_order_counts() == [(9, 1)]
    run(job, line(2, order_id=1, order_date="1/3/2021 0:00"), line(7, order_id=1))
    assert read_daily_order_counts() == [(3, 1)]


def test_geography_keys_are_stable_and_increase_across_batches(store, run):
    job = partial(assign_geography_keys, store=store, place_names={})
    run(job, line(8, order_city="B"))
    run(job, line(9, order_city="B"))
    run(job, line(1, order_city="A"), line(2, order_city="B"))
    keys_df = store.read(DIM_GEOGRAPHY).select("geography_key", "order_city")
    assert sorted(keys_df.collect()) == [(1, "B"), (2, "A")]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_streamed_geography_has_all_locations_with_contiguous_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    geography_df = stream_geography_keys(spark, data_dir)
    keys = sorted(row.geography_key for row in geography_df.collect())
    assert keys == list(range(1, len(keys) + 1))
    reference_sql = with_line_ctes(
        f"SELECT {PLACE_COLUMNS_SQL}, count(*) AS line_count FROM placed GROUP BY ALL"
    )
    assert_matches_sql(geography_df.drop("geography_key"), reference_sql, data_dir)


def test_deduplicates_across_restarts_without_python_udfs(store, run, monkeypatch):
    job = partial(drop_redeliveries, store=store)
    original_append = Transaction.append

    def check_plan_and_append(transaction, tables):
        plan = tables[DISTINCT_LINES]._jdf.queryExecution().executedPlan().toString()
        assert (
            "WindowGroupLimit" in plan and "Python" not in plan and "Arrow" not in plan
        )
        original_append(transaction, tables)

    monkeypatch.setattr(Transaction, "append", check_plan_and_append)
    shared_fields = {"order_id": 1, "order_item_id": 1, "latitude": 0.0}
    run(job, line(1, **shared_fields))
    run(
        job,
        {**line(2, **shared_fields), "latitude": -0.0},
        line(3, **shared_fields, customer_email="changed"),
    )
    deduplicated_df = store.read(DISTINCT_LINES)
    assert sorted(row.row_seq for row in deduplicated_df.collect()) == [1, 3]
    assert not set(PII_COLUMNS) & set(deduplicated_df.columns)


def test_deduplication_scans_batch_once_for_ids_and_once_for_rows(
    spark, store, run, rows_read
):
    job = partial(drop_redeliveries, store=store)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    null_ids = {"order_id": None, "order_item_id": None}
    initial_rdd_ids = set(get_cached_rdds())
    run(job, line(1, **null_ids), line(2))
    lines_with_duplicates = [
        line(3, **null_ids),
        line(4, **null_ids, market=None),
        line(2),
        line(5),
        line(5),
    ]
    batch = [*lines_with_duplicates, *map(line, range(6, 200))]
    assert 0 < rows_read(lambda: run(job, *batch)) < 2.5 * len(batch)
    deduplicated_rows = store.read(DISTINCT_LINES).collect()
    assert sorted(row.row_seq for row in deduplicated_rows) == [1, 2, *range(4, 200)]
    assert set(get_cached_rdds()) <= initial_rdd_ids


def test_job_with_trigger_interval_keeps_running(spark, store, tmp_path):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    stream_df = spark.readStream.schema(create_order_lines_df(spark).schema).parquet(
        str(source_dir)
    )
    query = clean_and_route(stream_df, store, {}, interval="100 milliseconds")
    try:
        for count in (1, 2):
            create_order_lines_df(spark, line(count)).write.parquet(
                str(source_dir), mode="append"
            )
            query.processAllAvailable()
            assert store.read(CLEAN).count() == count
    finally:
        query.stop()
    assert not set(PII_COLUMNS) & set(store.read(CLEAN).columns)
