"""Tests for batch job output, idempotency and failure recovery."""

import pytest

from lading.jobs.build import WITHDRAWN_TABLE, rebuild_warehouse, withdraw_source_files
from lading.jobs.incremental import CURRENT_ITEMS, load_increment, upsert_items
from lading.jobs.reporting import export_csv, finish_export, refresh_dashboard
from lading.jobs.review import replay_quarantine, validate_lines
from lading.plans.audits import validate_file_keys
from lading.plans.cleaning import CLEAN, QUARANTINE, clean_lines, quarantined_lines
from lading.queries import delivery, loads
from lading.queries.catalog import sql_of
from lading.queries.inputs import order_lines, build_translated_star
from lading.schema import DIM_GEOGRAPHY, FACT_HEADER, FACT_LINEITEM, PII_COLUMNS
from lading.settings import Settings
from lading.sources.files import Files
from lading.sources.store import TableStore, Transaction
from lading.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import create_order_lines_df, line, write_order_lines


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def lines(spark, awkward_tables):
    return order_lines(spark, awkward_tables)


def dump_stored_rows(store):
    """Return each stored table's rows as sorted strings, asserting that no table has PII columns."""
    tables = store.snapshot().tables()
    assert not any(set(PII_COLUMNS) & set(df.columns) for df in tables.values())
    return {table: sorted(map(repr, df.collect())) for table, df in tables.items()}


def stop(*_):
    raise OSError("stopped")


def test_rebuild_reconciles_row_counts_and_is_deterministic(store, lines):
    row_counts = rebuild_warehouse(store, lines, {})
    after_first = dump_stored_rows(store)
    assert row_counts[FACT_LINEITEM] + len(after_first[QUARANTINE]) == lines.count()
    expected_reasons = {
        "zip_in_state",
        "unknown_city",
        "null_key",
        "mismatched_key",
        "repeated_item",
    }
    assert {row.reason for row in store.read(QUARANTINE).collect()} == expected_reasons

    rebuild_warehouse(store, lines.repartition(5), {})
    assert dump_stored_rows(store) == after_first


def test_incremental_load_preserves_rows_across_failures_and_reruns(
    spark, store, monkeypatch
):
    load_increment(
        store, create_order_lines_df(spark, line(10, order_city="B")), {}, load_id=1
    )
    after_first = dump_stored_rows(store)
    second_batch_df = create_order_lines_df(
        spark,
        line(1, order_id=10, order_city="A"),
        line(2, order_city="B"),
        line(3, order_city="C", customer_city="Unknown"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Transaction, "commit", stop)
        load_increment(store, second_batch_df, {}, load_id=2)
    assert dump_stored_rows(store) == after_first

    load_increment(store, second_batch_df, {}, load_id=2)
    geography_df = store.read(DIM_GEOGRAPHY).select("geography_key", "order_city")
    assert sorted(geography_df.collect()) == [(1, "B"), (2, "A"), (3, "C")]
    orders_df = store.read(FACT_HEADER).select("order_id", "geography_key", "load_id")
    assert sorted(orders_df.collect()) == [(2, 1, 2), (10, 1, 1)]

    after_second = dump_stored_rows(store)
    load_increment(store, second_batch_df, {}, load_id=3)
    assert dump_stored_rows(store) == after_second
    assert len(after_second[QUARANTINE]) == 1


def test_upsert_handles_out_of_order_rows_and_writes_only_changes(spark, store):
    upsert_items(
        store,
        create_order_lines_df(
            spark, line(9, order_item_id=1, gross_sales=None), line(5)
        ),
    )
    for _ in range(2):
        upsert_items(
            store,
            create_order_lines_df(spark, line(1), line(2), line(7, order_item_id=5)),
        )

    current_df = store.read(CURRENT_ITEMS).select(
        "order_item_id", "row_seq", "gross_sales"
    )
    assert sorted(current_df.collect()) == [(1, 9, None), (2, 2, 1.0), (5, 7, 1.0)]
    part_paths = store.snapshot().paths(CURRENT_ITEMS)
    assert [spark.read.parquet(path).count() for path in part_paths] == [2, 2, 0]


def test_rebuild_populates_configured_geography_column(spark, store):
    settings = Settings(tables={FACT_HEADER: ["order_id", "geography_key", "market"]})
    rebuild_warehouse(
        store, create_order_lines_df(spark, line(1, market="North")), {}, settings
    )
    assert store.read(FACT_HEADER).collect() == [(1, 1, "North")]


def test_withdrawing_file_promotes_later_duplicates(spark, tmp_path):
    faulty_fields = {
        "source_file": "faulty.csv",
        "customer_fname": "Early",
        "customer_segment": None,
    }
    lines = [
        line(1, **faulty_fields),
        line(2, **faulty_fields),
        line(3, order_item_id=2, **faulty_fields),
    ]
    data_dir = write_order_lines(tmp_path, *lines, line(4, order_item_id=1))
    assert_same_rows(
        loads.warehouse_withdraw_deliveries(spark, data_dir).collect(),
        [
            ("dim_customer", 1, "updated", "customer_fname,customer_segment"),
            (FACT_HEADER, 1, "deleted", None),
            (FACT_HEADER, 2, "deleted", None),
            (FACT_HEADER, 4, "inserted", None),
            (FACT_LINEITEM, 1, "updated", "order_id"),
            (FACT_LINEITEM, 2, "deleted", None),
        ],
    )


def test_withdrawals_are_cumulative_and_preserve_geography(spark, store):
    lines_df = create_order_lines_df(
        spark, *[line(n, source_file=f"{n}.csv", order_city=str(n)) for n in (1, 2, 3)]
    )
    rebuild_warehouse(store, lines_df, {})
    snapshots = [dump_stored_rows(store)]
    for row_seq in (1, 2, 1):
        withdraw_source_files(
            store, lines_df, lines_df.filter(f"row_seq = {row_seq}"), {}
        )
        snapshots.append(dump_stored_rows(store))
    assert (
        snapshots[3] == snapshots[2]
        and snapshots[3][DIM_GEOGRAPHY] == snapshots[0][DIM_GEOGRAPHY]
    )
    assert store.read(FACT_HEADER).select("order_id", "geography_key").collect() == [
        (3, 3)
    ]
    assert len(snapshots[3][WITHDRAWN_TABLE]) == 2


def test_rebuild_audit_and_withdrawal_limit_source_scans(
    spark, store, tmp_path, rows_read
):
    records = [
        line(n, order_id=n // 10, source_file=f"{n // 100}.csv") for n in range(1000)
    ]
    lines_df = order_lines(
        spark,
        write_order_lines(tmp_path, *records, line(1000, customer_city="Unknown")),
    )
    assert rows_read(lambda: rebuild_warehouse(store, lines_df, {})) < 11_000
    assert rows_read(validate_file_keys(lines_df).collect) <= 3 * 1001
    faulty_files_df = spark.createDataFrame([("0.csv",)], "source_file string")
    assert (
        rows_read(lambda: withdraw_source_files(store, lines_df, faulty_files_df, {}))
        < 10_000
    )


def test_each_product_dimension_uses_first_valid_line_per_key(spark, store):
    def make_product_line(row_seq, product_id, category_id, department_id, **overrides):
        ids = {
            "product_card_id": product_id,
            "category_id": category_id,
            "department_id": department_id,
        }
        names = dict.fromkeys(
            ("product_name", "category_name", "department_name"), str(row_seq)
        )
        return line(row_seq, **{**ids, **names, **overrides})

    lines_df = create_order_lines_df(
        spark,
        make_product_line(6, 2, 2, 2),
        make_product_line(5, 1, 1, 2),
        make_product_line(4, 1, 2, 1, category_name=None),
        make_product_line(3, 2, 2, 2, order_item_id=2),
        make_product_line(2, 1, 1, 1),
        make_product_line(1, 1, None, 1),
    )
    rebuild_warehouse(store, lines_df, {})
    products_df = store.read("dim_product").select("product_card_id", "product_name")
    assert sorted(products_df.collect()) == [(1, "2"), (2, "6")]
    assert sorted(store.read("dim_product_category").collect()) == [(1, "2"), (2, None)]
    assert sorted(store.read("dim_product_department").collect()) == [
        (1, "2"),
        (2, "5"),
    ]
    quarantined_df = store.read(QUARANTINE)
    assert set(quarantined_df.columns) - set(lines_df.columns) == {"reason"}
    reasons = quarantined_df.select("row_seq", "reason").collect()
    assert sorted(reasons) == [(1, "null_key"), (3, "repeated_item")]

    withdraw_source_files(store, lines_df, lines_df, {})
    assert {table for table, rows in dump_stored_rows(store).items() if rows} == {
        DIM_GEOGRAPHY,
        WITHDRAWN_TABLE,
    }


def test_validation_stores_each_line_once(store, lines):
    for _ in range(2):
        validate_lines(store, lines)
    stored_rows = dump_stored_rows(store)
    assert stored_rows[CLEAN] and stored_rows[QUARANTINE]
    combined_df = store.read(CLEAN).union(store.read(QUARANTINE)).select("row_seq")
    assert sorted(combined_df.collect()) == sorted(lines.select("row_seq").collect())


def test_quarantine_replay_is_idempotent(spark, store, lines, awkward_tables):
    quarantined_df = clean_lines(quarantined_lines(lines), {})
    reviews_df = read_table(spark, awkward_tables, "address_reviews")
    store.publish({QUARANTINE: quarantined_df})
    replay_quarantine(store, reviews_df)
    after_first = dump_stored_rows(store)
    assert (
        after_first[CLEAN]
        and len(after_first[CLEAN]) + len(after_first[QUARANTINE])
        == quarantined_df.count()
    )
    assert quarantined_lines(store.read(CLEAN)).isEmpty()

    replay_quarantine(store, reviews_df)
    after_second = dump_stored_rows(store)
    assert (after_second[CLEAN], after_second[QUARANTINE]) == (
        after_first[CLEAN],
        after_first[QUARANTINE],
    )


def test_dashboard_tables_match_reference_sql(spark, store, awkward_tables):
    refresh_dashboard(store, build_translated_star(spark, awkward_tables).orders())
    for query in (
        delivery.on_time_rate,
        delivery.late_risk_distribution,
        delivery.lead_time_trend,
        delivery.order_volume_by_market,
    ):
        assert_matches_sql(store.read(query.__name__), sql_of(query), awkward_tables)


def test_export_overwrites_previous_export(spark, tmp_path):
    export_csv(spark, {"old": spark.range(9), "kept": spark.range(9)}, str(tmp_path))
    stats_df = export_csv(spark, {"kept": spark.range(2)}, str(tmp_path))
    assert stats_df.collect() == [("kept", "id", 2, 2, 2, None)]
    assert [path.name for path in (tmp_path / "current").iterdir()] == ["kept"]


def test_finish_export_completes_interrupted_swap(spark, tmp_path, monkeypatch):
    export_csv(spark, {"old": spark.range(1)}, str(tmp_path))
    original_move = Files.move

    def fail_on_final_move(files, source, target):
        (stop if target.endswith("/current") else original_move)(files, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Files, "move", fail_on_final_move)
        export_csv(spark, {"new": spark.range(1)}, str(tmp_path))
    finish_export(spark, str(tmp_path))
    assert [path.name for path in (tmp_path / "current").iterdir()] == ["new"]


def test_published_star_schema_has_no_key_violations(spark, awkward_tables):
    audit_rows = loads.star_publish(spark, awkward_tables).collect()
    assert len(audit_rows) == 13
    assert all(row.row_count and not row.bad_rows for row in audit_rows)
    assert not any(row.null_rows for row in audit_rows if row.key_kind == "primary")
