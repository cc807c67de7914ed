from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lading.sources.formats import CSV
from lading.sources.quarantine import QuarantineFolder
from lading.sources.store import TableStore
from tests.made_up import (
    EDGE_CASE_NUMBERS,
    EDGE_CASE_TEXTS,
    create_order_lines_df,
    line,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def sizes(store):
    return {table: df.count() for table, df in store.snapshot().tables().items()}


def test_failed_publish_leaves_existing_tables_unchanged(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        store.publish({"a": spark.range(5), "b": failing_df})
    assert sizes(store) == {"a": 1, "b": 2}
    assert len(store.files.names(f"{store.folder}/data")) == 1


def test_writes_are_isolated_until_commit(spark, store):
    store.publish({"a": spark.range(1)})
    snapshot_df = store.read("a")
    with store.transaction() as transaction:
        transaction.append({"a": spark.range(2), "b": spark.range(4)})
        assert transaction.read("a").count() == 3
        assert sizes(store) == {"a": 1}
    assert sizes(store) == {"a": 3, "b": 4}
    assert snapshot_df.count() == 1


def test_concurrent_write_conflict_fails_the_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.append({"a": spark.range(1)})
        store.publish({"a": spark.range(2)})
    assert sizes(store) == {"a": 2}


def test_append_rejects_schema_mismatch(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(ValueError, match="differ"), store.transaction() as transaction:
        transaction.append({"a": spark.range(1).toDF("other")})


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    for _ in range(3):
        with store.transaction() as transaction:
            transaction.append({"a": spark.range(2)})
    assert store.unused_folders() == []
    store.compact("a")
    assert sizes(store) == {"a": 6}
    assert len(store.snapshot().paths("a")) == 1
    assert len(store.unused_folders()) == 3


def test_read_returns_latest_upserted_row_before_and_after_compaction(spark, store):
    for value, num_keys in (("old", 3), ("new", 1)):
        with store.transaction() as transaction:
            transaction.upsert(
                "a", spark.range(num_keys).withColumn("value", F.lit(value)), "id"
            )
    assert sorted(store.read("a", matching=spark.range(2)).collect()) == [
        (0, "new"),
        (1, "old"),
    ]
    store.compact("a")
    assert sorted(store.read("a").collect()) == [(0, "new"), (1, "old"), (2, "old")]
    assert spark.read.parquet(*store.snapshot().paths("a")).count() == 3
    with pytest.raises(
        ValueError, match="not both"
    ), store.transaction() as transaction:
        transaction.append({"a": spark.range(1)})


def test_route_rejects_rows_with_unknown_destination(spark, store):
    with pytest.raises(
        ValueError, match="bound for"
    ), store.transaction() as transaction:
        transaction.route(spark.range(2), F.when(F.col("id") == 0, "a"), ["a", "b"])


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamp = datetime(2021, 3, 14, 2, 30)
    rows = [
        *[
            (text, 0.1 + 0.2, timestamp)
            for text in [*EDGE_CASE_TEXTS[1:], "007", "\\N", None]
        ],
        *[("x", number, None) for number in [*EDGE_CASE_NUMBERS, 5e-324]],
        (None, None, None),
    ]
    store = TableStore(spark, str(tmp_path), CSV)
    store.publish(
        {"t": spark.createDataFrame(rows, "t string, n double, m timestamp_ntz")}
    )
    assert sorted(repr(tuple(row)) for row in store.read("t").collect()) == sorted(
        map(repr, rows)
    )


def test_rerun_overwrites_quarantine_only_for_reprocessed_files(spark, tmp_path):
    quarantine = QuarantineFolder(spark, str(tmp_path))
    initial_df = create_order_lines_df(
        spark, *[line(i, source_file=name) for i, name in enumerate("abcd")]
    )
    quarantine.write(initial_df.filter("source_file < 'd'"), initial_df, "row_seq")
    assert sorted(path.parent.name for path in tmp_path.rglob("file=*/*.csv")) == [
        "file=a",
        "file=b",
        "file=c",
    ]

    rerun_df = create_order_lines_df(
        spark, line(8, source_file="a"), line(9, source_file="b")
    )
    quarantine.write(rerun_df.filter("source_file = 'a'"), rerun_df, "row_seq")
    quarantined_df = quarantine.read().select("source_file", "row_seq")
    assert sorted(quarantined_df.collect()) == [("a", 8), ("c", 2)]
    for name, row_seqs in (("a", ["8"]), ("c", ["2"])):
        csv_df = spark.read.csv(str(tmp_path / "current" / f"file={name}"), header=True)
        assert [row.row_seq for row in csv_df.collect()] == row_seqs
    assert not (tmp_path / "current" / "file=b").exists()
    assert len(quarantine.unused_folders()) == 1
    assert not any("made-up" in path.read_text() for path in tmp_path.rglob("*.csv"))
