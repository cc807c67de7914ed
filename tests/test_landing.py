from lading.sources.bundles import unpack_files
from lading.sources.landing import DropFolder
from lading.sources.records import find_bad_records, read_records
from tests.made_up import build_csv_export, line


def test_large_file_keeps_record_and_line_numbers_across_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "100000"})
    body = [
        "" if i % 7 == 0 else "short" if i % 1000 == 1 else f"{i},é"
        for i in range(40_000)
    ]
    leading_blanks = 150_000
    text = "\n" * leading_blanks + "\r\n".join(["Order Id,Market", *body])
    (tmp_path / "large.csv").write_bytes(text.encode("latin-1"))
    drop_folder = DropFolder(spark, str(tmp_path))
    assert drop_folder.lines.select("block").distinct().count() > 3

    ids = [i for i, record in enumerate(body) if "," in record]
    records_df = read_records(drop_folder.lines).select(
        "record_no", "order_id", "market"
    )
    assert sorted(records_df.collect()) == [
        (record_no, i, "é") for record_no, i in enumerate(ids, 1)
    ]
    bad_line_nos = [
        line_no
        for line_no, record in enumerate(body, leading_blanks + 2)
        if record == "short"
    ]
    assert (
        sorted(row.line_no for row in find_bad_records(drop_folder.lines).collect())
        == bad_line_nos
    )
    assert drop_folder.inventory().collect() == [
        ("large.csv", len(text), 2, len(ids) + len(bad_line_nos))
    ]


def test_repeated_header_is_parsed_as_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Order Id,Market\nOrder Id,Market\n")
    records_df = read_records(DropFolder(spark, str(tmp_path)).lines)
    assert records_df.select("record_no", "order_id", "market").collect() == [
        (1, None, "Market")
    ]


def test_late_arriving_files_are_not_read_or_archived(spark, tmp_path):
    landing_dir = tmp_path / "drop zone"
    landing_dir.mkdir()
    (landing_dir / "early.csv").write_bytes(build_csv_export([line(1)]))
    drop_folder = DropFolder(spark, str(landing_dir))
    (landing_dir / "late.csv").write_bytes(build_csv_export([line(2)]))

    assert [row.order_id for row in read_records(drop_folder.lines).collect()] == [1]
    drop_folder.archive(str(tmp_path / "archive"), drop_folder.stored_names)
    assert [path.name for path in landing_dir.iterdir()] == ["late.csv"]


def test_unpack_files_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    files = {
        "a.gz": bytes(range(256)),
        "old/b.csv": b"",
        "../c.csv": b"c",
        "/d.csv": b"d",
    }
    bundle_df = spark.createDataFrame(
        list(files.items()), "file_name string, content binary"
    )
    unpack_files(bundle_df, str(tmp_path / "my landing"))
    output_paths = [
        path for path in (tmp_path / "my landing").rglob("*") if path.is_file()
    ]
    assert sorted(path.read_bytes() for path in output_paths) == sorted(files.values())
    assert (tmp_path / "my landing" / "old" / "b.csv").exists()
