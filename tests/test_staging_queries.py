"""Test the staging queries against plain Python reference implementations on the sample files."""

from lading.jobs.build import rebuild_from_staging
from lading.plans.cleaning import CLEAN, QUARANTINE, stage_lines
from lading.queries import streams
from lading.settings import Folders, Settings
from lading.sources.store import TableStore
from lading.sources.tables import read_table
from tests import plain_csv
from tests.comparison import assert_same_rows
from tests.made_up import create_order_lines_df, line


def test_source_schema_change_is_handled_through_settings(spark, sample_tables):
    expected = []
    for file_name, _, records, _ in plain_csv.read_landed_files(
        sample_tables, ("", "NULL", "see invoice")
    ):
        for record_no, record in enumerate(records, 1):
            reason = "bad_date" if plain_csv.unreadable_dates(record) else None
            expected.append(
                (
                    *(
                        file_name,
                        record_no,
                        int(record["Order Item Id"]),
                        record.get("Dock Door"),
                    ),
                    plain_csv.parse_number(record.get("Sales")),
                    *(
                        record.get("Order Zipcode"),
                        record.get("Customer Lname", "Unknown"),
                    ),
                    *(
                        plain_csv.parse_timestamp(record.get(header))
                        for header in plain_csv.DATE_HEADERS
                    ),
                    "unknown_city" if plain_csv.has_unknown_city(record) else reason,
                )
            )
    assert_same_rows(
        streams.source_schema_change(spark, sample_tables).collect(), expected
    )


def test_staged_warehouse_contains_accepted_and_released_lines(spark, large_tables):
    translations = {
        row[:2]: row[2]
        for row in read_table(spark, large_tables, "place_names").collect()
    }
    reviews_df = read_table(spark, large_tables, "address_reviews").dropna(
        subset="reviewed_at"
    )
    corrected_cities = {
        str(review.customer_id): (
            review.found_city if review.verdict == "release" else None
        )
        for review in reviews_df.orderBy("reviewed_at", "review_id").collect()
    }

    def translate_place_name(record, header, default="Unknown"):
        place_type = header.split()[-1].lower()
        name = record.get(header, default)
        name = name.strip() if place_type == "region" else name
        return translations.get((place_type, name), name)

    geography_keys = {}
    orders = {}
    customers = {}
    products = {}
    expected = []
    files = sorted(plain_csv.read_landed_files(large_tables))
    for record in (record for _, _, records, _ in files for record in records):
        headers = (
            "Market",
            "Order Region",
            "Order Country",
            "Order State",
            "Order City",
        )
        location = tuple(translate_place_name(record, header) for header in headers)
        key = geography_keys.setdefault(location, len(geography_keys) + 1)
        zip_code = record.get("Customer Zipcode")
        city = record.get("Customer City")
        if plain_csv.has_unknown_city(record):
            if (city := corrected_cities.get(record["Customer Id"])) in (
                None,
                "Unknown",
            ):
                continue
            if record.get("Customer State") in ("95758", "91732"):
                zip_code = record["Customer State"]
        ordered_at = plain_csv.parse_timestamp(record.get(plain_csv.DATE_HEADERS[0]))
        address = city, zip_code, translate_place_name(record, "Customer Country", None)
        expected.append(
            (
                *(int(record["Order Item Id"]), int(record["Order Id"])),
                plain_csv.parse_number(record.get("Sales")),
                products.setdefault(
                    record["Product Card Id"], record.get("Product Name")
                ),
                *orders.setdefault(record["Order Id"], (ordered_at, key, location[2])),
                *customers.setdefault(record["Customer Id"], address),
            )
        )
    assert_same_rows(
        streams.staged_warehouse_build(spark, large_tables).collect(), expected
    )


def test_rebuild_shares_scans_of_staged_lines(spark, tmp_path, rows_read):
    folders = Folders(
        staging=str(tmp_path / "staging"), warehouse=str(tmp_path / "warehouse")
    )
    invalid_lines = [line(1000, order_item_id=1), line(1001, order_id=None)]
    raw_df = create_order_lines_df(
        spark, *[line(n, order_id=n // 10) for n in range(1000)], *invalid_lines
    )
    staged_df = stage_lines(raw_df.withColumnRenamed("row_seq", "record_no"), {})
    TableStore(spark, folders.staging).publish(
        {CLEAN: staged_df, QUARANTINE: staged_df.limit(0)}
    )

    assert (
        0 < rows_read(lambda: rebuild_from_staging(spark, Settings(folders))) < 11_000
    )
    quarantined_df = (
        TableStore(spark, folders.warehouse)
        .read(QUARANTINE)
        .select("record_no", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        (1000, "repeated_item"),
        (1001, "null_key"),
    ]
