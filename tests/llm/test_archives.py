"""Tests for web archive I/O. All pages and archives defined here, valid or corrupt, are synthetic."""

import gzip
import io
import json
import zipfile
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lading.llm import queries
from lading.llm.archive_reader import list_packages, read_index, read_records
from lading.llm.archive_writer import write_packages
from lading.llm.zip_directory import DamagedArchive, list_members, stream_member
from lading.sources.tables import read_table

PAGES = [
    (1, "http://a.example/1", "<p>é</p>"),
    (4, "http://a.example/ 4\r\nX: y", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (5, "http://b.example/5", None),
    (6, "http://b.example/6", ""),
    (7, "http://b.example/7", "\r\n\r\nWARC/1.1\r\n\r\nPK\5\6" + "long" * 500_000),
    (8, "http://b.example/8", "twice"),
    (8, "http://b.example/8", "twice"),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'extra' AS digest", "'extra' AS payload")


def expected_report(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_page_id = max(
            other[0] or 0 for other in pages if (other[2] or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id == max_page_id else ("revisit", max_page_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_reference


def make_third_party_package(path, index_name, method=zipfile.ZIP_STORED, shift=0):
    """Write a third-party-style WACZ package with two records each in a plain and a gzipped WARC."""
    index_lines = ["!meta 0 {}\n"]
    with zipfile.ZipFile(path, "w") as package:
        for name, encode in (("plain.warc", bytes), ("größe.warc.gz", gzip.compress)):
            content = b""
            for url in (f"urn:{name}:1", f"urn:{name}:2"):
                header = (
                    f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
                )
                record = encode(
                    f"{header}Content-Length: 2\r\n\r\n{url[-2:]}\r\n\r\n".encode()
                )
                location = {
                    "offset": str(len(content) + shift),
                    "length": str(len(record)),
                }
                index_lines.append(
                    f"key 2020 {json.dumps({'url': url, 'filename': name} | location)}\n"
                )
                content += record
            package.writestr(f"archive/{name}", content, method)
        encode = gzip.compress if index_name.endswith(".gz") else bytes
        package.writestr(
            index_name, b"".join(encode(line.encode()) for line in index_lines)
        )


def test_archived_pages_round_trips_sample_data(spark, sample_tables):
    pages = read_table(spark, sample_tables, "pages").collect()
    actual = queries.archived_pages(spark, sample_tables).collect()
    assert Counter(map(tuple, actual)) == Counter(expected_report(pages))


@pytest.mark.parametrize("pages", [PAGES, []])
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, pages):
    make_pages_df(spark, pages).write.parquet(f"{tmp_path}/pages.parquet")
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected_report(pages))


def test_packages_are_valid_and_files_not_in_manifest_are_ignored(spark, tmp_path):
    folder = tmp_path / "my archive 100%"
    write_packages(
        make_pages_df(spark, PAGES), str(folder), min_revisit_bytes=1, package_records=2
    )
    paths = list(folder.glob("*.wacz"))
    assert len(paths) >= 4
    for package in map(zipfile.ZipFile, paths):
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            content = package.read(resource["path"])
            assert resource["hash"] == f"sha256:{sha256(content).hexdigest()}"
    (folder / "lost-attempt.wacz").write_bytes(paths[0].read_bytes()[:50])
    records = read_records(
        read_index(list_packages(spark, str(folder))), split_bytes=99
    ).collect()
    assert {row.page_id for row in records if row.record_type == "revisit"} == {1, None}
    (response,) = [row for row in records if row.page_id == 4]
    assert response.url == "http://a.example/%204%0D%0AX:%20y"
    assert response.payload == "<p>é</p>".encode()


@pytest.mark.parametrize("index_name", ["indexes/index.cdx", "indexes/index.cdxj.gz"])
def test_reads_filtered_records_from_third_party_zip64_package(
    spark, tmp_path, monkeypatch, index_name
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    make_third_party_package(tmp_path / "crawl 1.wacz", index_name)
    assert b"PK\6\6" in (tmp_path / "crawl 1.wacz").read_bytes()
    index_df = read_index(list_packages(spark, str(tmp_path))).filter("url LIKE '%:2'")
    assert sorted(
        (row.url, row.payload) for row in read_records(index_df).collect()
    ) == [
        ("urn:größe.warc.gz:2", b":2"),
        ("urn:plain.warc:2", b":2"),
    ]


@pytest.mark.parametrize(
    "flaw",
    [{"method": zipfile.ZIP_DEFLATED}, {"index_name": "notes.txt"}, {"shift": 3}],
)
def test_malformed_package_error_includes_file_name(spark, tmp_path, flaw):
    make_third_party_package(
        tmp_path / "flawed.wacz", **{"index_name": "indexes/index.cdx"} | flaw
    )
    with pytest.raises(PythonException, match="DamagedArchive: .*flawed.wacz"):
        read_index(list_packages(spark, str(tmp_path))).collect()


def test_reads_member_at_offset_above_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away" * 1000, zipfile.ZIP_DEFLATED)
            package.comment = b"PK\5\6" + bytes(40)
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = list_members(file)
        assert member.header_offset == 5 * 2**30
        assert b"".join(stream_member(file, member)) == b"away" * 1000


def test_empty_zip_has_no_members_and_truncated_zip_raises():
    content = io.BytesIO()
    zipfile.ZipFile(content, "w").close()
    assert list_members(pa.BufferReader(content.getvalue())) == []
    for truncated in (
        b"",
        content.getvalue()[:-1],
        b"padding" + content.getvalue()[:-1],
    ):
        with pytest.raises(DamagedArchive):
            list_members(pa.BufferReader(truncated))
