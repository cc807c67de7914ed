"""End-to-end tests for loading the drop folder into the warehouse via the jobs and the CLI."""

import json
import os

import pytest

from lading.cli import main
from lading.jobs.load import IDLE, PUBLISHED, REFUSED, run_load
from lading.plans.cleaning import CLEAN, QUARANTINE
from lading.schema import (
    DIM_GEOGRAPHY,
    FACT_HEADER,
    FACT_LINEITEM,
    PII_COLUMNS,
    TABLE_COLUMNS,
)
from lading.settings import load_settings
from lading.sources.files import Files
from lading.sources.landing import Inbox
from lading.sources.quarantine import QuarantineFolder
from lading.sources.store import TableStore
from lading.streaming import ingest
from lading.streaming.ingest import ingest_drop_folder
from tests.made_up import build_csv_export, line

EDGE_CASE_FILE_NAMES = [
    ".c.csv",
    "_b.csv",
    "_d=1%+.csv",
    "a.csv",
    "export 2024-01-01T10:00.csv",
]


class JobWorkspace:
    """Test workspace with a settings file and the default directory layout."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.settings = str(folder / "warehouse.json")
        (folder / "warehouse.json").write_text("{}")
        (folder / "landing").mkdir()

    def deliver(self, name, *lines):
        (self.folder / "landing" / name).write_bytes(build_csv_export(list(lines)))

    def files(self, subfolder):
        return sorted(path.name for path in (self.folder / subfolder).rglob("*.csv"))

    def store(self, name):
        return TableStore(self.spark, str(self.folder / name))

    def ingest(self, **options):
        """Run ingestion and return sorted per-file counts without the ``delivery`` column."""
        counts_df = ingest_drop_folder(
            self.spark, load_settings(self.spark, self.settings), **options
        )
        return sorted(map(tuple, counts_df.drop("delivery").collect()))

    def staged_ids(self, table=CLEAN):
        return sorted(
            row.order_id for row in self.store("staging").read(table).collect()
        )

    def release(self, customer_id):
        reviews_path = str(self.folder / "reviews")
        self.spark.sql(
            f"""SELECT 1L review_id, {customer_id}L customer_id, 'release' verdict,
            timestamp_ntz'2021-02-01' reviewed_at, 'Ely' found_city"""
        ).write.parquet(reviews_path)
        assert main(["replay", self.settings, reviews_path]) == 0

    def order_ids(self):
        return sorted(
            row.order_id for row in self.store("warehouse").read(FACT_HEADER).collect()
        )


@pytest.fixture
def site(spark, tmp_path):
    return JobWorkspace(spark, tmp_path)


def test_successful_load_publishes_quarantines_archives_and_logs(spark, site):
    site.deliver("b.csv", line(3, order_id=1, shipping_mode="later file"))
    site.deliver(
        "a.csv", line(1, shipping_mode="first file"), line(2, customer_state="95758")
    )
    with open(site.folder / "landing" / "a.csv", "a") as file:
        file.write("\nEND OF EXPORT\n")
    report = run_load(spark, site.settings)

    assert report.status == PUBLISHED
    assert (report.files, report.rows_read, report.rows_quarantined) == (2, 3, 1)
    assert report.malformed_lines == 1
    assert report.rows_written == {**dict.fromkeys(TABLE_COLUMNS, 1), FACT_LINEITEM: 2}
    tables = site.store("warehouse").snapshot().tables()
    assert {name: tuple(df.columns) for name, df in tables.items()} == TABLE_COLUMNS
    assert tables[FACT_HEADER].first().shipping_mode == "first file"

    [rejected] = (
        QuarantineFolder(spark, str(site.folder / "quarantine")).read().collect()
    )
    assert (rejected.source_file, rejected.record_no) == ("a.csv", 2)
    assert rejected.customer_zipcode == "95758"
    assert not set(PII_COLUMNS) & set(rejected.asDict())
    assert (site.files("landing"), site.files("archive")) == ([], ["a.csv", "b.csv"])
    assert spark.read.json(str(site.folder / "run_log")).first().rows_read == 3

    assert run_load(spark, site.settings).status == IDLE
    assert site.order_ids() == [1]


def test_key_violations_reject_load_without_publishing_or_archiving(spark, site):
    site.store("warehouse").publish({FACT_HEADER: spark.range(7, 8).toDF("order_id")})
    site.deliver(
        "a.csv",
        line(1),
        line(1),
        line(2, department_id=None),
        line(3, order_customer_id=404),
    )
    report = run_load(spark, site.settings)

    assert report.status == REFUSED
    assert (
        "primary key fact_order_lineitem(order_item_id) has 2 bad rows"
        in report.problem
    )
    assert "primary key dim_product_department" in report.problem
    assert "foreign key fact_order_header(order_customer_id)" in report.problem
    assert "has 1 bad rows (such as [404])" in report.problem
    assert (site.order_ids(), site.files("landing")) == ([7], ["a.csv"])


def test_rejected_load_still_writes_quarantine(spark, site):
    site.deliver("a.csv", line(1), line(1), line(2, customer_city="Unknown"))
    assert run_load(spark, site.settings).status == REFUSED
    [rejected] = (
        QuarantineFolder(spark, str(site.folder / "quarantine")).read().collect()
    )
    assert rejected.record_no == 3


def test_quarantine_write_failure_prevents_publish(spark, site, monkeypatch):
    def fail_write(*_):
        raise OSError("no space")

    monkeypatch.setattr(QuarantineFolder, "write", fail_write)
    site.deliver("a.csv", line(1), line(2, customer_city="Unknown"))
    with pytest.raises(OSError, match="no space"):
        run_load(spark, site.settings)
    assert (site.store("warehouse").snapshot().version, site.files("landing")) == (
        0,
        ["a.csv"],
    )


def test_header_only_files_do_not_truncate_warehouse(spark, site):
    site.store("warehouse").publish({FACT_HEADER: spark.range(7, 8).toDF("order_id")})
    site.deliver("header only.csv")
    assert run_load(spark, site.settings).status == IDLE
    assert site.order_ids() == [7]


def test_interrupted_archiving_resumes_without_reloading(spark, site, monkeypatch):
    site.deliver("a.csv", line(1))
    site.deliver("b.csv", line(2))
    original_move = Files.move

    def fail_on_second_file(files, source, target):
        if source.endswith("b.csv"):
            raise OSError("stopped")
        original_move(files, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Files, "move", fail_on_second_file)
        run_load(spark, site.settings)
    assert site.files("landing") == ["b.csv"]

    assert run_load(spark, site.settings).status == IDLE
    assert (site.order_ids(), site.files("archive")) == ([1, 2], ["a.csv", "b.csv"])


def test_files_with_edge_case_names_are_loaded_counted_and_archived(spark, site):
    for i, name in enumerate(EDGE_CASE_FILE_NAMES):
        site.deliver(name, line(i, order_date="soon" if i == 1 else None))
    report = run_load(spark, site.settings)
    assert (report.files, report.unreadable_dates, site.order_ids()) == (
        5,
        1,
        [0, 1, 2, 3, 4],
    )
    assert (site.files("landing"), site.files("archive")) == ([], EDGE_CASE_FILE_NAMES)
    file_log_df = spark.read.json(str(site.folder / "run_log/files/*"))
    counts_df = file_log_df.select("source_file", "lines_read", "unreadable_dates")
    assert sorted(counts_df.collect()) == [
        (name, 1, name == "_b.csv") for name in EDGE_CASE_FILE_NAMES
    ]


def test_load_is_rejected_when_all_records_are_malformed(spark, site):
    (site.folder / "landing" / "a.csv").write_text("Order Id,Market\n1,North,\n")
    assert main(["load", site.settings]) == 1
    assert site.files("landing") == ["a.csv"]


def test_ingestion_reports_status_and_counts_for_every_file(site):
    for i, name in enumerate(EDGE_CASE_FILE_NAMES):
        site.deliver(name, line(i))
    site.deliver("header only.csv")
    site.deliver(
        "mixed.csv", line(7, order_date="soon"), line(8, customer_city="Unknown")
    )
    (site.folder / "landing" / "nothing.csv").touch()
    (site.folder / "landing" / "wrong.csv").write_text("Order Id,Market\n1,North,\n")
    os.utime(site.folder / "landing" / "a.csv", (10**9, 10**9))

    assert site.ingest(files_per_batch=6) == [
        *[(name, "loaded", 1, 0, 1, 0, 0) for name in EDGE_CASE_FILE_NAMES],
        ("header only.csv", "empty", 0, 0, 0, 0, 0),
        ("mixed.csv", "loaded", 2, 0, 1, 1, 1),
        ("nothing.csv", "empty", 0, 0, 0, 0, 0),
        ("wrong.csv", "refused", 1, 1, 0, 0, 0),
    ]
    assert site.staged_ids() == [0, 1, 2, 3, 4, 7]
    assert site.files("archive") == [
        *EDGE_CASE_FILE_NAMES,
        "header only.csv",
        "mixed.csv",
        "nothing.csv",
    ]
    assert (site.files("landing"), site.files("refused")) == ([], ["wrong.csv"])
    assert len(site.files("quarantine/current/file=mixed.csv")) == 1
    assert site.ingest() == []


def test_reused_file_name_is_staged_exactly_once_after_checkpoint_loss(
    site, monkeypatch
):
    def fail_archive(*_):
        raise OSError("stopped")

    site.deliver("a.csv", line(1), line(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Inbox, "archive", fail_archive)
        site.ingest()
    (site.folder / "staging" / "checkpoint").rename(site.folder / "mislaid")
    for order_id in (2, 3):
        site.deliver("a.csv", line(order_id))
        site.ingest()
    assert site.staged_ids() == [1, 1, 2, 3]
    assert (site.files("landing"), site.files("archive")) == ([], ["a.csv"] * 3)


def test_load_and_staged_build_assign_same_geography_keys(site):
    def run_and_get_keys(command):
        assert main([command, site.settings]) == 0
        geography_df = site.store("warehouse").read(DIM_GEOGRAPHY)
        return dict(geography_df.select("geography_key", "order_city").collect())

    lines = line(1, order_city="A", customer_city="Unknown"), line(2, order_city="B")
    site.deliver("a.csv", *lines)
    assert run_and_get_keys("load") == {1: "A", 2: "B"}
    site.deliver("a.csv", *lines)
    site.ingest()
    assert run_and_get_keys("build") == {1: "A", 2: "B"} and site.order_ids() == [2]
    site.release(1)
    assert run_and_get_keys("build") == {1: "A", 2: "B"} and site.order_ids() == [1, 2]
    assert site.files("quarantine/current") == []


def test_source_schema_is_configurable_via_settings(spark, site):
    source = {
        "columns": {"dock_door": "string", "gross_sales": None, "amount": "double"},
        "header_names": {"Sales": "amount"},
        "missing_values": ["-1", "?"],
    }
    tables = {FACT_HEADER: ["Order Id", "Dock Door", "Sales"]}
    settings = {
        "source": source,
        "cleaning": {"quarantine_bad_dates": True},
        "tables": tables,
    }
    (site.folder / "warehouse.json").write_text(json.dumps(settings))
    text = "Order Id,Customer Id,Dock Door,Sales,Order Date\n1,1,NA,2.5,?\n2,1,?,-1,?\n3,1,,,soon\n"

    (site.folder / "landing" / "a.csv").write_text(text)
    report = run_load(spark, site.settings)
    assert (report.rows_quarantined, report.unreadable_dates) == (1, 1)
    published_df = site.store("warehouse").read(FACT_HEADER)
    assert sorted(published_df.collect()) == [(1, "NA", 2.5), (2, None, None)]

    (site.folder / "landing" / "a.csv").write_text(text)
    site.ingest()
    site.release(1)
    quarantine_df = (
        site.store("staging").read(QUARANTINE).select("order_id", "dock_door", "reason")
    )
    assert (site.staged_ids(), quarantine_df.collect()) == (
        [1, 2],
        [(3, "", "bad_date")],
    )


def test_inspect_reports_bad_records_without_moving_files(spark, site):
    site.deliver("a.csv", line(1), line(2, days_real="two"))
    assert main(["inspect", site.settings, str(site.folder / "findings")]) == 0
    bad_records_df = spark.read.csv(
        str(site.folder / "findings" / "bad_records"), header=True
    )
    assert bad_records_df.collect() == [
        ("a.csv", "3", "days_real", "bad_number", "two")
    ]
    assert site.files("landing") == ["a.csv"]


def test_cli_pipeline_from_ingest_to_dashboard(spark, site):
    unknown_city_line = line(2, customer_id=5, customer_city="Unknown")
    site.deliver("a.csv", line(1, order_country="Alemania"), unknown_city_line)
    assert main(["ingest", site.settings]) == 0
    site.deliver("b.csv", line(3, days_real=9), line(1))
    assert main(["ingest", site.settings]) == 0

    site.release(5)
    for command in ("build", "export", "dashboard"):
        assert main([command, site.settings]) == 0

    assert site.order_ids() == [1, 2, 3]
    exported_df = spark.read.csv(
        str(site.folder / "export/current/dim_geography"), header=True
    )
    countries_df = exported_df.select("geography_key", "order_country")
    assert sorted(countries_df.collect()) == [("1", "Germany"), ("2", "x")]
    assert site.store("dashboard").read(
        "on_time_rate"
    ).first().on_time_rate == pytest.approx(2 / 3)


def test_cli_lists_and_runs_queries(spark, sample_tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "on_time_rate: The share of shipped orders" in capsys.readouterr().out
    assert (
        main(["query", "row_audit", sample_tables, "--output", str(tmp_path / "audit")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 11


def test_ingestion_packs_small_files_into_fewer_tasks(spark, site, monkeypatch):
    file_count = 4 * max(spark.sparkContext.defaultParallelism, 16)
    for i in range(file_count):
        site.deliver(f"{i}.csv", line(i))
    queries = []
    original_run_batches = ingest.run_batches

    def spy_run_batches(*args):
        queries.append(original_run_batches(*args))
        return queries[-1]

    monkeypatch.setattr(ingest, "run_batches", spy_run_batches)
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    assert len(site.ingest()) == file_count
    assert site.staged_ids() == list(range(file_count))
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(queries[0].runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= file_count / 2
