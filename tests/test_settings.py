import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from lading.settings import DEFAULT_SETTINGS, load_settings
from lading.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_folder,
    shared_folder,
    materialise_to_parquet,
)


@pytest.fixture
def load(spark, tmp_path):
    def write_and_load(**values):
        (tmp_path / "warehouse.json").write_text(json.dumps(values))
        return load_settings(spark, str(tmp_path / "warehouse.json"))

    return write_and_load


def test_example_config_matches_defaults(spark):
    settings = load_settings(
        spark, str(Path(__file__).parents[1] / "conf" / "warehouse.json")
    )
    rules = replace(
        settings.cleaning, date_formats=tuple(settings.cleaning.date_formats)
    )
    assert (
        replace(settings, folders=DEFAULT_SETTINGS.folders, cleaning=rules)
        == DEFAULT_SETTINGS
    )


def test_relative_paths_resolve_against_settings_directory(load, tmp_path):
    folders = load(folders={"landing": "in", "archive": "hdfs://nn/old"}).folders
    assert (folders.landing, folders.archive) == (
        f"file:{tmp_path}/in",
        "hdfs://nn/old",
    )


def test_source_headers_are_accepted_as_column_names(load):
    settings = load(tables={"fact_order_header": ["Order Id", "Type", "Geography_Key"]})
    assert settings.tables == {
        "fact_order_header": ("order_id", "payment_type", "geography_key")
    }


def test_overriding_one_place_name_mapping_preserves_the_others(load, spark):
    place_names = load(place_name_lists={"region": {"a": "b"}}).place_names(spark)
    assert place_names["region"] == {"a": "b"}
    assert place_names["country"]["Alemania"] == "Germany"


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ({"cleaning": {"drop_colums": []}}, "Unknown settings"),
        ({"tables": {"dim_planet": ["market"]}}, "Unknown table"),
        ({"tables": {"dim_customer": ["customer_city"]}}, "needs its key"),
        ({"tables": {"dim_customer": ["customer_id", "customer_email"]}}, "can't hold"),
        (
            {"geography_columns": ["market", "customer_state"]},
            "needs all geography columns",
        ),
        (
            {"cleaning": {"drop_columns": ["Shipping Mode"]}},
            "which drop_columns removes",
        ),
        ({"source": {"columns": {"gross_sales": None}}}, "can't hold"),
        ({"source": {"columns": {"dock_door": "varchar"}}}, "a type of"),
    ],
)
def test_invalid_settings_are_rejected(load, values, message):
    with pytest.raises(ValueError, match=message):
        load(**values)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    assert checkpoint(spark.range(3)).count() == 3
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()
    with scratch_folder(spark) as scratch_uri:
        assert materialise_to_parquet(spark.range(3), scratch_uri).count() == 3
        scratch_dir = Path(scratch_uri.removeprefix("file:"))
        assert scratch_dir.parent == checkpoint_dir
    assert not scratch_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
