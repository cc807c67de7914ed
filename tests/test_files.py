"""Tests for bulk file listing and moves."""

import os

import pytest

from lading.sources.files import Files


def test_bulk_list_and_move_use_few_py4j_calls(spark, tmp_path, monkeypatch):
    names = sorted(f"export {i}, 100%+é=.csv" for i in range(500))
    (tmp_path / "drop zone").mkdir()
    for name in names:
        (tmp_path / "drop zone" / name).touch()
    files = Files(spark)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert files.names(f"{tmp_path}/drop zone") == names
    files.move_all(
        f"{tmp_path}/drop zone", f"{tmp_path}/taken", {name: name for name in names}
    )
    assert sum(calls) < 100
    assert sorted(os.listdir(tmp_path / "taken")) == names
    assert files.names(f"{tmp_path}/drop zone") == []


def test_move_all_moves_checksums_and_does_not_overwrite(spark, tmp_path):
    files = Files(spark)
    source = tmp_path / "source"
    target = tmp_path / "target"
    files.create_text(f"{source}/a", "first")
    files.move_all(str(source), str(target), {"a": "b"})
    assert (os.listdir(source), sorted(os.listdir(target))) == ([], [".b.crc", "b"])

    (source / "c").write_text("new")
    (target / "c").write_text("old")
    with pytest.raises(FileExistsError):
        files.move_all(str(source), str(target), {"c": "c"})
    assert ((source / "c").read_text(), (target / "c").read_text()) == ("new", "old")
