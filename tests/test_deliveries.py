"""Tests that file discovery returns each landed file once and lists only new or modified folders."""

import os
from pathlib import Path

import pytest

from shelfstats.sources import deliveries
from shelfstats.sources.landing import landed_files
from tests.rows import values


@pytest.fixture
def find(spark, output, tmp_path, monkeypatch):
    """Provide a function that writes landing files, then discovers and acknowledges new deliveries.

    The function returns the files to be read and all files listed during discovery.
    """
    landing_dir = tmp_path / "landing"
    listed_paths = []

    def get_relative_paths(files_df) -> list[str]:
        return [path.partition("/landing/")[2] for path in values(files_df, "path")]

    def spy_landed_files(session, paths):
        listed_paths.extend(get_relative_paths(landed_files(session, paths)))
        return landed_files(session, paths)

    def write_and_discover(*added_paths: str) -> tuple[list[str], list[str]]:
        for path in map(landing_dir.joinpath, added_paths):
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("a") as file:
                file.write("{}\n")
        listed_paths.clear()
        store = output.latest()
        new_deliveries = deliveries.find_new_deliveries(
            store, "read_files", str(landing_dir)
        )
        with store.commit() as commit:
            new_deliveries.acknowledge(commit)
        assert get_relative_paths(
            landed_files(spark, new_deliveries.paths)
        ) == get_relative_paths(new_deliveries.files)
        return get_relative_paths(new_deliveries.files), sorted(listed_paths)

    monkeypatch.setattr(deliveries, "landed_files", spy_landed_files)
    return write_and_discover


def test_in_order_deliveries_skip_old_folders_and_processed_files_table(find, opened):
    assert find("b/1", "b/2", "c.json", "_draft/1") == 2 * (["b/1", "b/2", "c.json"],)
    assert find("d [1]/1") == 2 * (["d [1]/1"],)
    assert find() == ([], [])
    assert not opened


def test_finds_late_and_modified_deliveries_and_ignores_deleted_ones(find, tmp_path):
    find("b/1", "d/1", "e.json", "f.json")
    assert find("a/1", "g/1") == 2 * (["a/1", "g/1"],)
    assert find("b/2", "e.json") == (["b/2", "e.json"], ["b/1", "b/2", "e.json"])
    os.remove(Path(tmp_path, "landing", "f.json"))
    assert find("c/1") == 2 * (["c/1"],)
    assert find() == ([], [])


def test_finds_deliveries_in_any_subfolder_layout(find):
    find("2024/02/28/1", "2024/03/02/1", "flat/1")
    added_paths = ["2024/02/29/1", "2024/03/03/1", "2025/01/01/1"]
    assert find(*added_paths) == (added_paths, added_paths)
    assert find("flat/deeper/1") == (["flat/deeper/1"], ["flat/1", "flat/deeper/1"])
    assert find("flat/2", "flat/deeper/2")[0] == ["flat/2", "flat/deeper/2"]
    assert find() == ([], [])


def test_missing_landing_folder_raises(find):
    with pytest.raises(FileNotFoundError, match="landing"):
        find()
