"""Incremental file discovery in a landing directory, without listing the files of processed deliveries.

A *delivery* is a directory of files or a single file. A directory with subdirectories, such as one per month, is a
*branch* and only groups deliveries. A job's cursor holds the branches, a high-water mark (the greatest path seen) and
a checksum of the deliveries up to that mark. Deliveries past the mark are new. If the checksum matches, nothing else
is inspected. A mismatch means a delivery arrived late or was modified, and the job's manifest table of processed
files identifies which.

Files added to a processed delivery are detected by the directory's modification time. Object stores do not track
it, so deliveries on an object store must be complete when they become visible.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfstats.sources import files
from shelfstats.sources.files import FileEntry
from shelfstats.sources.landing import as_literal, landed_files, collect_file_paths
from shelfstats.sources.store import Commit, Store

_VERSION = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("ms", "UTC")}
)


@dataclass(frozen=True)
class PendingDeliveries:
    """Deliveries a job has not yet processed: the ``paths`` to read, with one metadata row per file in ``files``."""

    paths: list[str]
    files: DataFrame
    folders: list[FileEntry]
    record: str
    cursor: dict

    def acknowledge(self, commit: Commit) -> None:
        """Mark these deliveries as processed and advance the cursor as part of ``commit``."""
        folders_df = _entries_to_df(commit.spark, self.folders)
        commit.append(
            self.record, self.files.unionByName(folders_df, allowMissingColumns=True)
        )
        commit.mark(f"{self.record}_cursor", self.cursor)


def find_new_deliveries(
    store: Store, manifest_table: str, landing: str
) -> PendingDeliveries:
    """Return the deliveries in the landing directory that are not yet acknowledged in ``manifest_table``."""
    spark = store.spark
    cursor = store.mark(
        f"{manifest_table}_cursor",
        {"branches": [], "last": "", "checksum": _checksum([])},
    )
    branches = set(cursor["branches"])
    all_entries = list(_list_deliveries(spark, landing, branches))
    new_entries = [entry for entry in all_entries if entry.path > cursor["last"]]
    old_entries = [entry for entry in all_entries if entry.path <= cursor["last"]]
    changed = (
        []
        if _checksum(old_entries) == cursor["checksum"]
        else _filter_unacknowledged(store, manifest_table, old_entries)
    )

    # Capture directory metadata before listing files, so a file that arrives in between is not marked as processed.
    pending = list(_expand_branches(spark, [*changed, *new_entries], branches))
    seen = {*all_entries} - {*changed, *new_entries} | {*pending}
    high_water_mark = max([cursor["last"], *(entry.path for entry in seen)])
    cursor = {
        "branches": sorted(branches),
        "last": high_water_mark,
        "checksum": _checksum(seen),
    }

    paths = [as_literal(entry.path) for entry in new_entries]
    new_files = landed_files(spark, paths)
    if changed:
        late_files = landed_files(spark, [as_literal(entry.path) for entry in changed])
        late_files = late_files.join(
            store.read(manifest_table), _VERSION.names, "left_anti"
        )
        paths = paths + collect_file_paths(late_files)
        new_files = new_files.unionByName(late_files)
    return PendingDeliveries(
        paths,
        new_files,
        [entry for entry in pending if entry.is_folder],
        manifest_table,
        cursor,
    )


def _list_deliveries(
    spark: SparkSession, folder: str, branches: set[str]
) -> Iterator[FileEntry]:
    for entry in files.entries(spark, folder):
        yield from (
            _list_deliveries(spark, entry.path, branches)
            if entry.path in branches
            else [entry]
        )


def _expand_branches(
    spark: SparkSession, entries: Iterable[FileEntry], branches: set[str]
) -> Iterator[FileEntry]:
    """Recursively expand ``entries`` into deliveries, adding newly discovered branches to ``branches`` in place."""
    for entry in entries:
        if entry.is_folder and files.has_subfolders(spark, entry.path):
            branches.add(entry.path)
            yield from _expand_branches(
                spark, files.entries(spark, entry.path), branches
            )
        else:
            yield entry


def _filter_unacknowledged(
    store: Store, manifest_table: str, entries: list[FileEntry]
) -> list[FileEntry]:
    unmatched_df = _entries_to_df(store.spark, entries).join(
        store.read(manifest_table), _VERSION.names, "left_anti"
    )
    paths = {row.path for row in unmatched_df.collect()}
    return [entry for entry in entries if entry.path in paths]


def _entries_to_df(spark: SparkSession, entries: list[FileEntry]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in entries], _VERSION)
    )


def _checksum(entries: Iterable[FileEntry]) -> str:
    return hashlib.sha256(repr(sorted(map(tuple, entries))).encode()).hexdigest()
