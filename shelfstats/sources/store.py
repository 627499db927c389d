"""A versioned store of Parquet tables with atomic commits and snapshot isolation for readers.

Jobs replace tables that their own plans still read, and must publish several tables atomically.
Every write therefore goes to a new folder, and a small manifest lists the folders that make up
each table::

    <root>/manifests/0000000007.json
    <root>/<table>/write=<id>/[<column>=<value>/...]part-*.parquet

The manifest also holds *marks*: small metadata values, such as the last merged ``seq``, that let a
job detect input it has already processed. Files are never overwritten or deleted, so a failed job
leaves the last published version intact. A store supports only one writer at a time.
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstats.sources import files

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the store."""


class _ManifestState:
    """Read access to the tables and marks of a single manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    @property
    def _tables(self) -> dict[str, dict]:
        return self._manifest["tables"]

    @property
    def marks(self) -> Mapping[str, Any]:
        """All marks, keyed by name."""
        return self._manifest["marks"]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a full table using the schema it was created with."""
        return self.read_writes(name, self.writes(name))

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read a table, or return ``None`` if it does not exist yet, e.g. before an incremental job's first run."""
        return self.read(name) if self.has(name) else None

    def read_added(self, name: str, since_version: int) -> DataFrame:
        """Read the rows written to a table after the given version, without scanning older files."""
        old_store = Store(self.spark, self.root, since_version)
        old_paths = set(old_store.writes(name)) if old_store.has(name) else set()
        return self.read_writes(
            name, [path for path in self.writes(name) if path not in old_paths]
        )

    def n_writes(self, name: str) -> int:
        """Return the number of writes in an unpartitioned table, or 0 if the table does not exist."""
        return len(self.writes(name)) if self.has(name) else 0

    def writes(self, name: str) -> list[str]:
        """Return the table's data paths, oldest first."""
        if not self.has(name):
            raise MissingTableError(f"The store at {self.root} has no table {name!r}")
        table = self._tables[name]
        return [
            *table["adopted"],
            *(f"{self.root}/{name}/{folder}" for folder in table["folders"]),
        ]

    def writes_with(self, name: str, condition: Column) -> list[str]:
        """Return the :meth:`writes` of an unpartitioned table that contain a row matching the condition."""
        paths = (
            self.read(name)
            .filter(condition)
            .select(F.input_file_name().alias("path"))
            .distinct()
        )
        matched = set(
            paths.agg(F.collect_set(F.element_at(F.split("path", "/"), -2))).first()[0]
        )
        table = self._tables[name]
        external_paths = (
            table["adopted"] if matched.difference(table["folders"]) else []
        )
        return [
            *external_paths,
            *(
                f"{self.root}/{name}/{folder}"
                for folder in table["folders"]
                if folder in matched
            ),
        ]

    def partitions(self, name: str) -> list[dict[str, str]]:
        """Return the partition values, as strings, of each folder in a partitioned table, oldest first."""
        return [
            _parse_partition_values(folder) for folder in self._tables[name]["folders"]
        ]

    def read_partitions(
        self, name: str, predicate: Callable[[dict[str, str]], bool]
    ) -> DataFrame:
        """Read the :meth:`partitions` that match the predicate. Unlike a filter, this avoids listing the others."""
        folders = zip(self.writes(name), self.partitions(name), strict=True)
        return self.read_writes(
            name, [path for path, values in folders if predicate(values)]
        )

    def read_writes(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's :meth:`writes`."""
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema)
        if table["partition_by"]:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.parquet(*paths).select(*schema.names)


class Store(_ManifestState):
    """A store pinned to ``version``, by default the latest when opened. Only its own commits advance it."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        super().__init__(spark, root.rstrip("/"), {"tables": {}, "marks": {}})
        if version is None:
            manifest_names = files.list_visible_names(spark, f"{self.root}/manifests")
            version = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        self.version = version
        if version:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_path(version))
            )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of a mark."""
        return self.marks.get(name, default)

    def latest(self) -> "Store":
        """Open the latest version of this store."""
        return Store(self.spark, self.root)

    def unused_folders(self) -> list[str]:
        """List the folders this version does not reference: replaced tables or partitions, and failed writes."""

        def find_unused(folder: str, used_paths: list[str]) -> Iterator[str]:
            for child in files.list_visible_names(self.spark, folder):
                if subpaths := [
                    path.removeprefix(f"{child}/")
                    for path in used_paths
                    if path.startswith(f"{child}/")
                ]:
                    yield from find_unused(f"{folder}/{child}", subpaths)
                elif child not in used_paths:
                    yield f"{folder}/{child}"

        tables = self._tables.items()
        return [
            path
            for name, table in tables
            for path in find_unused(f"{self.root}/{name}", table["folders"])
        ]

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage writes and marks, and publish them atomically if the block exits without an error."""
        manifest = copy.deepcopy(self._manifest)
        yield Commit(self.spark, self.root, manifest)
        files.create_text(
            self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
        )
        self._manifest = manifest
        self.version += 1
        _log.info("Published version %d of %s", self.version, self.root)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a single table in its own commit, and return the stored result."""
        with self.commit() as commit:
            commit.replace(name, df, partition_by)
        return self.read(name)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"


class Commit(_ManifestState):
    """An open transaction on a store. Writes run eagerly, but are visible only to this commit until published."""

    def mark(self, name: str, value: Any) -> None:
        """Set a small JSON-serializable value to be committed with the tables."""
        self._manifest["marks"][name] = value

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, replacing any existing table of that name."""
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
            "adopted": [],
            "folders": [],
        }

    def adopt(self, name: str, schema: StructType, path: str) -> None:
        """Create a table over external Parquet data, which is read in place and never modified."""
        self.create(name, schema)
        self._tables[name]["adopted"].append(files.qualify_path(self.spark, path))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``."""
        self.create(name, df.schema, partition_by)
        self.append(name, df, partition_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
        gather: bool = True,
    ) -> None:
        """Append ``df`` to the table, creating it if needed. ``options`` are passed to the Parquet writer.

        With ``gather=False`` the rebalance shuffle is skipped, and each task writes a file to every table partition it
        has rows for. Use this when the input is already split into well-sized tasks.
        """
        new_folders = self._write(name, df, partition_by, gather, **(options or {}))
        self._tables[name]["folders"] += new_folders

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_folders = self._write(name, df, partition_by)
        replaced_partitions = [
            _parse_partition_values(folder) for folder in new_folders
        ]
        self.drop_partitions(name, lambda partition: partition in replaced_partitions)
        self._tables[name]["folders"] += new_folders

    def drop_partitions(
        self, name: str, predicate: Callable[[dict[str, str]], bool]
    ) -> None:
        """Drop the partitions whose values, passed as strings, match the predicate."""
        if table := self._tables.get(name):
            table["folders"] = [
                folder
                for folder in table["folders"]
                if not predicate(_parse_partition_values(folder))
            ]

    def drop_writes(self, name: str, paths: Sequence[str]) -> None:
        """Drop the given paths, as accepted by :meth:`read_writes`, from the table."""
        table, dropped = self._tables[name], set(paths)
        table["adopted"] = [path for path in table["adopted"] if path not in dropped]
        table["folders"] = [
            folder
            for folder in table["folders"]
            if f"{self.root}/{name}/{folder}" not in dropped
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        gather: bool = True,
        **options: Any,
    ) -> list[str]:
        if name not in self._tables:
            self.create(name, df.schema, partition_by)
        table = self._tables[name]
        if list(partition_by) != table["partition_by"]:
            raise ValueError(
                f"Table {name!r} is partitioned by {table['partition_by']}"
            )
        df = df.to(StructType.fromJson(table["schema"]))
        if partition_by and gather:
            # Rebalancing avoids small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        table_dir, folders = f"{self.root}/{name}", [f"write={uuid.uuid4()}"]
        df.write.options(**options).partitionBy(*partition_by).parquet(
            f"{table_dir}/{folders[0]}"
        )
        for _ in partition_by:
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in files.list_visible_names(
                    self.spark, f"{table_dir}/{folder}"
                )
            ]
        return folders


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in folder.split("/")[1:])
