"""A versioned store that publishes a job's outputs atomically.

Spark cannot atomically replace multiple Parquet directories. A job therefore writes its outputs to new subdirectories
and then commits a small JSON manifest listing the current outputs. Readers use the highest-numbered manifest, so they
never see partial results, and a job that fails midway has no visible effect. Files are never overwritten or deleted.
Assumes a single writer at a time.

    <root>/versions/0000000007.json
    <root>/<output name>/<unique id>/part-...
    <root>/latest/<export name>/part-...
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reckonry.errors import InvalidInput, MissingOutput, ConcurrentWriteError
from reckonry.runtime import files
from reckonry.runtime.session import create_empty_dataframe

# Marker file that records the unique ID of each directory in ``latest``.
_EDITION = "_edition"


@dataclass(frozen=True)
class StoredTable:
    """A table backed by zero or more Parquet directories."""

    schema: StructType
    paths: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema).parquet(*self.paths)
            if self.paths
            else create_empty_dataframe(spark, self.schema)
        )


@dataclass
class Version:
    """A snapshot of a store's outputs.

    ``folders`` maps each export, report or model to its unique ID. ``notes`` holds job metadata that persists
    between runs.
    """

    store: Store
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingOutput(f"{self.store.root} holds no table {name}")
        return self.tables[name].read(self.store.spark)

    def folder(self, name: str) -> str:
        """Return the path to this version's export, report or model, which is under ``latest`` until superseded."""
        if name not in self.folders:
            raise MissingOutput(f"{self.store.root} holds no {name}")
        versioned_path = f"{self.store.root}/{name}/{self.folders[name]}"
        return (
            versioned_path
            if files.exists(self.store.spark, versioned_path)
            else f"{self.store.root}/latest/{name}"
        )


class Draft(Version):
    """An uncommitted version. It reads its own writes, which are hidden from other readers until published.

    Different outputs may be written from different threads.
    """

    def new_path(self, name: str) -> str:
        return f"{self.store.root}/{name}/{uuid4().hex}"

    def _write(
        self, name: str, df: DataFrame, retained_paths: Iterable[str]
    ) -> DataFrame:
        df.write.parquet(path := self.new_path(name))
        self.tables[name] = StoredTable(df.schema, (*retained_paths, path))
        return StoredTable(df.schema, (path,)).read(self.store.spark)

    def new_folder(self, name: str) -> str:
        """Register and return the output path for the next version of an export, report or model."""
        path = self.new_path(name)
        self.folders[name] = files.base_name(path)
        return path

    def ensure(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable(schema))

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register the Parquet data at ``path`` as the table. It is not copied, so it must not be moved or modified."""
        if not files.exists(self.store.spark, path):
            raise InvalidInput(f"{path} does not exist")
        self.tables[name] = StoredTable(
            schema, (files.qualify_path(self.store.spark, path),)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        return self._write(name, df, ())

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the new rows read back from storage."""
        self.ensure(name, df.schema)
        return self._write(name, df, self.tables[name].paths)

    def withdraw(self, *names: str) -> None:
        """Remove outputs from this version. Earlier versions are unaffected."""
        for name in names:
            self.tables.pop(name, None)
            self.folders.pop(name, None)

    def project(self, name: str, source: str, columns: Sequence[str]) -> None:
        """Define table ``name`` as a projection of ``source``. They share files, so no data is written."""
        self.tables[name] = StoredTable(
            self.read(source).select(*columns).schema, self.tables[source].paths
        )

    def publish(self, **notes: object) -> Version:
        """Commit all changes atomically. Paths are recorded relative to the root so the store can be moved."""
        published = Version(
            self.store, self.number + 1, self.tables, self.folders, self.notes | notes
        )
        root_prefix = f"{self.store.root}/"
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "parts": [path.removeprefix(root_prefix) for path in table.paths],
            }
            for name, table in self.tables.items()
        }
        manifest = json.dumps(
            {"tables": tables, "folders": self.folders, "notes": published.notes}
        )
        try:
            files.create(
                self.store.spark,
                self.store.version_path(published.number),
                manifest.encode(),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.store.root} has moved on from version {self.number}"
            ) from error
        _promote_exports(published)
        return published


def _promote_exports(version: Version) -> None:
    """Move the version's exports into ``latest`` and superseded exports back to their versioned paths.

    Each export is always at one of these two paths, so the next publish recovers from an interrupted promotion.
    """
    spark = version.store.spark
    root = version.store.root
    promoted_ids = {
        files.base_name(path): files.read_text(spark, f"{path}/{_EDITION}")
        for path in files.list_entries(spark, f"{root}/latest")
    }
    for name, export_id in promoted_ids.items() - version.folders.items():
        files.move(spark, f"{root}/latest/{name}", f"{root}/{name}/{export_id}")
    for name, export_id in version.folders.items() - promoted_ids.items():
        if not files.exists(
            spark, marker_path := f"{root}/{name}/{export_id}/{_EDITION}"
        ):
            files.create(spark, marker_path, export_id.encode())
        files.move(spark, files.parent(marker_path), f"{root}/latest/{name}")


@dataclass
class Store:
    """A versioned store at ``root`` on any filesystem Spark can write to. The directory need not exist yet."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self.root = files.qualify_path(self.spark, self.root)

    def version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def version(self, number: int) -> Version:
        """Load the snapshot with the given version number. Version 0 is empty."""
        if not number:
            return Version(self)
        manifest = json.loads(files.read_text(self.spark, self.version_path(number)))
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                tuple(
                    path if ":/" in path else f"{self.root}/{path}"
                    for path in table["parts"]
                ),
            )
            for name, table in manifest["tables"].items()
        }
        folders = {
            name: files.base_name(export_id)
            for name, export_id in manifest["folders"].items()
        }
        return Version(self, number, tables, folders, manifest["notes"])

    def current(self) -> Version:
        latest_file = files.find_last_match(
            self.spark, f"{self.root}/versions", "*.json"
        )
        return self.version(
            int(latest_file.removesuffix(".json")) if latest_file else 0
        )

    def begin(self) -> Draft:
        return Draft(**vars(self.current()))
