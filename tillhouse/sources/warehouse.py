"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. Each release is a small numbered manifest listing the directories
or individual files in each table. Publishing commits the writes by creating the next manifest::

    <root>/_releases/0000000007.json
    <root>/stg/sales/write=<id>/...
    <root>/dw/sales/write=<id>/sale_year=2024/...

Readers therefore never see partial writes, and an interrupted job can be rerun without cleanup.
Superseded files remain available to existing readers until ``retention`` deletes them.
"""

import dataclasses
import json
import time
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import filesystem
from tillhouse.errors import ConcurrentPublishError, MissingTableError
from tillhouse.runtime import many_files_settings, new_scratch_path
from tillhouse.sources import catalog, retention


@dataclasses.dataclass(frozen=True)
class _Table:
    schema: dict
    folders: Sequence[str] = ()
    partition_by: str | None = None

    def with_folders(self, paths: Iterable[str]) -> "_Table":
        return dataclasses.replace(self, folders=list(paths))


class Warehouse:
    """A snapshot of the latest release at the time of opening, plus this job's unpublished writes.

    Only one job may write to a warehouse at a time. It may write different tables from multiple threads.

    Attributes:
        release: The release number this instance is based on; 0 for a new warehouse.
        notes: Small JSON metadata values published with the tables, such as a stream's last batch ID.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.release = 0
        self.notes: dict[str, object] = {}
        self._tables: dict[str, _Table] = {}
        self._restore(
            filesystem.read_last_file(spark, f"{self.root}/_releases", "*.json")
        )
        self._published_tables, self._published_notes = dict(self._tables), dict(
            self.notes
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(name, self._table(name))

    def folders(self, name: str) -> list[str]:
        """Return the directories and individual files that make up the table, relative to the root."""
        return list(self._table(name).folders)

    def file_sizes(self, name: str) -> dict[str, int]:
        """Return the table's file sizes in bytes, keyed by path as in ``list_data_files``. No file is opened."""
        if not (
            paths := [
                filesystem.escape_glob(f"{self.root}/{path}")
                for path in self.folders(name)
            ]
        ):
            return {}
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return dict(list_data_files(files_df, "length").collect())

    def home(self, name: str) -> str:
        """Return the table's base directory, which holds both current and superseded versions."""
        return f"{self.root}/{_get_table_dir(name)}"

    def partition_column(self, name: str) -> str | None:
        """Return the column used for partition pruning, or ``None`` if the table is unpartitioned."""
        return self._table(name).partition_by

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or overwrite the table and return a DataFrame over the written data."""
        paths = self._write(name, df, partition_by, options)
        self._tables[name] = _Table(df.schema.jsonValue(), paths, partition_by)
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append ``df`` to the table and return the written rows. ``partition_by`` applies only to a new table."""
        table = self._to_append_to(name, df.schema, partition_by)
        paths = self._write(name, df, table.partition_by, options)
        self._tables[name] = table.with_folders([*table.folders, *paths])
        return self._scan(name, table.with_folders(paths))

    def append_routed(
        self,
        df: DataFrame,
        route_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Append each row to the table named in its ``route_column``, evaluating ``df`` only once.

        ``columns_by_table`` maps each target table to its columns. Target tables must be unpartitioned.
        Returns the rows appended to each table.
        """
        paths = self._write(next(iter(columns_by_table)), df, route_column, None)
        appended_dfs = []
        for name, columns in columns_by_table.items():
            table = self._to_append_to(
                name, StructType([df.schema[column] for column in columns]), None
            )
            routed_paths = [
                path for path in paths if path.endswith(f"/{route_column}={name}")
            ]
            self._tables[name] = table.with_folders([*table.folders, *routed_paths])
            appended_dfs.append(self._scan(name, table.with_folders(routed_paths)))
        return appended_dfs

    def drop(self, name: str) -> None:
        """Drop the table, if it exists, from the next release."""
        self._tables.pop(name, None)

    def drop_partitions(self, name: str, partition_values: Collection[int]) -> None:
        """Drop the given partitions from the table without deleting their files."""
        table = self._table(name)
        partition_dirs = {f"{table.partition_by}={value}" for value in partition_values}
        self._tables[name] = table.with_folders(
            path for path in table.folders if partition_dirs.isdisjoint(path.split("/"))
        )

    def take_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Remove ``files`` (paths as in ``list_data_files``) from the table's metadata and return their rows."""
        table = self._table(name)
        removed_files = set(files)
        expanded_dirs = {
            file.rpartition("/")[0] for file in removed_files
        }.intersection(table.folders)
        expanded_files = (
            file
            for directory in expanded_dirs
            for file in filesystem.find_paths(
                self.spark, self.root, f"{directory}/part-*"
            )
        )
        self._tables[name] = table.with_folders(
            sorted({*table.folders, *expanded_files} - expanded_dirs - removed_files)
        )
        return self._scan(name, table.with_folders(removed_files))

    def revert(self, names: Collection[str]) -> None:
        """Roll back unpublished writes to the given tables and all unpublished changes to ``notes``."""
        for name in names:
            self.drop(name)
        self._tables |= {
            name: table
            for name, table in self._published_tables.items()
            if name in names
        }
        self.notes = dict(self._published_notes)

    def publish(self) -> None:
        """Atomically commit all pending writes as a new release, then update any catalog views."""
        next_release = self.release + 1
        if not filesystem.write_if_absent(
            self.spark,
            f"{self.root}/_releases/{next_release:010d}.json",
            self._state(next_release),
        ):
            raise ConcurrentPublishError(
                f"Another job has published to {self.root}; run this one again."
            )
        self.release = next_release
        self._published_tables, self._published_notes = dict(self._tables), dict(
            self.notes
        )
        for name, view_name in self.notes.get(catalog.CATALOG_NAMES_KEY, {}).items():
            if table := self._tables.get(name):
                fields = [
                    field
                    for field in StructType.fromJson(table.schema)
                    if field.name != table.partition_by
                ]
                catalog.register_in_catalog(
                    self.spark, view_name, self.root, table.folders, fields
                )

    def publish_in_catalog(
        self, view_names: Mapping[str, str] = catalog.CATALOG_NAMES
    ) -> None:
        """Publish and register the tables as views. Each later publish updates them in its own session's catalog."""
        self.notes[catalog.CATALOG_NAMES_KEY] = dict(view_names)
        self.publish()

    def save_draft(self, label: str) -> None:
        """Save unpublished writes as a draft so that a restarted job can resume from them."""
        filesystem.write_if_absent(
            self.spark,
            f"{self.root}/{self._draft_file(label)}",
            self._state(self.release),
        )

    def resume_draft(self, label: str) -> bool:
        """Restore the draft saved under ``label``, unless a newer release has been published."""
        return self._restore(
            filesystem.read_last_file(self.spark, self.root, self._draft_file(label))
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> _Table:
        if name not in self._tables:
            raise MissingTableError(
                f"The warehouse at {self.root} has no table {name}."
            )
        return self._tables[name]

    def _to_append_to(
        self, name: str, schema: StructType, partition_by: str | None
    ) -> _Table:
        table = self._tables.get(name) or _Table(
            schema.jsonValue(), partition_by=partition_by
        )
        table_schema = StructType.fromJson(table.schema).simpleString()
        if table_schema != schema.simpleString():
            raise ValueError(
                f"Cannot append {schema.simpleString()} to {name}, which is {table_schema}."
            )
        return table

    def _scan(self, name: str, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema)
        if table.partition_by:
            reader = reader.option("basePath", self.home(name))
        paths = [
            filesystem.escape_glob(f"{self.root}/{path}") for path in table.folders
        ]
        with many_files_settings(self.spark):
            return reader.parquet(*paths).drop("write")

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        options: Mapping[str, str] | None,
    ) -> list[str]:
        output_dir = f"{_get_table_dir(name)}/write={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        retention.note_written(f"{self.root}/{output_dir}")
        df.write.options(**(options or {})).parquet(
            f"{self.root}/{output_dir}", partitionBy=partition_by
        )
        return (
            filesystem.find_paths(
                self.spark, self.root, f"{output_dir}/{partition_by}=*"
            )
            if partition_by
            else [output_dir]
        )

    def _draft_file(self, label: str) -> str:
        return f"_drafts/{self.release}-{label}.json"

    def _state(self, release: int) -> str:
        tables = {
            name: dataclasses.asdict(table) for name, table in self._tables.items()
        }
        return json.dumps(
            {
                "release": release,
                "time": time.time(),
                "notes": self.notes,
                "tables": tables,
            }
        )

    def _restore(self, manifest_json: str | None) -> bool:
        if manifest_json is None:
            return False
        manifest = json.loads(manifest_json)
        self.release, self.notes = manifest["release"], manifest["notes"]
        self._tables = {
            name: _Table(**table) for name, table in manifest["tables"].items()
        }
        return True


def list_data_files(df: DataFrame, column: str) -> DataFrame:
    """Return distinct pairs of data ``file`` path (relative to the warehouse root) and ``column`` value."""
    relative_path = F.regexp_extract(
        "file_path", r"[^/]+/[^/]+/write=[^/]+/([^/]+=[^/]+/)?[^/]+$", 0
    )
    return (
        df.select("_metadata.file_path", column)
        .distinct()
        .select(relative_path.alias("file"), column)
    )


def _get_table_dir(name: str) -> str:
    """Return a table's relative directory, e.g. ``dw/sales`` for ``dw_sales``."""
    namespace, separator, table = name.partition("_")
    if not separator:
        raise ValueError(
            f"A table name starts with its namespace, as in dw_sales; got {name!r}."
        )
    return f"{namespace}/{table}"
