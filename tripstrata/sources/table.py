"""A plain Parquet table whose writes are staged and then committed by rename.

Overwriting Parquet in place deletes before it writes, so an interrupted job leaves a month missing
or incomplete. Here Spark writes to a staging directory, and only completed files are renamed into
the table, which any Parquet reader can open by its path::

    <table>/<partition column>=<value>/part-....parquet
    <table>/_table.json                                  schema and custom metadata (notes)
    _changes/<table>/<change>/new, old                   staged files, replaced files

All renames are recorded in a manifest before any is applied. A job that fails before that leaves the
table unchanged; if it fails later, the next writer completes the commit. Nothing is ever deleted:
``retired_folders`` lists what a retention job may remove. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripstrata.session import write_parquet
from tripstrata.sources import files, partitions

_METADATA_FILE = "_table.json"


class Table:
    """A Parquet table, optionally partitioned by one string or date column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        parent, slash, name = self.path.rpartition("/")
        self._changes = f"{parent}{slash}_changes/{name}"
        self._pending = f"{self._changes}/_pending.json"

    def exists(self) -> bool:
        """Return whether the table has been written or declared."""
        return bool(self._description())

    def schema(self) -> StructType:
        """Return the table schema, or an empty schema if the table does not exist."""
        return StructType.fromJson(self._description().get("schema", {"fields": []}))

    def edition(self) -> str | None:
        """Return the table's version id, which changes whenever the data or schema does."""
        return self._description().get("edition")

    def notes(self) -> dict:
        """Return the custom metadata attached to the current version."""
        return self._description().get("notes", {})

    def partitions(self) -> set[str | None]:
        """Return the values of all non-empty partitions as strings."""
        return {
            partitions.read_partition_value(self.spark, f"{self.path}/{name}")
            for name in self._folders()
        }

    def read(self, partition_values: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default). Columns missing from older files are null.

        As with any file scan, the DataFrame is valid only until its underlying files are replaced.
        """
        if not (schema := self.schema()):
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if self.partition_by is None:
            return self.spark.read.schema(schema).parquet(self.path)
        labels = (
            None
            if partition_values is None
            else map(partitions.label_of_value, partition_values)
        )
        return partitions.scan_partitions(
            self.spark, self.path, self._folders(labels), schema, self.partition_by
        )

    def declare(self, schema: StructType) -> None:
        """Create an empty table, or add missing columns to an existing one without rewriting data."""
        change_dir = self._begin()
        current_schema = self.schema()
        if (merged_schema := _merge_schemas(current_schema, schema)) != current_schema:
            self._publish(change_dir, _build_metadata(merged_schema))

    def annotate(self, **notes: object) -> None:
        """Attach custom metadata to the current version. It is cleared when the data or schema changes."""
        change_dir = self._begin()
        metadata = self._description()
        if not notes.items() <= metadata["notes"].items():
            self._publish(change_dir, {**metadata, "notes": metadata["notes"] | notes})

    def overwrite(self, df: DataFrame, **notes: object) -> None:
        """Replace all rows and the schema by swapping the table directory."""
        change_dir = self._begin()
        self._stage(df, change_dir)
        archive_moves = (
            [(self.path, f"{change_dir}/old")]
            if files.exists(self.spark, self.path)
            else []
        )
        self._publish(
            change_dir,
            _build_metadata(df.schema, **notes),
            [*archive_moves, (f"{change_dir}/new", self.path)],
        )

    def append(self, df: DataFrame, dropping: Collection = ()) -> None:
        """Append to a partitioned table, removing existing rows from the partitions in ``dropping``.

        New columns are added at the end of the schema.
        """
        self._change_partitions(df, dropping, replacing=False)

    def replace_partitions(self, df: DataFrame, dropping: Collection = ()) -> DataFrame:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``dropping``.

        Returns the removed rows.
        """
        return self._change_partitions(df, dropping, replacing=True)

    def recover(self) -> None:
        """Complete an interrupted commit, if there is one."""
        if files.exists(self.spark, self._pending):
            self._carry_out(
                json.loads(files.read_bytes(self.spark, self._pending)), resuming=True
            )

    def retired_folders(self) -> list[str]:
        """List directories of replaced data and aborted writes. Call only when no writer is active."""
        self.recover()
        return [
            f"{self._changes}/{name}"
            for name in files.list_names(self.spark, self._changes)
        ]

    def _description(self) -> dict:
        if files.exists(self.spark, self._pending):
            raise OSError(
                f"{self.path} is being published; if its job was stopped, run that again"
            )
        path = f"{self.path}/{_METADATA_FILE}"
        return (
            json.loads(files.read_bytes(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def _folders(self, labels: Iterable[str | None] | None = None) -> list[str]:
        names = files.list_names(self.spark, self.path)
        label_filter = None if labels is None else set(labels)
        return [
            name
            for name in names
            if label_filter is None or partitions.label_of_folder(name) in label_filter
        ]

    def _begin(self) -> str:
        self.recover()
        return f"{self._changes}/{uuid.uuid4().hex}"

    def _stage(self, df: DataFrame, change_dir: str) -> None:
        if self.partition_by:
            df = partitions.with_partition_labels(df, self.partition_by)
        write_parquet(df, f"{change_dir}/new", self.partition_by)

    def _change_partitions(
        self, df: DataFrame, dropping: Collection, *, replacing: bool
    ) -> DataFrame:
        change_dir = self._begin()
        schema = _merge_schemas(self.schema(), df.schema)
        self._stage(df, change_dir)
        staged_dirs = files.list_names(self.spark, f"{change_dir}/new")
        drop_labels = [*map(partitions.label_of_value, dropping)]
        dirs_to_remove = self._folders(
            drop_labels
            + [*map(partitions.label_of_folder, staged_dirs if replacing else ())]
        )
        retained_dirs = set(self._folders()) - set(dirs_to_remove)
        paths_to_add = [name for name in staged_dirs if name not in retained_dirs]
        for name in retained_dirs.intersection(staged_dirs):
            paths_to_add += [
                f"{name}/{file}"
                for file in files.list_names(self.spark, f"{change_dir}/new/{name}")
            ]
        if dirs_to_remove or paths_to_add:
            for directory in (self.path, f"{change_dir}/old"):
                files.make_folder(self.spark, directory)
            moves = [
                (f"{self.path}/{name}", f"{change_dir}/old/{name}")
                for name in dirs_to_remove
            ]
            moves += [
                (f"{change_dir}/new/{name}", f"{self.path}/{name}")
                for name in paths_to_add
            ]
            self._publish(change_dir, _build_metadata(schema), moves)
        replaced_dirs = dirs_to_remove if replacing else []
        return partitions.scan_partitions(
            self.spark, f"{change_dir}/old", replaced_dirs, schema, self.partition_by
        )

    def _publish(
        self, change_dir: str, metadata: dict, moves: Sequence[tuple[str, str]] = ()
    ) -> None:
        manifest = {"change": change_dir, "description": metadata, "moves": moves}
        files.make_folder(self.spark, change_dir)
        files.write_new_text(self.spark, self._pending, json.dumps(manifest))
        self._carry_out(manifest, resuming=False)

    def _carry_out(self, manifest: dict, *, resuming: bool) -> None:
        for source, target in manifest["moves"]:
            if not (resuming and files.exists(self.spark, target)):
                files.move(self.spark, source, target)
        files.write_text(
            self.spark,
            f"{self.path}/{_METADATA_FILE}",
            json.dumps(manifest["description"]),
        )
        files.move(self.spark, self._pending, f"{manifest['change']}/_published.json")


def _build_metadata(schema: StructType, **notes: object) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "edition": uuid.uuid4().hex,
        "notes": notes,
    }


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = {field.name.lower(): field.dataType for field in existing}
    for field in incoming:
        if existing_types.get(field.name.lower(), field.dataType) != field.dataType:
            raise TypeError(
                f"column {field.name} is stored with another type; rebuild the table"
            )
    new_fields = [
        field
        for field in incoming.toNullable()
        if field.name.lower() not in existing_types
    ]
    return StructType([*existing, *new_fields])
