"""Atomic publishing of Parquet tables.

Overwriting a folder in place exposes partial writes to readers and loses the old data if the job fails. Instead,
every write goes to a new folder, `<table>/version=<id>/`, and a numbered JSON manifest in `_commits/`
lists the current folders. The manifest is published last, by a rename. Nothing is ever deleted, so
a long-running query keeps reading the version it started with. A store supports only one writer at a time.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from shelftide.errors import NoDataError
from shelftide.session import new_temp_path
from shelftide.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# A partition is identified by its values as strings, for example ('2025-04-21', 'shop').
Partition = tuple[str, ...]

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values of `df`: one entry per folder, like Spark's own file index."""
    return {
        tuple(map(str, values)) for values in df.select(*columns).distinct().collect()
    }


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.split("=", 1)[1]) for segment in folder.split("/")[1:])
    return tuple("" if value == _HIVE_DEFAULT_PARTITION else value for value in values)


class Store:
    """The tables under `root` as of the latest commit. Defaults to a new store in the shared temporary folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_temp_path(spark, "store")).rstrip("/")
        self.files = FileSystem(spark, self.root)
        last_commit = self.files.last(f"{self.root}/_commits/*.json")
        manifest = json.loads(self.files.read_text(last_commit)) if last_commit else {}
        self._number = manifest.get("number", 0)
        self._entries = manifest.get("entries", {})

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._entries))

    def is_table(self, name: str) -> bool:
        """Return whether `name` is a Parquet table rather than a folder of other files, such as the report."""
        return "schema" in self._entry(name)

    @property
    def commits(self) -> int:
        """The number of commits so far."""
        return self._number

    def noted(self, name: str, metadata_key: str) -> object:
        """Return a table's metadata value for `metadata_key`, or None if it isn't set."""
        return self._entries.get(name, {}).get("notes", {}).get(metadata_key)

    def partition_columns(self, name: str) -> list[str]:
        return self._entry(name)["partition_by"]

    def partitions(self, name: str) -> set[Partition]:
        """Return a table's partitions without reading data, or an empty set if the table doesn't exist."""
        return set(self.folder_counts(name))

    def folder_counts(self, name: str) -> Counter[Partition]:
        """Count the folders per partition. A partition can have several after an append."""
        return Counter(
            map(_parse_partition_path, self._current(name) if name in self else [])
        )

    def locations(
        self, name: str, partitions: Iterable[Partition] | None = None
    ) -> list[str]:
        """Return a table's folder paths, optionally limited to `partitions`."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._current(name, partitions)
        ]

    def superseded(self) -> list[str]:
        """List unreferenced folders from earlier or failed runs. They are safe to delete while no job is running."""
        all_folders = (
            f"{self.root}/{name}/{folder}"
            for name, entry in self._entries.items()
            for folder in self._folders(name, "version=*", entry["partition_by"])
        )
        return sorted(set(all_folders).difference(*map(self.locations, self)))

    def read(
        self, name: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to `partitions`."""
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*self.locations(name, partitions)).to(schema)
        # Spark reads an empty partition value back as null.
        string_columns = [
            column
            for column in entry["partition_by"]
            if schema[column].dataType == StringType()
        ]
        return df.fillna("", string_columns) if string_columns else df

    def with_stored(
        self, name: str, df: DataFrame, partitions: Iterable[Partition]
    ) -> DataFrame:
        """Union `df` with the given partitions of a table, if the table exists."""
        return df.unionByName(self.read(name, partitions)) if name in self else df

    @contextmanager
    def commit(self) -> Iterator["Draft"]:
        """Yield a draft and commit its changes atomically on exit. Nothing is published if the block raises."""
        draft = Draft(self.spark, self.root)
        initial_entries = json.dumps(draft._entries)
        yield draft
        if json.dumps(draft._entries) == initial_entries:
            self._number, self._entries = draft._number, draft._entries
            return
        commit_number = draft._number + 1
        pending_path = f"{self.root}/_commits/{uuid.uuid4().hex}.pending"
        self.files.write_text(
            pending_path,
            json.dumps({"number": commit_number, "entries": draft._entries}),
        )
        self.files.rename(
            pending_path, f"{self.root}/_commits/{commit_number:012d}.json"
        )
        self._number, self._entries = commit_number, draft._entries
        log.info("published commit %d of %s", commit_number, self.root)

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise NoDataError(f"{self.root} holds no {name}")
        return self._entries[name]

    def _current(
        self, name: str, partitions: Iterable[Partition] | None = None
    ) -> list[str]:
        selected = None if partitions is None else set(partitions)
        return [
            folder
            for folder in self._entry(name)["folders"]
            if selected is None or _parse_partition_path(folder) in selected
        ]

    def _folders(
        self, name: str, version: str, partition_by: Sequence[str]
    ) -> list[str]:
        return self.files.glob(
            f"{self.root}/{name}",
            "/".join([version, *(f"{column}=*" for column in partition_by)]),
        )


class Draft(Store):
    """A store with uncommitted changes that are visible only to the running job."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._writes = count()

    def new_folder(self, name: str) -> str:
        """Register a new version folder under `name` for files that aren't a Parquet table, and return its path."""
        version = self._new_version()
        self._entries[name] = {"partition_by": [], "folders": [version]}
        return f"{self.root}/{name}/{version}"

    def withdraw(self, name: str) -> None:
        """Remove a table from the manifest, if present, without deleting its files."""
        self._entries.pop(name, None)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        prepartitioned: bool = False,
    ) -> None:
        """Overwrite a table. Set `prepartitioned` to skip the shuffle if `df` is already clustered by partition."""
        self._write(
            name,
            df if prepartitioned else _rebalance_for_write(df, partition_by),
            partition_by,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        prepartitioned: bool = False,
    ) -> None:
        """Append rows to a table, creating it if necessary."""
        existing_folders = self._current(name) if name in self else []
        self.write(name, df, partition_by, prepartitioned)
        self._entries[name]["folders"][:0] = existing_folders

    def note(self, name: str, metadata_key: str, value: object) -> None:
        """Store a JSON-serializable value in a table's metadata."""
        self._entry(name).setdefault("notes", {})[metadata_key] = value

    def show_only(self, name: str, columns: Sequence[str]) -> None:
        """Restrict a table's published schema to `columns` without rewriting its data."""
        schema = StructType.fromJson(self._entry(name)["schema"])
        self._entries[name]["schema"] = StructType(
            [schema[column] for column in columns]
        ).jsonValue()

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        clear: Iterable[Partition] = (),
        sort_by: Sequence = (),
        prepartitioned: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df` or listed in `clear`, leaving all others unchanged.

        Rows in each partition are sorted by `sort_by`, if given, unless `prepartitioned` is set.
        """
        existing_folders = self._current(name) if name in self else []
        if not prepartitioned:
            df = (
                df.orderBy(*partition_by, *sort_by)
                if sort_by
                else _rebalance_for_write(df, partition_by)
            )
        self._write(name, df, partition_by)
        replaced = self.partitions(name).union(clear)
        retained_folders = [
            folder
            for folder in existing_folders
            if _parse_partition_path(folder) not in replaced
        ]
        self._entries[name]["folders"] = sorted(
            retained_folders + self._current(name), key=_parse_partition_path
        )

    def replace_marked(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        marker_column: str,
        prepartitioned: bool = False,
    ) -> DataFrame:
        """Overwrite the partitions where `df` has rows with a non-null `marker_column`, and return those rows.

        The marker column is excluded from the published schema.
        """
        existing_folders = self._current(name)
        self.write(name, df, partition_by, prepartitioned)
        changed = collect_partitions(
            self.read(name).dropna(subset=marker_column), partition_by
        )
        retained_folders = [
            folder
            for folder in existing_folders
            if _parse_partition_path(folder) not in changed
        ]
        self._entries[name]["folders"] = sorted(
            retained_folders + self._current(name, changed), key=_parse_partition_path
        )
        marked_df = self.read(name, changed).dropna(subset=marker_column)
        self.show_only(name, df.drop(marker_column).columns)
        return marked_df

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert `df` into a table, replacing the stored rows that match on `key`.

        If a key has many rows or may have none, list each key once in `replaced`. Only the affected
        partitions are rewritten, so a key must determine its partition. The keys are evaluated more than
        once; checkpoint an expensive DataFrame first.
        """
        replaced = df if replaced is None else replaced
        affected_partitions = {()}
        if name in self:
            affected_partitions = (
                collect_partitions(replaced, partition_by)
                if partition_by
                else affected_partitions
            )
            retained_df = self.read(name, affected_partitions).join(
                replaced.select(*key), list(key), "left_anti"
            )
            df = df.unionByName(retained_df)
        self.replace_partitions(name, df, partition_by, clear=affected_partitions)

    def _new_version(self) -> str:
        """Return a version folder name that sorts after earlier writes and doesn't collide with failed runs."""
        return f"version=v{self._number + 1:012d}-{next(self._writes):04d}-{uuid.uuid4().hex[:16]}"

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        version = self._new_version()
        df.write.partitionBy(*partition_by).parquet(
            f"{self.root}/{name}/{version}", compression="zstd"
        )
        self._entries[name] = self._entries.get(name, {}) | {
            "schema": df.schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
            "folders": sorted(
                self._folders(name, version, partition_by), key=_parse_partition_path
            ),
        }


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance to avoid small files while still letting adaptive query execution split large partitions."""
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df.coalesce(1) if df.isLocal() else df
