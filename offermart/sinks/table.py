"""A versioned Parquet table with atomic, manifest-based commits.

Overwriting Parquet in place deletes before it writes, can't clear a partition that gets no new
rows, and leaves a mix of old and new partitions on failure. Instead, Spark writes every change to a
new folder, and a small manifest then lists the folders that make up the table:

    <table>/data/write=<id>/tim_day=2020-02-29/part-....parquet
    <table>/versions/0000000007.json

Commits never delete data. `superseded` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart import files
from offermart.operators.joins import update_from
from offermart.operators.ranking import top_n_per_group
from offermart.session import scoped_settings
from offermart.sources.schemas import Columns, SchemaError, validate_columns, to_ddl

# Takes one argument per partition column and returns whether the partition matches.
PartitionFilter = Callable[..., bool]
CommitMetadata = Mapping[str, Any]
# Distributes rows across write tasks.
LayoutTransform = Callable[[DataFrame], DataFrame]

# The folder name that Spark gives to a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default Spark lists each folder in its own task, and the overhead exceeds the listing cost.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class TableSpec:
    """Name and schema of a target table. Partition columns are dates or non-null strings.

    Attributes:
        key: Optional upsert key, which must include the partition columns. A row supersedes rows
            from earlier writes with the same key, so an update writes only the changed rows.
        annex: A keyed side table with the same partitioning that stores the frequently updated
            subset of `columns`. It is joined on read, so updates don't rewrite the wide rows.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    annex: TableSpec | None = None

    @property
    def stored_columns(self) -> Columns:
        annex_columns = (
            self.annex.columns.keys() - set(self.annex.key) if self.annex else ()
        )
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in annex_columns
        }


def everything(*_: Any) -> bool:
    return True


def nothing(*_: Any) -> bool:
    return False


class StoredTable:
    """A snapshot of `<folder>/<spec.name>` taken when opened, plus this instance's own commits.

    A table that doesn't exist yet is empty. Only one writer at a time is supported; a commit raises
    `FileExistsError` if another writer has committed since this instance was opened.

    Attributes:
        marks: Small JSON metadata values committed atomically with the data. Jobs record their
            progress here, which makes it safe to replay a batch or resume a nightly run.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = str(folder).rstrip("/")
        self.path = f"{self.folder}/{spec.name}"
        self.version = 0
        self.marks: CommitMetadata = {}
        self._data = f"{self.path}/data"
        self._folders: list[str] = []
        self._own_folders: set[str] = set()
        self._stored_spec = spec
        if state := _read_latest_state(spark, self.path):
            self._adopt(state)

    def sibling(self, spec: TableSpec) -> StoredTable:
        """Open another table in the same parent folder."""
        return StoredTable(self.spark, self.folder, spec)

    def annex(self) -> StoredTable | None:
        return self.sibling(self.spec.annex) if self.spec.annex else None

    def partitions(self) -> set[tuple]:
        """Return the partition values of all non-empty partitions."""
        return {self._partition_of(folder) for folder in self._matching(everything)}

    def most_writes(self) -> int:
        """Return the maximum number of data folders in any partition."""
        return max(Counter(map(self._partition_of, self._folders)).values(), default=0)

    def file_sizes(self) -> dict[tuple, dict[str, list[int]]]:
        """Return file sizes in bytes, grouped by partition and then by folder, oldest first."""
        by_folder: dict[str, list[int]] = {
            name: [] for name in self._matching(everything)
        }
        pattern = f"{self._pattern('write=v*')}/*.parquet"
        for path, size in files.get_sizes(self.spark, self._data, pattern).items():
            by_folder.get(path.rpartition("/")[0], []).append(size)
        by_partition: dict[tuple, dict[str, list[int]]] = {}
        for name, sizes in by_folder.items():
            by_partition.setdefault(self._partition_of(name), {})[name] = sizes
        return by_partition

    def read(self, partition_filter: PartitionFilter = everything) -> DataFrame:
        """Read the partitions matching `partition_filter`, pruning the rest before file listing."""
        df = self._read_folders(self._matching(partition_filter))
        if annex := self.annex():
            missing_columns = (
                item for item in self.spec.columns.items() if item[0] not in df.columns
            )
            padded_df = df.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in missing_columns}
            )
            return update_from(
                padded_df, annex.read(partition_filter), annex.spec.key
            ).select(*self.spec.columns)
        return df

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append `df` without modifying the stored rows."""
        self.replace(df, nothing, marks)

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter = everything,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically drop the partitions matching `partition_filter` (default: all) and add `df`.

        `df` must have exactly the stored columns and types, and may be read from this table.
        A full overwrite recreates the table, and is the only way to change its schema or layout.
        """
        retained = (
            []
            if partition_filter is everything
            else self._matching(lambda *values: not partition_filter(*values))
        )
        self.publish(retained + self._write(df), marks or {})

    def rewrite(
        self, folders: list[str], layout_transform: LayoutTransform | None = None
    ) -> None:
        """Compact `folders` without changing any row. They must be the latest in their partitions."""
        compacted = self._write(self._read_folders(folders), layout_transform)
        replaced = set(folders)
        self.publish(
            [name for name in self._folders if name not in replaced] + compacted, {}
        )

    def record(self, marks: CommitMetadata) -> None:
        """Commit metadata without changing any rows."""
        self.publish(self._matching(everything), marks)

    def publish(self, folders: list[str], marks: CommitMetadata) -> None:
        """Commit a new table version consisting of the given data folders."""
        state = {
            "version": self.version + 1,
            "spec": asdict(self.spec),
            "marks": {**self.marks, **marks},
            "folders": folders,
        }
        path = f"{self.path}/versions/{state['version']:010d}.json"
        files.create_text(self.spark, path, json.dumps(state, indent=1))
        self._adopt(state)

    def superseded(self) -> list[str]:
        """List the data folders this version doesn't reference: replaced or never committed."""
        all_folders = files.find(self.spark, self._data, self._pattern("write=v*"))
        unreferenced = [
            f"{self._data}/{name}"
            for name in sorted(set(all_folders) - set(self._folders))
        ]
        return unreferenced + (annex.superseded() if (annex := self.annex()) else [])

    def free_own_superseded(self) -> None:
        """Delete only the folders that this instance wrote and later replaced."""
        for name in sorted(self._own_folders - set(self._folders)):
            fs, hadoop_path = files.resolve(self.spark, f"{self._data}/{name}")
            fs.delete(hadoop_path, True)
            self._own_folders.remove(name)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        columns = self.spec.stored_columns
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self._data)
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with scoped_settings(self.spark, {_LISTING_PARALLELISM_SETTING: parallelism}):
            df = reader.parquet(
                *(files.escape_glob(f"{self._data}/{name}") for name in folders)
            )
        if self.spec.key and len(folders) > len(set(map(self._partition_of, folders))):
            version = F.regexp_extract("write", "[0-9]+", 0).cast("long")
            df = top_n_per_group(df, self.spec.key, [version.desc()], 1)
        # Nulls and empty strings share a folder name, and string partition columns are never null.
        fill_values = {
            name: "" for name in self.spec.partition_by if columns[name] == "string"
        }
        return (df.fillna(fill_values) if fill_values else df).selectExpr(*columns)

    def _matching(self, partition_filter: PartitionFilter) -> list[str]:
        if self._stored_spec != self.spec:
            raise SchemaError(
                f"{self.path} was stored with other columns or partitioning"
            )
        return [
            name
            for name in self._folders
            if partition_filter(*self._partition_of(name))
        ]

    def _write(
        self, df: DataFrame, layout_transform: LayoutTransform | None = None
    ) -> list[str]:
        validate_columns(
            self.spec.name, df, self.spec.stored_columns, allow_extra=False
        )
        df = df.selectExpr(*self.spec.stored_columns)
        partition_by = self.spec.partition_by
        if layout_transform:
            df = layout_transform(df)
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        write_folder = f"write=v{self.version + 1}-{uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(f"{self._data}/{write_folder}")
        folders = files.find(self.spark, self._data, self._pattern(write_folder))
        self._own_folders.update(folders)
        return folders

    def _pattern(self, write_folder: str) -> str:
        return "/".join(
            [write_folder, *(f"{column}=*" for column in self.spec.partition_by)]
        )

    def _partition_of(self, folder: str) -> tuple:
        raw_values = (
            unquote(segment.split("=", 1)[1]) for segment in folder.split("/")[1:]
        )
        dtypes = (self.spec.columns[column] for column in self.spec.partition_by)
        return tuple(
            _parse_partition_value(value, dtype)
            for value, dtype in zip(raw_values, dtypes, strict=True)
        )

    def _adopt(self, state: Mapping[str, Any]) -> None:
        self.version, self.marks = state["version"], state["marks"]
        self._folders, self._stored_spec = state["folders"], _deserialize_spec(
            state["spec"]
        )


def open_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Open an existing table by name, using its stored schema."""
    state = _read_latest_state(spark, f"{folder}/{name}")
    if state is None:
        raise FileNotFoundError(f"There is no table {name} in {folder}")
    return StoredTable(spark, folder, _deserialize_spec(state["spec"]))


def _read_latest_state(spark: SparkSession, path: str) -> dict[str, Any] | None:
    versions = files.find(spark, path, "versions/*.json")
    return (
        json.loads(files.read_text(spark, f"{path}/{versions[-1]}"))
        if versions
        else None
    )


def _deserialize_spec(raw_spec: Mapping[str, Any]) -> TableSpec:
    partition_by = tuple(raw_spec["partition_by"])
    key = tuple(raw_spec.get("key", ()))
    annex = _deserialize_spec(raw_spec["annex"]) if raw_spec.get("annex") else None
    return TableSpec(raw_spec["name"], raw_spec["columns"], partition_by, key, annex)


def _parse_partition_value(raw_value: str, dtype: str) -> date | str | None:
    if raw_value == HIVE_DEFAULT_PARTITION:
        return None if dtype == "date" else ""
    return date.fromisoformat(raw_value) if dtype == "date" else raw_value
