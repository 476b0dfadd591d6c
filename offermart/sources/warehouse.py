"""Access to the source tables for a single run."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from offermart import files
from offermart.session import map_concurrently
from offermart.sources.footers import validate_file_schemas
from offermart.sources.schemas import (
    SOURCE_SCHEMAS,
    SchemaError,
    validate_columns,
    to_ddl,
)

T = TypeVar("T")


class Warehouse:
    """Parquet tables at `<folder>/<table>.parquet`, each a file or a partitioned folder.

    `warehouse["bids"]` validates the stored schema against the declared one and returns the table.
    Files are listed once, so all jobs that share a `Warehouse` see the same rows.

    Args:
        tables: Source overrides, each either the name of a table or view in the session's catalog
            or a DataFrame. No folder is needed if every source is overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, str | DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder and str(folder).rstrip("/")
        self._bound = dict(tables or {})
        if unknown := self._bound.keys() - SOURCE_SCHEMAS.keys():
            raise SchemaError(f"There is no source called {', '.join(sorted(unknown))}")
        self._results: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}
        self._base: Warehouse | None = None

    def __getitem__(self, table: str) -> DataFrame:
        return self.shared(table, lambda: self._read(table), [table])

    def with_tables(self, tables: Mapping[str, str | DataFrame]) -> Warehouse:
        """Return a copy with `tables` overridden. Results that don't depend on them stay shared."""
        derived = Warehouse(self.spark, self.folder, tables)
        derived._base = self
        return derived

    def check(self, tables: Iterable[str] = SOURCE_SCHEMAS) -> None:
        """Validate the tables concurrently and report all of their schema errors together."""

        def get_schema_error(table: str) -> str | None:
            try:
                self[table]
            except SchemaError as error:
                return str(error)
            return None

        uncached = [table for table in tables if table not in self._results]
        errors = list(
            filter(
                None,
                map_concurrently(
                    self.spark, get_schema_error, uncached, len(SOURCE_SCHEMAS)
                ),
            )
        )
        if errors:
            raise SchemaError("\n".join(errors))

    def shared(
        self,
        cache_key: str,
        build: Callable[[], T],
        source_tables: Collection[str] = SOURCE_SCHEMAS,
    ) -> T:
        """Memoize a result derived from `source_tables`, so it is built only once across jobs."""
        if self._base is not None and self._bound.keys().isdisjoint(source_tables):
            return self._base.shared(cache_key, build, source_tables)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = build()
            return self._results[cache_key]

    def _read(self, table: str) -> DataFrame:
        columns = SOURCE_SCHEMAS[table]
        if table in self._bound:
            source = self._bound[table]
            if isinstance(source, str) and not self.spark.catalog.tableExists(source):
                raise SchemaError(f"{table}: there is no table {source}")
            source = self.spark.table(source) if isinstance(source, str) else source
            validate_columns(table, source, columns, allow_extra=True)
            return source.selectExpr(*columns)
        if self.folder is None:
            raise SchemaError(f"{table}: neither a table name nor a folder is given")
        path = f"{self.folder}/{table}.parquet"
        if not files.exists(self.spark, path):
            raise SchemaError(f"{table}: there is no {path}")
        validate_file_schemas(self.spark, table, path)
        return (
            self.spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)
        )
