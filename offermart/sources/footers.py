"""Validation of every file in a Parquet table against the declared schema.

Spark infers a table's schema from one file and returns nulls for columns missing from the others.
A day delivered without its price columns would otherwise be reported as having no sales value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_metadata
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from offermart import files
from offermart.sources.schemas import SOURCE_SCHEMAS, validate_columns


def validate_file_schemas(spark: SparkSession, table: str, path: str) -> None:
    """Raise a `SchemaError` if any file at `path` has a missing or mistyped source column."""
    validate_columns(
        table, spark.read.parquet(path), SOURCE_SCHEMAS[table], allow_extra=True
    )
    fs, hadoop_path = files.resolve(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return
    for sample_path in _find_one_file_per_schema(spark, path):
        data_columns = {
            name: dtype
            for name, dtype in SOURCE_SCHEMAS[table].items()
            if f"/{name}=" not in sample_path.lower()
        }
        df = spark.read.parquet(files.escape_glob(sample_path))
        validate_columns(
            f"{table}, in {sample_path}", df, data_columns, allow_extra=True
        )


def _find_one_file_per_schema(spark: SparkSession, folder: str) -> list[str]:
    """Read all Parquet footers on the executors and return one file path per distinct schema."""

    # Nested so that they are pickled by value and executors don't need this package installed.
    def read_schema_signature(path: str) -> str:
        try:
            fs, file_path = FileSystem.from_uri(
                quote(re.sub("^s3[an]:", "s3:", path), "/:@")
            )
            columns = read_metadata(file_path, filesystem=fs).schema
        except (OSError, pa.ArrowException):
            # If PyArrow can't open the file, use its path as a unique signature so Spark validates it.
            return path
        return str(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in columns
            ]
        )

    def add_schema_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = map(read_schema_signature, batch["path"].to_pylist())
            yield batch.append_column("schema", pa.array(schemas, pa.string()))

    paths_df = spark.read.format("binaryFile").load(folder).select("path")
    coalesced_df = paths_df.coalesce(spark.sparkContext.defaultParallelism)
    schemas_df = coalesced_df.mapInArrow(
        add_schema_column, "path string, schema string"
    )
    return sorted(
        path for _, path in schemas_df.groupBy("schema").agg(F.min("path")).collect()
    )
