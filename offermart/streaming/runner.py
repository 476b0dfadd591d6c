"""Read a landing directory as a stream and apply each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offermart import files
from offermart.session import scoped_settings
from offermart.sinks.table import CommitMetadata, StoredTable
from offermart.sources.footers import validate_file_schemas
from offermart.sources.schemas import PRICE_TYPE, SOURCE_SCHEMAS, to_ddl

LAST_BATCH_KEY = "last_stream_batch"

_STREAM_SETTINGS = {
    # No job emits rows when only the watermark advances; the next non-empty batch evicts old state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Per-type sentinels that never occur in source data. The reader uses them for missing columns.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "string": "'absent 5f1c7d0e-93b4-4a62'",
    "date": "DATE '1583-01-02'",
    "timestamp": "TIMESTAMP '1901-01-02 03:04:05.060708Z'",
    PRICE_TYPE: "-9999999999999999.97BD",
}


@dataclass(frozen=True)
class StreamOptions:
    """Streaming query options. A stateful query keeps the state layout from its first run.

    Attributes:
        interval: Trigger interval, such as '1 minute'. If unset, the query processes the available
            data and stops, to be restarted by a scheduler.
        partitions: Number of shuffle and state partitions. Defaults to the session setting.
        state_on_disk: Whether to store state in RocksDB, which lets it exceed memory. Spark's
            default state store is several times faster when the state fits in memory.
    """

    interval: str | None = None
    partitions: int | None = None
    state_on_disk: bool = True


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_source_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream the Parquet files arriving in `folder` using the source schema for `table_name`.

    A file missing a column that the query uses fails its batch, regardless of when it arrives.
    """
    schema = StructType.fromDDL(to_ddl(SOURCE_SCHEMAS[table_name]))
    validated_cols = {}
    for name, data_type in SOURCE_SCHEMAS[table_name].items():
        if sentinel := _MISSING_COLUMN_SENTINELS.get(data_type):
            schema[name].metadata = {
                "EXISTS_DEFAULT": sentinel,
                "CURRENT_DEFAULT": sentinel,
            }
            error = F.raise_error(
                f"{table_name}: {name} is missing from a file in {folder}"
            )
            validated_cols[name] = F.when(
                F.expr(f"{name} = {sentinel}"), error
            ).otherwise(F.col(name))
    return spark.readStream.schema(schema).parquet(folder).withColumns(validated_cols)


def validate_stream_source(spark: SparkSession, folder: str, table_name: str) -> None:
    """Validate any files already in `folder` against the source schema for `table_name`."""
    if (
        not spark.read.schema(to_ddl(SOURCE_SCHEMAS[table_name]))
        .parquet(folder)
        .isEmpty()
    ):
        validate_file_schemas(spark, table_name, folder)


def start_stream(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, CommitMetadata], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch(batch_df, metadata)` for each micro-batch not yet committed to `table`.

    `write_batch` must update the table atomically and include the metadata in the commit. It holds
    the batch ID, which identifies batches that Spark redelivers after a failure. The checkpoint
    is stored in the table's directory because the two are only valid together.
    """
    checkpoint = f"{table.path}/stream"
    if LAST_BATCH_KEY in table.marks and not files.exists(table.spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches would pass for stored ones"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.marks.get(LAST_BATCH_KEY, -1):
            write_batch(batch_df, {LAST_BATCH_KEY: batch_id})
        else:
            # The state store only advances if the batch is evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()

    settings = _STREAM_SETTINGS | (_ROCKSDB_SETTINGS if options.state_on_disk else {})
    if options.partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with scoped_settings(stream_df.sparkSession, settings):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
