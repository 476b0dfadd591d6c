"""Load listings from a text extract and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.operators.bags import union_all
from offermart.operators.staging import staged
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.extracts import UNREADABLE, read_extract
from offermart.sources.schemas import SOURCE_SCHEMAS

LOADED_LISTINGS = TableSpec(
    "listings", SOURCE_SCHEMAS["listings"], partition_by=("photo_id",)
)
QUARANTINED_LISTINGS = TableSpec(
    "listings_quarantine",
    {**SOURCE_SCHEMAS["listings"], UNREADABLE: "map<string,string>"},
)


def load_listings_extract(
    spark: SparkSession, extract_dir: str, target_dir: str
) -> DataFrame:
    """Overwrite the listings and quarantine tables from a full extract.

    The extract is parsed once. Return all records read back from both tables, with an `outcome`
    of 'loaded' or 'quarantined'.
    """
    listings_table = StoredTable(spark, target_dir, LOADED_LISTINGS)
    quarantine_table = StoredTable(spark, target_dir, QUARANTINED_LISTINGS)
    is_valid = F.size(UNREADABLE) == 0
    with staged(
        read_extract(spark, extract_dir, SOURCE_SCHEMAS["listings"])
    ) as records:
        quarantine_table.replace(records.filter(~is_valid))
        listings_table.replace(records.filter(is_valid).drop(UNREADABLE))
    tables_by_outcome = {"loaded": listings_table, "quarantined": quarantine_table}
    return union_all(
        table.read().select(F.lit(outcome).alias("outcome"), "*")
        for outcome, table in tables_by_outcome.items()
    )
