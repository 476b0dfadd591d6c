"""CSV extracts of the warehouse tables.

Files are UTF-8 with a header row and LF line endings. Strings are quoted where needed, with embedded
quotes doubled. An empty field is null, and an empty string is written as two quotes.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.sources.schemas import Columns, to_ddl

UNREADABLE = "unreadable"

_RAW_RECORD = "record"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A cast alone is too lenient: it parses '2020' as a date and rounds off a third decimal place.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)",
}


def write_extract(
    df: DataFrame, folder: str, records_per_file: int = 1_000_000
) -> None:
    """Write `df` to a new folder. Multiline CSV isn't splittable, so records per file are capped."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=records_per_file).csv(folder)


def read_extract(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Read an extract with the declared `columns`, plus an `unreadable` map of malformed values.

    A value that can't be parsed as its column's type becomes null, and its raw string is stored in
    the map under the column name. A record with too few or too many fields is stored under 'record'.
    The map is empty for a valid record. The read fails if the header doesn't match `columns`.
    """
    # Spark also reads quoted empty strings as null unless `nullValue` is set to something else.
    null_sentinel = uuid4().hex
    raw_df = (
        spark.read.schema(to_ddl(dict.fromkeys([*columns, _RAW_RECORD], "string")))
        .options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=null_sentinel
        )
        .csv(folder, columnNameOfCorruptRecord=_RAW_RECORD)
    )
    typed_columns = {
        name: _try_cast_strict(name, dtype) for name, dtype in columns.items()
    }
    malformed_values = [
        F.when(value.isNull(), F.col(name)) for name, value in typed_columns.items()
    ]
    malformed_map = F.map_from_arrays(
        F.lit([*columns, _RAW_RECORD]), F.array(*malformed_values, _RAW_RECORD)
    )
    return raw_df.select(
        *(value.alias(name) for name, value in typed_columns.items()),
        F.map_filter(malformed_map, lambda _, value: value.isNotNull()).alias(
            UNREADABLE
        ),
    )


def _try_cast_strict(name: str, dtype: str) -> Column:
    """Cast a string column to `dtype`, returning null unless it strictly matches the type's format."""
    pattern = _TYPE_PATTERNS.get(dtype)
    if scale_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", dtype):
        pattern = rf"[+-]?\d*(\.\d{{0,{scale_match[1]}}}0*)?"
    value = F.col(name).try_cast(dtype)
    return F.when(F.col(name).rlike(rf"\A *{pattern} *\z"), value) if pattern else value
