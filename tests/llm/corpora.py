"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " \t\r\n\x0b\x0c", "x", "a b c\x1cd\x85e\0", "É🔥 ß İ 漢字"]

_SYLLABLES = "ba che di fo gu ha jé ki lo mu ne pö qua ri so tu vi wa xe yo zu".split()


def prose(seed: object, words: int) -> str:
    """Generate text from synthetic words. Texts with different seeds have almost no overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, seed: object = 0) -> str:
    """Return `text` with the words at `positions` replaced by synthetic words."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = prose((seed, pos), 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Mapping | list[tuple], num_partitions: int = 3
) -> DataFrame:
    rows = list(rows.items()) if isinstance(rows, Mapping) else rows
    return spark.createDataFrame(
        _table(rows, doc_id=pa.int64(), text=pa.string())
    ).repartition(num_partitions)


def labels(spark: SparkSession, rows: list[tuple], column: str) -> DataFrame:
    return spark.createDataFrame(
        _table(rows, **{"doc_id": pa.int64(), column: pa.int32()})
    )


def with_conflicting_columns(
    docs_df: DataFrame, *output_cols: str
) -> tuple[DataFrame, list[str]]:
    """Add columns whose names collide with the operators' internal columns and `output_cols`.

    Return the DataFrame and the names of the added columns that an operator must preserve.
    """
    passthrough_cols = [
        "doc",
        "version",
        "_found",
        "start",
        "size",
        "hash",
        "label",
        "words",
        "row",
        "a.b",
    ]
    return (
        docs_df.selectExpr(
            "*", *(f"'mine' AS `{name}`" for name in (*passthrough_cols, *output_cols))
        ),
        passthrough_cols,
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dictionary keyed by `doc_id`, converting span structs to tuples."""

    def normalize(value: object) -> object:
        if isinstance(value, list):
            return [
                tuple(item.values()) if isinstance(item, dict) else item
                for item in value
            ]
        return value

    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    rows_by_id = {
        row["doc_id"]: tuple(normalize(row[name]) for name in columns) for row in rows
    }
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_corpus(folder: Path, docs=(), label_rows=(), items=(), pages=()) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path.

    Rows are (id, text, lang) for `docs`, (id, quality, toxic) for `label_rows`, (id, text) for
    `items` and (id, url, html) for `pages`.
    """
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    docs = [(*row, "somewhere", row[1] and len(row[1]) or 0) for row in docs]
    tables = {
        "documents": _table(
            docs, doc_id=int64, text=string, lang=string, source=string, n_chars=int64
        ),
        "labels": _table(label_rows, doc_id=int64, quality=int32, toxic=int32),
        "benchmark": _table(items, item_id=int64, text=string),
        "pages": _table(pages, page_id=int64, url=string, html=string),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_column_by_id(source_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
