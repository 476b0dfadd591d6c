"""Document keys, and helpers for joining narrow annotations back to wide document rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null composite key: the document id, and a hash that distinguishes texts with the same id.
DOCUMENT_KEY = ["doc", "version"]

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_or_sentinel(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def keyed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only `DOCUMENT_KEY` and `columns`, avoiding clashes with the caller's column names."""
    return docs.select(
        *(
            column.alias(name)
            for name, column in (_document_key_columns() | columns).items()
        )
    )


def deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated keyed `texts` and the total size of their `text` in bytes.

    Keys are counted first to avoid shuffling the text when there are no duplicates.
    """
    doc_stats = texts.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("size")
    )
    max_copies, total_bytes = doc_stats.agg(F.max("rows"), F.sum("size")).first()
    return (texts.distinct() if (max_copies or 0) > 1 else texts), total_bytes or 0


def annotate(
    docs: DataFrame,
    doc_annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    **extra_keys: Column,
) -> DataFrame:
    """Left join `doc_annotations` to `docs` and add the columns returned by `build_columns`.

    `doc_annotations` must have at most one row per `DOCUMENT_KEY` and `extra_keys`. `build_columns`
    receives that row as a struct, or null if there is no match. Stage the annotations first so that
    Spark can split a skewed join.
    """
    struct_name = "_found"
    while any(column.lower().startswith(struct_name) for column in docs.columns):
        struct_name += "_"
    annotation = F.col(struct_name)
    # Project the join keys as separate columns so the text is shuffled only if the caller uses it.
    join_keys = {
        f"{struct_name}_{key}": column
        for key, column in _document_key_columns().items()
    }
    conditions = [
        F.col(f"{struct_name}_{key}") == annotation[key] for key in DOCUMENT_KEY
    ]
    conditions += [
        column.eqNullSafe(annotation[key]) for key, column in extra_keys.items()
    ]
    annotation_structs = doc_annotations.select(F.struct("*").alias(struct_name))
    joined = docs.withColumns(join_keys).join(
        annotation_structs, reduce(and_, conditions), "left"
    )
    return joined.withColumns(dict(build_columns(annotation))).drop(
        struct_name, *join_keys
    )


def _document_key_columns() -> dict[str, Column]:
    return {"doc": id_or_sentinel(), "version": F.xxhash64(text_or_empty())}
