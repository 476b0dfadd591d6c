"""Removal of lines that nearly repeat an earlier line of the corpus, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermart.llm.cluster import Materializer, workspace
from offermart.llm.documents import DOCUMENT_KEY, annotate, keyed, text_or_empty
from offermart.llm.expressions import NOT_SPACE, index_range, let
from offermart.llm.similar_lines import (
    LineSimilarity,
    line_components,
    find_shared_buckets,
    compute_line_signatures,
)
from offermart.operators.joins import filter_by_keys
from offermart.operators.staging import stage


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep one line of each component of equal or similar lines, and remove the others.

    The first by `doc_id` and line number stays; texts with the same id take turns by their hash.
    Repeated rows are one document, and each keeps the same lines. Lines end at line feeds and are
    compared unchanged; equal ones are recognised by a 64-bit hash. Blank lines always stay, and so
    do null and empty texts.

    Returns:
        `docs` with the `text` that is left, and `removed_lines`, their numbers from 0 in order.
    """
    lines = (
        keyed(docs, text=text_or_empty())
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .withColumn("line_id", F.xxhash64("line"))
    )
    with workspace(docs.sparkSession) as hold:
        with workspace(docs.sparkSession) as briefly:
            signed = briefly(
                compute_line_signatures(
                    lines.filter(F.col("line").rlike(NOT_SPACE)), similarity
                )
            )
            members = hold(find_shared_buckets(signed, briefly))
            compared = hold(members.select("line_id", "copies").distinct())
            repeated = signed.filter("copies > 1").select("line_id")
            doubtful = hold(
                repeated.union(compared.filter("copies = 1").select("line_id"))
            )
        with workspace(docs.sparkSession) as briefly:
            suspects = briefly(filter_by_keys(lines, doubtful))
            texts = hold(_lookup_line_texts(suspects, compared))
            places = hold(suspects.drop("line"))
        components = line_components(members, texts, similarity, hold)
        removed = stage(_find_duplicate_line_numbers(places, components, hold))

    def results(found: Column) -> dict[str, Column]:
        numbers = found["numbers"]
        left = let(
            F.split(text_or_empty(), "\n"), lambda lines: _remove_lines(lines, numbers)
        )
        return {
            "text": F.when(numbers.isNull(), F.col("text")).otherwise(left),
            "removed_lines": F.coalesce(numbers, F.array()),
        }

    return annotate(docs, removed, results)


def _lookup_line_texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The `line` of each `wanted` id, once. Only lines with several `copies` are shuffled."""
    single, repeated = (
        filter_by_keys(
            lines.select("line_id", "line"), wanted.filter(kind).select("line_id")
        )
        for kind in ("copies = 1", "copies > 1")
    )
    return single.union(repeated.distinct())


def _find_duplicate_line_numbers(
    lines: DataFrame, components: DataFrame, hold: Materializer
) -> DataFrame:
    """Per document, the `numbers` of its lines that aren't the first of their component."""
    place = F.struct(*DOCUMENT_KEY, "number")
    lines = lines.join(components, "line_id", "left")
    lines = lines.withColumn("component", F.coalesce("component", "line_id"))
    firsts = hold(lines.groupBy("component").agg(F.min(place).alias("first")))
    later = lines.join(firsts, "component").filter(place != F.col("first"))
    return later.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )


def _remove_lines(lines: Column, numbers: Column) -> Column:
    kept = F.array_except(index_range(F.size(lines)), numbers)
    return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")
