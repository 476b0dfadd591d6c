"""Detect short test items in long documents by MinHash containment, using Spark built-ins.

An item's containment in a document is the fraction of its distinct shingles found in the document.
Unlike Jaccard similarity, it doesn't shrink as the document grows. Items are partitioned by size,
and each is sketched by its smallest shingle hashes. A partition's sketches are longer than the
number of shingles its largest item may be missing, so a document that contains an item must hit
its sketch: there are no false negatives. Candidates are then verified against the shingle text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from offermart.llm.cluster import Materializer, workspace
from offermart.llm.documents import DOCUMENT_KEY, annotate, keyed, text_or_empty
from offermart.llm.expressions import ceil_fraction, index_range
from offermart.operators.joins import filter_by_keys
from offermart.operators.staging import stage

# Extra hashes per sketch beyond the allowed misses. A candidate must match this many.
_GUARANTEED_HITS = 3
# Shingles shared by more items than this count as template text and are ranked last for sketches.
_TEMPLATE_ITEMS = 8


def find_test_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id` and `item_id` pairs with `containment` >= `threshold`, once per document.

    Words are lowercased runs of letters, marks and digits, so matching ignores case, punctuation
    and whitespace. An item shorter than a shingle must occur as a whole phrase. Items and documents
    without words, including null texts, never match. Null ids are preserved.
    """
    matches, item_ids = _find_containment_matches(docs, items, shingle_words, threshold)
    doc_ids = keyed(docs, doc_id=F.col("doc_id")).distinct()
    joined = matches.join(doc_ids, DOCUMENT_KEY).join(item_ids, "item")
    return joined.select("doc_id", "item_id", "containment")


def flag_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Annotate each document with a summary of its `find_test_items` matches.

    Adds `contaminated`, the match count `n_items`, and the `item_id` and `containment` of the best
    match, with ties broken by smallest id. The last two are null for uncontaminated documents.
    """
    matches, item_ids = _find_containment_matches(docs, items, shingle_words, threshold)
    item_stats = item_ids.groupBy("item").agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("ids")
    )
    sort_key = F.struct(
        -F.col("containment"), F.col("item_id").isNull(), "item_id", "containment"
    )
    summary = stage(
        matches.join(stage(item_stats), "item")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("ids").alias("n_items"), F.min(sort_key).alias("best"))
        .select(*DOCUMENT_KEY, "n_items", "best.item_id", "best.containment")
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            "contaminated": annotation.isNotNull(),
            "n_items": F.coalesce(annotation["n_items"], F.lit(0)),
            "item_id": annotation["item_id"],
            "containment": annotation["containment"],
        }

    return annotate(docs, summary, build_columns)


def _find_containment_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the `containment` per matching document and `item`, and an `item`-to-id mapping."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = keyed(docs, text=text_or_empty())
    items = items.select(
        "item_id", _split_words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    items = items.withColumn("item", F.xxhash64("words"))
    with workspace(docs.sparkSession) as materialize:
        shingles = materialize(_item_shingles(items, shingle_words, threshold))
        sketches = materialize(_build_item_sketches(shingles, threshold, materialize))
        # Safe to collect: at most one row per shingle width and power-of-two size bound.
        partitions = (
            sketches.groupBy("width", "size_bound")
            .agg(F.min("required").alias("required"), F.max("hash").alias("ceiling"))
            .collect()
        )
        widths = sorted(
            {partition.width for partition in partitions} or {shingle_words}
        )
        probes = reduce(
            DataFrame.union,
            (_build_probe_hashes(texts, width, partitions) for width in widths),
        )
        hits = materialize(
            filter_by_keys(
                probes, materialize(sketches.select("hash").distinct())
            ).distinct()
        )
        candidates = materialize(
            hits.join(sketches, "hash")
            .groupBy(*DOCUMENT_KEY, "item", "sure_hits")
            .count()
            .filter("count >= sure_hits")
            .select(*DOCUMENT_KEY, "item")
        )
        matches = stage(
            _verify_candidates(candidates, texts, shingles, widths, materialize)
        )
    return matches, stage(items.select("item", "item_id").distinct())


def _item_shingles(items: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each distinct item's distinct shingles, with their count and the number `required`."""
    return (
        items.select("item", "words")
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn(
            "first", F.explode(index_range(F.size("words") - F.col("width") + 1))
        )
        .select("item", "width", _shingle(F.col("width")).alias("shingle"))
        .distinct()
        .withColumn("hash", F.xxhash64("shingle"))
        .withColumn("size", F.count("*").over(Window.partitionBy("item")))
        .withColumn("required", ceil_fraction(threshold, F.col("size")))
    )


def _build_item_sketches(
    shingles: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Build a bottom-k sketch per item, with the `sure_hits` guaranteed for a matching document."""
    hash_counts = shingles.groupBy("hash").agg(F.count("*").alias("items"))
    template_hashes = materialize(hash_counts.filter(F.col("items") > _TEMPLATE_ITEMS))
    size_bound = F.col("size_bound")
    sketch_size = F.least(
        "size", size_bound - ceil_fraction(threshold, size_bound) + _GUARANTEED_HITS
    )
    rank_window = Window.partitionBy("item").orderBy(F.asc_nulls_first("items"), "hash")
    return (
        shingles.drop("shingle")
        .join(template_hashes, "hash", "left")
        .withColumn("size_bound", F.pow(2, F.ceil(F.log2("size"))).cast("long"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= sketch_size)
        .withColumn("sure_hits", sketch_size - (F.col("size") - F.col("required")))
    )


def _build_probe_hashes(
    texts: DataFrame, width: int, partitions: list[Row]
) -> DataFrame:
    """Return each document's shingle hashes, up to the maximum of any partition it could match."""
    num_shingles = F.size("words") - width + 1
    max_hashes = [
        F.when(
            num_shingles >= partition.required, F.lit(partition.ceiling).cast("long")
        )
        for partition in partitions
        if partition.width == width
    ]
    words = [F.col("words")[F.col("first") + n] for n in range(width)]
    return (
        texts.select(*DOCUMENT_KEY, _split_words(F.col("text")).alias("words"))
        .withColumn("ceiling", F.array_max(F.array(F.lit(-(2**63)), *max_hashes)))
        .withColumn("first", F.explode(index_range(num_shingles)))
        # Hashing the words as separate arguments equals hashing their array, without allocating it.
        .withColumn("hash", F.xxhash64(*words))
        # A plain comparison would make Spark tokenize each text again to null-check `ceiling`.
        .filter("greatest(hash, ceiling) <=> ceiling")
        .select(*DOCUMENT_KEY, "hash")
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingles: DataFrame,
    widths: list[int],
    materialize: Materializer,
) -> DataFrame:
    candidate_texts = filter_by_keys(
        texts, materialize(candidates.select(*DOCUMENT_KEY).distinct())
    )
    doc_shingles = (
        candidate_texts.select(
            *DOCUMENT_KEY, _split_words(F.col("text")).alias("words")
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "first", F.explode(index_range(F.size("words") - F.col("width") + 1))
        )
        .select(*DOCUMENT_KEY, _shingle(F.col("width")).alias("shingle"))
        .withColumn("hash", F.xxhash64("shingle"))
    )
    doc_shingles = filter_by_keys(
        doc_shingles, materialize(shingles.select("hash").distinct())
    ).distinct()
    return (
        candidates.join(shingles, "item")
        .join(doc_shingles, [*DOCUMENT_KEY, "hash", "shingle"], "left_semi")
        .groupBy(*DOCUMENT_KEY, "item", "size", "required")
        .count()
        .filter("count >= required")
        .selectExpr(*DOCUMENT_KEY, "item", "count / size AS containment")
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingle(width: Column) -> Column:
    return F.slice("words", F.col("first") + 1, width)
