"""Cluster near-duplicate lines with MinHash LSH on character shingles, using only Spark built-ins.

Lines whose signatures match on a band share an LSH *bucket*. Any two lines in a bucket whose exact
Jaccard similarity meets the threshold end up in the same connected component, without enumerating
all pairs in large buckets:

1. Small buckets are compared pairwise. In large buckets, each line is compared with the most
   central lines, which resolves a cluster of near-duplicates in linear time.
2. Common words also make unrelated lines collide. A compact shingle bitmap per line prunes nearly
   all of these false positives without materializing any pairs.
3. The remaining lines, such as heavily edited copies, share most of their shingles. Shared shingles
   cancel out when parity bitmaps are XORed, so only pairs very near or above the threshold pass.
4. Both bitmap filters cap the number of comparisons per line. Buckets that would exceed the cap
   fall back to an exact prefix filter on rare shingles to generate candidate pairs.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermart.llm.cluster import Materializer
from offermart.llm.expressions import ceil_fraction, index_range, let
from offermart.operators.bags import union_all, count_by
from offermart.operators.graphs import connected_components
from offermart.operators.joins import broadcast_if_small, filter_by_keys
from offermart.session import scoped_settings

_MAX_SMALL_BUCKET_SIZE = 4
# Per-row overhead dominates the aggregation, so shingles are batched into rows. Much larger batches
# make the generated code too long for the JVM to compile.
_SHINGLES_PER_ROW = 32
# Above this many bitmap comparisons per line, the prefix filter is cheaper.
_MOST_COMPARISONS = 4096
_BITS_PER_SHINGLE = 2
# Kept as top-level columns because a join would unpack a struct again for every word it reads.
_BITMAP_COLUMNS = ["words", "last_word", "bits", "shingles"]
# Number of bitmap words compared in generated code. The rest go through a slower loop.
_COMPILED_WORDS = 32
_PARITY_BITS_PER_SHINGLE = 6
# Parity bitmaps are also XOR-folded into these columns, which a join reads far faster than arrays.
_FOLD_COLUMNS = [f"fold_{n}" for n in range(32)]
# Grouping by bitmap word yields more groups per task than Spark's fast hash map holds by default.
_AGG_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}
# Number of low hash bits in a sort key. The six bits above them encode the shingle's frequency.
_KEY_HASH_BITS = 57


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Two lines with similarity s share a bucket with probability 1 - (1 - s^band_rows)^bands. The
    defaults give 98.7% at the threshold and 99.99% at 0.9. Larger corpora need more rows per band
    to keep false positives rare, and in turn more bands to maintain recall.

    Attributes:
        shingle_chars: Shingle length in UTF-16 characters. A shorter line is a single shingle. At
            the default threshold, a line must be at least ten times this long to remain similar
            after a one-character change in its middle.
        threshold: Minimum Jaccard similarity between the shingle sets of two lines.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 11
    band_rows: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "The sizes must be positive, and threshold above 0 and at most 1"
            )

    def overlap(self, left_size: Column, right_size: Column) -> Column:
        """Return the minimum overlap that sets of these sizes need to meet the threshold."""
        return ceil_fraction(
            self.threshold / (1 + self.threshold), left_size + right_size
        )


def compute_line_signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the occurrence count (`copies`) and LSH `buckets`, one per band, of each `line_id`.

    Each shingle of a distinct line is hashed once. XORing the hashes with a mask permutes the
    shingles, and the minimum and maximum under each mask give two MinHash values. The masks differ
    in their high bits so that they sample different parts of the shingle set.
    """
    data = F.col("data")
    offset = F.col("at")
    last_offset = F.col("last")
    shingle_chars = similarity.shingle_chars
    num_hashes = similarity.bands * similarity.band_rows
    rng = random.Random(0)
    masks = [
        (n * 2**32 + rng.getrandbits(32)) // num_hashes - 2**31
        for n in range((num_hashes + 1) // 2)
    ]
    starts = (F.least(offset + 2 * n, last_offset) for n in range(_SHINGLES_PER_ROW))
    hashes = (_shingle_hash(data, start, shingle_chars) for start in starts)
    hash_columns = {
        f"hash_{n}": F.shiftright(hash64, 32).cast("int")
        for n, hash64 in enumerate(hashes)
    }
    shingle_batches = (
        lines.groupBy("line_id")
        .agg(F.count("*").alias("copies"), F.min("line").alias("line"))
        .select("line_id", "copies", _encode_fixed_width(F.col("line")).alias("data"))
        .withColumn("last", _last_shingle_offset(data, shingle_chars))
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(1), last_offset, F.lit(2 * _SHINGLES_PER_ROW))),
        )
        .withColumns(hash_columns)
    )

    def minhash_sql(mask: int) -> str:
        permuted = ", ".join(f"{name} ^ {mask}" for name in hash_columns)
        return f"min(least({permuted}))"

    # Derive the maximum from the minimum of the complement. Otherwise Spark extracts each
    # subexpression shared by two aggregates into its own method, which costs more than it saves.
    minhashes = [
        F.expr(sql)
        for mask in masks
        for sql in (minhash_sql(mask), f"~{minhash_sql(~mask)}")
    ]
    band_hashes = (
        F.xxhash64(*minhashes[n : num_hashes : similarity.bands])
        for n in range(similarity.bands)
    )
    copies = F.max("copies").alias("copies")
    return shingle_batches.groupBy("line_id").agg(
        copies, F.array(*band_hashes).alias("buckets")
    )


def find_shared_buckets(signatures: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `line_id`, `copies`, `bucket` and its size (`lines`) for buckets of multiple lines."""
    members = signatures.select(
        "line_id", "copies", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = materialize(
        members.groupBy("bucket").agg(F.count("*").alias("lines")).filter("lines > 1")
    )
    return filter_by_keys(members, bucket_sizes.select("bucket")).join(
        bucket_sizes, "bucket"
    )


def line_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    materialize: Materializer,
) -> DataFrame:
    """Return the connected `component` of each `line_id` that has a near-duplicate.

    Args:
        members: Staged output of `find_shared_buckets`.
        texts: Staged `line` text, with one row per `line_id` in `members`.
    """
    with scoped_settings(texts.sparkSession, _AGG_HASH_MAP_CONF):
        bitmaps = materialize(_build_shingle_bitmaps(texts, similarity))

    def apply_bitmap_filter(pairs: DataFrame) -> DataFrame:
        pairs = _join_pair_attributes(
            materialize(pairs), bitmaps, *_BITMAP_COLUMNS
        ).filter(_passes_bitmap_filter(similarity))
        return pairs.select("one", "other")

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        line_ids = materialize(
            pairs.select(F.explode(F.array("one", "other")).alias("line_id")).distinct()
        )
        return materialize(
            _verify_pairs(pairs, filter_by_keys(texts, line_ids), similarity)
        )

    large_buckets = members.filter(F.col("lines") > _MAX_SMALL_BUCKET_SIZE)
    pairs = _small_bucket_pairs(
        members.filter(F.col("lines") <= _MAX_SMALL_BUCKET_SIZE)
    ).union(_star_pairs(large_buckets, materialize))
    components = materialize(
        _find_components(verify_candidates(apply_bitmap_filter(pairs.distinct())))
    )

    unresolved, oversized = map(
        materialize,
        _find_unresolved_members(
            large_buckets, components, bitmaps, similarity, materialize
        ),
    )
    candidates = []
    if not unresolved.isEmpty():
        candidates.append(
            _parity_filter_pairs(unresolved, texts, similarity, materialize)
        )
    if not oversized.isEmpty():
        candidates.append(
            apply_bitmap_filter(
                _prefix_filter_pairs(oversized, texts, similarity, materialize)
            )
        )
    if not candidates or (edges := verify_candidates(union_all(candidates))).isEmpty():
        return components
    return materialize(
        _find_components(edges.union(components.select("line_id", "component")))
    )


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(F.collect_list("line_id").alias("ids"))
    exploded = buckets.select("ids", F.explode("ids").alias("one"))
    return exploded.select("one", F.explode("ids").alias("other")).filter("one < other")


def _star_pairs(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Pair each line with the two most central lines in its buckets, which often coincide.

    The original of a near-duplicate cluster tends to have the most exact `copies`, while an
    unfilled template tends to have the highest `reach` (the total size of its buckets).
    """
    reach = members.groupBy("line_id").agg(F.sum("lines").alias("reach"))
    centres = (
        members.join(reach, "line_id")
        .groupBy("bucket")
        .agg(
            F.max(F.struct("copies", "reach", "line_id")).alias("original"),
            F.max(F.struct("reach", "copies", "line_id")).alias("template"),
        )
    )
    centre_ids = F.explode(
        F.array(F.max("original")["line_id"], F.max("template")["line_id"])
    )
    edges = (
        members.join(materialize(centres), "bucket")
        .groupBy("line_id")
        .agg(centre_ids.alias("centre"))
    )
    return _to_canonical_pairs(edges.filter("line_id != centre"), "line_id", "centre")


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    bitmaps: DataFrame,
    similarity: LineSimilarity,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Find the (`bucket`, `line_id`, `component`) rows that may match a line in another component.

    Every such pair includes an *outlier*: a line outside the bucket's largest component, counted in
    `strays`. Bitmaps are therefore only compared against outliers. A bucket with too many outliers
    is left entirely unresolved.

    Returns:
        A tuple of the lines that pass the bitmap filter, with their bucket's `largest` component
        and number of `slices`, and all lines in buckets with too many outliers.
    """
    labelled = materialize(
        members.join(components, "line_id", "left").selectExpr(
            "bucket", "line_id", "coalesce(component, line_id) AS component"
        )
    )
    mixed_buckets = materialize(
        count_by(labelled, "bucket", "component", name="lines")
        .groupBy("bucket")
        .agg(
            (F.sum("lines") - F.max("lines")).alias("strays"),
            F.max(F.struct("lines", "component"))["component"].alias("largest"),
            F.ceil(F.sum("lines") / _MOST_COMPARISONS).alias("slices"),
        )
        .filter("strays > 0")
    )
    is_oversized = F.col("strays") > _MOST_COMPARISONS
    with_bitmaps = materialize(
        labelled.join(mixed_buckets.filter(~is_oversized), "bucket").join(
            bitmaps, "line_id"
        )
    )

    def filter_matched(left: DataFrame, right: DataFrame) -> DataFrame:
        columns = ["bucket", "slice", "component", *_BITMAP_COLUMNS]
        right = right.selectExpr(*(f"{name} AS other_{name}" for name in columns))
        join_condition = "bucket = other_bucket AND slice = other_slice AND component != other_component"
        left = left.withColumnsRenamed(
            {name: f"one_{name}" for name in _BITMAP_COLUMNS}
        )
        matched = left.join(
            right,
            F.expr(join_condition) & _passes_bitmap_filter(similarity),
            "left_semi",
        )
        return matched.select(*labelled.columns, "largest", "slices")

    outliers, salted = _salt_buckets(with_bitmaps)
    largest_component = salted.filter("component = largest")
    unresolved = filter_matched(outliers, salted).union(
        filter_matched(largest_component, outliers)
    )
    return unresolved.distinct(), labelled.join(
        mixed_buckets.filter(is_oversized), "bucket", "left_semi"
    )


def _salt_buckets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt buckets to reduce skew: return outliers in every `slice`, and all lines in one each."""
    salt = F.pmod("line_id", "slices")
    all_salts = F.explode(index_range(F.col("slices")))
    outliers = members.filter("component != largest")
    return outliers.withColumn("slice", all_salts), members.withColumn("slice", salt)


def _build_shingle_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Build a bitmap (`words`) per `line_id`, with its counts of set `bits` and of `shingles`.

    Each shingle sets one bit. The word count, `last_word` + 1, is a power of two that grows with
    the line length.
    """
    data, offset, last_word, num_shingles = map(
        F.col, ("data", "at", "last_word", "shingles")
    )
    shingle_chars = similarity.shingle_chars
    exponent = F.greatest(
        F.ceil(F.log2(num_shingles / 64 * _BITS_PER_SHINGLE)), F.lit(0)
    )
    # Negative offsets add a placeholder row per word, so that all-zero words are included.
    word_index = F.expr(
        "IF(at < 0, shiftright(at, 1), shiftright(hash, 6)) & last_word"
    )
    return (
        texts.repartition("line_id")
        .select("line_id", _encode_fixed_width(F.col("line")).alias("data"))
        .withColumn(
            "shingles", F.shiftright(_last_shingle_offset(data, shingle_chars) + 1, 1)
        )
        .withColumn("last_word", F.pow(2, exponent).cast("int") - 1)
        .withColumn(
            "at",
            F.explode(F.sequence(-2 * last_word - 1, 2 * num_shingles - 1, F.lit(2))),
        )
        .withColumn("hash", _shingle_hash(data, offset, shingle_chars))
        .groupBy("line_id", "shingles", word_index.alias("word"))
        .agg(
            F.expr("bit_or(IF(at < 0, 0L, shiftleft(1L, int(hash & 63))))").alias(
                "value"
            )
        )
        .groupBy("line_id", "shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "value")))["value"].alias(
                "words"
            ),
            F.sum(F.bit_count("value")).alias("bits"),
        )
        .withColumn("last_word", F.size("words") - 1)
    )


def _passes_bitmap_filter(similarity: LineSimilarity) -> Column:
    """Build a predicate that fails only if the bitmaps prove a pair is below the threshold.

    With the shorter bitmap tiled to the length of the longer, each bit set on only one side implies
    at least one shingle unique to that line (Sandes et al., 2020).
    """
    sides = ("one", "other")
    last_word = "(one_last_word | other_last_word)"

    def common_bits_sql(n: int | str) -> str:
        left_word, right_word = (
            f"get({side}_words, {n} & {side}_last_word)" for side in sides
        )
        return f"bit_count({left_word} & {right_word})"

    head = _sum_as_double(
        f"IF({n} <= {last_word}, {common_bits_sql(n)}, 0)"
        for n in range(_COMPILED_WORDS)
    )
    tail = f"aggregate(sequence({_COMPILED_WORDS}, {last_word}), 0, (sum, n) -> sum + {common_bits_sql('n')})"
    common_bits = F.expr(f"{head} + IF({last_word} >= {_COMPILED_WORDS}, {tail}, 0)")

    # A line's unique shingles plus `threshold` times the other line's, both clamped at zero, must
    # not exceed its slack.
    threshold, lower_bounds = similarity.threshold, []
    for side, other_side in (sides, sides[::-1]):
        slack = (1 - threshold) * F.col(f"{side}_shingles")
        bits = F.col(f"{side}_bits")
        scaled_other_bits = threshold * F.col(f"{other_side}_bits")
        lower_bounds += [
            bits - slack,
            (scaled_other_bits - slack) / threshold,
            (bits + scaled_other_bits - slack) / (1 + threshold),
        ]
    # A line has at least as many distinct shingles as set bits, so a size filter can reject a pair
    # without reading any bitmap words.
    min_shingles = F.least("one_shingles", "other_shingles")
    passes_size_filter = min_shingles >= ceil_fraction(
        threshold, F.greatest("one_bits", "other_bits")
    )
    return passes_size_filter & (common_bits >= F.floor(F.greatest(*lower_bounds)))


def _parity_filter_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    materialize: Materializer,
) -> DataFrame:
    """Return the distinct same-bucket, cross-component pairs that pass the parity bitmap filter.

    The Hamming distance between two bitmaps is a lower bound on the number of unshared shingles.
    """
    buckets = materialize(
        members.groupBy("line_id").agg(F.collect_list("bucket").alias("buckets"))
    )
    with scoped_settings(texts.sparkSession, _AGG_HASH_MAP_CONF):
        bitmaps = materialize(
            _build_parity_bitmaps(
                filter_by_keys(texts, buckets.select("line_id")), similarity
            )
        )
    outliers, lines = _salt_buckets(
        members.join(bitmaps.join(buckets, "line_id"), "line_id")
    )

    left_size = F.col("one.size")
    right_size = F.col("other.size")
    max_distance = (
        left_size + right_size - 2 * similarity.overlap(left_size, right_size)
    )
    folded_distance = _sum_as_double(
        f"bit_count(one.{name} ^ other.{name})" for name in _FOLD_COLUMNS
    )
    word_distances = F.zip_with(
        "one.words", "other.words", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    join_conditions = [
        *(
            F.expr(f"one.{name} = other.{name}")
            for name in ("bucket", "slice", "width")
        ),
        F.expr("other.component = other.largest OR one.component < other.component"),
        F.expr("one.widest OR other.widest"),
        F.expr(folded_distance) <= max_distance,
        F.expr("one.bucket = array_min(array_intersect(one.buckets, other.buckets))"),
        F.aggregate(word_distances, F.lit(0), lambda acc, bits: acc + bits)
        <= max_distance,
    ]
    matches = outliers.alias("one").join(lines.alias("other"), join_conditions)
    return _to_canonical_pairs(matches, "one.line_id", "other.line_id")


def _build_parity_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Build parity bitmaps (`words`) per `line_id`, along with the `size` of its shingle set.

    Each distinct shingle toggles one bit. The word count, `width`, is a power of two that grows
    with the set size. Besides this `widest` bitmap, a line gets one for every width that a smaller
    but similar line could have.
    """

    def width_exponent(num_shingles: Column) -> Column:
        return F.greatest(
            F.ceil(F.log2(num_shingles / 64 * _PARITY_BITS_PER_SHINGLE)), F.lit(0)
        )

    size = F.col("size")
    index = F.col("at")
    width = F.col("width")
    exponents = F.sequence(
        width_exponent(ceil_fraction(similarity.threshold, size)), width_exponent(size)
    )
    # Negative indices add a placeholder row per word, so that all-zero words are included.
    word_index = (
        F.when(index < 0, index)
        .otherwise(F.shiftright("hash", 6))
        .bitwiseAND(width - 1)
    )
    words = F.sort_array(F.collect_list(F.struct("word", "value")))["value"].alias(
        "words"
    )
    folds = (
        F.expr(f"bit_xor(IF(word % {len(_FOLD_COLUMNS)} = {n}, value, 0L))").alias(name)
        for n, name in enumerate(_FOLD_COLUMNS)
    )
    return (
        texts.repartition("line_id")
        .select(
            "line_id",
            F.explode(F.array(_distinct_shingles("line", similarity))).alias("set"),
        )
        .withColumn("size", F.size("set"))
        .withColumn("power", F.explode(exponents))
        .withColumn("width", F.pow(2, "power").cast("int"))
        .withColumn("at", F.explode(F.sequence(-width, size - 1)))
        .withColumn("hash", F.get("set", index))
        .groupBy("line_id", "size", "width", word_index.alias("word"))
        .agg(
            F.expr("bit_xor(IF(at < 0, 0L, shiftleft(1L, int(hash & 63))))").alias(
                "value"
            )
        )
        .groupBy("line_id", "size", "width")
        .agg(words, *folds)
        .withColumn("widest", width == F.pow(2, width_exponent(size)))
    )


def _prefix_filter_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    materialize: Materializer,
) -> DataFrame:
    """Return same-bucket, cross-component pairs that pass the prefix filter (Xiao et al., 2008).

    With shingles sorted by ascending frequency, the overlap of two lines is bounded by the shingles
    remaining in each (`left`) from their first shared shingle onwards. That shingle must therefore
    appear early, especially in the smaller line.
    """
    size, remaining = F.col("size"), F.col("left")
    lines = materialize(members.select("line_id", "component").distinct())
    lines = filter_by_keys(texts, lines.select("line_id")).join(lines, "line_id")
    prefixes = materialize(
        _build_prefixes(lines, similarity, materialize).join(
            members.drop("component"), "line_id"
        )
    )
    prefix_index = prefixes.filter(
        remaining >= similarity.overlap(size, size)
    ).selectExpr(
        "bucket",
        "shingle",
        "component AS partner",
        "struct(line_id, size, left) AS smaller",
    )
    bound_aggs = F.min("smaller.size").alias("least_size"), F.max("smaller.left").alias(
        "most_left"
    )
    component_bounds = materialize(
        prefix_index.groupBy("bucket", "shingle", "partner").agg(*bound_aggs)
    )

    def can_meet_threshold(other_size: str, other_remaining: str) -> Column:
        min_overlap = similarity.overlap(size, F.col(other_size))
        return (F.col(other_size) <= size) & (
            F.least(remaining, other_remaining) >= min_overlap
        )

    matches = (
        # Join at the component level first to avoid generating pairs within a component.
        prefixes.join(component_bounds, ["bucket", "shingle"])
        .filter(
            F.expr("component != partner")
            & can_meet_threshold("least_size", "most_left")
        )
        .join(prefix_index, ["bucket", "shingle", "partner"])
        .filter(can_meet_threshold("smaller.size", "smaller.left"))
    )
    return _to_canonical_pairs(matches, "line_id", "smaller.line_id").distinct()


def _build_prefixes(
    lines: DataFrame, similarity: LineSimilarity, materialize: Materializer
) -> DataFrame:
    """Return each line's rarest shared shingles, while enough remain to meet the threshold.

    Shingles that occur in exactly the same lines, such as those of one phrase, would generate the
    same pairs. They share a key, and only the first is emitted.
    """
    shingle_sets = materialize(
        lines.select(
            "line_id", "component", _distinct_shingles("line", similarity).alias("set")
        )
    )
    postings = shingle_sets.select("line_id", F.explode("set").alias("shingle"))
    frequency_bits = F.shiftleft(F.floor(F.log2(F.count("*"))), _KEY_HASH_BITS)
    sort_key = frequency_bits + F.shiftrightunsigned(
        F.bit_xor(F.xxhash64("line_id")), 64 - _KEY_HASH_BITS
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.when(F.count("*") > 1, sort_key).alias("key"))
        .dropna()
    )
    slack = F.size("keys") - ceil_fraction(similarity.threshold, F.col("size"))
    prefix = F.slice("keys", 1, F.greatest(slack + 1, F.lit(0)).cast("int"))
    return (
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("line_id")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .join(
            shingle_sets.selectExpr("line_id", "component", "size(set) AS size"),
            "line_id",
        )
        .select("*", F.posexplode(prefix).alias("place", "shingle"))
        .filter("NOT get(keys, place - 1) <=> shingle")
        .selectExpr(
            "line_id", "component", "size", "shingle", "size(keys) - place AS left"
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the `pairs` whose exact Jaccard similarity meets the threshold."""
    pairs = _join_pair_attributes(pairs, texts, "line")
    pair_shingles = F.struct(
        _shingles("one_line", similarity), _shingles("other_line", similarity)
    )
    # A generator's output is evaluated once rather than for each reference in the filter. Set sizes
    # are computed in a separate step, which is eligible for codegen because it has no lambda.
    sizes_sql = (
        "struct(size(array_distinct(ours)), size(array_except(ours, theirs)),"
        " size(array_distinct(theirs)))"
    )
    return (
        pairs.select(
            "one", "other", F.inline(F.array(pair_shingles)).alias("ours", "theirs")
        )
        .selectExpr(
            "one", "other", f"inline(array({sizes_sql})) AS (ours, only_ours, theirs)"
        )
        .filter(
            F.expr("ours - only_ours")
            >= similarity.overlap(F.col("ours"), F.col("theirs"))
        )
        .select("one", "other")
    )


def _sum_as_double(counts: Iterable[str]) -> str:
    """Build SQL to sum small counts as doubles, which is exact and skips costly overflow checks."""
    return " + ".join(f"double({count})" for count in counts)


def _join_pair_attributes(
    pairs: DataFrame, lines: DataFrame, *columns: str
) -> DataFrame:
    for side in ("one", "other"):
        renamed = (f"{name} AS {side}_{name}" for name in columns)
        pairs = pairs.join(lines.selectExpr(f"line_id AS {side}", *renamed), side)
    return pairs


def _to_canonical_pairs(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.select(
        F.least(*id_columns).alias("one"), F.greatest(*id_columns).alias("other")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, []).selectExpr(
        "node AS line_id", "top AS component"
    )


def _distinct_shingles(line_column: str, similarity: LineSimilarity) -> Column:
    return F.array_distinct(_shingles(line_column, similarity))


def _shingles(line_column: str, similarity: LineSimilarity) -> Column:
    def hash_shingles(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_offset(data, similarity.shingle_chars), F.lit(2)
        )
        return F.transform(
            starts, lambda offset: _shingle_hash(data, offset, similarity.shingle_chars)
        )

    return let(_encode_fixed_width(F.col(line_column)), hash_shingles)


def _encode_fixed_width(line: Column) -> Column:
    """Encode as two bytes per character, since slicing a string takes time linear in the offset."""
    return F.coalesce(F.encode(F.make_valid_utf8(line), "UTF-16LE"), F.lit(b""))


def _last_shingle_offset(data: Column, shingle_chars: int) -> Column:
    return F.greatest(F.length(data) - 2 * shingle_chars + 1, F.lit(1))


def _shingle_hash(data: Column, offset: Column, shingle_chars: int) -> Column:
    return F.xxhash64(F.substring(data, offset, F.lit(2 * shingle_chars)))
