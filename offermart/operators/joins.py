"""Joins for large tables that may be heavily skewed toward one seller, product or order."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermart.operators.staging import is_small_input

# One (key hash, number of salt buckets) pair per hot key.
HotKeys = Sequence[tuple[int, int]]

HOT_KEY_SETTING = "spark.offermart.hotKeyRows"
BROADCAST_KEYS_SETTING = "spark.offermart.broadcastKeys"
SALT = "_salt"

_BROADCAST_KEYS = 2_000_000
_KEYS_PER_WORD = 8
_MAX_BITMAP_WORDS = 1 << 22
_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SLICES_PER_PARTITION = 4


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    residual: Column | None = None,
    probe: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `facts` to a lookup with few rows per key, salting hot keys to spread them across tasks.

    Returns the same rows as `facts.join(lookup, keys, how)` for inner, left, left semi and left
    anti joins. Only lookup rows with hot keys are replicated, so the only overhead on unskewed data
    is a sampled scan of the key columns. No join hints are set: Spark still broadcasts the lookup
    if it is small enough. Adaptive query execution alone isn't enough here, because it can't split
    a join whose lookup side was just aggregated on the join key, as most lookups are.

    Args:
        residual: Additional join condition on non-key columns.
        probe: DataFrame to sample for hot keys when `facts` is expensive to compute twice.
        hot: Precomputed hot keys from `profile_hot_keys`.
    """
    keys = list(keys)
    if hot is None:
        hot = find_hot_keys(facts if probe is None else probe, keys)
    if hot:
        facts, lookup = add_salt(facts, lookup, keys, hot)
        keys.append(SALT)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    if residual is not None:
        condition &= residual
    joined = facts.join(lookup.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(SALT, *key_aliases.values())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample `df` to find keys, including null, that have too many rows for one task.

    Each key gets salt buckets in proportion to its row count. Only the most frequent keys are
    collected, four per shuffle partition, so any other key fills less than a quarter of an average
    task and is joined unsalted. Misclassifying a key affects performance, never correctness.
    """
    return profile_hot_keys(df, {"key": keys})["key"]


def profile_hot_keys(
    df: DataFrame, keys: Mapping[str, Sequence[Column | str]]
) -> dict[str, HotKeys]:
    """Find hot keys for several named join keys in one sampled scan. See `find_hot_keys`."""
    profile: dict[str, list[tuple[int, int]]] = {name: [] for name in keys}
    if is_small_input(df):
        return profile
    conf = df.sparkSession.conf
    hot_threshold = int(conf.get(HOT_KEY_SETTING, str(_HOT_KEY_ROWS)))
    num_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    hashes = F.map_from_arrays(
        F.lit(list(keys)), F.array(*(F.xxhash64(*k) for k in keys.values()))
    )
    frequency_window = Window.partitionBy("name").orderBy(F.desc("heat"), "key_hash")
    top_keys = (
        df.sample(fraction=fraction, seed=0)
        .select(F.explode(hashes).alias("name", "key_hash"))
        .groupBy("name", "key_hash")
        .agg((F.count("*") / (hot_threshold * fraction)).alias("heat"))
        .filter("heat >= 1")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= num_slices)
        .collect()
    )
    for name, key_hash, skew, _ in sorted(top_keys, key=lambda row: row.place):
        # Rounding to powers of four limits the distinct salt counts, and thus the checks per row.
        profile[name].append(
            (key_hash, min(num_slices, 4 ** (1 + math.ceil(math.log(skew, 4)))))
        )
    return profile


def add_salt(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add the `SALT` join key, assigning one salt per fact and replicating lookup rows per salt."""
    key_hash = _typed_key_hash(facts, keys)
    num_salts = F.lit(1)
    for count in sorted({count for _, count in hot}):
        hashes = ", ".join(
            f"{hot_hash}L" for hot_hash, salt_count in hot if salt_count == count
        )
        num_salts = F.when(F.expr(f"_hash IN ({hashes})"), count).otherwise(num_salts)
    # A retried task must send each row to the same partition, so the salt can't be random.
    # The partition ID spreads exact duplicates, which a row hash alone would give the same salt.
    fact_salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), num_salts)
    lookup_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        facts.withColumn("_hash", key_hash).select(
            *facts.columns, fact_salt.alias(SALT)
        ),
        lookup.withColumn("_hash", key_hash).select(
            *lookup.columns, lookup_salts.alias(SALT)
        ),
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged, narrow numeric `lookup` if it is within the row limit."""
    return F.broadcast(lookup) if lookup.count() <= _broadcast_limit(lookup) else lookup


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table with a selective semi join on the distinct keys in `keys_df`.

    `keys_df` is counted, so stage it if it is expensive to compute. Up to two million keys are
    broadcast. Larger sets build a Bloom filter, sized to the key count, that drops most unmatched
    rows before the exact join. Beyond the capacity of a 32 MB filter, only the exact join is used.
    """
    keys = keys_df.columns
    if is_small_input(df):
        return df.join(keys_df, keys, "left_semi")
    num_keys = keys_df.count()
    if num_keys <= _broadcast_limit(df):
        return df.join(F.broadcast(keys_df), keys, "left_semi")
    if num_keys <= 4 * _KEYS_PER_WORD * _MAX_BITMAP_WORDS:
        key_hash = _typed_key_hash(df, keys)
        one = F.lit(1).cast("bigint")
        word_index = F.pmod(
            F.shiftright(key_hash, 12),
            min(num_keys // _KEYS_PER_WORD + 1, _MAX_BITMAP_WORDS),
        )
        bit_offsets = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", one, offset) for offset in bit_offsets
        )
        mask = first_bit.bitwiseOR(second_bit)
        bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        df = df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    return skew_join(df, keys_df, keys, "left_semi")


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update `target` with values from the `source` rows that match on `keys`.

    `source` must have one row per key. Its non-key columns overwrite the target's, even when null.
    Unmatched rows and rows with a null key are unchanged, and no rows are inserted. The result has
    an extra `changed` column that is true where any value was modified.
    """
    columns = [column for column in source.columns if column not in keys]
    new_values = source.select(*keys, F.struct(*columns).alias("_new"))
    matched = F.col("_new").isNotNull()
    updates = {
        name: F.when(matched, F.col(f"_new.{name}")).otherwise(F.col(name))
        for name in columns
    }
    changed = matched & ~F.col("_new").eqNullSafe(F.struct(*columns))
    joined = target.join(new_values, list(keys), "left")
    return joined.withColumns({**updates, "changed": changed}).select(
        *target.columns, "changed"
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no matching keys in `right`, using null-safe equality."""
    right_keys = right.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    condition = F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys))
    return left.join(right_keys, condition, "left_anti")


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(_BROADCAST_KEYS)))


def _typed_key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash `keys` after casting them to their types in `df`, so both join sides hash identically."""
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
