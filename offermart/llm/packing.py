"""Pack pieces into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offermart.llm.cluster import ship_library
from offermart.operators.staging import stage


class BestFitPacker:
    """An online bin packer that assigns each piece to the open bin with the tightest fit.

    At most `open_bins` bins are open, and the fullest is closed when another is needed. Bit n of a
    bitset marks whether any open bin has free space n, so the lowest set bit at or above a piece's
    length gives the best fit, and the lowest set bit overall gives the fullest bin.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity, self._limit = capacity, open_bins
        self._bitset = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self.open = self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin, and return the bin id and the piece's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece's length must be from 1 to {self._capacity}, not {length}"
            )
        if free_space := self._least_free(length):
            bin_id = self._take(free_space)
        else:
            if self.open == self._limit and length < self._capacity:
                self._take(self._least_free(1))
            bin_id, free_space = self.used, self._capacity
            self.used += 1
        if remaining := free_space - length:
            self._bins_by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free_space

    def _least_free(self, min_space: int) -> int:
        """Return the smallest free space of at least `min_space` among open bins, or 0 if none."""
        fit_mask = self._bitset >> min_space
        return fit_mask and min_space + (fit_mask & -fit_mask).bit_length() - 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def pack(
    pieces: DataFrame, capacity: int, open_bins: int = 4096, shard_pieces: int = 1 << 15
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` in a sequence no longer than `capacity`.

    Pieces are never split, and sequences have no gaps. Every row is a separate piece, including
    duplicates. Its `length` must be from 1 to `capacity`, or the job fails. Rows are sharded evenly
    by their input position, so repartitioning a large input changes the packing.

    Args:
        open_bins: Maximum number of sequences that each shard's packer keeps open.
        shard_pieces: Average number of pieces per shard. A task holds a whole shard in memory.
    """
    if min(capacity, open_bins, shard_pieces) < 1:
        raise ValueError("capacity, open_bins and shard_pieces must be positive")
    ship_library(pieces.sparkSession)
    # Stage the generated row ids so that a retried task assigns rows to the same shards.
    indexed = stage(
        pieces.select(
            F.struct("*").alias("row"),
            F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    num_shards = indexed.count() // shard_pieces + 1

    def pack_shard(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        packer = BestFitPacker(capacity, open_bins)
        order = _packing_order(lengths, table["serial"].to_numpy(), 4 * open_bins)
        placements = np.empty((len(table), 2), np.int64)
        placements[order] = [packer.place(length) for length in lengths[order].tolist()]
        sequence_ids = placements[:, 0] * num_shards + table["shard"][0].as_py()
        return pa.table(
            {
                "row": table["row"],
                "sequence_id": sequence_ids,
                "offset": placements[:, 1],
            }
        )

    schema = (
        StructType([indexed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = indexed.withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards))
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    return packed.select(row.withField("offset", F.col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into concatenated `ids`, with `offsets` and `doc_ids`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def _packing_order(
    lengths: np.ndarray, row_ids: np.ndarray, batch_size: int
) -> np.ndarray:
    """Sort longest first in batches of about `batch_size`, so short pieces can fill open bins."""
    batches = np.array_split(np.argsort(row_ids), -(-len(row_ids) // batch_size))
    return np.concatenate(
        [batch[np.argsort(-lengths[batch], kind="stable")] for batch in batches]
    )
