"""Compute a flag for each of billions of hashes without shuffling one row per hash.

Each input *block* packs its entries into one message per hash *bucket*. A bucket receives all
entries with the same hash and replies with one bit per entry. Block and bucket counts both grow
with the input, so messages would eventually shrink to single entries. Above a size threshold they
are therefore rebatched by relays, limiting a task's fan-out to the square root of the bucket count.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.llm.arrays import (
    as_bytes,
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

MESSAGE_SCHEMA = "block long, bucket long, entries binary"

_REPLY_SCHEMA = "block long, bucket long, flags binary"
_MOST_DIRECT_BLOCKS = 8192


class ShuffleExchange:
    """Shuffles `entry_dtype` records from `num_blocks` blocks to as many buckets and returns flags.

    Each entry has a *routing hash* of 64 bits. A block must supply its entries sorted by that hash.
    """

    def __init__(self, num_blocks: int, entry_dtype: np.dtype):
        self._relayed = num_blocks > _MOST_DIRECT_BLOCKS
        self._fan = isqrt(num_blocks) + 1 if self._relayed else num_blocks
        self._packed = np.dtype(
            [("entry", entry_dtype), *[("onward", "<u2")] * self._relayed]
        )

    def pack(
        self, block_id: int, routing_hashes: np.ndarray, entries: np.ndarray
    ) -> pa.Table:
        """Serialize one block's entries into `MESSAGE_SCHEMA` rows."""
        packed = np.empty(len(entries), self._packed)
        packed["entry"] = entries
        if self._relayed:
            packed["onward"] = routing_hashes % np.uint64(self._fan)
        return _build_messages(block_id, self._buckets(routing_hashes), packed)

    def deliver(
        self, messages: DataFrame, compute_flags: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Return replies keyed by `block`. `compute_flags` returns one flag per entry in a bucket."""

        def reply(group: pa.Table) -> pa.Table:
            return self._replies(group, compute_flags(self._open(group)["entry"]))

        def relay_messages(group: pa.Table) -> pa.Table:
            packed, buckets, order = self._sort_onward(group.sort_by("block"))
            return _build_messages(group["relay"][0].as_py(), buckets, packed[order])

        def relay_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
            group = group.sort_by("block")
            _, buckets, order = self._sort_onward(group)
            flags = np.empty(len(order), bool)
            flags[order] = _unpack_reply_flags(replies, buckets)
            return self._replies(group, flags)

        if not self._relayed:
            return messages.groupBy("bucket").applyInArrow(reply, _REPLY_SCHEMA)
        relay_id = F.expr(f"block DIV {self._fan}")
        relay_groups = messages.withColumn("relay", relay_id).groupBy("relay", "bucket")
        forwarded = relay_groups.applyInArrow(relay_messages, MESSAGE_SCHEMA)
        replies = forwarded.groupBy("bucket").applyInArrow(reply, _REPLY_SCHEMA)
        keyed_replies = replies.withColumn(
            "first_bucket", F.expr(f"bucket DIV {self._fan}")
        )
        cogrouped = relay_groups.cogroup(keyed_replies.groupBy("block", "first_bucket"))
        return cogrouped.applyInArrow(relay_replies, _REPLY_SCHEMA)

    def unpack(self, routing_hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return the flags for the entries that a block sent with these `routing_hashes`."""
        return _unpack_reply_flags(replies, self._buckets(routing_hashes))

    def _buckets(self, routing_hashes: np.ndarray) -> np.ndarray:
        return (routing_hashes >> np.uint64(32)).astype(np.int64) * self._fan >> 32

    def _open(self, messages: pa.Table) -> np.ndarray:
        return as_bytes(messages["entries"])[0].view(self._packed)

    def _sort_onward(
        self, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a relay's entries, their destination buckets (ascending), and the sort indices."""
        packed = self._open(messages)
        order = np.argsort(packed["onward"], kind="stable")
        sub_buckets = packed["onward"][order].astype(np.int64)
        return packed, messages["bucket"][0].as_py() * self._fan + sub_buckets, order

    def _replies(self, messages: pa.Table, flags: np.ndarray) -> pa.Table:
        sizes = np.diff(as_bytes(messages["entries"])[1]) // self._packed.itemsize
        offsets = sizes_to_offsets((sizes + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], sizes)] = flags
        packed = from_bytes(np.packbits(bits), offsets).cast("binary")
        return messages.select(["block", "bucket"]).append_column("flags", packed)


def _build_messages(
    sender_id: int, buckets: np.ndarray, packed: np.ndarray
) -> pa.Table:
    run_starts, sizes = find_runs(buckets)
    entries = from_bytes(
        packed.view(np.uint8), sizes_to_offsets(sizes) * packed.itemsize
    ).cast("binary")
    sender_ids = np.full(len(run_starts), sender_id)
    return pa.table(
        {"block": sender_ids, "bucket": buckets[run_starts], "entries": entries}
    )


def _unpack_reply_flags(replies: pa.Table, buckets: np.ndarray) -> np.ndarray:
    packed, offsets = as_bytes(replies.sort_by("bucket")["flags"])
    return np.unpackbits(packed)[
        concat_ranges(8 * offsets[:-1], find_runs(buckets)[1])
    ].view(bool)
