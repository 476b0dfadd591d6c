"""Test token ids against the reference tokenizer, and packing against a linear scan of open bins."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from offermart.llm.packing import BestFitPacker, pack, assemble_sequences
from offermart.llm.queries import default_tokenizer
from offermart.llm.tokens import Encoder, tokenize_documents
from tests.llm.corpora import ODD_TEXTS, documents, prose
from tests.support import collect_sorted_rows

SPACES = [*" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000", "  ", "\n\n"]
FRAGMENTS = [*SPACES, *"aZé漢🔥7.,'!", "the", "'s", "'ll", "...", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(default_tokenizer()).with_name(name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    text_strategy = some.lists(some.sampled_from(FRAGMENTS), max_size=12).map("".join)

    @settings(max_examples=500, deadline=None, database=None)
    @given(some.lists(text_strategy, min_size=1, max_size=5))
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_packer_selects_best_fit_and_closes_fullest_bin_at_limit(limit):
    rng = random.Random(limit)
    packer = BestFitPacker(100, limit)
    open_bins = {}
    num_bins = 0
    for length in rng.choices(range(1, 101), k=3000):
        bin_id, offset = packer.place(length)
        candidate_loads = [load for load in open_bins.values() if load + length <= 100]
        assert offset == max(candidate_loads, default=0)
        if candidate_loads:
            assert bin_id < num_bins
        else:
            assert bin_id == num_bins
            num_bins += 1
        if candidate_loads or len(open_bins) == limit and length < 100:
            max_load = max(candidate_loads or open_bins.values())
            removed_bin_id = next(
                n for n in reversed(open_bins) if open_bins[n] == max_load
            )
            assert removed_bin_id == bin_id or not candidate_loads
            del open_bins[removed_bin_id]
        if offset + length < 100:
            open_bins[bin_id] = offset + length
        assert packer.open == len(open_bins) <= limit


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [
        *(prose(n, n) for n in range(60)),
        *(" a" * n for n in (62, 63, 64, 127, 128)),
    ]
    rows = [*enumerate([*texts, prose("long", 30_000), *ODD_TEXTS]), (None, "no id")]
    pieces_df = tokenize_documents(
        documents(spark, rows), default_tokenizer(), 64, end_id=2
    )
    packed_df = pack(pieces_df, 64, open_bins=8, shard_pieces=500).cache()
    tokens_by_sequence = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert max(map(len, tokens_by_sequence.values())) == 64

    restored = {doc_id: [] for doc_id, _ in rows}
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df, *columns
    ):
        assert start == len(restored[doc_id])
        assert length == 64 or piece == 0
        restored[doc_id] += tokens_by_sequence[sequence_id][offset : offset + length]
    packed_df.unpersist()
    encode = tokenizer.encode
    assert restored == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    assert sum(map(len, tokens_by_sequence.values())) == sum(
        map(len, restored.values())
    )


def test_packing_is_efficient_and_distributes_identical_rows_across_shards(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 100, 1 + pmod(hash(id), 700)) AS length",
        "'mine' AS serial",
        "0 AS offset",
    )
    packed_df = pack(pieces_df, 1024, shard_pieces=10_001)
    assert sorted(packed_df.columns) == ["length", "offset", "sequence_id", "serial"]
    rows = collect_sorted_rows(packed_df, "sequence_id", "length")
    assert len(rows) == 30_000
    assert len(dict(rows)) < 1.005 * sum(length for _, length in rows) / 1024
    assert {sequence_id % 3 for sequence_id, length in rows if length == 100} == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize("length", ["NULL", "11"])
def test_invalid_piece_length_fails_job(spark, length):
    with pytest.raises(PythonException, match="length must be from 1 to 10"):
        pack(spark.range(1).selectExpr(f"int({length}) AS length"), 10).collect()
