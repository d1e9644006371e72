"""Tests for sequence packing, using a reference sum-of-squares packer and token round-trip checks."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.encoders import ByteLevelEncoder
from candlemill.llm.packing import (
    SumOfSquaresPacker,
    tokenize_into_pieces,
    assign_lanes,
    pack_documents,
    pack_pieces,
)
from candlemill.llm.queries import PACKING_TOKENIZER_FILE
from candlemill.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import assert_valid_packing, encode_for_packing
from tests.support import assert_rows


@pytest.fixture(scope="module")
def encoder() -> ByteLevelEncoder:
    return ByteLevelEncoder(tokenizer_file(PACKING_TOKENIZER_FILE))


def reference_offsets(lengths: list[int], window: int) -> list[int]:
    """Find each piece's offset by brute force, recomputing the sum of squares for every candidate window."""
    fills, offsets = [], []
    for length in lengths:
        fills.append(0)
        candidates = {
            fill: [*fills[:i], fill + length, *fills[i + 1 :]]
            for i, fill in enumerate(fills)
            if fill + length <= window
        }
        counts = {
            fill: Counter(level for level in levels if 0 < level < window)
            for fill, levels in candidates.items()
        }
        offsets.append(
            min(
                candidates,
                key=lambda fill: (
                    sum(count**2 for count in counts[fill].values()),
                    -fill,
                ),
            )
        )
        fills = candidates[offsets[-1]]
    return offsets


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(1, 11), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer = SumOfSquaresPacker(11)
    assert [packer.place(length)[1] for length in lengths] == reference_offsets(
        lengths, 11
    )


def test_sum_of_squares_is_near_optimal_where_best_fit_is_not():
    rng, packer = Random(1), SumOfSquaresPacker(9)
    lengths = [rng.choice([2, 3]) for _ in range(5000)]
    n_windows = 1 + max(packer.place(length)[0] for length in lengths)
    assert n_windows * 9 - sum(lengths) < 50


def test_sequences_contain_every_token_exactly_once(spark, encoder):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 2, *[(7, "twice")] * 2]
    rows += [(100 + seed, generate_text(Random(seed), seed)) for seed in range(60)]
    with as_if_large(spark):
        sequences = pack_documents(
            with_conflicting_columns(documents(spark, rows)), encoder, 2, 9, window=100
        ).collect()
    actual = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        padding = (
            0
            if sequence.n_tokens in (1, 2, 4, 8, 16, 32, 64)
            else 100 - sequence.n_tokens
        )
        assert ids[sequence.n_tokens :] == [9] * padding
        actual += [
            (doc_id, start, tuple(ids[pos : pos + length]))
            for pos, length, doc_id, start in sequence.pieces
        ]
    encoded = [(doc_id, encode_for_packing(text)) for doc_id, text in rows]
    expected = [
        (doc_id, pos, tuple(ids[pos : pos + 100]))
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 100)
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    ("texts", "lengths"), [([], []), (["a b c"], [4]), (["a b"], [16])]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, encoder, texts, lengths):
    sequences = pack_documents(
        documents(spark, enumerate(texts)), encoder, 2, window=16
    ).collect()
    assert [len(row.token_ids) // 4 for row in sequences] == lengths


def test_per_lane_packing_matches_reference_regardless_of_partitioning(spark, encoder):
    rows = [(seed, generate_text(Random(seed), seed % 9)) for seed in range(300)]

    def build_pieces(docs):
        return tokenize_into_pieces(
            assign_lanes(docs, docs_per_lane=80), encoder, 2, window=32
        )

    with as_if_large(spark):
        packed = pack_pieces(
            build_pieces(documents(spark, rows[::-1], partitions=1)), 32
        ).collect()
    ordered_pieces = (
        build_pieces(documents(spark, rows)).orderBy("arrival", "start").collect()
    )
    expected = []
    for lane in range(4):
        lane_pieces = [piece for piece in ordered_pieces if piece.lane == lane]
        offsets = reference_offsets([piece.length for piece in lane_pieces], 32)
        expected += [
            (piece.doc_id, piece.start, lane, offset)
            for piece, offset in zip(lane_pieces, offsets)
        ]
    assert_rows(
        [(row.doc_id, row.start, row.sequence_id % 4, row.offset) for row in packed],
        expected,
    )
    assert_valid_packing(packed, 32)


def test_heavily_duplicated_row_does_not_skew_lanes(spark):
    docs = spark.range(0, 20_000, 1, 2).selectExpr("7L AS doc_id", "'same' AS text")
    sizes = [
        row["count"]
        for row in assign_lanes(docs, docs_per_lane=2000)
        .groupBy("lane")
        .count()
        .collect()
    ]
    assert len(sizes) == 10 and max(sizes) < 2400


def test_rejects_invalid_piece_and_window_sizes(spark, encoder):
    with pytest.raises(ValueError, match="does not fit"):
        SumOfSquaresPacker(8).place(9)
    with pytest.raises(ValueError, match="at least one token"):
        tokenize_into_pieces(documents(spark, []), encoder, 2, window=0)
