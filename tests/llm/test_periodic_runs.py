"""Tests for periodic run detection against a brute-force reference, and for Re-Pair grammar invariants."""

from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.arrays import lengths_to_offsets
from candlemill.llm.grammar import to_dense_ids, build_re_pair_grammar
from candlemill.llm.periodic_runs import find_periodic_runs, compute_runs
from candlemill.llm.queries import compute_periodic_run_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.plain import reference_collapse_runs, reference_periodic_runs
from tests.support import assert_rows


def repeated(parts: list[list[int]], copies: int) -> list[int]:
    return sum(parts, [])[:60] * copies


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(repeated, st.lists(inner, max_size=3), st.integers(1, 6)),
    max_leaves=8,
)


def to_flat_arrays(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return to_dense_ids(np.array(sum(texts, []), np.int64)), lengths_to_offsets(
        [len(text) for text in texts]
    )


def assert_runs_match_reference(texts: list[list[int]], *thresholds: int) -> None:
    words, offsets = to_flat_arrays(texts)
    actual = [
        (start, stop - start, period)
        for start, stop, period in zip(*compute_runs(words, offsets, *thresholds))
    ]
    runs = (
        (offset, run)
        for offset, text in zip(offsets, texts)
        for run in reference_periodic_runs(text, *thresholds)
    )
    assert actual == [
        (offset + start, length, period) for offset, (start, length, period) in runs
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(NESTED_REPEATS, max_size=4), st.integers(1, 9), st.integers(4, 6))
def test_runs_match_reference_for_nested_repeats(texts, min_words, min_periods):
    assert_runs_match_reference(texts, min_words, min_periods)


def test_runs_match_reference_for_random_full_and_truncated_repeats():
    rng = Random(0)

    def generate_repetitive_text() -> list[int]:
        alphabet = range(rng.randint(2, 5))
        repeats = (
            rng.choices(alphabet, k=rng.randint(1, 12)) * 9
            for _ in range(rng.randint(0, 8))
        )
        words = [
            word for repeat in repeats for word in repeat[: rng.randint(0, len(repeat))]
        ]
        return words * rng.choice([1, 1, 4, 5]) + words[: rng.randint(0, 9)]

    assert_runs_match_reference([generate_repetitive_text() for _ in range(400)])


def test_runs_match_reference_for_square_rich_and_hash_colliding_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [i.bit_count() % 2 for i in range(2048)]
    complement = [1 - bit for bit in thue_morse]
    growing_runs = [word for count in range(60) for word in [0] * count + [1]]
    assert_runs_match_reference(
        [
            fibonacci,
            fibonacci * 4,
            thue_morse + complement * 2 + thue_morse,
            (thue_morse + complement) * 4,
            growing_runs,
        ]
    )


def test_long_runs_compress_to_few_grammar_rules():
    words, offsets = to_flat_arrays(
        [[0] * 200_000 + [1] + [0] * 200_000, list(range(1000)) * 100]
    )
    assert len(build_re_pair_grammar(words, offsets).starts) < 1100
    expected = [(0, 200_000, 1), (200_001, 400_001, 1), (400_001, 500_001, 1000)]
    assert list(zip(*compute_runs(words, offsets))) == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(NESTED_REPEATS, max_size=3))
def test_rule_occurrences_split_each_word_boundary_once_and_match_rule_expansion(texts):
    words, offsets = to_flat_arrays(texts)
    starts, splits, stops, rules, positions = build_re_pair_grammar(words, offsets)
    inner_boundaries = [
        boundary
        for start, stop in pairwise(offsets)
        for boundary in range(start + 1, stop)
    ]
    assert sorted(positions + (splits - starts)[rules]) == inner_boundaries
    for rule, pos in zip(rules, positions):
        assert (
            words[starts[rule] : stops[rule]]
            == words[pos : pos + stops[rule] - starts[rule]]
        ).all()


def test_most_frequent_pair_is_replaced_first():
    text = "abcxabcybczbc"
    starts, _, stops, rules, _ = build_re_pair_grammar(
        *to_flat_arrays([list(text.encode())])
    )
    reused = [
        (text[starts[rule] : stops[rule]], count)
        for rule, count in enumerate(np.bincount(rules))
        if count > 1
    ]
    assert reused == [("bc", 4), ("abc", 2)]


def test_find_periodic_runs_matches_reference_on_varied_documents(spark):
    repeats = [
        "go\tgo go\ngo  go go",
        "a a a",
        "a a a",
        "x é 日 é 日 é 日 é 日 é y",
        "a a a a a a b " * 4,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repeats,
        *(
            generate_text(Random(seed), 9) + " " + "no way " * seed
            for seed in range(80)
        ),
    ]
    with as_if_large(spark):
        actual = find_periodic_runs(
            with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
        ).collect()
    runs_per_doc = [reference_periodic_runs(split_words(text)) for text in texts]
    expected = [
        (text, tuple(runs), reference_collapse_runs(split_words(text), runs))
        for text, runs in zip(texts, runs_per_doc)
    ]
    assert_rows(
        [(row.text, tuple(map(tuple, row.runs)), row.collapsed) for row in actual],
        expected,
    )
    assert all(row.size == {"own": "size"} for row in actual)


def test_digests_report_first_run_with_most_periods(spark):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    rows = [
        (1, "a b " * 4 + "c d e " * 6 + "f " * 6),
        (2, "a b c " * 4 + "a"),
        (3, None),
    ]
    assert_rows(
        compute_periodic_run_digests(
            documents(spark, rows).withColumnRenamed("lang", "runs")
        ),
        [
            (
                1,
                3,
                8,
                18,
                3,
                6000,
                digest("0,8,2\n8,18,3\n26,6,1\n"),
                digest("a b c d e f"),
            ),
            (2, 1, 0, 13, 3, 4333, digest("0,13,3\n"), digest("a b c")),
            (3, 0, None, None, None, None, digest(""), digest("")),
        ],
    )


def test_handles_empty_table_and_rejects_min_periods_below_four(spark):
    assert compute_periodic_run_digests(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 4 periods"):
        find_periodic_runs(documents(spark, []), min_periods=3)
