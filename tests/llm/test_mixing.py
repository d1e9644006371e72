"""Tests for source mixing, checked against reference water-filling and bisection implementations."""

from random import Random

import numpy as np
import pytest

from candlemill.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    with_word_counts,
)
from candlemill.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"

# Document count per source, listed in the order that weights are assigned.
SOURCE_DOC_COUNTS = {
    "": 900,
    "B": 200,
    "a": 3,
    "null": 60,
    "é": 130,
    "￿": 250,
    "😀": 0,
    None: 400,
}


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        level = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if level * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(level * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def reference_sampling_rates(sizes: np.ndarray, target: float) -> np.ndarray:
    low, high = -50.0, 2.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = np.exp(np.minimum(tilt * sizes, np.log(3)))
        low, high = (tilt, high) if rates @ sizes < target else (low, tilt)
    return rates


@pytest.fixture(scope="module")
def sized(spark):
    rng = Random(1)
    rows = [
        (source, int(rng.lognormvariate(4, 1)))
        for source, count in SOURCE_DOC_COUNTS.items()
        for _ in range(count)
    ]
    rows += [("😀", 0), ("😀", None), ("B", 0)] + [("", 50)] * 1000
    return create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOC_SIZE_SCHEMA
    ).coalesce(3)


@pytest.fixture(scope="module")
def planned(sized) -> list:
    return plan_mix(sized, assign_cyclic_weights(sized, (1.0, 2.0, 3.0))).collect()


def test_sampling_rates_meet_capped_targets_with_minimal_exponential_tilt(planned):
    by_source = {
        source: [row for row in planned if row.source == source]
        for source in SOURCE_DOC_COUNTS
    }
    totals = {
        source: sum(row.size or 0 for row in rows) for source, rows in by_source.items()
    }
    targets = reference_target_sizes(
        totals, {source: i % 3 + 1 for i, source in enumerate(SOURCE_DOC_COUNTS)}
    )
    assert (
        targets["a"] == 3 * totals["a"]
        and targets[""] < totals[""] / 4
        and targets["é"] > 2 * totals["é"]
    )
    for source, rows in by_source.items():
        assert {row.source_size for row in rows} == {totals[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        if totals[source]:
            expected = reference_sampling_rates(
                np.array([row.size for row in rows]), targets[source]
            )
            assert [row.rate for row in rows] == pytest.approx(expected, abs=0.005)
        assert sum(row.copies * (row.size or 0) for row in rows) == pytest.approx(
            targets[source], rel=0.002
        )


def test_copy_counts_approximate_sampling_rates(planned):
    assert {row.copies for row in planned} == {0, 1, 2, 3}
    assert np.mean([abs(row.copies - row.rate) < 1 for row in planned]) > 0.99
    tied_rows = [row for row in planned if (row.source, row.size) == ("", 50)]
    assert sum(row.copies for row in tied_rows) == pytest.approx(
        len(tied_rows) * tied_rows[0].rate, abs=2
    )


def test_mix_plan_is_independent_of_partitioning(spark, sized, planned):
    with as_if_large(spark):
        assert_rows(
            plan_mix(
                sized.repartition(5), assign_cyclic_weights(sized, (1.0, 2.0, 3.0))
            ),
            planned,
            tolerance=0,
        )


def test_size_equals_word_count(spark):
    counts_df = with_word_counts(
        with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    )
    assert_rows(
        counts_df.select("doc_id", "size"),
        enumerate(len(split_words(text)) for text in EDGE_CASE_TEXTS),
    )


def test_mix_replicates_full_rows_and_drops_unweighted_sources(spark):
    rows = [
        (None, "a b", None, None),
        (2, None, None, None),
        *[(3, "c d", "en", "big")] * 4,
        (4, "e f", "en", "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(
        docs,
        create_local_df(
            spark, [(None, 9.0), ("big", 1.0)], "source string, weight double"
        ),
    )
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df.select("doc_id", "text"),
        [(None, "a b")] * 3 + [(2, None)] + [(3, "c d")] * 3,
    )
