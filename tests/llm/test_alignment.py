"""Test sparse matrix products against dense ones, and token alignment against a byte-by-byte reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from candlemill.llm import sparse
from candlemill.llm.alignment import AlignedCorpus
from candlemill.llm.arrays import lengths_to_offsets
from candlemill.llm.encoders import ByteLevelEncoder, SentencePieceEncoder
from candlemill.llm.queries import ALIGNED_TOKENIZER_FILES
from candlemill.llm.sparse import Csr
from candlemill.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_alignment, reference_alignment_scores
from tests.support import assert_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, "a repeated row <s> without an id")] * 2,
    (50, "the mark ▁ reads back as a space"),
    *((100 + seed, generate_text(Random(seed), seed)) for seed in range(70)),
]
SCORE_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
    "n_group_links",
)


def dense_to_csr(dense: np.ndarray) -> Csr:
    rows, columns = np.nonzero(dense)
    return Csr(
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


def csr_to_tuple(matrix: Csr) -> tuple:
    return (
        matrix.starts.tolist(),
        matrix.columns.tolist(),
        matrix.values.tolist(),
        matrix.width,
    )


@pytest.fixture(scope="module")
def encoders() -> tuple:
    a_path, b_path = map(tokenizer_file, ALIGNED_TOKENIZER_FILES)
    return ByteLevelEncoder(a_path, plain_specials=True), SentencePieceEncoder(b_path)


@pytest.fixture(scope="module")
def corpus(spark, encoders) -> AlignedCorpus:
    with as_if_large(spark):
        return AlignedCorpus(
            with_conflicting_columns(documents(spark, ROWS)).withColumnRenamed(
                "lang", "row"
            ),
            *encoders
        )


@pytest.mark.parametrize("terms_at_once", [3, 1000])
def test_sparse_matmul_and_transpose_match_dense(monkeypatch, terms_at_once):
    monkeypatch.setattr(sparse, "TERMS_AT_ONCE", terms_at_once)
    rng = np.random.default_rng(0)
    for num_rows, inner_dim, num_cols in rng.integers(0, 7, (200, 3)):
        left, right = (
            rng.integers(-4, 4, shape).clip(0)
            for shape in ((num_rows, inner_dim), (num_cols, inner_dim))
        )
        assert csr_to_tuple(
            dense_to_csr(left) @ dense_to_csr(right).transposed()
        ) == csr_to_tuple(dense_to_csr(left @ right.T))
    with pytest.raises(ValueError, match="cannot be multiplied"):
        dense_to_csr(np.ones((2, 3), int)) @ dense_to_csr(np.ones((2, 3), int))


@pytest.mark.parametrize("max_broadcast_pairs", [0, 10**6])
def test_scores_match_reference_with_join_and_broadcast(
    spark, corpus, max_broadcast_pairs
):
    with as_if_large(spark):
        actual = corpus.scores(max_broadcast_pairs).select(*SCORE_COLUMNS).collect()
    assert_rows(actual, reference_alignment_scores(ROWS))
    assert {row.doc_id for row in actual if not row.groups} == {0, 1, 50, 100}


@pytest.mark.parametrize("kind", ["overlap", "group"])
def test_links_and_pair_counts_match_reference(corpus, kind):
    expected = []
    for doc_id, text in ROWS:
        a_ids, b_ids, overlaps, groups = reference_alignment(text)
        links = (
            overlaps
            if kind == "overlap"
            else [
                (i, j, 1)
                for a_range, b_range in groups
                for i in a_range
                for j in b_range
            ]
        )
        expected += [
            (doc_id, i, j, a_ids[i], b_ids[j], weight) for i, j, weight in links
        ]
    assert Counter(map(tuple, corpus.links(kind).collect())) == Counter(expected)
    pair_counts = {
        (row.a_id, row.b_id): row.links for row in corpus.pair_counts(kind).collect()
    }
    assert pair_counts == Counter(link[3:5] for link in expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_scores_handle_corpus_without_tokens(spark, encoders, rows):
    actual_df = (
        AlignedCorpus(documents(spark, rows), *encoders).scores().select(*SCORE_COLUMNS)
    )
    assert_rows(actual_df, [(doc_id, 0, 0, 0, 0, 0, 0, "", 0) for doc_id, _ in rows])


def test_rejects_unknown_link_kind(corpus):
    with pytest.raises(ValueError, match="overlap or group"):
        corpus.links("nearest")
