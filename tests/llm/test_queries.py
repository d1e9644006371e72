"""Tests for the queries on sample and empty tables, checked against independently computed results."""

import os
import zlib
from functools import partial
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.llm import queries, queries_sql
from tests.llm.corpus import split_words
from tests.llm.plain import (
    assert_shards_balanced_and_contiguous,
    assert_valid_packing,
    bpe_library,
    reference_token_counts,
    encode_for_packing,
    reference_alignment_scores,
    reference_quality_metrics,
    reference_passage_dedup,
)
from tests.support import assert_rows, started

TABLES = ("documents", "labels", "embeddings")
QUERIES = (
    queries.text_duplicates,
    queries.source_mix,
    queries.embedding_duplicates,
    queries.shuffled_shards,
    queries.document_quality,
    queries.document_toxicity,
    queries.repeated_passages,
    queries.bpe_round_trip,
    queries.word_piece_counts,
    queries.packed_pieces,
    queries.token_alignment,
)


@pytest.fixture(scope="module")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(sample / "documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def result_of(spark, sample, tmp_path_factory):
    data_dirs = {"sample": sample, "empty": tmp_path_factory.mktemp("empty")}
    for table in TABLES:
        pq.write_table(
            pq.read_table(sample / f"{table}.parquet")[:0],
            data_dirs["empty"] / f"{table}.parquet",
        )

    def run_query(query, path: Path) -> list:
        return query(spark, str(path)).collect()

    tasks = {
        (query, name): partial(run_query, query, path)
        for name, path in data_dirs.items()
        for query in QUERIES
    }
    with started(tasks) as futures:
        yield lambda query, dataset="sample": futures[query, dataset].result()


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.text_duplicates]
)
def test_duplicates_match_reference_sql(result_of, sample, query):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample / table}.parquet'")
        assert_rows(
            result_of(query),
            conn.sql(getattr(queries_sql, query.__name__.upper())).fetchall(),
        )


def test_shards_contain_every_document(result_of, texts):
    actual = result_of(queries.shuffled_shards)
    assert_shards_balanced_and_contiguous(actual, 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in actual], expected)


def test_source_mix_meets_targets_within_tolerance(result_of, texts):
    actual = result_of(queries.source_mix)
    assert_rows(
        [row[:2] for row in actual],
        [(doc_id, len(split_words(text))) for doc_id, text in texts.items()],
    )
    sources = {row[2:4] for row in actual}
    assert sum(target for _, target in sources) == pytest.approx(
        sum(row.size for row in actual)
    )
    for source in sources:
        assert sum(row.taken for row in actual if row[2:4] == source) == pytest.approx(
            source[1], rel=0.05
        )


def test_quality_metrics(result_of, texts):
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in texts.items()
    ]
    assert_rows([row[:7] for row in result_of(queries.document_quality)], expected)


def test_held_out_labels_do_not_affect_toxicity_scores(
    spark, result_of, sample, tmp_path
):
    baseline = result_of(queries.document_toxicity)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in baseline
    )
    labels = pq.read_table(sample / "labels.parquet").to_pandas()
    labels["toxic"] ^= labels.doc_id.isin(
        [row.doc_id for row in baseline if row.held_out]
    ).astype(np.int32)
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(sample / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_rows(queries.document_toxicity(spark, str(tmp_path)), baseline, tolerance=0)


def test_repeated_passages(result_of, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, spans, deduped in reference_passage_dedup(list(texts.items()))
    ]
    assert_rows(result_of(queries.repeated_passages), expected)


def test_bpe_digests(result_of, texts):
    def get_digests(text: str) -> tuple:
        ids = bpe_library().encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        result_of(queries.bpe_round_trip),
        [(doc_id, *get_digests(text)) for doc_id, text in texts.items()],
    )


def test_word_piece_counts(result_of, texts):
    expected = [
        (doc_id, *reference_token_counts(text)) for doc_id, text in texts.items()
    ]
    assert_rows(result_of(queries.word_piece_counts), expected)


def test_packed_pieces(result_of, texts):
    def build_pieces(ids: list[int]) -> list[tuple]:
        chunks = {
            start: np.array(ids[start : start + 4096], "<u4")
            for start in range(0, len(ids), 4096)
        }
        return [
            (start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]

    actual = result_of(queries.packed_pieces)
    expected = [
        (doc_id, *piece)
        for doc_id, text in texts.items()
        for piece in build_pieces(encode_for_packing(text))
    ]
    assert_rows([row[:5] for row in actual], expected)
    assert assert_valid_packing(actual, 4096) * 4096 < 1.06 * sum(
        row.length for row in actual
    )


def test_token_alignment(result_of, texts):
    expected = [
        (*fields, groups and sha256(groups.encode()).hexdigest(), group_links)
        for *fields, groups, group_links in reference_alignment_scores(
            list(texts.items())
        )
    ]
    assert_rows(result_of(queries.token_alignment), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(result_of, query):
    assert result_of(query, "empty") == []
