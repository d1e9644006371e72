"""Queries that run each corpus operator on a full table and summarize the output as auditable metrics and digests.

The data directory contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Call the operators
directly to get the actual texts, spans, token ids and files.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    size,
    transform,
)

from candlemill.llm.alignment import AlignedCorpus
from candlemill.llm.bpe import encode_texts
from candlemill.llm.chat import format_conversations, extract_masked_texts, parse_turns
from candlemill.llm.embedding_dedup import find_near_duplicate_vectors
from candlemill.llm.encoders import ByteLevelEncoder, SentencePieceEncoder
from candlemill.llm.minhash_dedup import find_near_duplicate_classes
from candlemill.llm.mixing import assign_cyclic_weights, plan_mix, with_word_counts
from candlemill.llm.packing import tokenize_into_pieces, assign_lanes, pack_pieces
from candlemill.llm.periodic_runs import find_periodic_runs
from candlemill.llm.quality import evaluate_quality
from candlemill.llm.sharding import record_size, write_shards
from candlemill.llm.substring_dedup import find_repeated_passages
from candlemill.llm.tables import document_bytes, stage
from candlemill.llm.tasks import ColumnBatch, map_chunks
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.toxicity import score_toxicity, train_toxicity_model
from candlemill.llm.vocabularies import read_ranks, read_word_pieces, tokenizer_file

NUM_SHARDS = 24
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
HELD_OUT_FOLDS = 5
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate embeddings at cosine similarity >= 0.9, keeping the first of each connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards balanced by row count and return a manifest of the written records."""
    return write_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        record_size().alias("size"),
        crc32(document_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle Jaccard similarity >= 0.8, keeping the first of each cluster."""
    return find_near_duplicate_classes(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and report the number of words sampled from each document."""
    sizes = stage(
        with_word_counts(read_corpus_table(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mix_plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the length, repetition and language checks."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics = evaluate_quality(read_corpus_table(spark, data_dir))
    return metrics.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~_is_held_out()))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, returning removal counts and a digest of the rest."""
    deduplicated = find_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "bigint(zeroifnull(octet_length(text)) - length(kept_bytes)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with multilingual byte-level BPE, returning token counts and digests."""
    ranks = read_ranks(tokenizer_file(BPE_RANKS_FILE, tokenizer_dir))
    return encode_texts(
        read_corpus_table(spark, data_dir), ranks, decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and out-of-vocabulary words in each document."""
    pieces = read_word_pieces(tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
    token_counts = count_tokens(read_corpus_table(spark, data_dir), pieces)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the sequence and offset of each document piece."""
    encoder = ByteLevelEncoder(tokenizer_file(PACKING_TOKENIZER_FILE, tokenizer_dir))
    pieces = tokenize_into_pieces(
        assign_lanes(read_corpus_table(spark, data_dir)), encoder, END_OF_DOCUMENT_ID
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by their corpus-wide counts."""
    file_a, file_b = (
        tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZER_FILES
    )
    docs = read_corpus_table(spark, data_dir)
    scored = AlignedCorpus(
        docs,
        ByteLevelEncoder(file_a, plain_specials=True),
        SentencePieceEncoder(file_b),
    ).scores()
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return scored.selectExpr(
        "doc_id",
        *counts,
        "if(n_a = 0, '', sha2(groups, 256)) AS groups_sha256",
        "n_group_links",
    )


def compute_periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, highest-exponent run, and digests of its runs and collapsed text."""
    # Runs are already in tie-break order. Cross-multiplying compares the length/period ratios exactly.
    is_better = "run.length * best.period > best.length * run.period"
    best_run = expr(
        f"aggregate(runs, get(runs, 0), (best, run) -> if({is_better}, run, best))"
    )
    run_lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        find_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("best", best_run)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length DIV best.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def compute_conversation_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, parse the turns and masked text back from the output, and hash both per conversation.

    Hashing is sequential, so the pieces of a long conversation are streamed in order and never all held in memory.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    pieces = format_conversations(events).withColumn(
        "turns", parse_turns(col("formatted"))
    )
    parsed = pieces.select(
        "conv_id",
        "piece",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        array_join(extract_masked_texts(col("formatted"), col("loss_spans")), "").alias(
            "masked"
        ),
        length("formatted").alias("formatted_chars"),
    )
    # Hash unsplit conversations up front, so only the text of split ones is staged and shuffled again.
    digest_cols = {
        name: expr(f"if(piece IS NULL, sha2({name}, 256), {name})")
        for name in ("lines", "masked")
    }
    staged = stage(
        parsed.withColumn("loss_chars", length("masked")).withColumns(digest_cols)
    )
    columns = ("conv_id", "n_turns", "lines", "loss_chars", "masked", "formatted_chars")
    sorted_parts = (
        staged.filter("piece IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return map_chunks(sorted_parts, _digest_parts, _DIGEST_SCHEMA).union(
        staged.filter("piece IS NULL").select(*columns)
    )


def _digest_parts(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    digests = (
        _digest_conversation(conv_id, parts)
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    return (pa.RecordBatch.from_pylist(list(batch)) for batch in batched(digests, 4096))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["masked"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["masked"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _is_held_out() -> Column:
    """Flag a fifth of the ids as the holdout set. A null id has no label, so it is never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, lit(False)
    )
