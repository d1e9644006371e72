"""Independent reference implementations shared by the tests, using plain Python and third-party tokenizers."""

import math
from collections import Counter
from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from candlemill.llm.bpe import SPLIT_PATTERN
from candlemill.llm.queries import (
    ALIGNED_TOKENIZER_FILES,
    BPE_RANKS_FILE,
    PACKING_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
)
from candlemill.llm.vocabularies import read_ranks, read_word_pieces, tokenizer_file
from tests.llm.corpus import split_words

UNKNOWN = "[UNK]"


@cache
def bpe_ranks() -> dict[bytes, int]:
    return read_ranks(tokenizer_file(BPE_RANKS_FILE))


@cache
def bpe_library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "under test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=bpe_ranks(),
        special_tokens={},
    )


@cache
def word_pieces() -> list[str]:
    return read_word_pieces(tokenizer_file(SENTENCEPIECE_MODEL_FILE))


@cache
def word_piece_library() -> WordPiece:
    vocab = {
        piece: token_id for token_id, piece in enumerate([UNKNOWN, *word_pieces()])
    }
    return WordPiece(vocab, unk_token=UNKNOWN, max_input_chars_per_word=10**9)


def reference_token_counts(text: str | None) -> tuple[int, int, int]:
    tokens = [
        token.value
        for word in split_words(text)
        for token in word_piece_library().tokenize(word)
    ]
    return len(split_words(text)), len(tokens), tokens.count(UNKNOWN)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    is_low_quality = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        is_low_quality,
    )


def reference_passage_dedup(rows: list[tuple], window_bytes: int = 50) -> list[tuple]:
    """Remove passages found in documents with lower IDs; return ``(doc_id, removed_spans, kept_bytes)`` per row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window_bytes + 1):
            first_doc_ids.setdefault(data[start : start + window_bytes], doc_id)

    def deduplicate_document(doc_id: int | None, data: bytes) -> tuple:
        removed_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window_bytes + 1):
            if first_doc_ids.get(data[start : start + window_bytes], math.inf) < doc_id:
                removed_mask[start : start + window_bytes] = b"\1" * window_bytes
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        return doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes

    return [deduplicate_document(*row) for row in encoded_docs]


@cache
def json_library(name: str, plain_specials: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


@cache
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(tokenizer_file(ALIGNED_TOKENIZER_FILES[1]))
    )


@cache
def byte_level_spellings() -> dict[int, bytes]:
    """Map byte-level token IDs to raw bytes, using the tiktoken ranks file for the same vocabulary."""
    return {
        rank: token
        for token, rank in read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")).items()
    }


def encode_for_packing(text: str | None) -> list[int]:
    return [
        *json_library(PACKING_TOKENIZER_FILE)
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def reference_alignment(
    text: str | None,
) -> tuple[list[int], list[int], list[tuple], list[tuple[range, range]]]:
    """Return A and B token IDs, overlap links as (A index, B index, shared bytes), and each group's index ranges."""

    def piece_to_bytes(piece: str) -> bytes:
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("\u2581", " ").encode()
        )

    prefixed_text = " " + (text or "")
    a_ids = (
        json_library(ALIGNED_TOKENIZER_FILES[0], True)
        .encode(prefixed_text, add_special_tokens=False)
        .ids
    )
    b_ids = piece_library().encode(text or "")
    tokenizations = [byte_level_spellings()[a_id] for a_id in a_ids], [
        piece_to_bytes(piece_library().id_to_piece(b_id)) for b_id in b_ids
    ]
    if not text or any(
        b"".join(tokens) != prefixed_text.encode() for tokens in tokenizations
    ):
        return [], [], [], []
    byte_to_token_maps = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in tokenizations
    )
    links = [
        (*indices, shared_bytes)
        for indices, shared_bytes in Counter(zip(*byte_to_token_maps)).items()
    ]
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in tokenizations
    )
    group_spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return (
        a_ids,
        b_ids,
        links,
        [
            (range(a_ends[start], a_ends[end]), range(b_ends[start], b_ends[end]))
            for start, end in group_spans
        ],
    )


def reference_alignment_scores(rows: list[tuple]) -> list[tuple]:
    """Return the expected alignment scores for each row.

    Each tuple is ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups, n_group_links)``.
    """
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pair_counts = Counter(
        (a_ids[i], b_ids[j])
        for _, a_ids, b_ids, links, _ in alignments
        for i, j, _ in links
    )
    max_counts = {
        b_id: count
        for (_, b_id), count in sorted(pair_counts.items(), key=lambda item: item[1])
    }

    def score_document(
        doc_id: int | None, a_ids: list, b_ids: list, links: list, groups: list
    ) -> tuple:
        link_counts = [
            (pair_counts[a_ids[i], b_ids[j]], max_counts[b_ids[j]]) for i, j, _ in links
        ]
        support = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        formatted_groups = (
            ",".join(str(a_ids[i]) for i in a_range)
            + "|"
            + ",".join(str(b_ids[j]) for j in b_range)
            for a_range, b_range in groups
        )
        num_group_links = sum(
            len(a_range) * len(b_range) for a_range, b_range in groups
        )
        return (
            doc_id,
            len(a_ids),
            len(b_ids),
            len(groups),
            len(links),
            *support,
            ";".join(formatted_groups),
            num_group_links,
        )

    return [score_document(*row) for row in alignments]


def reference_periodic_runs(
    words: list, min_words: int = 6, min_periods: int = 4
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every periodic run, by brute force over all periods and positions."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_words, min_periods * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def assert_valid_packing(segments: list, window: int) -> int:
    """Assert that segments fill each sequence from offset 0 without gaps or overflow; return the sequence count."""
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and 0 < segment.length <= window - segment.offset
        )
        sequence_lengths[segment.sequence_id] += segment.length
    return len(sequence_lengths)


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected
    assert np.ptp([shard_sizes[shard] for shard in range(num_shards)]) <= 1
