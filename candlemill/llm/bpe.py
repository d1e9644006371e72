"""Byte-level BPE encoding and decoding using recursive DuckDB queries inside each Spark task.

Texts are pre-tokenized into *words* by ``SPLIT_PATTERN``. A partition's distinct words are exploded to one row per
token position, and a recursive query merges the leftmost lowest-rank pair in each word until no merges remain. Each
task has its own in-process, in-memory database, so there is no shuffle and a failed task can simply be retried.
"""

import heapq
from collections.abc import Iterator, Mapping
from contextlib import closing
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from candlemill.llm.tables import document_text
from candlemill.llm.tasks import ColumnBatch, with_computed_columns
from candlemill.llm.texts import StringMemoizer, TextBuffer

# The pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version tiktoken uses for splitting. The regex package recognizes
# them, so they are excluded from its character classes to keep token ids stable across its releases.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
)
_LEGACY_UNICODE_SPLIT_PATTERN = regex.sub(
    r"\\p\{.\}",
    lambda match: f"[{match[0]}--[{_NEWER_CHARS}]]",
    f"(?V1){SPLIT_PATTERN}",
)
_SINGLE_WORD_PATTERN = rf"^ ?[^\PL{_NEWER_CHARS}]+$"

# The query scans all of a word's rows once per merge, so its cost is quadratic in word length. Rare words over this
# many bytes, such as a run of a million spaces, fall back to an equivalent heap-based merge.
MAX_QUERY_WORD_BYTES = 2_000

_BYTES_PER_QUERY = 150_000
_TOKENS_PER_QUERY = 100_000
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Each row holds a token, its byte range in the word and the next token. Pairs are bit-packed as (rank, start, middle),
# so a single min() finds a word's lowest rank and breaks ties by leftmost position. The pair's right row becomes the
# merged token, its left row is dropped, and the preceding row's next token is updated.
_BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, finished) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) + (start::BIGINT << 16) + stop) AS pair
            FROM tokens JOIN merges ON left_token = token AND right_token = following
            WHERE NOT finished GROUP BY word
        ), best AS (
            SELECT word, (pair >> 32)::INT AS rank, ((pair >> 16) & 65535)::INT AS pair_start,
                (pair & 65535)::INT AS pair_middle
            FROM lowest
        )
        SELECT word, if(start = pair_middle, pair_start, start), stop, if(start = pair_middle, rank, token),
            if(stop = pair_start, rank, following), rank IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, start
"""

# A token may contain a partial UTF-8 character, so the bytes are concatenated as escaped text.
_DECODE_SQL = """
SELECT text, count(*) AS tokens, string_agg(escaped, '' ORDER BY place)::BLOB AS bytes
FROM sequences JOIN vocabulary USING (token) GROUP BY text
"""


def encode_texts(
    docs_df: DataFrame, ranks: Mapping[bytes, int], decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a new ``token_ids`` column, matching tiktoken's encoding without special tokens.

    Null or empty text yields no tokens. With ``decode_again``, the same task also adds the ``decoded`` column of
    ``decode_tokens``. ``ranks`` must contain all 256 single bytes.
    """
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(
        build_codec_tables(ranks)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        with closing(BpeCodec(*broadcast_tables.value)) as codec:
            for batch in batches:
                token_ids = codec.encode(batch["text"])
                yield {
                    "token_ids": token_ids,
                    "decoded": codec.decode(token_ids) if decode_again else None,
                }

    schema = (
        "token_ids array<int>, decoded binary"
        if decode_again
        else "token_ids array<int>"
    )
    return with_computed_columns(
        docs_df, {"text": document_text()}, encode_partition, schema
    )


def decode_tokens(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. Null lists decode as empty; null or unknown ids raise an error."""
    broadcast_tables = df.sparkSession.sparkContext.broadcast(build_codec_tables(ranks))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        with closing(BpeCodec(*broadcast_tables.value)) as codec:
            yield from (
                {"decoded": codec.decode(batch["token_ids"])} for batch in batches
            )

    return with_computed_columns(
        df,
        {"token_ids": col("token_ids").cast("array<int>")},
        decode_partition,
        "decoded binary",
    )


def build_codec_tables(ranks: Mapping[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary table and the table of all mergeable token pairs. Neither grows with the corpus."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    vocabulary = {
        "bytes": pa.array(list(ranks), pa.large_binary()),
        "token": pa.array(ranks.values(), pa.int32()),
    }
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    merge_columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
    return pa.table(vocabulary), pa.table(
        merge_columns, ["left_token", "right_token", "rank"]
    )


class BpeCodec:
    """A per-task codec that loads the output of ``build_codec_tables`` into DuckDB and caches encoded words."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("given_merges", merges)
        self._database.register("given_vocabulary", vocabulary)
        self._database.execute("CREATE TABLE merges AS SELECT * FROM given_merges")
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, bytes::TEXT AS escaped FROM given_vocabulary"
        )
        self._merges = merges
        self._token_bytes = vocabulary["bytes"].combine_chunks()
        self._tokens = vocabulary["token"].combine_chunks()
        single_bytes = pa.array(
            [bytes([byte]) for byte in range(256)], pa.large_binary()
        )
        self._byte_tokens = self._whole_tokens(single_bytes).to_numpy()
        self._encode_words = StringMemoizer(self._contract_words)
        self._encode_phrases = StringMemoizer(self._split_phrases)

    def close(self) -> None:
        """Close the database and release the encoding caches."""
        self._database.close()
        del self._encode_words, self._encode_phrases

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        A pattern match never crosses or looks past the start of a space followed by non-whitespace. Texts are
        first split into *phrases* at those boundaries, so the pattern runs only once per distinct phrase.
        """
        buffer = TextBuffer(texts)
        space_offsets = np.flatnonzero(buffer.data[:-1] == ord(" "))
        next_bytes = buffer.data[space_offsets + 1]
        is_boundary = np.zeros(len(buffer.data) + 1, bool)
        is_boundary[
            space_offsets[
                (next_bytes > ord(" "))
                & ~np.isin(next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
            ]
        ] = True
        is_boundary[buffer.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _concat_lists(
            self._encode_phrases(buffer.strings(boundaries[:-1], boundaries[1:])),
            np.searchsorted(boundaries, buffer.offsets),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        batches = _batch_by_size(list_lengths(token_ids), _TOKENS_PER_QUERY)
        return pa.concat_arrays(
            [
                self._concatenate(token_ids.take(batch_indices))
                for batch_indices in batches
            ]
        )

    def _concatenate(self, token_ids: pa.ListArray) -> pa.Array:
        text_indices = lengths_to_parent_indices(list_lengths(token_ids)).astype(
            np.int32
        )
        positions = np.arange(len(text_indices), dtype=np.int32)
        sequences = pa.table(
            {"text": text_indices, "place": positions, "token": token_ids.flatten()}
        )
        decoded = self._query(_DECODE_SQL, sequences=sequences)
        if decoded["tokens"].to_numpy().sum() != len(text_indices):
            raise ValueError("a token id is null or not in the vocabulary")
        row_indices = pc.index_in(
            np.arange(len(token_ids)), decoded["text"].combine_chunks()
        )
        return decoded["bytes"].combine_chunks().take(row_indices).fill_null(b"")

    def _split_phrases(self, phrases: pa.Array) -> pa.ListArray:
        words = _pretokenize(phrases)
        return _concat_lists(self._encode_words(words.values), words.offsets.to_numpy())

    def _contract_words(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each word. Words already in the vocabulary map directly to a single token."""
        words = words.cast(pa.large_binary())
        vocab_ids = self._whole_tokens(words).fill_null(-1).to_numpy()
        lengths = pc.binary_length(words).to_numpy()
        word_indices = [np.flatnonzero(vocab_ids >= 0)]
        tokens = [vocab_ids[vocab_ids >= 0]]
        short_indices = np.flatnonzero(
            (vocab_ids < 0) & (lengths <= MAX_QUERY_WORD_BYTES)
        )
        for batch_indices in _batch_by_size(lengths[short_indices], _BYTES_PER_QUERY):
            merged = self._query(
                _BPE_MERGE_SQL,
                letters=self._letters(words.take(short_indices[batch_indices])),
            )
            word_indices.append(short_indices[batch_indices][merged["word"].to_numpy()])
            tokens.append(merged["token"].to_numpy())
        for word_index in np.flatnonzero(
            (vocab_ids < 0) & (lengths > MAX_QUERY_WORD_BYTES)
        ):
            byte_tokens = self._byte_tokens[
                np.frombuffer(words[word_index].as_py(), np.uint8)
            ].tolist()
            tokens.append(
                np.array(_merge_with_heap(byte_tokens, self._merge_ranks), np.int32)
            )
            word_indices.append(np.full(len(tokens[-1]), word_index))
        word_indices = np.concatenate(word_indices)
        tokens = np.concatenate(tokens)
        offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        return to_list_array(offsets, tokens[np.argsort(word_indices, kind="stable")])

    def _letters(self, words: pa.Array) -> pa.Table:
        buffer = TextBuffer(words)
        lengths = np.diff(buffer.offsets)
        tokens = self._byte_tokens[buffer.data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[buffer.offsets[1:] - 1] = -1
        word_indices = lengths_to_parent_indices(lengths).astype(np.int32)
        starts = concat_ranges(0, lengths).astype(np.int32)
        return pa.table(
            {
                "word": word_indices,
                "start": starts,
                "token": tokens,
                "following": next_tokens,
            }
        )

    @cached_property
    def _merge_ranks(self) -> dict[tuple[int, int], int]:
        left_tokens, right_tokens, ranks = (
            column.to_pylist() for column in self._merges.columns
        )
        return dict(zip(zip(left_tokens, right_tokens), ranks))

    def _whole_tokens(self, words: pa.Array) -> pa.Array:
        return self._tokens.take(pc.index_in(words, self._token_bytes))

    def _query(self, statement: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(statement).to_arrow_table()


def _pretokenize(phrases: pa.Array) -> pa.ListArray:
    """Split each phrase into words. Most phrases are a single run of letters and skip the split pattern."""
    is_single_word = pc.match_substring_regex(phrases, _SINGLE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    to_split = phrases.filter(~is_single_word)
    unsplit = to_list_array(np.arange(len(phrases) + 1), phrases)
    split = pa.array(
        list(
            map(
                regex.compile(_select_split_pattern(to_split)).findall,
                to_split.to_pylist(),
            )
        ),
        unsplit.type,
    )
    indices = np.where(
        is_single_word,
        np.arange(len(unsplit)),
        len(unsplit) + np.cumsum(~is_single_word) - 1,
    )
    return pa.concat_arrays([unsplit, split]).take(indices)


def _select_split_pattern(phrases: pa.Array) -> str:
    """Return the split pattern, using the slower Unicode 16 variant only if a phrase contains a newer character."""
    has_newer_chars = pc.any(
        pc.match_substring_regex(phrases, f"[{_NEWER_CHARS}]")
    ).as_py()
    return _LEGACY_UNICODE_SPLIT_PATTERN if has_newer_chars else SPLIT_PATTERN


def _merge_with_heap(
    byte_tokens: list[int], merge_ranks: Mapping[tuple[int, int], int]
) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair in a linked list of tokens until no merges remain."""
    tokens = [None, *byte_tokens, None]
    prev_index = list(range(-1, len(tokens) - 1))
    next_index = list(range(1, len(tokens) + 1))
    heap = []

    def get_pair_rank(left: int) -> int | None:
        return merge_ranks.get((tokens[left], tokens[next_index[left]]))

    def push_pair(left: int) -> None:
        if (rank := get_pair_rank(left)) is not None:
            heapq.heappush(heap, rank * len(tokens) + left)

    for left in range(1, len(byte_tokens)):
        push_pair(left)
    while heap:
        rank, left = divmod(heapq.heappop(heap), len(tokens))
        if get_pair_rank(left) == rank:
            right = next_index[left]
            tokens[left], tokens[right] = rank, None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_pair(prev_index[left])
            push_pair(left)
    return [token for token in tokens if token is not None]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)


def _batch_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split row indices into consecutive batches whose sizes each total roughly ``target_size``."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1,
    )
