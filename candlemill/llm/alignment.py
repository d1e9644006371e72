"""Align the tokens of two tokenizers, A and B, for distillation or vocabulary transfer.

Each tokenization is a sparse token-by-byte matrix. The entries of ``A @ B.T`` are the *overlap links*: token pairs
weighted by the number of bytes they share. A *group* is a minimal span made up of whole tokens in both tokenizations,
so it ends at each shared token boundary. The product of the two token-by-group matrices gives the *group links*, which
connect every A token in a group to every B token in that group.
"""

from collections.abc import Callable, Iterable, Iterator, Sized
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from candlemill.llm.arrays import run_start_mask, run_lengths, segment_sums
from candlemill.llm.encoders import Encoder, Segments, Tokens
from candlemill.llm.sparse import Csr
from candlemill.llm.tables import document_id, document_text, stage
from candlemill.llm.tasks import ColumnBatch, broadcast_with_code, map_chunks, values
from candlemill.llm.texts import TextBuffer, to_binary_array
from candlemill.operators.skew import find_hot_keys, salted_join

# Broadcast the counts for up to this many id pairs (17 bytes each). Larger tables use a join.
MAX_BROADCAST_PAIRS = 2_000_000

LinkKind = Literal["overlap", "group"]

# The matrices are many times larger than the token ids. Cap the batch size so they stay in the CPU cache.
_MAX_ID_BYTES_PER_BATCH = 256 << 10

_PAIR_COLUMNS = ["a_id", "b_id"]
_ALIGNMENT_SUMMARY_SCHEMA = """row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long,
    groups string"""


@dataclass(frozen=True)
class Alignment:
    """Two tokenizations of the same texts, with their token-by-byte incidence matrices."""

    a: Tokens
    b: Tokens
    a_bytes: Csr
    b_bytes: Csr

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, token_lengths: tuple[np.ndarray, np.ndarray]
    ) -> "Alignment":
        """Build an alignment from the ``a_ids`` and ``b_ids`` columns and each vocabulary's token byte lengths."""
        stored = (
            Tokens.of(batch[f"{side}_ids"], _bytes_per_id(lengths))
            for side, lengths in zip("ab", token_lengths)
        )
        sides = [Tokens(ids.astype(np.int64), offsets) for ids, offsets in stored]
        end_offsets = (
            np.cumsum(lengths[side.ids]) for lengths, side in zip(token_lengths, sides)
        )
        return cls(
            *sides,
            *(Csr.incidence(np.append(0, token_ends)) for token_ends in end_offsets),
        )

    @cached_property
    def overlaps(self) -> Csr:
        """Sparse matrix of the number of bytes each A token shares with each B token."""
        return self.a_bytes @ self.b_bytes.transposed()

    @cached_property
    def groups(self) -> tuple[Csr, Csr]:
        """Group-by-token incidence matrices for A and B.

        A new group starts when an A token overlaps none of the B tokens that the previous A token overlaps.
        """
        links = self.overlaps
        first_b_indices = links.columns[links.starts[:-1]]
        last_b_indices = links.columns[links.starts[1:] - 1]
        a_starts = np.flatnonzero(first_b_indices != np.append(-1, last_b_indices)[:-1])
        b_starts = first_b_indices[a_starts]
        return Csr.incidence(np.append(a_starts, len(links))), Csr.incidence(
            np.append(b_starts, links.width)
        )

    def links(
        self, kind: LinkKind
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate over the links in blocks of (A token indices, B token indices, weights)."""
        if kind == "overlap":
            blocks = [(0, self.overlaps)]
        else:
            blocks = self.groups[0].transposed().product_blocks(self.groups[1])
        return (
            (row_offset + block.rows(), block.columns, block.values)
            for row_offset, block in blocks
        )

    def pairs(self, a_indices: np.ndarray, b_indices: np.ndarray) -> np.ndarray:
        """Pack the A and B token ids at the given indices into one int64 key per pair."""
        return _pack_id_pairs(self.a.ids[a_indices], self.b.ids[b_indices])


class AlignedCorpus:
    """A corpus encoded once with two tokenizers and staged in shared storage for computing alignment links.

    Both tokenizers encode the text with a leading space. A document has no tokens if its text is null or empty, or
    does not round-trip byte for byte through both tokenizers. Duplicate rows and rows with a null id are processed
    normally. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def __init__(self, docs_df: DataFrame, a: Encoder, b: Encoder):
        vocabularies = [
            pa.array(encoder.token_bytes(), pa.large_binary()) for encoder in (a, b)
        ]
        tokenizers_broadcast = broadcast_with_code(
            docs_df.sparkSession, list(zip((a, b), vocabularies))
        )

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                a_ids, b_ids = _encode_lossless(
                    batch["text"], tokenizers_broadcast.value
                )
                yield {"doc_id": batch["doc_id"], "a_ids": a_ids, "b_ids": b_ids}

        texts_df = docs_df.select(document_id(), document_text())
        encoded_df = map_chunks(
            texts_df, encode_batches, "doc_id long, a_ids binary, b_ids binary"
        )
        self._tokens = stage(
            encoded_df.withColumn("row", monotonically_increasing_id())
        )
        self._token_lengths = tuple(
            pc.binary_length(vocabulary).to_numpy() for vocabulary in vocabularies
        )

    def links(self, kind: LinkKind = "overlap") -> DataFrame:
        """Return one row per link: ``doc_id``, zero-based token indices in the document, token ids and ``weight``.

        The weight is the number of shared bytes for an overlap link and 1 for a group link.
        """
        _validate_link_kind(kind)

        def emit_links(
            batch: pa.RecordBatch, alignment: Alignment
        ) -> Iterator[ColumnBatch]:
            for a_indices, b_indices, weights in alignment.links(kind):
                doc_indices = (
                    np.searchsorted(alignment.a.offsets, a_indices, "right") - 1
                )
                yield {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "a_index": a_indices - alignment.a.offsets[doc_indices],
                    "b_index": b_indices - alignment.b.offsets[doc_indices],
                    "a_id": alignment.a.ids[a_indices],
                    "b_id": alignment.b.ids[b_indices],
                    "weight": weights,
                }

        return self._map(
            emit_links,
            "doc_id long, a_index long, b_index long, a_id int, b_id int, weight long",
        )

    def pair_counts(self, kind: LinkKind = "overlap") -> DataFrame:
        """Build the token translation table: the corpus-wide ``links`` count for each (``a_id``, ``b_id``) pair.

        ``is_best`` flags the pairs with the highest count for their B id, including ties.
        """
        _validate_link_kind(kind)

        def count_pairs(
            _: pa.RecordBatch, alignment: Alignment
        ) -> Iterator[ColumnBatch]:
            for a_indices, b_indices, _ in alignment.links(kind):
                pair_keys, link_counts = np.unique(
                    alignment.pairs(a_indices, b_indices), return_counts=True
                )
                yield {**_unpack_id_pairs(pair_keys), "links": link_counts}

        counts_df = (
            self._map(count_pairs, "a_id int, b_id int, links long")
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("links").alias("links"))
        )
        # Each window partition has at most one row per A id, regardless of how frequent the B id is.
        return counts_df.withColumn(
            "is_best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
        )

    def scores(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Score each document's overlap links against the corpus-wide pair counts.

        Returns one row per document with its token, group, overlap link and group link counts; ``n_best``, the number
        of links whose pair is flagged ``is_best``; ``count_sum``, the sum of its links' corpus-wide pair counts; and
        ``groups``, its token ids formatted as ``a1,a2|b1;a3|b2,b3``. Documents without tokens get zero counts and an
        empty string.
        """
        counts_df = stage(self.pair_counts())
        if counts_df.count() <= max_broadcast_pairs:
            return self._described(
                counts_df.sparkSession.sparkContext.broadcast(
                    _sort_counts_by_pair(counts_df.toArrow())
                )
            ).drop("row")
        (hot_keys,) = find_hot_keys(counts_df, _PAIR_COLUMNS, row_count="links")
        joined_df = salted_join(
            self._pairs_by_row(),
            counts_df,
            _PAIR_COLUMNS,
            "inner",
            hot_keys,
            spread_by=["row"],
        )
        totals_df = joined_df.groupBy("row").agg(
            expr("sum(if(is_best, own, 0)) AS n_best"),
            expr("sum(own * links) AS count_sum"),
        )
        return (
            self._described()
            .join(totals_df, "row", "left")
            .fillna(0, ["n_best", "count_sum"])
            .drop("row")
        )

    def _described(self, counts_broadcast: Broadcast | None = None) -> DataFrame:
        token_ids = range(max(map(len, self._token_lengths)))
        id_strings = pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in ",|;"],
            pa.large_binary(),
        )

        def summarize(
            batch: pa.RecordBatch, alignment: Alignment
        ) -> Iterator[ColumnBatch]:
            support = (
                _compute_link_support(alignment, *counts_broadcast.value)
                if counts_broadcast
                else {}
            )
            yield {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                **_summarize_alignment(alignment, id_strings),
                **support,
            }

        return self._map(
            summarize,
            _ALIGNMENT_SUMMARY_SCHEMA
            + (", n_best long, count_sum long" if counts_broadcast else ""),
        )

    def _pairs_by_row(self) -> DataFrame:
        """Count overlap links per document and id pair."""

        def count_pairs(
            batch: pa.RecordBatch, alignment: Alignment
        ) -> Iterator[ColumnBatch]:
            links = alignment.overlaps
            row_ids = np.repeat(
                values(batch, "row"), np.diff(links.starts[alignment.a.offsets])
            )
            pair_keys = alignment.pairs(links.rows(), links.columns)
            row_ids, pair_keys = np.stack([row_ids, pair_keys])[
                :, np.lexsort((pair_keys, row_ids))
            ]
            start_mask = run_start_mask(row_ids, pair_keys)
            yield {
                "row": row_ids[start_mask],
                **_unpack_id_pairs(pair_keys[start_mask]),
                "own": run_lengths(start_mask),
            }

        return self._map(count_pairs, "row long, a_id int, b_id int, own long")

    def _map(
        self,
        func: Callable[[pa.RecordBatch, Alignment], Iterable[ColumnBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each batch of documents and its alignment, returning the yielded rows as a DataFrame."""
        token_lengths = self._token_lengths

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            return (
                output
                for batch in batches
                for output in func(batch, Alignment.of(batch, token_lengths))
            )

        return map_chunks(
            self._tokens, process_batches, schema, _MAX_ID_BYTES_PER_BATCH
        )


def _validate_link_kind(kind: LinkKind) -> None:
    if kind not in ("overlap", "group"):
        raise ValueError(f"links are of the kind overlap or group, not {kind}")


def _bytes_per_id(vocabulary: Sized) -> int:
    return 2 if len(vocabulary) <= 1 << 16 else 4


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64, copy=False) << 32 | b_ids


def _unpack_id_pairs(pair_keys: np.ndarray) -> ColumnBatch:
    return {"a_id": pair_keys >> 32, "b_id": pair_keys & 0xFFFFFFFF}


def _encode_lossless(
    texts: pa.Array, tokenizers: list[tuple[Encoder, pa.Array]]
) -> list[pa.Array]:
    """Return one token id column per tokenizer. Texts that are empty or fail either round trip get no ids."""
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ").cast(
        pa.large_binary()
    )
    segments, is_lossless, columns = (
        Segments.of(prefixed),
        pc.greater(pc.binary_length(texts), 0),
        [],
    )
    for encoder, vocabulary in tokenizers:
        tokens = encoder.encode(segments)
        is_lossless = pc.and_(
            is_lossless,
            pc.equal(
                _concat_bytes(vocabulary.take(tokens.ids), tokens.offsets), prefixed
            ),
        )
        columns.append(tokens.column(_bytes_per_id(vocabulary)))
    return [
        pc.if_else(is_lossless, column, pa.scalar(b"", column.type))
        for column in columns
    ]


def _concat_bytes(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive offsets into one binary value."""
    buffer = TextBuffer(parts)
    return to_binary_array(buffer.offsets[offsets], buffer.data)


def _sort_counts_by_pair(counts: pa.Table) -> tuple[np.ndarray, ...]:
    a_ids, b_ids, links, is_best = (
        column.to_numpy()
        for column in counts.select([*_PAIR_COLUMNS, "links", "is_best"])
    )
    order = np.argsort(pair_keys := _pack_id_pairs(a_ids, b_ids))
    return pair_keys[order], links[order], is_best[order]


def _compute_link_support(
    alignment: Alignment, pair_keys: np.ndarray, counts: np.ndarray, is_best: np.ndarray
) -> ColumnBatch:
    links = alignment.overlaps
    batch_keys = pa.array(
        alignment.pairs(links.rows(), links.columns)
    ).dictionary_encode()
    lookup_indices = np.searchsorted(pair_keys, batch_keys.dictionary.to_numpy())
    codes = batch_keys.indices.to_numpy()
    doc_offsets = links.starts[alignment.a.offsets]
    return {
        "n_best": segment_sums(is_best[lookup_indices][codes], doc_offsets),
        "count_sum": segment_sums(counts[lookup_indices][codes], doc_offsets),
    }


def _summarize_alignment(alignment: Alignment, id_strings: pa.Array) -> ColumnBatch:
    """Compute each document's token, group and link counts and format its groups as a string.

    ``id_strings`` has three entries per token id, suffixed with ``,``, ``|`` and ``;`` in that order.
    """
    (a_groups, b_groups), a, b = alignment.groups, alignment.a, alignment.b
    a_ends = a_groups.starts[1:] + b_groups.starts[:-1]
    group_ends = a_groups.starts[1:] + b_groups.starts[1:]
    is_boundary = np.zeros(len(a.ids) + len(b.ids) + 1, bool)
    is_boundary[a_ends] = is_boundary[group_ends] = True
    is_b_token = np.logical_xor.accumulate(is_boundary)[:-1]
    indices = np.empty(len(is_b_token), np.int64)
    indices[np.flatnonzero(~is_b_token)], indices[np.flatnonzero(is_b_token)] = (
        3 * a.ids,
        3 * b.ids,
    )
    indices[a_ends - 1] += 1
    indices[group_ends - 1] += 2
    return {
        "n_a": np.diff(a.offsets),
        "n_b": np.diff(b.offsets),
        "n_groups": np.diff(np.searchsorted(a_groups.starts, a.offsets)),
        "n_links": np.diff(alignment.overlaps.starts[a.offsets]),
        "n_group_links": segment_sums(a_groups.transposed().terms(b_groups), a.offsets),
        "groups": pc.ascii_rtrim(
            _concat_bytes(id_strings.take(indices), a.offsets + b.offsets).view(
                pa.large_string()
            ),
            ";",
        ),
    }
