"""Pack documents into training sequences with Sum-of-Squares online bin packing (Csirik et al., 2006).

A document is split only if it exceeds the context window. Each piece is assigned on arrival to the window that
minimizes the sum of squared counts of partially filled windows per fill level. Balanced counts leave a gap of nearly
every size available, so many pieces fill a window exactly and padding grows far more slowly than the corpus.

The algorithm is sequential, so documents are randomly partitioned into fixed-size *lanes* that are packed in
parallel. A lane's state holds only its open windows, not their tokens.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.encoders import ID_BYTES, Encoder, Segments, Tokens
from candlemill.llm.tables import document_id, document_text
from candlemill.llm.tasks import (
    ColumnBatch,
    broadcast_with_code,
    map_chunks,
    with_computed_columns,
)
from candlemill.operators.skew import (
    MIN_ROWS_TO_SALT,
    find_hot_keys,
    sample_for_skew,
    scan_position,
)

CONTEXT_WINDOW = 4096

# Each lane leaves a few dozen windows' worth of unused space, so larger lanes pad less and smaller ones finish sooner.
DOCS_PER_LANE = 25_000

_NO_WINDOW = 1 << 30


class SumOfSquaresPacker:
    """Online bin packer that tracks one lane's open windows by remaining capacity."""

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._with_room: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a window leaves or reaches a fill level. Excludes empty and full windows.
        self._leaving = np.full(window + 1, _NO_WINDOW, np.int32)
        self._reaching = np.ones(window + 1, np.int32)
        self._leaving[window] = self._reaching[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its window index and offset. Ties go to the fullest window."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        remaining = int((self._leaving[length:] + self._reaching[:-length]).argmin())
        capacity = remaining + length
        if capacity == self._window:
            window_index, self._opened = self._opened, self._opened + 1
        else:
            window_index = self._with_room[capacity].pop()
            self._recount(capacity)
        if remaining:
            self._with_room[remaining].append(window_index)
            self._recount(remaining)
        return window_index, self._window - capacity

    def _recount(self, capacity: int) -> None:
        count = len(self._with_room[capacity])
        self._leaving[capacity] = 1 - 2 * count if count else _NO_WINDOW
        self._reaching[capacity] = 2 * count + 1


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    pad_id: int = 0,
    window: int = CONTEXT_WINDOW,
) -> DataFrame:
    """Tokenize and pack documents into training sequences. See ``assemble_sequences`` for the output schema.

    Every row is packed, including duplicates and rows with a null ID. Null or empty text yields only ``end_id``.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = tokenize_into_pieces(assign_lanes(docs), encoder, end_id, window)
    return assemble_sequences(pack_pieces(pieces, window), pad_id, window)


def assign_lanes(
    docs: DataFrame, docs_per_lane: int = DOCS_PER_LANE, seed: int = 0
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with a ``lane``, the lane count ``lanes`` and the in-lane sort key ``arrival``.

    Assignment depends only on a hash of the row and the seed. Hot IDs that would overflow a lane are also salted
    with their scan position, so even exact duplicates are spread across lanes.
    """
    if docs_per_lane < 1:
        raise ValueError(f"a lane must hold at least one document, not {docs_per_lane}")
    texts_df = docs.select(document_id(), document_text())
    num_lanes = max(1, math.ceil(texts_df.count() / docs_per_lane))
    (hot_keys,) = find_hot_keys(
        sample_for_skew(texts_df.select("doc_id")),
        ["doc_id"],
        min_rows=max(docs_per_lane, MIN_ROWS_TO_SALT),
    )
    salt_cols = (
        [when(hot_keys.includes(["doc_id"]), scan_position())] if hot_keys else []
    )
    hashed_df = texts_df.withColumn(
        "arrival", xxhash64(lit(seed), "doc_id", "text", *salt_cols)
    )
    return hashed_df.withColumns(
        {"lane": pmod("arrival", lit(num_lanes)).cast("int"), "lanes": lit(num_lanes)}
    )


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Replace ``text`` with its token IDs followed by ``end_id``, split into full windows and a remainder.

    Each piece has ``token_ids``, its ``length``, its token offset ``start`` and the document length ``doc_tokens``.
    """
    if window < 1:
        raise ValueError(f"a window must hold at least one token, not {window}")
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def encode_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in chunks:
            ids, offsets = broadcast_encoder.value.encode(Segments.of(chunk["text"]))
            tokens = Tokens(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield {"token_ids": tokens.column(), "doc_tokens": np.diff(tokens.offsets)}

    return (
        with_computed_columns(
            docs,
            {"text": document_text()},
            encode_chunks,
            "token_ids binary, doc_tokens long",
        )
        .drop("text")
        .withColumn("start", expr(f"explode(sequence(0L, doc_tokens - 1, {window}L))"))
        .withColumn("length", expr(f"least(doc_tokens - start, {window})"))
        .withColumn(
            "token_ids",
            expr(
                f"substring(token_ids, int(start) * {ID_BYTES} + 1, {window * ID_BYTES})"
            ),
        )
    )


def pack_pieces(pieces: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, and drop the lane columns.

    Sequence IDs are interleaved across lanes, so they are unique and nearly contiguous. Callers that need only the
    packing plan can drop ``token_ids`` first to avoid shuffling tokens.
    """
    passthrough_schema = pieces.drop(
        "lane", "lanes", "arrival", "sequence_id", "offset"
    ).schema

    def pack_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        current_lane = packer = None
        for chunk in chunks:
            placements = []
            for lane, num_lanes, length in zip(
                *(chunk[name].to_pylist() for name in ("lane", "lanes", "length"))
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = SumOfSquaresPacker(window)
                window_index, offset = packer.place(length)
                placements.append((window_index * num_lanes + lane, offset))
            sequence_ids, offsets = zip(*placements)
            yield {name: chunk[name] for name in passthrough_schema.names} | {
                "sequence_id": sequence_ids,
                "offset": offsets,
            }

    sorted_df = pieces.repartition("lane").sortWithinPartitions(
        "lane", "arrival", "start"
    )
    return map_chunks(
        sorted_df,
        pack_partition,
        f"{passthrough_schema.toDDL()}, sequence_id long, offset long",
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``token_ids``, the unpadded length ``n_tokens`` and ordered ``pieces``.

    A sequence is padded to the window size unless its length is a power of two, which has its own batch shape.
    """
    sequences_df = packed_pieces.groupBy("sequence_id").agg(
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset) AS token_ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "start"))).alias(
            "pieces"
        ),
    )
    padded_bytes = expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {window})) * {ID_BYTES}"
    )
    return sequences_df.withColumn(
        "token_ids",
        rpad("token_ids", padded_bytes, lit(pad_id.to_bytes(ID_BYTES, "little"))),
    )
