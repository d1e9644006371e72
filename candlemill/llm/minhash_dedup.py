"""Near-duplicate document detection using BagMinHash LSH, verified by exact weighted Jaccard similarity.

1. Exact duplicates are collapsed into one *node*. Nodes whose signatures match in a band share a bucket.
2. The smallest node of a bucket is its *pivot*, and all buckets of a pivot form its *neighbourhood*. Candidate pairs
   are never materialized as rows: one task compares a neighbourhood's texts and returns a spanning forest of matches.
3. A neighbourhood too large for one task is first compared block by block, which already merges a large group of near
   duplicates. Texts with too little overlap with other classes, such as those sharing only boilerplate, are then
   pruned. Texts that could still link two classes are compared in tiles, so no candidate pair is ever dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    conv,
    explode,
    expr,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from candlemill.llm.arrays import to_list_array, mix64
from candlemill.llm.bag_minhash import (
    ShingleBags,
    to_occurrence_tokens,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard_similarities,
)
from candlemill.llm.components import (
    LINK_SCHEMA,
    connected_components,
    merge_components,
    find_component_roots,
    build_spanning_links,
    with_class_ids,
)
from candlemill.llm.shared_keys import KeyOccurrences, is_shared, find_shared_keys
from candlemill.llm.tables import (
    document_bytes,
    document_id,
    fingerprint,
    stage,
    stage_result,
)
from candlemill.llm.tasks import ColumnBatch, map_groups, values, with_computed_columns
from candlemill.llm.texts import TextBuffer
from candlemill.operators.skew import salted_join

_SIGNATURES_PER_BATCH = 128


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold, LSH parameters and per-task size limits for MinHash deduplication.

    With 25 bands of 5 slots, the probability that a pair shares no bucket is 1 in 20,000 at similarity 0.8, and 1 in
    five billion at 0.9. A block holds about ``block_shingles`` shingles or ``block_texts`` texts, whichever is less.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_slots: int = 5
    block_shingles: int = 400_000
    block_texts: int = 400

    def bags(self, texts: pa.Array) -> ShingleBags:
        """Build the shingle bags for a column of texts."""
        return build_shingle_bags(TextBuffer(texts), self.shingle_words)


def find_near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for each row with ``doc_id`` and ``text``.

    Two texts are linked if the weighted Jaccard similarity of their word shingles reaches the threshold. A class is
    a connected component; its id is its smallest ``doc_id``, and that document is kept. Texts shorter than a shingle
    link only to texts with the same words, so all null, empty and blank texts form one class.

    Null ids sort last, and a class with only null ids has a null id. Ties between different texts with the same id are
    broken by text hash. Duplicates of the kept row, with the same id and text, are also marked as kept.
    """
    return _compute_classes(docs, settings).select(
        "doc_id", "class_id", col("is_first").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return exactly one row, with all its columns, per class from ``find_near_duplicate_classes``."""
    canonical_keys = (
        _compute_classes(docs, settings)
        .filter("is_first")
        .select(fingerprint("doc_id", "node").alias("key"))
    )
    join_key = fingerprint(document_id(), fingerprint(document_bytes()))
    records = docs.select(join_key.alias("key"), struct("*").alias("record"))
    return (
        records.dropDuplicates(["key"])
        .join(canonical_keys.distinct(), "key")
        .select("record.*")
    )


def _compute_classes(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = docs.select(document_id(), document_bytes()).withColumn(
        "node", fingerprint("text")
    )

    def build() -> DataFrame:
        compute_sketches = partial(_sketches, settings=settings)
        sketches = with_computed_columns(
            texts,
            {"text": col("text")},
            compute_sketches,
            "load long, buckets array<long>",
        )
        sketches = stage(sketches.drop("text"))
        members = _build_neighbourhoods(sketches)
        distinct_texts = texts.select("node", "text").dropDuplicates(["node"])
        candidates = stage(
            distinct_texts.join(members.select("node").distinct(), "node")
        )

        block_counts = members.groupBy("pivot").agg(
            _num_blocks(F.sum("load"), settings).alias("blocks")
        )
        oversized = stage(block_counts.filter("blocks > 1"))
        members = salted_join(members, oversized, ["pivot"], spread_by=["node"]).fillna(
            {"blocks": 1}
        )
        components = connected_components(
            _find_duplicate_links(_split_neighbourhoods(members), candidates, settings)
        )
        if not oversized.isEmpty():
            components = _merge_cross_block_links(
                components,
                members.filter("blocks > 1").drop("blocks"),
                candidates,
                settings,
            )
        return with_class_ids(sketches.select("doc_id", "node"), components, "doc_id")

    return stage_result(build)


def _sketches(
    chunks: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[ColumnBatch]:
    """Compute each text's LSH bucket per band and its ``load``, the block capacity it uses in shingles."""
    num_slots = settings.bands * settings.band_slots
    for chunk in chunks:
        for start in range(0, len(chunk), _SIGNATURES_PER_BATCH):
            bags = settings.bags(chunk["text"][start : start + _SIGNATURES_PER_BATCH])
            slot_hashes = mix64(
                compute_signatures(bags, num_slots).view(np.uint64)
                ^ mix64(np.arange(num_slots))
            )
            buckets = (
                slot_hashes.reshape(-1, settings.band_slots).sum(axis=1).view(np.int64)
            )
            yield {
                "load": np.maximum(
                    bags.sizes(), settings.block_shingles // settings.block_texts
                ),
                "buckets": to_list_array(
                    np.arange(bags.count + 1) * settings.bands, buckets
                ),
            }


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and ``node`` for nodes that share a bucket with another node."""
    prefixed = sketches.withColumn("name", _node_prefix())
    entries = prefixed.select(
        "node", "load", "name", explode("buckets").alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("name").alias("pivot"), F.max("name").alias("last")
    )
    collisions = salted_join(
        entries, pivots.filter("pivot < last"), ["bucket"], "inner"
    )
    return stage(collisions.select("pivot", "node", "load").distinct())


def _split_neighbourhoods(members: DataFrame) -> DataFrame:
    """Split each neighbourhood into tiles of one block plus the pivot. Each node starts as its own ``root``."""
    assigned_block = array(pmod(xxhash64("pivot", "node"), "blocks"))
    blocks = when(
        _node_prefix() == col("pivot"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(assigned_block)
    return members.select(
        "pivot", "node", col("node").alias("root"), explode(blocks).alias("tile")
    )


def _merge_cross_block_links(
    components: DataFrame,
    oversized: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Merge components that are linked across different blocks of the oversized neighbourhoods."""
    members = _filter_multi_class_neighbourhoods(
        oversized.join(components, "node", "left").withColumn(
            "root", nvl("root", "node")
        )
    )
    num_shingles = members.agg(F.sum("load")).first()[0]
    if not num_shingles:
        return components
    texts_with_roots = stage(
        texts.join(members.select("node", "root").dropDuplicates(["node"]), "node")
    )
    members = _filter_multi_class_neighbourhoods(
        members.join(
            _find_cross_class_candidates(texts_with_roots, num_shingles, settings),
            "node",
            "semi",
        )
    )
    if members.isEmpty():
        return components
    return merge_components(
        components,
        _find_duplicate_links(
            _build_block_pair_tiles(members, settings), texts, settings
        ),
    )


def _filter_multi_class_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep neighbourhoods with more than one class, since only their links can still merge classes."""
    members = stage(members)
    multi_class_pivots = (
        members.groupBy("pivot")
        .agg(expr("min(root) < max(root) AS open"))
        .filter("open")
        .select("pivot")
    )
    return salted_join(
        members, stage(multi_class_pivots), ["pivot"], "inner", spread_by=["node"]
    )


def _find_cross_class_candidates(
    texts: DataFrame, num_shingles: int, settings: MinHashSettings
) -> DataFrame:
    """Return nodes that share enough shingles with other classes to possibly match one of their texts."""
    texts = texts.withColumns({"owner": xxhash64("node"), "group": xxhash64("root")})

    def extract_keys(chunk: pa.RecordBatch) -> KeyOccurrences:
        bags = settings.bags(chunk["text"])
        return KeyOccurrences(
            bags.shingle,
            values(chunk, "owner")[bags.text],
            values(chunk, "group")[bags.text],
        )

    def compute_overlap(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in chunks:
            bags = settings.bags(chunk["text"])
            weights = bags.weight * is_shared(chunk["shared"], bags.text, bags.shingle)
            yield {"share": np.bincount(bags.text, weights, bags.count) / bags.sizes()}

    texts_with_keys = texts.join(
        find_shared_keys(
            texts.select("owner", "group", "text"), extract_keys, num_shingles
        ),
        "owner",
    )
    overlaps = with_computed_columns(
        texts_with_keys,
        {"text": col("text"), "shared": col("shared")},
        compute_overlap,
        "share double",
    )
    return overlaps.filter(col("share") >= settings.threshold).select("node")


def _build_block_pair_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build block-pair tiles covering all pairs in each neighbourhood except those within its largest class."""
    class_loads = members.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    layouts = class_loads.groupBy("pivot").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        _num_blocks(F.max("load"), settings).alias("late_blocks"),
        _num_blocks(F.sum("load") - F.max("load"), settings).alias("early_blocks"),
    )
    # Assign the largest class to the late blocks, which are paired only with early blocks.
    assignments = salted_join(
        members, layouts, ["pivot"], "inner", spread_by=["node"]
    ).selectExpr(
        "pivot",
        "node",
        "root",
        "early_blocks",
        "if(root = largest, early_blocks + pmod(hash(node), late_blocks), pmod(hash(node), early_blocks)) AS block",
        "explode(sequence(0, early_blocks + if(root = largest, 0, late_blocks) - 1)) AS partner",
    )
    tile = expr("greatest(block, partner) * early_blocks + least(block, partner)")
    return assignments.select("pivot", "node", "root", tile.alias("tile"))


def _find_duplicate_links(
    tiles: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare the texts in each tile and return spanning links between the class roots of near duplicates."""

    def verify(
        chunk: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        text_indices, tokens = to_occurrence_tokens(settings.bags(chunk["text"]))
        token_offsets = np.searchsorted(text_indices, tile_offsets)
        roots = np.arange(len(chunk))
        for start, stop, token_start, token_stop in zip(
            tile_offsets, tile_offsets[1:], token_offsets, token_offsets[1:]
        ):
            is_similar = (
                weighted_jaccard_similarities(
                    text_indices[token_start:token_stop] - start,
                    tokens[token_start:token_stop],
                    stop - start,
                )
                >= settings.threshold
            )
            roots[start:stop] = start + find_component_roots(
                stop - start, *np.nonzero(is_similar)
            )
        yield build_spanning_links(chunk["root"], np.arange(len(chunk)), roots)

    return map_groups(tiles.join(texts, "node"), ["pivot", "tile"], verify, LINK_SCHEMA)


def _node_prefix() -> Column:
    """Return the first 60 bits of a node, used as the pivot id. Colliding pivots merely share a neighbourhood."""
    return conv(substring(F.hex("node"), 1, 15), 16, 10).cast("long")


def _num_blocks(load: Column, settings: MinHashSettings) -> Column:
    return ceil(load / settings.block_shingles)
