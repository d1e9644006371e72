"""Distributed connected components over a graph of fingerprints, without collecting a component in one place."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from candlemill.llm.tables import stage
from candlemill.llm.tasks import ColumnBatch, map_groups
from candlemill.operators.skew import salted_join

LINK_SCHEMA = "node binary, root binary"


def factorize_nodes(nodes: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted unique nodes and each input node's index among them."""
    unique_nodes = nodes.unique().sort()
    return unique_nodes, pc.index_in(nodes, unique_nodes).to_numpy()


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node reachable over the edges (``left``, ``right``)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(
            roots, np.maximum(left, right), np.minimum(left, right).astype(roots.dtype)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def build_spanning_links(
    nodes: pa.Array, left: np.ndarray, right: np.ndarray
) -> ColumnBatch:
    """Reduce the edges between ``nodes`` to at most one link per node, to a smaller root, preserving connectivity."""
    unique_nodes, node_indices = factorize_nodes(nodes)
    roots = find_component_roots(
        len(unique_nodes), node_indices[left], node_indices[right]
    )
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return {
        "node": unique_nodes.take(non_root_indices),
        "root": unique_nodes.take(roots[non_root_indices]),
    }


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``links`` holds ``build_spanning_links`` output from many tasks, so a high-degree node appears often as ``root``
    but rarely as ``node``. Each iteration merges roots that share a node and then relinks nodes to their grandparents
    (pointer jumping), so even long chains converge in a few iterations.
    """
    while True:
        links = stage(
            map_groups(
                links.select("node", "root"), ["node"], _merge_roots, LINK_SCHEMA
            )
        )
        if _is_star_forest(links):
            return links
        parents_df = (
            links.groupBy("node").agg(F.min("root")).toDF("root", "grandparent")
        )
        with_grandparents_df = salted_join(
            links, parents_df, ["root"], spread_by=["node"]
        )
        links = with_grandparents_df.select(
            "node", coalesce("grandparent", "root").alias("root")
        )


def merge_components(components_df: DataFrame, links: DataFrame) -> DataFrame:
    """Incrementally update a ``connected_components`` result with new ``links`` between its roots."""
    root_mapping_df = connected_components(links)
    remapped_df = salted_join(
        components_df,
        root_mapping_df.toDF("root", "new_root"),
        ["root"],
        spread_by=["node"],
    )
    return remapped_df.select(
        "node", coalesce("new_root", "root").alias("root")
    ).unionByName(root_mapping_df)


def with_class_ids(
    df: DataFrame, components_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``class_id``, the smallest id in each row's component, and ``is_first``, which flags the row with that id.

    ``df`` must be staged and have a ``node`` column. Null ids sort last, and ties are broken by node.
    A row with a null node forms its own class.
    """
    with_roots_df = stage(
        salted_join(df, components_df, ["node"]).withColumn(
            "root", coalesce("root", "node")
        )
    )
    sort_key = struct(
        isnull(id_column).alias("unnamed"), col(id_column).alias("id"), "node"
    )
    min_keys_df = with_roots_df.groupBy("root").agg(F.min(sort_key).alias("first"))
    return salted_join(with_roots_df, min_keys_df, ["root"]).select(
        *df.columns,
        coalesce("first.id", id_column).alias("class_id"),
        coalesce(col("first") == sort_key, lit(True)).alias("is_first"),
    )


def _merge_roots(links: pa.RecordBatch, _: np.ndarray) -> Iterator[ColumnBatch]:
    row_indices = np.arange(len(links))
    yield build_spanning_links(
        pa.concat_arrays([links["node"], links["root"]]),
        row_indices,
        row_indices + len(links),
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints_df = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("sum(roots) + max(is_root) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
