"""Shared helpers for similarity joins: tiling to bound the work per task, and connected components over the matches.

A *node* represents a group of exact duplicates and takes their minimum id. Instead of emitting matched pairs, a tile
emits one summary row per matched node: its link count within the tile and the root of its local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from offerlens.llm.tasks import Columns
from offerlens.operators.components import connected_components
from offerlens.operators.groups import salted_join
from offerlens.sources.workspace import materialize

EDGE_SUMMARY_SCHEMA = "node BIGINT, root BIGINT, n_links BIGINT"
LEFT, RIGHT, BOTH = range(3)


def assign_tiles(nodes: DataFrame, n_blocks: Column) -> DataFrame:
    """Hash a group's nodes into blocks and replicate them so that each pair of blocks shares one ``tile``.

    The ``side`` column identifies which of the tile's blocks a row belongs to.
    """
    block = pmod(xxhash64("node"), n_blocks)
    other_block = col("other_block")
    return nodes.withColumn(
        "other_block", explode(sequence(lit(0), n_blocks - 1))
    ).withColumns(
        {
            "tile": least(block, other_block) * n_blocks + greatest(block, other_block),
            "side": when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH),
        }
    )


def tile_order() -> list[Column]:
    """Return the sort keys for a tile's rows.

    Sorting by hash makes low-hash nodes the local roots, which ``connected_components`` merges into first.
    """
    return [col("side"), xxhash64("node")]


def get_tile_slices(tile: pa.RecordBatch) -> tuple[slice, slice]:
    """Return the row slices of a tile's left and right blocks, which are equal when a block is paired with itself."""
    side = tile["side"].to_numpy()
    return slice(0, np.count_nonzero(side != RIGHT)), slice(
        np.count_nonzero(side == LEFT), len(side)
    )


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's lowest reachable index, given the existing ``roots`` and new edges (``src``, ``dst``)."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def summarize_edges(tile: pa.RecordBatch, adjacency: np.ndarray) -> Columns:
    """Build a tile's ``EDGE_SUMMARY_SCHEMA`` rows from the adjacency matrix between its left and right nodes."""
    left, right = get_tile_slices(tile)
    src, dst = np.nonzero(np.triu(adjacency, 1) if left == right else adjacency)
    dst = dst + right.start
    nodes = tile["node"].to_numpy()
    n_copies = tile["count"].to_numpy()
    n_links = (
        np.bincount(src, n_copies[dst], len(tile))
        + np.bincount(dst, n_copies[src], len(tile))
    ).astype(np.int64)
    roots = merge_components(np.arange(len(tile)), src, dst)
    return nodes[n_links > 0], nodes[roots[n_links > 0]], n_links[n_links > 0]


def build_nodes(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Deduplicate members by non-null ``digest``, returning ``node``, ``count`` and the passthrough columns."""
    return materialize(
        members.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("count"),
            *(first(name).alias(name) for name in passthrough_cols),
        ),
        "nodes",
    )


def assign_components(
    members: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Assign each member to a connected component.

    Returns ``id``, ``n_links`` (links to other members, including exact duplicates) and ``class_id`` (the minimum id
    in the component).
    """
    summaries = materialize(summaries, "tile-summaries")
    components = connected_components(
        summaries.select(col("node").alias("a"), col("root").alias("b"))
    )
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    degrees = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = salted_join(components, class_ids, ["component"]).join(
        degrees, "node"
    )
    digest_components = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        (coalesce("n_links", lit(0)) + col("count") - 1).alias("n_links"),
        coalesce("class_id", "node").alias("class_id"),
    )
    return salted_join(
        members.select("id", "digest"), digest_components, ["digest"], "left"
    ).select(
        "id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )
