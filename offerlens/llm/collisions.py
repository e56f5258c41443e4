"""Near-duplicate embedding detection using collision counting over one-dimensional random projections.

Based on query-aware LSH (Huang et al., 2015). Unit vectors are projected onto many random directions. In each sorted
projection, a vector collides with those inside a window centred on it. Cosine similarity is only checked for pairs
with enough collisions. The window size and collision threshold are calibrated to the target recall.

A window covers a fixed fraction of all vectors, so counting across an entire label would be quadratic. Large labels
are therefore first partitioned into cells by random hyperplanes (cuts). Vectors near a cut are replicated to both
sides, and each pair is counted in only one cell.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    isnotnull,
    least,
    lit,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from offerlens.llm import links
from offerlens.llm.odds import binomial_lower_bound
from offerlens.llm.tasks import Columns, map_batches, map_groups
from offerlens.llm.vectors import as_matrix, l2_normalize, prepare_embeddings
from offerlens.operators.groups import salted_join
from offerlens.sources.workspace import keeps_only_result, materialize

MAX_CUTS = 32
WINDOW_DEVIATIONS = 1.5
CELL_BATCH_BYTES = 128 << 10

_NORMAL = NormalDist()


@dataclass(frozen=True)
class Projections:
    """Random projections with the window, collision threshold and margin for a target recall at ``min_cosine``."""

    min_cosine: float
    lines: np.ndarray
    window: float
    min_collisions: int
    cuts: np.ndarray
    margin: float

    @classmethod
    def calibrate(
        cls,
        dimension: int,
        min_cosine: float,
        recall: float,
        n_projections: int,
        seed: int,
    ) -> "Projections":
        """Calibrate to ``recall``, splitting the false-negative budget evenly between collision counting and cuts."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("The cosine and the recall must lie between 0 and 1")
        miss_rate = (1 - recall) / 2
        distance = math.sqrt(2 - 2 * min_cosine)
        min_collisions = binomial_lower_bound(
            n_projections, 2 * _NORMAL.cdf(WINDOW_DEVIATIONS) - 1, miss_rate
        )

        # A pair's midpoint and half-difference project to independent normal variables. This bounds the probability
        # that a cut separates the pair when the margin is u standard deviations of the projected half-difference.
        radius = distance / 2
        density = _NORMAL.pdf(0) / math.sqrt(1 - distance**2 / 4)
        margin = radius * next(
            u
            for u in count(0, 0.01)
            if 4 * density * radius * (_NORMAL.pdf(u) - u * _NORMAL.cdf(-u))
            <= miss_rate / MAX_CUTS
        )
        directions, cuts = np.split(
            np.random.default_rng(seed).normal(
                size=(n_projections + MAX_CUTS, dimension)
            ),
            [n_projections],
        )
        return cls(
            min_cosine,
            directions,
            WINDOW_DEVIATIONS * distance,
            min_collisions,
            cuts,
            margin,
        )


@keeps_only_result
def link_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    n_projections: int = 48,
    cell_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Match vectors with the same ``label`` whose double-precision cosine similarity is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the lowest id in the connected
    component) and ``kept``. Pairs below the threshold never match, and pairs at the threshold are found with
    probability at least ``recall``. Oversized cells, such as large groups of near duplicates, are compared in tiles
    rather than truncated.

    Null, zero or non-finite vectors and vectors with a null label never match. Shorter vectors are zero-padded.
    Rows are deduplicated by ``vec_id``, and rows with a null id are dropped. Other columns are ignored. Empty input
    produces an empty result.
    """
    digest = struct(
        *(
            xxhash64(lit(field), "label", "embedding").alias(field)
            for field in ("high", "low")
        )
    )
    digest = when(isnotnull("embedding") & isnotnull("label"), digest)
    members = (
        prepare_embeddings(embeddings, "label")
        .withColumn("digest", digest)
        .withColumnRenamed("vec_id", "id")
    )
    members = materialize(members, "vectors")
    nodes = links.build_nodes(members, "label", "embedding")
    dimension = nodes.agg(F.max(size("embedding"))).first()[0] or 1
    projections = Projections.calibrate(
        dimension, min_cosine, recall, n_projections, seed
    )

    fraction_per_side = _NORMAL.cdf(projections.margin)
    n_cuts = least(
        ceil(log(cell_size / F.count("*")) / math.log(fraction_per_side)), lit(MAX_CUTS)
    )
    labels = nodes.groupBy("label").agg(
        F.min("node").alias("label_no"), n_cuts.alias("n_cuts")
    )
    labelled = salted_join(
        nodes.select("node", "label", "embedding"),
        labels,
        ["label"],
        spread_by=["node"],
    )
    schema = "node BIGINT, label_no BIGINT, cell BIGINT, guest_cuts BIGINT"
    assignments = materialize(
        map_batches(
            labelled, partial(_assign_cells, projections), schema, CELL_BATCH_BYTES
        ),
        "cells",
    )

    cell_keys = ["label_no", "cell"]
    block_counts = assignments.groupBy(*cell_keys).agg(
        ceil(F.count("*") / (2 * cell_size)).alias("n_blocks")
    )
    joined = salted_join(assignments, block_counts, cell_keys).join(
        nodes.select("node", "count", "embedding"), "node"
    )
    tiles = links.assign_tiles(joined, col("n_blocks"))
    verify_edges = partial(_verify_cosine_edges, projections)
    edge_summaries = map_groups(
        tiles,
        [*cell_keys, "tile"],
        links.tile_order(),
        verify_edges,
        links.EDGE_SUMMARY_SCHEMA,
    )
    return (
        links.assign_components(members, nodes, edge_summaries)
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _assign_cells(projections: Projections, batch: pa.RecordBatch) -> Columns:
    """Assign vectors to cells. A cell id has one bit per cut, set for the upper side.

    A vector within a cut's margin is assigned to the lower side and replicated to the upper side. The ``guest_cuts``
    bitmask records the cuts for which a row is a replica.
    """
    projected = (
        projections.cuts
        @ l2_normalize(as_matrix(batch["embedding"], projections.cuts.shape[1])).T
    )
    n_cuts = batch["n_cuts"].to_numpy()
    rows = np.arange(len(batch))
    cells = np.zeros_like(rows)
    replica_bits = np.zeros_like(rows)
    for cut in range(n_cuts.max()):
        coords = np.where(cut < n_cuts[rows], projected[cut, rows], -np.inf)
        bit = 1 << cut
        in_margin = np.abs(coords) <= projections.margin
        rows = np.concatenate([rows, rows[in_margin]])
        cells = np.concatenate(
            [cells + bit * (coords > projections.margin), cells[in_margin] + bit]
        )
        replica_bits = np.concatenate([replica_bits, replica_bits[in_margin] + bit])
    return batch["node"].take(rows), batch["label_no"].take(rows), cells, replica_bits


def count_collisions(
    queries: np.ndarray, candidates: np.ndarray, window: float
) -> np.ndarray:
    """Count the projections in which each candidate is within ``window`` of each query.

    Both inputs have one row per projection and one column per vector.
    """
    counts = np.zeros(
        (queries.shape[1], candidates.shape[1]), np.min_scalar_type(len(queries))
    )
    rank_dtype = np.min_scalar_type(candidates.shape[1])
    for centres, values in zip(queries, candidates):
        sorted_values = np.sort(values)
        ranks = np.searchsorted(sorted_values, values).astype(rank_dtype)
        starts = np.searchsorted(sorted_values, centres - window).astype(rank_dtype)[
            :, None
        ]
        ends = np.searchsorted(sorted_values, centres + window, "right").astype(
            rank_dtype
        )[:, None]
        counts += (starts <= ranks) & (ranks < ends)
    return counts


def _verify_cosine_edges(projections: Projections, tile: pa.RecordBatch) -> Columns:
    unit_vectors = l2_normalize(
        as_matrix(tile["embedding"], projections.lines.shape[1])
    )
    left, right = links.get_tile_slices(tile)
    projected = projections.lines @ unit_vectors.T
    replica_bits = tile["guest_cuts"].to_numpy()
    adjacency = (
        count_collisions(projected[:, left], projected[:, right], projections.window)
        >= projections.min_collisions
    )
    # Avoid double counting: two vectors replicated across the same cut are already compared on its lower side.
    adjacency &= (replica_bits[left, None] & replica_bits[right]) == 0
    if left == right:
        np.fill_diagonal(adjacency, False)
    rows = adjacency.any(axis=1)
    columns = adjacency.any(axis=0)
    adjacency[np.ix_(rows, columns)] &= (
        unit_vectors[left][rows] @ unit_vectors[right][columns].T
        >= projections.min_cosine
    )
    return links.summarize_edges(tile, adjacency)
