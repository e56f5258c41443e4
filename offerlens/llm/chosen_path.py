"""Near-duplicate text detection using a chosen-path similarity join on word shingle sets.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set is represented by
a 128-value MinHash sketch. A run starts with all sets in one bucket and splits it on tokens sampled per bucket: sets
that share a sampled token go to the same child bucket. Small buckets are compared by brute force and large ones are
split recursively. The number of independent runs is derived from the target recall.

Comparing sketches within buckets only produces candidates, which are grouped into connected components. Exact Jaccard
similarity is then computed within each component, so every edge is counted once regardless of how many runs found it.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, greatest, lit, when, xxhash64

from offerlens.llm import arrays, links
from offerlens.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from offerlens.llm.odds import binomial_pmf, binomial_lower_bound
from offerlens.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_group_batches,
    run_bounds,
)
from offerlens.llm.words import deduplicate_by_doc_id, hash_shingles, select_texts
from offerlens.operators.components import connected_components
from offerlens.operators.groups import salted_join, stack
from offerlens.sources.workspace import keeps_only_result, materialize, release_shuffles

SKETCH_SIZE = 128
LEVELS_PER_PASS = 3
MAX_PASSES = 3
BLOCK_SHINGLES = 1_000_000
PAIR_BATCH_SIZE = 20_000
MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    def min_agreement(self) -> int:
        """Return how many MinHash values a candidate pair must share. Uses 10% of the false-negative budget."""
        return binomial_lower_bound(SKETCH_SIZE, self.threshold, (1 - self.recall) / 10)

    def n_runs(self) -> int:
        """Return the number of runs needed to reach the target recall for pairs at the threshold, at maximum depth."""
        agreement = np.arange(SKETCH_SIZE + 1)[self.min_agreement() :] / SKETCH_SIZE
        pmf = binomial_pmf(SKETCH_SIZE, self.threshold)[self.min_agreement() :]
        p_extra_branch, n_branches = math.modf(1 / self.threshold)
        p_collision = 1.0
        for _ in range(LEVELS_PER_PASS * MAX_PASSES):
            p_collision = 1 - (1 - agreement * p_collision) ** n_branches * (
                1 - p_extra_branch * agreement * p_collision
            )
        n_runs = 1
        while pmf[agreement > 0] @ (1 - p_collision[agreement > 0]) ** n_runs > 0.9 * (
            1 - self.recall
        ):
            n_runs += 1
        return n_runs


@keeps_only_result
def chosen_path_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bucket_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``class_id`` (the lowest id in the connected component), ``n_links`` (the number of direct
    matches) and ``kept``. Pairs below the threshold never match, and pairs at the threshold are found with at least
    the target recall. Buckets larger than ``bucket_size`` that splitting cannot shrink are compared in tiles rather
    than truncated.

    Text is lowercased and split on whitespace. A text shorter than the shingle length forms a single shingle, long
    texts are not truncated, and null or blank texts never match. Rows are deduplicated by ``doc_id``, and rows with a
    null id are dropped. Other columns are ignored. Empty input produces an empty result.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    schema = "id BIGINT, digest BINARY, n_shingles BIGINT, sketch BINARY"
    sketches = map_batches(texts, partial(_compute_sketches, similarity, seed), schema)
    members = materialize(
        sketches.withColumn("digest", when(col("n_shingles") > 0, col("digest"))),
        "sketches",
    )
    nodes = links.build_nodes(members, "n_shingles", "sketch")

    components = _neighbourhoods(
        nodes.select("node", "sketch"), similarity, bucket_size, seed
    )
    candidates = materialize(
        components.join(nodes.drop("sketch"), "node"), "neighbours"
    )
    release_shuffles(docs.sparkSession)
    edge_summaries = _verify_candidates(candidates, texts, similarity, bucket_size)
    return links.assign_components(members, nodes, edge_summaries).select(
        col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (col("id") == col("class_id")).alias("kept"),
    )


def _compute_sketches(
    similarity: SimilarityConfig, seed: int, batch: pa.RecordBatch
) -> Columns:
    hashes, offsets = hash_shingles(batch["text"], similarity.shingle_words)
    hashes32 = hashes.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers = (
        np.random.default_rng(seed).integers(0, 2**32, SKETCH_SIZE, np.uint32) | 1
    )
    minhashes = np.zeros((len(batch), SKETCH_SIZE), np.uint32)
    permuted = np.empty_like(hashes32)
    for i, multiplier in enumerate(multipliers):
        minhashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, permuted), offsets[non_empty]
        )
    digests = np.column_stack(
        [arrays.list_sums(hashes, offsets), arrays.list_sums(mix64(hashes), offsets)]
    )
    sketches = mix64(minhashes).astype(np.uint16)
    return (
        batch["doc_id"],
        arrays.rows_to_binary(digests),
        np.diff(offsets),
        arrays.rows_to_binary(sketches),
    )


@keeps_only_result
def _neighbourhoods(
    sketches: DataFrame, similarity: SimilarityConfig, bucket_size: int, seed: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a candidate pair. Each pass advances all runs by a few levels."""
    root_paths = array(
        *(xxhash64(lit(seed), lit(run)) for run in range(similarity.n_runs()))
    )
    to_split = sketches.withColumns({"paths": root_paths, "parent_size": lit(math.inf)})
    leaf_dfs = []
    for passes_left in reversed(range(MAX_PASSES)):
        assignments = map_batches(
            to_split,
            partial(_split_buckets, similarity),
            "node BIGINT, path BIGINT, parent_size DOUBLE",
        )
        assignments = materialize(assignments, "paths")
        # A bucket that retains sets at the rate expected at the threshold is dense with matches; splitting cannot help.
        has_shrunk = (
            count("*") < F.max("parent_size") * similarity.threshold**LEVELS_PER_PASS
        )
        should_split = (count("*") > bucket_size) & has_shrunk & lit(passes_left > 0)
        buckets = (
            assignments.groupBy("path")
            .agg(count("*").alias("count"), should_split.alias("split"))
            .filter("count > 1")
        )
        buckets = materialize(buckets, "buckets")
        bucketed = salted_join(
            assignments.drop("parent_size"), buckets, ["path"], counts=buckets
        ).join(sketches, "node")
        leaf_dfs.append(bucketed.filter("NOT split"))
        if buckets.filter("split").isEmpty():
            break
        to_split = bucketed.filter("split").withColumns(
            {"paths": array("path"), "parent_size": col("count")}
        )

    tiles = links.assign_tiles(stack(leaf_dfs), ceil(col("count") / bucket_size))
    tiles = tiles.select("path", "tile", "side", "node", "sketch")
    find_edges = partial(_find_candidate_edges, similarity.min_agreement())
    return connected_components(
        map_group_batches(
            tiles,
            ["path", "tile"],
            links.tile_order(),
            find_edges,
            "a BIGINT, b BIGINT",
        )
    )


def _split_buckets(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Split buckets on sampled tokens for ``LEVELS_PER_PASS`` levels.

    Each bucket samples ``1 / threshold`` tokens on average, so a pair at the threshold shares one in expectation.
    """
    sketches = arrays.rows_from_binary(batch["sketch"], np.uint16)
    paths = batch["paths"].flatten().to_numpy().view(np.uint64)
    rows = np.repeat(np.arange(len(batch)), batch["paths"].value_lengths())
    for _ in range(LEVELS_PER_PASS):
        n_branches = (1 / similarity.threshold + (paths >> 32) / 2**32).astype(np.int64)
        branches = concat_ranges(np.ones_like(n_branches), n_branches).astype(np.uint64)
        rows = np.repeat(rows, n_branches)
        branch_hashes = mix64(np.repeat(paths, n_branches) + branches * GOLDEN_GAMMA)
        paths = mix64(branch_hashes + sketches[rows, branch_hashes % SKETCH_SIZE])
    return (
        batch["node"].take(rows),
        paths.view(np.int64),
        batch["parent_size"].take(rows),
    )


def _find_candidate_edges(min_agreement: int, tiles: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the candidate pairs found in the tiles, skipping pairs already connected."""
    nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    sketches = arrays.rows_from_binary(tiles["sketch"], np.uint16)
    side = tiles["side"].to_numpy()
    keys = tiles["path"].to_numpy(), tiles["tile"].to_numpy()
    tile_ends, side_ends = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (run_bounds(*keys), run_bounds(*keys, side))
    )
    pair_starts = np.where(side == links.BOTH, np.arange(len(tiles)) + 1, side_ends)
    n_pairs = tile_ends - pair_starts

    roots = np.arange(len(nodes))
    batch_bounds = run_bounds(np.cumsum(n_pairs) // PAIR_BATCH_SIZE)
    for start, end in zip(batch_bounds[:-1], batch_bounds[1:]):
        a = np.repeat(np.arange(start, end), n_pairs[start:end])
        b = concat_ranges(pair_starts[start:end], n_pairs[start:end])
        is_disconnected = roots[node_indices[a]] != roots[node_indices[b]]
        a, b = a[is_disconnected], b[is_disconnected]
        is_candidate = (
            np.count_nonzero(sketches[a] == sketches[b], axis=1) >= min_agreement
        )
        roots = links.merge_components(
            roots, node_indices[a[is_candidate]], node_indices[b[is_candidate]]
        )
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Summarize the verified edges in each candidate component, using tiles bounded by text and shingle count."""
    n_blocks = ceil(
        greatest(count("*") / block_size, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    block_counts = candidates.groupBy("component").agg(n_blocks.alias("n_blocks"))
    joined = salted_join(candidates, block_counts, ["component"]).join(
        texts.toDF("node", "text"), "node"
    )
    tiles = links.assign_tiles(joined, col("n_blocks")).select(
        "component", "tile", "side", "node", "count", "text"
    )
    return map_groups(
        tiles,
        ["component", "tile"],
        links.tile_order(),
        partial(_verify_jaccard_edges, similarity),
        links.EDGE_SUMMARY_SCHEMA,
    )


def _verify_jaccard_edges(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Columns:
    hashes, offsets = hash_shingles(tile["text"], similarity.shingle_words)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = arrays.parent_indices(offsets)[order]
    distinct = run_bounds(hashes, doc_indices)[:-1]
    doc_freqs = np.diff(run_bounds(hashes[distinct]))
    doc_indices = doc_indices[distinct]
    sizes = np.bincount(doc_indices, minlength=len(tile))

    # Compute intersection sizes as products of the binary document-by-shared-shingle matrix, in chunks of columns.
    doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_offsets = arrays.lengths_to_offsets(doc_freqs)
    chunk_size = MAX_MATRIX_CELLS // len(tile)
    left, right = links.get_tile_slices(tile)
    overlap = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk_offsets = column_offsets[start : start + chunk_size + 1]
        matrix = np.zeros((len(tile), len(chunk_offsets) - 1), np.float32)
        matrix[
            doc_indices[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.parent_indices(chunk_offsets),
        ] = 1
        overlap += matrix[left] @ matrix[right].T
    return links.summarize_edges(
        tile,
        overlap / (sizes[left, None] + sizes[right] - overlap) >= similarity.threshold,
    )
