"""Approximate nearest neighbour search by inner product over balanced posting lists.

Based on Chen et al., "SPANN" (2021). Centroids and their graph are held in memory, and the posting lists are stored
as a table. Vectors near a cluster boundary are replicated to several lists. A query traverses the graph and probes
the lists whose centroid distance is within a pruning ratio of the nearest centroid's; that ratio is calibrated
against brute-force search.

An extra coordinate maps all vectors onto the unit sphere, where a larger inner product means a smaller distance.
Scores are always computed on the original vectors.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    hypot,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from offerlens.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
    to_binary,
)
from offerlens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from offerlens.llm.tasks import Columns, map_batches, map_groups, run_bounds
from offerlens.llm.vectors import as_matrix, l2_normalize, prepare_embeddings
from offerlens.operators.groups import top_per_group
from offerlens.sources.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_count,
)

log = logging.getLogger(__name__)

SAMPLE_PER_LIST = 32
BEAM_WIDTH = 16
QUERY_BATCH_BYTES = 64 << 10
SCAN_BATCH_BYTES = 512 << 10

_TOP_K_SCHEMA = "query_id BIGINT, vec_ids BINARY, scores BINARY"


@dataclass(frozen=True)
class UnitSphereTransform:
    """Maps indexed vectors and queries onto the unit sphere. ``radius`` is the maximum norm of the indexed vectors."""

    dimension: int
    radius: float

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Divide indexed vectors by ``radius`` and append the coordinate that gives them unit norm."""
        scaled = as_matrix(vectors, self.dimension) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        """L2-normalize query vectors and append a zero coordinate."""
        return np.pad(
            l2_normalize(as_matrix(vectors, self.dimension)), ((0, 0), (0, 1))
        )


@dataclass(frozen=True)
class PostingIndex:
    """An inverted file index whose ``postings`` table has the columns (list_no, vec_id, embedding, home).

    Each vector has one primary posting, flagged by ``home``, and zero or more replicas.
    """

    space: UnitSphereTransform
    graph: Broadcast
    postings: DataFrame
    home_sizes: np.ndarray


def build_index(
    embeddings: DataFrame,
    max_sample: int = 131_072,
    max_replicas: int = 4,
    closure_ratio: float = 1.1,
    seed: int = 0,
) -> PostingIndex:
    """Index the vectors in about ``sqrt(n)`` posting lists, fitting centroids on at most ``max_sample`` vectors.

    Each vector is assigned to up to ``max_replicas`` lists whose centroids are within ``closure_ratio`` times its
    minimum squared distance. Null, zero and non-finite vectors are dropped, as are rows with a null ``vec_id``. Rows
    are deduplicated by ``vec_id``, and shorter vectors are zero-padded. Other columns are ignored, and empty input
    returns an empty index.
    """
    vectors = materialize(
        prepare_embeddings(embeddings).filter(isnotnull("embedding")), "vectors"
    )
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    n_vectors, dimension, radius = vectors.agg(
        count("*"), F.max(size("embedding")), F.max(norm)
    ).first()
    space = UnitSphereTransform(dimension or 1, radius or 1.0)
    rng = np.random.default_rng(seed)

    n_lists = max(1, min(math.isqrt(n_vectors), max_sample // SAMPLE_PER_LIST))
    sample = space.points(
        _sample_vectors(
            vectors, min(n_lists * SAMPLE_PER_LIST, max_sample), n_vectors, seed
        )[1]
    )
    centroids = (
        fit_balanced_centroids(sample, n_lists, rng)
        if n_vectors
        else np.zeros((1, space.dimension + 1))
    )
    graph = embeddings.sparkSession.sparkContext.broadcast(
        CentroidGraph.build(centroids, rng)
    )

    def assign_to_lists(batch: pa.RecordBatch) -> Columns:
        list_ids, distances = graph.value.nearest(
            space.points(batch["embedding"]), max(BEAM_WIDTH, max_replicas)
        )
        rows, ranks = np.nonzero(
            distances[:, :max_replicas] <= closure_ratio * distances[:, :1]
        )
        return (
            list_ids[rows, ranks],
            batch["vec_id"].take(rows),
            batch["embedding"].take(rows),
            ranks == 0,
        )

    schema = f"list_no INT, vec_id BIGINT, embedding {dict(vectors.dtypes)['embedding']}, home BOOLEAN"
    postings = materialize(
        map_batches(vectors, assign_to_lists, schema), "posting-lists"
    )
    sizes = dict(postings.filter("home").groupBy("list_no").count().collect())
    return PostingIndex(
        space,
        graph,
        postings,
        np.array([sizes.get(list_no, 0) for list_no in range(len(centroids))]),
    )


@keeps_only_result
def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    n_trial_queries: int = 256,
    tile_size: int = 2048,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours, excluding the vector with the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id``, ``score`` and ``trial_recall``.

    Up to ``n_trial_queries`` queries are also run by brute force to tune the pruning ratio for the target ``recall``.
    ``trial_recall`` is the recall measured on those queries. Posting lists and their query sets are split evenly
    across tasks when they exceed ``tile_size``, so neither is truncated.

    Ties are broken by the lower ``vec_id``. If there are fewer than ``k`` candidates, all are returned. Queries
    (vec_id, embedding) are cleaned as in ``build_index``. The result is empty if there are no queries or no vectors.
    """
    queries, n_queries = materialize_with_count(
        prepare_embeddings(queries).filter(isnotnull("embedding")), "queries"
    )
    trial_ids, trial_vectors = _sample_vectors(
        queries, n_trial_queries, n_queries, seed=1
    )
    ground_truth = materialize(
        _brute_force_search(index, trial_ids, trial_vectors, k), "true-neighbours"
    )
    ratio = _tune_pruning_ratio(index, trial_ids, trial_vectors, ground_truth, recall)

    probe = partial(_select_lists, index.space, index.graph, index.home_sizes, ratio, k)
    probes = materialize(
        map_batches(queries, probe, "list_no INT, vec_id BIGINT", QUERY_BATCH_BYTES),
        "probes",
    )
    tiles = _build_tiles(index.postings.drop("home"), probes, queries, tile_size)
    scan = partial(_scan_tile, index.space.dimension, k)
    partial_top_k = map_groups(
        tiles, ["list_no", "part", "block"], ["is_query", "vec_id"], scan, _TOP_K_SCHEMA
    )
    neighbours = materialize(_merge_top_k(partial_top_k, k), "neighbours")

    trial_recall = measure_recall(neighbours, ground_truth)
    log.info("Recall is %.3f at a pruning ratio of %.3f", trial_recall, ratio)
    return neighbours.withColumn("trial_recall", lit(trial_recall))


def measure_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (query_id, vec_id) pairs retrieved, or 1 if the ground truth is empty."""
    n_true = ground_truth.count()
    return (
        ground_truth.join(neighbours, ["query_id", "vec_id"], "left_semi").count()
        / n_true
        if n_true
        else 1.0
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, n_vectors: int, seed: int
) -> tuple[np.ndarray, pa.Array]:
    """Collect the ids and vectors of the rows with the lowest hashes. A loose prefilter keeps the sort small."""
    uniform_hash = xxhash64(lit(seed), "vec_id") / 2.0**64 + 0.5
    sample = (
        vectors.filter(uniform_hash * n_vectors <= 2 * sample_size + 100)
        .orderBy(uniform_hash, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), sample["embedding"].combine_chunks()


def _brute_force_search(
    index: PostingIndex, query_ids: np.ndarray, query_vectors: pa.Array, k: int
) -> DataFrame:
    dimension = index.space.dimension
    queries = as_matrix(query_vectors, dimension)

    def scan(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by("vec_id")
        return _local_top_k(
            query_ids,
            queries,
            batch["vec_id"].to_numpy(),
            as_matrix(batch["embedding"], dimension),
            k,
        )

    return _merge_top_k(
        map_batches(
            index.postings.filter("home"), scan, _TOP_K_SCHEMA, SCAN_BATCH_BYTES
        ),
        k,
    )


def _tune_pruning_ratio(
    index: PostingIndex,
    query_ids: np.ndarray,
    query_vectors: pa.Array,
    ground_truth: DataFrame,
    recall: float,
) -> float:
    """Return the smallest pruning ratio at which the probed lists cover the target fraction of true neighbours."""
    # The ground truth is safe to broadcast and collect: it has at most k rows per trial query.
    neighbour_postings = index.postings.join(broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    distances = squared_distances(
        index.space.query_points(query_vectors), index.graph.value.centroids
    )
    ratios = dict(zip(query_ids.tolist(), _distance_ratios(distances)))
    required_ratios = [
        ratios[query_id][list_ids].min()
        for query_id, _, list_ids in neighbour_postings.agg(
            collect_list("list_no")
        ).collect()
    ]
    return (
        float(np.quantile(required_ratios, recall, method="higher")) * (1 + 1e-9)
        if required_ratios
        else 1.0
    )


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    smoothed = distances + 1e-6
    return smoothed / smoothed.min(axis=1, keepdims=True)


def _select_lists(
    space: UnitSphereTransform,
    graph: Broadcast,
    home_sizes: np.ndarray,
    ratio: float,
    k: int,
    batch: pa.RecordBatch,
) -> Columns:
    """Select the posting lists to probe for each query.

    Takes the lists within the pruning ratio, then adds more until they hold ``k`` vectors besides the query itself.
    Queries whose beam is too narrow are retried with a wider beam.
    """
    points = space.query_points(batch["embedding"])
    pending = np.arange(len(batch))
    beam_width = 2 * BEAM_WIDTH
    selected_lists, query_indices = [], []
    while len(pending):
        list_ids, distances = graph.value.nearest(points[pending], beam_width)
        should_probe = (_distance_ratios(distances) <= ratio) | (
            np.cumsum(home_sizes[list_ids], axis=1) - home_sizes[list_ids] <= k
        )
        done = ~should_probe[:, list_ids.shape[1] * 3 // 4] | (
            beam_width >= len(home_sizes)
        )
        rows, ranks = np.nonzero(should_probe & done[:, None])
        selected_lists.append(list_ids[rows, ranks])
        query_indices.append(pending[rows])
        pending = pending[~done]
        beam_width = 4 * beam_width
    return np.concatenate(selected_lists), batch["vec_id"].take(
        np.concatenate(query_indices)
    )


def _build_tiles(
    postings: DataFrame, probes: DataFrame, queries: DataFrame, tile_size: int
) -> DataFrame:
    """Split each posting list into parts and its queries into blocks, replicating both to form every pairing."""

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("list_no").agg(ceil(count("*") / tile_size).alias(output_col))

    # Safe to broadcast: there is one row per list, and the number of lists is bounded by the sample size.
    split_counts = broadcast(
        count_splits(postings, "n_parts").join(
            count_splits(probes, "n_blocks"), "list_no"
        )
    )

    def split_and_replicate(
        df: DataFrame, split_col: str, replica_col: str
    ) -> DataFrame:
        replicated = df.join(split_counts, "list_no").withColumn(
            replica_col, explode(sequence(lit(1), f"n_{replica_col}s"))
        )
        split_id = pmod(xxhash64("vec_id"), col(f"n_{split_col}s")) + 1
        return replicated.select(
            "list_no", "vec_id", "embedding", replica_col, split_id.alias(split_col)
        )

    tiled_postings = split_and_replicate(postings, "part", "block").withColumn(
        "is_query", lit(False)
    )
    tiled_queries = split_and_replicate(
        probes.join(queries, "vec_id"), "block", "part"
    ).withColumn("is_query", lit(True))
    return tiled_postings.unionByName(tiled_queries)


def _scan_tile(dimension: int, k: int, tile: pa.RecordBatch) -> Columns:
    ids = tile["vec_id"].to_numpy()
    matrix = as_matrix(tile["embedding"], dimension)
    n_postings = tile["is_query"].false_count
    return _local_top_k(
        ids[n_postings:], matrix[n_postings:], ids[:n_postings], matrix[:n_postings], k
    )


def _local_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Columns:
    """Return each query's top ``k`` vectors by inner product. ``vectors`` must be sorted by id."""
    # Deduplicate the vectors first, because matrix multiplication may round identical vectors differently.
    vector_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    _, unique_indices, inverse_indices = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    selected = query_ids[:, None] != ids
    if len(ids) > k:
        scores = np.where(
            selected,
            (queries @ vectors[unique_indices].T).take(inverse_indices, axis=1),
            -np.inf,
        )
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        above = scores > kth_score
        tied = scores == kth_score
        selected &= above | (
            tied
            & (
                np.cumsum(tied, axis=1, dtype=np.int32)
                <= k - above.sum(axis=1, keepdims=True)
            )
        )
    rows, columns = np.nonzero(selected)
    bounds = lengths_to_offsets(selected.sum(axis=1))
    return (
        query_ids,
        to_binary(ids[columns], bounds),
        to_binary((queries[rows] * vectors[columns]).sum(axis=1), bounds),
    )


def _merge_top_k(partial_top_k: DataFrame, k: int) -> DataFrame:
    """Merge partial results into each query's top ``k``, first within each batch and then globally."""

    def merge_batch(batch: pa.RecordBatch) -> Columns:
        (ids, bounds), (scores, _) = from_binary(
            batch["vec_ids"], np.int64
        ), from_binary(batch["scores"], np.float64)
        query_ids = batch["query_id"].to_numpy()[parent_indices(bounds)]
        order = np.lexsort((ids, -scores, query_ids))
        order = order[run_bounds(query_ids[order], ids[order])[:-1]]
        query_bounds = run_bounds(query_ids[order])
        order = order[
            concat_ranges(query_bounds[:-1], np.minimum(np.diff(query_bounds), k))
        ]
        return query_ids[order], ids[order], scores[order]

    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    candidates = map_batches(
        by_query, merge_batch, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    candidates = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(candidates, ["query_id"], [-col("score"), "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")
