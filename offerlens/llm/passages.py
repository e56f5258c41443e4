"""Detect exact and near-duplicate passages across documents using collinear chaining.

Seeds are minimizers: the word k-mers with the lowest hash in each window, so identical spans yield identical seeds.
Each occurrence of a seed is joined only to its first occurrence, which keeps the match count linear regardless of how
many documents share a passage. Matches between two documents are chained in order, and the excerpts around each chain
are aligned at the word level.

The first document containing a seed may have only a fragment of a passage that later documents share in full. Seeds
not covered by an aligned passage are therefore searched again in pairs: the first document containing two of them
close together is chained and aligned in the same way, and a fragment cannot match a pair that spans more words than
it does. Around those seeds, every passage-length n-gram is also compared across all documents that contain them.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    greatest,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
)

from offerlens.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
)
from offerlens.llm.chaining import align_with_anchors, best_chains
from offerlens.llm.repeats import (
    PASSAGE_SCHEMA,
    OccurrenceLayout,
    find_duplicate_passages,
    find_repeated_seeds,
)
from offerlens.llm.spans import apply_edits, collect_edits, pack_rows_with_key
from offerlens.llm.tasks import (
    Columns,
    BatchTransform,
    map_batches,
    map_group_batches,
    run_bounds,
)
from offerlens.llm.words import Words, hash_ngrams, deduplicate_by_doc_id, select_texts
from offerlens.operators.groups import first_per_key, salted_join
from offerlens.sources.workspace import keeps_only_result, materialize, release_shuffles

GAP_COST = 0.125
ANCHOR_SPACING = 16
USUAL_WORD_CHARS, LONG_WORD_CHARS = 6, 10

# A seed's word and character offsets. Consecutive repeats (periodic text) also record the run length in both units.
_POSITION_FIELDS = ("doc_id", "word", "start", "run_words", "run_chars")
_SECOND_POSITION_FIELDS = (
    "doc_id",
    *(f"second_{name}" for name in _POSITION_FIELDS[1:]),
)
_SEED_LAYOUT = OccurrenceLayout(_POSITION_FIELDS[2:], source=_POSITION_FIELDS)
_PAIR_LAYOUT = OccurrenceLayout(
    (*_POSITION_FIELDS[2:], *_SECOND_POSITION_FIELDS[1:], "state"),
    source=(*_POSITION_FIELDS, *_SECOND_POSITION_FIELDS[1:]),
)
_UNRESOLVED_LAYOUT = OccurrenceLayout(
    (*_POSITION_FIELDS[2:], "holder_id", "first", "last", "state"), source=("state",)
)

# An occurrence is unexplained (unresolved) if its seed appears in an earlier document but no passage covers it.
_UNEXPLAINED_IN_LONG_STRETCH, _UNEXPLAINED, _EXPLAINED = range(3)

_CHAIN_SIDE_SCHEMA = "chain_doc_id BIGINT, chain_word INT, chain_source_id BIGINT, doc_id BIGINT, start INT, end INT, anchors ARRAY<INT>"


@dataclass(frozen=True)
class SeedConfig:
    """Seeding parameters, in words, sized for a passage of ``min_words`` with an edit every ``words_per_edit``.

    With evenly spaced edits, a shared seed lies between every two consecutive edits. With the same number of randomly
    placed edits, the target is to chain 99% of minimum-length passages.
    """

    min_words: int = 50
    words_per_edit: int = 10
    max_gap: int = 64
    max_gap_edits: int = 8

    def __post_init__(self):
        if self.k < 1 or self.min_chain < 1:
            raise ValueError(
                "A passage must hold two windows of seeds, and words_per_edit must be 2 or more"
            )

    @property
    def k(self) -> int:
        """Seed length in words: two thirds of ``words_per_edit``, since shorter seeds often match by chance."""
        return 2 * self.words_per_edit // 3

    @property
    def window(self) -> int:
        """Minimizer window. Identical spans of ``k + window - 1`` words (the gap between edits) always share a seed."""
        return self.words_per_edit - self.k

    @property
    def min_chain(self) -> int:
        """Minimum chain span required for alignment. Closer seeds fit within a single span between two edits."""
        return min(self.min_words - self.k - 2 * (self.window - 1), self.window)


@keeps_only_result
def find_passages(docs: DataFrame, seeding: SeedConfig = SeedConfig()) -> DataFrame:
    """Return one row per passage of at least ``min_words`` that a document shares with a lower-id source document.

    Each row has ``doc_id``, ``start`` and ``end`` (code points, end exclusive), the same for the source, ``n_words``
    and the alignment's ``n_edits``. A document's passages may overlap. Repeats within a document are not reported.

    Words are split on whitespace and compared in lowercase. Null and empty texts never match, and long texts are not
    truncated. Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    n_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // USUAL_WORD_CHARS
    seeds = find_repeated_seeds(
        texts,
        partial(_extract_seeds, seeding),
        _SEED_LAYOUT,
        2 * n_words // (seeding.window + 1),
    )
    aligned = _aligned_passages(
        seeds, partial(_build_seed_chains, seeding), texts, seeding
    )
    unresolved = _find_unresolved_occurrences(seeds, aligned, seeding)
    n_pairs = _count_occurrences(unresolved) * seeding.max_gap // seeding.window
    pairs = find_repeated_seeds(
        unresolved, partial(_generate_seed_pairs, seeding), _PAIR_LAYOUT, n_pairs
    )
    pair_passages = _aligned_passages(
        pairs, partial(_build_pair_chains, seeding), texts, seeding
    )
    aligned = aligned.unionByName(_filter_uncovered_spans(pair_passages, aligned))
    start_ranges = map_batches(
        unresolved,
        _candidate_start_ranges,
        "doc_id BIGINT, places ARRAY<STRUCT<first: INT, last: INT>>",
    )
    exact_passages = find_duplicate_passages(texts, start_ranges, seeding.min_words)
    return aligned.unionByName(_filter_uncovered_spans(exact_passages, aligned))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from each document's text, preserving all columns. The source copy is retained."""
    edits = collect_edits(passages.withColumn("replacement", lit("")), "doc_id")
    return apply_edits(
        pack_rows_with_key(deduplicate_by_doc_id(docs), col("doc_id")).join(
            edits, "doc_id", "left"
        )
    )


@keeps_only_result
def _aligned_passages(
    seeds: DataFrame, chains_of: BatchTransform, texts: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Chain and align seed matches to find the passages that documents share with their sources."""
    chains = materialize(map_batches(seeds, chains_of, _CHAIN_SIDE_SCHEMA), "chains")
    release_shuffles(texts.sparkSession)

    # Pad each chain by about one passage length, so that only excerpts are copied rather than full texts.
    chars_per_word = (col("end") - col("start")) / element_at("anchors", -1)
    margin = ceil(
        greatest(chars_per_word, lit(LONG_WORD_CHARS)) * (seeding.min_words + seeding.k)
    )
    excerpt_start = greatest(col("start") - margin, lit(0))
    excerpt_end = col("end") + margin
    chain_keys = ["chain_doc_id", "chain_word", "chain_source_id"]
    texts_with_length = texts.withColumn("n_chars", length("text"))
    excerpts = salted_join(
        chains, texts_with_length, ["doc_id"], spread_by=chain_keys
    ).select(
        *chain_keys,
        "doc_id",
        "start",
        "anchors",
        excerpt_start.alias("first"),
        substring("text", excerpt_start + 1, excerpt_end - excerpt_start).alias("text"),
        (excerpt_end < col("n_chars")).alias("is_cut"),
    )
    return _deduplicate_passages(
        map_group_batches(
            excerpts,
            chain_keys,
            [desc("doc_id")],
            partial(_align_excerpts, seeding),
            PASSAGE_SCHEMA,
        )
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages found by multiple chains, keeping the earliest source."""
    order_by = ["source_doc_id", "n_edits", "source_start", "source_end"]
    return first_per_key(passages, ["doc_id", "start", "end"], order_by)


def _count_occurrences(seeds: DataFrame) -> int:
    return seeds.agg(F.sum("n_occurrences")).first()[0] or 0


def _find_unresolved_occurrences(
    seeds: DataFrame, aligned: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Return all occurrences of seeds unresolved in any document. ``source`` holds the seed's minimum ``state``."""
    spans = aligned.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("passages")
    )
    seeds_with_spans = seeds.join(spans.hint("merge"), "doc_id", "left")
    return find_repeated_seeds(
        seeds_with_spans,
        partial(_classify_occurrences, seeding),
        _UNRESOLVED_LAYOUT,
        _count_occurrences(seeds),
        wanted=_is_unresolved,
    )


def _is_unresolved(occurrences: np.ndarray) -> np.ndarray:
    return occurrences["state"] != _EXPLAINED


def _classify_occurrences(seeding: SeedConfig, batch: pa.RecordBatch) -> np.ndarray:
    """Annotate each occurrence with its ``state`` and the id of the first document containing its seed.

    ``first`` and ``last`` bound the word offsets where an exact passage containing the seed could start. All seeds in
    such a passage repeat, so its first and last windows overlap the same segment of repeated seeds. A segment counts
    as long if this range is non-empty.
    """
    seeds, row_indices = _SEED_LAYOUT.read(batch)
    doc_ids, word_offsets, starts, run_words, run_chars = position_columns = [
        seeds[name] for name in _POSITION_FIELDS
    ]
    passage_starts, passage_ends = (
        column.to_numpy() for column in batch["passages"].flatten().flatten()
    )
    row_offsets = (
        np.repeat(np.arange(len(batch)), batch["passages"].value_lengths().fill_null(0))
        << 32
    )
    running_max_end = np.maximum.accumulate(np.append(0, row_offsets + passage_ends))
    covered_until = running_max_end[
        np.searchsorted(
            row_offsets + passage_starts, (row_indices << 32) + starts, "right"
        )
    ] - (row_indices << 32)

    run_ends = word_offsets + run_words
    segment_bounds = run_bounds(
        doc_ids, np.cumsum(word_offsets - np.roll(run_ends, 1) > seeding.window)
    )
    segment_ids = parent_indices(segment_bounds)
    max_seed_offset = seeding.min_words - seeding.k
    slack = seeding.window - 1
    min_starts = np.maximum(
        word_offsets - max_seed_offset,
        word_offsets[segment_bounds[segment_ids]] - slack,
    )
    max_starts = np.minimum(
        run_ends,
        run_ends[segment_bounds[segment_ids + 1] - 1] - max_seed_offset + slack,
    )
    source_ids = seeds["source"]["doc_id"]
    states = np.where(
        min_starts <= max_starts, _UNEXPLAINED_IN_LONG_STRETCH, _UNEXPLAINED
    )
    states[(source_ids == doc_ids) | (starts + run_chars < covered_until)] = _EXPLAINED
    return _UNRESOLVED_LAYOUT.records(
        seeds["seed"], *position_columns, source_ids, min_starts, max_starts, states
    )


def _generate_seed_pairs(seeding: SeedConfig, batch: pa.RecordBatch) -> np.ndarray:
    """Generate each document's chainable seed pairs, skipping those with a common source, which was already checked."""
    occurrences, row_indices = _UNRESOLVED_LAYOUT.read(batch)
    seeds = occurrences["seed"]
    source_ids = occurrences["holder_id"]
    states = occurrences["state"]
    positions = (row_indices << 32) + occurrences["word"]
    range_starts = np.searchsorted(positions, positions + seeding.min_chain)
    counts = np.maximum(
        np.searchsorted(positions, positions + seeding.max_gap, "right") - range_starts,
        0,
    )
    left, right = np.repeat(np.arange(len(positions)), counts), concat_ranges(
        range_starts, counts
    )
    left, right = np.compress(
        source_ids[left] != source_ids[right], [left, right], axis=1
    )
    return _PAIR_LAYOUT.records(
        mix64(seeds[left]).view(np.int64) ^ seeds[right],
        *(occurrences[name][left] for name in _POSITION_FIELDS),
        *(occurrences[name][right] for name in _POSITION_FIELDS[1:]),
        np.minimum(states[left], states[right]),
    )


def _candidate_start_ranges(batch: pa.RecordBatch) -> Columns:
    """Return per-document word ranges where an exact passage that is unresolved in some document could start."""
    occurrences, _ = _UNRESOLVED_LAYOUT.read(batch)
    is_candidate = (occurrences["source"]["state"] == _UNEXPLAINED_IN_LONG_STRETCH) & (
        occurrences["first"] <= occurrences["last"]
    )
    doc_ids, min_starts, max_starts = (
        occurrences[name][is_candidate] for name in ("doc_id", "first", "last")
    )
    bounds = run_bounds(doc_ids)
    ranges = pa.StructArray.from_arrays([min_starts, max_starts], ["first", "last"])
    return doc_ids[bounds[:-1]], pa.ListArray.from_arrays(bounds, ranges)


def _filter_uncovered_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the spans (doc_id, start, end, ...) that are not contained in any passage."""
    combined = spans.unionByName(
        passages.select("doc_id", "start", col("end").alias("passage_end")), True
    )
    running_max_end = F.max(coalesce("passage_end", lit(0))).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        combined.withColumn("covered", running_max_end)
        .filter("end > covered")
        .drop("passage_end", "covered")
    )


def _extract_seeds(seeding: SeedConfig, batch: pa.RecordBatch) -> np.ndarray:
    words = Words.of(batch["text"])
    ngram_hashes = hash_ngrams(words.hashes(), words.bounds, seeding.k)
    row_indices = parent_indices(words.bounds)
    is_full_window = (
        np.arange(len(ngram_hashes)) + seeding.k + seeding.window - 1
        <= words.bounds[1:][row_indices]
    )
    window_minima = (
        _sliding_window_reduce(np.minimum, ngram_hashes, seeding.window)
        * is_full_window
    )
    minimizer_indices = np.flatnonzero(
        _sliding_window_reduce(np.maximum, window_minima[::-1], seeding.window)[::-1]
        == ngram_hashes
    )
    starts = words.code_points(
        words.starts[minimizer_indices], row_indices[minimizer_indices]
    )

    bounds = run_bounds(ngram_hashes[minimizer_indices], row_indices[minimizer_indices])
    run_starts = minimizer_indices[bounds[:-1]]
    run_ends = minimizer_indices[bounds[1:] - 1]
    # A passage-length run gets a distinct seed so that it matches the first such run, not an earlier short one.
    seeds = ngram_hashes[run_starts] + (
        run_ends - run_starts + seeding.k >= seeding.min_words
    )
    return _SEED_LAYOUT.records(
        seeds.view(np.int64),
        batch["doc_id"].to_numpy()[row_indices[run_starts]],
        run_starts - words.bounds[row_indices[run_starts]],
        starts[bounds[:-1]],
        run_ends - run_starts,
        starts[bounds[1:] - 1] - starts[bounds[:-1]],
    )


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Compute the minimum or maximum of the ``width`` values starting at each index, by repeated doubling."""
    values, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = reducer(values[:-step], values[step:])
        current_width += step
    return values


def _build_seed_chains(seeding: SeedConfig, batch: pa.RecordBatch) -> Columns:
    return _build_chains(
        seeding, *_matches(_SEED_LAYOUT.read(batch)[0], _POSITION_FIELDS)
    )


def _build_pair_chains(seeding: SeedConfig, batch: pa.RecordBatch) -> Columns:
    """Chain both seeds of each unresolved pair against the first document containing the pair."""
    pairs, _ = _PAIR_LAYOUT.read(batch)
    return _build_chains(
        seeding,
        *_matches(
            pairs.compress(_is_unresolved(pairs)),
            _POSITION_FIELDS,
            _SECOND_POSITION_FIELDS,
        ),
    )


def _matches(
    occurrences: np.ndarray, *field_groups: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return target and source positions, sorted by document, source and word, keeping each word's earliest match."""
    cross_doc = occurrences.compress(
        occurrences["source"]["doc_id"] != occurrences["doc_id"]
    )
    target, source = (
        np.concatenate(
            [
                np.column_stack([side[name] for name in fields])
                for fields in field_groups
            ]
        )
        for side in (cross_doc, cross_doc["source"])
    )
    order = np.lexsort((source[:, 1], target[:, 1], source[:, 0], target[:, 0]))
    order = order[run_bounds(target[order, 0], source[order, 0], target[order, 1])[:-1]]
    return target.take(order, axis=0), source.take(order, axis=0)


def _build_chains(
    seeding: SeedConfig, target: np.ndarray, source: np.ndarray
) -> Columns:
    """Return a target row and a source row per chain, each with its first and last seed offsets and its anchors."""
    keep_mask = ~_is_redundant_match(target, source, seeding)
    target, source = _with_run_ends(target[keep_mask], source[keep_mask])
    members, bounds = _chain_members(seeding, target, source)
    positions = np.concatenate([target[members], source[members]])
    bounds = np.append(bounds[:-1], bounds + len(members))
    first_seeds = positions[bounds[:-1]]
    last_seeds = positions[bounds[1:] - 1]
    target_heads, source_heads = np.split(first_seeds, 2)
    anchors = pa.ListArray.from_arrays(
        bounds, positions[:, 1] - np.repeat(first_seeds[:, 1], np.diff(bounds))
    )
    return (
        *np.tile([target_heads[:, 0], target_heads[:, 1], source_heads[:, 0]], 2),
        first_seeds[:, 0],
        first_seeds[:, 2],
        last_seeds[:, 2],
        anchors,
    )


def _chain_members(
    seeding: SeedConfig, target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match indices and bounds of all chains spanning at least ``min_chain`` words."""
    word_offsets = target[:, 1]
    target_steps = np.diff(word_offsets, prepend=0)
    source_steps = np.diff(source[:, 1], prepend=0)
    segment_bounds = run_bounds(
        target[:, 0],
        source[:, 0],
        np.cumsum(target_steps - np.roll(target[:, 3], 1) > seeding.max_gap),
    )
    starts = segment_bounds[:-1]
    ends = segment_bounds[1:]
    is_long_enough = word_offsets[ends - 1] - word_offsets[starts] >= seeding.min_chain

    # A short forward step in both texts always raises the score, so a segment of only such steps is already optimal.
    is_irregular_step = (source_steps <= 0) | (
        np.maximum(target_steps, source_steps) >= seeding.max_gap
    )
    is_irregular_step[starts] = False
    is_collinear = is_long_enough & (list_sums(is_irregular_step, segment_bounds) == 0)
    members = [concat_ranges(starts[is_collinear], (ends - starts)[is_collinear])]
    lengths = (ends - starts)[is_collinear].tolist()

    for start, end in zip(
        starts[is_long_enough & ~is_collinear], ends[is_long_enough & ~is_collinear]
    ):
        points = list(
            zip(word_offsets[start:end].tolist(), source[start:end, 1].tolist())
        )
        longest_run = int(target[start:end, 3].max())
        reward = max(2 * GAP_COST * seeding.max_gap, longest_run)
        max_gap = max(seeding.max_gap, longest_run)
        for chain in best_chains(points, reward, GAP_COST, max_gap):
            if points[chain[-1]][0] - points[chain[0]][0] >= seeding.min_chain:
                members.append(start + np.array(chain))
                lengths.append(len(chain))
    return np.concatenate(members), lengths_to_offsets(np.array(lengths, np.int64))


def _is_redundant_match(
    target: np.ndarray, source: np.ndarray, seeding: SeedConfig
) -> np.ndarray:
    """Flag matches inside a contiguous run of identical words, where sparse anchors give the same alignment."""
    target_step = np.diff(target[:, :2], axis=0)
    source_step = np.diff(source[:, :2], axis=0)
    is_contiguous = (
        (target_step[:, 0] == 0)
        & (target_step == source_step).all(axis=1)
        & (target_step[:, 1] <= seeding.k)
    )
    same_block = (
        np.diff(
            target[:, 1] // max(min(ANCHOR_SPACING, seeding.max_gap - seeding.k), 1)
        )
        == 0
    )
    is_redundant = np.zeros(len(target), bool)
    is_redundant[1:-1] = (is_contiguous & same_block)[:-1] & is_contiguous[1:]
    return is_redundant & (target[:, 3] == 0)


def _with_run_ends(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where a seed repeats consecutively in both texts, add a match at the end of the shorter run."""
    run_indices = np.flatnonzero(np.minimum(target[:, 3], source[:, 3]))
    run_lengths = np.minimum(target[run_indices, 3:], source[run_indices, 3:])
    ends = (
        np.column_stack(
            [
                side[run_indices, :1],
                side[run_indices, 1:3] + run_lengths,
                0 * run_lengths,
            ]
        )
        for side in (target, source)
    )
    return np.insert(target, run_indices + 1, next(ends), axis=0), np.insert(
        source, run_indices + 1, next(ends), axis=0
    )


def _align_excerpts(seeding: SeedConfig, excerpts: pa.RecordBatch) -> Columns:
    """Align excerpts in consecutive (target, source) row pairs, ignoring boundary words that may be truncated."""
    words = Words.of(excerpts["text"])
    offsets = excerpts["first"].to_numpy()
    hashes = words.hashes()
    row_indices = parent_indices(words.bounds)
    starts = words.code_points(words.starts, row_indices) + offsets[row_indices]
    chain_starts = np.searchsorted(
        (row_indices << 32) + starts,
        (np.arange(len(excerpts)) << 32) + excerpts["start"].to_numpy(),
    )
    slice_starts = np.minimum(words.bounds[:-1] + (offsets > 0), chain_starts).tolist()
    slice_ends = (
        words.bounds[1:] - excerpts["is_cut"].to_numpy(zero_copy_only=False)
    ).tolist()
    anchors = excerpts["anchors"].to_numpy(zero_copy_only=False)

    alignments = []
    for target_row in range(0, len(excerpts), 2):
        pair = target_row, target_row + 1
        target_hashes, source_hashes = (
            hashes[slice_starts[row] : slice_ends[row]].tolist() for row in pair
        )
        xs, ys = (
            np.minimum(anchors[row] + chain_starts[row], slice_ends[row])
            - slice_starts[row]
            for row in pair
        )
        for (x, y), (end_x, end_y), n_edits in align_with_anchors(
            target_hashes,
            source_hashes,
            list(zip(xs.tolist(), ys.tolist())),
            seeding.max_gap_edits,
        ):
            if end_x - x >= seeding.min_words:
                alignments.append(
                    (
                        target_row,
                        x + slice_starts[target_row],
                        end_x - x,
                        y + slice_starts[target_row + 1],
                        end_y - y,
                        n_edits,
                    )
                )
    target_row, x, n_words, y, n_source_words, n_edits = (
        np.array(alignments, np.int64).reshape(-1, 6).T
    )
    doc_ids = excerpts["doc_id"].to_numpy()
    last_words = np.array([x + n_words, y + n_source_words]) - 1
    ends, source_ends = (
        words.code_points(words.ends[last_words], row_indices[last_words])
        + offsets[row_indices[last_words]]
    )
    return (
        doc_ids[target_row],
        starts[x],
        ends,
        doc_ids[target_row + 1],
        starts[y],
        source_ends,
        n_words,
        n_edits,
    )
