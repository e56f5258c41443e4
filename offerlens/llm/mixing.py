"""Mixes sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

The mix is a sequence of equal-sized slots. Slot ``i`` of ``n`` maps to the golden-ratio point ``i * g mod n``, with
``g`` coprime to ``n`` and near ``n / phi``. The slot is assigned to the source whose cumulative weight interval
contains that point, so any contiguous range of the mix approximates the target proportions and the full mix matches
them exactly. Each source's documents are shuffled and split into slot-sized blocks; its k-th block fills its k-th slot.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from offerlens.llm.words import WORD_PATTERN, deduplicate_by_doc_id
from offerlens.operators.groups import salted_join, join_null_safe
from offerlens.operators.numbering import with_row_numbers, with_offsets
from offerlens.session import get_shuffle_partitions
from offerlens.sources.workspace import keeps_only_result, materialize

Weights = Mapping[str | None, float] | Sequence[float]

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
RANGES_PER_PARTITION = 16
MAX_BROADCAST_BYTES = 16 << 20


@keeps_only_result
def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Build a per-document sampling plan for a mix of ``budget`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a list that is cycled over the
    sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words sampled, including repeats),
    ``source`` and ``pieces``: the (slot, epoch, start, length) of each of the document's spans in the mix. A source
    contributes exactly its rounded target, so at most one of its documents is partially sampled.

    Null or empty text has size 0 and is not sampled; long text spans multiple slots. A null source is treated like any
    other. Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped. Other columns are ignored,
    and empty input returns an empty DataFrame. The plan is deterministic for given rows and seed, regardless of
    partitioning.
    """
    doc_sizes = materialize(
        deduplicate_by_doc_id(docs).select(
            "doc_id", "source", _word_count().alias("size")
        ),
        "document-sizes",
    )
    sources = _allocate_targets(
        _compute_source_weights(doc_sizes, weights), budget, max_epochs
    )
    sources = sources.withColumn("n_slots", ceil(F.round("target") / block_words))

    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    shuffle_key = _shuffle_key(seed)
    source_docs = salted_join(
        doc_sizes, sources, ["source"], spread_by=["doc_id"], counts=sources
    )
    doc_offsets = with_offsets(
        source_docs,
        ["position"],
        shiftright(shuffle_key * n_ranges, 40),
        [shuffle_key, "doc_id"],
        col("size"),
    )
    doc_offsets = materialize(doc_offsets, "shuffled-sources")

    scheduled_pieces = _split_into_blocks(doc_offsets, block_words, max_epochs).join(
        _schedule_sources(sources, n_ranges), ["position", "block"]
    )
    doc_usage = scheduled_pieces.groupBy("doc_id").agg(
        F.sum("length").alias("taken"),
        sort_array(collect_list(struct("slot", "epoch", "start", "length"))).alias(
            "pieces"
        ),
    )
    return doc_offsets.join(doc_usage, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        coalesce("pieces", array()).alias("pieces"),
    )


def resample_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document as many times as ``plan`` samples it. ``seed`` must match the seed used for the plan.

    Texts are never truncated: partial copies are rounded half up. The copy count decreases at most once along a
    source's shuffled order, so one cutoff row per source determines the count for all its documents. This avoids
    shuffling the text unless the cutoff table is too large to broadcast.

    Rows are deduplicated by ``doc_id``, as in the plan. Rows with a null ``doc_id`` or no words are dropped.
    """
    sort_key = struct(_shuffle_key(seed).alias("draw"), "doc_id").alias("place")
    n_copies = F.round(col("taken") / col("size")).cast("INT").alias("n_copies")
    cutoffs = (
        plan.filter("size > 0")
        .groupBy("source")
        .agg(F.max(struct(n_copies, sort_key)).alias("cut"))
    )
    df = (
        deduplicate_by_doc_id(docs)
        .filter(col("text").rlike(WORD_PATTERN))
        .select("source", sort_key, struct("*").alias("row"))
    )
    if (
        cutoffs.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        df = join_null_safe(df, broadcast(cutoffs), ["source"])
    else:
        df = salted_join(df, cutoffs, ["source"], spread_by=["place"])
    n_copies = col("cut.n_copies") - (col("place") > col("cut.place")).cast("INT")
    return df.select("row", explode(array_repeat(lit(0), n_copies))).select("row.*")


def _shuffle_key(seed: int) -> Column:
    """Return a seeded 40-bit hash of ``doc_id``, used as a pseudorandom sort key."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 24)


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("BIGINT")


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's 1-based ``position``, document ``count``, ``source_size`` and ``weight``."""
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("At least one weight is needed, and none may be negative")
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    numbered = with_row_numbers(
        totals.withColumn("corpus", lit(0)), ["corpus"], [asc_nulls_last("source")]
    )
    if isinstance(weights, Mapping):
        weight = coalesce(
            *(when(col("source").eqNullSafe(name), w) for name, w in weights.items()),
            lit(0)
        )
    else:
        weight = array(*map(lit, weights))[
            ((col("position") - 1) % len(weights)).cast("INT")
        ]
    return materialize(numbered.withColumn("weight", weight.cast("DOUBLE")), "sources")


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Each iteration runs one aggregation to compute the words per unit of weight, holding capped sources at their cap.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("DOUBLE"))
            )
        words_per_weight = next_words_per_weight


def _schedule_sources(sources: DataFrame, n_ranges: int) -> DataFrame:
    """Assign each ``slot`` a source ``position`` and a ``block``, which is its rank among that source's slots."""
    n_slots, n_sources = sources.agg(F.sum("n_slots"), F.count("*")).first()
    modulus = max(n_slots or 0, 1)
    step = next(
        step
        for step in count(round(modulus / GOLDEN_RATIO))
        if math.gcd(step, modulus) == 1
    )
    range_width = math.ceil(modulus / n_ranges)

    source_range = _int_div(col("position"), n_sources // n_ranges + 1)
    intervals = with_offsets(
        sources.filter("n_slots > 0"),
        ["corpus"],
        source_range,
        ["position"],
        col("n_slots"),
    )
    low = col("offset")
    high = col("offset") + col("n_slots") - 1
    # Binned range join of points to intervals. Bins are narrow enough to hold few of either on average.
    bin_width = math.ceil(modulus / max(n_ranges, n_sources))
    bins = explode(sequence(_int_div(low, bin_width), _int_div(high, bin_width)))
    intervals = intervals.select(
        "position", low.alias("low"), high.alias("high"), bins.alias("cell")
    )

    point = (col("slot").cast("DECIMAL(19, 0)") * step % modulus).cast("BIGINT")
    points = (
        sources.sparkSession.range(n_slots or 0).toDF("slot").withColumn("point", point)
    )
    slots = points.withColumn("cell", _int_div(col("point"), bin_width)).join(
        intervals, "cell"
    )
    slots = materialize(
        slots.filter("point BETWEEN low AND high").select("slot", "position"),
        "schedule",
    )
    ranked = with_offsets(
        slots, ["position"], _int_div(col("slot"), range_width), ["slot"], lit(1)
    )
    return ranked.withColumnRenamed("offset", "block")


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split documents at block boundaries, repeating each source across epochs until it reaches its target."""
    epochs = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    doc_start = col("epoch") * col("source_size") + col("offset")
    doc_end = least(doc_start + col("size"), F.round("target").cast("BIGINT"))
    blocks = explode(
        sequence(_int_div(doc_start, block_words), _int_div(doc_end - 1, block_words))
    )
    piece_start = greatest(doc_start, col("block") * block_words)
    piece_end = least(doc_end, (col("block") + 1) * block_words)
    return (
        epochs.filter(doc_start < doc_end)
        .withColumn("block", blocks)
        .select(
            "position",
            "block",
            "doc_id",
            "epoch",
            (piece_start - doc_start).alias("start"),
            (piece_end - piece_start).alias("length"),
        )
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
