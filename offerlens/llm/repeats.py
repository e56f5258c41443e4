"""Joins hashed runs of words to their first occurrence, which is linear however many documents share a run.

A corpus has several occurrences for every ten words, so they never become rows. They are numpy records, which are
shuffled in packed blocks and stored in one row per document.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, size

from offerlens.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    parent_indices,
    concat_ranges,
    to_binary,
)
from offerlens.llm.tasks import (
    Columns,
    RecordExtractor,
    map_batches,
    map_record_chunks,
    map_groups,
    run_bounds,
)
from offerlens.llm.words import Words, hash_ngrams
from offerlens.session import get_shuffle_partitions
from offerlens.sources.workspace import materialize, release_shuffles

# So many occurrences leave a task together, as a lot, and about as many meet in a bucket.
LOT_ROWS = BUCKET_ROWS = 500_000
# Places overlap, so each adds few runs. This only sizes the buckets.
RUNS_PER_PLACE = 8

PASSAGE_SCHEMA = (
    "doc_id BIGINT, start INT, end INT, source_doc_id BIGINT, source_start INT, source_end INT, "
    "n_words INT, n_edits INT"
)


@dataclass(frozen=True)
class OccurrenceLayout:
    """The integer ``fields`` that an occurrence has after its ``seed``, ``doc_id`` and ``word``.

    A seed's first occurrence is the least by the ``source`` fields, and hands those on to all occurrences.
    """

    fields: tuple[str, ...]
    source: tuple[str, ...]

    @property
    def plain(self) -> np.dtype:
        """The type of an occurrence. Its seed and ids have 64 bits, and all else has 32."""
        names = "doc_id", "word", *self.fields
        return np.dtype(
            [
                ("seed", "i8"),
                *((name, "i8" if name.endswith("_id") else "i4") for name in names),
            ]
        )

    @property
    def sourced(self) -> np.dtype:
        """The type of an occurrence with its ``source``."""
        plain = self.plain
        return np.dtype(
            [*plain.descr, ("source", [(name, plain[name]) for name in self.source])]
        )

    def records(self, *columns: np.ndarray) -> np.ndarray:
        """Occurrences from their columns, in order."""
        return np.asarray(np.rec.fromarrays(columns, dtype=self.plain)).view(self.plain)

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The occurrences in some rows of ``with_sources``, and the number of each one's row."""
        records, bounds = from_binary(batch["occurrences"], self.sourced)
        return records, parent_indices(bounds)


_RUN_LAYOUT = OccurrenceLayout(
    ("start", "end"), source=("doc_id", "word", "start", "end")
)


def find_repeated_seeds(
    rows: DataFrame,
    seeds_of: RecordExtractor,
    layout: OccurrenceLayout,
    n_seeds: int,
    wanted: Callable | None = None,
) -> DataFrame:
    """Each document's ``n_occurrences`` and packed ``occurrences`` of the seeds that repeat, in order of their words.

    ``seeds_of`` gives the occurrences in a batch of the rows, which are one per document. ``n_seeds`` is an estimate
    of their number, to size the buckets in which they meet. ``wanted`` may choose seeds by their first occurrences.

    A lot sends only its own first occurrence of a seed to the seed's bucket. The answer comes back to the lot, where
    the followers take their source from it, so a hot seed fills no task.
    """
    release_shuffles(rows.sparkSession)
    n_buckets = max(get_shuffle_partitions(rows.sparkSession), n_seeds // BUCKET_ROWS)
    block = "bucket BIGINT, lot BIGINT, block BINARY"
    dealt = map_record_chunks(
        rows,
        seeds_of,
        LOT_ROWS,
        partial(_split_into_buckets, layout, n_buckets),
        f"{block}, n_leaders INT",
    )
    answers = map_groups(
        dealt, ["bucket"], [], partial(_resolve_bucket_sources, layout, wanted), block
    )
    schema = "doc_id BIGINT, n_occurrences INT, occurrences BINARY"
    found = materialize(
        map_groups(answers, ["lot"], [], partial(_group_by_document, layout), schema),
        "repeated-seeds",
    )
    release_shuffles(rows.sparkSession)
    return found


def _split_into_buckets(
    layout: OccurrenceLayout, n_buckets: int, lot: np.ndarray
) -> Columns:
    """A block for each bucket, which begins with the leaders: the occurrences that have followers in this lot.

    The followers make one more block, of a negative bucket. A lot is named after its first document.
    """
    repeated, firsts = _find_duplicate_seeds(lot, layout.source)
    keys = (
        2
        * (mix64(lot["seed"]) % n_buckets).astype(np.min_scalar_type(2 * n_buckets + 1))
        + 1
    )
    keys[repeated] = np.where(repeated == firsts, keys[repeated] - 1, 2 * n_buckets + 1)
    order = np.argsort(keys, kind="stable")
    buckets = keys[order] // 2
    leads = keys[order] % 2 == 0
    bounds = run_bounds(buckets)
    name = lot["doc_id"][:1]
    buckets = buckets[bounds[:-1]].astype(np.int64)
    buckets[buckets == n_buckets] = -1 - int(mix64(name)[0]) % n_buckets
    n_leaders = np.add.reduceat(leads, bounds[:-1], dtype=np.int32)
    return (
        buckets,
        np.repeat(name, len(buckets)),
        _pack(lot.take(order), bounds),
        n_leaders,
    )


def _resolve_bucket_sources(
    layout: OccurrenceLayout, wanted: Callable | None, bucket: pa.RecordBatch
) -> Columns:
    """A block for each lot, with its occurrences of repeated seeds and their sources. Followers pass through."""
    if bucket["bucket"][0].as_py() < 0:
        return bucket["bucket"], bucket["lot"], bucket["block"].cast(pa.large_binary())
    records, bounds = _unpack(bucket["block"], layout.plain)
    repeated, heads = _find_duplicate_seeds(records, layout.source)
    firsts = np.full(len(records), -1)
    leaders = concat_ranges(bounds[:-1], bucket["n_leaders"].to_numpy())
    firsts[leaders] = leaders
    firsts[repeated] = heads
    kept = np.flatnonzero(firsts >= 0)
    if wanted:
        kept = kept[wanted(records)[firsts[kept]]]
    bounds = np.searchsorted(kept, bounds)
    answered = np.flatnonzero(np.diff(bounds))
    blocks = _pack(
        _attach_sources(layout, records.take(kept), records.take(firsts[kept])),
        np.unique(bounds),
    )
    return bucket["bucket"].take(answered), bucket["lot"].take(answered), blocks


def _group_by_document(layout: OccurrenceLayout, lot: pa.RecordBatch) -> Columns:
    follows = lot["bucket"].to_numpy() < 0
    answers, _ = _unpack(lot["block"].filter(~follows), layout.sourced)
    followers, _ = _unpack(lot["block"].filter(follows), layout.plain)
    by_seed = np.argsort(answers["seed"])
    seeds = answers["seed"][by_seed]
    places = np.searchsorted(seeds, followers["seed"])
    led = np.flatnonzero(places < len(seeds))
    led = led[seeds[places[led]] == followers["seed"][led]]
    followers = _attach_sources(
        layout, followers.take(led), answers.take(by_seed[places[led]])["source"]
    )

    records = np.concatenate([answers, followers])
    doc_ids, doc_nos, counts = np.unique(
        records["doc_id"], return_inverse=True, return_counts=True
    )
    records = records.take(np.argsort((doc_nos << 32) + records["word"]))
    return doc_ids, counts, to_binary(records, lengths_to_offsets(counts))


def _find_duplicate_seeds(
    records: np.ndarray, fields: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the occurrences that share their seed with another, and for each that of the least by fields."""
    seeds = records["seed"].copy()
    order = np.argsort(seeds)
    counts = np.diff(run_bounds(seeds[order]))
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    least, bounds = order, lengths_to_offsets(counts)
    for name in fields:
        if len(least) > len(counts):
            values = records[name][least]
            ties = np.flatnonzero(
                values
                == np.repeat(np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds))
            )
            least = least[ties]
            bounds = np.searchsorted(ties, bounds)
    return order, np.repeat(least[bounds[:-1]], counts)


def _attach_sources(
    layout: OccurrenceLayout, records: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    both = np.empty(
        len(records), [("own", layout.plain), ("source", layout.sourced["source"])]
    )
    both["own"], both["source"] = records, sources[list(layout.source)]
    return both.view(layout.sourced)


def _pack(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A block for each list of records, with bytes of equal rank together so that it compresses well."""
    width = records.itemsize
    table = records.view(np.uint8).reshape(-1, width)
    data = np.empty(records.nbytes, np.uint8)
    for start, end in pairwise(bounds.tolist()):
        data[start * width : end * width].reshape(width, -1)[:] = table[start:end].T
    return to_binary(data, bounds * width)


def _unpack(blocks: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The records of the blocks, end to end, and their bounds."""
    (data, bounds), width = from_binary(blocks), dtype.itemsize
    table = np.empty((len(data) // width, width), np.uint8)
    for start, end in pairwise(bounds.tolist()):
        table[start // width : end // width] = data[start:end].reshape(width, -1).T
    return table.ravel().view(dtype), bounds // width


def find_duplicate_passages(
    texts: DataFrame, places: DataFrame, min_words: int
) -> DataFrame:
    """The passages made of equal runs of ``min_words``, among all runs that start in the ``places``.

    These are a list for each ``doc_id``, of ranges of word numbers from ``first`` to ``last``. The columns of the
    result are those of ``find_passages``.
    """
    wanted = materialize(places, "run-places")
    n_places = wanted.agg(F.sum(size("places"))).first()[0] or 0
    # The places grow with the corpus, so they are never broadcast, however well they compress.
    wanted = wanted.hint("merge").join(texts, "doc_id")
    runs = find_repeated_seeds(
        wanted,
        partial(_build_ngram_records, min_words),
        _RUN_LAYOUT,
        n_places * RUNS_PER_PLACE,
    )
    chains = map_batches(
        runs,
        partial(_merge_consecutive_ngrams, min_words),
        f"{PASSAGE_SCHEMA}, word INT",
    )

    # Periodic text gives a passage at every word. Of those that start close together, two cover all the others.
    word = col("word")
    close = Window.partitionBy("doc_id", floor(word / min_words))
    needed = (word == F.min(word).over(close)) | (
        col("end") == F.max("end").over(close)
    )
    return chains.withColumn("needed", needed).filter("needed").drop("word", "needed")


def _build_ngram_records(n_words: int, batch: pa.RecordBatch) -> np.ndarray:
    words = Words.of(batch["text"])
    places = batch["places"].flatten()
    rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
    firsts = np.maximum(places.field("first").to_numpy(), 0)
    lasts = np.minimum(
        places.field("last").to_numpy(), np.diff(words.bounds)[rows] - n_words
    )
    chosen = np.flatnonzero(
        np.bincount(
            concat_ranges(
                words.bounds[rows] + firsts, np.maximum(lasts - firsts + 1, 0)
            )
        )
    )
    text_nos = parent_indices(words.bounds)[chosen]
    return _RUN_LAYOUT.records(
        hash_ngrams(words.hashes(), words.bounds, n_words)[chosen].view(np.int64),
        batch["doc_id"].to_numpy()[text_nos],
        chosen - words.bounds[text_nos],
        words.code_points(words.starts[chosen], text_nos),
        words.code_points(words.ends[chosen + n_words - 1], text_nos),
    )


def _merge_consecutive_ngrams(n_words: int, batch: pa.RecordBatch) -> Columns:
    """A passage and its first word for each series of runs that advance word by word in a text and in its source."""
    runs, _ = _RUN_LAYOUT.read(batch)
    runs = runs.compress(runs["source"]["doc_id"] != runs["doc_id"])
    source = runs["source"]
    numbers = np.arange(len(runs))
    bounds = run_bounds(
        runs["doc_id"],
        source["doc_id"],
        runs["word"] - numbers,
        source["word"] - numbers,
    )
    first = runs.take(bounds[:-1])
    last = runs.take(bounds[1:] - 1)
    return (
        first["doc_id"],
        first["start"],
        last["end"],
        first["source"]["doc_id"],
        first["source"]["start"],
        last["source"]["end"],
        last["word"] - first["word"] + n_words,
        np.zeros(len(first), np.int32),
        first["word"],
    )
