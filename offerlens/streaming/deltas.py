"""A merge-on-read table holding the top-ranked row per key, where each batch appends only its changes."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from offerlens.operators.groups import SortOrder, first_per_key
from offerlens.sources.days import collect_distinct_days
from offerlens.sources.workspace import materialize
from offerlens.streaming.journal import BATCH_COLUMN, Journal


class DeltaTable:
    """A date-partitioned change log. An entry's ``retires`` is the ID of the batch whose row for that key it supersedes.

    Stored rows are immutable, and a batch reads only the key and sort columns of the partitions it affects.
    Readers exclude superseded rows with an anti-join against the few entries that have ``retires`` set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day: str,
        schema: str,
        keys: Sequence[str],
        order: SortOrder,
    ):
        self._journal = Journal(
            spark, folder, day, f"{schema}, retires BIGINT, is_withdrawal BOOLEAN"
        )
        self._day = day
        self._keys = list(keys)
        self._order = order

    def read(
        self, days: Iterable[date] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Return the current rows for the given days (all by default), each with the ``batch`` that wrote it."""
        entries = self._journal.read(days)
        if before_batch is not None:
            entries = entries.filter(col(BATCH_COLUMN) < before_batch)
        superseded = entries.filter(isnotnull("retires")).select(
            *self._keys, col("retires").alias(BATCH_COLUMN)
        )
        rows = entries.filter("NOT is_withdrawal").drop("retires", "is_withdrawal")
        return rows.join(superseded, superseded.columns, "left_anti").select(
            *rows.columns
        )

    def upsert(
        self,
        candidates: DataFrame,
        batch_id: int,
        deletes: DataFrame | None = None,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Tombstone ``deletes`` (rows from ``read``) and write the candidates that are new or outrank the remaining rows.

        ``finish`` adds expensive columns and runs only on the upserted rows. Retrying a batch is idempotent.
        """
        top_candidates = materialize(
            first_per_key(candidates, self._keys, self._order), "batch-winners"
        )
        existing = self.read(collect_distinct_days(top_candidates, self._day), batch_id)
        deletes = existing.limit(0) if deletes is None else deletes
        deletes = deletes.select(*self._keys, col(BATCH_COLUMN).alias("retires"))

        rank = struct(*self._order)
        remaining = existing.join(deletes, self._keys, "left_anti")
        remaining = remaining.select(
            *self._keys, rank.alias("held_rank"), col(BATCH_COLUMN).alias("retires")
        )
        upserts = top_candidates.join(remaining, self._keys, "left").filter(
            isnull("retires") | (rank < col("held_rank"))
        )
        new_entries = finish(upserts.drop("held_rank")).withColumn(
            "is_withdrawal", lit(False)
        )
        self._journal.record(
            new_entries.unionByName(
                deletes.withColumn("is_withdrawal", lit(True)), True
            ),
            batch_id,
        )
