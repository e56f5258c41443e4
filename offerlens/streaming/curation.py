"""Streaming curation of raw offers and incremental matching of offers across the two feeds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    datediff,
    exists,
    explode,
    lit,
    struct,
    when,
)

from offerlens.feeds import FT, WTTJ, Feed
from offerlens.functions.skills import tag_skills
from offerlens.functions.text import is_blank
from offerlens.operators.curation import (
    OffersByFeed,
    feed_priority,
    select_offer_identifiers,
    union_sources,
)
from offerlens.operators.groups import salted_join, block_join, stack
from offerlens.schemas import (
    POSTING_SORT_KEY,
    PARTITION_COLUMN,
    JOB_SCHEMA,
    JOB_FIELDS,
    POSTING_KEY,
)
from offerlens.sources.versions import VERSION_COLUMN
from offerlens.sources.workspace import materialize
from offerlens.streaming.deltas import DeltaTable
from offerlens.streaming.journal import BATCH_COLUMN, Journal
from offerlens.streaming.runner import StreamingJob
from offerlens.vocabulary import SKILL_TERMS


class Curation(StreamingJob):
    """Upserts offers into ``<folder>/jobs``, tagging and writing only those that are new or outrank the stored row."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, terms: Sequence[str] = SKILL_TERMS
    ):
        super().__init__(spark, folder)
        self._tags = tag_skills(col("description_full"), terms)
        self._jobs = DeltaTable(
            spark,
            self.path("jobs"),
            PARTITION_COLUMN,
            JOB_SCHEMA,
            ["dedup_key", PARTITION_COLUMN],
            [feed_priority(), "job_id"],
        )

    def transform(self, source: OffersByFeed) -> DataFrame:
        return union_sources(source)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._jobs.upsert(
            batch_df,
            batch_id,
            finish=lambda df: df.withColumn("skills_nlp", self._tags),
        )

    def read(self) -> DataFrame:
        return self._jobs.read().select(*JOB_FIELDS)


class CrossFeedMatches(StreamingJob):
    """Matches FT and WTTJ offers that share a dedup key and were seen at most ``max_gap_days`` apart.

    Each batch reads only the journal partitions near its own dates and builds only pairs involving its own offers.
    New pairs are appended to a log. A pair that recurs after a gap is logged again and deduplicated on read.

    Every matching pair is part of the output, so a hot key cannot be pre-aggregated. Its offers are instead
    split into blocks that are joined in parallel.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap_days: int = 1,
        offers_per_tile: int = 1_000,
    ):
        super().__init__(spark, folder)
        self._max_gap_days = max_gap_days
        self._offers_per_tile = offers_per_tile
        self._sightings = Journal(
            spark,
            self.path("sightings"),
            PARTITION_COLUMN,
            f"dedup_key STRING, source STRING, job_id STRING, {PARTITION_COLUMN} DATE",
        )
        self._matches = self.versions(
            "matches", "dedup_key STRING, ft_id STRING, wttj_id STRING"
        )

    @staticmethod
    def input_columns(feed: Feed) -> tuple[str, ...]:
        """Return the offer columns that the job reads from a feed."""
        return (
            "run_date",
            feed.id_field,
            feed.title_field,
            feed.company_field,
            feed.place_field,
        )

    def transform(self, source: OffersByFeed) -> DataFrame:
        offers = stack(
            select_offer_identifiers(raw, feed) for feed, raw in source.items()
        )
        valid_offers = offers.filter(
            ~is_blank(col("titre")) & ~is_blank(col("entreprise"))
        )
        return valid_offers.select("dedup_key", *POSTING_KEY, PARTITION_COLUMN)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        day_offsets = range(-self._max_gap_days, self._max_gap_days + 1)
        candidate_days = {
            day + timedelta(days=offset)
            for day in self._sightings.record(batch_df, batch_id)
            for offset in day_offsets
        }
        pairs = self._pair_up(self._sightings.read(candidate_days), batch_id)
        new_pairs = pairs.filter(
            self._are_close("days") & ~self._are_close("days_before")
        )
        self._matches.write(new_pairs.select("dedup_key", "ft_id", "wttj_id"), batch_id)

    def read(self) -> DataFrame:
        return self._matches.log().drop(VERSION_COLUMN).distinct()

    def _pair_up(self, observations: DataFrame, batch_id: int) -> DataFrame:
        """Join FT and WTTJ offers on dedup key where either is in the batch, with a struct of dates named after each feed."""
        key_stats = observations.groupBy("dedup_key").agg(
            count("*").alias("count"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        batch_keys = key_stats.filter(col(BATCH_COLUMN) == batch_id).select("dedup_key")
        days_before = collect_set(
            when(col(BATCH_COLUMN) < batch_id, col(PARTITION_COLUMN))
        )
        offers = (
            salted_join(observations, batch_keys, ["dedup_key"], counts=key_stats)
            .groupBy(*POSTING_SORT_KEY, "dedup_key")
            .agg(
                struct(
                    collect_set(PARTITION_COLUMN).alias("days"),
                    days_before.alias("days_before"),
                ).alias("seen"),
                (F.max(BATCH_COLUMN) == batch_id).alias("is_new"),
            )
        )
        offers, is_new, join_keys = (
            materialize(offers, "touched-offers"),
            col("is_new"),
            ["dedup_key", "ft_is_new"],
        )

        def build_join_side(feed: Feed, ft_is_new: Column) -> DataFrame:
            feed_offers = offers.filter(col("source") == feed.source)
            return feed_offers.select("dedup_key", ft_is_new, "job_id", "seen").toDF(
                *join_keys, f"{feed.name}_id", feed.name
            )

        # New WTTJ offers join both existing and new FT offers; existing WTTJ offers join only new FT offers.
        target_ft_is_new = explode(array_distinct(array(lit(True), ~is_new)))
        return block_join(
            build_join_side(FT, is_new),
            build_join_side(WTTJ, target_ft_is_new),
            join_keys,
            self._offers_per_tile,
        )

    def _are_close(self, days_field: str) -> Column:
        """Check whether any date of the FT offer is within ``max_gap_days`` of a date of the WTTJ offer."""

        def is_near_wttj_day(ft_day: Column) -> Column:
            return exists(
                col(WTTJ.name)[days_field],
                lambda wttj_day: F.abs(datediff(ft_day, wttj_day))
                <= self._max_gap_days,
            )

        return exists(col(FT.name)[days_field], is_near_wttj_day)
