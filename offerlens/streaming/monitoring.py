"""Tables updated incrementally from a stream of curated rows: skill demand, online spells and search alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    col,
    date_from_unix_date,
    explode,
    flatten,
    lit,
    sequence,
    unix_date,
)

from offerlens.functions.labels import is_new
from offerlens.functions.skills import skill_set
from offerlens.operators import spells
from offerlens.operators.saved_searches import SavedSearches
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, POSTING_KEY
from offerlens.sources.versions import VERSION_COLUMN
from offerlens.sources.workspace import materialize
from offerlens.streaming.journal import Journal
from offerlens.streaming.runner import StreamingJob, update_running_totals
from offerlens.streaming.state import deduplicate_stream, detect_new_versions


class SkillDemand(StreamingJob):
    """Counts the distinct postings per skill that were published in each rolling window of days.

    The state holds each posting's few versions (distinct pairs of publication date and skills) rather than an
    entry per posting, skill and window. A new version increments only the windows no earlier version covered.
    """

    input_columns = (*POSTING_KEY, "date_publication", "skills_nlp")

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7):
        super().__init__(spark, folder)
        self._window_days = window_days
        self._totals = self.versions(
            "demand", "window_end DATE, skill STRING, n_postings BIGINT"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        dated_postings = source.filter(col("date_publication").isNotNull())
        postings = detect_new_versions(
            dated_postings.select(
                *POSTING_KEY, "date_publication", skill_set().alias("skills")
            ),
            POSTING_SORT_KEY,
        )
        skills = postings.withColumn(
            "skill", explode(array_distinct(flatten("new.skills")))
        )
        new_window_ends = array_except(
            self._window_ends("new"), self._window_ends("earlier")
        )
        return skills.withColumn("day_no", explode(new_window_ends)).select(
            date_from_unix_date("day_no").alias("window_end"),
            "skill",
            lit(1).alias("n_postings"),
        )

    def _window_ends(self, versions_column: str) -> Column:
        """Return the end dates, in epoch days, of the windows in which these versions count towards the row's ``skill``."""

        def get_end_days(version: Column) -> Column:
            publication_day = unix_date(version["date_publication"])
            return sequence(publication_day, publication_day + self._window_days - 1)

        versions_with_skill = F.filter(
            versions_column,
            lambda version: array_contains(version["skills"], col("skill")),
        )
        return flatten(F.transform(versions_with_skill, get_end_days))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        update_running_totals(self._totals, batch_df, ["window_end", "skill"], batch_id)

    def read(self) -> DataFrame:
        return self._totals.latest()


class OnlineSpells(StreamingJob):
    """Tracks the continuous periods (spells) during which each vacancy is online.

    Posting intervals are partitioned by their spell's end date. An observation cannot change a spell that ended
    well before it, so an on-time batch reads only open spells and a late batch looks back only as far as needed.
    """

    input_columns = ("dedup_key", *POSTING_KEY, PARTITION_COLUMN)
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_days: int = spells.MAX_GAP_DAYS
    ):
        super().__init__(spark, folder)
        self._max_gap_days = max_gap_days
        self._stints = Journal(
            spark, self.path("stints"), "last_day", spells.INTERVAL_SCHEMA
        )
        self._revisions = self.versions("spells", spells.SPELL_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        return spells.to_posting_intervals(source)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        [(earliest_day,)] = batch_df.agg(F.min("first_day")).collect()
        if earliest_day is None:
            return
        existing_intervals = self._stints.read_since(
            earliest_day - timedelta(days=self._max_gap_days), before_batch=batch_id
        )
        days = self._stints.record(
            spells.merge_posting_intervals(
                batch_df, existing_intervals, self._max_gap_days
            ),
            batch_id,
        )
        self._revisions.write(
            spells.aggregate_spells(self._stints.read_batch(days, batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        return spells.drop_superseded_spells(self._revisions.log().drop(VERSION_COLUMN))


class SearchAlerts(StreamingJob):
    """Appends exactly one alert per saved search and newly published vacancy that matches it."""

    input_columns = (
        PARTITION_COLUMN,
        *POSTING_KEY,
        "dedup_key",
        "titre",
        "ville",
        "region",
        "type_contrat",
        "experience_annees",
        "date_publication",
    )

    def __init__(self, spark: SparkSession, folder: str, searches: SavedSearches):
        super().__init__(spark, folder)
        self._searches = searches
        self._alerts = self.versions(
            "alerts",
            f"search_id BIGINT, dedup_key STRING, source STRING, job_id STRING, {PARTITION_COLUMN} DATE",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        alert_keys = ["set_id", "dedup_key"]
        matches = self._searches.matching_sets(source.filter(is_new()))
        return deduplicate_stream(
            matches.select(*alert_keys, *POSTING_KEY, PARTITION_COLUMN), alert_keys
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.write(
            self._searches.each_search(materialize(batch_df, "alerted-sets")), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.log().drop(VERSION_COLUMN)
