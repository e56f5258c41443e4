"""Change tracking for postings across daily snapshots.

A posting has at most one row per run date, so per-posting window partitions are bounded by the number of run dates.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from offerlens.functions.labels import age_days, role_class
from offerlens.functions.skills import skill_set
from offerlens.operators.postings import get_latest_postings
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, POSTING_KEY
from offerlens.vocabulary import ROLE_RULES, RoleRule

# A change in any of these columns counts as an edit.
TRACKED_COLUMNS = (
    "titre",
    "entreprise",
    "ville",
    "type_contrat",
    "remote",
    "salaire_min",
    "salaire_max",
)


def _posting_history_window() -> WindowSpec:
    return Window.partitionBy(*POSTING_SORT_KEY).orderBy(PARTITION_COLUMN)


def posting_versions(jobs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the tracked columns. Absence from a snapshot does not start a new version."""
    window = _posting_history_window()
    tracked_values = struct(*TRACKED_COLUMNS)
    snapshots = jobs.select(
        *POSTING_KEY,
        PARTITION_COLUMN,
        *TRACKED_COLUMNS,
        (~tracked_values.eqNullSafe(lag(tracked_values).over(window))).alias(
            "starts_version"
        ),
        lag(PARTITION_COLUMN).over(window).alias("day_before"),
        F.max(PARTITION_COLUMN)
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("final_day"),
    )
    return snapshots.filter("starts_version").select(
        *POSTING_KEY,
        row_number().over(window).alias("version_no"),
        col(PARTITION_COLUMN).alias("valid_from"),
        coalesce(lead("day_before").over(window), "final_day").alias("last_seen"),
        lead(PARTITION_COLUMN).over(window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )


def _build_run_calendar(jobs: DataFrame) -> DataFrame:
    """Return each run date with the previous and next run dates. One row per date, so it is safe to broadcast."""
    run_dates = (
        jobs.select(PARTITION_COLUMN)
        .distinct()
        .agg(sort_array(collect_list(PARTITION_COLUMN)).alias("days"))
    )
    return run_dates.select(
        "days", posexplode("days").alias("place", PARTITION_COLUMN)
    ).select(
        PARTITION_COLUMN,
        get("days", col("place") - 1).alias("run_before"),
        get("days", col("place") + 1).alias("run_after"),
    )


def daily_changes(jobs: DataFrame) -> DataFrame:
    """Compare each run with the previous one and label changed postings ``new``, ``back``, ``edited`` or ``gone``."""
    window = _posting_history_window()
    column_diffs = [
        when(~col(name).eqNullSafe(lag(name).over(window)), name)
        for name in TRACKED_COLUMNS
    ]
    snapshots = jobs.select(
        *POSTING_KEY,
        PARTITION_COLUMN,
        lag(PARTITION_COLUMN).over(window).alias("seen_before"),
        lead(PARTITION_COLUMN).over(window).alias("seen_after"),
        concat_ws(",", *column_diffs).alias("differing"),
    ).join(broadcast(_build_run_calendar(jobs)), PARTITION_COLUMN)

    def build_event(
        date_col: str, previous_date_col: str, change_type: str, changed_columns: Column
    ) -> Column:
        return struct(
            col(date_col).alias(PARTITION_COLUMN),
            col(previous_date_col).alias("previous_day"),
            lit(change_type).alias("kind"),
            changed_columns.alias("changed_columns"),
        )

    upsert_event = (
        when(
            col("seen_before").isNull(),
            build_event(PARTITION_COLUMN, "run_before", "new", lit("")),
        )
        .when(
            col("seen_before") < col("run_before"),
            build_event(PARTITION_COLUMN, "run_before", "back", lit("")),
        )
        .when(
            col("differing") != "",
            build_event(PARTITION_COLUMN, "run_before", "edited", col("differing")),
        )
    )
    delete_event = when(
        ~col("seen_after").eqNullSafe(col("run_after")),
        build_event("run_after", PARTITION_COLUMN, "gone", lit("")),
    )
    changes = snapshots.select(*POSTING_KEY, inline(array(upsert_event, delete_event)))
    return changes.filter(col("previous_day").isNotNull()).select(
        PARTITION_COLUMN, *POSTING_KEY, "previous_day", "kind", "changed_columns"
    )


def posting_survival(
    jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days online for each role.

    Postings present on the first run date are excluded because their start date is unknown. Those present on
    the last run date are still open (right-censored).
    """
    date_range = jobs.agg(
        struct(
            F.min(PARTITION_COLUMN).alias("first"),
            F.max(PARTITION_COLUMN).alias("last"),
        )
    ).scalar()
    postings = get_latest_postings(
        jobs, "titre", PARTITION_COLUMN, first_seen=F.min(PARTITION_COLUMN)
    ).withColumn("span", date_range)
    is_open = col(PARTITION_COLUMN) == col("span.last")
    duration_counts = (
        postings.filter(col("first_seen") > col("span.first"))
        .groupBy(
            role_class(rules).alias("role_class"),
            (datediff(PARTITION_COLUMN, "first_seen") + 1).alias("days_online"),
        )
        .agg(count_if(~is_open).alias("n_closed"), count_if(is_open).alias("n_open"))
    )
    role_window = Window.partitionBy("role_class")
    at_risk = F.sum(col("n_closed") + col("n_open")).over(
        role_window.orderBy(desc("days_online"))
    )
    curve = duration_counts.select(
        "role_class", "days_online", at_risk.alias("n_at_risk"), "n_closed", "n_open"
    )
    conditional_survival = 1 - col("n_closed") / col("n_at_risk")
    return curve.withColumn(
        "survival",
        product(conditional_survival).over(role_window.orderBy("days_online")),
    )


def collection_lag(jobs: DataFrame) -> DataFrame:
    """Compute the distribution of days between publication and first collection for each feed.

    ``share_within`` is the cumulative share collected within that lag. A posting with a lag over two days is
    never displayed as new. Postings with no publication date are excluded, as are those from the first run
    date, which may predate the start of collection.
    """
    postings = jobs.groupBy(*POSTING_SORT_KEY).agg(
        F.min(PARTITION_COLUMN).alias("first_seen"),
        min_by(age_days(), PARTITION_COLUMN).alias("lag_days"),
    )
    is_measurable = (
        col("first_seen") > jobs.agg(F.min(PARTITION_COLUMN)).scalar()
    ) & col("lag_days").isNotNull()
    lag_counts = (
        postings.filter(is_measurable)
        .groupBy("source", "lag_days")
        .agg(count("*").alias("n_postings"))
    )
    feed_window = Window.partitionBy("source")
    total = F.sum("n_postings")
    return lag_counts.withColumn(
        "share_within",
        total.over(feed_window.orderBy("lag_days")) / total.over(feed_window),
    )


def reposted_offers(jobs: DataFrame) -> DataFrame:
    """Find vacancies posted under multiple ids or in both feeds, with first and last seen dates and salary change."""
    sort_cols = [PARTITION_COLUMN, *POSTING_KEY]
    postings = jobs.groupBy("dedup_key", *POSTING_KEY).agg(
        F.min(struct(*sort_cols, "salaire_min")).alias("first"),
        F.max(struct(*sort_cols, "salaire_min", "titre", "entreprise")).alias("last"),
    )
    vacancies = postings.groupBy("dedup_key").agg(
        count("*").alias("n_postings"),
        size(collect_set("source")).alias("n_sources"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return vacancies.filter(col("n_postings") > 1).select(
        "dedup_key",
        "n_postings",
        "n_sources",
        col("first")[PARTITION_COLUMN].alias("first_seen"),
        col("last")[PARTITION_COLUMN].alias("last_seen"),
        col("first.job_id").alias("first_job_id"),
        col("last.job_id").alias("last_job_id"),
        "last.titre",
        "last.entreprise",
        (col("last.salaire_min").cast("BIGINT") - col("first.salaire_min")).alias(
            "salary_change"
        ),
    )


def detect_tag_changes(retagged_df: DataFrame) -> DataFrame:
    """Return the rows whose tag set differs from ``previous_skills``, with the added and removed tags."""
    row_key = [PARTITION_COLUMN, *POSTING_KEY]
    comparison = retagged_df.select(
        *row_key, col("previous_skills").alias("old"), skill_set().alias("new")
    )
    return comparison.filter(col("old") != col("new")).select(
        *row_key,
        array_join(array_except("new", "old"), ",").alias("added"),
        array_join(array_except("old", "new"), ",").alias("removed"),
        size("new").alias("n_skills"),
    )
