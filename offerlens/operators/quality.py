"""Data quality checks on offers in the common schema."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from offerlens.feeds import FT, WTTJ
from offerlens.functions.labels import CONTRACT_LABELS, has_plausible_salary
from offerlens.functions.text import (
    extract_city_name,
    is_blank,
    is_non_empty,
    normalize_text,
)
from offerlens.operators.curation import (
    OffersByFeed,
    feed_priority,
    normalize_offers,
    with_skills,
)
from offerlens.operators.groups import stack
from offerlens.schemas import PARTITION_COLUMN, JOB_FIELDS, POSTING_KEY
from offerlens.vocabulary import SKILL_TERMS

# All columns except the key and partition columns.
DESCRIPTIVE_FIELDS = tuple(
    name
    for name in JOB_FIELDS
    if name not in (PARTITION_COLUMN, *POSTING_KEY, "dedup_key")
)


def is_populated(name: str, get_field: Callable[[str], Column] = col) -> Column:
    """Return true unless the curated column is null, a blank string or an empty array."""
    value = get_field(name)
    blank_checks = {"STRING": is_blank(value), "ARRAY<STRING>": size(value) == 0}
    return value.isNotNull() & ~blank_checks.get(JOB_FIELDS[name], lit(False))


def validate_raw_offers(offers: OffersByFeed) -> DataFrame:
    """Return one row per offer, day and violated ``rule``, flagging data that curation would silently lose or distort."""
    validation_cols = {
        FT: {
            "states_salary": is_non_empty(col("salaire.libelle")),
            "currency": lit("EUR"),
        },
        WTTJ: {
            "states_salary": col("salary_minimum").isNotNull(),
            "currency": col("salary_currency"),
        },
    }
    rules = {
        "no_title": ~is_populated("titre"),
        "no_company": ~is_populated("entreprise"),
        "no_city": ~is_populated("ville"),
        "no_date": col("date_publication").isNull(),
        "unread_salary": col("states_salary") & col("salaire_min").isNull(),
        "inverted_salary": col("salaire_max") < col("salaire_min"),
        "implausible_salary": ~has_plausible_salary(),
        "foreign_currency": col("currency") != "EUR",
        "unknown_contract": ~col("type_contrat").isin(CONTRACT_LABELS),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        stack(
            normalize_offers(raw, feed, **validation_cols[feed])
            for feed, raw in offers.items()
        )
        .select(
            "source",
            col(PARTITION_COLUMN).alias("run_date"),
            "job_id",
            explode(violations).alias("rule"),
        )
        .filter(col("rule").isNotNull())
        .distinct()
    )


def feed_overlap(jobs: DataFrame) -> DataFrame:
    """Count the vacancies found in one or both feeds per day, before deduplication.

    'strict' matching compares cities the same way as the dedup key. 'loose' matching first strips FT's
    department prefix and district suffix, which shows how many cross-feed duplicates the key misses.
    """
    match_cols = ("titre", "entreprise", "ville")
    for name in match_cols:
        jobs = jobs.filter(is_populated(name))
    normalized = jobs.select(
        PARTITION_COLUMN,
        "source",
        *(normalize_text(col(name)).alias(name) for name in match_cols)
    )
    cities = create_map(
        lit("strict"), col("ville"), lit("loose"), extract_city_name(col("ville"))
    )
    vacancies = (
        normalized.select("*", explode(cities).alias("matching", "city"))
        .groupBy(
            col(PARTITION_COLUMN).alias("run_date"),
            "matching",
            "titre",
            "entreprise",
            "city",
        )
        .agg(
            *(
                bool_or(col("source") == feed.source).alias(feed.name)
                for feed in (FT, WTTJ)
            )
        )
    )
    in_ft, in_wttj = col(FT.name), col(WTTJ.name)
    return vacancies.groupBy("run_date", "matching").agg(
        count_if(~in_wttj).alias("ft_only"),
        count_if(~in_ft).alias("wttj_only"),
        count_if(in_ft & in_wttj).alias("in_both"),
        (count_if(in_ft & in_wttj) / count("*")).alias("overlap"),
    )


def field_completeness(jobs: DataFrame) -> DataFrame:
    """Count null and blank curated values per day, feed and descriptive column in a single pass."""

    def count_missing(name: str) -> Column:
        return struct(
            lit(name).alias("field"),
            count_if(col(name).isNull()).alias("n_null"),
            count_if(col(name).isNotNull() & ~is_populated(name)).alias("n_blank"),
        )

    missing_counts = array(*map(count_missing, DESCRIPTIVE_FIELDS)).alias("gaps")
    daily_stats = jobs.groupBy(PARTITION_COLUMN, "source").agg(
        count("*").alias("n_rows"), missing_counts
    )
    fill_rate = (col("n_rows") - col("n_null") - col("n_blank")) / col("n_rows")
    return daily_stats.select("*", inline("gaps")).select(
        PARTITION_COLUMN,
        "source",
        "field",
        "n_rows",
        "n_null",
        "n_blank",
        fill_rate.alias("filled_share"),
    )


def dedup_losses(jobs: DataFrame, terms: Iterable[str] = SKILL_TERMS) -> DataFrame:
    """Count, per day and field, the values missing from surviving offers and those available in a dropped duplicate.

    Deduplication keeps a single offer unchanged. ``n_recoverable`` shows what a field-level merge would add.
    """
    priority = struct(feed_priority(), "job_id")
    populated_flags = with_skills(jobs, terms).withColumns(
        {name: is_populated(name) for name in DESCRIPTIVE_FIELDS}
    )
    vacancies = populated_flags.groupBy("dedup_key", PARTITION_COLUMN).agg(
        min_by(struct(*DESCRIPTIVE_FIELDS), priority).alias("in_kept"),
        struct(*(bool_or(name).alias(name) for name in DESCRIPTIVE_FIELDS)).alias(
            "in_any"
        ),
    )

    def count_losses(name: str) -> Column:
        is_missing = ~col("in_kept")[name]
        return struct(
            lit(name).alias("field"),
            count("*").alias("n_vacancies"),
            count_if(is_missing).alias("n_missing"),
            count_if(is_missing & col("in_any")[name]).alias("n_recoverable"),
        )

    daily_losses = vacancies.groupBy(PARTITION_COLUMN).agg(
        array(*map(count_losses, DESCRIPTIVE_FIELDS)).alias("losses")
    )
    return daily_losses.select(
        col(PARTITION_COLUMN).alias("run_date"), inline("losses")
    )


def run_volumes(jobs: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Compare each feed's row count with its prior 7-day average per run, for every day since its first run.

    ``status`` is 'missed' for a day without rows, 'low' or 'high' outside the tolerance, and 'usual' otherwise.
    """
    counts = jobs.groupBy("source", PARTITION_COLUMN).agg(count("*").alias("n_rows"))
    date_ranges = (
        counts.groupBy("source")
        .agg(F.min(PARTITION_COLUMN).alias("since"))
        .withColumn("until", jobs.agg(F.max(PARTITION_COLUMN)).scalar())
    )
    date_spine = date_ranges.select(
        "source", explode(sequence("since", "until")).alias(PARTITION_COLUMN)
    )

    prior_week_window = (
        Window.partitionBy("source")
        .orderBy(unix_date(PARTITION_COLUMN))
        .rangeBetween(-7, -1)
    )
    volumes = date_spine.join(counts, ["source", PARTITION_COLUMN], "left").withColumn(
        "usual_rows", avg("n_rows").over(prior_week_window)
    )
    n_rows = col("n_rows")
    baseline = col("usual_rows")
    status = (
        when(n_rows.isNull(), "missed")
        .when(n_rows < baseline * (1 - tolerance), "low")
        .when(n_rows > baseline * (1 + tolerance), "high")
        .otherwise("usual")
    )
    return volumes.withColumn("status", status).fillna({"n_rows": 0})


def control_totals(jobs: DataFrame) -> DataFrame:
    """Compute control totals per day and feed for reconciling two copies of the curated table."""
    return jobs.groupBy(PARTITION_COLUMN, "source").agg(
        count("*").alias("n_rows"),
        count("salaire_min").alias("n_with_salary"),
        coalesce(F.sum("salaire_min"), lit(0)).alias("salary_sum"),
        F.sum(size("skills_nlp")).alias("n_tags"),
        F.min("dedup_key").alias("least_key"),
        F.max("job_id").alias("greatest_job_id"),
    )
