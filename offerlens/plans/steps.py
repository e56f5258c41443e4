"""Individual pipeline steps and dashboard components, each run standalone on a full table.

The jobs and dashboard sections combine these into a few passes. Run one on its own to inspect its output,
or to supply a report that needs only that metric.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from offerlens.feeds import FT, WTTJ, Feed, Hosts
from offerlens.functions import display, filters, labels, parsing, text
from offerlens.operators import curation, ingestion, metrics, salaries, search
from offerlens.operators.groups import stack
from offerlens.operators.postings import get_snapshot
from offerlens.plans.curation import read_distinct_offers, read_normalized_columns
from offerlens.plans.dashboard import EARLY_CAREER_SEARCH
from offerlens.schemas import PARTITION_COLUMN, POSTING_KEY
from offerlens.sources.tables import DataFolder

_INGESTED_OFFER_COLUMNS = (
    "source",
    "run_date",
    "job_id",
    *ingestion.ARRIVAL_ORDER,
    "title",
)

# Ingestion


def _flatten_feed_pages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    validated = ingestion.validate_pages(
        DataFolder(spark, data_dir).pages([feed])[feed], feed
    )
    return ingestion.flatten_pages(validated, feed)


def flatten_ft_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid FT pages into one row per offer, with its arrival order."""
    return (
        _flatten_feed_pages(spark, data_dir, FT)
        .select(*_INGESTED_OFFER_COLUMNS)
        .distinct()
    )


def flatten_wttj_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid WTTJ pages into one row per offer, with its arrival order."""
    return (
        _flatten_feed_pages(spark, data_dir, WTTJ)
        .select(*_INGESTED_OFFER_COLUMNS)
        .distinct()
    )


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers from valid WTTJ pages that have an office in France."""
    return (
        ingestion.filter_country(_flatten_feed_pages(spark, data_dir, WTTJ), WTTJ)
        .select(*_INGESTED_OFFER_COLUMNS)
        .distinct()
    )


def _get_successful_search_pages(
    spark: SparkSession, data_dir: str
) -> ingestion.PagesByFeed:
    validated = {
        feed: ingestion.validate_pages(pages, feed)
        for feed, pages in DataFolder(spark, data_dir).pages().items()
    }
    return {
        feed: ingestion.drop_failed_searches(
            pages, ingestion.find_search_failures(pages)
        )
        for feed, pages in validated.items()
    }


def drop_failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every search that has an invalid page and return the remaining pages."""
    pages = stack(_get_successful_search_pages(spark, data_dir).values())
    return pages.select(
        *ingestion.SEARCH_KEY, "page_no", "run_date", "status"
    ).distinct()


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offers by feed, run date and ID, as a dry run of ingestion."""
    pages_by_feed = _get_successful_search_pages(spark, data_dir)
    offers = stack(
        ingestion.extract_in_country_offers(pages, feed)
        for feed, pages in pages_by_feed.items()
    )
    return ingestion.dedup_by_id(offers.select(*_INGESTED_OFFER_COLUMNS))


def _select_wttj_offer_column(
    spark: SparkSession, data_dir: str, column: Column
) -> DataFrame:
    offers = read_distinct_offers(DataFolder(spark, data_dir), WTTJ)
    return offers.select("run_date", col(WTTJ.id_field).alias("job_id"), column)


def public_url(spark: SparkSession, data_dir: str, hosts: Hosts = Hosts()) -> DataFrame:
    """Build each WTTJ offer's public URL from its slugs."""
    url = display.public_url(col("organization.slug"), col("slug"), hosts.wttj)
    return _select_wttj_offer_column(spark, data_dir, url.alias("url_publique"))


# Curation


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each WTTJ offer's profile from HTML to plain text."""
    return _select_wttj_offer_column(
        spark, data_dir, text.strip_html(col("profile")).alias("profile_text")
    )


def _count_offers_by_code(
    spark: SparkSession, data_dir: str, feed: Feed, field: str
) -> DataFrame:
    offers = read_distinct_offers(DataFolder(spark, data_dir), feed).withColumn(
        "source", lit(feed.source)
    )
    return offers.groupBy("source", col(field).alias("code")).agg(
        count("*").alias("n_offers")
    )


def normalize_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's contract codes with their offer counts and normalized labels."""
    return stack(
        _count_offers_by_code(spark, data_dir, feed, field).withColumn(
            "label", parsing.normalize_contract(col("code"), feed)
        )
        for feed, field in ((FT, "typeContrat"), (WTTJ, "contract_type"))
    )


def normalize_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WTTJ's remote-work codes with their offer counts and normalized values. FT has no such codes."""
    return _count_offers_by_code(spark, data_dir, WTTJ, "remote").withColumn(
        "label", parsing.normalize_remote(col("code"))
    )


def first_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each offer's city, region, sector and education level, taking the first element of array fields."""
    return read_normalized_columns(
        DataFolder(spark, data_dir), "ville", "region", "secteur", "niveau_etudes"
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of both feeds in the common schema, before deduplication and tagging."""
    return curation.union_sources(DataFolder(spark, data_dir).offers())


# Dashboard filters, using the values of the example search


def _filter_jobs(
    spark: SparkSession, data_dir: str, condition: Column, *tested: str
) -> DataFrame:
    return (
        DataFolder(spark, data_dir)
        .jobs()
        .filter(condition)
        .select(PARTITION_COLUMN, *POSTING_KEY, *tested)
    )


def filter_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose title matches one of the selected roles."""
    return _filter_jobs(
        spark, data_dir, filters.filter_role(EARLY_CAREER_SEARCH.roles), "titre"
    )


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from the selected feed."""
    return _filter_jobs(
        spark, data_dir, filters.filter_source(EARLY_CAREER_SEARCH.source)
    )


def filter_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with one of the selected contract types."""
    return _filter_jobs(
        spark,
        data_dir,
        filters.filter_contract(EARLY_CAREER_SEARCH.contracts),
        "type_contrat",
    )


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows published within the selected number of days before their run date."""
    return _filter_jobs(
        spark,
        data_dir,
        filters.filter_recent(EARLY_CAREER_SEARCH.days),
        "date_publication",
    )


def filter_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows in one of the selected experience bands."""
    return _filter_jobs(
        spark,
        data_dir,
        filters.filter_experience(EARLY_CAREER_SEARCH.bands),
        "experience_annees",
    )


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose location matches one of the selected regions."""
    in_regions = filters.filter_region(
        EARLY_CAREER_SEARCH.regions, DataFolder(spark, data_dir).regions()
    )
    return _filter_jobs(spark, data_dir, in_regions, "ville", "region")


def filter_plausible_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose salary is in the plausible range used by the benchmarks."""
    return salaries.filter_plausible_salary(DataFolder(spark, data_dir).jobs()).select(
        PARTITION_COLUMN, *POSTING_KEY, "salaire_min"
    )


# Overview KPIs and charts, for every date partition


def _compute_daily_metrics(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    counts = metrics.preaggregate_kpi_counts(
        DataFolder(spark, data_dir).jobs(),
        [PARTITION_COLUMN],
        per_salary="median_salary" in names,
    )
    return counts.groupBy(PARTITION_COLUMN).agg(*metrics.kpi_aggregates(*names))


def kpi_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per day."""
    return _compute_daily_metrics(spark, data_dir, "total")


def kpi_salary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage of postings that state any salary."""
    return _compute_daily_metrics(spark, data_dir, "salary_pct")


def kpi_median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median of plausible salaries."""
    return _compute_daily_metrics(spark, data_dir, "median_salary")


def kpi_remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage of fully remote postings."""
    return _compute_daily_metrics(spark, data_dir, "full_remote_pct")


def kpi_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run date, count the postings published at most two days earlier."""
    return _compute_daily_metrics(spark, data_dir, "new_postings")


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and percentage of postings with a plausible salary."""
    return _compute_daily_metrics(spark, data_dir, "n_plausible", "plausible_pct")


def _count_daily_by_dimension(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    counts = metrics.posting_breakdowns(
        DataFolder(spark, data_dir).jobs(), [PARTITION_COLUMN], [dimension]
    )
    return counts.select(PARTITION_COLUMN, col("label").alias(dimension), "n")


def count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by day and feed."""
    return _count_daily_by_dimension(spark, data_dir, "source")


def count_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by day and contract group."""
    return _count_daily_by_dimension(spark, data_dir, "contract")


def count_by_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by day and remote-work policy."""
    return _count_daily_by_dimension(spark, data_dir, "remote")


def count_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by day and experience band."""
    return _count_daily_by_dimension(spark, data_dir, "experience")


# Listing sort order, pagination and display columns


def sort_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rows of each date partition by publication date, newest first."""
    return search.with_recency_rank(
        DataFolder(spark, data_dir)
        .jobs()
        .select(PARTITION_COLUMN, *POSTING_KEY, "date_publication")
    )


def paginate(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return one unformatted page of the current snapshot, with total row and page counts."""
    return search.paginate(
        get_snapshot(DataFolder(spark, data_dir).jobs()).select(
            *POSTING_KEY, "date_publication"
        ),
        page,
    )


def _select_job_column(spark: SparkSession, data_dir: str, column: Column) -> DataFrame:
    return (
        DataFolder(spark, data_dir)
        .jobs()
        .select(PARTITION_COLUMN, *POSTING_KEY, column)
    )


def experience_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's experience band."""
    return _select_job_column(
        spark, data_dir, labels.experience_band().alias("experience")
    )


def contract_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's contract group."""
    return _select_job_column(spark, data_dir, labels.contract_group().alias("contrat"))


def remote_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each row's remote-work policy."""
    return _select_job_column(
        spark, data_dir, labels.remote_label(display.NOT_STATED).alias("remote")
    )


def flag_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows published at most two days before their run date."""
    return _select_job_column(spark, data_dir, labels.is_new().alias("is_new"))


def format_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row's salary range as text."""
    return _select_job_column(
        spark,
        data_dir,
        display.format_salary(col("salaire_min"), col("salaire_max")).alias("salaire"),
    )


def skills_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row's first four skills as text."""
    return _select_job_column(
        spark, data_dir, display.skills_preview(col("skills_nlp")).alias("skills")
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row's publication date as day, month and year."""
    return _select_job_column(
        spark, data_dir, display.format_date(col("date_publication")).alias("date_text")
    )
