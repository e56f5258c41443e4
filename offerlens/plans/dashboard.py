"""Dashboard queries over the latest snapshot (with example filters) and over every daily partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from offerlens.feeds import FT
from offerlens.functions import labels
from offerlens.functions.filters import Filters
from offerlens.operators import listing, metrics, relevance, search
from offerlens.operators.dashboard import Dashboard
from offerlens.operators.saved_searches import SavedSearches
from offerlens.schemas import PARTITION_COLUMN, POSTING_KEY
from offerlens.sources.tables import DataFolder

EARLY_CAREER_SEARCH = Filters(
    roles=("Data Engineer", "Data Analyst", "Développeur Full Stack", "DevOps"),
    source=FT.source,
    contracts=("CDI", "CDD"),
    days=30,
    bands=(labels.JUNIOR, labels.CONFIRMED, labels.UNKNOWN),
    regions=("Île-de-France", "Auvergne-Rhône-Alpes", "Occitanie"),
)
LAST_QUARTER = Filters(days=90)
MAIN_CONTRACTS_LAST_QUARTER = Filters(contracts=("CDI", "CDD", "Freelance"), days=90)


def search_jobs(
    spark: SparkSession, data_dir: str, filters: Filters = EARLY_CAREER_SEARCH
) -> DataFrame:
    """Return the postings that match the filters on each day, ranked newest first."""
    data = DataFolder(spark, data_dir)
    return search.search_jobs(data.jobs(), filters, data.regions())


def filter_funnel(
    spark: SparkSession, data_dir: str, filters: Filters = EARLY_CAREER_SEARCH
) -> DataFrame:
    """Count the postings that remain after each filter, per day."""
    data = DataFolder(spark, data_dir)
    return search.filter_funnel(data.jobs(), filters, data.regions())


def dashboard_overview(
    spark: SparkSession, data_dir: str, filters: Filters = MAIN_CONTRACTS_LAST_QUARTER
) -> DataFrame:
    """Return KPIs, breakdowns, top employers and top skills for the latest snapshot."""
    return Dashboard(DataFolder(spark, data_dir).jobs(), filters).overview()


def dashboard_listing(
    spark: SparkSession, data_dir: str, filters: Filters = LAST_QUARTER, page: int = 2
) -> DataFrame:
    """Return one formatted page of offers from the latest snapshot."""
    return Dashboard(DataFolder(spark, data_dir).jobs(), filters).listing(page)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs: volume, salary disclosure rate, median salary, full-remote share and new postings."""
    return metrics.headline_kpis(DataFolder(spark, data_dir).jobs(), [PARTITION_COLUMN])


def posting_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily postings by source, contract group, remote policy and experience band."""
    return metrics.posting_breakdowns(
        DataFolder(spark, data_dir).jobs(), [PARTITION_COLUMN]
    )


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for every combination of the source, contract and experience filters."""
    return metrics.filter_cube(DataFolder(spark, data_dir).jobs())


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 employers by posting count for each day."""
    return metrics.top_companies(DataFolder(spark, data_dir).jobs(), [PARTITION_COLUMN])


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's fifteen skills most in demand."""
    return metrics.top_skills(DataFolder(spark, data_dir).jobs(), [PARTITION_COLUMN])


def role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily postings per tracked role and preset lookback window."""
    data = DataFolder(spark, data_dir)
    return metrics.role_demand(data.jobs(), data.tracked_roles())


def match_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions that match each posting's location."""
    data = DataFolder(spark, data_dir)
    return (
        data.jobs()
        .withColumn("matched", labels.matched_regions(data.regions()))
        .select(
            PARTITION_COLUMN,
            *POSTING_KEY,
            array_join("matched", "|").alias("regions"),
            size("matched").alias("n_regions")
        )
    )


def role_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each posting by role and report the title rule that matched."""
    data = DataFolder(spark, data_dir)
    rules = data.role_rules()
    return data.jobs().select(
        PARTITION_COLUMN,
        *POSTING_KEY,
        labels.role_class(rules).alias("role_class"),
        labels.role_rule_no(rules).alias("rule_no")
    )


def company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each posting by employer type."""
    return (
        DataFolder(spark, data_dir)
        .jobs()
        .select(
            PARTITION_COLUMN, *POSTING_KEY, labels.company_type().alias("company_type")
        )
    )


def listing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full listing for each day, ranked newest first and formatted for display."""
    jobs_df = DataFolder(spark, data_dir).jobs().select(*listing.LISTED_COLUMNS)
    return listing.build_listing_view(
        search.with_recency_rank(jobs_df), PARTITION_COLUMN, *POSTING_KEY, "position"
    )


def posting_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and an escaped HTML anchor for each posting."""
    return listing.with_posting_link(DataFolder(spark, data_dir).jobs()).select(
        PARTITION_COLUMN, *POSTING_KEY, "url", "anchor"
    )


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs and the latest matching posting per saved search and day."""
    data = DataFolder(spark, data_dir)
    return SavedSearches(data.table("saved_searches"), data.regions()).results(
        data.jobs()
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 postings by keyword relevance for each tracked role."""
    data = DataFolder(spark, data_dir)
    return relevance.keyword_search(
        data.jobs(), data.table("search_roles").select("role")
    )
