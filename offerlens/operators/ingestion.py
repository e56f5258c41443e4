"""Parse landed search pages into deduplicated daily offers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)

from offerlens.feeds import WTTJ, Feed, Hosts
from offerlens.functions.display import public_url
from offerlens.functions.responses import (
    in_country,
    page_error_type,
    extract_page_offers,
    parse_offer,
    with_json_field,
)
from offerlens.functions.text import is_non_empty
from offerlens.operators.groups import first_per_key

PagesByFeed = Mapping[Feed, DataFrame]

# An offer's position in the search results. Ascending order matches the order the collector received them.
ARRIVAL_ORDER = ("search_no", "page_no", "pos")
SEARCH_KEY = ("source", "search_no")
DAILY_OFFER_KEY = ("job_id", "source", "run_date")


def validate_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Add each page's ``source``, failure ``reason`` (null if valid) and ``offers`` (empty if invalid)."""
    validated = pages.withColumns(
        {"source": lit(feed.source), "reason": page_error_type(feed)}
    )
    return validated.withColumn(
        "offers",
        when(col("reason").isNull(), extract_page_offers(feed)).otherwise(array()),
    )


def find_search_failures(validated_pages: DataFrame) -> DataFrame:
    """Return the first invalid page of each failed search, once per run date on which the search has pages."""
    page_error = when(
        col("reason").isNotNull(),
        struct("page_no", "role", "region_code", "status", "reason"),
    )
    searches = validated_pages.groupBy(*SEARCH_KEY).agg(
        F.min(page_error).alias("fault"), collect_set("run_date").alias("days")
    )
    return searches.filter(col("fault").isNotNull()).select(
        *SEARCH_KEY, "fault.*", explode("days").alias("run_date")
    )


def drop_failed_searches(df: DataFrame, failures: DataFrame) -> DataFrame:
    """Drop all rows that belong to a failed search, including any partial results."""
    return df.join(failures.select(*SEARCH_KEY), list(SEARCH_KEY), "left_anti")


def explode_offers(pages: DataFrame) -> DataFrame:
    """Explode ``offers`` into one row per element, with ``pos`` and ``offer`` columns.

    A non-outer explode would make Spark push an empty-array filter down to the scan and parse bodies twice.
    """
    offers = pages.select("*", posexplode_outer("offers").alias("pos", "offer"))
    return offers.filter(col("pos").isNotNull())


def flatten_pages(pages: DataFrame, feed: Feed, *fields: str) -> DataFrame:
    """Flatten validated pages to one row per offer, without filtering or deduplicating.

    Each row has the ``source``, ``run_date`` and arrival order columns, the offer's ``job_id`` and ``title``,
    the raw ``offer`` JSON, and a ``parsed`` struct that also includes the requested fields.
    """
    offers = explode_offers(pages).select("run_date", *ARRIVAL_ORDER, "offer")
    # The generator blocks predicate pushdown, so each offer is parsed once regardless of how its fields are used.
    parsed = explode(array(parse_offer(col("offer"), feed, feed.title_field, *fields)))
    return offers.withColumn("parsed", parsed).withColumns(
        {
            "source": lit(feed.source),
            "job_id": col("parsed")[feed.id_field],
            "title": col("parsed")[feed.title_field],
        }
    )


def filter_country(offers: DataFrame, feed: Feed) -> DataFrame:
    """Filter flattened offers to those located in the feed's country."""
    return offers.filter(in_country(col("parsed"), col("offer"), feed))


def extract_in_country_offers(
    pages: DataFrame, feed: Feed, hosts: Hosts = Hosts()
) -> DataFrame:
    """Extract the ``job_id``, ``title`` and ``offer`` JSON of offers in the feed's country, keeping duplicates.

    WTTJ provides no URL, so a ``url_publique`` built from the slugs is added to its offers.
    """
    offer = col("offer")
    parsed = col("parsed")
    link_fields = []
    if feed == WTTJ:
        link_fields = ["organization", "slug"]
        offer = with_json_field(
            offer,
            "url_publique",
            public_url(parsed.organization.slug, parsed.slug, hosts.wttj),
        )
    in_country_offers = filter_country(flatten_pages(pages, feed, *link_fields), feed)
    return in_country_offers.select(
        "source", "run_date", "job_id", *ARRIVAL_ORDER, "title", offer.alias("offer")
    )


def dedup_by_id(offers: DataFrame) -> DataFrame:
    """Deduplicate by ID, feed and run date, keeping the first row received. Offers without an ID are dropped."""
    return first_per_key(
        offers.filter(is_non_empty(col("job_id"))), DAILY_OFFER_KEY, ARRIVAL_ORDER
    )
