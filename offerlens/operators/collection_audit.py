"""Audits of the pages fetched by the collectors and their ingestion outcomes.

Every audit projects a page to a few narrow columns on read, so response bodies are parsed in a single scan
and only those columns are shuffled. Duplicate pages are counted once.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    explode_outer,
    from_json,
    lag,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from offerlens.feeds import FT, Feed
from offerlens.functions.literals import string_array_literal
from offerlens.functions.responses import infer_last_page, in_country, parse_offer
from offerlens.functions.text import dedup_key, is_non_empty
from offerlens.operators.curation import vacancy_fields
from offerlens.operators.groups import stack, with_group_totals
from offerlens.operators.ingestion import (
    ARRIVAL_ORDER,
    DAILY_OFFER_KEY,
    SEARCH_KEY,
    PagesByFeed,
    validate_pages,
    explode_offers,
)
from offerlens.sources.workspace import materialize

ALL_REGIONS = "all"
_RUN_KEY = ("source", "run_date")


def _summarize_pages(
    pages: PagesByFeed, **summary_fns: Callable[[Feed, Column], Column]
) -> DataFrame:
    """Add each page's validation error (``reason``) and replace its body with summaries of its raw offers."""

    def summarize_feed(feed: Feed, df: DataFrame) -> DataFrame:
        summary_cols = {
            name: summary_fn(feed, col("offers"))
            for name, summary_fn in summary_fns.items()
        }
        return (
            validate_pages(df, feed)
            .withColumns(summary_cols)
            .drop("body", *{"offers"}.difference(summary_cols))
        )

    return stack(summarize_feed(feed, df) for feed, df in pages.items())


def page_outcomes(pages: PagesByFeed) -> DataFrame:
    """Return each page with its error ``reason`` and ``n_offers``. Duplicates are kept to support streaming."""
    return _summarize_pages(pages, n_offers=lambda _, offers: size(offers))


def _classify_arrivals(pages: PagesByFeed, keyed: bool = False) -> DataFrame:
    """Return offers on valid pages with their ``rejection`` (null if accepted) and, if ``keyed``, ``dedup_key``."""

    def summarize_offers(feed: Feed, offers: Column) -> Column:
        def extract_fields(offer: Column, raw_json: Column) -> Column:
            key_cols = (
                [dedup_key(*vacancy_fields(feed, offer.getField)).alias("dedup_key")]
                if keyed
                else []
            )
            is_in_country = in_country(offer, raw_json, feed)
            return struct(
                offer[feed.id_field].alias("job_id"),
                is_in_country.alias("in_country"),
                *key_cols,
            )

        fields = (
            [feed.title_field, feed.company_field, feed.place_field] if keyed else []
        )
        return zip_with(
            transform(offers, lambda raw_json: parse_offer(raw_json, feed, *fields)),
            offers,
            extract_fields,
        )

    distinct_pages = materialize(
        _summarize_pages(pages, offers=summarize_offers).distinct(), "page-summaries"
    )
    searches = with_group_totals(
        distinct_pages, SEARCH_KEY, {"n_bad": F.count("reason")}, spread_by=["page_no"]
    )
    rejection = (
        when(col("n_bad") > 0, "failed_search")
        .when(~col("offer.in_country"), "foreign")
        .when(~is_non_empty(col("offer.job_id")), "no_id")
    )
    return explode_offers(searches).select(
        *_RUN_KEY, *ARRIVAL_ORDER, "role", "offer.*", rejection.alias("rejection")
    )


def incomplete_searches(pages: PagesByFeed) -> DataFrame:
    """Find searches that have no invalid pages but are missing at least one page.

    A page is expected if it precedes the highest stored page or that page indicates it exists. Each page also
    emits the next page number and page 0 as candidates, so the first gap can be found with a min aggregate
    instead of collecting all of a search's pages into a list.
    """
    summaries = _summarize_pages(
        pages,
        n_offers=lambda _, offers: size(offers),
        last_page=lambda feed, offers: infer_last_page(feed, size(offers)),
    )
    candidate_no = col("number")
    page = col("page")
    page_no = col("page_no")
    stored_page = when(
        candidate_no == page_no,
        struct(
            "page_no",
            "run_date",
            "role",
            "region_code",
            "reason",
            "n_offers",
            "last_page",
        ),
    )
    candidates = summaries.withColumn(
        "number", explode(array(page_no, page_no + 1, lit(0)))
    )
    searches = (
        candidates.groupBy(*SEARCH_KEY, candidate_no)
        .agg(F.max(stored_page).alias("page"))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.min(page).alias("lowest"),
            F.max(page)["last_page"].alias("last_page"),
            F.count(page).alias("n_pages"),
            F.sum(page["n_offers"]).alias("n_offers"),
            (F.max(page)["last_page"] + 1 - count_if(page["page_no"] >= 0)).alias(
                "n_missing"
            ),
            F.min(when(page.isNull() & (candidate_no >= 0), candidate_no)).alias(
                "first_missing"
            ),
            F.count(page["reason"]).alias("n_bad"),
        )
    )
    return searches.filter("n_bad = 0 AND n_missing > 0").select(
        *SEARCH_KEY,
        "lowest.run_date",
        "lowest.role",
        "lowest.region_code",
        "last_page",
        "n_pages",
        "n_offers",
        "n_missing",
        "first_missing",
    )


def find_failed_searches(pages: PagesByFeed) -> DataFrame:
    """Return each failed search with its first invalid page and the number of offers dropped from its other pages."""
    failure = struct(
        col("page_no").alias("first_bad_page"),
        "run_date",
        "role",
        "region_code",
        "reason",
    )
    searches = (
        page_outcomes(pages)
        .distinct()
        .groupBy(*SEARCH_KEY)
        .agg(
            F.min(when(col("reason").isNotNull(), failure)).alias("fault"),
            F.count("*").alias("n_pages"),
            F.sum("n_offers").alias("offers_lost"),
        )
    )
    return searches.filter(col("fault").isNotNull()).select(
        *SEARCH_KEY, "fault.*", "n_pages", "offers_lost"
    )


def search_yield(
    pages: PagesByFeed, roles: Mapping[Feed, Iterable[str]], region_codes: Sequence[str]
) -> DataFrame:
    """Count searches, failures and offers per run for each planned role and region, with zeros if no search ran."""

    def build_search_plan(feed: Feed, df: DataFrame) -> DataFrame:
        regions = region_codes if feed.searched_by_region else [ALL_REGIONS]
        runs = df.select(lit(feed.source).alias("source"), "run_date").distinct()
        by_role = runs.withColumn("role", explode(string_array_literal(roles[feed])))
        return by_role.withColumn("region_code", explode(string_array_literal(regions)))

    plan_key = [*_RUN_KEY, "role", "region_code"]
    is_regional = col("source").isin(
        [feed.source for feed in pages if feed.searched_by_region]
    )
    searches = (
        page_outcomes(pages)
        .distinct()
        .withColumn(
            "region_code", when(is_regional, col("region_code")).otherwise(ALL_REGIONS)
        )
        .groupBy(*plan_key, "search_no")
        .agg(F.count("reason").alias("n_bad"), F.sum("n_offers").alias("n_offers"))
        .withColumn("failed", F.max("n_bad").over(Window.partitionBy(*SEARCH_KEY)) > 0)
    )
    totals = searches.groupBy(*plan_key).agg(
        F.count("*").alias("n_searches"),
        count_if("failed").alias("n_failed"),
        F.sum(when(~col("failed"), col("n_offers"))).alias("n_offers"),
    )
    return (
        stack(build_search_plan(feed, df) for feed, df in pages.items())
        .join(totals, plan_key, "left")
        .fillna(0)
    )


def audit_offer_arrivals(pages: PagesByFeed) -> DataFrame:
    """Label each offer on a valid page with its outcome (``fate``): failed_search, foreign, no_id, repeat or kept."""
    arrival = struct(*ARRIVAL_ORDER)
    first_accepted = F.min(when(col("rejection").isNull(), arrival))
    offers = with_group_totals(
        _classify_arrivals(pages),
        DAILY_OFFER_KEY,
        {"first": first_accepted},
        spread_by=ARRIVAL_ORDER,
    )
    outcome = coalesce(
        "rejection", when(arrival == col("first"), "kept").otherwise("repeat")
    )
    return offers.select(
        "source", *ARRIVAL_ORDER, "run_date", "job_id", outcome.alias("fate")
    )


def stage_counts(pages: PagesByFeed) -> DataFrame:
    """Count offers at each pipeline stage per run date, with a breakdown by feed.

    The stages match the daily run: collection, deduplication by id, union and deduplication by vacancy. Each
    aggregated row carries the counts of its input rows, so all stages are computed in a single pass.
    """
    is_accepted = col("rejection").isNull()
    is_collected = coalesce(col("rejection") == "no_id", lit(True))
    # An id whose records were all rejected gets a null dedup_key, which excludes it from the stages after collection.
    offers = (
        _classify_arrivals(pages, keyed=True)
        .groupBy(*DAILY_OFFER_KEY)
        .agg(
            count_if(is_collected).alias("n_collected"),
            min_by("dedup_key", when(is_accepted, struct(*ARRIVAL_ORDER))).alias(
                "dedup_key"
            ),
        )
    )

    is_ft = col("source") == FT.source
    has_dedup_key = col("dedup_key").isNotNull()
    vacancy_aggs = {
        "collected_ft": F.sum(when(is_ft, col("n_collected"))),
        "collected_wttj": F.sum(when(~is_ft, col("n_collected"))),
        "unique_ft": count_if(has_dedup_key & is_ft),
        "unique_wttj": count_if(has_dedup_key & ~is_ft),
        "stacked": count_if(has_dedup_key),
    }
    vacancies = offers.groupBy("dedup_key", "run_date").agg(
        *(count.alias(name) for name, count in vacancy_aggs.items())
    )
    counts = vacancies.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in vacancy_aggs),
        count_if(has_dedup_key).alias("deduplicated"),
        count_if(col("unique_ft") > 0).alias("kept_ft"),
        count_if(has_dedup_key & (col("unique_ft") == 0)).alias("kept_wttj"),
    )
    run_dates = stack(df.select("run_date") for df in pages.values()).distinct()
    return run_dates.join(counts, "run_date", "left").fillna(0)


def search_overlap(pages: PagesByFeed) -> DataFrame:
    """For each ordered pair of role searches, count the offers of the first that the second also returned.

    Offers are pre-aggregated by their set of roles, so pairs are generated once per distinct set.
    """
    roles = sort_array(collect_set(when(col("rejection").isNull(), col("role"))))
    pairs = (
        _classify_arrivals(pages)
        .groupBy(*DAILY_OFFER_KEY)
        .agg(roles.alias("roles"))
        .groupBy(*_RUN_KEY, "roles")
        .count()
        .withColumn("role", explode("roles"))
        .withColumn("other_role", explode("roles"))
        .groupBy(*_RUN_KEY, "role", "other_role")
        .agg(F.sum("count").alias("n_shared"))
    )
    # A role overlaps fully with itself, so its maximum n_shared is its total offer count.
    with_totals = pairs.withColumn(
        "n_role", F.max("n_shared").over(Window.partitionBy(*_RUN_KEY, "role"))
    )
    return with_totals.filter(col("role") != col("other_role")).select(
        *_RUN_KEY,
        "role",
        "other_role",
        "n_role",
        "n_shared",
        (col("n_shared") / col("n_role")).alias("share"),
    )


def feed_field_drift(pages: PagesByFeed) -> DataFrame:
    """Report presence counts, null counts and schema drift per feed, run date and top-level offer field."""

    def profile_fields(field_map: Column) -> Column:
        null_fields = F.filter(
            map_entries(field_map), lambda entry: entry["value"].isNull()
        )["key"]
        return struct(
            array_distinct(map_keys(field_map)).alias("fields"),
            null_fields.alias("null_fields"),
        )

    def profile_offers(_: Feed, offers: Column) -> Column:
        return transform(
            transform(
                offers, lambda raw_json: from_json(raw_json, "MAP<STRING, STRING>")
            ),
            profile_fields,
        )

    distinct_pages = (
        _summarize_pages(pages, offers=profile_offers)
        .select(*SEARCH_KEY, "page_no", "run_date", "offers")
        .distinct()
    )
    offers = (
        explode_offers(distinct_pages)
        .groupBy(*_RUN_KEY, "offer.fields", "offer.null_fields")
        .count()
    )
    daily_totals = offers.groupBy(*_RUN_KEY).agg(F.sum("count").alias("n_offers"))
    counts = (
        offers.withColumn("field", explode_outer("fields"))
        .groupBy(*_RUN_KEY, "field")
        .agg(
            F.sum("count").alias("n_present"),
            F.sum(
                when(array_contains("null_fields", col("field")), col("count"))
            ).alias("n_null"),
        )
    )
    # Each field's map has at most one entry per run date, so it stays small.
    by_day = map_from_entries(
        collect_list(struct("run_date", struct("n_present", "n_null")))
    )
    fields = (
        counts.filter(col("field").isNotNull())
        .groupBy("source", "field")
        .agg(by_day.alias("by_day"))
    )
    grid = fields.join(daily_totals, "source").withColumn(
        "seen", try_element_at("by_day", col("run_date"))
    )
    grid = grid.select(*_RUN_KEY, "field", "n_offers", "seen.*").fillna(0)

    is_present = col("n_present") > 0
    was_present = lag(is_present).over(
        Window.partitionBy("source", "field").orderBy("run_date")
    )
    drift = (
        when(is_present & ~was_present, "appeared")
        .when(~is_present & was_present, "vanished")
        .otherwise("none")
    )
    return grid.withColumn("drift", drift)
