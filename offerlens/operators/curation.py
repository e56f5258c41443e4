"""Normalize each feed's raw offers to the common schema and deduplicate to one row per vacancy and day."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    struct,
    unix_date,
    when,
)

from offerlens.feeds import FEEDS, FT, WTTJ, Feed
from offerlens.functions import parsing
from offerlens.functions.parsing import annualize, first_nested
from offerlens.functions.skills import tag_skills
from offerlens.functions.text import build_description, dedup_key, strip_html
from offerlens.operators.groups import first_per_key, stack, with_group_totals
from offerlens.schemas import PARTITION_COLUMN, JOB_FIELDS, POSTING_KEY
from offerlens.vocabulary import SKILL_TERMS

OffersByFeed = Mapping[Feed, DataFrame]


def vacancy_fields(
    feed: Feed, get_field: Callable[[str], Column] = col
) -> tuple[Column, Column, Column]:
    """Return a raw offer's title, company and city, which together identify a vacancy.

    ``get_field`` resolves a top-level offer field by name; by default it reads the DataFrame column.
    """
    title = get_field(feed.title_field)
    company = get_field(feed.company_field)
    location = get_field(feed.place_field)
    if feed == FT:
        return title, company["nom"], location["libelle"]
    return title, company["name"], first_nested(location, "city")


def description(feed: Feed) -> Column:
    """Build a raw offer's plain-text description from the feed's ``text_fields``."""
    if feed == FT:
        return col("description")
    return build_description(col("key_missions"), strip_html(col("profile")))


def _ft_columns() -> dict[str, Column]:
    """Map FT fields to the common schema. Salary labels with fewer than two amounts are ignored."""
    salary_label = col("salaire.libelle")
    amounts = parsing.salary_range(salary_label)
    period = parsing.salary_period(salary_label)
    periods_per_year = {
        "mensuel": parsing.MONTHS_PER_YEAR,
        "horaire": parsing.WORKING_HOURS_PER_YEAR,
    }
    return {
        "region": col("lieuTravail.libelle"),
        "type_contrat": parsing.normalize_contract(col("typeContrat"), FT),
        "experience_annees": parsing.parse_experience(col("experienceLibelle")),
        "salaire_min": annualize(amounts[0], period, periods_per_year),
        "salaire_max": annualize(amounts[1], period, periods_per_year),
        "salaire_periode": when(amounts[0].isNotNull(), period),
        "secteur": col("secteurActiviteLibelle"),
        "taille_entreprise": col("trancheEffectifEtab"),
        "niveau_etudes": first_nested(col("formations"), "niveauLibelle"),
        "date_publication": parsing.publication_date(col("dateCreation")),
    }


def _wttj_columns() -> dict[str, Column]:
    """Map WTTJ fields to the common schema. Currency is ignored and hourly pay is not annualized."""
    period = col("salary_period")
    periods_per_year = {
        "daily": parsing.WORKING_DAYS_PER_YEAR,
        "monthly": parsing.MONTHS_PER_YEAR,
    }
    return {
        "region": first_nested(col("offices"), "state"),
        "type_contrat": parsing.normalize_contract(col("contract_type"), WTTJ),
        "remote": parsing.normalize_remote(col("remote")),
        "experience_annees": col("experience_level_minimum").try_cast("INT"),
        "salaire_min": annualize(col("salary_minimum"), period, periods_per_year),
        "salaire_max": annualize(col("salary_maximum"), period, periods_per_year),
        "salaire_periode": lit("annuel"),
        "secteur": first_nested(col("sectors"), "parent_name"),
        "taille_entreprise": col("organization.nb_employees")
        .try_cast("INT")
        .cast("STRING"),
        "date_publication": parsing.publication_date(col("published_at")),
        "url_publique": col("url_publique"),
    }


def _identity_columns(feed: Feed) -> dict[str, Column]:
    title, company, city = vacancy_fields(feed)
    return {
        "job_id": col(feed.id_field),
        "source": lit(feed.source),
        "titre": title,
        "entreprise": company,
        "ville": city,
        PARTITION_COLUMN: col("run_date"),
        "dedup_key": dedup_key(title, company, city),
    }


def select_offer_identifiers(
    raw: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    """Select the columns that identify each offer's posting, day and vacancy, plus the raw ``passthrough_cols``."""
    return raw.select(
        *(column.alias(name) for name, column in _identity_columns(feed).items()),
        *passthrough_cols
    )


def normalize_offers(raw: DataFrame, feed: Feed, **extra_cols: Column) -> DataFrame:
    """Map a feed's offers to the common schema plus ``extra_cols``, without skill tags. Missing fields are null."""
    feed_cols = _ft_columns() if feed == FT else _wttj_columns()
    mapped_cols = {
        **_identity_columns(feed),
        **feed_cols,
        "description_full": description(feed),
    }
    common_cols = {
        name: mapped_cols[name] if name in mapped_cols else lit(None).cast(data_type)
        for name, data_type in JOB_FIELDS.items()
        if name != "skills_nlp"
    }
    return raw.select(
        *(column.alias(name) for name, column in {**common_cols, **extra_cols}.items())
    )


def union_sources(offers: OffersByFeed) -> DataFrame:
    """Normalize and union the raw offers of the given feeds, without skill tags. No rows are dropped."""
    return stack(normalize_offers(raw, feed) for feed, raw in offers.items())


def with_skills(jobs: DataFrame, terms: Iterable[str] = SKILL_TERMS) -> DataFrame:
    """Return all curated columns, with ``skills_nlp`` extracted from the description."""
    return jobs.withColumn(
        "skills_nlp", tag_skills(col("description_full"), terms)
    ).select(*JOB_FIELDS)


def feed_priority() -> Column:
    """Return the priority of a row's ``source``. Lower values take precedence."""
    return array_position(lit([feed.source for feed in FEEDS]), col("source"))


def dedup_cross_source(jobs: DataFrame) -> DataFrame:
    """Deduplicate to one full row per day and vacancy, chosen by feed priority and then by lowest id."""
    return first_per_key(
        jobs, ["dedup_key", PARTITION_COLUMN], [feed_priority(), "job_id"]
    )


def get_latest_vacancies(
    offers: OffersByFeed, terms: Iterable[str] = SKILL_TERMS
) -> DataFrame:
    """Return ``dedup_key`` and ``skills_nlp`` for each vacancy's latest offer, breaking ties by feed priority.

    A vacancy appears on many days, so the raw text is shuffled and only the selected rows are cleaned and tagged.
    """
    ft, wttj = (
        select_offer_identifiers(offers[feed], feed, *feed.text_fields)
        for feed in (FT, WTTJ)
    )
    raw_texts = ft.unionByName(wttj, allowMissingColumns=True)
    latest = first_per_key(
        raw_texts,
        ["dedup_key"],
        [-unix_date(PARTITION_COLUMN), feed_priority(), "job_id"],
    )
    text = when(col("source") == FT.source, description(FT)).otherwise(
        description(WTTJ)
    )
    return latest.select("dedup_key", tag_skills(text, terms).alias("skills_nlp"))


def trace_survivors(jobs: DataFrame) -> DataFrame:
    """Map each distinct offer to the record that ``dedup_cross_source`` keeps for its duplicate group."""
    offers = jobs.select(PARTITION_COLUMN, *POSTING_KEY, "dedup_key").distinct()
    priority_key = struct(feed_priority(), *POSTING_KEY)
    aggs = {"survivor": F.min(priority_key), "group_size": count("*")}
    return with_group_totals(
        offers, ["dedup_key", PARTITION_COLUMN], aggs, spread_by=POSTING_KEY
    ).select(
        "source",
        PARTITION_COLUMN,
        "job_id",
        "dedup_key",
        (priority_key == col("survivor")).alias("kept"),
        col("survivor.source").alias("kept_source"),
        col("survivor.job_id").alias("kept_job_id"),
        "group_size",
    )
