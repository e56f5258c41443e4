"""Write a table of merged vacancy records, filling missing fields from duplicate offers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from offerlens.operators.curation import OffersByFeed, union_sources
from offerlens.operators.merging import merge_duplicates
from offerlens.sources.curated import get_curated_partitions
from offerlens.sources.workspace import scope
from offerlens.vocabulary import SKILL_TERMS


def write_merged_offers(
    offers: OffersByFeed, folder: str, terms: Iterable[str] = SKILL_TERMS
) -> DataFrame:
    """Merge duplicate offers, overwrite only their daily partitions, and return the full table."""
    jobs = union_sources(offers)
    table = get_curated_partitions(jobs.sparkSession, folder)
    with scope(jobs.sparkSession):
        merged = merge_duplicates(jobs, terms)
        table.replace(merged, "parquet")
    return table.read("parquet", merged.schema).select(*merged.columns)
