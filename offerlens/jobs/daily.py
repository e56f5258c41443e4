"""Daily pipeline: ingest both feeds, curate and publish."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from offerlens.feeds import Hosts
from offerlens.jobs.curate import CurationReport, curate_days
from offerlens.jobs.ingest import Snapshot, ingest_feeds
from offerlens.operators.ingestion import PagesByFeed
from offerlens.sources.catalog import register_table
from offerlens.vocabulary import SKILL_TERMS


@dataclass(frozen=True)
class RunReport:
    """Row counts for each stage of a pipeline run."""

    snapshots: list[Snapshot]
    curation: CurationReport
    table: str


def run_days(
    spark: SparkSession,
    pages: PagesByFeed,
    days: Iterable[date] | None,
    raw_root: str,
    curated_folder: str,
    table: str,
    terms: Sequence[str] = SKILL_TERMS,
    hosts: Hosts = Hosts(),
) -> RunReport:
    """Ingest and curate the given days (all days with pages if None), then register the table in the catalog.

    Each stage starts after the previous one commits, and any error aborts the run. Every stage overwrites
    whole daily partitions, so rerunning after an interruption produces the same rows.
    """
    snapshots = ingest_feeds(
        spark, pages, raw_root, None if days is None else list(days), hosts
    )
    days = sorted({snapshot.day for snapshot in snapshots})
    curation = curate_days(spark, raw_root, curated_folder, days, terms)
    register_table(spark, table, curated_folder, new_days=days)
    return RunReport(snapshots, curation, table)
