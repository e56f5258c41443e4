"""Read the input tables of a data folder, each a Parquet file or folder named ``<table>.parquet``."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from offerlens import schemas, vocabulary
from offerlens.feeds import FEEDS, FT, WTTJ, Feed
from offerlens.sources import files
from offerlens.vocabulary import Region, RoleRule, SearchRole

log = logging.getLogger(__name__)

SCHEMAS = {
    "ft_pages": schemas.PAGE_SCHEMA,
    "wttj_pages": schemas.PAGE_SCHEMA,
    "ft_page_log": schemas.PAGE_SCHEMA,
    "wttj_page_log": schemas.PAGE_SCHEMA,
    "ft_offers": f"{FT.schema()}, run_date DATE",
    "wttj_offers": f"{WTTJ.schema()}, run_date DATE",
    "curated_jobs": schemas.JOB_SCHEMA,
    "role_labels": "job_id STRING, source STRING, role_class STRING",
    "saved_searches": """
        search_id BIGINT, roles ARRAY<STRING>, source STRING, contracts ARRAY<STRING>,
        bands ARRAY<STRING>, regions ARRAY<STRING>, max_age_days INT
    """,
    "skill_terms": "term STRING",
    "role_rules": "rule_no BIGINT, role_class STRING, keywords ARRAY<STRING>",
    "search_roles": "role STRING, ft_role STRING",
    "search_regions": "region_code STRING, region_name STRING, keywords ARRAY<STRING>",
}

MAX_LOOKUP_ROWS = 50_000


def collect_lookup_table(df: DataFrame, table_name: str) -> list[Row]:
    """Collect a manually maintained lookup table to compile into expressions. Raise if it exceeds ``MAX_LOOKUP_ROWS``."""
    rows = df.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(
            f"{table_name} has more than {MAX_LOOKUP_ROWS} rows, too many for a word list"
        )
    return rows


def _get_keywords(row: Row) -> tuple[str, ...]:
    return tuple(keyword for keyword in row.keywords or () if keyword is not None)


@dataclass(frozen=True)
class DataFolder:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return files.join(self.root, f"{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        """Read one of the tables declared in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def pages(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Read each feed's landed search pages."""
        return {feed: self.table(f"{feed.name}_pages") for feed in feeds}

    def page_logs(self) -> dict[Feed, DataFrame]:
        """Read each feed's longer page history, retained for data collection checks."""
        return {feed: self.table(f"{feed.name}_page_log") for feed in FEEDS}

    def offers(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Read each feed's raw offers, with the ``run_date`` of their snapshot."""
        return {feed: self.table(f"{feed.name}_offers") for feed in feeds}

    def jobs(self) -> DataFrame:
        """Read the curated history, with one row per posting and run date."""
        return self.table("curated_jobs")

    def skill_terms(self) -> Sequence[str]:
        """Return the terms used for skill tagging."""
        return self._word_list(
            "skill_terms", lambda row: row.term, vocabulary.SKILL_TERMS
        )

    def role_rules(self) -> Sequence[RoleRule]:
        """Return the rules that classify job titles into roles."""
        return self._word_list(
            "role_rules",
            lambda row: RoleRule(row.rule_no, row.role_class, _get_keywords(row)),
            vocabulary.ROLE_RULES,
        )

    def regions(self) -> Sequence[Region]:
        """Return the regions used in searches and filters."""
        return self._word_list(
            "search_regions",
            lambda row: Region(row.region_code, row.region_name, _get_keywords(row)),
            vocabulary.REGIONS,
        )

    def search_roles(self) -> dict[Feed, list[str]]:
        """Return each feed's search terms for the tracked roles."""
        roles = self._word_list(
            "search_roles", lambda row: SearchRole(*row), vocabulary.SEARCH_ROLES
        )
        return {
            FT: [role.ft_role for role in roles],
            WTTJ: [role.role for role in roles],
        }

    def tracked_roles(self) -> list[str]:
        """Return the tracked role names as they appear in reports."""
        return self.search_roles()[WTTJ]

    def _word_list(
        self, table_name: str, parse_row: Callable[[Row], object], defaults: Sequence
    ) -> Sequence:
        """Load a lookup table, falling back to ``defaults`` if it is missing. Raise if the data folder itself is missing."""
        if not files.exists(self.spark, self.path(table_name)) and files.exists(
            self.spark, self.root
        ):
            log.info("%s has no %s; using the built-in list", self.root, table_name)
            return defaults
        return [
            parse_row(row)
            for row in collect_lookup_table(self.table(table_name), table_name)
        ]
