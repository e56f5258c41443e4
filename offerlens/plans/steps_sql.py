"""DuckDB SQL for the individual steps. Most reuse the queries for the full jobs and dashboard sections."""

from offerlens.plans.curation_sql import DESCRIPTIONS, NORMALIZED_OFFERS_CTE
from offerlens.plans.dashboard_sql import (
    BREAKDOWNS,
    EARLY_CAREER_FILTERS,
    HEADLINE_KPIS,
    WHOLE_LISTING,
)
from offerlens.plans.ingestion_sql import ARRIVALS_CTE
from offerlens.plans.shared_sql import (
    LABELLED_JOBS,
    NEWEST_FIRST,
    matched_regions_subquery,
)

_ROW_KEY = "date_partition, source, job_id"
_INGESTED_OFFERS = f"""
WITH {ARRIVALS_CTE}
SELECT source, run_date, job_id, search_no, page_no, pos, offer ->> if(source = 'wttj', 'name', 'intitule') AS title
FROM arrivals"""
_RAW_CODES = """(
    SELECT 'france-travail' AS source, run_date AS date_partition, id AS job_id, typeContrat AS contract_code,
        NULL AS remote_code
    FROM ft_offers
    UNION ALL SELECT 'wttj', run_date, objectID, contract_type, remote FROM wttj_offers
)"""


def _code_mapping_sql(code: str, label: str, condition: str = "true") -> str:
    return f"""
    WITH {NORMALIZED_OFFERS_CTE}
    SELECT source, {code} AS code, count(DISTINCT (date_partition, job_id)) AS n_offers, {label} AS label
    FROM mapped JOIN {_RAW_CODES} USING ({_ROW_KEY}) WHERE {condition} GROUP BY ALL"""


def _filter_jobs_sql(condition: str, *columns: str) -> str:
    return f"WITH {LABELLED_JOBS} SELECT {', '.join([_ROW_KEY, *columns])} FROM {matched_regions_subquery('jobs')} WHERE {condition}"


def _count_by_dimension_sql(dimension: str) -> str:
    return f"SELECT date_partition, label AS {dimension}, n FROM ({BREAKDOWNS}) WHERE dimension = '{dimension}'"


FT_PAGE_OFFERS = f"{_INGESTED_OFFERS} WHERE source = 'france-travail'"
WTTJ_PAGE_OFFERS = f"{_INGESTED_OFFERS} WHERE source = 'wttj'"
FRENCH_WTTJ_OFFERS = (
    f"{WTTJ_PAGE_OFFERS} AND list_contains(offer ->> '$.offices[*].country_code', 'FR')"
)
DEDUPLICATED_OFFERS = f"{_INGESTED_OFFERS} WHERE fate = 'kept'"
SUCCESSFUL_SEARCH_PAGES = f"WITH {ARRIVALS_CTE} SELECT source, search_no, page_no, run_date, status FROM landed WHERE NOT failed"
WTTJ_LINKS = """
SELECT DISTINCT run_date, objectID AS job_id,
    'https://wttj.example/fr/companies/' || nullif(organization.slug, '') || '/jobs/' || nullif(slug, '')
        AS url_publique
FROM wttj_offers
"""

PLAIN_TEXT_PROFILES = f"SELECT run_date, job_id, profile_text FROM ({DESCRIPTIONS})"
CONTRACT_CODES = _code_mapping_sql("contract_code", "type_contrat")
REMOTE_CODES = _code_mapping_sql("remote_code", "remote", "source = 'wttj'")
FIRST_LIST_VALUES = f"""
WITH {NORMALIZED_OFFERS_CTE} SELECT source, date_partition AS run_date, job_id, ville, region, secteur, niveau_etudes FROM mapped
"""
UNIONED_OFFERS = f"WITH {NORMALIZED_OFFERS_CTE} SELECT mapped.* FROM mapped JOIN {_RAW_CODES} USING ({_ROW_KEY})"

ROLE_FILTERED_ROWS = _filter_jobs_sql(EARLY_CAREER_FILTERS["roles"], "titre")
SOURCE_FILTERED_ROWS = _filter_jobs_sql(EARLY_CAREER_FILTERS["source"])
CONTRACT_FILTERED_ROWS = _filter_jobs_sql(
    EARLY_CAREER_FILTERS["contracts"], "type_contrat"
)
RECENT_ROWS = _filter_jobs_sql(EARLY_CAREER_FILTERS["days"], "date_publication")
EXPERIENCE_FILTERED_ROWS = _filter_jobs_sql(
    EARLY_CAREER_FILTERS["bands"], "experience_annees"
)
REGION_FILTERED_ROWS = _filter_jobs_sql(
    EARLY_CAREER_FILTERS["regions"], "ville", "region"
)
PLAUSIBLE_SALARY_ROWS = _filter_jobs_sql("salary IS NOT NULL", "salaire_min")

DAILY_TOTALS = f"SELECT date_partition, total FROM ({HEADLINE_KPIS})"
SALARY_SHARES = f"SELECT date_partition, salary_pct FROM ({HEADLINE_KPIS})"
MEDIAN_SALARIES = f"SELECT date_partition, median_salary FROM ({HEADLINE_KPIS})"
REMOTE_SHARES = f"SELECT date_partition, full_remote_pct FROM ({HEADLINE_KPIS})"
NEW_POSTING_COUNTS = f"SELECT date_partition, new_postings FROM ({HEADLINE_KPIS})"
SALARY_COVERAGE = (
    f"SELECT date_partition, n_plausible, plausible_pct FROM ({HEADLINE_KPIS})"
)
COUNTS_BY_SOURCE = _count_by_dimension_sql("source")
COUNTS_BY_CONTRACT = _count_by_dimension_sql("contract")
COUNTS_BY_REMOTE = _count_by_dimension_sql("remote")
COUNTS_BY_EXPERIENCE = _count_by_dimension_sql("experience")

LISTING_POSITIONS = f"""
SELECT {_ROW_KEY}, date_publication, row_number() OVER (PARTITION BY date_partition ORDER BY {NEWEST_FIRST}) AS position
FROM curated_jobs
"""
FIRST_PAGE = f"""
SELECT * EXCLUDE (date_partition), count(*) OVER () AS total, ceil(count(*) OVER () / 25)::BIGINT AS page_count
FROM ({LISTING_POSITIONS}) WHERE date_partition = (SELECT max(date_partition) FROM curated_jobs)
QUALIFY position <= 25
"""
EXPERIENCE_BANDS = f"SELECT {_ROW_KEY}, experience FROM ({WHOLE_LISTING})"
CONTRACT_GROUPS = f"SELECT {_ROW_KEY}, contrat FROM ({WHOLE_LISTING})"
REMOTE_LABELS = f"SELECT {_ROW_KEY}, remote FROM ({WHOLE_LISTING})"
NEW_FLAGS = f"WITH {LABELLED_JOBS} SELECT {_ROW_KEY}, is_new FROM jobs"
FORMATTED_SALARIES = f"SELECT {_ROW_KEY}, salaire FROM ({WHOLE_LISTING})"
SKILL_PREVIEWS = f"SELECT {_ROW_KEY}, skills FROM ({WHOLE_LISTING})"
FORMATTED_DATES = f"SELECT {_ROW_KEY}, date_text FROM ({WHOLE_LISTING})"
