"""DuckDB SQL for the expected output of the batch jobs."""

from offerlens.plans.curation_sql import (
    NORMALIZED_OFFERS_CTE,
    DEDUPLICATED_OFFERS,
    normalized_offers_cte,
    tag_skills_sql,
)
from offerlens.plans.ingestion_sql import ARRIVALS_CTE, PUBLIC_URL
from offerlens.plans.shared_sql import LABELLED_JOBS, skill_tags_sql

_FT_JSON_SCHEMA = """{
    "id": "VARCHAR", "intitule": "VARCHAR", "description": "VARCHAR", "dateCreation": "VARCHAR",
    "entreprise": {"nom": "VARCHAR"}, "lieuTravail": {"libelle": "VARCHAR"}, "typeContrat": "VARCHAR",
    "experienceLibelle": "VARCHAR", "salaire": {"libelle": "VARCHAR"}, "secteurActiviteLibelle": "VARCHAR",
    "trancheEffectifEtab": "VARCHAR", "formations": [{"niveauLibelle": "VARCHAR"}]
}"""

_WTTJ_JSON_SCHEMA = """{
    "objectID": "VARCHAR", "name": "VARCHAR", "published_at": "VARCHAR",
    "organization": {"name": "VARCHAR", "nb_employees": "BIGINT"},
    "offices": [{"city": "VARCHAR", "state": "VARCHAR"}], "contract_type": "VARCHAR", "remote": "VARCHAR",
    "experience_level_minimum": "DOUBLE", "salary_minimum": "DOUBLE", "salary_maximum": "DOUBLE",
    "salary_period": "VARCHAR", "sectors": [{"parent_name": "VARCHAR"}], "key_missions": ["VARCHAR"],
    "profile": "VARCHAR"
}"""


def _control_totals_sql(relation: str) -> str:
    return f"""
    SELECT date_partition, source, count(*) AS n_rows, count(salaire_min) AS n_with_salary,
        coalesce(sum(salaire_min), 0)::BIGINT AS salary_sum, sum(len(skills_nlp))::BIGINT AS n_tags,
        min(dedup_key) AS least_key, max(job_id) AS greatest_job_id
    FROM {relation} GROUP BY ALL"""


SNAPSHOT_SIZES = """
SELECT 'france-travail' AS source, run_date, count(*) AS n_offers, count(DISTINCT id) AS n_ids
FROM ft_offers GROUP BY run_date
UNION ALL SELECT 'wttj', run_date, count(*), count(DISTINCT objectID) FROM wttj_offers GROUP BY run_date
"""

RAW_OFFER_FIELDS = """
SELECT 'france-travail' AS source, run_date, id AS job_id, intitule AS title, entreprise.nom AS company,
    description AS body_text, len(formations)::INTEGER AS n_items
FROM ft_offers
UNION ALL
SELECT 'wttj', run_date, objectID, name, organization.name, profile, len(offices)::INTEGER FROM wttj_offers
"""

LATEST_CURATED_DAY = f"""
WITH {NORMALIZED_OFFERS_CTE} {tag_skills_sql(DEDUPLICATED_OFFERS)} WHERE date_partition = (SELECT max(date_partition) FROM mapped)
"""

CURATED_FROM_PAGES = f"""
WITH {ARRIVALS_CTE},
ft_landed AS (
    SELECT unnest(from_json(offer, '{_FT_JSON_SCHEMA}')), run_date
    FROM arrivals WHERE source = 'france-travail' AND fate = 'kept'
),
wttj_landed AS (
    SELECT unnest(from_json(offer, '{_WTTJ_JSON_SCHEMA}')), {PUBLIC_URL} AS url_publique, run_date
    FROM arrivals WHERE source = 'wttj' AND fate = 'kept'
),
{normalized_offers_cte("ft_landed", "wttj_landed")}
{tag_skills_sql(DEDUPLICATED_OFFERS)}
"""

BACKFILLED_TOTALS = f"""
WITH {NORMALIZED_OFFERS_CTE},
stored AS (
    SELECT *, {skill_tags_sql("description_full")} AS skills_nlp FROM {DEDUPLICATED_OFFERS}
    UNION ALL BY NAME
    SELECT * FROM curated_jobs WHERE date_partition NOT IN (SELECT date_partition FROM mapped)
)
{_control_totals_sql("stored")}
"""

STORED_TOTALS = _control_totals_sql("curated_jobs")

REGISTERED_TOTALS = """
SELECT date_partition, source,
    count(*) FILTER (date_partition < (SELECT max(date_partition) FROM curated_jobs)) AS rows_before,
    count(*) AS rows_after, coalesce(sum(length(description_full)), 0)::BIGINT AS description_chars,
    sum(len(skills_nlp))::BIGINT AS n_tags
FROM curated_jobs GROUP BY date_partition, source
"""

LATEST_STORED_DAY = """
SELECT * REPLACE (coalesce(list_aggregate(skills_nlp, 'string_agg', ','), '') AS skills_nlp)
FROM curated_jobs WHERE date_partition = (SELECT max(date_partition) FROM curated_jobs)
"""

MERGED_POSTINGS = """
SELECT source, job_id, min(date_partition) OVER posting AS first_seen, date_partition AS last_seen,
    (count(*) OVER posting)::INTEGER AS days_seen, date_partition = max(date_partition) OVER () AS active,
    titre, entreprise, salaire_min, dedup_key
FROM curated_jobs
WINDOW posting AS (PARTITION BY source, job_id)
QUALIFY date_partition = max(date_partition) OVER posting
"""

TAG_CHANGES = f"""
WITH {LABELLED_JOBS}
SELECT date_partition, source, job_id,
    coalesce(array_to_string(list_filter(tags, lambda tag: tag NOT IN skills), ','), '') AS added,
    coalesce(array_to_string(list_filter(skills, lambda tag: tag NOT IN tags), ','), '') AS removed,
    len(tags)::INTEGER AS n_skills
FROM (SELECT *, {skill_tags_sql("description_full")} AS tags FROM jobs)
WHERE tags <> skills
"""
