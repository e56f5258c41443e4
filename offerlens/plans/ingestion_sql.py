"""DuckDB SQL for the ingestion results and audits."""

from offerlens.plans.shared_sql import normalized


def _landed_pages_cte(table_suffix: str) -> str:
    """Build the ``landed`` CTE: the distinct pages of both feeds, with their failure reason and offers."""
    return f"""
checked AS (
    SELECT *, source = 'france-travail' AND status = 204 AS no_content,
        CASE
            WHEN status IS NULL THEN 'no_response'
            WHEN status >= 400 THEN 'http_error'
            WHEN no_content THEN NULL
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_body'
        END AS reason
    FROM (SELECT 'france-travail' AS source, * FROM ft_{table_suffix} UNION SELECT 'wttj', * FROM wttj_{table_suffix})
),
landed AS MATERIALIZED (
    SELECT * EXCLUDE (body),
        count(reason) OVER (PARTITION BY source, search_no) > 0 AS failed,
        CASE
            WHEN reason IS NOT NULL OR no_content THEN []
            WHEN source = 'wttj' THEN json_extract(body, '$.hits[*]')
            ELSE json_extract(body, '$.resultats[*]')
        END AS offers,
        CASE WHEN reason IS NULL AND source = 'wttj' THEN body -> 'nbPages' END AS page_count
    FROM checked
)"""


# ``arrivals``: each offer with its ingestion outcome in the ``fate`` column.
ARRIVALS_CTE = f"""{_landed_pages_cte("pages")},
flattened AS (
    SELECT *, offer ->> if(source = 'wttj', 'objectID', 'id') AS job_id,
        CASE
            WHEN failed THEN 'failed_search'
            WHEN source = 'wttj' AND list_contains(offer ->> '$.offices[*].country_code', 'FR') IS NOT TRUE
                THEN 'foreign'
            WHEN coalesce(job_id, '') = '' THEN 'no_id'
        END AS rejection
    FROM (
        SELECT * EXCLUDE (offers), unnest(offers) AS offer, (generate_subscripts(offers, 1) - 1)::INTEGER AS pos
        FROM landed
    )
),
arrivals AS MATERIALIZED (
    SELECT *, coalesce(rejection, if(row_number() OVER by_arrival = 1, 'kept', 'repeat')) AS fate
    FROM flattened
    WINDOW by_arrival AS (PARTITION BY source, run_date, job_id, rejection ORDER BY search_no, page_no, pos)
)"""

PUBLIC_URL = """
    'https://wttj.example/fr/companies/' || nullif(offer ->> '$.organization.slug', '')
    || '/jobs/' || nullif(offer ->> 'slug', '')
"""

INGESTED_FT_OFFERS = f"""
WITH {ARRIVALS_CTE}
SELECT run_date, job_id AS id, offer ->> 'intitule' AS intitule, offer ->> '$.entreprise.nom' AS entreprise_nom,
    offer ->> '$.salaire.libelle' AS salaire_libelle, offer ->> 'dateCreation' AS date_creation
FROM arrivals WHERE source = 'france-travail' AND fate = 'kept'
"""

INGESTED_WTTJ_OFFERS = f"""
WITH {ARRIVALS_CTE}
SELECT run_date, job_id AS object_id, offer ->> 'name' AS name,
    offer ->> '$.organization.name' AS organization_name,
    (offer ->> 'salary_minimum')::DOUBLE AS salary_minimum, {PUBLIC_URL} AS url_publique
FROM arrivals WHERE source = 'wttj' AND fate = 'kept'
"""

OFFER_OUTCOMES = f"WITH {ARRIVALS_CTE} SELECT source, search_no, page_no, pos, run_date, job_id, fate FROM arrivals"

FAILED_SEARCHES = f"""
WITH {ARRIVALS_CTE}
SELECT source, search_no, page_no AS first_bad_page, run_date, role, region_code, reason,
    count(*) OVER search AS n_pages, (sum(len(offers)) OVER search)::BIGINT AS offers_lost
FROM landed
WINDOW search AS (PARTITION BY source, search_no)
QUALIFY page_no = min(page_no) FILTER (reason IS NOT NULL) OVER search
"""

SEARCH_YIELD = f"""
WITH {ARRIVALS_CTE},
planned AS (
    SELECT 'france-travail' AS source, run_date, ft_role AS role, region_code
    FROM (SELECT DISTINCT run_date FROM ft_pages), search_roles, search_regions
    UNION
    SELECT 'wttj', run_date, role, 'all' FROM (SELECT DISTINCT run_date FROM wttj_pages), search_roles
)
SELECT source, run_date, role, region_code, count(DISTINCT search_no) AS n_searches,
    count(DISTINCT search_no) FILTER (failed) AS n_failed,
    coalesce(sum(len(offers)) FILTER (NOT failed), 0)::BIGINT AS n_offers
FROM planned
LEFT JOIN (SELECT * REPLACE (if(source = 'wttj', 'all', region_code) AS region_code) FROM landed)
    USING (source, run_date, role, region_code)
GROUP BY ALL
"""

STAGE_COUNTS = f"""
WITH {ARRIVALS_CTE},
keyed AS (
    SELECT run_date, source <> 'wttj' AS is_ft, fate, concat_ws('|',
        {normalized("offer ->> if(is_ft, '$.intitule', '$.name')")},
        {normalized("offer ->> if(is_ft, '$.entreprise.nom', '$.organization.name')")},
        {normalized("offer ->> if(is_ft, '$.lieuTravail.libelle', '$.offices[0].city')")}
    ) AS vacancy
    FROM arrivals WHERE fate NOT IN ('failed_search', 'foreign')
)
SELECT run_date,
    count(*) FILTER (is_ft) AS collected_ft, count(*) FILTER (NOT is_ft) AS collected_wttj,
    count(*) FILTER (is_ft AND fate = 'kept') AS unique_ft,
    count(*) FILTER (NOT is_ft AND fate = 'kept') AS unique_wttj,
    unique_ft + unique_wttj AS stacked,
    count(DISTINCT vacancy) FILTER (fate = 'kept') AS deduplicated,
    count(DISTINCT vacancy) FILTER (is_ft AND fate = 'kept') AS kept_ft,
    deduplicated - kept_ft AS kept_wttj
FROM (SELECT DISTINCT run_date FROM landed) LEFT JOIN keyed USING (run_date)
GROUP BY run_date
"""

SEARCH_OVERLAP = f"""
WITH {ARRIVALS_CTE},
finds AS (
    SELECT *, count(*) OVER (PARTITION BY source, run_date, role) AS n_role
    FROM (SELECT DISTINCT source, run_date, role, job_id FROM arrivals WHERE fate IN ('kept', 'repeat'))
)
SELECT source, run_date, a.role, b.role AS other_role, a.n_role, count(*) AS n_shared,
    count(*) / a.n_role AS share
FROM finds a JOIN finds b USING (source, run_date, job_id)
WHERE a.role <> b.role
GROUP BY source, run_date, a.role, b.role, a.n_role
"""

FIELD_DRIFT = f"""
WITH {ARRIVALS_CTE},
counts AS (
    SELECT source, run_date, field, count(*) AS n_offers,
        count(*) FILTER (list_contains(json_keys(offer), field)) AS n_present,
        count(*) FILTER (json_type(offer, '/' || field) = 'NULL') AS n_null
    FROM arrivals JOIN (SELECT DISTINCT source, unnest(json_keys(offer)) AS field FROM arrivals) USING (source)
    GROUP BY ALL
)
SELECT *,
    CASE sign(n_present) - lag(sign(n_present)) OVER (PARTITION BY source, field ORDER BY run_date)
        WHEN 1 THEN 'appeared' WHEN -1 THEN 'vanished' ELSE 'none'
    END AS drift
FROM counts
"""

INCOMPLETE_SEARCHES = f"""
WITH {_landed_pages_cte("page_log")},
searches AS (
    SELECT source, search_no, first(run_date ORDER BY page_no) AS run_date, first(role ORDER BY page_no) AS role,
        first(region_code ORDER BY page_no) AS region_code,
        last(CASE
            WHEN source <> 'wttj' THEN page_no + (len(offers) >= 150)::INTEGER
            WHEN json_type(page_count) LIKE '%BIGINT'
                THEN greatest(page_no, try_cast(page_count::VARCHAR AS INTEGER)::BIGINT - 1)
            ELSE page_no
        END ORDER BY page_no) AS last_page,
        count(*) AS n_pages, sum(len(offers))::BIGINT AS n_offers, list(page_no) AS stored
    FROM landed WHERE NOT failed GROUP BY source, search_no
)
SELECT * EXCLUDE (stored, missing), len(missing) AS n_missing, missing[1] AS first_missing
FROM (SELECT *, list_filter(range(last_page + 1), lambda n: NOT list_contains(stored, n)) AS missing FROM searches)
WHERE len(missing) > 0
"""
