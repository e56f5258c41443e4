"""DuckDB SQL for the dashboard queries."""

from offerlens.plans.shared_sql import (
    LABELLED_JOBS,
    NEWEST_FIRST,
    percent,
    top_k_counts_subquery,
    matched_regions_subquery,
    role_class_subquery,
)

_ROW_KEY = "date_partition, source, job_id"
_POSITION = f"row_number() OVER (PARTITION BY date_partition ORDER BY {NEWEST_FIRST}) AS position"
_MEDIAN_OR_ZERO = "coalesce(trunc(median(salary)), 0)::INTEGER AS median_salary"
_CURRENT_QUARTER = "date_partition = (SELECT max(date_partition) FROM jobs) AND date_publication >= date_partition - 90"

_URL = """
    CASE WHEN source = 'wttj' AND url_publique IS NOT NULL THEN url_publique
    ELSE 'https://search.example/search?q=' || replace(coalesce(titre, ''), ' ', '+') || '+'
        || replace(coalesce(entreprise, ''), ' ', '+') || '+site:'
        || if(source = 'wttj', 'wttj.example', 'ft.example')
    END"""


def _escape_html(expr: str) -> str:
    return f"""replace(replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')"""


_ANCHOR = f"""'<a href="' || {_escape_html(_URL)} || '" target="_blank">' || {_escape_html("coalesce(titre, '')")} || '</a>'"""

_DISPLAY_COLUMNS = f"""
    if(is_new, 'NEW', '') AS badge, {_ANCHOR} AS titre_link, strftime(date_publication, '%d/%m/%Y') AS date_text,
    entreprise, ville, contract AS contrat,
    CASE
        WHEN coalesce(salaire_min, 0) = 0 THEN 'N/R'
        WHEN coalesce(salaire_max, 0) = 0 THEN format('{{:,}} €', salaire_min)
        ELSE format('{{:,}}-{{:,}} €', salaire_min, salaire_max)
    END AS salaire,
    coalesce(remote_label, 'N/R') AS remote, experience,
    coalesce(list_aggregate(list_filter(skills_nlp, lambda tag: tag IS NOT NULL)[:4], 'string_agg', ', '), 'N/R')
        AS skills"""


def _kpis(relation: str, group_expr: str) -> str:
    return f"""
    SELECT {group_expr}, count(*) AS total, {percent("count(salaire_min)", "count(*)")} AS salary_pct,
        count(salary) AS n_plausible, {percent("count(salary)", "count(*)")} AS plausible_pct, {_MEDIAN_OR_ZERO},
        {percent("(count(*) FILTER (remote = 'fulltime'))", "count(*)")} AS full_remote_pct,
        count(*) FILTER (is_new) AS new_postings
    FROM {relation}"""


def _breakdowns(relation: str) -> str:
    return f"""
    SELECT date_partition, dimension, label, count(*) AS n
    FROM (
        SELECT date_partition, unnest(['source', 'contract', 'remote', 'experience']) AS dimension,
            unnest([source, contract, coalesce(remote_label, 'Non renseigné'), experience]) AS label
        FROM {relation}
    ) GROUP BY ALL"""


def _top_skills(relation: str) -> str:
    return top_k_counts_subquery(
        f"(SELECT date_partition, unnest(skills) AS skill FROM {relation})",
        "date_partition",
        "skill",
        15,
    )


EARLY_CAREER_FILTERS = {
    "source": "source = 'france-travail'",
    "contracts": "type_contrat IN ('CDI', 'CDD')",
    "days": "date_publication >= date_partition - 30",
    "bands": "experience <> 'Senior (5+ ans)'",
    "roles": "regexp_matches(lower(titre), 'data engineer|data analyst|développeur full stack|devops')",
    "regions": "list_has_any(matched, ['Île-de-France', 'Auvergne-Rhône-Alpes', 'Occitanie'])",
}

EARLY_CAREER_POSTINGS = f"""
WITH {LABELLED_JOBS}
SELECT {_ROW_KEY}, {_POSITION}, titre, entreprise, ville, type_contrat, experience_annees, salaire_min, date_publication
FROM {matched_regions_subquery("jobs")} WHERE {" AND ".join(EARLY_CAREER_FILTERS.values())}
"""

EARLY_CAREER_FUNNEL = f"""
WITH {LABELLED_JOBS},
checked AS (
    SELECT date_partition,
        list_transform([{", ".join(EARLY_CAREER_FILTERS.values())}], lambda passed: passed IS TRUE) AS passes
    FROM {matched_regions_subquery("jobs")}
)
SELECT date_partition, step::INTEGER AS step, {list(EARLY_CAREER_FILTERS)}[step] AS filter_name, count(*) AS n_rows,
    count(*) FILTER (passes[step]) AS n_alone, count(*) FILTER (list_bool_and(passes[:step])) AS n_so_far,
    count(*) FILTER (list_bool_and(passes[:step - 1] || passes[step + 1:])) AS n_without
FROM checked, range(1, 7) AS steps (step) GROUP BY date_partition, step
"""

OVERVIEW = f"""
WITH {LABELLED_JOBS},
shown AS (SELECT * FROM jobs WHERE {_CURRENT_QUARTER} AND type_contrat IN ('CDI', 'CDD', 'Freelance'))
SELECT panel, unnest(['total', 'salary_pct', 'median_salary', 'full_remote_pct', 'new_postings']) AS label,
    unnest([total, salary_pct, median_salary, full_remote_pct, new_postings]) AS value
FROM ({_kpis("shown", "'kpi' AS panel")})
UNION ALL SELECT dimension, label, n FROM ({_breakdowns("shown")})
UNION ALL SELECT 'company', entreprise, n FROM {top_k_counts_subquery("shown", "date_partition", "entreprise", 10)}
UNION ALL SELECT 'skill', skill, n FROM {_top_skills("shown")}
"""

SECOND_LISTING_PAGE = f"""
WITH {LABELLED_JOBS}
SELECT {_POSITION}, job_id, {_DISPLAY_COLUMNS}, source, count(*) OVER () AS total,
    ceil(count(*) OVER () / 25)::BIGINT AS page_count
FROM jobs WHERE {_CURRENT_QUARTER}
QUALIFY position BETWEEN 26 AND 50
"""

HEADLINE_KPIS = (
    f"WITH {LABELLED_JOBS} {_kpis('jobs', 'date_partition')} GROUP BY date_partition"
)

BREAKDOWNS = f"WITH {LABELLED_JOBS} {_breakdowns('jobs')}"

FILTER_CUBE = f"""
WITH {LABELLED_JOBS}
SELECT date_partition, (3 - bit_count(grouping(jobs.source, jobs.contract, jobs.experience)))::INTEGER AS depth,
    coalesce(jobs.source, 'all') AS source, coalesce(jobs.contract, 'all') AS contract,
    coalesce(jobs.experience, 'all') AS experience, count(*) AS total, count(salaire_min) AS n_with_salary,
    count(*) FILTER (remote = 'fulltime') AS n_full_remote, count(*) FILTER (is_new) AS new_postings,
    {_MEDIAN_OR_ZERO}
FROM jobs GROUP BY date_partition, CUBE (jobs.source, jobs.contract, jobs.experience)
"""

TOP_COMPANIES = f"SELECT * FROM {top_k_counts_subquery('curated_jobs', 'date_partition', 'entreprise', 10)}"

TOP_SKILLS = f"WITH {LABELLED_JOBS} SELECT * FROM {_top_skills('jobs')}"

ROLE_DEMAND = """
SELECT date_partition, role, count(*) FILTER (named) AS n_all,
    count(*) FILTER (named AND age <= 1) AS n_1, count(*) FILTER (named AND age <= 3) AS n_3,
    count(*) FILTER (named AND age <= 7) AS n_7, count(*) FILTER (named AND age <= 30) AS n_30,
    count(*) FILTER (named AND age <= 90) AS n_90
FROM (
    SELECT *, contains(lower(titre), lower(role)) AS named, date_partition - date_publication AS age
    FROM curated_jobs, search_roles
) GROUP BY ALL
"""

MATCHED_REGIONS = f"""
WITH {LABELLED_JOBS}
SELECT {_ROW_KEY}, coalesce(array_to_string(matched, '|'), '') AS regions, len(matched)::INTEGER AS n_regions
FROM {matched_regions_subquery("jobs")}
"""

ROLE_CLASSES = (
    f"SELECT {_ROW_KEY}, role_class, rule_no FROM {role_class_subquery('curated_jobs')}"
)

COMPANY_TYPES = f"WITH {LABELLED_JOBS} SELECT {_ROW_KEY}, company_type FROM jobs"

WHOLE_LISTING = (
    f"WITH {LABELLED_JOBS} SELECT {_ROW_KEY}, {_POSITION}, {_DISPLAY_COLUMNS} FROM jobs"
)

POSTING_LINKS = (
    f"SELECT {_ROW_KEY}, {_URL} AS url, {_ANCHOR} AS anchor FROM curated_jobs"
)

# Defines the ``passing`` CTE: one row per curated record and matching saved search.
SAVED_SEARCH_MATCHES_CTE = f"""
{LABELLED_JOBS},
passing AS (
    SELECT search_id, job.*
    FROM {matched_regions_subquery("jobs")} job, saved_searches wanted
    WHERE (coalesce(list_count(roles), 0) = 0
            OR list_bool_or(list_transform(roles, lambda role: contains(lower(titre), lower(role)))))
        AND (coalesce(wanted.source, '') IN ('', job.source))
        AND (coalesce(list_count(contracts), 0) = 0 OR list_contains(contracts, type_contrat))
        AND (coalesce(list_count(bands), 0) = 0 OR list_contains(bands, experience))
        AND (coalesce(list_count(regions), 0) = 0 OR list_has_any(regions, matched))
        AND (coalesce(max_age_days, 0) = 0 OR date_partition - date_publication <= max_age_days)
)"""

SAVED_SEARCH_RESULTS = f"""
WITH {SAVED_SEARCH_MATCHES_CTE}
SELECT search_id, date_partition, count(job_id) AS total, count(*) FILTER (is_new) AS new_postings,
    {_MEDIAN_OR_ZERO}, first(source ORDER BY {NEWEST_FIRST}) AS newest_source,
    first(job_id ORDER BY {NEWEST_FIRST}) AS newest_job_id
FROM (SELECT DISTINCT search_id, date_partition FROM saved_searches, curated_jobs)
LEFT JOIN passing USING (search_id, date_partition)
GROUP BY search_id, date_partition
"""

_WORD_PATTERN = r"'[\p{L}\p{N}]+'"

MOST_RELEVANT_POSTINGS = f"""
WITH {LABELLED_JOBS},
texts AS (
    SELECT source, job_id, regexp_extract_all(lower(concat(titre, ' ', description_full)), {_WORD_PATTERN}) AS words
    FROM postings
),
uses AS (
    SELECT source, job_id, word, length, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT source, job_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY 1, 2, 3, 4
),
scored AS (
    SELECT role, source, job_id, count(*)::INTEGER AS n_matched, sum(
        ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS score
    FROM (SELECT DISTINCT role, unnest(regexp_extract_all(lower(role), {_WORD_PATTERN})) AS word FROM search_roles)
    JOIN uses USING (word), (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM texts)
    GROUP BY ALL
)
SELECT role, row_number() OVER (PARTITION BY role ORDER BY round(score, 6) DESC, source, job_id)::INTEGER AS position,
    source, job_id, n_matched, score
FROM scored QUALIFY position <= 25
"""
