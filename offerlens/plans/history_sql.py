"""DuckDB SQL for the history reports."""

from offerlens.plans.shared_sql import (
    LABELLED_JOBS,
    collapse_whitespace,
    role_class_subquery,
)

_TRACKED_COLUMNS = [
    "titre",
    "entreprise",
    "ville",
    "type_contrat",
    "remote",
    "salaire_min",
    "salaire_max",
]
_TRACKED_COLUMNS_SQL = ", ".join(_TRACKED_COLUMNS)
_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN today.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in _TRACKED_COLUMNS
)

POSTING_VERSIONS = f"""
WITH marked AS (
    SELECT *, ({_TRACKED_COLUMNS_SQL}) IS DISTINCT FROM lag(({_TRACKED_COLUMNS_SQL})) OVER timeline AS starts_version
    FROM curated_jobs WINDOW timeline AS (PARTITION BY source, job_id ORDER BY date_partition)
),
numbered AS (
    SELECT *, count_if(starts_version) OVER (PARTITION BY source, job_id ORDER BY date_partition) AS number
    FROM marked
)
SELECT source, job_id, number::INTEGER AS version_no, min(date_partition) AS valid_from,
    max(date_partition) AS last_seen,
    lead(min(date_partition)) OVER (PARTITION BY source, job_id ORDER BY number) AS valid_to, {_TRACKED_COLUMNS_SQL}
FROM numbered GROUP BY source, job_id, number, {_TRACKED_COLUMNS_SQL}
"""

DAILY_CHANGES = f"""
WITH runs AS (
    SELECT date_partition, lag(date_partition) OVER (ORDER BY date_partition) AS previous_day
    FROM (SELECT DISTINCT date_partition FROM curated_jobs)
),
compared AS (
    SELECT date_partition, source, job_id, previous_day, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS differing,
        CASE
            WHEN today.dedup_key IS NULL THEN if(earlier.dedup_key IS NULL, NULL, 'gone')
            WHEN first_seen = date_partition THEN 'new'
            WHEN earlier.dedup_key IS NULL THEN 'back'
            WHEN differing <> '' THEN 'edited'
        END AS kind
    FROM runs
    CROSS JOIN (SELECT source, job_id, min(date_partition) AS first_seen FROM curated_jobs GROUP BY ALL)
    LEFT JOIN curated_jobs today USING (date_partition, source, job_id)
    LEFT JOIN (SELECT * RENAME (date_partition AS previous_day) FROM curated_jobs) earlier
        USING (previous_day, source, job_id)
)
SELECT date_partition, source, job_id, previous_day, kind, if(kind = 'edited', differing, '') AS changed_columns
FROM compared WHERE kind IS NOT NULL AND previous_day IS NOT NULL
"""

SURVIVAL_CURVES = f"""
WITH {LABELLED_JOBS},
lives AS (
    SELECT role_class, (date_partition - first_seen + 1)::INTEGER AS days_online,
        date_partition = (SELECT max(date_partition) FROM jobs) AS is_open
    FROM {role_class_subquery("postings")}
    JOIN (SELECT source, job_id, min(date_partition) AS first_seen FROM jobs GROUP BY ALL) USING (source, job_id)
    WHERE first_seen > (SELECT min(date_partition) FROM jobs)
),
exits AS (
    SELECT role_class, days_online,
        (sum(count(*)) OVER (PARTITION BY role_class ORDER BY days_online DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (NOT is_open) AS n_closed, count(*) FILTER (is_open) AS n_open
    FROM lives GROUP BY role_class, days_online
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY role_class ORDER BY days_online) AS survival
FROM exits
"""

REPOSTED_OFFERS = """
WITH vacancies AS (
    SELECT dedup_key, count(DISTINCT (source, job_id)) AS n_postings, count(DISTINCT source)::INTEGER AS n_sources,
        list(job ORDER BY date_partition, source, job_id) AS seen
    FROM curated_jobs job GROUP BY dedup_key
)
SELECT dedup_key, n_postings, n_sources, seen[1].date_partition AS first_seen,
    seen[-1].date_partition AS last_seen, seen[1].job_id AS first_job_id, seen[-1].job_id AS last_job_id,
    seen[-1].titre AS titre, seen[-1].entreprise AS entreprise,
    seen[-1].salaire_min::BIGINT - seen[1].salaire_min AS salary_change
FROM vacancies WHERE n_postings > 1
"""

FIELD_COMPLETENESS = f"""
WITH texts AS (
    SELECT date_partition, source, if(len(skills_nlp) = 0, '', 'tags') AS skills_nlp,
        COLUMNS(* EXCLUDE (date_partition, source, job_id, dedup_key, skills_nlp))::VARCHAR
    FROM curated_jobs
)
SELECT date_partition, source, field, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER ({collapse_whitespace("value")} = '') AS n_blank, (n_rows - n_null - n_blank) / n_rows AS filled_share
FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (date_partition, source))))
GROUP BY date_partition, source, field
"""

RUN_VOLUMES = """
WITH runs AS (SELECT source, date_partition, count(*) AS n FROM curated_jobs GROUP BY ALL),
calendar AS (
    SELECT source, unnest(generate_series(
        min(date_partition), (SELECT max(date_partition) FROM runs), INTERVAL 1 DAY
    ))::DATE AS date_partition
    FROM runs GROUP BY source
)
SELECT *,
    CASE
        WHEN n_rows = 0 THEN 'missed' WHEN n_rows < usual_rows * 0.75 THEN 'low'
        WHEN n_rows > usual_rows * 1.25 THEN 'high' ELSE 'usual'
    END AS status
FROM (
    SELECT source, date_partition, coalesce(n, 0) AS n_rows, (
        SELECT avg(n) FROM runs earlier
        WHERE earlier.source = calendar.source AND calendar.date_partition - earlier.date_partition BETWEEN 1 AND 7
    ) AS usual_rows
    FROM calendar LEFT JOIN runs USING (source, date_partition)
)
"""

COLLECTION_LAGS = """
WITH firsts AS (
    SELECT source, (date_partition - date_publication)::INTEGER AS lag_days FROM curated_jobs
    QUALIFY date_partition = min(date_partition) OVER (PARTITION BY source, job_id)
        AND date_partition > min(date_partition) OVER ()
)
SELECT DISTINCT source, lag_days, count(*) OVER (PARTITION BY source, lag_days) AS n_postings,
    cume_dist() OVER (PARTITION BY source ORDER BY lag_days) AS share_within
FROM firsts WHERE lag_days IS NOT NULL
"""
