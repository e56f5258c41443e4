"""DuckDB SQL for frequent skill itemsets, built recursively by adding one skill per iteration."""

from offerlens.plans.shared_sql import LABELLED_JOBS

FREQUENT_SKILL_SETS = f"""
WITH RECURSIVE {LABELLED_JOBS},
tags AS MATERIALIZED (SELECT source, job_id, unnest(skills) AS skill FROM postings),
total AS MATERIALIZED (SELECT count(*) AS n_all FROM postings),
held (source, job_id, bundle) AS (
    SELECT source, job_id, [skill] FROM tags
    UNION ALL
    SELECT source, job_id, list_append(bundle, skill)
    FROM held JOIN tags USING (source, job_id), total WHERE skill > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, skill) >= greatest(10, n_all / 100)
)
SELECT array_to_string(bundle, ',') AS skills, len(bundle)::INTEGER AS n_skills, count(*) AS n_postings,
    count(*) / n_all AS share
FROM held, total WHERE len(bundle) > 1 GROUP BY bundle, n_all
"""
