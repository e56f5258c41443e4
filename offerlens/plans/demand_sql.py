"""DuckDB SQL for the demand reports."""

from offerlens.plans.curation_sql import NORMALIZED_OFFERS_CTE
from offerlens.plans.shared_sql import (
    LABELLED_JOBS,
    normalized,
    top_k_counts_subquery,
    skill_tags_sql,
    matched_regions_subquery,
    role_class_subquery,
)


def _top_skills_per_group(relation: str, group_key: str, k: int) -> str:
    top_skills_sql = top_k_counts_subquery(
        f"(SELECT {group_key}, unnest(skills) AS skill FROM {relation})",
        group_key,
        "skill",
        k,
    )
    return f"(SELECT {group_key}, string_agg(skill, ',' ORDER BY position) AS leaders FROM {top_skills_sql} GROUP BY {group_key})"


TOP_VACANCY_SKILLS = f"""
WITH {NORMALIZED_OFFERS_CTE},
vacancies AS (
    SELECT * FROM mapped
    QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY date_partition DESC, source, job_id) = 1
)
SELECT row_number() OVER (ORDER BY count(*) DESC, skill)::INTEGER AS position, skill, count(*) AS n,
    count(*) / (SELECT count(*) FROM vacancies) AS share
FROM (SELECT unnest({skill_tags_sql("description_full")}) AS skill FROM vacancies)
GROUP BY skill QUALIFY position <= 15
"""

SKILL_SHARES_BY_ROLE = f"""
WITH {LABELLED_JOBS},
permanent AS (
    SELECT *, count(*) OVER (PARTITION BY role_class) AS n_role
    FROM {role_class_subquery("postings")} WHERE type_contrat = 'CDI'
)
SELECT role_class, skill,
    row_number() OVER (PARTITION BY role_class ORDER BY count(*) DESC, skill)::INTEGER AS position,
    n_role, count(*) AS n_skill, count(*) / n_role AS share
FROM (SELECT role_class, n_role, unnest(skills) AS skill FROM permanent)
GROUP BY role_class, skill, n_role
"""

SKILL_PAIRS = f"""
WITH {LABELLED_JOBS},
tags AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS n
    FROM (SELECT source, job_id, unnest(skills) AS skill FROM postings)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    count(*) / (SELECT count(*) FROM postings) AS share,
    count(*) * (SELECT count(*) FROM postings) / (a.n * b.n) AS lift
FROM tags a JOIN tags b USING (source, job_id) WHERE a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n
"""

SKILL_TREND = f"""
WITH {LABELLED_JOBS},
dated AS (
    SELECT date_trunc('week', date_publication)::DATE AS week_start, skills
    FROM postings WHERE date_publication IS NOT NULL
),
shares AS (
    SELECT week_start, skill, count(*) AS n_week, count(*) FILTER (list_contains(skills, skill)) AS n_skill,
        n_skill / n_week AS share
    FROM dated, (SELECT DISTINCT unnest(skills) AS skill FROM dated) GROUP BY week_start, skill
)
SELECT this.*, earlier.share AS previous_share
FROM shares this LEFT JOIN shares earlier ON earlier.skill = this.skill AND earlier.week_start = this.week_start - 7
"""

REGIONAL_DEMAND = f"""
WITH {LABELLED_JOBS},
placed AS (SELECT *, unnest(matched) AS region_name FROM {matched_regions_subquery("postings")})
SELECT region_name, count(job_id) AS n_postings, count(DISTINCT entreprise) AS n_companies,
    median(salary) AS median_salary, coalesce(any_value(leaders), '') AS top_skills
FROM (SELECT DISTINCT region_name FROM search_regions)
LEFT JOIN placed USING (region_name)
LEFT JOIN {_top_skills_per_group("placed", "region_name", 5)} USING (region_name)
GROUP BY region_name
"""

COMPANY_PROFILES = f"""
WITH {LABELLED_JOBS},
named AS (SELECT *, {normalized("entreprise")} AS company FROM {role_class_subquery("postings")} WHERE company <> '')
SELECT company, count(*) AS n_postings, count(DISTINCT source)::INTEGER AS n_sources,
    count(DISTINCT ville) AS n_cities, any_value(commonest.role_class) AS main_role,
    median(salary) AS median_salary, coalesce(any_value(leaders), '') AS top_skills
FROM named
JOIN {top_k_counts_subquery("named", "company", "role_class", 1)} commonest USING (company)
LEFT JOIN {_top_skills_per_group("named", "company", 3)} USING (company)
GROUP BY company
"""
