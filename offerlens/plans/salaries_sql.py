"""DuckDB SQL for the salary benchmarks."""

from offerlens.plans.shared_sql import LABELLED_JOBS, percent, role_class_subquery

BENCHMARK_PANELS = f"""
WITH {LABELLED_JOBS},
today AS (SELECT * FROM jobs WHERE date_partition = (SELECT max(date_partition) FROM jobs)),
paid AS (SELECT * FROM {role_class_subquery("today")} WHERE salary IS NOT NULL)
SELECT 'coverage' AS panel, 'all' AS label, count(salary) AS n, {percent("count(salary)", "count(*)")} AS pct,
    NULL::DOUBLE AS median, NULL::INTEGER AS low, NULL::INTEGER AS high
FROM today HAVING n > 0
UNION ALL
SELECT 'role', role_class, count(*), NULL, median(salary), NULL, NULL FROM paid GROUP BY role_class
UNION ALL
SELECT 'company_type', company_type, count(*), NULL, trunc(median(salary)), min(salary), max(salary)
FROM paid GROUP BY company_type
UNION ALL
SELECT 'experience', experience, count(*), NULL, NULL, NULL, NULL
FROM paid WHERE experience <> 'Non renseigné' GROUP BY experience
"""

MEDIANS_BY_ROLE = f"""
WITH {LABELLED_JOBS}
SELECT date_partition, role_class,
    row_number() OVER (PARTITION BY date_partition ORDER BY median(salary), role_class)::INTEGER AS position,
    count(*) AS n, median(salary) AS median_salary
FROM {role_class_subquery("jobs")} WHERE salary IS NOT NULL GROUP BY date_partition, role_class
"""

SALARY_BY_COMPANY_TYPE = f"""
WITH {LABELLED_JOBS}
SELECT date_partition, company_type, count(*) AS n, trunc(median(salary))::INTEGER AS median_salary,
    min(salary) AS min_salary, max(salary) AS max_salary, format('{{:,}} €', median_salary) AS median_text
FROM jobs WHERE salary IS NOT NULL GROUP BY date_partition, company_type
"""

EXPERIENCE_POINTS = f"""
WITH {LABELLED_JOBS}
SELECT date_partition, source, job_id, experience AS exp_cat, salaire_min
FROM jobs WHERE salary IS NOT NULL AND experience_annees IS NOT NULL
"""

SALARY_GRID = f"""
WITH {LABELLED_JOBS}
SELECT (3 - bit_count(grouping(p.role_class, p.company_type, p.experience)))::INTEGER AS depth,
    coalesce(p.role_class, 'all') AS role_class, coalesce(p.company_type, 'all') AS company_type,
    coalesce(p.experience, 'all') AS experience, count(*) AS n, quantile_cont(salary, 0.25) AS p25,
    quantile_cont(salary, 0.5) AS p50, quantile_cont(salary, 0.75) AS p75
FROM {role_class_subquery("postings")} p WHERE salary IS NOT NULL AND type_contrat = 'CDI'
GROUP BY ROLLUP (p.role_class, p.company_type, p.experience) HAVING n > 0
"""

SALARY_OUTLIERS = f"""
WITH {LABELLED_JOBS},
fences AS (
    SELECT contract, experience, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM postings GROUP BY contract, experience HAVING count(salary) >= 8
)
SELECT source, job_id, contract, experience, salaire_min, low_fence, high_fence,
    if(salaire_min < low_fence, 'low', 'high') AS side
FROM postings JOIN fences USING (contract, experience)
WHERE salaire_min NOT BETWEEN low_fence AND high_fence
"""

SKILL_PREMIUMS = f"""
WITH {LABELLED_JOBS}
SELECT role_class, skill, count(*) FILTER (asks) AS n_with, count(*) FILTER (NOT asks) AS n_without,
    median(salary) FILTER (asks) AS median_with, median(salary) FILTER (NOT asks) AS median_without,
    median_with - median_without AS premium
FROM (
    SELECT *, list_contains(skills, skill) AS asks
    FROM {role_class_subquery("postings")}, (SELECT DISTINCT unnest(skills) AS skill FROM postings)
    WHERE salary IS NOT NULL
) GROUP BY role_class, skill HAVING least(n_with, n_without) >= 3
"""

WEEKLY_MEDIANS = f"""
WITH {LABELLED_JOBS},
weeks AS (
    SELECT date_trunc('week', date_publication)::DATE AS week_start, role_class, count(*) AS n,
        median(salary) AS median_salary
    FROM {role_class_subquery("postings")}
    WHERE type_contrat = 'CDI' AND salary IS NOT NULL AND date_publication IS NOT NULL GROUP BY ALL
)
SELECT week.*, week.median_salary - earlier.median_salary AS change
FROM weeks week
LEFT JOIN weeks earlier ON earlier.role_class = week.role_class AND earlier.week_start = week.week_start - 7
"""
