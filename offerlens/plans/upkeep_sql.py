"""DuckDB SQL for the reports that evaluate the manually maintained rules."""

from offerlens.plans.curation_sql import NORMALIZED_OFFERS_CTE
from offerlens.plans.shared_sql import (
    LABELLED_JOBS,
    collapse_whitespace,
    matched_regions_subquery,
    role_class_subquery,
)

SALARY_LABEL_PATTERNS = f"""
WITH {NORMALIZED_OFFERS_CTE},
labelled AS (
    SELECT DISTINCT 'france-travail' AS source, id AS job_id, run_date AS date_partition, salaire.libelle AS label
    FROM ft_offers QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
)
SELECT {collapse_whitespace("regexp_replace(lower(label), '[0-9]+', '#', 'g')")} AS pattern, count(*) AS n_offers,
    count(salaire_min) AS n_read, count(*) FILTER (salaire_min BETWEEN 15001 AND 199999) AS n_plausible,
    count(*) FILTER (salaire_max < salaire_min) AS n_inverted, min(label) AS example
FROM mapped JOIN labelled USING (source, job_id, date_partition) WHERE label <> '' GROUP BY pattern
"""

ROLE_RULE_ACCURACY = f"""
WITH {LABELLED_JOBS},
checked AS (
    SELECT role_labels.role_class AS label, posting.role_class AS ruled
    FROM {role_class_subquery("postings")} posting JOIN role_labels USING (source, job_id)
)
SELECT role_class, count(*) FILTER (label = role_class) AS n_labelled,
    count(*) FILTER (ruled = role_class) AS n_ruled,
    count(*) FILTER (label = role_class AND ruled = role_class) AS n_agreed,
    n_agreed / nullif(n_ruled, 0) AS precision, n_agreed / nullif(n_labelled, 0) AS recall
FROM (SELECT DISTINCT unnest([label, ruled]) AS role_class FROM checked), checked GROUP BY role_class
"""

UNRESOLVED_PLACES = f"""
WITH {LABELLED_JOBS}
SELECT ville, region, coalesce(array_to_string(matched, '|'), '') AS regions, count(*) AS n_postings
FROM {matched_regions_subquery("postings")} WHERE len(matched) <> 1 GROUP BY ALL
"""
