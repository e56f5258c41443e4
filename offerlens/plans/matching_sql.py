"""DuckDB SQL for cross-feed matching and entity resolution, using all-pairs comparison."""

from offerlens.plans.curation_sql import NORMALIZED_OFFERS_CTE, normalize_city_sql
from offerlens.plans.shared_sql import normalized

CROSS_FEED_MATCHES = rf"""
WITH {NORMALIZED_OFFERS_CTE},
titles AS (
    SELECT source, job_id, {normalized("entreprise")} AS company, {normalize_city_sql(normalized("ville"))} AS city,
        list_distinct(regexp_extract_all(lower(titre), '[\p{{L}}\p{{N}}]{{2,}}')) AS words
    FROM mapped QUALIFY date_partition = max(date_partition) OVER (PARTITION BY source, job_id)
)
SELECT wttj.job_id AS wttj_id, ft.job_id AS ft_id,
    len(list_intersect(wttj.words, ft.words)) / len(list_distinct(wttj.words || ft.words)) AS similarity
FROM titles wttj JOIN titles ft USING (company, city)
WHERE wttj.source = 'wttj' AND ft.source = 'france-travail' AND company <> '' AND city <> ''
    AND len(wttj.words) > 0 AND similarity >= 0.75
QUALIFY row_number() OVER (PARTITION BY wttj_id ORDER BY similarity DESC, ft_id) = 1
"""

POSTING_IDENTITIES = """
WITH RECURSIVE sightings AS (
    SELECT {source: source, job_id: job_id} AS posting, dedup_key, min(date_partition) AS since
    FROM curated_jobs GROUP BY ALL
),
reached (posting, other) AS (
    SELECT posting, posting FROM sightings
    UNION
    SELECT reached.posting, b.posting
    FROM reached JOIN sightings a ON a.posting = reached.other JOIN sightings b USING (dedup_key)
)
SELECT reached.posting.source AS source, reached.posting.job_id AS job_id,
    min(other).source AS group_source, min(other).job_id AS group_job_id,
    count(DISTINCT other) AS n_postings, count(DISTINCT dedup_key) AS n_keys, min(since) AS first_seen
FROM reached JOIN sightings ON sightings.posting = reached.other
GROUP BY reached.posting
"""

COMPANY_NAME_VARIANTS = """
WITH RECURSIVE names AS (
    SELECT entreprise, count(*) AS n_rows, regexp_replace(
        trim(regexp_replace(strip_accents(lower(entreprise)), '[^a-z0-9]+', ' ', 'g')), ' (sa|sas|sasu|sarl)$', ''
    ) AS form
    FROM curated_jobs GROUP BY entreprise HAVING form <> ''
),
links AS MATERIALIZED (
    SELECT a.entreprise AS name, b.entreprise AS linked FROM names a, names b
    WHERE a.form = b.form OR (least(len(a.form), len(b.form)) >= 10 AND levenshtein(a.form, b.form) = 1)
),
reached (entreprise, other) AS (
    SELECT name, linked FROM links
    UNION
    SELECT entreprise, linked FROM reached JOIN links ON name = other
)
SELECT own.entreprise, own.n_rows, first(other ORDER BY member.n_rows DESC, other) AS canonical,
    count(*) AS group_names, sum(member.n_rows)::BIGINT AS group_rows
FROM names own JOIN reached USING (entreprise) JOIN names member ON member.entreprise = other
GROUP BY own.entreprise, own.n_rows
"""

TOP_EMPLOYERS = f"""
SELECT date_partition, rank() OVER (PARTITION BY date_partition ORDER BY count(*) DESC, canonical)::INTEGER AS position,
    canonical AS employer, count(*) AS n, count(DISTINCT entreprise) AS n_spellings
FROM ({COMPANY_NAME_VARIANTS}) JOIN curated_jobs USING (entreprise)
GROUP BY date_partition, canonical QUALIFY position <= 10
"""
