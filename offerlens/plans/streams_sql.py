"""DuckDB SQL for the streaming jobs' final output tables, independent of micro-batch boundaries."""

from offerlens.plans.curation_sql import (
    NORMALIZED_OFFERS_CTE,
    DEDUPLICATED_OFFERS,
    tag_skills_sql,
)
from offerlens.plans.dashboard_sql import SAVED_SEARCH_MATCHES_CTE
from offerlens.plans.ingestion_sql import ARRIVALS_CTE
from offerlens.plans.shared_sql import LABELLED_JOBS, normalized

KEPT_ARRIVALS = f"""
WITH {ARRIVALS_CTE}
SELECT source, run_date, job_id, search_no, page_no, pos, offer ->> if(source = 'wttj', 'name', 'intitule') AS title
FROM arrivals WHERE fate = 'kept'
"""

FEED_HEALTH = f"""
WITH {ARRIVALS_CTE}
SELECT source, make_timestamp(epoch_us(fetched_at) // 600000000 * 600000000) AS window_start,
    count(*) AS n_pages, count(reason) AS n_bad, count(*) FILTER (status = 429) AS n_throttled,
    sum(len(offers))::BIGINT AS n_offers, n_bad * 10 > n_pages AS alarm
FROM landed GROUP BY source, window_start
"""

ALL_CURATED_DAYS = f"WITH {NORMALIZED_OFFERS_CTE} {tag_skills_sql(DEDUPLICATED_OFFERS)}"

CROSS_FEED_PAIRS = f"""
WITH {NORMALIZED_OFFERS_CTE},
named AS (SELECT * FROM mapped WHERE {normalized("titre")} <> '' AND {normalized("entreprise")} <> '')
SELECT DISTINCT dedup_key, ft.job_id AS ft_id, wttj.job_id AS wttj_id
FROM named ft JOIN named wttj USING (dedup_key)
WHERE ft.source = 'france-travail' AND wttj.source = 'wttj' AND abs(ft.date_partition - wttj.date_partition) <= 1
"""

ROLLING_SKILL_DEMAND = f"""
WITH {LABELLED_JOBS}
SELECT date_publication + later::INTEGER AS window_end, skill, count(DISTINCT (source, job_id)) AS n_postings
FROM (SELECT source, job_id, date_publication, unnest(skills) AS skill FROM jobs), range(7) AS offsets (later)
WHERE date_publication IS NOT NULL GROUP BY ALL
"""

ONLINE_PERIODS = """
WITH days AS (SELECT DISTINCT dedup_key, date_partition FROM curated_jobs),
starts AS (
    SELECT dedup_key, date_partition AS first_day FROM days this
    WHERE NOT EXISTS (
        FROM days WHERE dedup_key = this.dedup_key AND this.date_partition - date_partition IN (1, 2)
    )
)
SELECT job.dedup_key, first_day, max(date_partition) AS last_day,
    count(DISTINCT date_partition)::INTEGER AS days_seen, count(DISTINCT (source, job_id)) AS n_postings
FROM curated_jobs job ASOF JOIN starts ON job.dedup_key = starts.dedup_key AND date_partition >= first_day
GROUP BY ALL
"""

# An alert may reference any one of the candidate rows for its search and vacancy.
ALERT_CANDIDATES = f"""
WITH {SAVED_SEARCH_MATCHES_CTE} SELECT search_id, dedup_key, source, job_id, date_partition FROM passing WHERE is_new
"""
