"""DuckDB SQL for the curation steps."""

from offerlens.plans.shared_sql import (
    CONTRACT_LABELS,
    collapse_whitespace,
    normalized,
    skill_tags_sql,
    truncate_to_int,
)

_PROFILE_TEXT = collapse_whitespace(
    "regexp_replace(regexp_replace(coalesce(profile, ''), '<[^>]+>', ' ', 'g'), '&[a-zA-Z]+;', ' ', 'g')"
)


def _day(expr: str) -> str:
    pattern = r"^[\t-\r ]*([0-9]{4}-[0-9]{2}-[0-9]{2})(T| |[\t-\r ]*$)"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS DATE)"


def normalize_city_sql(city: str) -> str:
    """Build an expression that strips the department prefix and district suffix from a normalized city."""
    return f"regexp_replace(regexp_replace({city}, '^([0-9]{{2,3}}|2a|2b) - ', ''), ' [0-9]{{1,2}}$', '')"


def normalized_offers_cte(
    ft_table: str = "ft_offers", wttj_table: str = "wttj_offers"
) -> str:
    """Build the ``mapped`` CTE: distinct offers from both feeds in the common schema, without skill tags."""
    return f"""
    ft_parsed AS (
        SELECT DISTINCT *,
            list_transform(
                regexp_extract_all(replace(salaire.libelle, ' ', ''), '[0-9]+(?:[.,][0-9]+)?'),
                lambda amount: replace(amount, ',', '.')::DOUBLE
            ) AS amounts,
            CASE
                WHEN coalesce(len(amounts), 0) < 2 THEN NULL
                WHEN contains(lower(salaire.libelle), 'an') THEN 'annuel'
                WHEN regexp_matches(lower(salaire.libelle), 'mensuel|mois') THEN 'mensuel'
                WHEN regexp_matches(lower(salaire.libelle), 'horaire|heure') THEN 'horaire'
                ELSE 'annuel'
            END AS period,
            CASE period WHEN 'annuel' THEN 1 WHEN 'mensuel' THEN 12 WHEN 'horaire' THEN 1820 END AS factor
        FROM {ft_table}
    ),
    wttj_parsed AS (
        SELECT DISTINCT *, CASE salary_period WHEN 'daily' THEN 220 WHEN 'monthly' THEN 12 ELSE 1 END AS factor
        FROM {wttj_table}
    ),
    stacked AS (
        SELECT id AS job_id, 'france-travail' AS source, intitule AS titre, entreprise.nom AS entreprise,
            lieuTravail.libelle AS ville, lieuTravail.libelle AS region,
            CASE left(lower(typeContrat), 3)
                WHEN 'cdi' THEN 'CDI' WHEN 'cdd' THEN 'CDD' WHEN 'mis' THEN 'Intérim'
                WHEN 'fre' THEN 'Freelance' WHEN 'sta' THEN 'Stage' WHEN 'alt' THEN 'Alternance'
                ELSE nullif(typeContrat, '')
            END AS type_contrat,
            NULL::VARCHAR AS remote,
            CASE WHEN contains(lower(experienceLibelle), 'débutant') THEN 0
                ELSE try_cast(regexp_extract(experienceLibelle, '[0-9]+') AS INTEGER)
            END AS experience_annees,
            {truncate_to_int("amounts[1] * factor")} AS salaire_min, {truncate_to_int("amounts[2] * factor")} AS salaire_max,
            period AS salaire_periode, secteurActiviteLibelle AS secteur,
            trancheEffectifEtab AS taille_entreprise, formations[1].niveauLibelle AS niveau_etudes,
            description AS description_full, {_day("dateCreation")} AS date_publication,
            NULL::VARCHAR AS url_publique, run_date AS date_partition
        FROM ft_parsed
        UNION ALL
        SELECT objectID, 'wttj', name, organization.name, offices[1].city, offices[1].state,
            CASE lower(contract_type)
                WHEN 'full_time' THEN 'CDI' WHEN 'part_time' THEN 'CDD' WHEN 'temporary' THEN 'Intérim'
                WHEN 'freelance' THEN 'Freelance' WHEN 'internship' THEN 'Stage'
                WHEN 'apprenticeship' THEN 'Alternance' ELSE nullif(contract_type, '')
            END,
            CASE WHEN remote = 'partial' THEN 'hybrid' WHEN remote IN ('fulltime', 'punctual', 'no') THEN remote END,
            {truncate_to_int("experience_level_minimum")},
            {truncate_to_int("salary_minimum * factor")}, {truncate_to_int("salary_maximum * factor")}, 'annuel',
            sectors[1].parent_name, try_cast(organization.nb_employees AS INTEGER)::VARCHAR, NULL,
            coalesce(list_aggregate(key_missions, 'string_agg', ' '), '') || ' ' || {_PROFILE_TEXT},
            {_day("published_at")}, url_publique, run_date
        FROM wttj_parsed
    ),
    mapped AS MATERIALIZED (
        SELECT *,
            md5({normalized("titre")} || '|' || {normalized("entreprise")} || '|' || {normalized("ville")})
                AS dedup_key
        FROM stacked
    )"""


def tag_skills_sql(relation: str) -> str:
    """Build a query that adds comma-separated skill tags to normalized offers, returning all 21 columns."""
    return f"""
    SELECT * EXCLUDE (dedup_key),
        coalesce(array_to_string({skill_tags_sql("description_full")}, ','), '') AS skills_nlp, dedup_key
    FROM {relation}"""


NORMALIZED_OFFERS_CTE = normalized_offers_cte()

DEDUPLICATED_OFFERS = """(
    SELECT * FROM mapped
    QUALIFY row_number() OVER (PARTITION BY date_partition, dedup_key ORDER BY source, job_id) = 1
)"""

_OFFER_COLUMNS = "date_partition AS run_date, job_id"
_SALARY_COLUMNS = "salaire_min, salaire_max, salaire_periode"

DESCRIPTIONS = f"""
SELECT DISTINCT run_date, objectID AS job_id, {_PROFILE_TEXT} AS profile_text,
    coalesce(list_aggregate(key_missions, 'string_agg', ' '), '') || ' ' || profile_text AS description_full
FROM wttj_offers
"""

SKILL_TAGS = f"""
SELECT DISTINCT run_date, id AS job_id, coalesce(array_to_string(tags, ','), '') AS skills,
    len(tags)::INTEGER AS n_skills
FROM (SELECT run_date, id, {skill_tags_sql("description")} AS tags FROM ft_offers)
"""

FT_SALARIES = f"WITH {NORMALIZED_OFFERS_CTE} SELECT {_OFFER_COLUMNS}, {_SALARY_COLUMNS} FROM mapped WHERE source = 'france-travail'"

WTTJ_SALARIES = f"WITH {NORMALIZED_OFFERS_CTE} SELECT {_OFFER_COLUMNS}, {_SALARY_COLUMNS} FROM mapped WHERE source = 'wttj'"

EXPERIENCE_YEARS = f"WITH {NORMALIZED_OFFERS_CTE} SELECT source, {_OFFER_COLUMNS}, experience_annees FROM mapped"

NORMALIZED_CODES = f"WITH {NORMALIZED_OFFERS_CTE} SELECT source, {_OFFER_COLUMNS}, type_contrat, remote FROM mapped"

PUBLICATION_DATES = f"""
WITH {NORMALIZED_OFFERS_CTE}
SELECT source, {_OFFER_COLUMNS}, date_publication, (date_partition - date_publication)::INTEGER AS age_days FROM mapped
"""

DEDUP_KEYS = f"WITH {NORMALIZED_OFFERS_CTE} SELECT source, {_OFFER_COLUMNS}, dedup_key FROM mapped"

NORMALIZED_FT_OFFERS = f"WITH {NORMALIZED_OFFERS_CTE} {tag_skills_sql('mapped')} WHERE source = 'france-travail'"

NORMALIZED_WTTJ_OFFERS = (
    f"WITH {NORMALIZED_OFFERS_CTE} {tag_skills_sql('mapped')} WHERE source = 'wttj'"
)

DUPLICATE_GROUPS = f"""
WITH {NORMALIZED_OFFERS_CTE}
SELECT source, {_OFFER_COLUMNS}, dedup_key, row_number() OVER preference = 1 AS kept,
    first(source) OVER preference AS kept_source, first(job_id) OVER preference AS kept_job_id,
    count(*) OVER (PARTITION BY date_partition, dedup_key) AS group_size
FROM mapped
WINDOW preference AS (PARTITION BY date_partition, dedup_key ORDER BY source, job_id)
"""

RULE_VIOLATIONS = f"""
WITH {NORMALIZED_OFFERS_CTE},
stated AS (
    SELECT 'france-travail' AS source, run_date AS date_partition, id AS job_id,
        salaire.libelle <> '' AS states_salary, NULL AS currency
    FROM ft_offers
    UNION
    SELECT 'wttj', run_date, objectID, salary_minimum IS NOT NULL, salary_currency FROM wttj_offers
)
SELECT * FROM (
    SELECT source, {_OFFER_COLUMNS}, unnest([
        CASE WHEN {normalized("titre")} = '' THEN 'no_title' END,
        CASE WHEN {normalized("entreprise")} = '' THEN 'no_company' END,
        CASE WHEN {normalized("ville")} = '' THEN 'no_city' END,
        CASE WHEN date_publication IS NULL THEN 'no_date' END,
        CASE WHEN states_salary AND salaire_min IS NULL THEN 'unread_salary' END,
        CASE WHEN salaire_max < salaire_min THEN 'inverted_salary' END,
        CASE WHEN salaire_min <= 15000 OR salaire_min >= 200000 THEN 'implausible_salary' END,
        CASE WHEN currency <> 'EUR' THEN 'foreign_currency' END,
        CASE WHEN type_contrat NOT IN {CONTRACT_LABELS} THEN 'unknown_contract' END
    ]) AS rule
    FROM mapped JOIN stated USING (source, date_partition, job_id)
) WHERE rule IS NOT NULL
"""

FEED_OVERLAP = f"""
WITH {NORMALIZED_OFFERS_CTE},
vacancies AS (
    SELECT date_partition AS run_date, matching, title, company,
        if(matching = 'loose', {normalize_city_sql("city")}, city) AS place,
        bool_or(source <> 'wttj') AS in_ft, bool_or(source = 'wttj') AS in_wttj
    FROM (
        SELECT *, {normalized("titre")} AS title, {normalized("entreprise")} AS company,
            {normalized("ville")} AS city
        FROM mapped
    ), (VALUES ('strict'), ('loose')) AS matchings (matching)
    WHERE '' NOT IN (title, company, city)
    GROUP BY ALL
)
SELECT run_date, matching, count(*) FILTER (NOT in_wttj) AS ft_only, count(*) FILTER (NOT in_ft) AS wttj_only,
    count(*) FILTER (in_ft AND in_wttj) AS in_both, in_both / count(*) AS overlap
FROM vacancies GROUP BY run_date, matching
"""

_PLAIN_FIELDS = (
    "titre",
    "entreprise",
    "ville",
    "region",
    "type_contrat",
    "remote",
    "experience_annees",
    "secteur",
    "taille_entreprise",
    "niveau_etudes",
    "description_full",
    "date_publication",
    "url_publique",
)


def _is_populated(value: str) -> str:
    return f"coalesce({collapse_whitespace(f'{value}::VARCHAR')} <> '', false)"


LOST_VALUES = f"""
WITH {NORMALIZED_OFFERS_CTE},
vacancies AS (
    SELECT date_partition AS run_date, field,
        first({_is_populated("value")} ORDER BY source, job_id) AS in_kept, bool_or({_is_populated("value")}) AS in_any
    FROM (SELECT COLUMNS(* EXCLUDE (date_partition))::VARCHAR, date_partition FROM ({tag_skills_sql("mapped")}))
    UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(_PLAIN_FIELDS)}, {_SALARY_COLUMNS}, skills_nlp))
    GROUP BY date_partition, field, dedup_key
)
SELECT run_date, field, count(*) AS n_vacancies, count(*) FILTER (NOT in_kept) AS n_missing,
    count(*) FILTER (in_any AND NOT in_kept) AS n_recoverable
FROM vacancies GROUP BY ALL
"""

_MERGE_ORDER_COLUMNS = {name: name for name in _PLAIN_FIELDS} | dict.fromkeys(
    _SALARY_COLUMNS.split(", "), "salaire_min"
)
_FIRST_POPULATED_VALUES = ", ".join(
    f"first({name} ORDER BY NOT {_is_populated(order_column)}, source, job_id) AS {name}"
    for name, order_column in _MERGE_ORDER_COLUMNS.items()
)
_MERGED_FIELDS = [*_MERGE_ORDER_COLUMNS, "skills_nlp"]

MERGED_RECORDS = f"""
WITH {NORMALIZED_OFFERS_CTE},
offers AS (
    SELECT *, row_number() OVER (vacancy ORDER BY source, job_id) AS place, count(*) OVER vacancy AS n_offers
    FROM (SELECT DISTINCT * FROM ({tag_skills_sql("mapped")})) WINDOW vacancy AS (PARTITION BY date_partition, dedup_key)
),
merged AS (
    SELECT date_partition, dedup_key, {_FIRST_POPULATED_VALUES},
        ltrim(array_to_string(list_sort(list_distinct(flatten(list(string_split(skills_nlp, ','))))), ','), ',')
            AS skills_nlp
    FROM offers WHERE place = 1 OR {_is_populated("titre")} AND {_is_populated("entreprise")} GROUP BY 1, 2
)
SELECT kept.* EXCLUDE (place) REPLACE ({", ".join(f"merged.{name} AS {name}" for name in _MERGED_FIELDS)}),
    {" + ".join(f"(merged.{name} IS DISTINCT FROM kept.{name})::INTEGER" for name in _MERGED_FIELDS)} AS n_filled
FROM offers kept JOIN merged ON kept.date_partition = merged.date_partition AND kept.dedup_key = merged.dedup_key
WHERE place = 1
"""
