"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability, using cross joins and whole-partition windows where that is clearest.
They are meant for small test datasets and share no logic with the Spark code they validate.
"""

from offerlens.vocabulary import SERVICE_FIRMS

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]"


def collapse_whitespace(text: str) -> str:
    """Build an expression that collapses and trims whitespace."""
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def normalized(text: str) -> str:
    """Build an expression that normalizes case and whitespace, treating null as an empty string."""
    return collapse_whitespace(f"lower(coalesce({text}, ''))")


def truncate_to_int(number: str) -> str:
    """Build an expression that truncates a number to a 32-bit integer, or returns null if the cast fails."""
    return f"try_cast(trunc({number}) AS INTEGER)"


def percent(part: str, total: str) -> str:
    """Build an expression for an integer percentage, rounding half to even."""
    return f"round_even({part}::DOUBLE / nullif({total}, 0) * 100, 0)::INTEGER"


def skill_tags_sql(text: str) -> str:
    """Build an expression for the sorted list of skill terms found in the text.

    The text is split on each term so that the adjacent characters can be checked for word boundaries.
    """
    return f"""coalesce((
        SELECT list(term ORDER BY term)
        FROM (SELECT term, string_split(' ' || lower({text}) || ' ', term) AS pieces FROM skill_terms)
        WHERE list_bool_or(list_transform(pieces, lambda piece, i:
            regexp_matches(right(term || piece, 1) || left(pieces[i + 1] || term, 1), '{NON_WORD_PATTERN}{{2}}')))
    ), [])"""


CONTRACT_LABELS = "('CDI', 'CDD', 'Stage', 'Alternance', 'Freelance', 'Intérim')"
NEWEST_FIRST = "date_publication DESC NULLS LAST, source, job_id"

# ``jobs``: the curated rows with every label that the reports use. ``postings``: each posting's latest row.
LABELLED_JOBS = f"""
jobs AS (
    SELECT *,
        CASE WHEN salaire_min > 15000 AND salaire_min < 200000 THEN salaire_min END AS salary,
        coalesce(date_publication >= date_partition - 2, false) AS is_new,
        list_sort(list_distinct(list_filter(skills_nlp, lambda tag: tag <> ''))) AS skills,
        lower(coalesce(ville, '') || ' ' || coalesce(region, '')) AS place,
        CASE WHEN type_contrat IN {CONTRACT_LABELS} THEN type_contrat ELSE 'Autre' END AS contract,
        CASE remote
            WHEN 'fulltime' THEN 'Full remote' WHEN 'hybrid' THEN 'Hybride'
            WHEN 'punctual' THEN 'Occasionnel' WHEN 'no' THEN 'Présentiel'
        END AS remote_label,
        CASE
            WHEN experience_annees IS NULL THEN 'Non renseigné'
            WHEN experience_annees <= 2 THEN 'Junior (0-2 ans)'
            WHEN experience_annees <= 5 THEN 'Confirmé (3-5 ans)'
            ELSE 'Senior (5+ ans)'
        END AS experience,
        CASE WHEN regexp_full_match({collapse_whitespace("coalesce(taille_entreprise, '0')")}, '[+-]?[0-9]+')
            THEN {collapse_whitespace("coalesce(taille_entreprise, '0')")}::DOUBLE
        END AS head_count,
        CASE
            WHEN regexp_matches(lower(entreprise), '{"|".join(SERVICE_FIRMS)}') THEN 'ESN'
            WHEN head_count > 5000 THEN 'Grand groupe'
            WHEN head_count < 200 THEN 'Startup'
            ELSE 'Autre'
        END AS company_type
    FROM curated_jobs
),
postings AS (
    SELECT * FROM jobs QUALIFY date_partition = max(date_partition) OVER (PARTITION BY source, job_id)
)"""


def role_class_subquery(table: str) -> str:
    """Build a subquery that adds ``role_class`` and ``rule_no`` to the table's rows."""
    return f"""(
        SELECT ruled.*, coalesce(role_rules.role_class, 'Autre') AS role_class
        FROM (
            SELECT *, (
                SELECT min(rule_no) FROM (SELECT rule_no, unnest(keywords) AS keyword FROM role_rules)
                WHERE contains(lower(titre), keyword)
            ) AS rule_no
            FROM {table}
        ) ruled LEFT JOIN role_rules USING (rule_no)
    )"""


def matched_regions_subquery(table: str) -> str:
    """Build a subquery that adds ``matched``, the sorted list of matching regions, to the table's rows."""
    return f"""(
        SELECT *, coalesce((
            SELECT list(DISTINCT region_name ORDER BY region_name)
            FROM (SELECT region_name, unnest(keywords) AS keyword FROM search_regions)
            WHERE contains(place, keyword)
        ), []) AS matched
        FROM {table}
    )"""


def top_k_counts_subquery(table: str, group: str, value: str, k: int) -> str:
    """Build a subquery for the ``k`` most frequent values per group, with their ``position`` and count ``n``."""
    return f"""(
        SELECT * FROM (
            SELECT {group}, rank() OVER (PARTITION BY {group} ORDER BY count(*) DESC, {value})::INTEGER AS position,
                {value}, count(*) AS n
            FROM {table} WHERE {value} IS NOT NULL GROUP BY {group}, {value}
        ) WHERE position <= {k}
    )"""
