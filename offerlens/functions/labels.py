"""Categories and flags used to group curated rows in reports. Each expression references curated columns by name."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    lit,
    lower,
    weekday,
    when,
)

from offerlens.functions.literals import map_lookup
from offerlens.functions.matching import contains_any, find_keyword_labels
from offerlens.functions.parsing import CONTRACTS, regexp_extract_as
from offerlens.functions.text import WHITE_SPACE, null_to_empty
from offerlens.schemas import PARTITION_COLUMN
from offerlens.vocabulary import REGIONS, ROLE_RULES, SERVICE_FIRMS, Region, RoleRule

# Display labels used in reports.
OTHER = "Autre"
UNKNOWN = "Non renseigné"
CONTRACT_LABELS = [label for label, _, _ in CONTRACTS]
REMOTE_LABELS = {
    "fulltime": "Full remote",
    "hybrid": "Hybride",
    "punctual": "Occasionnel",
    "no": "Présentiel",
}
JUNIOR = "Junior (0-2 ans)"
CONFIRMED = "Confirmé (3-5 ans)"
SENIOR = "Senior (5+ ans)"

# Annual salaries at or beyond these bounds are assumed to be parsing errors or unconverted amounts.
SALARY_FLOOR, SALARY_CEILING = 15_000, 200_000
STARTUP_BELOW, LARGE_GROUP_ABOVE = 200, 5_000
NEW_POSTING_MAX_AGE_DAYS = 2


def experience_band() -> Column:
    """Bucket the required years of experience into junior, mid-level, senior or unknown."""
    years = col("experience_annees")
    return (
        when(years <= 2, JUNIOR)
        .when(years <= 5, CONFIRMED)
        .when(years > 5, SENIOR)
        .otherwise(UNKNOWN)
    )


def contract_group() -> Column:
    """Return the canonical contract label, mapping feed-specific codes and nulls to ``OTHER``."""
    contract = col("type_contrat")
    return when(contract.isin(CONTRACT_LABELS), contract).otherwise(OTHER)


def remote_label(default: str = UNKNOWN) -> Column:
    """Return the display label for the remote-work policy."""
    return coalesce(map_lookup(REMOTE_LABELS, col("remote")), lit(default))


def company_type(service_firms: Iterable[str] = SERVICE_FIRMS) -> Column:
    """Classify a company as an IT services firm by name, otherwise as a large enterprise or startup by headcount.

    A null headcount is treated as 0; non-numeric values, such as FT's size bands, map to ``OTHER``.
    """
    company_size = coalesce(col("taille_entreprise"), lit("0"))
    integer_pattern = rf"^[{WHITE_SPACE}]*+([+-]?[0-9]++)[{WHITE_SPACE}]*+\z"
    headcount = regexp_extract_as(company_size, integer_pattern, "DOUBLE")
    return (
        when(contains_any(lower("entreprise"), service_firms), "ESN")
        .when(headcount > LARGE_GROUP_ABOVE, "Grand groupe")
        .when(headcount < STARTUP_BELOW, "Startup")
        .otherwise(OTHER)
    )


def _first_matching_rule_field(
    rules: Iterable[RoleRule], field: str, default: Column
) -> Column:
    """Return ``field`` of the lowest-numbered rule that matches the title, regardless of keyword position."""
    title = lower("titre")
    case_expr = when(title.isNull(), default)
    for rule in sorted(rules):
        for keyword in rule.keywords:
            case_expr = case_expr.when(title.contains(keyword), getattr(rule, field))
    return case_expr.otherwise(default)


def role_class(rules: Iterable[RoleRule] = ROLE_RULES) -> Column:
    """Return the role assigned by the title rules, or ``OTHER`` if no rule matches."""
    return _first_matching_rule_field(rules, "role_class", lit(OTHER))


def role_rule_no(rules: Iterable[RoleRule] = ROLE_RULES) -> Column:
    """Return the number of the rule that determines ``role_class``, or null if no rule matches."""
    return _first_matching_rule_field(rules, "rule_no", lit(None).cast("BIGINT"))


def roles_in_title(roles: Iterable[str]) -> Column:
    """Return the roles that occur in the title as literal substrings, ignoring case."""
    return find_keyword_labels(lower("titre"), [(role.lower(), role) for role in roles])


def location_text() -> Column:
    """Concatenate and lowercase the city and region for region keyword matching."""
    return lower(
        concat(null_to_empty(col("ville")), lit(" "), null_to_empty(col("region")))
    )


def matched_regions(regions: Iterable[Region] = REGIONS) -> Column:
    """Return the sorted names of all regions with a keyword in the location. Free text may match several."""
    keyword_labels = [
        (keyword, region.name) for region in regions for keyword in region.keywords
    ]
    return find_keyword_labels(location_text(), keyword_labels)


def has_plausible_salary(
    lower_bound: int = SALARY_FLOOR, upper_bound: int = SALARY_CEILING
) -> Column:
    """Check whether the minimum salary is strictly between the bounds. Null if the salary is missing."""
    return (col("salaire_min") > lower_bound) & (col("salaire_min") < upper_bound)


def plausible_salary() -> Column:
    """Return the minimum salary if it is plausible, otherwise null."""
    return when(has_plausible_salary(), col("salaire_min"))


def age_days(as_of: date | None = None) -> Column:
    """Return the days from publication to ``as_of`` (default: the row's run day). Never uses the system clock."""
    return datediff(
        col(PARTITION_COLUMN) if as_of is None else lit(as_of), "date_publication"
    )


def publication_week() -> Column:
    """Return the Monday on or before the publication date."""
    return date_sub("date_publication", weekday("date_publication"))


def is_new(as_of: date | None = None) -> Column:
    """Check whether the posting was published no earlier than two days before ``as_of``. Never null."""
    return coalesce(age_days(as_of) <= NEW_POSTING_MAX_AGE_DAYS, lit(False))
