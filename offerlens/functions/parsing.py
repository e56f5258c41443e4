"""Normalize feed-specific labels and codes to canonical values. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from offerlens.feeds import FT, Feed
from offerlens.functions.literals import map_lookup

MONTHS_PER_YEAR = 12
WORKING_DAYS_PER_YEAR = 220
WORKING_HOURS_PER_YEAR = 1820

# Each entry is (canonical contract label, FT code prefix, WTTJ code).
CONTRACTS = (
    ("CDI", "cdi", "full_time"),
    ("CDD", "cdd", "part_time"),
    ("Intérim", "mis", "temporary"),
    ("Freelance", "fre", "freelance"),
    ("Stage", "sta", "internship"),
    ("Alternance", "alt", "apprenticeship"),
)

# Maps WTTJ remote-work codes to canonical values.
REMOTE_CODES = {
    "fulltime": "fulltime",
    "partial": "hybrid",
    "punctual": "punctual",
    "no": "no",
}

_AMOUNT_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
_SALARY_RANGE_PATTERN = f"^[^0-9]*+({_AMOUNT_PATTERN})[^0-9]++({_AMOUNT_PATTERN})"
_ISO_DATE_PATTERN = r"^\s*((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|\s*\z)"


def regexp_extract_as(
    text: Column, pattern: str, data_type: str, group: int = 1
) -> Column:
    """Extract a capture group from the first match and cast it to ``data_type``. Null if unmatched or out of range."""
    return get(regexp_extract_all(text, lit(pattern), group), 0).try_cast(data_type)


def salary_range(label: Column) -> tuple[Column, Column]:
    """Extract the first two numbers from a salary label. Both are null if there are fewer than two.

    Plain spaces are treated as thousands separators and commas as decimal separators.
    """
    normalized = replace(replace(label, lit(" ")), lit(","), lit("."))
    return regexp_extract_as(
        normalized, _SALARY_RANGE_PATTERN, "DOUBLE", 1
    ), regexp_extract_as(normalized, _SALARY_RANGE_PATTERN, "DOUBLE", 2)


def salary_period(label: Column) -> Column:
    """Infer the pay period from a salary label.

    Keywords are matched as substrings and annual is checked first, so any 'an', even in 'restaurant',
    makes a label annual. This is kept for consistency with historical data, which was parsed the same way.
    """
    lowered = lower(label)
    return (
        when(lowered.contains("an"), "annuel")
        .when(lowered.rlike("mensuel|mois"), "mensuel")
        .when(lowered.rlike("horaire|heure"), "horaire")
        .otherwise("annuel")
    )


def annualize(
    amount: Column, period: Column, periods_per_year: dict[str, int]
) -> Column:
    """Convert pay per period to whole euros per year. Unknown periods are treated as annual."""
    factor = coalesce(map_lookup(periods_per_year, period, "INT"), lit(1))
    return (amount * factor).try_cast("INT")


def parse_experience(label: Column) -> Column:
    """Parse years of experience from an FT label: 0 for entry level, otherwise the first number, ignoring its unit."""
    return when(lower(label).contains("débutant"), 0).otherwise(
        regexp_extract_as(label, "([0-9]+)", "INT")
    )


def normalize_contract(code: Column, feed: Feed) -> Column:
    """Map a feed's contract code to its canonical label. Unknown codes pass through; empty strings become null."""
    if feed == FT:
        label = map_lookup(
            {ft_prefix: label for label, ft_prefix, _ in CONTRACTS},
            substring(lower(code), 1, 3),
        )
    else:
        label = map_lookup(
            {wttj_code: label for label, _, wttj_code in CONTRACTS}, lower(code)
        )
    return coalesce(label, when(code != "", code))


def normalize_remote(code: Column) -> Column:
    """Map a WTTJ remote-work code to its canonical value, or null if unknown."""
    return map_lookup(REMOTE_CODES, code)


def publication_date(timestamp_text: Column) -> Column:
    """Extract the date part of an ISO timestamp, ignoring its UTC offset and the session time zone."""
    return regexp_extract_as(timestamp_text, _ISO_DATE_PATTERN, "DATE")


def first_nested(items: Column, field: str) -> Column:
    """Return a field of the first struct in an array, or null if the array is null or empty."""
    return get(items[field], 0)
