"""Dashboard filters, expressed as predicates on curated rows.

Filter values are treated as literals, never as SQL or patterns. A missing or empty filter, or 0 days,
matches all rows; otherwise rows with a null in the filtered column are excluded.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, lit, lower

from offerlens.functions import labels
from offerlens.functions.matching import contains_any
from offerlens.vocabulary import REGIONS, Region

Choices = Sequence[str | None] | None


def _non_null_choices(choices: Choices) -> list[str]:
    return [choice for choice in choices or () if choice is not None]


def filter_role(roles: Choices) -> Column:
    """Match rows whose title contains any of the roles (case-insensitive, accent-sensitive)."""
    phrases = [role.lower() for role in _non_null_choices(roles)]
    return contains_any(lower("titre"), phrases) if phrases else lit(True)


def filter_source(source: str | None) -> Column:
    """Match rows from the given feed."""
    return col("source") == source if source else lit(True)


def filter_contract(contracts: Choices) -> Column:
    """Match rows whose stored contract type is in ``contracts``."""
    selected = _non_null_choices(contracts)
    return col("type_contrat").isin(selected) if selected else lit(True)


def filter_recent(days: int | None, as_of: date | None = None) -> Column:
    """Match rows published no earlier than ``days`` days before ``as_of`` (default: the row's run day)."""
    if not days:
        return lit(True)
    if as_of is None:
        return labels.age_days() <= days
    return col("date_publication") >= date_sub(lit(as_of), days)


def filter_experience(bands: Choices) -> Column:
    """Match rows whose experience band is in ``bands``, which may include the unknown band."""
    selected = _non_null_choices(bands)
    return labels.experience_band().isin(selected) if selected else lit(True)


def filter_region(names: Choices, regions: Iterable[Region] = REGIONS) -> Column:
    """Match rows located in any of the named regions. Unknown region names match nothing."""
    selected = _non_null_choices(names)
    keywords = [
        keyword
        for region in regions
        if region.name in selected
        for keyword in region.keywords
    ]
    return contains_any(labels.location_text(), keywords) if selected else lit(True)


@dataclass(frozen=True)
class Filters:
    """A set of dashboard filter values."""

    roles: Choices = None
    source: str | None = None
    contracts: Choices = None
    days: int | None = None
    bands: Choices = None
    regions: Choices = None

    def conditions(
        self, known_regions: Iterable[Region] = REGIONS, as_of: date | None = None
    ) -> dict[str, Column]:
        """Return predicates keyed by filter name. Cheap comparisons come first to short-circuit text searches."""
        return {
            "source": filter_source(self.source),
            "contracts": filter_contract(self.contracts),
            "days": filter_recent(self.days, as_of),
            "bands": filter_experience(self.bands),
            "roles": filter_role(self.roles),
            "regions": filter_region(self.regions, known_regions),
        }
