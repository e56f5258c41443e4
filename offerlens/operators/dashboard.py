"""DataFrames for the dashboard's three sections, given a run date and a set of filters."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from offerlens.feeds import Hosts
from offerlens.functions.filters import Filters
from offerlens.operators import metrics
from offerlens.operators.listing import LISTED_COLUMNS, build_listing_view
from offerlens.operators.postings import get_snapshot
from offerlens.operators.salaries import salary_by_experience
from offerlens.operators.search import apply_filters, paginate
from offerlens.vocabulary import REGIONS, ROLE_RULES, Region, RoleRule


class SalaryBenchmark(NamedTuple):
    """Summary panels and plot points for the salary section."""

    panels: DataFrame
    points: DataFrame


class Dashboard:
    """Dashboard sections built from the filtered snapshot for ``day`` (the latest by default).

    Posting ages are relative to ``as_of``, which defaults to the run date so that historical views are reproducible.
    """

    def __init__(
        self,
        jobs: DataFrame,
        filters: Filters = Filters(),
        day: date | None = None,
        regions: Iterable[Region] = REGIONS,
        as_of: date | None = None,
    ):
        self.rows = apply_filters(get_snapshot(jobs, day), filters, regions, as_of)
        self.as_of = as_of

    def overview(self) -> DataFrame:
        """Return key metrics, four breakdowns, top employers and top skills as (panel, label, value) rows."""
        return metrics.overview_panels(self.rows, self.as_of)

    def listing(
        self, page: int = 1, page_size: int = 25, hosts: Hosts = Hosts()
    ) -> DataFrame:
        """Return one page of offers, newest first. Only the rows on that page are formatted."""
        leading_cols = ["position", "job_id"]
        trailing_cols = ["source", "total", "page_count"]
        page_df = paginate(self.rows.select(*LISTED_COLUMNS), page, page_size)
        view = build_listing_view(
            page_df, *leading_cols, *trailing_cols, hosts=hosts, as_of=self.as_of
        )
        return view.select(*view.drop(*trailing_cols).columns, *trailing_cols)

    def salary_benchmark(
        self, rules: Iterable[RoleRule] = ROLE_RULES
    ) -> SalaryBenchmark:
        """Return salary coverage and salaries by role, company type and experience. Empty if none are plausible."""
        return SalaryBenchmark(
            metrics.salary_panels(self.rows, rules), salary_by_experience(self.rows)
        )
