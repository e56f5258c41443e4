"""Filter, sort and paginate curated rows."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, inline, lit, struct, unix_date, when

from offerlens.functions.filters import Filters
from offerlens.operators.groups import row_count, top_per_group
from offerlens.operators.numbering import with_row_numbers
from offerlens.schemas import PARTITION_COLUMN, POSTING_KEY
from offerlens.vocabulary import REGIONS, Region

RESULT_COLUMNS = (
    "titre",
    "entreprise",
    "ville",
    "type_contrat",
    "experience_annees",
    "salaire_min",
)

# Pages that end within this many rows use a top-k query; later pages require numbering every row.
MAX_TOP_K_ROWS = 1_000


def apply_filters(
    jobs: DataFrame,
    filters: Filters,
    regions: Iterable[Region] = REGIONS,
    as_of: date | None = None,
) -> DataFrame:
    """Return the rows that pass every filter."""
    return jobs.filter(reduce(and_, filters.conditions(regions, as_of).values()))


def filter_funnel(
    jobs: DataFrame, filters: Filters, regions: Iterable[Region] = REGIONS
) -> DataFrame:
    """Count matching rows per run date with each filter applied alone, applied cumulatively, and left out.

    This shows in one pass which filter empties a search, and how many rows removing each would recover.
    """
    conditions = filters.conditions(regions)
    outcomes = jobs.groupBy(
        PARTITION_COLUMN,
        *(condition.alias(name) for name, condition in conditions.items()),
    ).count()

    def count_matching(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    steps = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("filter_name"),
            F.sum("count").alias("n_rows"),
            count_matching(col(name)).alias("n_alone"),
            count_matching(cumulative).alias("n_so_far"),
            count_matching(
                reduce(and_, (col(other) for other in conditions if other != name))
            ).alias("n_without"),
        )
        for step, (name, cumulative) in enumerate(
            zip(conditions, accumulate(map(col, conditions), and_)), start=1
        )
    ]
    return (
        outcomes.groupBy(PARTITION_COLUMN)
        .agg(array(*steps).alias("steps"))
        .select(PARTITION_COLUMN, inline("steps"))
    )


def newest_first() -> list[Column]:
    """Return ascending sort keys for listings: newest first, null dates last, ties broken by source and id."""
    published = col("date_publication")
    return [published.isNull(), -unix_date(published), *map(col, POSTING_KEY)]


def with_recency_rank(jobs: DataFrame) -> DataFrame:
    """Add each row's ``position`` within its run date, newest first."""
    return with_row_numbers(jobs, [PARTITION_COLUMN], newest_first())


def search_jobs(
    jobs: DataFrame,
    filters: Filters,
    regions: Iterable[Region] = REGIONS,
    as_of: date | None = None,
    columns: Sequence[str] = RESULT_COLUMNS,
) -> DataFrame:
    """Return matching rows with their publication date and their ``position`` in that run date's results."""
    matches = apply_filters(jobs, filters, regions, as_of).select(
        PARTITION_COLUMN, *POSTING_KEY, *columns, "date_publication"
    )
    return with_recency_rank(matches).select(
        PARTITION_COLUMN, *POSTING_KEY, "position", *columns, "date_publication"
    )


def paginate(jobs: DataFrame, page: int, page_size: int = 25) -> DataFrame:
    """Return one page (1-based) of a day's listing, with ``position``, ``total`` and ``page_count``."""
    if page < 1 or page_size < 1:
        raise ValueError("The page and its size must be at least 1")
    page_end = page * page_size
    if page_end <= MAX_TOP_K_ROWS:
        numbered = top_per_group(jobs, [], newest_first(), page_end)
    else:
        numbered = with_row_numbers(jobs, [], newest_first())
    return (
        numbered.filter(col("position").between(page_end - page_size + 1, page_end))
        .withColumns(
            {"position": col("position").cast("BIGINT"), "total": row_count(jobs)}
        )
        .withColumn("page_count", ceil(col("total") / page_size))
    )
