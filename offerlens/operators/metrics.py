"""KPIs, breakdowns and rankings computed from curated rows.

``by`` lists the grouping columns, such as the run date. If it is empty, all rows are aggregated together.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    floor,
    grouping_id,
    inline,
    lit,
    map_from_arrays,
    rint,
    struct,
    transform,
    try_divide,
    when,
)

from offerlens.functions import labels
from offerlens.functions.literals import string_array_literal
from offerlens.functions.skills import skill_set
from offerlens.operators.groups import top_per_group
from offerlens.operators.salaries import ALL, quantile
from offerlens.schemas import PARTITION_COLUMN
from offerlens.vocabulary import ROLE_RULES, RoleRule

# Lookback periods available on the dashboard, in days.
PERIOD_PRESETS = (1, 3, 7, 30, 90)
DIMENSIONS = ("source", "contract", "remote", "experience")


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return an integer percentage, rounded half to even, or null if the denominator is 0."""
    return rint(try_divide(numerator, denominator) * 100).cast("INT")


def preaggregate_kpi_counts(
    jobs: DataFrame,
    by: Sequence[str],
    as_of: date | None = None,
    per_salary: bool = True,
) -> DataFrame:
    """Count rows per group and plausible ``salary`` (needed only for medians), as input to ``kpi_aggregates``."""
    salary = labels.plausible_salary()
    return jobs.groupBy(*by, *[salary.alias("salary")] * per_salary).agg(
        count(salary).alias("n_plausible"),
        count("*").alias("n"),
        count("salaire_min").alias("n_with_salary"),
        count_if(col("remote") == "fulltime").alias("n_full_remote"),
        count_if(labels.is_new(as_of)).alias("new_postings"),
    )


def kpi_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the named KPIs over the output of ``preaggregate_kpi_counts``."""

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    n_plausible = sum_or_zero("n_plausible")
    kpi_exprs = {
        "total": sum_or_zero("n"),
        "n_with_salary": sum_or_zero("n_with_salary"),
        "salary_pct": rounded_percent(sum_or_zero("n_with_salary"), sum_or_zero("n")),
        "n_plausible": n_plausible,
        "plausible_pct": rounded_percent(n_plausible, sum_or_zero("n")),
        "median_salary": coalesce(quantile(0.5).cast("INT"), lit(0)),
        "n_full_remote": sum_or_zero("n_full_remote"),
        "full_remote_pct": rounded_percent(
            sum_or_zero("n_full_remote"), sum_or_zero("n")
        ),
        "new_postings": sum_or_zero("new_postings"),
    }
    return [kpi_exprs[name].alias(name) for name in names]


def headline_kpis(
    jobs: DataFrame, by: Sequence[str] = (), as_of: date | None = None
) -> DataFrame:
    """Compute volume, salary disclosure, median salary, full-remote share and new posting count."""
    kpi_names = (
        "total",
        "salary_pct",
        "n_plausible",
        "plausible_pct",
        "median_salary",
        "full_remote_pct",
        "new_postings",
    )
    return (
        preaggregate_kpi_counts(jobs, by, as_of)
        .groupBy(*by)
        .agg(*kpi_aggregates(*kpi_names))
    )


def salary_panels(jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES) -> DataFrame:
    """Compute salary coverage and salary statistics by role, company type and experience in a single pass.

    Returns one row per ``panel`` and ``label`` with a plausible salary. Metrics a panel does not use are null.
    """
    salary = col("salary")
    panel = col("panel")
    n_plausible = col("n_plausible")
    has_salary = salary.isNotNull()
    panels = {
        "coverage": lit(ALL),
        "role": when(has_salary, labels.role_class(rules)),
        "company_type": when(has_salary, labels.company_type()),
        "experience": when(
            col("experience_annees").isNotNull(), labels.experience_band()
        ),
    }
    counts = (
        jobs.withColumn("salary", labels.plausible_salary())
        .withColumns(panels)
        .unpivot(["salary"], list(panels), "panel", "label")
        .groupBy("panel", "label", "salary")
        .agg(count("*").alias("n"), count(salary).alias("n_plausible"))
    )
    panel_stats = counts.groupBy("panel", "label").agg(
        *kpi_aggregates("n_plausible", "plausible_pct"),
        quantile(0.5).alias("median"),
        F.min(salary).alias("low"),
        F.max(salary).alias("high"),
    )
    is_company_panel = panel == "company_type"
    return panel_stats.filter(col("label").isNotNull() & (n_plausible > 0)).select(
        "panel",
        "label",
        n_plausible.alias("n"),
        when(panel == "coverage", col("plausible_pct")).alias("pct"),
        when(panel == "role", col("median"))
        .when(is_company_panel, floor("median"))
        .alias("median"),
        when(is_company_panel, col("low")).alias("low"),
        when(is_company_panel, col("high")).alias("high"),
    )


def _dimension_labels() -> dict[str, Column]:
    return {
        "source": col("source"),
        "contract": labels.contract_group(),
        "remote": labels.remote_label(),
        "experience": labels.experience_band(),
    }


def _with_labels(jobs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    label_exprs = _dimension_labels()
    return jobs.withColumns({name: label_exprs[name] for name in dimensions})


def posting_breakdowns(
    jobs: DataFrame, by: Sequence[str] = (), dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count rows by source, contract group, remote policy and experience band in a single pass."""
    counts = _with_labels(jobs, dimensions).groupBy(*by, *dimensions).count()
    unpivoted = counts.unpivot([*by, "count"], list(dimensions), "dimension", "label")
    return unpivoted.groupBy(*by, "dimension", "label").agg(F.sum("count").alias("n"))


def overview_panels(
    jobs: DataFrame,
    as_of: date | None = None,
    n_companies: int = 10,
    n_skills: int = 15,
) -> DataFrame:
    """Compute KPIs, breakdowns, top employers and top skills as (panel, label, value) rows in a single pass."""
    panel = col("panel")
    is_kpi = col("panel") == "kpi"

    def make_entry(name: str, label: Column) -> Column:
        return struct(lit(name).alias("panel"), label.alias("label"))

    scalar_labels = {
        "kpi": lit(ALL),
        "company": col("entreprise"),
        **_dimension_labels(),
    }
    skill_entries = transform(skill_set(), lambda skill: make_entry("skill", skill))
    entries = concat(
        array(*(make_entry(name, label) for name, label in scalar_labels.items())),
        coalesce(skill_entries, array()),
    )
    exploded = jobs.select("*", inline(entries)).filter(col("label").isNotNull())
    counts = preaggregate_kpi_counts(
        exploded.withColumn("salaire_min", when(is_kpi, col("salaire_min"))),
        ["panel", "label"],
        as_of,
    )
    # Add a placeholder row so the KPIs are returned even when no rows match the filters.
    counts = counts.unionByName(
        jobs.sparkSession.tvf.inline(array(make_entry("kpi", lit(ALL)))), True
    )

    kpi_names = (
        "total",
        "salary_pct",
        "median_salary",
        "full_remote_pct",
        "new_postings",
    )
    panel_stats = counts.groupBy("panel", "label").agg(*kpi_aggregates(*kpi_names))
    # Rank each breakdown label in its own group so the top-k limit never drops it.
    panel_stats = panel_stats.withColumn(
        "ranking", when(~panel.isin("company", "skill"), col("label"))
    )
    ranked = top_per_group(
        panel_stats,
        ["panel", "ranking"],
        [-col("total"), "label"],
        max(n_companies, n_skills),
    )
    top_ranked = ranked.filter(
        col("position") <= when(panel == "company", n_companies).otherwise(n_skills)
    )
    kpis = map_from_arrays(lit(list(kpi_names)), array(*kpi_names))
    values = when(is_kpi, kpis).otherwise(create_map("label", "total"))
    return top_ranked.select("panel", explode(values).alias("label", "value"))


def filter_cube(jobs: DataFrame) -> DataFrame:
    """Compute daily KPIs for every combination of source, contract and experience, including 'all' subtotals."""
    dimensions = ("source", "contract", "experience")
    counts = preaggregate_kpi_counts(
        _with_labels(jobs, dimensions), [PARTITION_COLUMN, *dimensions]
    )
    grouping_sets = [
        [PARTITION_COLUMN, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    kpi_names = (
        "total",
        "n_with_salary",
        "n_full_remote",
        "new_postings",
        "median_salary",
    )
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    cube = counts.groupingSets(grouping_sets, PARTITION_COLUMN, *dimensions).agg(
        depth, *kpi_aggregates(*kpi_names)
    )
    return cube.select(
        PARTITION_COLUMN,
        "depth",
        *(coalesce(name, lit(ALL)).alias(name) for name in dimensions),
        *kpi_names,
    )


def top_k_values(df: DataFrame, by: Sequence[str], value_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values with ``position`` and count ``n``, breaking ties by value."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("n"))
    )
    return top_per_group(counts, by, [-col("n"), value_col], k).select(
        *by, "position", value_col, "n"
    )


def top_companies(jobs: DataFrame, by: Sequence[str] = (), k: int = 10) -> DataFrame:
    """Return the top ``k`` employers by row count, grouped by exact name."""
    return top_k_values(jobs, by, "entreprise", k)


def top_skills(jobs: DataFrame, by: Sequence[str] = (), k: int = 15) -> DataFrame:
    """Return the top ``k`` skills by number of tagged rows."""
    return top_k_values(
        jobs.select(*by, explode(skill_set()).alias("skill")), by, "skill", k
    )


def role_demand(
    jobs: DataFrame, roles: Sequence[str], periods: Sequence[int] = PERIOD_PRESETS
) -> DataFrame:
    """Count title matches per run date and role, both in total and published within each lookback period."""
    matches = jobs.select(
        PARTITION_COLUMN,
        labels.age_days().alias("age"),
        explode(labels.roles_in_title(roles)).alias("role"),
    )
    counts = matches.groupBy(PARTITION_COLUMN, "role").agg(
        count("*").alias("n_all"),
        *(count_if(col("age") <= days).alias(f"n_{days}") for days in periods),
    )
    date_role_grid = (
        jobs.select(PARTITION_COLUMN)
        .distinct()
        .withColumn("role", explode(string_array_literal(roles)))
    )
    return date_role_grid.join(counts, [PARTITION_COLUMN, "role"], "left").fillna(0)
