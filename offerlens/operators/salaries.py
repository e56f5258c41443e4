"""Salary benchmarks.

Quantiles are exact. Rows are pre-aggregated into counts per group and salary, which distributes even a
heavily skewed group across all tasks. Plausible salaries are whole euros below 200,000, so the input to each
group's final aggregation is bounded regardless of the number of postings.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    get,
    grouping_id,
    least,
    lit,
    percentile,
    row_number,
    unix_date,
    when,
)

from offerlens.functions import labels
from offerlens.functions.display import format_euros
from offerlens.operators.postings import get_latest_postings, postings_with_skills
from offerlens.schemas import PARTITION_COLUMN, POSTING_KEY
from offerlens.vocabulary import ROLE_RULES, RoleRule

# Label for a rolled-up dimension in a subtotal row.
ALL = "all"


def filter_plausible_salary(
    df: DataFrame,
    lower_bound: int = labels.SALARY_FLOOR,
    upper_bound: int = labels.SALARY_CEILING,
) -> DataFrame:
    """Keep rows whose minimum salary is strictly between the bounds."""
    return df.filter(labels.has_plausible_salary(lower_bound, upper_bound))


def salary_counts(df: DataFrame, *by: Column | str) -> DataFrame:
    """Return the row count ``n`` per group and plausible ``salary``."""
    grouped = filter_plausible_salary(df).groupBy(
        *by, col("salaire_min").alias("salary")
    )
    return grouped.agg(count("*").alias("n"))


def quantile(fraction: float | list[float]) -> Column:
    """Return an aggregate expression for exact, linearly interpolated quantiles over ``salary_counts``."""
    return percentile("salary", fraction, col("n"))


def median_salary_by_role(
    jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES
) -> DataFrame:
    """Compute the row count and median salary per run date and role class."""
    return (
        salary_counts(
            jobs, PARTITION_COLUMN, labels.role_class(rules).alias("role_class")
        )
        .groupBy(PARTITION_COLUMN, "role_class")
        .agg(F.sum("n").alias("n"), quantile(0.5).alias("median_salary"))
    )


def rank_roles_by_median(medians: DataFrame) -> DataFrame:
    """Add a ``position`` per run date to the output of ``median_salary_by_role``, by ascending median salary."""
    position = row_number().over(
        Window.partitionBy(PARTITION_COLUMN).orderBy("median_salary", "role_class")
    )
    return medians.select(
        PARTITION_COLUMN, "role_class", position.alias("position"), "n", "median_salary"
    )


def salary_by_company_type(jobs: DataFrame) -> DataFrame:
    """Compute the row count and the median, minimum and maximum salary per run date and company type."""
    return (
        salary_counts(
            jobs, PARTITION_COLUMN, labels.company_type().alias("company_type")
        )
        .groupBy(PARTITION_COLUMN, "company_type")
        .agg(
            F.sum("n").alias("n"),
            quantile(0.5).cast("INT").alias("median_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
        .withColumn("median_text", format_euros(col("median_salary")))
    )


def salary_by_experience(jobs: DataFrame) -> DataFrame:
    """Return rows with a plausible salary and a known experience band for the salary vs. experience plot."""
    valid_jobs = filter_plausible_salary(jobs).filter(
        col("experience_annees").isNotNull()
    )
    return valid_jobs.select(
        PARTITION_COLUMN,
        *POSTING_KEY,
        labels.experience_band().alias("exp_cat"),
        "salaire_min",
    )


def salary_grid(
    jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES, contract: str = "CDI"
) -> DataFrame:
    """Compute posting salary quartiles by role, company type and experience, with subtotals at each ``depth``."""
    dimensions = {
        "role_class": labels.role_class(rules),
        "company_type": labels.company_type(),
        "experience": labels.experience_band(),
    }
    postings = get_latest_postings(
        jobs,
        "titre",
        "entreprise",
        "taille_entreprise",
        "experience_annees",
        "type_contrat",
        "salaire_min",
    )
    counts = salary_counts(
        postings.filter(col("type_contrat") == contract).withColumns(dimensions),
        *dimensions,
    )
    grid = counts.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("n").alias("n"),
        quantile([0.25, 0.5, 0.75]).alias("quartiles"),
    )
    return grid.select(
        "depth",
        *(coalesce(name, lit(ALL)).alias(name) for name in dimensions),
        "n",
        *(
            get("quartiles", index).alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
    )


def salary_trend(
    jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES, contract: str = "CDI"
) -> DataFrame:
    """Compute the median posting salary per role and publication week, with its week-over-week change."""
    postings = get_latest_postings(
        jobs, "titre", "type_contrat", "date_publication", "salaire_min"
    )
    dated_postings = postings.filter(
        (col("type_contrat") == contract) & col("date_publication").isNotNull()
    )
    dimensions = {
        "week_start": labels.publication_week(),
        "role_class": labels.role_class(rules),
    }
    counts = salary_counts(dated_postings.withColumns(dimensions), *dimensions)
    medians = counts.groupBy(*dimensions).agg(
        F.sum("n").alias("n"), quantile(0.5).alias("median_salary")
    )
    prior_week_window = (
        Window.partitionBy("role_class")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return medians.withColumn(
        "change", col("median_salary") - first("median_salary").over(prior_week_window)
    )


def salary_outliers(
    jobs: DataFrame, min_peers: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find postings whose salary is outside Tukey's fences for their contract group and experience band."""
    group_cols = ["contract", "experience"]
    postings = get_latest_postings(
        jobs, "type_contrat", "experience_annees", "salaire_min"
    ).select(
        *POSTING_KEY,
        labels.contract_group().alias("contract"),
        labels.experience_band().alias("experience"),
        "salaire_min",
    )
    q1, q3 = quantile(0.25), quantile(0.75)
    fences = (
        salary_counts(postings, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_peers"),
            (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
        )
    )
    salary = col("salaire_min")
    outlier_side = when(salary < col("low_fence"), "low").when(
        salary > col("high_fence"), "high"
    )
    # Safe to broadcast: at most 28 rows (7 contract groups x 4 experience bands).
    return (
        postings.join(broadcast(fences.filter(col("n_peers") >= min_peers)), group_cols)
        .select(
            *postings.columns, "low_fence", "high_fence", outlier_side.alias("side")
        )
        .filter(col("side").isNotNull())
    )


def skill_salary_premium(
    jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES, min_postings: int = 3
) -> DataFrame:
    """Compare the median salary of postings with and without each skill, within each role.

    Postings without a skill are never enumerated, as that would need a cross join with the vocabulary. Their
    k-th lowest salary is the role's (k + m)-th lowest, where m is the number of postings with the skill
    ranked before it. m can be derived from the per-role and per-skill salary counts alone.
    """
    postings = postings_with_skills(jobs, "titre", "salaire_min").withColumn(
        "role_class", labels.role_class(rules)
    )
    role_counts = _with_running_counts(
        salary_counts(postings, "role_class"), ["role_class"], "below", "n_role"
    )
    role_skill_key = ["role_class", "skill"]
    skill_counts = salary_counts(
        postings.withColumn("skill", explode("skills")), *role_skill_key
    )
    skill_counts = _with_running_counts(
        skill_counts, role_skill_key, "holders_below", "n_with"
    )

    n_without = col("n_role") - col("n_with")
    n_without_below = col("below") - col("holders_below")
    median_ranks = [floor((n_without + 1) / 2), floor(n_without / 2) + 1]
    role_ranks = [
        F.max(k) + F.sum(when(n_without_below < k, col("n")).otherwise(0))
        for k in median_ranks
    ]
    target_ranks = (
        skill_counts.join(role_counts.drop("n"), ["role_class", "salary"])
        .filter(least("n_with", n_without) >= min_postings)
        .groupBy(*role_skill_key, "n_with", n_without.alias("n_without"))
        .agg(quantile(0.5).alias("median_with"), array(*role_ranks).alias("ranks"))
        .withColumn("rank", explode("ranks"))
    )

    # As-of lookup: match each target rank to the highest salary whose starting rank is at or before it.
    salary_start_ranks = role_counts.select(
        "role_class", (col("below") + 1).alias("rank"), "salary"
    )
    salary_at_rank = F.max("salary").over(
        Window.partitionBy("role_class").orderBy("rank")
    )
    return (
        target_ranks.unionByName(salary_start_ranks, allowMissingColumns=True)
        .withColumn("salary", salary_at_rank)
        .filter(col("skill").isNotNull())
        .groupBy(*role_skill_key, "n_with", "n_without", "median_with")
        .agg(avg("salary").alias("median_without"))
        .withColumn("premium", col("median_with") - col("median_without"))
    )


def _with_running_counts(
    counts: DataFrame, group_cols: list[str], below_col: str, total_col: str
) -> DataFrame:
    """Add the group's count of rows with a lower salary (``below_col``) and its total row count (``total_col``)."""
    group_window = Window.partitionBy(*group_cols)
    return counts.withColumns(
        {
            below_col: F.sum("n").over(group_window.orderBy("salary")) - col("n"),
            total_col: F.sum("n").over(group_window),
        }
    )
