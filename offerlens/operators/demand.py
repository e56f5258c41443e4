"""Skill demand by role, week, region and employer. Each posting is counted once, using its latest values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    first,
    inline,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
)

from offerlens.functions import labels
from offerlens.functions.literals import string_array_literal
from offerlens.functions.text import normalize_text
from offerlens.operators.groups import top_per_group
from offerlens.operators.metrics import top_k_values
from offerlens.operators.postings import postings_with_skills
from offerlens.operators.salaries import quantile, salary_counts
from offerlens.vocabulary import REGIONS, ROLE_RULES, Region, RoleRule


def _explode_skills_with_null_row(skills_col: str) -> Column:
    """Explode skills with an extra null row per posting, so a single pass counts both skills and postings."""
    return explode(array_append(skills_col, None)).alias("skill")


def rank_skills(tagged_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent skills in newly tagged rows, with their ``share`` of all rows."""
    counts = (
        tagged_df.select(_explode_skills_with_null_row("skills_nlp"))
        .groupBy("skill")
        .agg(count("*").alias("n"))
    )
    top_skills = top_per_group(counts, [], [-col("n"), "skill"], k + 1)
    # The null-skill row holds the total count and ranks first.
    collected = top_skills.agg(
        F.max("n").alias("total"),
        collect_list(struct(*top_skills.columns)).alias("leaders"),
    )
    return (
        collected.select("total", inline("leaders"))
        .filter(col("skill").isNotNull())
        .select(
            (col("position") - 1).alias("position"),
            "skill",
            "n",
            (col("n") / col("total")).alias("share"),
        )
    )


def skill_share_by_role(
    jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES, contract: str = "CDI"
) -> DataFrame:
    """Compute the share of each role's postings that mention each skill, for the given contract type."""
    postings = postings_with_skills(jobs, "titre", "type_contrat").filter(
        col("type_contrat") == contract
    )
    counts = (
        postings.withColumn("role_class", labels.role_class(rules))
        .select("role_class", _explode_skills_with_null_row("skills"))
        .groupBy("role_class", "skill")
        .agg(count("*").alias("n_skill"))
    )
    # The null-skill row holds the role's total count and ranks first.
    rank_window = Window.partitionBy("role_class").orderBy(
        desc("n_skill"), asc_nulls_first("skill")
    )
    ranked = counts.select(
        "role_class",
        "skill",
        (row_number().over(rank_window) - 1).alias("position"),
        first("n_skill").over(rank_window).alias("n_role"),
        "n_skill",
    )
    return ranked.filter(col("skill").isNotNull()).withColumn(
        "share", col("n_skill") / col("n_role")
    )


def skill_pairs(jobs: DataFrame) -> DataFrame:
    """Return co-occurring skill pairs with their ``share`` of postings and their ``lift``.

    Pairs are generated once per distinct skill array, which avoids a self-join on postings.
    """
    skill_sets = postings_with_skills(jobs).groupBy("skills").count()
    tags = skill_sets.select("*", posexplode_outer("skills").alias("place", "skill_a"))
    skill_counts = tags.groupBy("skill_a").agg(F.sum("count").alias("n_a"))
    remaining_tags = F.slice("skills", col("place") + 2, size("skills"))
    pairs = tags.withColumn("skill_b", explode(remaining_tags)).groupBy(
        "skill_a", "skill_b"
    )
    n_both = col("n_both").cast("DOUBLE")
    n_postings = skill_sets.agg(F.sum("count")).scalar()
    return (
        pairs.agg(F.sum("count").alias("n_both"))
        .join(skill_counts, "skill_a")
        .join(skill_counts.toDF("skill_b", "n_b"), "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "n_a",
            "n_b",
            "n_both",
            (n_both / n_postings).alias("share"),
            (n_both * n_postings / (col("n_a").cast("DOUBLE") * col("n_b"))).alias(
                "lift"
            ),
        )
    )


def skill_trend(jobs: DataFrame) -> DataFrame:
    """Compute each skill's share of postings by publication week, including zeros, with the previous week's share."""
    postings = postings_with_skills(jobs, "date_publication").withColumn(
        "week_start", labels.publication_week()
    )
    postings = postings.filter(col("week_start").isNotNull())
    weekly_totals = postings.groupBy("week_start").agg(count("*").alias("n_week"))
    tags = postings.select("week_start", explode("skills").alias("skill"))
    counts = tags.groupBy("week_start", "skill").agg(count("*").alias("n_skill"))

    # The collected array has one entry per week, so it stays small.
    all_weeks = weekly_totals.agg(collect_list(struct("week_start", "n_week"))).scalar()
    grid = counts.select("skill").distinct().select("skill", inline(all_weeks))
    filled_counts = grid.join(counts, ["week_start", "skill"], "left").fillna(0)
    previous_week_window = (
        Window.partitionBy("skill")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    share = col("n_skill") / col("n_week")
    return filled_counts.withColumns(
        {"share": share, "previous_share": first(share).over(previous_week_window)}
    )


def regional_demand(
    jobs: DataFrame, regions: Sequence[Region] = REGIONS, n_skills: int = 5
) -> DataFrame:
    """Return posting and employer counts, median salary and top skills per region, including empty regions."""
    key = "region_name"
    postings = postings_with_skills(
        jobs, "ville", "region", "entreprise", "salaire_min"
    )
    postings = postings.withColumn(key, explode(labels.matched_regions(regions)))
    counts = postings.groupBy(key).agg(
        count("*").alias("n_postings"),
        count_distinct("entreprise").alias("n_companies"),
    )
    all_regions = jobs.sparkSession.tvf.explode(
        string_array_literal(region.name for region in regions)
    ).toDF(key)
    profiles = _join_aggregates(
        all_regions,
        key,
        counts,
        _median_salary(postings, key),
        _top_skills_per_group(postings, key, n_skills),
    )
    return profiles.fillna({"n_postings": 0, "n_companies": 0, "top_skills": ""})


def company_profiles(
    jobs: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES, n_skills: int = 3
) -> DataFrame:
    """Return posting, feed and city counts, main role, median salary and top skills per employer.

    Each metric is pre-aggregated by employer and value, so a dominant employer does not cause data skew.
    """
    key = "company"
    postings = postings_with_skills(jobs, "entreprise", "titre", "ville", "salaire_min")
    postings = postings.withColumn(key, normalize_text(col("entreprise")))
    counts = (
        postings.groupBy(key, "ville", "source")
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("n_postings"),
            count_distinct("source").cast("INT").alias("n_sources"),
            count_distinct("ville").alias("n_cities"),
        )
    )
    roles = top_k_values(
        postings.withColumn("main_role", labels.role_class(rules)),
        [key],
        "main_role",
        1,
    )
    agg_dfs = (
        roles.select(key, "main_role"),
        _median_salary(postings, key),
        _top_skills_per_group(postings, key, n_skills),
    )
    return (
        _join_aggregates(counts, key, *agg_dfs)
        .filter(col(key) != "")
        .fillna({"top_skills": ""})
    )


def _median_salary(postings: DataFrame, key: str) -> DataFrame:
    return (
        salary_counts(postings, key)
        .groupBy(key)
        .agg(quantile(0.5).alias("median_salary"))
    )


def _top_skills_per_group(postings: DataFrame, key: str, k: int) -> DataFrame:
    top_skills = top_k_values(
        postings.select(key, explode("skills").alias("skill")), [key], "skill", k
    )
    sorted_skills = sort_array(collect_list(struct("position", "skill")))["skill"]
    return top_skills.groupBy(key).agg(
        array_join(sorted_skills, ",").alias("top_skills")
    )


def _join_aggregates(df: DataFrame, key: str, *agg_dfs: DataFrame) -> DataFrame:
    for agg_df in agg_dfs:
        df = df.join(agg_df, key, "left")
    return df
