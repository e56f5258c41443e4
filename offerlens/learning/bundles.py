"""Frequent itemset mining to find technology stacks: skills that employers often require together."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from offerlens.operators.groups import salted_join, stack
from offerlens.operators.postings import postings_with_skills
from offerlens.sources.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_count,
)


def find_frequent_skill_sets(
    jobs: DataFrame, min_postings: int = 10, min_percent: float = 1
) -> DataFrame:
    """Return all sets of two or more skills that meet the minimum support, with their ``share`` of postings."""
    baskets = materialize(
        postings_with_skills(jobs).groupBy("skills").count(), "skill-baskets"
    )
    n_postings = baskets.agg(F.sum("count")).first()[0] or 0
    min_support = max(min_postings, math.ceil(n_postings * min_percent / 100))
    return (
        frequent_sets(baskets, min_support)
        .filter(size("bundle") > 1)
        .select(
            array_join("bundle", ",").alias("skills"),
            size("bundle").alias("n_skills"),
            "n_postings",
            (col("n_postings") / n_postings).alias("share"),
        )
    )


@keeps_only_result
def frequent_sets(baskets: DataFrame, needed: int) -> DataFrame:
    """Return each itemset (``bundle``) whose support count (``n_postings``) is at least ``needed``.

    A basket is a sorted ``skills`` array with the ``count`` of postings that have exactly those skills.

    Each pass extends the frequent itemsets by one skill, using only skills that were frequent extensions of
    their parent. It reads only the projected baskets materialized by the previous pass and sums with map-side
    aggregation. Unlike FP-growth, which builds a tree of all baskets containing a given skill in one task, this
    needs no extra memory when one skill appears in most baskets.
    """
    projected = baskets.withColumnRenamed("skills", "later_skills").withColumn(
        "bundle", array().cast("ARRAY<STRING>")
    )
    itemsets_by_size = []
    while True:
        candidates = projected.withColumn("skill", explode("later_skills"))
        counts = candidates.groupBy("bundle", "skill").agg(
            F.sum("count").alias("n_postings"), count("*").alias("count")
        )
        frequent, n_frequent = materialize_with_count(
            counts.filter(col("n_postings") >= needed), "frequent-bundles"
        )
        itemset = array_append("bundle", col("skill")).alias("bundle")
        itemsets_by_size.append(frequent.select(itemset, "n_postings"))
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if n_frequent <= len(itemsets_by_size):
            return stack(itemsets_by_size)

        matched = salted_join(
            candidates,
            frequent.select("bundle", "skill"),
            ["bundle", "skill"],
            counts=frequent,
        )
        pruned = matched.groupBy("bundle", "later_skills", "count").agg(
            sort_array(collect_list("skill")).alias("kept")
        )
        suffix = F.slice("kept", col("place") + 2, size("kept")).alias("later_skills")
        extensions = pruned.select(
            "*", posexplode("kept").alias("place", "skill")
        ).filter(size(suffix) > 0)
        projected = materialize(
            extensions.groupBy(itemset, suffix).agg(F.sum("count").alias("count")),
            "bundle-holders",
        )
