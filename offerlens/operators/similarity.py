"""Suggest postings with similar skills, in time linear in the number of postings.

Among postings that share a given subset of a posting's skills, those with the fewest skills have the highest
lower bound on Jaccard similarity. An inverted index from every subset to its k + 1 smallest supersets would
therefore yield the exact top k. Only the most promising subsets are indexed: each single skill, the full set,
each leave-one-out subset, and short prefixes under several MinHash permutations. Every posting that shares a
skill with k others still gets k suggestions, and the similarity scores are exact; only the selection of
neighbors is approximate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlens.functions.skills import skill_set
from offerlens.operators.groups import salted_join, top_per_group
from offerlens.schemas import POSTING_KEY
from offerlens.session import get_shuffle_partitions
from offerlens.sources.workspace import keeps_only_result, materialize

MIN_HASH_ORDERS = 12
MAX_PREFIX_LENGTH = 6


@keeps_only_result
def similar_postings(
    jobs: DataFrame, k: int = 5, orders: int = MIN_HASH_ORDERS
) -> DataFrame:
    """Return up to ``k`` neighbors for each of one day's postings with skills, by descending Jaccard ``similarity``."""
    hashes = transform(skill_set(), lambda skill: xxhash64(skill))
    postings = jobs.select(
        struct(*POSTING_KEY).alias("posting"), hashes.alias("skills")
    ).filter(size("skills") > 0)
    profiles = _build_skill_profiles(postings, k, orders)

    self_pairs = profiles.select(
        "profile", col("profile").alias("other_profile"), lit(1.0).alias("similarity")
    )
    members = profiles.select(
        col("profile").alias("other_profile"), explode("members").alias("other")
    )
    suggestion = struct(-col("similarity"), "other", "similarity")
    nearest = materialize(_find_nearest_profiles(profiles, k), "nearest-profiles")
    suggestions = (
        salted_join(nearest.unionByName(self_pairs), members, ["other_profile"])
        .groupBy("profile")
        .agg(
            F.slice(sort_array(collect_list(suggestion)), 1, k + 1).alias("suggestions")
        )
        .join(profiles.select("profile", "skills"), "profile")
    )

    neighbors = F.slice(
        F.filter("suggestions", lambda entry: entry["other"] != col("posting")), 1, k
    )
    return (
        salted_join(postings, suggestions, ["skills"])
        .select("posting", posexplode(neighbors))
        .select(
            "posting.*",
            *(col("col.other")[name].alias(f"other_{name}") for name in POSTING_KEY),
            (col("pos") + 1).alias("position"),
            "col.similarity",
        )
    )


def _build_skill_profiles(postings: DataFrame, k: int, orders: int) -> DataFrame:
    """Return each distinct skill set with a ``profile`` id, representative ``members`` and its indexed ``subsets``.

    Postings with identical skills are interchangeable. Keep k + 1 of them, as one may be the query posting.
    """
    representatives = top_per_group(postings, ["skills"], ["posting"], k + 1)
    profiles = representatives.groupBy("skills").agg(
        collect_list("posting").alias("members")
    )
    # Repartition explicitly: adaptive execution cannot account for the upcoming explode when it sizes tasks.
    profiles = profiles.repartition(
        get_shuffle_partitions(postings.sparkSession), xxhash64("skills")
    )
    new_columns = {
        "profile": monotonically_increasing_id(),
        "subsets": _subset_fingerprints(col("skills"), orders),
    }
    return materialize(profiles.withColumns(new_columns), "skill-subsets")


def _find_nearest_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Find each profile's ``k`` nearest neighbors among the smallest profiles indexed under its subsets."""
    profile_subsets = profiles.select(
        explode("subsets").alias("subset"), "profile", "skills"
    )
    smallest = top_per_group(
        profile_subsets,
        ["subset"],
        [size("skills"), xxhash64("subset", "skills")],
        k + 1,
    )
    index = smallest.select(
        "subset",
        col("profile").alias("other_profile"),
        col("skills").alias("other_skills"),
    )

    n_shared = size(array_intersect("skills", "other_skills"))
    similarity = n_shared / (size("skills") + size("other_skills") - n_shared)
    candidates = (
        salted_join(profile_subsets, index, ["subset"], spread_by=["profile"])
        .filter(col("profile") != col("other_profile"))
        .select(
            "profile",
            "other_profile",
            similarity.alias("similarity"),
            xxhash64("other_skills").alias("draw"),
        )
    )
    # dense_rank gives duplicates from different subsets the same rank, and its limit is applied before the shuffle.
    rank = dense_rank().over(
        Window.partitionBy("profile").orderBy(desc("similarity"), "draw")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= k)
        .drop("place", "draw")
        .distinct()
    )


def _fingerprint(hashes: Column) -> Column:
    """XOR skill hashes into an order-independent fingerprint."""
    return aggregate(hashes, lit(0).cast("BIGINT"), lambda acc, h: acc.bitwiseXOR(h))


def _subset_fingerprints(hashes: Column, orders: int) -> Column:
    """Return the fingerprints of the skill subsets to index."""

    def permute_and_truncate(seed: Column) -> Column:
        keyed = transform(hashes, lambda h: struct(xxhash64(seed, h), h.alias("code")))
        return F.slice(sort_array(keyed)["code"], 1, MAX_PREFIX_LENGTH)

    def hash_prefixes(permuted: Column) -> Column:
        return transform(
            permuted, lambda _, i: _fingerprint(F.slice(permuted, 1, i + 1))
        )

    sampled = flatten(
        transform(
            transform(sequence(lit(1), lit(orders)), permute_and_truncate),
            hash_prefixes,
        )
    )
    leave_one_out = when(
        size(hashes) > 1,
        transform(hashes, lambda h: _fingerprint(hashes).bitwiseXOR(h)),
    )
    return array_distinct(
        concat(
            hashes,
            array(_fingerprint(hashes)),
            coalesce(leave_one_out, array()),
            sampled,
        )
    )
