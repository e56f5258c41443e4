"""Entity resolution: cluster postings into vacancies and company name variants into employers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    md5,
    min_by,
    overlay,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
)

from offerlens.functions.text import normalize_company_name
from offerlens.operators.components import with_component
from offerlens.operators.groups import salted_join, top_per_group, with_group_totals
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, POSTING_KEY
from offerlens.sources.workspace import materialize

# Below this length, names that differ by one character are more likely distinct companies than typos.
MIN_LENGTH_FOR_TYPOS = 10


def link_posting_identities(jobs: DataFrame) -> DataFrame:
    """Assign each posting to a cluster of postings transitively linked by title changes and reposts.

    Clusters are the connected components of a graph of dedup keys, with edges between keys that belong to
    the same posting. Most postings have a single key and add no edge, regardless of how many share it.
    """
    postings = jobs.groupBy(*POSTING_SORT_KEY).agg(
        collect_set("dedup_key").alias("keys"), F.min(PARTITION_COLUMN).alias("since")
    )
    postings = materialize(
        postings.withColumn("key", array_min("keys")), "posting-keys"
    )
    edges = postings.select(col("key").alias("a"), explode("keys").alias("b"))
    members = with_component(postings, "key", edges)

    exploded_keys = members.select(
        *POSTING_KEY,
        "component",
        "since",
        posexplode("keys").alias("place", "dedup_key"),
    )
    cluster_stats = exploded_keys.groupBy("component").agg(
        F.min(
            struct(*(col(name).alias(f"group_{name}") for name in POSTING_KEY))
        ).alias("first"),
        count_if(col("place") == 0).alias("n_postings"),
        count_distinct("dedup_key").alias("n_keys"),
        F.min("since").alias("first_seen"),
    )
    linked = salted_join(members, cluster_stats, ["component"])
    return linked.select(*POSTING_KEY, "first.*", "n_postings", "n_keys", "first_seen")


def resolve_company_names(jobs: DataFrame) -> DataFrame:
    """Map each company name variant to a ``canonical`` name, the most frequent variant in its cluster.

    Variants are clustered if they match after normalizing case, accents, punctuation and legal form, or are
    transitively linked by single-character typos.
    """
    names = jobs.groupBy("entreprise").agg(count("*").alias("n_rows"))
    names = materialize(
        names.withColumn("form", normalize_company_name(col("entreprise"))),
        "company-names",
    )
    names = names.filter(col("form") != "").withColumn("form_id", _digest(col("form")))
    members = with_component(names.drop("form"), "form_id", _build_typo_edges(names))
    aggregates = {
        "canonical": min_by("entreprise", struct(-col("n_rows"), "entreprise")),
        "group_names": count("*"),
        "group_rows": F.sum("n_rows"),
    }
    resolved = with_group_totals(
        members, ["component"], aggregates, spread_by=["entreprise"]
    )
    return resolved.select("entreprise", "n_rows", *aggregates)


def top_employers(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` employers by row count per run date, combining all variants of a name."""
    variant_counts = (
        jobs.groupBy("entreprise", PARTITION_COLUMN)
        .count()
        .join(resolve_company_names(jobs), "entreprise")
    )
    employers = variant_counts.groupBy(
        PARTITION_COLUMN, col("canonical").alias("employer")
    ).agg(F.sum("count").alias("n"), count("*").alias("n_spellings"))
    ranked = top_per_group(employers, [PARTITION_COLUMN], [-col("n"), "employer"], k)
    return ranked.select(PARTITION_COLUMN, "position", "employer", "n", "n_spellings")


def _digest(text: Column) -> Column:
    """Hash text to a fixed size so that shuffle volume is linear, not quadratic, in name length."""
    return unhex(md5(text))


def _build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting normalized names at edit distance 1, without pairwise comparison.

    Each name is indexed under itself and all of its single-character deletions. A deletion that matches
    another full name indicates an insertion; matching deletions at the same position indicate a
    substitution. Each variant has at most one name per position and character, so window partitions are small.
    """
    normalized_name = col("form")
    deletion_pos = col("place")
    candidates = (
        names.filter(length(normalized_name) >= MIN_LENGTH_FOR_TYPOS)
        .select("form", "form_id")
        .distinct()
    )
    is_full_name = deletion_pos == 0
    variant = when(is_full_name, normalized_name).otherwise(
        overlay(normalized_name, lit(""), deletion_pos, 1)
    )
    deletion_index = candidates.withColumn(
        "place", explode(sequence(lit(0), length(normalized_name)))
    )
    deletion_index = deletion_index.select(
        "form_id", "place", _digest(variant).alias("variant")
    )

    insertion_match = F.min(when(is_full_name, col("form_id"))).over(
        Window.partitionBy("variant")
    )
    substitution_match = F.min("form_id").over(Window.partitionBy("variant", "place"))
    return deletion_index.select(
        col("form_id").alias("a"),
        coalesce(insertion_match, substitution_match).alias("b"),
    )
