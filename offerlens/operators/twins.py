"""Fuzzy-match WTTJ offers to FT offers with an exact Jaccard similarity join on title words.

Comparing all titles within a company and city would be quadratic for a large employer. However, two similar titles of
given lengths differ in at most d words, so if words are hashed into d + 1 buckets, at least one bucket is identical in
both titles. Only titles that share a bucket signature are compared, using a block join to handle frequent signatures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from offerlens.feeds import FT, WTTJ
from offerlens.functions.text import extract_city_name, distinct_words, normalize_text
from offerlens.operators.groups import first_per_key, salted_join, block_join
from offerlens.operators.postings import get_latest_postings
from offerlens.sources.workspace import keeps_only_result, materialize

MIN_SIMILARITY = 0.75

_BLOCKING_KEY = ("company", "city")
_TITLE_KEY = (*_BLOCKING_KEY, "words")


@keeps_only_result
def fuzzy_cross_feed_matches(jobs: DataFrame) -> DataFrame:
    """Match each WTTJ offer to the most similar FT offer with the same company and city; ties go to the lowest id."""
    offers = get_latest_postings(jobs, "titre", "entreprise", "ville").select(
        "source",
        "job_id",
        normalize_text(col("entreprise")).alias("company"),
        extract_city_name(normalize_text(col("ville"))).alias("city"),
        sort_array(distinct_words(col("titre"))).alias("words"),
    )
    offers = materialize(offers, "offer-titles").filter(
        "company != '' AND city != '' AND size(words) > 0"
    )
    ft_offers, wttj_offers = (
        offers.filter(col("source") == feed.source) for feed in (FT, WTTJ)
    )
    ft_titles = ft_offers.groupBy(*_TITLE_KEY).agg(F.min("job_id").alias("ft_id"))
    wttj_titles = wttj_offers.select(*_TITLE_KEY).distinct()

    n_shared = F.size(array_intersect("words", "ft_words"))
    similarity = (n_shared / (F.size("words") + F.size("ft_words") - n_shared)).alias(
        "similarity"
    )
    scored = generate_candidate_pairs(wttj_titles, ft_titles).select(
        *_TITLE_KEY, "ft_id", similarity
    )
    best_matches = first_per_key(
        scored.filter(col("similarity") >= MIN_SIMILARITY),
        _TITLE_KEY,
        [-col("similarity"), "ft_id"],
    )
    return salted_join(wttj_offers, best_matches, _TITLE_KEY).select(
        col("job_id").alias("wttj_id"), "ft_id", "similarity"
    )


def generate_candidate_pairs(wttj_titles: DataFrame, ft_titles: DataFrame) -> DataFrame:
    """Pair titles with the same blocking key and compatible lengths, once per shared signature."""
    size = F.size("words")
    compatible_sizes = sequence(
        ceil(size * MIN_SIMILARITY), floor(size / MIN_SIMILARITY)
    )
    ft_bucket_counts = array_distinct(
        transform(compatible_sizes, lambda wttj_size: _n_parts(size, wttj_size))
    )
    ft = ft_titles.withColumn("ft_size", size.cast("BIGINT")).withColumn(
        "n_parts", explode(ft_bucket_counts)
    )
    wttj = wttj_titles.withColumn("ft_size", explode(compatible_sizes))
    wttj = wttj.withColumn("n_parts", _n_parts(size, col("ft_size")))
    return block_join(
        _with_signatures(wttj),
        _with_signatures(ft).withColumnRenamed("words", "ft_words"),
        ["signature", *_BLOCKING_KEY],
    )


def _n_parts(size: Column, other_size: Column) -> Column:
    """Return the bucket count: the maximum symmetric difference between similar titles of these sizes, plus one."""
    min_overlap = ceil((size + other_size) * MIN_SIMILARITY / (1 + MIN_SIMILARITY))
    return size + other_size - 2 * min_overlap + 1


def _with_signatures(titles: DataFrame) -> DataFrame:
    def compute_signature(bucket: Column) -> Column:
        bucket_words = F.filter(
            "words", lambda word: pmod(xxhash64(word), col("n_parts")) == bucket
        )
        return xxhash64("ft_size", "n_parts", bucket, bucket_words)

    signatures = explode(
        transform(sequence(lit(0), col("n_parts") - 1), compute_signature)
    )
    return materialize(
        titles.withColumn("signature", signatures).drop("ft_size", "n_parts"),
        "title-signatures",
    )
