"""Batch keyword search over postings, ranked by BM25."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    size,
)

from offerlens.operators.groups import salted_join, top_per_group
from offerlens.operators.postings import get_latest_postings
from offerlens.schemas import POSTING_SORT_KEY, POSTING_KEY
from offerlens.sources.workspace import keeps_only_result, materialize

K1, B = 1.2, 0.75
MAX_BROADCAST_BYTES = 16 << 20


@keeps_only_result
def keyword_search(
    jobs: DataFrame, queries: DataFrame, n_results: int = 25
) -> DataFrame:
    """Return the top postings for each distinct query, scored on their latest title and description.

    ``queries`` must have a single column. Each result has the query, ``position``, the posting key, ``n_matched``
    distinct terms and ``score``. Scores equal to six decimal places are tie-broken by source and ID. Only query
    terms are indexed.
    """
    [query_col] = queries.columns
    query_terms = (
        queries.toDF("query")
        .distinct()
        .withColumn("word", explode(array_distinct(_tokenize(col("query")))))
    )
    text = concat_ws(" ", "titre", "description_full")
    postings = get_latest_postings(jobs, "titre", "description_full").select(
        *POSTING_KEY, _tokenize(text).alias("words")
    )
    postings = materialize(
        postings.withColumn("length", size("words")), "posting-words"
    )
    n_postings, avg_doc_length = postings.agg(count("*"), avg("length")).first()

    tokens = _filter_to_words(
        postings.select(*POSTING_KEY, "length", explode("words").alias("word")),
        query_terms,
    )
    tf_weight = (
        count("*")
        * (K1 + 1)
        / (count("*") + K1 * (1 - B + B * F.max("length") / lit(avg_doc_length)))
    )
    inverted_index = materialize(
        tokens.groupBy(*POSTING_SORT_KEY, "word").agg(tf_weight.alias("weight")),
        "word-index",
    )
    doc_frequencies = inverted_index.groupBy("word").count()

    idf = log(1 + (n_postings - col("count") + 0.5) / (col("count") + 0.5))
    matches = salted_join(
        inverted_index,
        salted_join(query_terms, doc_frequencies, ["word"]),
        ["word"],
        counts=doc_frequencies,
    )
    scored = matches.groupBy(*POSTING_SORT_KEY, "query").agg(
        count("*").cast("INT").alias("n_matched"),
        F.sum(idf * col("weight")).alias("score"),
    )
    top_results = top_per_group(
        scored, ["query"], [-F.round("score", 6), *POSTING_KEY], n_results
    )
    return top_results.select(
        col("query").alias(query_col), "position", *POSTING_KEY, "n_matched", "score"
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _filter_to_words(tokens: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Filter tokens to the query terms. Broadcast small term sets to avoid a shuffle; otherwise use a salted join."""
    distinct_terms = query_terms.select("word").distinct()
    if (
        distinct_terms.agg(F.sum(octet_length("word") + 32)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return tokens.join(broadcast(distinct_terms), "word")
    return salted_join(tokens, distinct_terms, ["word"])
