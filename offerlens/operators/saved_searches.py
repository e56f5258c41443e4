"""Match curated rows against many saved searches at once, without a cross join.

Identical searches are deduplicated into one filter set. Filter sets are indexed by title phrase and region, with null
as a wildcard, and phrases by their rarest character n-gram. Titles are joined to phrases on n-grams, and rows to filter
sets on phrase and region, so the other filters only run on those candidates. Indexes are tables, and joins are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    isnull,
    lit,
    lower,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from offerlens.functions import labels
from offerlens.functions.text import is_non_empty
from offerlens.operators.groups import (
    SALTS_PER_PARTITION,
    first_per_key,
    salted_join,
    block_join,
    join_null_safe,
)
from offerlens.operators.metrics import kpi_aggregates
from offerlens.operators.search import newest_first
from offerlens.schemas import PARTITION_COLUMN, POSTING_KEY
from offerlens.session import get_shuffle_partitions
from offerlens.sources.workspace import materialize
from offerlens.vocabulary import REGIONS, Region

GRAM_LENGTH = 4
# A stream's key skew cannot be measured up front, so indexes are replicated across salts up to this task size.
INDEX_ROWS_PER_TASK = 100_000

# Every column that a search can filter on, apart from age.
_FACETS = ("source", "type_contrat", "band", "phrases", "places")


class SavedSearches:
    """An indexed table of saved searches, of any size. Searches are never collected to the driver."""

    def __init__(self, searches: DataFrame, regions: Sequence[Region] = REGIONS):
        self._regions = regions
        criteria = struct(
            _normalize_array(transform("roles", lambda role: lower(role))).alias(
                "wanted_phrases"
            ),
            _normalize_array(col("regions")).alias("wanted_places"),
            _normalize_array(col("contracts")).alias("wanted_contracts"),
            _normalize_array(col("bands")).alias("wanted_bands"),
            col("source").alias("wanted_source"),
            coalesce("max_age_days", lit(0)).alias("max_age_days"),
        )
        hashed = searches.select(
            "search_id",
            sha2(to_json(criteria), 256).alias("set_id"),
            criteria.alias("wanted"),
        )
        self._members = hashed.drop("wanted")
        filter_sets = hashed.select("set_id", "wanted.*").distinct()
        self._index = materialize(
            _explode_facet(_explode_facet(filter_sets, "phrase"), "place"),
            "search-index",
        )
        self._phrases = materialize(
            _index_by_rarest_ngram(self._index.select("phrase").distinct()),
            "phrase-index",
        )

    def matching_sets(self, jobs: DataFrame) -> DataFrame:
        """Return one row per job and matching filter set, with its ``set_id``. Supports streaming input."""
        phrase_matches = self._each_phrase(self._with_facets(jobs))
        is_first_match = ~exists(
            "earlier_phrases", lambda phrase: col("title").contains(phrase)
        )
        return (
            self._each_set(phrase_matches)
            .filter(is_first_match)
            .select("set_id", *jobs.columns)
        )

    def each_search(self, matches: DataFrame) -> DataFrame:
        """Expand materialized matches to one row per saved search, replacing ``set_id`` with ``search_id``."""
        return block_join(self._members, matches, ["set_id"]).drop("set_id")

    def results(self, jobs: DataFrame) -> DataFrame:
        """Return KPIs and the newest match per search and run date, including searches with no matches.

        Each distinct title is matched once. Rows with identical filter values are then pre-aggregated, and each
        group is matched using its latest publication date.
        """
        faceted = self._with_facets(jobs)
        title_counts = materialize(faceted.groupBy("title").count(), "titles")
        title_phrases = self._each_phrase(title_counts.select("title")).groupBy("title")
        title_phrases = title_phrases.agg(
            sort_array(collect_list("phrase")).alias("phrases")
        )
        faceted = salted_join(
            faceted,
            title_phrases,
            ["title"],
            spread_by=[*POSTING_KEY, PARTITION_COLUMN],
            counts=title_counts,
        )

        max_age_days = self._index.agg(F.max("max_age_days")).first()[0]
        age = when(labels.age_days() <= lit(max_age_days), labels.age_days())
        groups = faceted.groupBy(
            labels.plausible_salary().alias("salary"),
            PARTITION_COLUMN,
            *_FACETS,
            age.alias("age"),
        ).agg(
            count("*").alias("n"),
            count_if(labels.is_new()).alias("new_postings"),
            F.max("date_publication").alias("date_publication"),
            F.min(struct(*newest_first())).alias("newest"),
        )
        probes = materialize(groups, "search-cells").withColumn(
            "phrase", explode(array_append("phrases", None))
        )
        matches = self._each_set(probes).filter(
            ~arrays_overlap("phrases", "earlier_phrases")
        )
        keys = ["set_id", PARTITION_COLUMN]
        newest = F.min("newest").alias("newest")
        salary_counts = matches.groupBy(*keys, "salary").agg(
            F.sum("n").alias("n"), F.sum("new_postings").alias("new_postings"), newest
        )
        kpis = salary_counts.groupBy(*keys).agg(
            *kpi_aggregates("total", "new_postings", "median_salary"), newest
        )

        run_dates = (
            jobs.select(PARTITION_COLUMN)
            .distinct()
            .agg(collect_list(PARTITION_COLUMN))
            .scalar()
        )
        results = salted_join(
            self._members.withColumn(PARTITION_COLUMN, explode(run_dates)),
            kpis,
            keys,
            "left",
        ).fillna(0)
        flattened = results.withColumns(
            {f"newest_{name}": col("newest")[name] for name in POSTING_KEY}
        )
        return flattened.drop("set_id", "newest")

    def _with_facets(self, jobs: DataFrame) -> DataFrame:
        matched_regions = labels.matched_regions(self._regions)
        return jobs.withColumns(
            {
                "title": lower("titre"),
                "band": labels.experience_band(),
                "places": matched_regions,
            }
        )

    def _each_phrase(self, df: DataFrame) -> DataFrame:
        """Join each row to every saved ``phrase`` in its title, and to null if any search has no title filter."""
        title = col("title")
        ngrams = concat(
            *(_char_ngrams(title, lit(length)) for length in range(GRAM_LENGTH + 1))
        )
        lookup_keys = array_append(array_distinct(coalesce(ngrams, array())), None)
        candidates = _look_up(
            df.withColumn("gram", explode(lookup_keys)), self._phrases, ["gram"]
        )
        return candidates.filter(isnull("phrase") | title.contains(col("phrase")))

    def _each_set(self, df: DataFrame) -> DataFrame:
        """Join each row to the matching filter sets for its ``phrase``, keeping only the first matching region."""
        probes = df.withColumn("place", explode(array_append("places", None)))
        return _look_up(probes, self._index, ["phrase", "place"]).filter(
            ~arrays_overlap("places", "earlier_places")
            & (
                ~is_non_empty(col("wanted_source"))
                | (col("wanted_source") == col("source"))
            )
            & ((col("max_age_days") == 0) | (labels.age_days() <= col("max_age_days")))
            & _matches_facet("wanted_contracts", "type_contrat")
            & _matches_facet("wanted_bands", "band")
        )


def _look_up(df: DataFrame, index: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Join rows to a materialized index. For streams, wildcard title entries are replicated across all salts."""
    if not df.isStreaming:
        return salted_join(df, index, join_keys)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    max_salts = SALTS_PER_PARTITION * n_partitions
    capped_salts = min(
        max_salts, 1 + INDEX_ROWS_PER_TASK * n_partitions // (index.count() + 1)
    )
    n_salts = when(isnull(join_keys[0]), max_salts).otherwise(capped_salts)
    salted = df.withColumn("_salt", pmod(xxhash64(*POSTING_KEY), n_salts))
    replicated = materialize(
        index.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))),
        "salted-index",
    )
    if replicated.count() > INDEX_ROWS_PER_TASK:
        # Replicated rows compress so well that Spark could underestimate their size and broadcast them.
        replicated = replicated.hint("merge")
    return join_null_safe(salted, replicated, [*join_keys, "_salt"]).drop("_salt")


def _normalize_array(values: Column) -> Column:
    return sort_array(array_except(coalesce(values, array()), array(lit(None))))


def _matches_facet(allowed_col: str, value_col: str) -> Column:
    return (size(allowed_col) == 0) | array_contains(allowed_col, col(value_col))


def _explode_facet(filter_sets: DataFrame, facet: str) -> DataFrame:
    """Explode a facet to one row per value (null if empty), adding an array of the preceding values."""
    allowed_col = f"wanted_{facet}s"
    exploded = filter_sets.select(
        "*", posexplode_outer(allowed_col).alias("_place", facet)
    )
    preceding = F.slice(allowed_col, 1, coalesce("_place", lit(0)))
    return exploded.withColumn(f"earlier_{facet}s", preceding).drop(
        "_place", allowed_col
    )


def _char_ngrams(text: Column, length: Column) -> Column:
    """Return character n-grams of the given length, or the whole text if it is shorter. Null input returns null."""
    n_ngrams = when(F.length(text) < length, 1).otherwise(F.length(text) - length + 1)
    return transform(
        sequence(lit(1), n_ngrams), lambda start: text.substr(start, length)
    )


def _index_by_rarest_ngram(phrases: DataFrame) -> DataFrame:
    """Pair each ``phrase`` with its least frequent ``gram`` across all phrases. A null phrase gets a null n-gram."""
    ngrams = phrases.withColumn(
        "gram",
        explode_outer(array_distinct(_char_ngrams(col("phrase"), lit(GRAM_LENGTH)))),
    )
    with_counts = salted_join(ngrams, ngrams.groupBy("gram").count(), ["gram"])
    return first_per_key(with_counts, ["phrase"], ["count", "gram"]).drop("count")
