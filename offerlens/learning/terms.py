"""Suggest technology names that are missing from the skill vocabulary."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
)

from offerlens.functions.matching import build_alternation_regex
from offerlens.functions.text import WHITE_SPACE, WORD_CHARACTERS
from offerlens.operators.groups import with_group_totals
from offerlens.sources.workspace import materialize
from offerlens.vocabulary import SKILL_TERMS

_SKILL_TOKEN = "<skill>"
_BOUNDARY_TOKEN = "<edge>"
# Also matches names like 'node.js', 'c++' and 'c#'.
_WORD_PATTERN = rf"[{WORD_CHARACTERS}]++(?:\.js(?![{WORD_CHARACTERS}])|\+\+|#)?"


def discover_skill_terms(
    jobs: DataFrame,
    terms: Iterable[str] = SKILL_TERMS,
    min_score: float = 0.4,
    min_mentions: int = 3,
    min_contexts: int = 2,
) -> DataFrame:
    """Find out-of-vocabulary words that appear in the same contexts as known skills, e.g. 'with ___ or'.

    A context is the pair of tokens before and after a word. A word's ``score`` is the probability that the other
    occurrences of its contexts contain a known skill, averaged over its mentions. Descriptions are deduplicated
    and a word needs multiple contexts, so a single boilerplate phrase cannot qualify it.
    """
    descriptions = jobs.select("description_full").distinct()
    context_counts = materialize(
        _count_term_contexts(descriptions, sorted(set(terms))), "word-contexts"
    )
    totals = {
        "n_all": F.sum("n"),
        "n_known": F.sum(when(col("term") == _SKILL_TOKEN, col("n")).otherwise(0)),
    }
    # Smooth with +1 so that a context seen only once or twice does not get a probability of 1.
    skill_rate = col("n_known") / (col("n_all") - col("n") + 1)
    candidates = (
        with_group_totals(
            context_counts, ["before", "after"], totals, spread_by=["term"]
        )
        .groupBy("term")
        .agg(
            F.sum("n").alias("n_mentions"),
            count_if(skill_rate >= min_score).alias("n_contexts"),
            F.round(try_divide(F.sum(col("n") * skill_rate), F.sum("n")), 6).alias(
                "score"
            ),
            F.max(struct("n", concat_ws(" ", "before", "term", "after").alias("use")))[
                "use"
            ].alias("commonest_use"),
        )
    )
    return candidates.filter(
        col("term").rlike(r"^\p{L}.")
        & (col("score") >= min_score)
        & (col("n_mentions") >= min_mentions)
        & (col("n_contexts") >= min_contexts)
    )


def _count_term_contexts(descriptions: DataFrame, terms: list[str]) -> DataFrame:
    """Count occurrences (``n``) of each ``term`` per context, masking all known skills with a single token."""
    token_pattern = f"{build_alternation_regex(terms)}(?![{WORD_CHARACTERS}])|{_WORD_PATTERN}|[^{WHITE_SPACE}]"
    tokens = regexp_extract_all(lower("description_full"), lit(token_pattern), 0)
    masked = transform(
        tokens, lambda token: when(token.isin(terms), _SKILL_TOKEN).otherwise(token)
    )
    # A non-outer explode would make Spark filter out empty arrays first, tokenizing every description twice.
    exploded = descriptions.select(masked.alias("tokens")).select(
        "tokens", posexplode_outer("tokens").alias("place", "term")
    )
    before, after = (
        coalesce(get("tokens", col("place") + offset), lit(_BOUNDARY_TOKEN))
        for offset in (-1, 1)
    )
    return exploded.groupBy(before.alias("before"), "term", after.alias("after")).agg(
        count("term").alias("n")
    )
