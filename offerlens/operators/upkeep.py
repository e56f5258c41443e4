"""Diagnostics for maintaining the hand-written salary parsing, title classification and region matching rules."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    explode,
    lower,
    regexp_replace,
    size,
    try_divide,
    when,
)

from offerlens.feeds import FT
from offerlens.functions import labels
from offerlens.functions.text import collapse_white_space
from offerlens.operators.curation import normalize_offers
from offerlens.operators.postings import get_latest_postings
from offerlens.schemas import POSTING_SORT_KEY
from offerlens.vocabulary import REGIONS, ROLE_RULES, Region, RoleRule


def salary_label_patterns(ft_offers: DataFrame) -> DataFrame:
    """Summarize parsing results per FT salary label pattern, with numbers masked as '#'.

    A frequent pattern with few plausible results indicates a parsing error. Each offer is counted once.
    """
    offers = normalize_offers(ft_offers, FT, label=col("salaire.libelle"))
    offers = get_latest_postings(offers, "label", "salaire_min", "salaire_max").filter(
        col("label") != ""
    )
    pattern = collapse_white_space(regexp_replace(lower("label"), "[0-9]+", "#"))
    return offers.groupBy(pattern.alias("pattern")).agg(
        count("*").alias("n_offers"),
        count("salaire_min").alias("n_read"),
        count_if(labels.has_plausible_salary()).alias("n_plausible"),
        count_if(col("salaire_max") < col("salaire_min")).alias("n_inverted"),
        F.min("label").alias("example"),
    )


def role_rule_accuracy(
    jobs: DataFrame, role_labels: DataFrame, rules: Iterable[RoleRule] = ROLE_RULES
) -> DataFrame:
    """Compute per-role precision and recall of the title rules on the labelled postings."""
    postings = get_latest_postings(jobs, "titre").join(
        role_labels, list(POSTING_SORT_KEY)
    )
    confusion = postings.groupBy(
        col("role_class").alias("label"), labels.role_class(rules).alias("ruled")
    ).count()
    is_labelled = col("label") == col("role_class")
    is_predicted = col("ruled") == col("role_class")
    conditions = {
        "n_labelled": is_labelled,
        "n_ruled": is_predicted,
        "n_agreed": is_labelled & is_predicted,
    }
    return (
        confusion.withColumn(
            "role_class", explode(array_distinct(array("label", "ruled")))
        )
        .groupBy("role_class")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("precision", try_divide("n_agreed", "n_ruled"))
        .withColumn("recall", try_divide("n_agreed", "n_labelled"))
    )


def unresolved_places(
    jobs: DataFrame, regions: Iterable[Region] = REGIONS
) -> DataFrame:
    """Count postings for locations that match zero or multiple regions, which the region filter misclassifies."""
    locations = (
        get_latest_postings(jobs, "ville", "region")
        .groupBy("ville", "region")
        .agg(count("*").alias("n_postings"))
    )
    unresolved = locations.withColumn(
        "matched", labels.matched_regions(regions)
    ).filter(size("matched") != 1)
    return unresolved.select(
        "ville", "region", array_join("matched", "|").alias("regions"), "n_postings"
    )
