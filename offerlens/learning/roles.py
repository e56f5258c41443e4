"""A role classifier trained on labelled postings, intended to replace the ordered title rules."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    log1p,
    map_from_entries,
    rint,
    size,
    struct,
    try_element_at,
)

from offerlens.functions.skills import skill_set
from offerlens.functions.text import distinct_words
from offerlens.learning.folds import TEST, TRAIN, fold, prefix_tokens
from offerlens.operators.groups import salted_join
from offerlens.operators.postings import get_latest_postings
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, POSTING_KEY
from offerlens.sources import files
from offerlens.sources.tables import collect_lookup_table
from offerlens.sources.workspace import materialize

log = logging.getLogger(__name__)

# Log-probabilities are stored as fixed-point integers, so their sums do not depend on row order.
LOG_PROB_SCALE = 1_000_000
# Titles are short but carry the most signal, so each title token is repeated this many times.
TITLE_WEIGHT = 3
SMOOTHING = 0.3


@dataclass(frozen=True)
class RoleTrainingResult:
    """Per-posting ``fold``, ``label`` and ``predicted`` role, with the accuracy on the test fold."""

    predictions: DataFrame
    n_test: int
    accuracy: float | None


def role_tokens() -> Column:
    """Build tokens from the title, skills and full description. A constant token keeps the array non-empty."""
    return concat(
        array(lit("*")),
        flatten(
            array_repeat(
                prefix_tokens("title", distinct_words(col("titre"))), TITLE_WEIGHT
            )
        ),
        prefix_tokens("skill", skill_set()),
        distinct_words(col("description_full")),
    )


def train_role_model(examples: DataFrame, model_folder: str) -> None:
    """Fit a naive Bayes model on ``tokens`` and ``label``, and save it as two tables in a new folder.

    ``tokens`` holds per-class token weights and ``roles`` holds class sizes. Training only aggregates counts
    and the vocabulary stays distributed, so its size does not need to be capped.
    """
    token_counts = (
        examples.select("label", explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
    )
    log_weight = rint(log1p(col("count") / SMOOTHING) * LOG_PROB_SCALE).cast("BIGINT")
    weights = token_counts.groupBy("token").agg(
        map_from_entries(collect_list(struct("label", log_weight))).alias("evidence")
    )
    weights.write.parquet(files.join(model_folder, "tokens"))
    roles = examples.groupBy("label").agg(
        count("*").alias("n_examples"), F.sum(size("tokens")).alias("n_uses")
    )
    roles.write.parquet(files.join(model_folder, "roles"))


def predict_roles(jobs: DataFrame, model_folder: str) -> DataFrame:
    """Add the ``predicted`` role to curated rows, using a saved model."""
    key_columns = [*POSTING_SORT_KEY, PARTITION_COLUMN]
    examples = materialize(
        jobs.select(*key_columns, role_tokens().alias("tokens")), "role-tokens"
    )
    return jobs.join(_score(examples, key_columns, model_folder), key_columns)


def _score(examples: DataFrame, key_columns: list[str], model_folder: str) -> DataFrame:
    """Return the ``predicted`` role per key, ignoring out-of-vocabulary tokens and breaking ties by role name."""
    weights, roles = (
        examples.sparkSession.read.parquet(files.join(model_folder, name))
        for name in ("tokens", "roles")
    )
    vocabulary_size = weights.count()

    def score_class(label: str, n_examples: int, n_tokens: int) -> Column:
        log_normalizer = round(
            math.log(n_tokens / SMOOTHING + vocabulary_size) * LOG_PROB_SCALE
        )
        weight_sum = F.sum(coalesce(try_element_at("evidence", lit(label)), lit(0)))
        neg_log_prob = (
            count("*") * log_normalizer
            - weight_sum
            - round(math.log(n_examples) * LOG_PROB_SCALE)
        )
        return struct(neg_log_prob.alias("surprise"), lit(label).alias("label"))

    class_scores = array(
        *(
            score_class(*role)
            for role in collect_lookup_table(roles, "The list of role classes")
        )
    )
    known_tokens = salted_join(
        examples.select(*key_columns, explode("tokens").alias("token")),
        weights,
        ["token"],
    )
    return known_tokens.groupBy(*key_columns).agg(
        array_min(class_scores)["label"].alias("predicted")
    )


def train_and_evaluate_role_model(
    jobs: DataFrame, role_labels: DataFrame, model_folder: str
) -> RoleTrainingResult:
    """Fit on the train fold, score every posting with the saved model, and evaluate on the test fold."""
    postings = get_latest_postings(
        jobs, "titre", "description_full", "skills_nlp", "dedup_key"
    )
    labelled = postings.join(
        role_labels.withColumnRenamed("role_class", "label"),
        list(POSTING_SORT_KEY),
        "left",
    )
    examples = labelled.withColumns(
        {"fold": fold("label", "unlabelled"), "tokens": role_tokens()}
    )
    examples = materialize(
        examples.select(*POSTING_KEY, "fold", "label", "tokens"), "role-examples"
    )

    train = examples.filter(col("fold") == TRAIN)
    if train.isEmpty():
        predictions = examples.withColumn("predicted", lit(None).cast("STRING"))
    else:
        train_role_model(train, model_folder)
        predictions = examples.join(
            _score(examples, list(POSTING_KEY), model_folder), list(POSTING_KEY)
        )
        predictions = materialize(predictions.drop("tokens"), "role-predictions")

    is_correct = (col("predicted") == col("label")).cast("INT")
    [(n_test, accuracy)] = (
        predictions.filter(col("fold") == TEST)
        .agg(count("*"), avg(is_correct))
        .collect()
    )
    log.info("Role accuracy on %d test postings: %s", n_test, accuracy)
    return RoleTrainingResult(predictions.drop("tokens"), n_test, accuracy)
