"""Estimate every posting's salary with a regression trained on postings that state a plausible one."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    flatten,
    greatest,
    least,
    length,
    lit,
    rint,
    transform,
    when,
)

from offerlens.functions import labels
from offerlens.functions.skills import skill_set
from offerlens.functions.text import distinct_words
from offerlens.learning.folds import TEST, TRAIN, fold, prefix_tokens
from offerlens.operators.postings import get_latest_postings
from offerlens.operators.salaries import quantile
from offerlens.schemas import POSTING_KEY
from offerlens.sources.workspace import materialize

log = logging.getLogger(__name__)

# Each feature group has its own hash space, so a rare title word cannot collide with a categorical feature.
# The total dimension is small enough for the normal equation solver, which takes one pass over the data.
N_FEATURES = {"facts": 512, "title_words": 256, "skills": 256}
# Divided by the number of examples, so regularization is strong on small training sets and weak on large ones.
RIDGE_PENALTY = 1.4
# Thresholds, in years of experience, at which salary steps up.
EXPERIENCE_STEPS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 15)

_INPUT_COLUMNS = (
    "titre",
    "entreprise",
    "ville",
    "region",
    "type_contrat",
    "remote",
    "experience_annees",
    "secteur",
    "taille_entreprise",
    "niveau_etudes",
    "skills_nlp",
)


@dataclass(frozen=True)
class SalaryTrainingResult:
    """Per-posting ``fold``, ``actual`` and ``estimate``, with the test MAE of the model and a median baseline."""

    estimates: DataFrame
    test_error: float | None
    train_median_error: float | None


def salary_tokens() -> dict[str, Column]:
    """Build token arrays per feature group from a posting's job, location and employer fields, excluding salary.

    Each token is emitted under two names, so tokens that collide in one hash bucket are distinguished by the other.
    """
    company_size = col("taille_entreprise")
    categorical_features = {
        "source": col("source"),
        "contract": col("type_contrat"),
        "role": labels.role_class(),
        "band": labels.experience_band(),
        "remote": col("remote"),
        "sector": col("secteur"),
        "education": col("niveau_etudes"),
        "company": labels.company_type(),
        "size": when(
            company_size.rlike(r"^[0-9]+\z"), length(company_size).cast("STRING")
        ).otherwise(company_size),
    }
    thresholds_met = F.filter(
        lit(list(EXPERIENCE_STEPS)),
        lambda threshold: threshold <= col("experience_annees"),
    )
    tokens_by_group = {
        "facts": concat(
            array(
                *(
                    concat_ws(":", lit(name), value)
                    for name, value in categorical_features.items()
                )
            ),
            prefix_tokens("years", thresholds_met.cast("ARRAY<STRING>")),
            prefix_tokens("region", labels.matched_regions()),
        ),
        "title_words": distinct_words(col("titre")),
        "skills": skill_set(),
    }
    return {
        group: flatten(
            transform(tokens, lambda token: array(token, concat(lit("again:"), token)))
        )
        for group, tokens in tokens_by_group.items()
    }


def train_salary_model(examples: DataFrame, n_examples: int) -> PipelineModel:
    """Fit a ridge regression of log salary on hashed tokens, so each feature has a multiplicative effect."""
    hashers = [
        HashingTF(inputCol=group, outputCol=f"hashed_{group}", numFeatures=n)
        for group, n in N_FEATURES.items()
    ]
    return Pipeline(
        stages=[
            *hashers,
            VectorAssembler(
                inputCols=[hasher.getOutputCol() for hasher in hashers],
                outputCol="hashed",
            ),
            # Constant features carry no signal and would make Spark fall back from its exact solver to an iterative one.
            VarianceThresholdSelector(featuresCol="hashed", outputCol="features"),
            LinearRegression(
                solver="normal",
                regParam=RIDGE_PENALTY / n_examples,
                standardization=False,
            ),
        ]
    ).fit(examples.select(*N_FEATURES, F.log("actual").alias("label")))


def train_and_evaluate_salary_model(jobs: DataFrame) -> SalaryTrainingResult:
    """Fit on the train fold, predict every posting's annual salary, and evaluate on the test fold."""
    postings = get_latest_postings(jobs, *_INPUT_COLUMNS, "salaire_min", "dedup_key")
    examples = postings.withColumns(
        {"actual": labels.plausible_salary(), **salary_tokens()}
    )
    examples = examples.select(
        *POSTING_KEY, fold("actual", "unknown").alias("fold"), "actual", *N_FEATURES
    )
    examples = materialize(examples, "pay-examples")

    train = examples.filter(col("fold") == TRAIN)
    salary_counts = train.groupBy(col("actual").alias("salary")).agg(
        count("*").alias("n")
    )
    [(n_train, median)] = salary_counts.agg(F.sum("n"), quantile(0.5)).collect()
    if n_train:
        predicted_salary = rint(exp("prediction"))
        clipped_salary = least(
            greatest(predicted_salary, lit(labels.SALARY_FLOOR)),
            lit(labels.SALARY_CEILING),
        )
        estimates = (
            train_salary_model(train, n_train)
            .transform(examples)
            .withColumn("estimate", clipped_salary)
        )
    else:
        estimates = examples.withColumn("estimate", lit(None).cast("DOUBLE"))

    mae_exprs = [
        avg(F.abs(col("actual") - prediction))
        for prediction in (col("estimate"), lit(median))
    ]
    [(test_mae, baseline_mae)] = (
        estimates.filter(col("fold") == TEST).agg(*mae_exprs).collect()
    )
    log.info(
        "Mean absolute test error: %s, against %s for the train median",
        test_mae,
        baseline_mae,
    )
    return SalaryTrainingResult(
        estimates.select(*POSTING_KEY, "fold", "actual", "estimate"),
        test_mae,
        baseline_mae,
    )
