"""Build a golden record per vacancy and day by filling the surviving offer's missing fields from its duplicates."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from offerlens.operators.curation import feed_priority, with_skills
from offerlens.operators.quality import DESCRIPTIVE_FIELDS, is_populated
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, JOB_FIELDS
from offerlens.sources.workspace import materialize
from offerlens.vocabulary import SKILL_TERMS

# Salary amounts depend on their pay period, so these fields must come from the same offer.
SALARY_FIELDS = ("salaire_min", "salaire_max", "salaire_periode")

_DAILY_VACANCY_KEY = ["dedup_key", PARTITION_COLUMN]


def merge_duplicates(jobs: DataFrame, terms: Iterable[str] = SKILL_TERMS) -> DataFrame:
    """Merge untagged offers into one curated row per vacancy and day, with ``n_offers`` and ``n_filled`` counts.

    Null or blank fields are filled from the highest-priority offer with a value, and skill tags are unioned.
    A vacancy without a title or company may group unrelated offers, so its surviving offer is left unchanged.
    """
    offers = materialize(
        with_skills(jobs.dropDuplicates([*POSTING_SORT_KEY, PARTITION_COLUMN]), terms),
        "tagged-offers",
    )

    def first_by_priority(value: Column | str, condition: Column) -> Column:
        return min_by(value, when(condition, struct(feed_priority(), "job_id")))

    independent_fields = [
        name
        for name in DESCRIPTIVE_FIELDS
        if name not in (*SALARY_FIELDS, "skills_nlp")
    ]
    vacancies = offers.groupBy(*_DAILY_VACANCY_KEY).agg(
        count("*").alias("n_offers"),
        first_by_priority(struct(*JOB_FIELDS), lit(True)).alias("kept"),
        first_by_priority(struct(*SALARY_FIELDS), is_populated("salaire_min")).alias(
            "salary"
        ),
        *(
            first_by_priority(name, is_populated(name)).alias(name)
            for name in independent_fields
        ),
    )
    grouped_skills = offers.select(
        *_DAILY_VACANCY_KEY, explode("skills_nlp").alias("skill")
    ).groupBy(*_DAILY_VACANCY_KEY)
    vacancies = vacancies.join(
        grouped_skills.agg(sort_array(collect_set("skill")).alias("skills_nlp")),
        _DAILY_VACANCY_KEY,
        "left",
    )

    survivor, salary = col("kept"), col("salary")
    is_mergeable = is_populated("titre", survivor.getField) & is_populated(
        "entreprise", survivor.getField
    )
    merged = {
        name: coalesce(when(is_mergeable, col(name)), survivor[name])
        for name in (*independent_fields, "skills_nlp")
    }
    merged |= {
        name: when(is_mergeable & salary.isNotNull(), salary[name]).otherwise(
            survivor[name]
        )
        for name in SALARY_FIELDS
    }
    n_filled = sum(
        (~value.eqNullSafe(survivor[name])).cast("INT")
        for name, value in merged.items()
    )
    columns = (merged.get(name, survivor[name]).alias(name) for name in JOB_FIELDS)
    return vacancies.select(*columns, "n_offers", n_filled.alias("n_filled"))
