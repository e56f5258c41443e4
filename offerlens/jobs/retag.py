"""Recompute skill tags for the full history after a vocabulary change."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerlens.functions.skills import skill_set, tag_skills
from offerlens.operators.history import detect_tag_changes
from offerlens.schemas import JOB_SCHEMA, JOB_FIELDS
from offerlens.sources.curated import get_curated_partitions
from offerlens.vocabulary import SKILL_TERMS


def retag_history(
    jobs: DataFrame, output_folder: str, terms: Iterable[str] = SKILL_TERMS
) -> DataFrame:
    """Write a copy of the history with recomputed tags, and return the rows whose tags changed.

    Descriptions are scanned, tagged and written in one pass. The files also store ``previous_skills``, which is
    hidden from table readers, so the change report needs neither a join nor the descriptions.
    The output goes to an empty folder, so the live table stays intact until the copy is registered.
    """
    target = get_curated_partitions(jobs.sparkSession, output_folder)
    if target.days():
        raise ValueError(f"{output_folder} already holds curated days")
    tag_columns = {
        "previous_skills": skill_set(),
        "skills_nlp": tag_skills(col("description_full"), terms),
    }
    target.replace(jobs.select(*JOB_FIELDS).withColumns(tag_columns), "parquet")
    return detect_tag_changes(
        target.read("parquet", f"{JOB_SCHEMA}, previous_skills ARRAY<STRING>")
    )
