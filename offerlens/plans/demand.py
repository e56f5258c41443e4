"""Queries for skill demand by role, week, region and employer."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import demand
from offerlens.operators.curation import get_latest_vacancies
from offerlens.sources.tables import DataFolder


def top_skills_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 skills by distinct vacancy count, computed directly from both raw feeds."""
    data = DataFolder(spark, data_dir)
    return demand.rank_skills(get_latest_vacancies(data.offers(), data.skill_terms()))


def skill_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of permanent jobs that require each skill, per role."""
    data = DataFolder(spark, data_dir)
    return demand.skill_share_by_role(data.jobs(), data.role_rules())


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for skill pairs."""
    return demand.skill_pairs(DataFolder(spark, data_dir).jobs())


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's share of postings by publication week."""
    return demand.skill_trend(DataFolder(spark, data_dir).jobs())


def regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count, employer count, median salary and top skills per region."""
    data = DataFolder(spark, data_dir)
    return demand.regional_demand(data.jobs(), data.regions())


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hiring profile for each employer."""
    data = DataFolder(spark, data_dir)
    return demand.company_profiles(data.jobs(), data.role_rules())
