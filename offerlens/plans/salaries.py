"""Salary benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions.filters import Filters
from offerlens.operators import salaries
from offerlens.operators.dashboard import Dashboard
from offerlens.sources.tables import DataFolder
from offerlens.sources.workspace import write_side_output


def salary_benchmark(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the dashboard's salary panels for the current snapshot and write the plot points as a side output."""
    data = DataFolder(spark, data_dir)
    benchmark = Dashboard(data.jobs(), filters).salary_benchmark(data.role_rules())
    write_side_output(benchmark.points, "salary-points")
    return benchmark.panels


def median_salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median advertised salary per role, ranked in ascending order."""
    data = DataFolder(spark, data_dir)
    return salaries.rank_roles_by_median(
        salaries.median_salary_by_role(data.jobs(), data.role_rules())
    )


def salary_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advertised salary statistics for service firms, startups and large companies."""
    return salaries.salary_by_company_type(DataFolder(spark, data_dir).jobs())


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a plausible salary and a known experience band."""
    return salaries.salary_by_experience(DataFolder(spark, data_dir).jobs())


def salary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary quartiles for permanent jobs by role, company type and experience, with subtotals."""
    data = DataFolder(spark, data_dir)
    return salaries.salary_grid(data.jobs(), data.role_rules())


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly median salary of permanent jobs per role."""
    data = DataFolder(spark, data_dir)
    return salaries.salary_trend(data.jobs(), data.role_rules())


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose salary is an outlier for their contract group and experience band."""
    return salaries.salary_outliers(DataFolder(spark, data_dir).jobs())


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in median salary between postings with and without each skill, per role."""
    data = DataFolder(spark, data_dir)
    return salaries.skill_salary_premium(data.jobs(), data.role_rules())
