"""Quality reports for the hand-written parsing and classification rules."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import upkeep
from offerlens.sources.tables import DataFolder


def salary_label_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report FT's salary label patterns and how well each is parsed."""
    return upkeep.salary_label_patterns(DataFolder(spark, data_dir).table("ft_offers"))


def role_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-role precision and recall of the title rules against the labelled postings."""
    data = DataFolder(spark, data_dir)
    return upkeep.role_rule_accuracy(
        data.jobs(), data.table("role_labels"), data.role_rules()
    )


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that the region keywords map to no region or to multiple regions."""
    data = DataFolder(spark, data_dir)
    return upkeep.unresolved_places(data.jobs(), data.regions())
