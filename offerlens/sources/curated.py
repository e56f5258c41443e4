"""The curated zone: the 21 shared columns as Parquet, under ``<folder>/date_partition=<day>/``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from offerlens.schemas import PARTITION_COLUMN, JOB_SCHEMA, JOB_FIELDS
from offerlens.session import observe_row_count
from offerlens.sources import files
from offerlens.sources.days import DailyPartitions


def get_curated_partitions(spark: SparkSession, folder: str) -> DailyPartitions:
    """Return the daily partitions of a curated table."""
    return DailyPartitions(spark, folder, PARTITION_COLUMN)


def write_curated(jobs: DataFrame, folder: str) -> None:
    """Overwrite the date partitions present in ``jobs``, leaving the others unchanged."""
    get_curated_partitions(jobs.sparkSession, folder).replace(
        jobs.select(*JOB_FIELDS), "parquet"
    )


def replace_curated_days(
    jobs: DataFrame, folder: str, days: Iterable[date]
) -> dict[date, int]:
    """Overwrite exactly the given date partitions, emptying those without rows. Return the row count per day."""
    return get_curated_partitions(jobs.sparkSession, folder).replace_days(
        jobs.select(*JOB_FIELDS), "parquet", days
    )


def replace_curated_table(jobs: DataFrame, folder: str) -> int:
    """Overwrite the whole table and return the row count. Raise ``ValueError`` if the folder has unrelated entries."""
    unexpected_entries = [
        name
        for name in files.children(jobs.sparkSession, folder)
        if not name.startswith((f"{PARTITION_COLUMN}=", "_", "."))
    ]
    if unexpected_entries:
        raise ValueError(
            f"{folder} is not a curated table: it holds {unexpected_entries[0]}"
        )
    observation = Observation()
    writer = observe_row_count(jobs.select(*JOB_FIELDS), observation).write.mode(
        "overwrite"
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(
        PARTITION_COLUMN
    ).parquet(str(folder))
    return observation.get["rows"]


def scan_history(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the given date partitions (default: all)."""
    return (
        get_curated_partitions(spark, folder)
        .read("parquet", JOB_SCHEMA, days)
        .select(*JOB_FIELDS)
    )


def scan_curated(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Read one partition (default: the latest). Raise if the folder is missing, so a wrong path does not read as empty."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no curated table in {folder}")
    return scan_history(
        spark,
        folder,
        [day] if day else get_curated_partitions(spark, folder).days()[-1:],
    )
