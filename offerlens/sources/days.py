"""Read and write datasets partitioned by run date."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from offerlens.sources import files


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Return the sorted distinct dates. Dates have low cardinality, so they are safe to collect."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect())


def get_latest_day(df: DataFrame, date_col: str) -> date | None:
    """Return the latest date in the column, or ``None`` if there is none."""
    [(day,)] = df.agg(F.max(date_col)).collect()
    return day


def create_empty_df(spark: SparkSession, schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class DailyPartitions:
    """A date-partitioned dataset in a single file format, stored under ``<root>/<column>=<day>/``."""

    spark: SparkSession
    root: str
    column: str

    def folder(self, day: date) -> str:
        """Return the partition path for a date."""
        return files.join(self.root, f"{self.column}={day.isoformat()}")

    def days(self) -> list[date]:
        """Return the sorted partition dates, parsed from folder names without reading any data."""
        return [
            date.fromisoformat(day)
            for day in files.list_partition_values(self.spark, self.root, self.column)
        ]

    def read(
        self,
        file_format: str,
        schema,
        days: Iterable[date] | None = None,
        **options: str,
    ) -> DataFrame:
        """Read the given partitions (default: all), skipping missing ones. Files in other partitions are not listed."""
        existing_days = set(self.days())
        selected_days = sorted(
            existing_days if days is None else existing_days.intersection(days)
        )
        if not selected_days:
            return create_empty_df(self.spark, schema)
        reader = (
            self.spark.read.format(file_format)
            .schema(schema)
            .options(basePath=str(self.root), **options)
        )
        return reader.load([self.folder(day) for day in selected_days])

    def replace(self, df: DataFrame, file_format: str) -> None:
        """Overwrite the partitions present in ``df``. They are committed only after every task has succeeded."""
        writer = (
            df.write.format(file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(self.column).save(str(self.root))

    def replace_days(
        self, df: DataFrame, file_format: str, days: Iterable[date]
    ) -> dict[date, int]:
        """Overwrite exactly the given partitions, emptying those without rows. Return the row count per day."""
        days = sorted(set(days))
        if not days:
            return {}
        observation = Observation()
        count_exprs = [
            count_if(col(self.column) == day).alias(day.isoformat()) for day in days
        ]
        self.replace(
            df.filter(col(self.column).isin(days)).observe(observation, *count_exprs),
            file_format,
        )
        row_counts = {
            date.fromisoformat(day): count for day, count in observation.get.items()
        }
        for day in days:
            if row_counts[day] == 0:
                empty_df = create_empty_df(self.spark, df.drop(self.column).schema)
                empty_df.write.format(file_format).mode("overwrite").save(
                    self.folder(day)
                )
        return row_counts
