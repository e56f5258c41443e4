"""Versioned tables stored as numbered Parquet folders. Only committed versions are visible to readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources import files
from offerlens.sources.days import create_empty_df

VERSION_COLUMN = "version"
_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_with_success_marker(df: DataFrame, folder: str) -> None:
    """Write ``df`` as Parquet with a ``_SUCCESS`` marker, overwriting any earlier attempt."""
    df.write.mode("overwrite").option(_SUCCESS_MARKER_CONF_KEY, "true").parquet(folder)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``write_with_success_marker`` completed for the folder."""
    return files.exists(spark, files.join(folder, "_SUCCESS"))


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table under ``<root>/version=<n>/``, holding successive snapshots or a log of batches.

    A version is immutable once a later one exists. An interrupted write leaves a folder without a
    ``_SUCCESS`` marker; readers ignore that folder and the next attempt overwrites it.
    """

    spark: SparkSession
    root: str
    schema: str

    def folder(self, version: int) -> str:
        """Return the path of a version."""
        return files.join(self.root, f"{VERSION_COLUMN}={version}")

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version. The write is idempotent, so a batch can be retried safely."""
        write_with_success_marker(df, self.folder(version))

    def complete(self, before: int | None = None) -> list[int]:
        """Return the sorted committed version numbers. Only the last version can be incomplete."""
        versions = sorted(
            map(int, files.list_partition_values(self.spark, self.root, VERSION_COLUMN))
        )
        versions = [
            version for version in versions if before is None or version < before
        ]
        if versions and not has_success_marker(self.spark, self.folder(versions[-1])):
            versions.pop()
        return versions

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self._read(self.complete(before)[-1:]).drop(VERSION_COLUMN)

    def log(self, before: int | None = None) -> DataFrame:
        """Read all committed versions, including the ``version`` column."""
        return self._read(self.complete(before))

    def _read(self, versions: list[int]) -> DataFrame:
        schema = f"{self.schema}, {VERSION_COLUMN} BIGINT"
        if not versions:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self.root))
            .parquet(*map(self.folder, versions))
        )
