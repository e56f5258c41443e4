"""A table with one row per posting ever seen, maintained by incrementally upserting daily snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, to_json, xxhash64

from offerlens.functions.literals import nested_literal
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, POSTING_KEY
from offerlens.sources import files
from offerlens.sources.versions import VersionedTable

_LATEST_VALUE_COLUMNS = ("titre", "entreprise", "salaire_min", "dedup_key")
_SCHEMA = """
    source STRING, job_id STRING, first_seen DATE, last_seen DATE, days_seen INT, active BOOLEAN,
    titre STRING, entreprise STRING, salaire_min INT, dedup_key STRING
"""


class PostingsTable:
    """Versioned postings table. Merges are atomic: each writes a new version and a manifest of the days it covers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._postings = VersionedTable(spark, files.join(folder, "postings"), _SCHEMA)
        self._covered = VersionedTable(
            spark,
            files.join(folder, "merged-days"),
            f"{PARTITION_COLUMN} DATE, fingerprint STRING",
        )

    def read(self) -> DataFrame:
        """Return every posting with its first and last seen dates, latest values and active flag."""
        return self._postings.latest()

    def merge(self, snapshots: DataFrame) -> list[date]:
        """Upsert complete daily snapshots of curated rows, in any order, and return the new or changed days.

        Only the existing table and the input days are read. Previously merged days are skipped if unchanged.
        If one has changed, the last merge is replayed from the preceding version, so the day must belong to that
        merge and be passed along with all of its other days. Otherwise, ``ValueError`` is raised.
        """
        version = max(self._postings.complete(), default=0) + 1
        checksums, manifest = _compute_daily_checksums(snapshots), dict(
            self._covered.latest(before=version).collect()
        )
        changed_days = sorted(
            day for day in checksums if manifest.get(day) != checksums[day]
        )
        if not changed_days:
            return []
        cutoff_version, base_manifest = version, manifest
        while (
            base_manifest.keys() == manifest.keys()
            and not base_manifest.keys().isdisjoint(changed_days)
        ):
            cutoff_version -= 1
            base_manifest = dict(self._covered.latest(before=cutoff_version).collect())
        if (
            not base_manifest.keys().isdisjoint(changed_days)
            or manifest.keys() - base_manifest.keys() - checksums.keys()
        ):
            raise ValueError(
                f"{changed_days[0]} changed after later or other days were merged: build a new table"
            )
        new_days, manifest = (
            sorted(checksums.keys() - base_manifest.keys()),
            base_manifest | checksums,
        )

        updates = snapshots.filter(col(PARTITION_COLUMN).isin(new_days)).select(
            *POSTING_KEY,
            *_LATEST_VALUE_COLUMNS,
            col(PARTITION_COLUMN).alias("first_seen"),
            col(PARTITION_COLUMN).alias("last_seen"),
            lit(1).alias("days_seen"),
        )
        merged = (
            self._postings.latest(before=cutoff_version)
            .drop("active")
            .unionByName(updates)
            .groupBy(*POSTING_SORT_KEY)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("days_seen").cast("INT").alias("days_seen"),
                (F.max("last_seen") == max(manifest)).alias("active"),
                max_by(struct(*_LATEST_VALUE_COLUMNS), "last_seen").alias("latest"),
            )
        )
        # Write the postings last, because completing that write commits the version.
        manifest_data = nested_literal(
            {str(day): checksum for day, checksum in manifest.items()},
            "MAP<STRING, STRING>",
        )
        manifest_data = self._spark.tvf.explode(
            manifest_data.cast("MAP<DATE, STRING>")
        ).toDF(PARTITION_COLUMN, "fingerprint")
        self._covered.write(manifest_data, version)
        self._postings.write(merged.select("*", "latest.*").drop("latest"), version)
        return changed_days


def _compute_daily_checksums(snapshots: DataFrame) -> dict[date, str]:
    """Compute an order-independent checksum per day over the columns that the table uses."""
    row_hash = xxhash64(to_json(struct(*POSTING_KEY, *_LATEST_VALUE_COLUMNS))).cast(
        "DECIMAL(20, 0)"
    )
    return dict(
        snapshots.groupBy(PARTITION_COLUMN)
        .agg(F.sum(row_hash).cast("STRING"))
        .collect()
    )
