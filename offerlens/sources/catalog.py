"""Register curated folders as catalog tables and read them by name."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerlens.schemas import PARTITION_COLUMN, JOB_SCHEMA, JOB_FIELDS
from offerlens.sources import files


def register_table(
    spark: SparkSession,
    table_name: str,
    folder: str,
    new_days: Iterable[date] | None = None,
) -> None:
    """Create an external table over the folder if it does not exist, and sync its partition metadata.

    No data is read or written. A job that knows which partitions it wrote can pass ``new_days`` to avoid
    listing the whole history. Registration is idempotent.
    """
    sql_args = {"name": table_name, "folder": files.qualify_path(spark, folder)}
    is_new = not spark.catalog.tableExists(table_name)
    if is_new:
        files.make_folder(spark, folder)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({JOB_SCHEMA}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION :folder",
            sql_args,
        )
    elif (location := _get_table_location(spark, table_name)) != sql_args["folder"]:
        raise ValueError(f"Table {table_name} is already registered over {location}")

    if is_new or new_days is None:
        spark.sql("MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_args)
    elif partition_specs := " ".join(
        f"PARTITION ({PARTITION_COLUMN} = '{day.isoformat()}')" for day in new_days
    ):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}",
            sql_args,
        )
    spark.catalog.refreshTable(table_name)


def _get_table_location(spark: SparkSession, table_name: str) -> str | None:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    return next(
        (
            files.qualify_path(spark, row.data_type)
            for row in details
            if row.col_name == "Location"
        ),
        None,
    )


def list_registered_days(spark: SparkSession, table_name: str) -> list[date]:
    """Return the sorted partition dates registered in the catalog."""
    partitions = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    return sorted(
        date.fromisoformat(row.partition.removeprefix(f"{PARTITION_COLUMN}="))
        for row in partitions
    )


def read_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read the whole table, with columns in ``JOB_FIELDS`` order."""
    return spark.table(table_name).select(*JOB_FIELDS)


def read_table_day(
    spark: SparkSession, table_name: str, day: date | None = None
) -> DataFrame:
    """Read one date partition (default: the latest). All other partitions are pruned."""
    day = day or max(list_registered_days(spark, table_name), default=None)
    return read_table(spark, table_name).filter(col(PARTITION_COLUMN) == lit(day))
