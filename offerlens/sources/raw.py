"""The raw zone: each feed's offers stored as JSON under ``<root>/<source>/date=<day>/``."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    ltrim,
    struct,
    to_json,
    when,
)

from offerlens.feeds import FEEDS, Feed
from offerlens.functions.responses import is_json_object, parse_json_array
from offerlens.session import run_concurrently
from offerlens.sources import files
from offerlens.sources.days import DailyPartitions, create_empty_df

# Limit the size of JSON array files: each is built in memory, and a task builds many at a time.
OFFERS_PER_ARRAY_FILE = 1_000

_TEXT_FILE_SCHEMA = "value STRING, date DATE"
_BYTE_ORDER_MARK = "\ufeff"


def snapshots(spark: SparkSession, root: str, feed: Feed) -> DailyPartitions:
    """Return the daily snapshot partitions of a feed."""
    return DailyPartitions(spark, files.join(root, feed.source), "date")


def list_snapshot_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted dates for which any feed has a snapshot."""
    return sorted(
        {day for feed in FEEDS for day in snapshots(spark, root, feed).days()}
    )


def scan_items(
    spark: SparkSession, root: str, feed: Feed, days: Iterable[date] | None = None
) -> DataFrame:
    """Read a feed's snapshot records as ``run_date``, ``file``, raw ``text``, parsed ``offer`` and a ``damaged`` flag.

    A file starting with ``[`` is read as one JSON array and any other as JSON Lines, regardless of its name; the
    formats can be mixed. A record is a line, an array element, or an entire array file that fails to parse. It is
    flagged as ``damaged`` unless it is one complete object with an ID. A field of an unexpected type reads as null.
    """
    partitions = snapshots(spark, root, feed)
    paths = partitions.read("text", _TEXT_FILE_SCHEMA, days).inputFiles()
    first_bytes = run_concurrently(
        spark, lambda path: files.read_first_content_byte(spark, path), paths
    )

    def read_text_files(is_array: bool) -> DataFrame:
        matching_paths = [
            unquote(path)
            for path, first_byte in zip(paths, first_bytes)
            if (first_byte == b"[") == is_array
        ]
        if not matching_paths:
            return create_empty_df(spark, "run_date DATE, file STRING, text STRING")
        df = (
            spark.read.schema(_TEXT_FILE_SCHEMA)
            .option("basePath", partitions.root)
            .text(matching_paths, wholetext=is_array)
        )
        text = ltrim("value", lit(_BYTE_ORDER_MARK))
        return df.select("date", "_metadata.file_path", text).toDF(
            "run_date", "file", "text"
        )

    text = col("text")
    lines_df = (
        read_text_files(is_array=False)
        .filter(text.rlike(r"\S"))
        .withColumn("intact", is_json_object(text, strict=False))
    )
    elements_df = read_text_files(is_array=True).withColumn(
        "text", explode(coalesce(parse_json_array(text), array(text)))
    )
    records_df = lines_df.unionByName(
        elements_df.withColumn("intact", text.startswith("{"))
    )
    # Filters are not pushed down below a generator, so each record is parsed once no matter how its fields are used.
    parsed_offer = explode(array(when(col("intact"), from_json(text, feed.schema()))))
    return (
        records_df.withColumn("offer", parsed_offer)
        .withColumn("damaged", isnull(f"offer.{feed.id_field}"))
        .drop("intact")
    )


def scan_raw(
    spark: SparkSession, root: str, feed: Feed, days: Iterable[date] | None = None
) -> DataFrame:
    """Read a feed's offers and their ``run_date`` from either JSON format, dropping malformed records."""
    return (
        scan_items(spark, root, feed, days)
        .filter("NOT damaged")
        .select("offer.*", "run_date")
    )


def serialize_offers(offers: DataFrame, indented: bool = False) -> DataFrame:
    """Return ``run_date`` and an ``offer`` column holding all other columns serialized as JSON."""
    offer_struct = struct(*(name for name in offers.columns if name != "run_date"))
    options = {"ignoreNullFields": "false", "pretty": str(indented).lower()}
    return offers.select("run_date", to_json(offer_struct, options).alias("offer"))


def _to_json_lines(offers: DataFrame) -> DataFrame:
    return offers.select("offer", col("run_date").alias("date"))


def write_raw(offers: DataFrame, root: str, feed: Feed) -> None:
    """Write the ``offer`` column as JSON Lines, overwriting the date partitions present in ``offers``."""
    snapshots(offers.sparkSession, root, feed).replace(_to_json_lines(offers), "text")


def replace_raw_days(
    offers: DataFrame, root: str, feed: Feed, days: Iterable[date]
) -> dict[date, int]:
    """Like ``write_raw``, but overwrite exactly the given days, emptying those without rows. Return the row count per day."""
    return snapshots(offers.sparkSession, root, feed).replace_days(
        _to_json_lines(offers), "text", days
    )


def write_raw_arrays(
    offers: DataFrame,
    root: str,
    feed: Feed,
    offers_per_file: int = OFFERS_PER_ARRAY_FILE,
) -> None:
    """Overwrite the date partitions present in ``offers`` with JSON array files, for tools that expect that format.

    Array files are not splittable, so each holds at most ``offers_per_file`` offers. Rows are assigned to
    files by position rather than content, so the limit holds regardless of duplicates. Sorting first
    makes the assignment deterministic across task retries.
    """
    file_no = expr(f"monotonically_increasing_id() DIV {int(offers_per_file)}")
    numbered_df = (
        _to_json_lines(offers)
        .sortWithinPartitions("date", "offer")
        .withColumn("file_no", file_no)
    )
    json_array = concat(lit("[\n"), concat_ws(",\n", collect_list("offer")), lit("\n]"))
    documents_df = (
        numbered_df.groupBy("date", "file_no")
        .agg(json_array.alias("document"))
        .drop("file_no")
    )
    writer = documents_df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=1
    )
    writer.partitionBy("date").text(snapshots(offers.sparkSession, root, feed).root)
