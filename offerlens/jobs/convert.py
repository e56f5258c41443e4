"""Convert raw snapshots from JSON arrays, which a single task must read in full, to splittable JSON Lines."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import assert_true, col, concat, isnull, lit

from offerlens.feeds import Feed
from offerlens.sources import files, raw


def convert_arrays_to_lines(
    spark: SparkSession,
    array_root: str,
    raw_root: str,
    feed: Feed,
    days: Iterable[date] | None = None,
    keep_undeclared: bool = False,
) -> dict[date, int]:
    """Write a JSON Lines copy of the given days (default: all) and return the offer count per day.

    Offers are validated against the feed's declared schema and retain all of its fields. With
    ``keep_undeclared`` they are copied verbatim, including extra fields. Days missing from ``array_root``
    are skipped. A malformed record fails the job, since the copy would otherwise be incomplete.
    """
    if files.qualify_path(spark, array_root) == files.qualify_path(spark, raw_root):
        raise ValueError("The copy needs a folder of its own")
    available_days = set(raw.snapshots(spark, array_root, feed).days())
    days = available_days if days is None else available_days.intersection(days)
    error_message = concat(lit("MALFORMED item in "), "file")
    records = raw.scan_items(spark, array_root, feed, days).filter(
        isnull(assert_true(~col("damaged"), error_message))
    )
    if keep_undeclared:
        offers = records.select("run_date", col("text").alias("offer"))
    else:
        offers = raw.serialize_offers(records.select("offer.*", "run_date"))
    return raw.replace_raw_days(offers, raw_root, feed, days)
