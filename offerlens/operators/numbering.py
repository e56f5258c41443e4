"""Distributed row numbers and running totals for groups too large for one task, such as a full day of postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from offerlens.operators.groups import SortOrder, join_null_safe
from offerlens.sources.workspace import materialize


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based ``position`` within each group. The sort key must be unique within a group.

    Range partitioning splits the sorted rows into roughly equal partitions, regardless of group boundaries.
    Each task numbers its own partition, and the numbers are then offset by the group's row count in earlier
    partitions. Spark resamples range boundaries on every execution, so the partitions are materialized once
    and reused for both steps.

    Select only the required columns first, as all columns are materialized. The number of groups must be
    small, as with run dates; use a window function for many small groups.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_exprs = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_exprs), "sorted-rows")
    runs = indexed.withColumn("_run", struct("_block", *group_cols))

    run_sizes = runs.groupBy("_run").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first_serial")
    )
    cumulative_window = Window.partitionBy(
        *(col("_run")[name] for name in group_cols)
    ).orderBy("_run._block")
    preceding_count = F.sum("_size").over(cumulative_window) - col("_size")
    offsets = run_sizes.select(
        "_run", (preceding_count + 1 - col("_first_serial")).alias("_shift")
    )

    # Each run starts at a partition or group boundary, so at most (partitions + groups) rows are broadcast.
    position = col("_serial") + col("_shift")
    return runs.join(broadcast(offsets), "_run").select(
        *df.columns, position.alias("position")
    )


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: SortOrder,
    size: Column,
) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over the group's preceding rows, ordered by ``bucket`` then ``order_by``.

    Buckets, such as hash ranges, must split a large group into a bounded number of evenly sized parts. Prefix
    sums are computed within each bucket and across bucket totals. The input is scanned twice.
    """
    keys = [*group_cols, "_block"]
    bucketed = df.withColumn("_block", bucket)
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum(size).alias("_total"))
    bucket_offset = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    ) - col("_total")
    joined = join_null_safe(
        bucketed, bucket_totals.select(*keys, bucket_offset.alias("_before")), keys
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *df.columns,
        (col("_before") + F.sum(size).over(bucket_window) - size).alias("offset")
    )
