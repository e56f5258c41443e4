"""Skew-resistant aggregation, ranking and join helpers.

``order_by`` is a list of columns sorted in ascending order; negate a numeric column to sort it descending.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from offerlens.session import get_shuffle_partitions
from offerlens.sources.workspace import materialize

SortOrder = Sequence[Column | str]

SALTS_PER_PARTITION = 4
HOT_SALTS_PER_PARTITION = 16
CELLS_PER_SALT = 16
MIN_SALT_ROWS = 32


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first full row for each key according to ``order_by``.

    Partial aggregation means each task shuffles only one row per key, regardless of its input size.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    )
    return first_rows.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group (overall if ``group_cols`` is empty), with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``k`` rows per upstream task.
    """
    if group_cols:
        position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn("position", position).filter(col("position") <= k)
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_rows.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + 1).alias("position")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: dict[str, Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to every row, like a window aggregate but without sending each group to a single task.

    Rows are salted by the ``spread_by`` columns. A group's aggregates are replicated only to the salts present in
    that group, so small groups add no overhead while a hot key is distributed across all tasks.

    The input is scanned twice, so materialize it first if it is expensive to compute.
    """
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(n_salts)))
    groups = salted.groupBy(*keys).agg(
        collect_set("_salt").alias("_salts"),
        *(agg_expr.alias(name) for name, agg_expr in aggs.items()),
    )
    replicated = groups.select(*keys, explode("_salts").alias("_salt"), *aggs)
    return join_null_safe(salted, replicated, [*keys, "_salt"]).drop("_salt")


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named key columns using null-safe equality."""
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a ``lookup`` with few rows per key, using null-safe equality.

    Keys are hashed into a fixed number of buckets (cells). A bucket larger than 1/16 of an average partition is
    split into salts of that size by hashing the ``spread_by`` columns (all columns by default), and its lookup rows
    are replicated to each salt. There are 16 times as many buckets as salts, so few non-skewed keys are replicated
    along with a hot key.

    Counting rescans the key columns, so materialize an expensive input first, or pass precomputed row counts
    per key as ``counts`` (the key columns and ``count``).
    """
    counts = df.select(*keys, lit(1).alias("count")) if counts is None else counts
    n_salts = HOT_SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    # Equal values of different types hash differently, so cast the keys to their widest common type first.
    key_schema = stack(side.select(*keys) for side in (df, lookup, counts)).schema
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in key_schema))
    bucket = pmod(key_hash, lit(CELLS_PER_SALT * n_salts)).cast("INT")
    n_bucket_salts = coalesce(
        get(_salts_per_cell(counts, bucket, n_salts), bucket), lit(1)
    )

    salted = df.withColumn(
        "_salt", pmod(xxhash64(*(spread_by or df.columns)), n_bucket_salts)
    )
    replicated = lookup.withColumn("_salt", n_bucket_salts - 1).withColumn(
        "_salt", explode(sequence(lit(0), "_salt"))
    )
    # Force a sort-merge join: Spark's size estimates ignore replication and compression, so auto-broadcast is unsafe.
    return join_null_safe(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _salts_per_cell(counts: DataFrame, bucket: Column, n_salts: int) -> Column:
    """Return a scalar subquery for the array of salt counts per hash bucket, up to the last hot bucket.

    Each task shuffles at most one row per bucket regardless of key cardinality, and at most ``n_salts`` buckets are hot.
    """
    bucket_sizes = counts.groupBy(bucket.alias("cell")).agg(
        F.sum("count").alias("load")
    )
    rows_per_salt = bucket_sizes.agg(
        greatest(F.sum("load") / n_salts, lit(MIN_SALT_ROWS))
    ).scalar()
    hot_buckets = bucket_sizes.select(
        "cell", ceil(col("load") / rows_per_salt).alias("n_salts")
    ).filter("n_salts > 1")

    def pad_salt_counts(entry: Column, index: Column) -> Column:
        previous_bucket = coalesce(get("hot", index - 1).cell, lit(-1))
        return concat(
            array_repeat(lit(1), entry.cell - previous_bucket - 1), array(entry.n_salts)
        )

    collected = hot_buckets.agg(
        sort_array(collect_list(struct("cell", "n_salts"))).alias("hot")
    )
    return collected.select(flatten(transform("hot", pad_salt_counts))).scalar()


def block_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int = 1_000
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides. Both inputs are scanned several times.

    On each side, a key's rows are hashed into blocks of about ``rows_per_tile`` rows. Each pair of a left and a
    right block is joined as one tile.
    """
    sides = {"_left": left, "_right": right}
    tagged = stack(
        df.select(*keys, lit(name).alias("_side")) for name, df in sides.items()
    )
    n_blocks = {
        f"{name}s": ceil(count_if(col("_side") == name) / rows_per_tile)
        for name in sides
    }
    key_sizes = tagged.groupBy(*keys).agg(
        count("*").alias("count"), *(n.alias(name) for name, n in n_blocks.items())
    )
    shared_keys = materialize(key_sizes.filter(least(*n_blocks) > 0), "shared-keys")

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        df = salted_join(
            sides[side], shared_keys.drop("count"), keys, counts=shared_keys
        )
        df = df.withColumn(
            side, pmod(xxhash64(lit(side), *sides[side].columns), col(f"{side}s"))
        )
        return df.withColumn(
            other_side, explode(sequence(lit(0), col(f"{other_side}s") - 1))
        ).drop(*n_blocks)

    # A small input can produce many pairs, so repartition explicitly to stop AQE from coalescing these partitions.
    tile_key = [*keys, *sides]
    left_tiles = assign_tiles("_left", "_right").repartition(
        get_shuffle_partitions(left.sparkSession), *tile_key
    )
    return left_tiles.join(
        assign_tiles("_right", "_left").hint("merge"), tile_key
    ).drop(*sides)


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame."""
    return df.agg(count("*")).scalar()
