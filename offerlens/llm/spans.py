"""Replaces text spans using only built-in DataFrame functions. Offsets are in code points and ends are exclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    length,
    lit,
    sort_array,
    struct,
    transform,
)


def collect_edits(spans: DataFrame, key: str) -> DataFrame:
    """Collect each text's spans (start, end, replacement) into an ``edits`` array, dropping nested spans."""
    window = Window.partitionBy(key).orderBy("start", desc("end"), "replacement")
    max_prev_end = coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    outer_spans = spans.withColumn("covered", max_prev_end).filter(
        col("end") > col("covered")
    )
    edit = struct("end", "covered", "start", "replacement")
    return outer_spans.groupBy(key).agg(sort_array(collect_list(edit)).alias("edits"))


def pack_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each document into a ``row`` struct alongside a join key, to avoid column name collisions in a join."""
    return docs.select(key, struct("*").alias("row"))


def apply_edits(df: DataFrame) -> DataFrame:
    """Apply any ``edits`` to the text, update ``n_chars`` of edited rows if present, and unpack the ``row`` struct."""
    text = col("row.text")
    edits = col("edits")
    schema = df.schema["row"].dataType
    segments = transform(
        edits,
        lambda edit: concat(
            text.substr(edit.covered + 1, edit.start - edit.covered), edit.replacement
        ),
    )
    suffix = text.substr(element_at(edits, -1).end + 1, length(text))
    edited = df.select(
        "row", concat(array_join(segments, ""), suffix).alias("new_text")
    )
    row = col("row").withField("text", coalesce("new_text", text))
    if "n_chars" in schema.names:
        row = row.withField(
            "n_chars",
            coalesce(
                length("new_text").cast(schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return edited.select(row.alias("row")).select("row.*")
