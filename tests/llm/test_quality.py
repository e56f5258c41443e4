"""Test the quality classifier: held-out accuracy, calibration and score invariance."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from offerlens.llm import queries
from offerlens.llm.quality import fit_isotonic_curve
from offerlens.llm.text_statistics import N_STATISTICS, compute_text_statistics
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose, table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def scores(spark, sample_data):
    return sorted(queries.quality_scores(spark, sample_data).collect())


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample_data):
    held_out_df = queries.quality_scores(spark, large_sample_data).filter("held_out")
    labelled_df = held_out_df.join(
        queries.table(spark, large_sample_data, "labels"), "doc_id"
    )
    score, predicted, label = np.array(
        labelled_df.select("score", "predicted", "quality").collect()
    ).T
    assert (
        np.mean(predicted[label == 1]) > 0.99 and np.mean(predicted[label == 0]) < 0.1
    )
    assert (
        np.mean((score - label) ** 2) < 0.02 and abs(score.mean() - label.mean()) < 0.02
    )


def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, sample_data, scores
):
    docs = (
        queries.table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = queries.table(spark, sample_data, "labels").withColumn(
        "quality", flipped_label
    )
    assert sorted(queries.score_quality(docs, labels).collect()) == [
        (row.doc_id, row.score) for row in scores
    ]


def test_learns_nonlinear_boundary_and_scores_edge_cases(spark):
    lengths = {n: (5, 60, 700)[n % 3] + n % 5 for n in range(300)}
    edge_cases = [
        (400, None),
        (401, ""),
        (402, "x" * 1_000_000),
        (1, generate_prose(1, lengths[1])),
        (None, "no id"),
    ]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            *((n, generate_prose(n, length)) for n, length in lengths.items()),
            *edge_cases,
        ],
    )
    labels = table(
        spark,
        LABEL_SCHEMA,
        [
            *((n, int(n % 3 == 1)) for n in lengths),
            (1, 1),
            (2, None),
            (None, 1),
            (999, 0),
        ],
    )
    rows = queries.score_quality(docs, labels).collect()
    score_by_doc = dict(rows)
    assert (
        len(rows) == 304
        and all(0 <= score <= 1 for score in score_by_doc.values())
        and score_by_doc[400] == score_by_doc[401]
    )
    assert np.mean([(score_by_doc[n] > 0.5) == (n % 3 == 1) for n in lengths]) > 0.98


def test_empty_labels_give_neutral_scores_and_empty_input_returns_no_rows(spark):
    empty_labels = table(spark, LABEL_SCHEMA, [])
    assert queries.score_quality(
        table(spark, DOCUMENT_SCHEMA, [(1, "text")]), empty_labels
    ).collect() == [(1, 0.5)]
    assert queries.score_quality(
        table(spark, DOCUMENT_SCHEMA, []), empty_labels
    ).isEmpty()


def test_text_statistics_are_independent_of_batching():
    texts = [
        "",
        "One line.\nOne line.\n\nOther",
        " \n",
        "word " * 50,
        generate_prose(1, 80),
        "é😀",
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert batch_stats.shape == (6, N_STATISTICS) and not batch_stats[0].any()
    assert (
        batch_stats
        == np.concatenate([compute_text_statistics(pa.array([text])) for text in texts])
    ).all()


def test_adjacent_violators_are_pooled_by_weight():
    assert fit_isotonic_curve([(0, 0, 2), (1, 3, 4), (2, 1, 4), (3, 1, 1)]) == (
        [0, 1, 2, 3],
        [0, 0.5, 0.5, 1],
    )
