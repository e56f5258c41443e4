"""Test the five pipeline stages on a synthetic corpus with low-quality text, duplicates, PII and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from offerlens.sources.workspace import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose, table

CLEAN_DOCS = [(n, generate_prose(n, 80 + n % 40), "abc"[n % 3]) for n in range(150)]
LOW_QUALITY_DOCS = [
    (n, generate_prose(n, 90).upper().replace(" ", "$$$ "), "a")
    for n in range(200, 250)
]
KNOWN_ISSUE_DOCS = [
    (300, CLEAN_DOCS[0][1], "b"),
    (301, CLEAN_DOCS[1][1] + " One more.", "a"),
    # The email address is synthetic.
    (
        302,
        f"{generate_prose(302, 60)} someone@mail.example {generate_prose(303, 60)}",
        "a",
    ),
]
EDGE_CASE_DOCS = [
    (400, None, None),
    (401, "", "a"),
    (402, generate_prose(402, 100), None),
    CLEAN_DOCS[2],
    (None, generate_prose(404, 100), "a"),
]


def write_folder(spark, data_dir, rows) -> str:
    labels = [
        (row[0], int(row in CLEAN_DOCS))
        for row in CLEAN_DOCS + LOW_QUALITY_DOCS
        if rows
    ]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, vocabulary, tmp_path_factory):
    data_dir = write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + LOW_QUALITY_DOCS + KNOWN_ISSUE_DOCS + EDGE_CASE_DOCS,
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_drops_low_quality_and_keeps_clean_documents(results):
    retained_ids = ids(results["quality"]).keys()
    assert (
        retained_ids >= {None, *ids(CLEAN_DOCS + KNOWN_ISSUE_DOCS)}
        and not retained_ids & ids(LOW_QUALITY_DOCS).keys()
    )


def test_deduplication_keeps_one_row_per_group(results):
    assert ids(results["near_duplicates"]) == Counter(
        ids(results["quality"]).keys() - {None, 300, 301}
    )


def test_masking_changes_only_pii(results):
    original_texts = {row.doc_id: row.text for row in results["near_duplicates"]}
    masked_texts = {302: original_texts[302].replace("someone@mail.example", "[EMAIL]")}
    assert {
        row.doc_id: row.text for row in results["personal_data"]
    } == original_texts | masked_texts


def test_source_mix_matches_target_weights(results):
    word_counts = sum(
        (Counter({row.source: len(row.text.split())}) for row in results["source_mix"]),
        Counter(),
    )
    budget = (
        sum(len((row.text or "").split()) for row in results["personal_data"]) - 300
    )
    assert word_counts == pytest.approx(
        {"a": budget * 5 / 8, "b": budget * 2 / 8, "c": budget / 8, None: 300}, abs=62
    )


def test_packs_every_row_of_source_mix(results, ids_of):
    token_counts = sum(
        (Counter({row.doc_id: row.length}) for row in results["packing"]), Counter()
    )
    assert token_counts == sum(
        (Counter({row.doc_id: len(ids_of(row.text))}) for row in results["source_mix"]),
        Counter(),
    )


def test_empty_input_returns_no_sequences(spark, vocabulary, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).isEmpty()
