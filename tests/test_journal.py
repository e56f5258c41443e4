"""Tests for streaming journal compaction, including replayed batches and incomplete compactions."""

from pyspark.sql.functions import lit

from offerlens.streaming.journal import BATCH_COLUMN, Journal
from tests.helpers import to_multiset
from tests.samples import day


def record(spark, journal: Journal, batch_id: int, on: int = 0) -> None:
    journal.record(
        spark.range(batch_id, batch_id + 1, 1, 1).withColumn("run_date", lit(day(on))),
        batch_id,
    )


def read_journal_entries(journal: Journal):
    return to_multiset(journal.read().select("id", "run_date", BATCH_COLUMN))


def test_compaction_reduces_folder_count_without_duplicating_batches(spark, tmp_path):
    journal = Journal(
        spark, str(tmp_path), "run_date", "id BIGINT, run_date DATE", fan_in=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        record(spark, journal, batch_id)
    record(spark, journal, 5, on=1)

    assert read_journal_entries(journal) == to_multiset(
        [*((n, day(0), n) for n in range(5)), (5, day(1), 5)]
    )
    assert {path.split("/")[-2] for path in journal.read().inputFiles()} == {
        "segment=0_3_2",
        "batch=4",
        "batch=5",
    }
    assert to_multiset(journal.read_batch([day(0)], 1).select("id")) == to_multiset(
        [(1,)]
    )
    assert journal.read_since(day(0), before_batch=3).count() == 3


def test_incomplete_compaction_is_ignored_and_retried(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "run_date", "id BIGINT", fan_in=2)
    record(spark, journal, 0)
    record(spark, journal, 1)
    incomplete_segment = tmp_path / "_merged" / f"run_date={day(0)}" / "segment=0_1_1"
    incomplete_segment.mkdir(parents=True)
    (incomplete_segment / "part-0.parquet").write_text("made unreadable for the test")
    assert read_journal_entries(journal) == to_multiset(
        [(n, day(0), n) for n in range(2)]
    )

    record(spark, journal, 2)
    assert read_journal_entries(journal) == to_multiset(
        [(n, day(0), n) for n in range(3)]
    )
    assert (incomplete_segment / "_SUCCESS").exists()
