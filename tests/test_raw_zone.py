"""Tests for raw collector output: JSON array and JSON Lines files, corrupt data and overwritten snapshots.

The truncated and malformed files are synthetic.
"""

import gzip
import json
from pathlib import Path

import pytest

from offerlens.feeds import FT, WTTJ, Feed
from offerlens.jobs import curate
from offerlens.jobs.curate import SnapshotCount, UnreadableSnapshotError
from offerlens.sources.curated import scan_history, write_curated
from offerlens.streaming.curation import CrossFeedMatches
from offerlens.streaming.snapshots import (
    SnapshotJobAdapter,
    SnapshotCuration,
    read_raw_zone_stream,
)
from tests.helpers import to_multiset, inject_failure
from tests.samples import day, make_df, make_job

TRUNCATED_JSON_ARRAY = '[\n  {\n    "id": "cut", "intitule": "Da'


class RawZoneHarness:
    """Test harness for a raw zone and a curated zone whose paths each contain a space."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.raw = str(folder / "raw zone")
        self.curated = str(folder / "job 100%" / "jobs")

    def land(
        self, feed: Feed, day_offset: int, content: str, filename: str = "offers.json"
    ) -> None:
        path = Path(self.raw, feed.source, f"date={day(day_offset)}", filename)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(content.encode())
            if filename.endswith(".gz")
            else content.encode()
        )

    def stored(self) -> list[tuple[int, str]]:
        rows = scan_history(self.spark, self.curated).collect()
        return sorted(((row.date_partition - day(0)).days, row.job_id) for row in rows)

    def quarantined(self) -> list[tuple]:
        rows = (
            curate.get_quarantine_folders(self.spark, self.curated)
            .read("parquet", curate.QUARANTINE_SCHEMA)
            .collect()
        )
        return sorted(
            (row.run_date, row.source, Path(row.file).name, row.text) for row in rows
        )


@pytest.fixture
def zone(spark, tmp_path) -> RawZoneHarness:
    return RawZoneHarness(spark, tmp_path)


def make_offer(feed: Feed, offer_id: str) -> dict:
    """Build an offer titled with its id, so ids that differ only in case are duplicates of one vacancy."""
    return {
        feed.id_field: offer_id,
        feed.title_field: offer_id,
        feed.company_field: {"nom": "X", "name": "X"},
    }


def make_json_array(feed: Feed, *offer_ids: str) -> str:
    return json.dumps([make_offer(feed, offer_id) for offer_id in offer_ids], indent=2)


def test_reads_mixed_json_formats_and_quarantines_corrupt_records_once(spark, zone):
    zone.land(FT, 0, f"﻿ \n{make_json_array(FT, 'a', 'b', 'b')}", "one.jsonl")
    zone.land(
        FT,
        0,
        f'{json.dumps(make_offer(FT, "c"))}\n\n{{"id": "x"}} {{"id": "y"}}\n{{"id": "cut", "x": "o',
        "two.json",
    )
    zone.land(FT, 0, make_json_array(FT, "d"), "three.json.gz")
    zone.land(FT, 0, '[{"id": "z"}] [', "four.json")
    zone.land(WTTJ, 0, "[]")
    for _ in range(2):
        report = curate.curate_day(spark, zone.raw, zone.curated, day(0))
    assert report.snapshots == [
        SnapshotCount(day(0), FT.source, 5, 3),
        SnapshotCount(day(0), WTTJ.source, 0, 0),
    ]
    assert zone.stored() == [(0, job_id) for job_id in "abcd"]
    assert [row[2:] for row in zone.quarantined()] == [
        ("four.json", '[{"id": "z"}] ['),
        ("two.json", '{"id": "cut", "x": "o'),
        ("two.json", '{"id": "x"} {"id": "y"}'),
    ]


@pytest.mark.parametrize("keep_history", [True, False])
def test_unreadable_snapshot_raises_and_preserves_table(spark, zone, keep_history):
    write_curated(
        make_df(spark, "curated_jobs", [make_job("stored", 0), make_job("stored", 1)]),
        zone.curated,
    )
    zone.land(FT, 0, TRUNCATED_JSON_ARRAY)
    zone.land(WTTJ, 0, make_json_array(WTTJ, "a"))
    with pytest.raises(UnreadableSnapshotError):
        curate.curate_day(
            spark, zone.raw, zone.curated, day(0), keep_history=keep_history
        )
    assert zone.stored() == [(0, "stored"), (1, "stored")]


def test_curation_skips_unreadable_day_and_reprocesses_it_once_fixed(spark, zone):
    write_curated(
        make_df(spark, "curated_jobs", [make_job("stored", 0), make_job("stored", 1)]),
        zone.curated,
    )
    zone.land(FT, 0, TRUNCATED_JSON_ARRAY)
    zone.land(WTTJ, 0, make_json_array(WTTJ, "a", "b"))
    [report] = curate.curate_raw_zone(spark, zone.raw, zone.curated)
    assert (report.refused, report.read, report.written) == (
        [day(0)],
        {FT.source: 1, WTTJ.source: 2},
        0,
    )
    assert zone.quarantined() == [
        (day(0), FT.source, "offers.json", TRUNCATED_JSON_ARRAY)
    ]

    zone.land(WTTJ, 1, make_json_array(WTTJ, "c"))
    curate.curate_raw_zone(spark, zone.raw, zone.curated)
    assert zone.stored() == [(0, "stored"), (1, "c")]

    zone.land(FT, 0, make_json_array(FT, "A"))
    curate.curate_raw_zone(spark, zone.raw, zone.curated)
    assert (zone.stored(), zone.quarantined()) == ([(0, "A"), (0, "b"), (1, "c")], [])


def test_snapshot_overwrite_removes_stale_offers_across_restart(spark, zone):
    def create_curation_job() -> SnapshotCuration:
        return SnapshotCuration(spark, zone.raw, str(Path(zone.curated).parent))

    raw_stream = read_raw_zone_stream(spark, zone.raw)
    zone.land(FT, 0, json.dumps(make_offer(FT, "old")))
    zone.land(FT, 1, make_json_array(FT, "A", "B"))
    zone.land(WTTJ, 1, make_json_array(WTTJ, "a"))
    create_curation_job().catch_up(raw_stream)
    assert zone.stored() == [(0, "old"), (1, "A"), (1, "B")]
    files_before = set(Path(zone.curated, f"date_partition={day(0)}").iterdir())

    zone.land(FT, 1, make_json_array(FT, "C", "D"))
    failing_job = create_curation_job()
    with inject_failure(failing_job, "store", after=True), pytest.raises(
        Exception, match="Stopped"
    ):
        failing_job.catch_up(raw_stream)
    create_curation_job().catch_up(raw_stream)
    assert zone.stored() == [(0, "old"), (1, "C"), (1, "D"), (1, "a")]
    assert set(Path(zone.curated, f"date_partition={day(0)}").iterdir()) == files_before


def test_cross_feed_matcher_processes_json_array_files(spark, zone):
    zone.land(FT, 0, make_json_array(FT, "A", "B"))
    zone.land(WTTJ, 1, make_json_array(WTTJ, "a"))
    matches_df = SnapshotJobAdapter(
        CrossFeedMatches(spark, zone.curated), zone.raw
    ).catch_up(read_raw_zone_stream(spark, zone.raw))
    assert to_multiset(matches_df.drop("dedup_key")) == to_multiset([("A", "a")])
