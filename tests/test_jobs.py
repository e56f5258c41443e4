"""Tests for batch job output, partition overwrites and restart behaviour."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from offerlens.feeds import FEEDS, FT, WTTJ, Hosts
from offerlens.jobs import curate, daily
from offerlens.jobs.convert import convert_arrays_to_lines
from offerlens.jobs.ingest import get_failure_report_folders, ingest_feed
from offerlens.jobs.postings_table import PostingsTable
from offerlens.jobs.retag import retag_history
from offerlens.plans.workflows_sql import MERGED_POSTINGS
from offerlens.schemas import PARTITION_COLUMN
from offerlens.sources import catalog, raw
from offerlens.sources.curated import (
    get_curated_partitions,
    replace_curated_table,
    scan_curated,
    scan_history,
    write_curated,
)
from offerlens.sources.tables import DataFolder
from tests.helpers import Stopped, assert_matches_sql, to_multiset, inject_failure
from tests.samples import day, make_df, make_job, page


def read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.open(encoding="utf-8")
    ]


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def collect_ids_by_day(jobs_df) -> list[tuple]:
    return sorted((row[PARTITION_COLUMN], row.job_id) for row in jobs_df.collect())


@pytest.fixture
def zones(tmp_path) -> tuple[str, str]:
    """Return the raw and curated zone paths, each containing a space."""
    return str(tmp_path / "raw zone"), str(tmp_path / "curated zone")


def land(spark, raw_root: str, *offers: tuple[int, str]) -> None:
    """Write FT offers, given as (day offset, id), to the raw zone. Each id is a distinct vacancy."""
    rows = [
        {"run_date": day(offset), "id": offer_id, "intitule": offer_id}
        for offset, offer_id in offers
    ]
    raw.write_raw(raw.serialize_offers(make_df(spark, "ft_offers", rows)), raw_root, FT)


def test_ingestion_keeps_first_occurrence_intact_and_reports_failed_searches(
    spark, zones
):
    first_offer = {
        "id": "a",
        "intitule": "Première 🚀\n",
        "undeclared": {"deep": [1, None, 2.5]},
        "salaire": None,
    }
    pages_df = make_df(
        spark,
        "ft_pages",
        [
            page(FT, 3, 0, [{"id": "a", "intitule": "Later"}, {"id": "b"}]),
            page(FT, 2, 0, [{"id": ""}, {"id": None}, {}, first_offer, {"id": "a"}]),
            page(FT, 1, 0, [{"id": "a", "intitule": "Withdrawn"}, {"id": "lost"}]),
            page(FT, 1, 1, status=500),
        ],
    )
    [snapshot] = ingest_feed(pages_df, FT, zones[0])
    assert (snapshot.day, snapshot.n_offers, snapshot.n_failed_searches) == (
        day(0),
        2,
        1,
    )
    assert snapshot.folder == f"{zones[0]}/france-travail/date=2024-02-27"
    assert sorted(read_json_lines(snapshot.folder), key=lambda offer: offer["id"]) == [
        first_offer,
        {"id": "b"},
    ]
    [failure] = read_json_lines(
        get_failure_report_folders(spark, zones[0], FT).folder(day(0))
    )
    assert (failure["search_no"], failure["page_no"], failure["reason"]) == (
        1,
        1,
        "http_error",
    )


def test_wttj_ingestion_keeps_french_offers_and_adds_public_url(spark, zones):
    foreign_office = {"country_code": "BE"}
    french_office = {"country_code": "FR"}
    offer_with_org = {
        "objectID": "a",
        "slug": "job",
        "organization": {"slug": "org"},
        "offices": [foreign_office, french_office],
        "x": 1,
    }
    offer_without_org = {
        "objectID": "b",
        "slug": "job",
        "organization": None,
        "offices": [french_office],
    }
    pages_df = make_df(
        spark,
        "wttj_pages",
        [
            page(
                WTTJ,
                1,
                0,
                [
                    {"objectID": "a", "offices": [foreign_office]},
                    offer_with_org,
                    offer_without_org,
                ],
            )
        ],
    )
    [snapshot] = ingest_feed(pages_df, WTTJ, zones[0], hosts=Hosts(wttj="w.test"))
    assert sorted(
        read_json_lines(snapshot.folder), key=lambda offer: offer["objectID"]
    ) == [
        offer_with_org | {"url_publique": "https://w.test/fr/companies/org/jobs/job"},
        offer_without_org | {"url_publique": None},
    ]


def test_type_mismatch_does_not_affect_other_fields(spark, zones):
    # Synthetic malformed offers.
    offices = [{"city": "Lyon", "country_code": "FR"}]
    pages_df = make_df(
        spark,
        "wttj_pages",
        [
            page(
                WTTJ,
                1,
                0,
                [
                    {
                        "salary_minimum": "n/a",
                        "organization": "Fictiva",
                        "sectors": {},
                        "offices": offices,
                        "objectID": 1,
                    },
                    {"sectors": ["Tech", "Data"], "offices": offices, "objectID": 2},
                    {
                        "organization": {"nb_employees": "many", "name": "Fictiva"},
                        "offices": offices,
                        "objectID": 3,
                    },
                ],
            )
        ],
    )
    ingest_feed(pages_df, WTTJ, zones[0])
    curate.curate_day(spark, *zones, day(0))
    raw_rows = raw.scan_raw(spark, zones[0], WTTJ).collect()
    assert sorted((row.objectID, row.offices[0].city) for row in raw_rows) == [
        (offer_id, "Lyon") for offer_id in "123"
    ]
    assert to_multiset(
        scan_history(spark, zones[1]).select("job_id", "entreprise")
    ) == to_multiset([("1", None), ("3", "Fictiva")])


def test_ingestion_skips_non_objects_and_handles_malformed_offices_and_existing_urls(
    spark, zones
):
    # Synthetic malformed offers.
    offices = [{"country_code": "FR"}]
    bad_office_offer = {
        "objectID": "a",
        "offices": ["Paris", 5, *offices],
        "name": "{braces}",
    }
    stale_url_offer = {
        "objectID": "b",
        "url_publique": "old",
        "offices": offices,
        "slug": "j",
        "organization": {"slug": "o"},
    }
    offer_json = json.dumps({"objectID": "quoted", "offices": offices})
    pages_df = make_df(
        spark,
        "wttj_pages",
        [
            page(
                WTTJ,
                1,
                0,
                [
                    offer_json,
                    f" {offer_json}",
                    [json.loads(offer_json)],
                    bad_office_offer,
                    stale_url_offer,
                ],
            )
        ],
    )
    [snapshot] = ingest_feed(pages_df, WTTJ, zones[0])
    assert sorted(
        read_json_lines(snapshot.folder), key=lambda offer: offer["objectID"]
    ) == [
        bad_office_offer | {"url_publique": None},
        stale_url_offer
        | {"url_publique": "https://wttj.example/fr/companies/o/jobs/j"},
    ]
    assert (
        sum(
            part.read_text().count("url_publique")
            for part in list_data_files(snapshot.folder)
        )
        == 2
    )


def test_reingestion_overwrites_only_the_target_partition(spark, zones):
    pages = [page(FT, 1, 0, [{"id": "a"}], on=0), page(FT, 2, 0, [{"id": "b"}], on=1)]
    other_partition = ingest_feed(make_df(spark, "ft_pages", pages), FT, zones[0])[
        1
    ].folder
    files_before = list_data_files(other_partition)

    failure_after_midnight = page(FT, 1, 1, on=1, status=None)
    [snapshot] = ingest_feed(
        make_df(spark, "ft_pages", [*pages, failure_after_midnight]),
        FT,
        zones[0],
        [day(0)],
    )
    assert (snapshot.n_offers, snapshot.n_failed_searches) == (0, 1)
    assert [row.id for row in raw.scan_raw(spark, zones[0], FT).collect()] == ["b"]
    assert list_data_files(other_partition) == files_before


def test_curation_reports_stage_counts_and_prefers_ft(spark, zones):
    land(spark, zones[0], (0, "b"), (0, "b"), (0, "c"), (1, "d"))
    wttj_duplicate = {
        "run_date": day(0),
        "objectID": "a",
        "name": " B ",
        "remote": "no",
    }
    raw.write_raw(
        raw.serialize_offers(make_df(spark, "wttj_offers", [wttj_duplicate])),
        zones[0],
        WTTJ,
    )
    report = curate.curate_day(spark, *zones, day(0))
    assert report.read == report.normalized == {FT.source: 3, WTTJ.source: 1}
    assert (report.stacked, report.written) == (4, 2)
    assert to_multiset(
        scan_history(spark, zones[1]).select("job_id", "remote")
    ) == to_multiset([("b", None), ("c", None)])


def test_corrupt_raw_record_is_counted_but_not_curated(spark, zones):
    land(spark, zones[0], (0, "a"))
    # Synthetic truncated line.
    Path(raw.snapshots(spark, zones[0], FT).folder(day(0)), "damaged.json").write_text(
        '{"intitule": "Data\n'
    )
    report = curate.curate_day(spark, *zones, day(0))
    assert (report.read[FT.source], report.normalized[FT.source]) == (2, 1)
    assert collect_ids_by_day(scan_history(spark, zones[1])) == [(day(0), "a")]


def test_curation_rerun_overwrites_partition_and_optionally_drops_history(spark, zones):
    land(spark, zones[0], (0, "a"), (1, "b"))
    curate.curate_days(spark, *zones, [day(0), day(1)])
    land(spark, zones[0], (1, "c"))
    curate.curate_day(spark, *zones, day(1))
    assert collect_ids_by_day(scan_history(spark, zones[1])) == [
        (day(0), "a"),
        (day(1), "c"),
    ]
    assert collect_ids_by_day(scan_curated(spark, zones[1])) == [(day(1), "c")]
    assert collect_ids_by_day(scan_curated(spark, zones[1], day(0))) == [(day(0), "a")]

    assert curate.curate_day(spark, *zones, day(0), keep_history=False).written == 1
    assert collect_ids_by_day(scan_history(spark, zones[1])) == [(day(0), "a")]


def test_curation_raises_when_day_has_no_raw_snapshot(spark, zones):
    write_curated(make_df(spark, "curated_jobs", [make_job("a")]), zones[1])
    with pytest.raises(FileNotFoundError):
        curate.curate_day(spark, *zones, day(0))
    assert collect_ids_by_day(scan_history(spark, zones[1])) == [(day(0), "a")]


def test_full_overwrite_rejects_non_curated_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="not a curated table"):
        replace_curated_table(
            make_df(spark, "curated_jobs", [make_job("a")]), str(tmp_path)
        )
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_preserves_existing_partition(spark, zones):
    write_curated(make_df(spark, "curated_jobs", [make_job("a")]), zones[1])
    replacement_df = make_df(spark, "curated_jobs", [make_job("b")]).repartition(2)
    with pytest.raises(Exception, match="lost task"):
        write_curated(
            replacement_df.withColumn("titre", raise_error("lost task").cast("STRING")),
            zones[1],
        )
    assert collect_ids_by_day(scan_history(spark, zones[1])) == [(day(0), "a")]


@pytest.mark.parametrize("stage", ["ingest_feeds", "curate_days", "register_table"])
def test_interrupted_daily_run_publishes_nothing_and_restarts_cleanly(
    spark, zones, stage
):
    table = f"jobs_stopped_at_{stage}"
    pages_by_feed = {
        FT: make_df(
            spark,
            "ft_pages",
            [page(FT, 1, 0, [{"id": "a"}]), page(FT, 2, 0, [{"id": "a"}], on=1)],
        ),
        WTTJ: make_df(spark, "wttj_pages", [page(WTTJ, 1, 0, status=503)]),
    }
    with inject_failure(daily, stage), pytest.raises(Stopped):
        daily.run_days(spark, pages_by_feed, [day(0)], *zones, table)
    assert not spark.catalog.tableExists(table)

    for run_day in (day(0), day(1), day(1)):
        report = daily.run_days(spark, pages_by_feed, [run_day], *zones, table)
    assert collect_ids_by_day(spark.table(table)) == [(day(0), "a"), (day(1), "a")]
    assert [snapshot.n_offers for snapshot in report.snapshots] == [1, 0]


def test_run_without_valid_offers_publishes_an_empty_day(spark, zones):
    pages_by_feed = {
        feed: make_df(spark, f"{feed.name}_pages", [page(feed, 1, 0, status=500)])
        for feed in FEEDS
    }
    report = daily.run_days(spark, pages_by_feed, [day(0)], *zones, "jobs_of_an_outage")
    assert (report.curation.stacked, report.curation.written) == (0, 0)
    assert spark.table("jobs_of_an_outage").isEmpty()


def test_day_without_pages_is_not_overwritten_or_published(spark, zones):
    def run_daily_job(run_day, *ft_pages: dict):
        pages_by_feed = {
            FT: make_df(spark, "ft_pages", list(ft_pages)),
            WTTJ: make_df(spark, "wttj_pages", []),
        }
        return daily.run_days(
            spark, pages_by_feed, [run_day], *zones, "jobs_of_expired_pages"
        )

    run_daily_job(day(0), page(FT, 1, 0, [{"id": "a"}]))
    assert [
        (snapshot.n_offers, snapshot.folder)
        for snapshot in run_daily_job(day(0)).snapshots
    ] == [(0, None)] * 2
    with pytest.raises(FileNotFoundError):
        run_daily_job(day(1))
    assert collect_ids_by_day(
        catalog.read_table_day(spark, "jobs_of_expired_pages")
    ) == [(day(0), "a")]


def test_single_feed_failure_aborts_run_before_curation(spark, zones):
    pages_by_feed = {
        feed: make_df(spark, f"{feed.name}_pages", [page(feed, 1, 0, [{"id": "a"}])])
        for feed in FEEDS
    }
    with inject_failure(raw, "replace_raw_days", call=2), pytest.raises(Stopped):
        daily.run_days(spark, pages_by_feed, [day(0)], *zones, "jobs_of_one_feed")
    assert (
        raw.list_snapshot_days(spark, zones[0]) == [day(0)]
        and not Path(zones[1]).exists()
    )


def test_backfill_resumes_with_pending_days(spark, zones, tmp_path):
    write_curated(
        make_df(
            spark,
            "curated_jobs",
            [make_job("old", 0), make_job("stale", 2, source="wttj")],
        ),
        zones[1],
    )
    land(
        spark, zones[0], (0, "too early"), (1, "a"), (2, "b"), (4, "c"), (9, "too late")
    )
    options = {"progress_folder": str(tmp_path / "progress"), "days_per_commit": 2}
    with inject_failure(curate, "curate_days", call=2), pytest.raises(Stopped):
        curate.backfill(spark, *zones, day(1), day(5), **options)

    assert [
        report.days
        for report in curate.backfill(spark, *zones, day(1), day(5), **options)
    ] == [[day(4)]]
    assert collect_ids_by_day(scan_history(spark, zones[1])) == [
        (day(0), "old"),
        (day(1), "a"),
        (day(2), "b"),
        (day(4), "c"),
    ]


def test_registered_table_round_trips_and_reregistration_adds_new_partitions(
    spark, zones, awkward_data
):
    jobs_df = DataFolder(spark, awkward_data).jobs()
    folder = zones[1]
    write_curated(jobs_df, folder)
    catalog.register_table(spark, "registered", folder)
    assert catalog.read_table(spark, "registered").dtypes == jobs_df.dtypes
    assert to_multiset(catalog.read_table(spark, "registered")) == to_multiset(jobs_df)

    files_before = list_data_files(folder)
    write_curated(make_df(spark, "curated_jobs", [make_job("new", 50)]), folder)
    assert spark.table("registered").count() == jobs_df.count()
    for _ in range(2):
        catalog.register_table(spark, "registered", folder)
        assert collect_ids_by_day(catalog.read_table_day(spark, "registered")) == [
            (day(50), "new")
        ]
    assert files_before < list_data_files(folder)
    assert (
        catalog.list_registered_days(spark, "registered")
        == get_curated_partitions(spark, folder).days()
    )
    with pytest.raises(ValueError, match="already registered"):
        catalog.register_table(spark, "registered", zones[0])


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_json_array_conversion_is_lossless(spark, tmp_path, awkward_data, feed):
    offers_df = DataFolder(spark, awkward_data).offers()[feed]
    array_root = str(tmp_path / "a")
    jsonl_root = str(tmp_path / "l")
    raw.write_raw_arrays(
        raw.serialize_offers(offers_df, indented=True),
        array_root,
        feed,
        offers_per_file=16,
    )
    assert (
        max(len(json.loads(part.read_bytes())) for part in list_data_files(array_root))
        == 16
    )
    assert (
        sum(convert_arrays_to_lines(spark, array_root, jsonl_root, feed).values())
        == offers_df.count()
    )
    assert to_multiset(
        raw.serialize_offers(raw.scan_raw(spark, jsonl_root, feed))
    ) == to_multiset(raw.serialize_offers(offers_df))


def test_conversion_can_keep_undeclared_fields_and_preserves_other_partitions(
    spark, zones, tmp_path
):
    land(spark, zones[0], (0, "kept"), (1, "replaced"))
    offers = [{"id": "a", "undeclared": [1, {"b": "é"}]}]
    array_root = str(tmp_path / "arrays")
    folder = Path(raw.snapshots(spark, array_root, FT).folder(day(1)))
    folder.mkdir(parents=True)
    (folder / "data.json").write_text(json.dumps(offers, indent=2))

    assert convert_arrays_to_lines(
        spark, array_root, zones[0], FT, [day(0), day(1)], True
    ) == {day(1): 1}
    assert read_json_lines(raw.snapshots(spark, zones[0], FT).folder(day(1))) == offers
    assert sorted(row.id for row in raw.scan_raw(spark, zones[0], FT).collect()) == [
        "a",
        "kept",
    ]
    assert curate.curate_day(spark, array_root, zones[1], day(1)).written == 1

    # Synthetic truncated file.
    (folder / "data.json").write_text('[{"id": "a"}, {"id":')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        convert_arrays_to_lines(spark, array_root, zones[0], FT)


def test_merge_is_order_independent_and_idempotent(spark, tmp_path, awkward_data):
    jobs_df = DataFolder(spark, awkward_data).jobs()
    table = PostingsTable(spark, str(tmp_path))

    def merge_days(*day_offsets: int) -> list:
        return table.merge(
            jobs_df.filter(
                col(PARTITION_COLUMN).isin([day(offset) for offset in day_offsets])
            )
        )

    assert merge_days(4, 0) == [day(0), day(4)]
    merge_days(7, 1)
    # Simulate an uncommitted merge: the data files exist but the _SUCCESS marker is missing.
    (tmp_path / "postings" / "version=2" / "_SUCCESS").unlink()
    assert table.read().agg(F.max("last_seen")).first()[0] == day(4)
    assert merge_days(7, 4) == [day(7)]
    assert merge_days(1, 2, 5) == [day(1), day(2), day(5)]
    assert merge_days(7) == []
    assert_matches_sql(table.read(), MERGED_POSTINGS, awkward_data)


def test_merge_accepts_corrections_to_latest_day_only(spark, tmp_path):
    table = PostingsTable(spark, str(tmp_path))

    def merge_day(day_offset: int, *job_ids: str) -> list:
        return table.merge(
            make_df(
                spark,
                "curated_jobs",
                [make_job(job_id, day_offset) for job_id in job_ids],
            )
        )

    merge_day(0, "a", "b")
    merge_day(1, "a", "b", "mistaken")
    assert merge_day(1, "a", "b") == merge_day(1, "a", "late") == [day(1)]
    assert to_multiset(
        table.read().select("job_id", "last_seen", "days_seen", "active")
    ) == to_multiset(
        [
            ("a", day(1), 2, True),
            ("b", day(0), 1, False),
            ("late", day(1), 1, True),
        ]
    )
    with pytest.raises(ValueError, match="changed after"):
        merge_day(0, "a")


def test_retagging_changes_only_tags_and_is_idempotent(spark, tmp_path, awkward_data):
    jobs_df = DataFolder(spark, awkward_data).jobs()
    folder = str(tmp_path / "first")
    assert not retag_history(jobs_df, folder).isEmpty()
    retagged_df = scan_history(spark, folder)
    assert to_multiset(retagged_df.drop("skills_nlp")) == to_multiset(
        jobs_df.drop("skills_nlp")
    )
    assert retag_history(retagged_df, str(tmp_path / "second")).isEmpty()
    with pytest.raises(ValueError):
        retag_history(retagged_df, folder)
