"""Tests for the streaming jobs: late-arriving data, retractions and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offerlens.feeds import FEEDS, FT
from offerlens.operators.saved_searches import SavedSearches
from offerlens.plans import streams, streams_sql
from offerlens.plans.curation import with_skills_as_text
from offerlens.sources.curated import write_curated
from offerlens.sources.tables import SCHEMAS, DataFolder
from offerlens.streaming.curation import CrossFeedMatches, Curation
from offerlens.streaming.ingestion import FeedHealth, PageIngestion
from offerlens.streaming.inputs import (
    replay_table,
    read_curated_stream,
    read_file_stream,
)
from offerlens.streaming.monitoring import OnlineSpells, SearchAlerts, SkillDemand
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    inject_failure,
)
from tests.samples import make_arrow_table, day, make_df, make_job, page


class Landing:
    """Streaming input directories, one per table, that tests write files to."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        for table in SCHEMAS:
            (root / table).mkdir(parents=True)

    def drop(self, table: str, *rows: dict) -> None:
        folder = self.root / table
        file_no = len(list(folder.iterdir()))
        pq.write_table(
            make_arrow_table(table, list(rows)), folder / f"{file_no}.parquet"
        )
        # Spark's file source processes files in modification time order.
        os.utime(folder / f"{file_no}.parquet", (1e9 + file_no,) * 2)

    def stream(self, table: str):
        return read_file_stream(self.spark, self.root / table, SCHEMAS[table])

    def feeds(self, table_suffix: str) -> dict:
        return {feed: self.stream(f"{feed.name}_{table_suffix}") for feed in FEEDS}


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path / "landing")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def run_with_restart(job_factory, source):
    """Fail a job after its second batch is written but before it is committed, then resume with a new instance."""
    failing_job = job_factory()
    with inject_failure(failing_job, "store", call=2, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        failing_job.catch_up(source)
    return job_factory().catch_up(source)


def assert_valid_alerts(alerts, data_dir: str) -> None:
    candidates = to_multiset(
        connect_duckdb(data_dir).execute(streams_sql.ALERT_CANDIDATES).fetchall()
    )
    actual = to_multiset(alerts)
    assert actual <= candidates
    assert sorted(alert[:2] for alert in actual) == sorted(
        {row[:2] for row in candidates}
    )


RESTART_CASES = [
    (
        PageIngestion,
        "pages",
        streams_sql.KEPT_ARRIVALS,
        lambda df: df.select(
            "source", "run_date", "job_id", "search_no", "page_no", "pos", "title"
        ),
    ),
    (FeedHealth, "pages", streams_sql.FEED_HEALTH, None),
    (Curation, "offers", streams_sql.ALL_CURATED_DAYS, with_skills_as_text),
    (CrossFeedMatches, "offers", streams_sql.CROSS_FEED_PAIRS, None),
    (SkillDemand, "curated_jobs", streams_sql.ROLLING_SKILL_DEMAND, None),
    (OnlineSpells, "curated_jobs", streams_sql.ONLINE_PERIODS, None),
]


@pytest.mark.parametrize(
    "kind, reads, sql, shown",
    RESTART_CASES,
    ids=[case[0].__name__ for case in RESTART_CASES],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_data, folder, kind, reads, sql, shown
):
    data = DataFolder(spark, awkward_data)
    options = {
        Curation: {"terms": data.skill_terms()},
        CrossFeedMatches: {"offers_per_tile": 7},
    }.get(kind, {})
    if reads in SCHEMAS:
        source = replay_table(data, reads)
    else:
        source = {feed: replay_table(data, f"{feed.name}_{reads}") for feed in FEEDS}
    result = run_with_restart(lambda: kind(spark, folder, **options), source)
    assert_matches_sql(shown(result) if shown else result, sql, awkward_data)


def test_restart_does_not_duplicate_alerts(spark, awkward_data, folder):
    data = DataFolder(spark, awkward_data)
    searches = SavedSearches(data.table("saved_searches"), data.regions())
    alerts = run_with_restart(
        lambda: SearchAlerts(spark, folder, searches),
        replay_table(data, "curated_jobs"),
    )
    assert_valid_alerts(alerts, awkward_data)


@pytest.mark.parametrize("tables", ["sample_data", "empty_data"])
def test_emits_one_alert_per_search_and_vacancy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_valid_alerts(streams.stream_search_alerts(spark, data_dir), data_dir)


def test_late_failed_page_retracts_offers_from_its_search(spark, landing, folder):
    def ingest_offers():
        result = PageIngestion(spark, folder).catch_up(landing.feeds("pages"))
        return sorted((row.job_id, row.search_no) for row in result.collect())

    landing.drop(
        "ft_pages",
        page(FT, 1, 0, [{"id": "a"}, {"id": "b"}]),
        page(FT, 2, 0, [{"id": "a"}]),
    )
    assert ingest_offers() == [("a", 1), ("b", 1)]
    landing.drop("ft_pages", page(FT, 1, 1, on=1, status=429))
    assert ingest_offers() == [("a", 2)]
    landing.drop(
        "ft_pages",
        page(FT, 2, 1, body=""),
        page(FT, 1, 2, [{"id": "after the failure"}], on=2),
    )
    assert ingest_offers() == []


def test_ft_offer_replaces_stored_wttj_duplicate(spark, landing, folder):
    def curate_and_get_ids():
        return [
            row.job_id
            for row in Curation(spark, folder)
            .catch_up(landing.feeds("offers"))
            .collect()
        ]

    landing.drop("wttj_offers", {"objectID": "a", "name": "DevOps", "run_date": day(0)})
    assert curate_and_get_ids() == ["a"]
    landing.drop("ft_offers", {"id": "z", "intitule": "devops", "run_date": day(0)})
    assert curate_and_get_ids() == ["z"]


@pytest.mark.parametrize(
    "kind, table, stored",
    [(Curation, "offers", "jobs"), (PageIngestion, "pages", "offers")],
)
def test_each_batch_writes_only_new_or_updated_rows(
    spark, landing, folder, kind, table, stored
):
    for batch_no in range(10):
        # Five offers are new, one ranks above its stored duplicate, and one ranks below.
        ids = [f"own {batch_no} {i}" for i in range(5)]
        titles = {
            **dict(zip(ids, ids)),
            f"better {9 - batch_no}": "better",
            f"worse {batch_no}": "worse",
        }
        landing.drop(
            "ft_offers",
            *(
                {"id": job_id, "intitule": titles[job_id], "run_date": day(0)}
                for job_id in titles
            ),
        )
        offers = [{"id": job_id} for job_id in (*ids, "worse")]
        landing.drop(
            "ft_pages",
            page(FT, 100 + batch_no, 0, offers),
            page(FT, 9 - batch_no, 0, [{"id": "better"}]),
        )
    source = read_file_stream(
        spark, landing.root / f"ft_{table}", SCHEMAS[f"ft_{table}"], files_per_batch=1
    )
    assert kind(spark, folder).catch_up({FT: source}).count() == 52
    rows_per_batch = spark.read.parquet(f"{folder}/{stored}").groupBy("batch").count()
    assert [n_rows for _, n_rows in sorted(rows_per_batch.collect())] == [7] + [6] * 9


def test_late_record_merges_two_online_periods(spark, landing, folder):
    def compute_periods():
        return to_multiset(
            OnlineSpells(spark, folder).catch_up(landing.stream("curated_jobs"))
        )

    landing.drop(
        "curated_jobs", make_job("a", 0, dedup_key="k"), make_job("a", 4, dedup_key="k")
    )
    assert compute_periods() == to_multiset(
        [("k", day(0), day(0), 1, 1), ("k", day(4), day(4), 1, 1)]
    )
    landing.drop("curated_jobs", make_job("b", 2, dedup_key="k"))
    assert compute_periods() == to_multiset([("k", day(0), day(4), 3, 2)])


def test_on_time_batch_extends_period_without_reading_old_partitions(
    spark, landing, folder
):
    for run_day, job_id in ((0, "a"), (2, "b"), (4, "a")):
        landing.drop("curated_jobs", make_job(job_id, run_day, dedup_key="k"))
        for part_file in Path(folder, "stints", f"last_day={day(run_day - 4)}").rglob(
            "part-*"
        ):
            part_file.write_text("made unreadable for the test")
        periods = OnlineSpells(spark, folder).catch_up(landing.stream("curated_jobs"))
    assert to_multiset(periods) == to_multiset([("k", day(0), day(4), 3, 2)])


def test_cross_feed_pair_is_not_duplicated_after_gap(spark, landing, folder):
    for run_day in (day(0), day(9)):
        landing.drop(
            "ft_offers",
            {
                "id": "f",
                "intitule": "DevOps",
                "entreprise": {"nom": "X"},
                "run_date": run_day,
            },
        )
        wttj = {
            "objectID": "w",
            "name": "DevOps",
            "organization": {"name": "X"},
            "run_date": run_day,
        }
        landing.drop("wttj_offers", wttj)
        pairs = CrossFeedMatches(spark, folder).catch_up(landing.feeds("offers"))
    assert to_multiset(pairs.drop("dedup_key")) == to_multiset([("f", "w")])


def test_posting_counts_once_per_window_when_publication_date_changes(
    spark, landing, folder
):
    for run_day, published_day in ((200, 0), (0, 3), (201, 0)):
        landing.drop(
            "curated_jobs",
            make_job(
                "a",
                run_day,
                date_publication=day(published_day),
                skills_nlp=["sql", "sql"],
            ),
        )
        demand = SkillDemand(spark, folder).catch_up(landing.stream("curated_jobs"))
    assert to_multiset(demand) == to_multiset(
        (day(window_end), "sql", 1) for window_end in range(10)
    )


def test_running_query_picks_up_first_partition_of_empty_table(spark, tmp_path, folder):
    curated_dir = tmp_path / "curated"
    curated_dir.mkdir()
    tracker = OnlineSpells(spark, folder)
    query = tracker.start(read_curated_stream(spark, curated_dir), every="1 second")
    try:
        write_curated(
            make_df(spark, "curated_jobs", [make_job("a", dedup_key="k")]),
            str(curated_dir),
        )
        # Wait twice: the first call may return after a file listing that started before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(tracker.read()) == to_multiset([("k", day(0), day(0), 1, 1)])


def test_multi_file_table_is_replayed_in_place(spark, awkward_data, tmp_path, folder):
    jobs = DataFolder(spark, awkward_data).jobs()
    jobs.write.partitionBy("date_partition").parquet(f"{tmp_path}/curated_jobs.parquet")
    original_conf = spark.conf.getAll
    tracker = OnlineSpells(spark, folder)
    query = tracker.start(
        replay_table(DataFolder(spark, str(tmp_path)), "curated_jobs")
    )
    query.awaitTermination()
    assert [
        str(tmp_path) in progress.sources[0].description
        for progress in query.recentProgress
    ] == [True] * 3
    assert spark.conf.getAll == original_conf
    assert_matches_sql(tracker.read(), streams_sql.ONLINE_PERIODS, awkward_data)
