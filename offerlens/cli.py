"""Job-posting ingestion, curation and analytics on Spark."""

import argparse
import dataclasses
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.feeds import FEEDS, Feed, Hosts
from offerlens.functions.filters import Filters
from offerlens.jobs import convert, curate, daily, ingest, merge, retag, summaries
from offerlens.jobs.postings_table import PostingsTable
from offerlens.learning import roles
from offerlens.operators.dashboard import Dashboard
from offerlens.operators.relevance import keyword_search
from offerlens.operators.saved_searches import SavedSearches
from offerlens.operators.search import search_jobs
from offerlens.plans.directory import discover_queries
from offerlens.schemas import PARTITION_COLUMN, POSTING_KEY
from offerlens.session import build_session
from offerlens.sources import catalog, curated, raw
from offerlens.sources.tables import DataFolder
from offerlens.sources.workspace import scope
from offerlens.streaming.curation import CrossFeedMatches, Curation
from offerlens.streaming.ingestion import FeedHealth, PageIngestion
from offerlens.streaming.inputs import (
    read_curated_stream,
    read_offer_streams,
    read_page_streams,
)
from offerlens.streaming.monitoring import OnlineSpells, SearchAlerts, SkillDemand
from offerlens.streaming.runner import StreamingJob
from offerlens.streaming.snapshots import (
    SnapshotJobAdapter,
    SnapshotCuration,
    read_raw_zone_stream,
)
from offerlens.vocabulary import REGIONS, ROLE_RULES, SKILL_TERMS

Arguments = argparse.Namespace

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--data": {
        "required": True,
        "help": "data folder, with each input table as <table>.parquet",
    },
    "--raw": {"required": True, "help": "root of the raw zone"},
    "--curated": {"required": True, "help": "folder of the curated table"},
    "--table": {"required": True, "help": "name of the curated table in the catalog"},
    "--folder": {"required": True, "help": "folder in which this job keeps its result"},
    "--model": {"required": True, "help": "folder of the role model"},
    "--run-day": {**_DATE, "help": "by default today in UTC"},
    "--day": {**_DATE, "help": "a stored run day, by default the latest"},
    "--first-day": {**_DATE, "default": date.min},
    "--last-day": {**_DATE, "default": date.max},
    "--word-lists": {"help": "data folder whose word lists replace the built-in ones"},
    "--skip-unreadable": {
        "action": "store_true",
        "help": "report an unreadable day and go on, instead of stopping",
    },
    "--queries": {
        "required": True,
        "help": "text file or folder with one query per line",
    },
    "--results": {
        "type": int,
        "default": 25,
        "help": "postings to list for each query",
    },
    "--keep-run-day-only": {
        "action": "store_true",
        "help": "drop all other days from the curated table",
    },
    "--keep-undeclared": {
        "action": "store_true",
        "help": "also copy fields outside the declared schemas",
    },
    "--progress": {
        "help": "folder in which finished days are noted, so that a restart skips them"
    },
    "--roles": {"nargs": "+", "help": "title phrases"},
    "--source": {"choices": [feed.source for feed in FEEDS]},
    "--contracts": {"nargs": "+", "help": "contract types, such as CDI"},
    "--days": {"type": int, "help": "greatest age in days"},
    "--bands": {"nargs": "+", "help": "experience bands, such as 'Junior (0-2 ans)'"},
    "--regions": {"nargs": "+", "help": "region names"},
    "--as-of": {
        **_DATE,
        "help": "the day from which ages count, by default the run day",
    },
    "--page": {"type": int, "default": 1},
    "--page-size": {"type": int, "default": 25},
    "--points": {
        "help": "new folder for the points of the pay-against-experience plot"
    },
    "--search-host": {
        "default": Hosts.search,
        "help": "host of the web search that links fall back on",
    },
    "--wttj-host": {"default": Hosts.wttj, "help": "host of WTTJ's site"},
    "--ft-host": {"default": Hosts.ft, "help": "host of FT's site"},
    "--every": {
        "help": "batch interval, such as '1 minute'; without it, stop when the input so far is done"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "--show": {"type": int, "default": 50, "help": "rows to show"},
}
_HOSTS = "--search-host --wttj-host --ft-host"
_RESULT = "--output --show"
_STREAM = f"--folder --every {_RESULT}"
_VIEW = f"--curated --day --roles --source --contracts --days --bands --regions --as-of --word-lists {_RESULT}"


def _get_run_day(args: Arguments) -> date:
    return args.run_day or datetime.now(UTC).date()


def _hosts(args: Arguments) -> Hosts:
    return Hosts(search=args.search_host, wttj=args.wttj_host, ft=args.ft_host)


def _terms(spark: SparkSession, args: Arguments) -> Sequence[str]:
    return (
        DataFolder(spark, args.word_lists).skill_terms()
        if args.word_lists
        else SKILL_TERMS
    )


def _regions(spark: SparkSession, args: Arguments) -> Sequence:
    return DataFolder(spark, args.word_lists).regions() if args.word_lists else REGIONS


def _build_filters(args: Arguments) -> Filters:
    return Filters(
        args.roles, args.source, args.contracts, args.days, args.bands, args.regions
    )


def _build_dashboard(spark: SparkSession, args: Arguments) -> Dashboard:
    jobs = curated.scan_curated(spark, args.curated, args.day)
    return Dashboard(
        jobs, _build_filters(args), args.day, _regions(spark, args), args.as_of
    )


def _ingest(spark: SparkSession, args: Arguments):
    """Write one day's raw snapshots from the landed pages."""
    return ingest.ingest_feeds(
        spark,
        DataFolder(spark, args.data).pages(),
        args.raw,
        [_get_run_day(args)],
        _hosts(args),
    )


def _curate(spark: SparkSession, args: Arguments):
    """Curate one day's raw snapshots."""
    options = {"terms": _terms(spark, args), "keep_history": not args.keep_run_day_only}
    return curate.curate_day(
        spark, args.raw, args.curated, _get_run_day(args), **options
    )


def _daily_run(spark: SparkSession, args: Arguments):
    """Ingest, curate and publish one day."""
    pages = DataFolder(spark, args.data).pages()
    terms = _terms(spark, args)
    return daily.run_days(
        spark,
        pages,
        [_get_run_day(args)],
        args.raw,
        args.curated,
        args.table,
        terms,
        _hosts(args),
    )


def _backfill(spark: SparkSession, args: Arguments):
    """Curate every raw partition in a date range."""
    options = {
        "terms": _terms(spark, args),
        "progress_folder": args.progress,
        "skip_unreadable": args.skip_unreadable,
    }
    return curate.backfill(
        spark, args.raw, args.curated, args.first_day, args.last_day, **options
    )


def _curate_raw_zone(spark: SparkSession, args: Arguments):
    """Curate the entire raw zone, quarantining corrupt data and rejecting unreadable days."""
    return curate.curate_raw_zone(spark, args.raw, args.curated, _terms(spark, args))


def _merge_duplicates(spark: SparkSession, args: Arguments):
    """Write one day's vacancies, filling missing values from duplicate offers."""
    offers = {
        feed: raw.scan_raw(spark, args.raw, feed, [_get_run_day(args)])
        for feed in FEEDS
    }
    return merge.write_merged_offers(offers, args.folder, _terms(spark, args)).filter(
        col(PARTITION_COLUMN) == _get_run_day(args)
    )


def _register(spark: SparkSession, args: Arguments):
    """Register the curated table in the catalog, or add its new partitions."""
    catalog.register_table(spark, args.table, args.curated)
    return {
        "table": args.table,
        "days": catalog.list_registered_days(spark, args.table),
    }


def _convert_raw(spark: SparkSession, args: Arguments):
    """Copy a raw zone of JSON arrays to a folder as JSON Lines."""

    def convert_feed(feed: Feed) -> dict[str, int]:
        counts = convert.convert_arrays_to_lines(
            spark, args.raw, args.folder, feed, None, args.keep_undeclared
        )
        return {day.isoformat(): count for day, count in counts.items()}

    return {feed.source: convert_feed(feed) for feed in FEEDS}


def _merge_postings(spark: SparkSession, args: Arguments):
    """Merge one curated partition into the postings table."""
    return {
        "merged": PostingsTable(spark, args.folder).merge(
            curated.scan_curated(spark, args.curated, args.day)
        )
    }


def _summarize(spark: SparkSession, args: Arguments):
    """Write one curated partition's summary and estimate distinct counts across all stored summaries."""
    summaries.write_summaries(
        curated.scan_curated(spark, args.curated, args.day), args.folder
    )
    return summaries.estimate_distinct(spark, args.folder)


def _retag(spark: SparkSession, args: Arguments):
    """Write a copy of the history with recomputed skill tags and list the changes."""
    return retag.retag_history(
        curated.scan_history(spark, args.curated), args.folder, _terms(spark, args)
    )


def _train_roles(spark: SparkSession, args: Arguments):
    """Train a role classifier on the data folder's labelled postings and save it to a new folder."""
    data = DataFolder(spark, args.data)
    training_result = roles.train_and_evaluate_role_model(
        data.jobs(), data.table("role_labels"), args.model
    )
    return {"n_test": training_result.n_test, "accuracy": training_result.accuracy}


def _predict_roles(spark: SparkSession, args: Arguments):
    """Predict roles for one curated partition using a saved model."""
    jobs = curated.scan_curated(spark, args.curated, args.day)
    return roles.predict_roles(jobs, args.model).select(
        PARTITION_COLUMN, *POSTING_KEY, "titre", "predicted"
    )


def _search(spark: SparkSession, args: Arguments):
    """List a day's postings that match the filters, newest first."""
    jobs = curated.scan_curated(spark, args.curated, args.day)
    return search_jobs(
        jobs, _build_filters(args), _regions(spark, args), args.as_of
    ).orderBy("position")


def _keyword_search(spark: SparkSession, args: Arguments):
    """Rank all stored postings by relevance for each keyword query."""
    queries = spark.read.text(args.queries).toDF("query")
    return keyword_search(
        curated.scan_history(spark, args.curated), queries, args.results
    ).orderBy("query", "position")


def _overview(spark: SparkSession, args: Arguments):
    """Compute the dashboard's key metrics, breakdowns and rankings."""
    return _build_dashboard(spark, args).overview()


def _listing(spark: SparkSession, args: Arguments):
    """Format one page of the dashboard's offer listing."""
    return (
        _build_dashboard(spark, args)
        .listing(args.page, args.page_size, _hosts(args))
        .orderBy("position")
    )


def _benchmark(spark: SparkSession, args: Arguments):
    """Compute the dashboard's salary benchmark."""
    rules = (
        DataFolder(spark, args.word_lists).role_rules()
        if args.word_lists
        else ROLE_RULES
    )
    benchmark = _build_dashboard(spark, args).salary_benchmark(rules)
    if args.points:
        benchmark.points.write.parquet(args.points)
    return benchmark.panels


def _run_streaming_job(job: StreamingJob, source, args: Arguments) -> DataFrame:
    job.start(source, args.every).awaitTermination()
    return job.read()


def _stream_ingest_pages(spark: SparkSession, args: Arguments):
    """Update each day's deduplicated offers as pages arrive."""
    pages = read_page_streams(DataFolder(spark, args.data))
    return _run_streaming_job(
        PageIngestion(spark, args.folder, _hosts(args)), pages, args
    )


def _stream_feed_health(spark: SparkSession, args: Arguments):
    """Count pages, failures and offers in ten-minute windows as pages arrive."""
    return _run_streaming_job(
        FeedHealth(spark, args.folder),
        read_page_streams(DataFolder(spark, args.data)),
        args,
    )


def _stream_curate(spark: SparkSession, args: Arguments):
    """Keep a curated table in sync with the raw zone's current snapshots."""
    job = SnapshotCuration(spark, args.raw, args.folder, _terms(spark, args))
    return _run_streaming_job(job, read_raw_zone_stream(spark, args.raw), args)


def _stream_upsert_offers(spark: SparkSession, args: Arguments):
    """Curate offers in micro-batches as they are appended to the data folder's offer tables."""
    data = DataFolder(spark, args.data)
    return _run_streaming_job(
        Curation(spark, args.folder, data.skill_terms()), read_offer_streams(data), args
    )


def _stream_cross_feed_matches(spark: SparkSession, args: Arguments):
    """Match offers for the same vacancy across the two feeds as they arrive."""
    job = SnapshotJobAdapter(CrossFeedMatches(spark, args.folder), args.raw)
    return _run_streaming_job(job, read_raw_zone_stream(spark, args.raw), args)


def _stream_skill_demand(spark: SparkSession, args: Arguments):
    """Count postings per skill over a rolling week as curated partitions arrive."""
    return _run_streaming_job(
        SkillDemand(spark, args.folder), read_curated_stream(spark, args.curated), args
    )


def _stream_online_periods(spark: SparkSession, args: Arguments):
    """Track each vacancy's online periods as curated partitions arrive."""
    return _run_streaming_job(
        OnlineSpells(spark, args.folder), read_curated_stream(spark, args.curated), args
    )


def _stream_search_alerts(spark: SparkSession, args: Arguments):
    """Emit alerts for new vacancies matching the data folder's saved searches as curated partitions arrive."""
    data = DataFolder(spark, args.data)
    searches = SavedSearches(data.table("saved_searches"), data.regions())
    return _run_streaming_job(
        SearchAlerts(spark, args.folder, searches),
        read_curated_stream(spark, args.curated),
        args,
    )


def _run_query(spark: SparkSession, args: Arguments):
    """Run a named query on a data folder."""
    return discover_queries()[args.name](spark, args.data)


def _list_queries() -> None:
    """List the named queries and what each returns."""
    for name, query in discover_queries().items():
        print(f"{name:28}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command(
        "daily-run",
        _daily_run,
        f"--data --raw --curated --table --run-day --word-lists {_HOSTS}",
    )
    add_command("ingest", _ingest, f"--data --raw --run-day {_HOSTS}")
    add_command(
        "curate", _curate, "--raw --curated --run-day --word-lists --keep-run-day-only"
    )
    add_command("register", _register, "--curated --table")
    add_command(
        "backfill",
        _backfill,
        "--raw --curated --first-day --last-day --progress --word-lists --skip-unreadable",
    )
    add_command("curate-raw-zone", _curate_raw_zone, "--raw --curated --word-lists")
    add_command(
        "merge-duplicates",
        _merge_duplicates,
        f"--raw --folder --run-day --word-lists {_RESULT}",
    )
    add_command("convert-raw", _convert_raw, "--raw --folder --keep-undeclared")
    add_command("merge-postings", _merge_postings, "--curated --folder --day")
    add_command("summarize", _summarize, f"--curated --folder --day {_RESULT}")
    add_command("retag", _retag, f"--curated --folder --word-lists {_RESULT}")
    add_command("train-roles", _train_roles, "--data --model")
    add_command("predict-roles", _predict_roles, f"--curated --model --day {_RESULT}")
    add_command("search", _search, _VIEW)
    add_command(
        "keyword-search", _keyword_search, f"--curated --queries --results {_RESULT}"
    )
    add_command("overview", _overview, _VIEW)
    add_command("listing", _listing, f"{_VIEW} --page --page-size {_HOSTS}")
    add_command("benchmark", _benchmark, f"{_VIEW} --points")
    add_command(
        "stream-ingest-pages", _stream_ingest_pages, f"--data {_STREAM} {_HOSTS}"
    )
    add_command("stream-feed-health", _stream_feed_health, f"--data {_STREAM}")
    add_command("stream-curate", _stream_curate, f"--raw {_STREAM} --word-lists")
    add_command("stream-upsert-offers", _stream_upsert_offers, f"--data {_STREAM}")
    add_command(
        "stream-cross-feed-matches", _stream_cross_feed_matches, f"--raw {_STREAM}"
    )
    add_command("stream-skill-demand", _stream_skill_demand, f"--curated {_STREAM}")
    add_command("stream-online-spells", _stream_online_periods, f"--curated {_STREAM}")
    add_command(
        "stream-search-alerts", _stream_search_alerts, f"--curated --data {_STREAM}"
    )
    query_parser = add_command("query", _run_query, f"--data {_RESULT}")
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see 'offerlens queries'",
    )
    add_command("queries", _list_queries, "")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. DataFrame results are shown or written to Parquet; job reports are printed as one JSON line."""
    args = _build_parser().parse_args(argv)
    if args.run is _list_queries:
        _list_queries()
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerlens").setLevel(logging.INFO)
    spark = spark or build_session()
    with scope(spark):
        result = args.run(spark, args)
        if not isinstance(result, DataFrame):
            print(json.dumps(result, default=_json_default))
        elif args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=60)


def _json_default(value):
    return dataclasses.asdict(value) if dataclasses.is_dataclass(value) else str(value)
