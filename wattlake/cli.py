"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from wattlake.market import CRITICAL_PRICE, TARIFF_BANDS, HourBand, Period
from wattlake.plans import (
    backup,
    compaction,
    curated_load,
    history_load,
    morning,
    publishing,
)
from wattlake.queries.catalog import get_named_queries
from wattlake.scaling.scratch import scratch_scope
from wattlake.session import build_session
from wattlake.sources.database import Database
from wattlake.sources.datasets import read_csv_files, read_table
from wattlake.sources.lake import Lake
from wattlake.sources.price_service import PriceService
from wattlake.sources.price_source import PriceSource, RecordedSource
from wattlake.streaming import feed_monitors, loads, price_monitors
from wattlake.streaming.landing import LandingZone

Options = argparse.Namespace

STREAMS = [
    "history",
    "curated",
    "alerts",
    "band-risk",
    "volatility",
    "sessions",
    "corrections",
    "freshness",
]


def list_queries(options: Options) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def run_query(options: Options) -> None:
    """Run a named query against a data directory."""
    _write_or_show(
        get_named_queries()[options.name](build_session(), options.data), options
    )


def run_sql(options: Options) -> None:
    """Run Spark SQL against the lake's {history}, {hourly_prices} and {daily_stats} tables."""
    _write_or_show(
        _open_lake(options).sql(options.statement, **dict(options.parameter)), options
    )


def load_history(options: Options) -> None:
    """Backfill new series and update existing ones. Fail if no series received any prices."""
    summary_df = history_load.auto_load(
        _build_source(options), _open_lake(options), options.as_of, options.mode
    )
    summary_df.groupBy("load_mode", "succeeded").count().show()
    if summary_df.filter("succeeded").isEmpty():
        raise SystemExit("No series got any price")


def run_morning(options: Options) -> None:
    """Load yesterday's and today's prices into the history table, then report on every series."""
    _write_or_show(
        morning.load_and_report(
            _build_source(options),
            _open_lake(options),
            options.as_of,
            options.threshold,
        ),
        options,
    )


def load_curated(options: Options) -> None:
    """Run the nightly curated load for a date or date range (default: yesterday)."""
    period = _get_period(options) or Period.of(date.today() - timedelta(days=1))
    curated_load.load_days(
        _build_source(options), _open_lake(options), period.dates(), options.strict
    )


def load_files(options: Options) -> None:
    """Merge one series' processed CSV files into the curated tables."""
    lake = _open_lake(options)
    curated_load.load_files(
        read_csv_files(lake.spark, options.files, options.series), lake, options.strict
    )


def publish_report(options: Options) -> None:
    """Refresh the dashboard tables."""
    lake = _open_lake(options)
    period = _get_period(options)
    history_df = publishing.history_to_report(lake, period)
    publishing.publish_summaries(
        history_df, lake, period, options.threshold, options.bands
    )
    publishing.publish_report(
        history_df, lake, period, options.threshold, options.bands
    )


def publish_stats(options: Options) -> None:
    """Append new daily statistics to the database at PRICE_DB_URL."""
    lake = _open_lake(options)
    publishing.publish_stats(
        lake.daily_stats.read(), Database.from_environment(lake.spark)
    )


def back_up(options: Options) -> None:
    """Back up the history table as CSV."""
    print(
        f"{options.folder}/{backup.write_backup(_open_lake(options).history.read(), options.folder)}"
    )


def restore(options: Options) -> None:
    """Restore the history table from a CSV backup."""
    backup.restore_backup(options.backup, _open_lake(options).history, options.replace)


def compact(options: Options) -> None:
    """Deduplicate the history table and compact its small files."""
    compaction.compact_history(_open_lake(options), _get_period(options))


def run_stream(options: Options) -> None:
    """Run a streaming load or monitor on a landing directory."""
    lake = _open_lake(options)
    landing = LandingZone(
        lake.spark, options.landing, options.interval, options.max_files
    )
    if options.name == "alerts" and not options.data:
        raise SystemExit("Alerts need --data, for the thresholds in price_series")
    stream_factories = {
        "history": lambda: loads.stream_history(landing, lake),
        "curated": lambda: loads.stream_curated(landing, lake),
        "alerts": lambda: price_monitors.ThresholdAlertMonitor(
            lake, _series(options)
        ).start(landing),
        "band-risk": lambda: price_monitors.BandRiskMonitor(lake).start(landing),
        "volatility": lambda: price_monitors.SlidingVolatilityMonitor(lake).start(
            landing
        ),
        "sessions": lambda: price_monitors.HighPriceSessionMonitor(lake).start(landing),
        "corrections": lambda: feed_monitors.IgnoredCorrectionsMonitor(lake).start(
            landing
        ),
        "freshness": lambda: feed_monitors.FeedFreshnessMonitor(lake).start(landing),
    }
    stream_factories[options.name]().awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a handler that takes the parsed options."""
    parser = argparse.ArgumentParser(
        prog="wattlake",
        description="Load, check and analyse hourly electricity prices.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    lake, source, period, as_of, threshold, strict, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--lake", required=True, help="the folder of the stored tables")
    source.add_argument(
        "--data",
        required=True,
        help="the folder with price_series and any recorded responses",
    )
    source.add_argument(
        "--live",
        action="store_true",
        help="fetch from PRICE_API_URL, not from recorded responses",
    )
    period.add_argument(
        "--from", dest="start", type=date.fromisoformat, help="the first or only date"
    )
    period.add_argument(
        "--to", dest="end", type=date.fromisoformat, help="the last date"
    )
    as_of.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day of the run",
    )
    threshold.add_argument(
        "--threshold",
        type=float,
        default=CRITICAL_PRICE,
        help="prices above it are high",
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of quarantining it",
    )
    output.add_argument(
        "--output",
        help="write Parquet to this new folder, instead of showing the first rows",
    )

    def add_command(
        name: str, handler: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", list_queries)
    query_parser = add_command("query", run_query, output)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    sql_parser = add_command("sql", run_sql, lake, output)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add_command("morning", run_morning, source, lake, as_of, threshold, output)
    history_parser = add_command("load-history", load_history, source, lake, as_of)
    history_parser.add_argument(
        "--mode",
        choices=[history_load.INITIAL, history_load.DAILY],
        help="one mode for all series",
    )
    add_command("load-curated", load_curated, source, lake, period, strict)
    files_parser = add_command("load-files", load_files, lake, strict)
    files_parser.add_argument(
        "files", help="a file, folder or pattern; each name ends in its run date"
    )
    files_parser.add_argument(
        "--series", required=True, help="the series that the files belong to"
    )
    report_parser = add_command("report", publish_report, lake, period, threshold)
    report_parser.add_argument(
        "--bands",
        nargs="*",
        type=_parse_band,
        default=TARIFF_BANDS,
        help="like Night=0-7, or none",
    )
    add_command("publish-stats", publish_stats, lake)
    add_command("backup", back_up, lake).add_argument("folder")
    restore_parser = add_command("restore", restore, lake)
    restore_parser.add_argument("backup")
    restore_parser.add_argument(
        "--replace", action="store_true", help="replace an existing history"
    )
    add_command("compact", compact, lake, period)
    stream_parser = add_command("stream", run_stream, lake)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--interval",
        help='such as "5 minutes"; without it the stream stops when it has caught up',
    )
    stream_parser.add_argument(
        "--max-files", type=int, default=1000, help="the most files in one micro-batch"
    )
    stream_parser.add_argument(
        "--data", help="the folder with price_series, for alerts"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattlake").setLevel(logging.INFO)
    options = build_parser().parse_args(argv)
    with scratch_scope():
        options.run(options)


def _open_lake(options: Options) -> Lake:
    return Lake(build_session(), options.lake)


def _series(options: Options) -> DataFrame:
    return read_table(build_session(), options.data, "price_series")


def _build_source(options: Options) -> PriceSource:
    if options.live:
        return PriceService.from_environment(_series(options))
    return RecordedSource(build_session(), options.data)


def _parse_band(text: str) -> HourBand:
    if not (match := re.fullmatch(r"(.+)=(\d+)-(\d+)", text)):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=FIRST-LAST")
    return HourBand(match[1], int(match[2]), int(match[3]))


def _get_period(options: Options) -> Period | None:
    return (
        Period.of(options.start or options.end, options.end)
        if options.start or options.end
        else None
    )


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
