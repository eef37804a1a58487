"""Analytics for a portfolio of mobile apps: run named queries, jobs and streams."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs import (
    anomalies,
    board,
    disputes,
    event_load,
    export_union,
    feedback,
    feeds,
    game_specs,
    ingame,
    ladders,
    ledger,
    live,
    markets,
    portfolio,
    purchases,
    refunds,
    revenue,
    rollup,
    rollup_reports,
    sales,
    snapshots,
    totals,
    widgets,
)
from appgauge.jobs.per_app import Failures
from appgauge.plans.catalog import discover_named_queries
from appgauge.session import build_session
from appgauge.settings import DEMO_SETTINGS, DayRange, Settings
from appgauge.sinks.store import Store
from appgauge.sources import feeds as landed
from appgauge.sources.exports import Exports
from appgauge.sources.sales_reports import read_sales_reports
from appgauge.sources.shard_folders import read_shard_folders
from appgauge.sources.shard_sources import ShardFolders
from appgauge.sources.tables import Tables
from appgauge.streaming.activity import stream_dau, stream_feedback_counts
from appgauge.streaming.arrivals import FileStreamSource
from appgauge.streaming.audience import stream_live_audience
from appgauge.streaming.certificates import stream_certificate_watch
from appgauge.streaming.ledger import stream_ledger_upsert
from appgauge.streaming.sessions import stream_session_log
from appgauge.streaming.signups import stream_signup_tracker

# Every job takes (store, tables, settings) plus its own options.
JOBS: dict[str, Callable[..., Any]] = {
    "refresh": board.refresh_board,
    "account-spend": feeds.sync_account_spend,
    "campaign-spend": feeds.sync_campaign_spend,
    "country-spend": feeds.sync_country_spend,
    "ad-revenue": feeds.sync_ad_revenue,
    "sales-reports": sales.load_sales_reports,
    "ledger-entries": ledger.load_ledger_entries,
    "portfolio": portfolio.refresh_portfolio,
    "widgets": widgets.publish_widgets,
    "feedback": feedback.sync_feedback,
    "primary-purchases": ledger.sync_primary_purchases,
    "event-purchases": purchases.sync_event_purchases,
    "refunds": refunds.sync_refunds,
    "revenue": revenue.publish_revenue,
    "board": board.publish_board,
    "ingame": ingame.build_ingame_reports,
    "live": live.publish_live_reports,
    "snapshots": snapshots.snapshot_users,
    "anomalies": anomalies.watch_anomalies,
    "country-roi": markets.publish_country_roi,
    "ladders": ladders.publish_ladders,
    "disputes": disputes.publish_disputes,
    "user-days": rollup.roll_up_user_days,
    "totals": totals.update_totals,
    "game-specs": game_specs.publish_game_specs,
}

STREAMS: dict[str, Callable[..., Any]] = {
    "dau": stream_dau,
    "audience": stream_live_audience,
    "sessions": stream_session_log,
    "signups": stream_signup_tracker,
    "certificates": stream_certificate_watch,
    "feedback": stream_feedback_counts,
    "ledger": stream_ledger_upsert,
}

# Readers for the tables that can be loaded directly from landing files.
READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "app_events": read_shard_folders,
    "store_orders": read_sales_reports,
    "ad_spend": landed.read_ad_spend,
    "ad_network_report": landed.read_ad_reports,
    "voided_orders": landed.read_voided_orders,
    "ledger_entries": landed.read_ledger_entries,
    "feedback_docs": landed.read_feedback,
    "fx_quotes": landed.read_fx_quotes,
    "manual_orders": partial(landed.read_hand_kept, table="manual_orders"),
    "app_registry": partial(landed.read_hand_kept, table="app_registry"),
    "currency_rules": partial(landed.read_hand_kept, table="currency_rules"),
    "countries": partial(landed.read_hand_kept, table="countries"),
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a job failed for any app."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("appgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = args.action(spark, args)
    if isinstance(result, DataFrame) and args.out:
        result.write.parquet(args.out)
    elif isinstance(result, DataFrame):
        result.orderBy(*result.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print(result)
    return 1 if isinstance(result, Failures) and result else 0


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", help="JSON file of settings; default: the demo portfolio"
    )
    common.add_argument(
        "--now", type=datetime.fromisoformat, help="the run's time, with a zone"
    )
    common.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    common.add_argument(
        "--out", help="write the resulting rows to this new Parquet folder"
    )
    table_args = ArgumentParser(add_help=False)
    table_args.add_argument(
        "--tables", required=True, help="folder of the raw <table>.parquet"
    )
    store_args = ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store", required=True, help="folder in which results are kept"
    )

    parser = ArgumentParser(prog="appgauge", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Describe all queries, jobs and streams.")

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, parents=[common, *parents]
        )
        subparser.set_defaults(action=action)
        return subparser

    query = add_command("query", _run_query, table_args)
    query.add_argument("name", choices=discover_named_queries(), metavar="QUERY")
    query.add_argument(
        "--tags", nargs="+", help="user_timeline: only users with these tags"
    )
    query.add_argument(
        "--day", type=date.fromisoformat, help="timelines, traces and disputes"
    )
    query.add_argument(
        "--days", type=int, help="spec_drift_audit: the days that count as recent"
    )
    query.add_argument("--currency", help="purchase_trace")
    query.add_argument("--country", help="a name; for payment_dispute_job, a code")
    query.add_argument(
        "--name-contains", help="ecpm_by_country: text in the app's ad names"
    )

    run = add_command("run", _run_job, table_args, store_args)
    run.add_argument("name", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--days", type=int, help="length of the window or look-back, for backfills"
    )
    run.add_argument("--apps", nargs="+", help="only these apps")
    run.add_argument(
        "--force", action="store_const", const=True, help="ingame: rebuild all"
    )
    run.add_argument("--day", type=date.fromisoformat, help="disputes: only this day")
    run.add_argument("--country", help="disputes: only this buyers' country code")
    run.add_argument(
        "--ladder-of", metavar="APP", help="follow the steps that this game declares"
    )
    run.add_argument(
        "--spec", metavar="FILE", help="game-specs: the games' JSON document"
    )
    events = run.add_mutually_exclusive_group()
    events.add_argument(
        "--events", metavar="STORE", help="read the events loaded or united there"
    )
    events.add_argument(
        "--exports", metavar="FILE", help="read the apps' own exports in place"
    )
    run.add_argument(
        "--landed",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help=f"read a table from its landed files: {', '.join(READERS)}",
    )

    load = add_command("load-shards", _load_shards, store_args)
    load.add_argument(
        "--input", required=True, help="folder of <app>/events_YYYYMMDD folders"
    )
    load.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    load.add_argument("--format", choices=("parquet", "json"), default="parquet")

    union = add_command("unite-exports", _union_exports, store_args)
    union.add_argument(
        "--exports", required=True, help="JSON list of each app's export"
    )
    union.add_argument("--apps", nargs="+", help="only these apps")

    history = add_command("history", _publish_history, store_args)
    history.add_argument(
        "--rollup", metavar="STORE", help="where user-days ran, if elsewhere"
    )

    import_ledger = add_command("import-ledger", _import_ledger, table_args, store_args)
    import_ledger.add_argument(
        "--input", required=True, help='a document of {"daily": [...]}'
    )
    import_ledger.add_argument(
        "--field", nargs=2, action="append", required=True, metavar=("FIELD", "SERIES")
    )

    stream = add_command("stream", _run_stream, store_args)
    stream.add_argument("name", choices=STREAMS, metavar="STREAM")
    stream.add_argument(
        "--input", nargs="+", required=True, help="folder; ledger: spend, then ads"
    )
    stream.add_argument("--format", choices=("parquet", "json"), default="parquet")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    show = add_command("show", _show_table, store_args)
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--folders", action="store_true", help="list the table's current folders"
    )
    show.add_argument(
        "--retired", action="store_true", help="list the paths no longer in use"
    )
    return parser


def _print_catalog() -> None:
    for title, entries in (
        ("query", discover_named_queries()),
        ("run", JOBS),
        ("stream", STREAMS),
    ):
        for name, func in entries.items():
            print(f"{title} {name}: {inspect.getdoc(func).splitlines()[0]}")


def _build_settings(args: Namespace) -> Settings:
    if args.settings:
        return Settings.from_file(args.settings, args.now or datetime.now(UTC))
    return replace(DEMO_SETTINGS, now=args.now or DEMO_SETTINGS.now)


def _accepts_parameter(func: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(func).parameters


def _collect_options(args: Namespace, func: Callable, *names: str) -> dict[str, Any]:
    """Return the options in ``names`` that were set. Exit if ``func`` does not accept one."""
    options = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    for name in options:
        if not _accepts_parameter(func, name):
            raise SystemExit(f"{args.name} does not take --{name.replace('_', '-')}")
    return options


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over the raw tables."""
    query = discover_named_queries()[args.name]
    options = _collect_options(
        args, query, "tags", "day", "days", "currency", "country", "name_contains"
    )
    return query(spark, args.tables, _build_settings(args), **options)


def _run_job(spark: SparkSession, args: Namespace) -> Any:
    """Run a job that updates a store."""
    job = JOBS[args.name]
    options = _collect_options(
        args, job, "days", "apps", "force", "day", "country", "spec"
    )
    if _accepts_parameter(job, "spec") and not args.spec:
        raise SystemExit(f"{args.name} needs --spec")
    tables = _load_tables(spark, args)
    settings = _build_settings(args)
    if args.ladder_of:
        funnel = ladders.get_game_funnel(tables["app_registry"], args.ladder_of)
        settings = replace(settings, ladder=funnel)
    return job(Store(spark, args.store), tables, settings, **options)


def _load_tables(spark: SparkSession, args: Namespace) -> Tables:
    """Load the raw tables, applying any event and feed source overrides from the options."""
    paths = dict(args.landed)
    if unknown_tables := paths.keys() - READERS.keys():
        raise SystemExit(f"No reader for landed {', '.join(sorted(unknown_tables))}")
    overrides = {table: READERS[table](spark, path) for table, path in paths.items()}
    if args.exports:
        return Tables(
            spark, args.tables, overrides, shards=Exports.from_file(spark, args.exports)
        )
    if args.events:
        store = Store(spark, args.events)
        is_unified = export_union.UNIFIED_EVENTS.name in store.tables()
        shards = (
            export_union.united_shards if is_unified else event_load.loaded_shards
        )(store)
        return Tables(
            spark, args.tables, overrides | {"app_events": shards.events}, shards=shards
        )
    folders = (
        ShardFolders(spark, paths["app_events"]) if "app_events" in paths else None
    )
    return Tables(spark, args.tables, overrides, shards=folders)


def _union_exports(spark: SparkSession, args: Namespace) -> Failures:
    """Union the per-app exports into a store's raw event table."""
    exports = Exports.from_file(spark, args.exports)
    return export_union.union_exports(
        Store(spark, args.store), exports, _build_settings(args), args.apps
    )


def _publish_history(spark: SparkSession, args: Namespace) -> None:
    """Publish the all-time reports from a store's user-day rollup, without reading raw tables."""
    rollup_store = Store(spark, args.rollup) if args.rollup else None
    rollup_reports.publish_history(
        Store(spark, args.store), _build_settings(args), rollup_store
    )


def _import_ledger(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store's ledger from a JSON document."""
    entries_df = landed.read_daily_ledger(spark, args.input, dict(args.field))
    tables = Tables(spark, args.tables, {"ledger_entries": entries_df})
    ledger.load_ledger_entries(Store(spark, args.store), tables, _build_settings(args))


def _load_shards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load exported shard folders into a store's flat event table."""
    store = Store(spark, args.store)
    dates = args.dates and DayRange(*args.dates)
    return event_load.load_event_shards(
        store, args.input, _build_settings(args), dates, args.format
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming files into a store."""
    start_fn = STREAMS[args.name]
    options = (
        {"settings": _build_settings(args)}
        if _accepts_parameter(start_fn, "settings")
        else {}
    )
    sources = (FileStreamSource(folder, args.format) for folder in args.input)
    start_fn(
        Store(spark, args.store), *sources, every=args.every, **options
    ).awaitTermination()


def _show_table(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Show a stored table, or list a store's tables."""
    store = Store(spark, args.store)
    if args.table is None:
        return "\n".join(store.retired_paths() if args.retired else store.tables())
    if args.table not in store.tables():
        raise SystemExit(f"{args.store} has no table {args.table}")
    table = store.tables()[args.table]
    return (
        "\n".join(store.folders(table).values()) if args.folders else store.read(table)
    )
