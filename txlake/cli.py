"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from txlake.config import DEFAULT_POLICY, Policy
from txlake.operators import statements, summaries
from txlake.plans import landing, maintenance, retention
from txlake.plans.aggregation import aggregate_day
from txlake.plans.daily import DailyJob, RunResult, run_messages
from txlake.plans.provisioning import import_snapshot
from txlake.queries import get_query_catalogue
from txlake.session import build_session
from txlake.sources import schemas
from txlake.sources.feed import build_feed_schema, read_deliveries
from txlake.sources.files import read_parquet_stream
from txlake.sources.jdbc import JdbcTable, extract_day, uuid_split_points
from txlake.streaming import bursts, leaderboard, loading, monitors, runner
from txlake.warehouse import Warehouse, exports, specs

PASSWORD_ENV_VAR = "TXLAKE_JDBC_PASSWORD"

STREAMS = {
    "land-json": loading.land_messages,
    "load": loading.load_transactions,
    "summary": loading.maintain_summary,
    "leaderboard": leaderboard.maintain_leaderboard,
    "quality": monitors.watch_quality,
    "history-outliers": monitors.score_against_history,
    "batch-outliers": monitors.score_against_batch,
    "bursts": bursts.watch_bursts,
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a batch was rejected."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"txlake {args.command}", dict(args.conf)
    )
    return args.handler(spark, args) or 0


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="txlake", description="Jobs of the payment transaction warehouse."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in options:
            add_options(subparser)
        return subparser

    init = add_command("init", _init, _add_warehouse_option)
    init.add_argument("--snapshot", help="a folder of existing tables to import")
    init.add_argument(
        "--id-buckets",
        type=int,
        help="bucket the transactions by id, for a very large table",
    )

    daily_options = (_add_warehouse_option, _add_feed_option, _add_policy_options)
    add_command("run", _run, *daily_options, _add_date_option)
    add_command("backfill", _backfill, *daily_options, _add_date_range_options)
    add_command("resume", _resume, *daily_options, _add_date_range_options)

    aggregate = add_command(
        "aggregate", _aggregate, _add_date_option, _add_output_root_option
    )
    aggregate.add_argument(
        "--source", required=True, help="a Parquet path or a jdbc: URL"
    )
    aggregate.add_argument(
        "--table", default=specs.TRANSACTIONS.name, help="the table in the database"
    )
    aggregate.add_argument(
        "--user",
        help=f"the database user, whose password is read from ${PASSWORD_ENV_VAR}",
    )
    aggregate.add_argument(
        "--connections",
        type=int,
        default=8,
        help="parallel connections to the database",
    )

    json_options = (_add_warehouse_option, _add_payloads_option, _add_policy_options)
    add_command("land-json", _land_json, *json_options)
    add_command("run-json", _run_json, *json_options, _add_date_range_options)

    add_command("export", _export, _add_warehouse_option, _add_output_root_option)
    refresh = add_command(
        "refresh", _refresh, _add_warehouse_option, _add_policy_options
    )
    refresh.add_argument(
        "table", choices=("summary", "anomalies", "user-sketches", "id-filter")
    )
    refresh.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="business dates; default: all",
    )
    restate = add_command(
        "restate", _restate, _add_warehouse_option, _add_policy_options
    )
    restate.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first run date whose late rows count",
    )
    add_command(
        "replay-quarantine",
        _replay_quarantine,
        _add_warehouse_option,
        _add_policy_options,
    )
    add_command("repair-anomaly-log", _repair_anomaly_log, _add_warehouse_option)

    compact = add_command("compact", _compact, _add_warehouse_option)
    compact.add_argument(
        "--first-open-date",
        required=True,
        type=date.fromisoformat,
        help="earlier dates are closed",
    )
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=retention.TARGET_FILE_BYTES,
        help="default: 128 MiB",
    )
    archive = add_command("archive", _archive, _add_warehouse_option)
    archive.add_argument(
        "--archive", required=True, help="the location of the archive's tables"
    )
    archive.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first date that stays",
    )

    statement = add_command(
        "statement", _statement, _add_warehouse_option, _add_output_option
    )
    for bound in ("first", "last"):
        statement.add_argument(
            f"--{bound}",
            required=True,
            type=date.fromisoformat,
            help=f"the {bound} business date",
        )
    statement.add_argument("--user", type=int, help="one user's id; default: everyone")
    statement.add_argument("--category", help="one category; default: all")

    stream = add_command("stream", _stream, _add_warehouse_option, _add_policy_options)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    stream.add_argument(
        "--expected-rows",
        type=int,
        default=0,
        help="rows to come, which size a new stream's state",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at an interval such as '1 minute'",
    )

    query = add_command("query", _query, _add_output_option)
    query.add_argument(
        "name",
        choices=sorted(get_query_catalogue()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--snapshot", required=True, help="a folder with the tables as <name>.parquet"
    )

    add_command("sql", _sql, _add_warehouse_option, _add_output_option).add_argument(
        "statement"
    )
    return parser


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the layer tables that are absent, and optionally import a snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    print("created:", ", ".join(warehouse.create(args.id_buckets)) or "nothing")
    if args.snapshot:
        for table, count in import_snapshot(warehouse, args.snapshot).items():
            print(f"{table}: imported {count} rows")


def _run(spark: SparkSession, args: Namespace) -> int:
    """Run the daily job for one date and print its report."""
    job = _build_daily_job(spark, args)
    result = job.run(_read_feed(spark, args), args.date)
    if result.succeeded:
        print(exports.read_report(spark, job.warehouse.reports_path, args.date))
    return _report_result(result)


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Run the daily job for a range of dates."""
    return _report_result(
        _build_daily_job(spark, args).backfill(
            _read_feed(spark, args), args.first, args.last
        )
    )


def _resume(spark: SparkSession, args: Namespace) -> int:
    """Run the daily job for the dates that have not finished."""
    return _report_result(
        _build_daily_job(spark, args).resume(
            _read_feed(spark, args), args.first, args.last
        )
    )


def _aggregate(spark: SparkSession, args: Namespace) -> None:
    """Export one date's summary, outliers and top spenders."""
    if args.source.startswith("jdbc:"):
        credentials = (
            {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR, "")}
            if args.user
            else {}
        )
        source = JdbcTable(
            args.source, args.table, credentials, uuid_split_points(args.connections)
        )
        transactions_df = extract_day(spark, source, args.date)
    else:
        transactions_df = spark.read.schema(schemas.TRANSACTIONS).parquet(args.source)
    aggregate_day(transactions_df, args.date, args.output_root).overview().show(
        truncate=False
    )


def _land_json(spark: SparkSession, args: Namespace) -> None:
    """Land JSON messages in Bronze and take their rows on to Silver and Gold."""
    warehouse = Warehouse(spark, args.warehouse)
    policy = _build_policy(args)
    landing_result = landing.land_payloads(
        warehouse, _read_payloads(spark, args), policy
    )
    if landing_result.partitions:
        landing.promote_bronze(warehouse, min(landing_result.partitions), policy)


def _run_json(spark: SparkSession, args: Namespace) -> int:
    """Land JSON messages and run the daily job, gate included, on a range of their dates."""
    warehouse = Warehouse(spark, args.warehouse)
    return _report_result(
        run_messages(
            warehouse,
            _read_payloads(spark, args),
            args.first,
            args.last,
            _build_policy(args),
        )
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the summary of every stored date to a folder of its own."""
    transactions_df = Warehouse(spark, args.warehouse).table(specs.TRANSACTIONS).read()
    dates = exports.export_summaries(
        summaries.build_export_summary(transactions_df, "tx_date"), args.output_root
    )
    print(f"exported {len(dates)} dates")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring a table that is derived from the stored transactions up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    match args.table:
        case "summary":
            maintenance.refresh_summary(warehouse, datetime.now(UTC), args.dates)
        case "anomalies":
            maintenance.log_outliers(warehouse, args.dates, _build_policy(args))
        case "user-sketches":
            maintenance.refresh_user_sketches(warehouse, args.dates)
        case "id-filter":
            maintenance.refresh_id_filter(warehouse)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the summaries that late transactions have changed."""
    restated_df = maintenance.restate_late_days(
        Warehouse(spark, args.warehouse), args.since, _build_policy(args)
    )
    print(f"restated {restated_df.count()} summary rows")


def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load the quarantined rows whose category was wrong only in case or padding."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.recover_miscategorised(
        warehouse, warehouse.table(specs.QUARANTINE).read(), _build_policy(args)
    )


def _repair_anomaly_log(spark: SparkSession, args: Namespace) -> None:
    """Keep only each transaction's first entry in the anomaly log."""
    print(
        f"kept {maintenance.deduplicate_anomaly_log(Warehouse(spark, args.warehouse)).count()} entries"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the transactions' closed dates."""
    dates = retention.compact_transactions(
        Warehouse(spark, args.warehouse), args.first_open_date, args.file_bytes
    )
    print(f"compacted {len(dates)} dates")


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old transactions and their anomalies to an archive."""
    warehouse = Warehouse(spark, args.warehouse)
    archive = Warehouse(spark, args.archive)
    print(
        f"archived {retention.archive_transactions(warehouse, archive, args.before)} transactions"
    )


def _statement(spark: SparkSession, args: Namespace) -> None:
    """List payments with running totals, for everyone or for one user or category."""
    transactions_df = Warehouse(spark, args.warehouse).table(specs.TRANSACTIONS).read()
    payments_df = statements.filter_payments(
        transactions_df, args.first, args.last, args.user, args.category
    )
    _write_or_show(statements.build_statement_lines(payments_df), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived, or continuously."""
    job = STREAMS[args.job]
    schema = (
        schemas.PAYLOADS
        if job is loading.land_messages
        else build_feed_schema(args.currency)
    )
    stream_df = read_parquet_stream(spark, args.inbox, schema, args.max_files)
    warehouse = Warehouse(spark, args.warehouse)
    flows = job(stream_df, warehouse, _build_policy(args))
    if args.every:
        runner.start_streams(flows, warehouse, args.every, args.expected_rows)
        spark.streams.awaitAnyTermination()
    else:
        runner.run_available_now(flows, warehouse, args.expected_rows)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a snapshot."""
    _write_or_show(get_query_catalogue()[args.name](spark, args.snapshot), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _add_warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the location of the tables")


def _add_feed_option(parser: ArgumentParser) -> None:
    parser.add_argument("--feed", required=True, help="Parquet files of incoming rows")


def _add_payloads_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--payloads", required=True, help="Parquet files of JSON messages"
    )


def _add_date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today, UTC",
    )


def _add_date_range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first",
        type=date.fromisoformat,
        help="the first run date; default: the feed's first",
    )
    parser.add_argument(
        "--last",
        type=date.fromisoformat,
        help="the last run date; default: the feed's last",
    )


def _add_output_root_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output-root",
        required=True,
        help="the folder under which the dates' folders go",
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; default: show its first rows",
    )


def _add_policy_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("policy")
    for name, arg_type, help_text in (
        ("run_time", time.fromisoformat, "the time of day, UTC, that stamps a run"),
        ("alert_threshold", int, "alert on more anomalies in a day than this"),
        (
            "max_reject_rate",
            Decimal,
            "hold back a batch with a larger share of rejects",
        ),
        ("z_threshold", float, "flag amounts more deviations above the mean than this"),
        ("currency", str, "the home currency"),
    ):
        flag = "--" + name.replace("_", "-")
        default = getattr(DEFAULT_POLICY, name)
        group.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=f"{help_text} (default: {default})",
        )
    group.add_argument(
        "--categories",
        nargs="+",
        default=DEFAULT_POLICY.categories,
        help="the accepted categories",
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_policy(args: Namespace) -> Policy:
    return Policy(
        categories=tuple(args.categories),
        currency=args.currency,
        max_reject_rate=args.max_reject_rate,
        z_threshold=args.z_threshold,
        alert_threshold=args.alert_threshold,
        run_time=args.run_time,
    )


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_deliveries(spark, args.feed, args.currency)


def _read_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.PAYLOADS).parquet(args.payloads)


def _build_daily_job(spark: SparkSession, args: Namespace) -> DailyJob:
    return DailyJob(Warehouse(spark, args.warehouse), _build_policy(args))


def _report_result(result: RunResult) -> int:
    result.runs.orderBy("run_date").show(len(result.statuses), truncate=False)
    return 0 if result.succeeded else 1


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
