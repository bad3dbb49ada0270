"""Build and maintain a lake of road-accident tables, and run named queries."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from roadlake.catalog import discover_queries
from roadlake.plans.backfill import backfill_years
from roadlake.plans.clustering import cluster_by_position
from roadlake.plans.compaction import compact_bronze_table
from roadlake.plans.exploration import run_exploration
from roadlake.plans.gold import build_gold
from roadlake.plans.lake import build_bronze, build_silver, read_silver, run_lake
from roadlake.plans.merge import merge_updates
from roadlake.plans.quarantine import write_with_quarantine
from roadlake.plans.snapshots import compare_versions, write_snapshot
from roadlake.schema import FEED_SCHEMA, RAW_SCHEMA
from roadlake.sources.archives import LEGACY_ENCODING, read_archive_folder
from roadlake.sources.delimited import QUOTE, SEPARATOR, read_csv
from roadlake.sources.tables import read_table, stream_table
from roadlake.streaming import bursts, messages, monitors, records
from roadlake.streaming.ingest import ingest_stream

_TRACKERS = {
    "daily-totals": (RAW_SCHEMA, monitors.track_daily_totals),
    "bursts": (RAW_SCHEMA, bursts.track_bursts),
    "feed-quality": (FEED_SCHEMA, monitors.track_feed_quality),
    "messages": (FEED_SCHEMA, messages.store_messages_once),
    "current-records": (FEED_SCHEMA, records.track_current_records),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI subcommand. The master and other Spark settings come from `spark-submit`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("roadlake").config(
        "spark.sql.session.timeZone", "UTC"
    )
    args.handler(spark or builder.getOrCreate(), args)


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    """Wait for the source file, then build the lake's bronze and silver tables."""
    run_lake(
        spark,
        args.source,
        args.lake,
        args.km_decimal_comma,
        timeout_seconds=args.timeout,
        **_get_csv_options(args),
    )


def _cmd_bronze(spark: SparkSession, args: Namespace) -> None:
    """Replace a bronze table by the records of the source file."""
    build_bronze(spark, args.source, args.bronze, **_get_csv_options(args))


def _cmd_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a silver table from a bronze table."""
    build_silver(spark, args.bronze, args.silver, args.km_decimal_comma)


def _cmd_explore(spark: SparkSession, args: Namespace) -> None:
    """Build the lake in the exploratory order, types before labels, and show its checks."""
    report = run_exploration(spark, args.source, args.lake, **_get_csv_options(args))
    report.labels_after_repair.show(50, truncate=False)


def _cmd_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the source file into the lake's silver and quarantine tables."""
    write_with_quarantine(
        read_csv(spark, args.source, **_get_csv_options(args)), args.lake
    )


def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each new file of a landing folder to a silver table."""
    query = ingest_stream(
        spark,
        args.landing,
        args.silver,
        args.checkpoint,
        available_now=args.once,
        **_get_csv_options(args),
    )
    query.awaitTermination()


def _cmd_track(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a growing Parquet folder of records or feed messages."""
    schema, start_tracker = _TRACKERS[args.what]
    stream_df = stream_table(spark, args.source, schema)
    start_tracker(
        stream_df, args.table, args.checkpoint, available_now=args.once
    ).awaitTermination()


def _cmd_alert(spark: SparkSession, args: Namespace) -> None:
    """Append an alert for each feed message that reports more deaths than a silver table holds."""
    feed_df = stream_table(spark, args.feed, FEED_SCHEMA)
    silver_df = read_silver(spark, args.silver)
    query = messages.raise_death_toll_alerts(
        feed_df, silver_df, args.table, args.checkpoint, args.once
    )
    query.awaitTermination()


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace the years of a silver table that a folder of old exports covers."""
    backfill_years(
        read_archive_folder(spark, args.archives, args.encoding), args.silver
    )


def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of feed messages into a silver table."""
    print(
        "Rewritten years:",
        merge_updates(read_table(spark, args.feed, FEED_SCHEMA), args.silver),
    )


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a bronze table."""
    compact_bronze_table(spark, args.bronze).groupBy().sum(
        "files_before", "files_after"
    ).show()


def _cmd_cluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a silver table so that nearby accidents share files."""
    cluster_by_position(spark, args.silver, args.blocks)


def _cmd_gold(spark: SparkSession, args: Namespace) -> None:
    """Publish a silver table as facts and dimensions in a gold folder."""
    build_gold(read_silver(spark, args.silver), args.gold)


def _cmd_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Store an unmerged silver table as it was known at a moment of the feed."""
    feed_df = read_table(spark, args.feed, FEED_SCHEMA)
    write_snapshot(read_silver(spark, args.silver), feed_df, args.as_of, args.snapshot)


def _cmd_diff(spark: SparkSession, args: Namespace) -> None:
    """Store in a new folder the accidents in which two silver tables differ."""
    before_df = read_silver(spark, args.before)
    after_df = read_silver(spark, args.after)
    compare_versions(before_df, after_df).write.parquet(args.output)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder and show its first rows, or store all of them."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _get_csv_options(args: Namespace) -> dict[str, str]:
    return {"sep": args.sep, "encoding": args.encoding, "escape": args.escape}


def _build_parser() -> argparse.ArgumentParser:
    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument("--sep", default=SEPARATOR, help="field separator")
    csv_options.add_argument("--encoding", default="UTF-8")
    csv_options.add_argument(
        "--escape", default=QUOTE, help="what protects a quote inside quotes"
    )
    km_options = argparse.ArgumentParser(add_help=False)
    km_options.add_argument(
        "--km-decimal-comma", action="store_true", help="read a km of 12,5 as 12.5"
    )
    trigger_options = argparse.ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--once", action="store_true", help="handle the files present and stop"
    )

    parser = argparse.ArgumentParser(prog="roadlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, path_args: str, *parents
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(handler=handler)
        for arg_name in path_args.split():
            subparser.add_argument(arg_name)
        return subparser

    run_parser = add_command("run", _cmd_run, "source lake", csv_options, km_options)
    run_parser.add_argument(
        "--timeout", type=float, help="give up waiting after this many seconds"
    )
    add_command("bronze", _cmd_bronze, "source bronze", csv_options)
    add_command("silver", _cmd_silver, "bronze silver", km_options)
    add_command("explore", _cmd_explore, "source lake", csv_options)
    add_command("quarantine", _cmd_quarantine, "source lake", csv_options)
    add_command(
        "ingest", _cmd_ingest, "landing silver checkpoint", csv_options, trigger_options
    )
    track_parser = add_command(
        "track", _cmd_track, "source table checkpoint", trigger_options
    )
    track_parser.add_argument("--what", choices=_TRACKERS, required=True)
    add_command("alert", _cmd_alert, "feed silver table checkpoint", trigger_options)
    backfill_parser = add_command("backfill", _cmd_backfill, "archives silver")
    backfill_parser.add_argument("--encoding", default=LEGACY_ENCODING)
    add_command("merge", _cmd_merge, "feed silver")
    add_command("compact", _cmd_compact, "bronze")
    cluster_parser = add_command("cluster", _cmd_cluster, "silver")
    cluster_parser.add_argument(
        "--blocks", type=int, default=64, help="blocks of accidents per year"
    )
    add_command("gold", _cmd_gold, "silver gold")
    snapshot_parser = add_command("snapshot", _cmd_snapshot, "silver feed snapshot")
    snapshot_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, required=True, help="ISO, in UTC"
    )
    add_command("diff", _cmd_diff, "before after output")
    query_parser = add_command("query", _cmd_query, "")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    return parser
