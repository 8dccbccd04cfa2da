"""Land property sales and census feeds, refresh the warehouse, and run reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from verandah.catalog import all_queries
from verandah.listings.records import parse_lines, filter_valid_records
from verandah.operators.shaping import unwrap_envelope
from verandah.plans import (
    adoption,
    census_release,
    gold,
    maintenance,
    migration,
    refresh,
    sync,
)
from verandah.plans.warehouse import LISTINGS_TABLE, Warehouse
from verandah.session import start_session
from verandah.sources.captures import read_documents
from verandah.sources.landing import PAYLOAD, LandingZone, scan_jsonl, stream_lines
from verandah.streaming.tables import SilverListingsJob

Command = Callable[[SparkSession, argparse.Namespace], None]

_OPTIONS = {
    "--data": {"required": True, "help": "folder of captured Parquet tables"},
    "--landing": {"required": True, "help": "folder that holds listings/ and census/"},
    "--payload": {
        "default": PAYLOAD,
        "help": "envelope member that holds a landed record",
    },
    "--warehouse": {
        "required": True,
        "help": "folder that holds bronze/, silver/ and gold/",
    },
    "--undeclared": {
        "action": "store_true",
        "help": "bronze keeps fields that no schema declares",
    },
    "--source": {
        "required": True,
        "help": "folder that is taken over; it is only read",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "Monday of the first week",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "Monday of the last week",
    },
    "--output": {
        "help": "new folder for the result as Parquet; otherwise its head is printed"
    },
}


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the captured responses, then refresh the warehouse."""
    refresh.daily_run(*_responses(spark, args), _landing(args), _warehouse(spark, args))


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the captured responses."""
    sync.sync_feeds(*_responses(spark, args), _landing(args))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh all 19 tables from the landing folders."""
    refresh.refresh_warehouse(_landing(args), _warehouse(spark, args))


def _run_listings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh bronze and silver listings only."""
    refresh.refresh_listings(_landing(args), _warehouse(spark, args))


def _run_census(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the bronze and silver census tables only."""
    refresh.refresh_census(_landing(args), _warehouse(spark, args))


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the six marts from silver."""
    gold.refresh(_warehouse(spark, args))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly landed listing files into silver, and stop when caught up."""
    lines_df = stream_lines(spark, _landing(args).listings)
    job = SilverListingsJob(_warehouse(spark, args).silver_listings(), args.checkpoint)
    job.catch_up(filter_valid_records(parse_lines(lines_df, args.payload)))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of weeks in silver listings from bronze."""
    warehouse = _warehouse(spark, args)
    bronze_df = warehouse.table("bronze", LISTINGS_TABLE).read()
    maintenance.backfill(bronze_df, warehouse.silver_listings(), args.first, args.last)


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate silver listings by key."""
    maintenance.repair(_warehouse(spark, args).silver_listings())


def _run_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the latest census responses, updating only the postcodes that changed."""
    responses_df = read_documents(spark, args.data, "census_responses")
    census_release.apply_release(responses_df, _warehouse(spark, args))


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver listings by copying and converting a table in the legacy layout."""
    migration.migrate_silver(args.source, _warehouse(spark, args).silver_listings())


def _run_adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact another tool's listing files into a landing folder, quarantining bad lines."""
    adoption.LandingImporter(spark, args.landing, args.payload).adopt(args.source)


def _run_inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the landed listings and their inferred schema, including undeclared fields."""
    payloads_df = unwrap_envelope(
        scan_jsonl(spark, _landing(args).listings), args.payload
    )
    payloads_df.printSchema()
    _show_or_write(payloads_df, args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against warehouse tables, such as gold.average_price."""
    _warehouse(spark, args).register()
    _show_or_write(spark.sql(args.statement), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named queries on captured tables."""
    _show_or_write(all_queries()[args.name](spark, args.data), args.output)


def _responses(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    return [
        read_documents(spark, args.data, f"{feed}_responses")
        for feed in ("listing", "census")
    ]


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, keeps_undeclared=getattr(args, "undeclared", False)
    )


def _landing(args: argparse.Namespace) -> LandingZone:
    return LandingZone(args.landing, args.payload)


def _show_or_write(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        df.show(truncate=60)
    else:
        df.write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="verandah", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    landing_options = ("--landing", "--payload")
    add_command(
        "daily", _run_daily, "--data", *landing_options, "--warehouse", "--undeclared"
    )
    add_command("sync", _run_sync, "--data", *landing_options)
    add_command(
        "refresh", _run_refresh, *landing_options, "--warehouse", "--undeclared"
    )
    add_command(
        "listings", _run_listings, *landing_options, "--warehouse", "--undeclared"
    )
    add_command("census", _run_census, *landing_options, "--warehouse")
    add_command("gold", _run_gold, "--warehouse")
    add_command("stream", _run_stream, *landing_options, "--warehouse", "--checkpoint")
    add_command("backfill", _run_backfill, "--warehouse", "--first", "--last")
    add_command("repair", _run_repair, "--warehouse")
    add_command("release", _run_release, "--data", "--warehouse")
    add_command("migrate", _run_migrate, "--source", "--warehouse")
    add_command("adopt", _run_adopt, "--source", *landing_options)
    add_command("inspect", _run_inspect, *landing_options, "--output")
    add_command(
        "sql", _run_sql, "--warehouse", "--undeclared", "--output"
    ).add_argument("statement")
    query_parser = add_command("query", _run_query, "--data", "--output")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `verandah list`"
    )
    subparsers.add_parser("list", help="Show the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("verandah").setLevel(logging.INFO)
    args.run(start_session(f"verandah {args.command}"), args)
