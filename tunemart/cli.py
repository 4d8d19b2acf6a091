"""Command-line interface. See ``python -m tunemart --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tunemart.jobs import all_jobs
from tunemart.model import PLAY_DATE
from tunemart.plans.full_load import load_star, staged_batch
from tunemart.plans.incremental import merge_batch
from tunemart.plans.serving import publish_star
from tunemart.session import build_session
from tunemart.sources.catalog import reset_namespace
from tunemart.sources.files import list_json_files
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import DAY_COLUMN, Warehouse
from tunemart.staging.ingest import ingest_folders
from tunemart.staging.logs import build_log_stager
from tunemart.streaming import loads, summaries
from tunemart.streaming.runner import read_parquet_stream


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def run_job(args: argparse.Namespace) -> None:
    """Run one job on a data folder or a warehouse."""
    options = dict(option.partition("=")[::2] for option in args.set)
    job = all_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job {args.job!r}; the command `jobs` lists them")
    valid_options = list(inspect.signature(job).parameters)[2:]
    if not set(options) <= set(valid_options):
        raise SystemExit(
            f"{args.job} has these options: {', '.join(valid_options) or 'none'}"
        )
    _write_or_show(job(_create_session(args), args.data_dir, **options), args)


def load(args: argparse.Namespace) -> None:
    """Rebuild the star schema from a folder of song files and a folder of log files."""
    spark = _create_session(args)
    result = load_star(
        args.songs, args.logs, Warehouse(spark, args.warehouse), args.zone, args.strict
    )
    if args.namespace:
        publish_star(spark, result.star, args.namespace, args.warehouse)
    print(f"{result.matched_plays} plays carry an artist")


def merge(args: argparse.Namespace) -> None:
    """Merge a folder of song files and a folder of log files into an existing star schema."""
    spark = _create_session(args)
    with staged_batch(spark, args.songs, args.logs, args.zone) as batch:
        merge_batch(batch, Warehouse(spark, args.warehouse), args.delivery).show()


def ingest(args: argparse.Namespace) -> None:
    """Ingest folders of raw JSON into the input tables used by the other jobs."""
    ingest_folders(
        args.songs, args.logs, Warehouse(_create_session(args), args.warehouse)
    )


def follow(args: argparse.Namespace) -> None:
    """Incrementally update a table from the files added to a folder since the last run."""
    spark = _create_session(args)
    warehouse = Warehouse(spark, args.warehouse)
    if args.table == "log_staging":
        loads.stage_new_files(args.inbox, build_log_stager(args.zone), warehouse)
    elif args.table == loads.STREAMED_SONGS:
        loads.stream_songs(
            read_parquet_stream(spark, args.inbox, "song_records"), warehouse
        )
    elif args.table == loads.STREAMED_USERS:
        loads.keep_users(
            read_parquet_stream(spark, args.inbox, "log_events"), warehouse
        )
    elif args.table == loads.STREAMED_FACTS:
        catalogue = read_input(spark, args.catalogue or args.warehouse, "song_records")
        loads.stream_facts(
            read_parquet_stream(spark, args.inbox, "log_events"), catalogue, warehouse
        )
    else:
        summaries.stream_summary(
            read_parquet_stream(spark, args.inbox, "log_events"), args.table, warehouse
        )


def query(args: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse tables. Filter on play_date to prune partitions."""
    spark = _create_session(args)
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    for name, table in snapshot.tables.items():
        df = snapshot.read_dated(name) if table.layout.time else snapshot.read(name)
        df.withColumnRenamed(DAY_COLUMN, PLAY_DATE).createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def list_files(args: argparse.Namespace) -> None:
    """List the JSON files under a folder that a load would read."""
    _write_or_show(list_json_files(_create_session(args), args.root), args)


def compact(args: argparse.Namespace) -> None:
    """Compact the small files left in a table by repeated appends."""
    Warehouse(_create_session(args), args.warehouse).compact(args.table)


def list_unused(args: argparse.Namespace) -> None:
    """List the warehouse folders not referenced by the latest commit. Nothing is deleted."""
    for path in Warehouse(_create_session(args), args.warehouse).unused_folders():
        print(path)


def reset(args: argparse.Namespace) -> None:
    """Recreate a catalog namespace with the five empty star schema tables."""
    reset_namespace(_create_session(args), args.namespace, args.location)


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tunemart", description="Load and analyse a star of song plays."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    load_parser = add_command("load", load, "songs", "logs", "warehouse")
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse the load if any record is faulty"
    )
    load_parser.add_argument(
        "--namespace",
        help="also copy the star into this catalog namespace, replacing it",
    )
    merge_parser = add_command("merge", merge, "songs", "logs", "warehouse")
    merge_parser.add_argument(
        "--delivery", help="a name for this delivery, so that it cannot be merged twice"
    )
    add_command("ingest", ingest, "songs", "logs", "warehouse")

    follow_parser = add_command("follow", follow, "inbox", "warehouse")
    tables = [
        "log_staging",
        loads.STREAMED_SONGS,
        loads.STREAMED_USERS,
        loads.STREAMED_FACTS,
        *summaries.SUMMARIES,
    ]
    follow_parser.add_argument(
        "--table",
        required=True,
        choices=tables,
        help="log_staging reads JSON, the others Parquet",
    )
    follow_parser.add_argument(
        "--catalogue",
        help="the data folder with song_records; by default the warehouse",
    )
    for subparser in (load_parser, merge_parser, follow_parser):
        subparser.add_argument(
            "--zone",
            default="UTC",
            help="the zone in whose wall-clock time raw logs are staged",
        )

    add_command("jobs", list_jobs)
    run_parser = add_command("run", run_job, "job", "data_dir")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    for subparser in (
        run_parser,
        add_command("sql", query, "warehouse", "statement"),
        add_command("files", list_files, "root"),
    ):
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )

    add_command("compact", compact, "warehouse", "table")
    add_command("unused", list_unused, "warehouse")
    add_command("reset", reset, "namespace").add_argument(
        "--location", help="where the tables' files will lie"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tunemart").setLevel(logging.INFO)
    args.action(args)
