"""Run the jobs and queries on mail-delivery scores."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailgauge.jobs import landing
from mailgauge.jobs.analysis import run_analysis
from mailgauge.jobs.downloads import plan_downloads
from mailgauge.jobs.incremental import (
    ZIP_LIST_FILE,
    SummaryStore,
    UnweightedSummaryStore,
    load_store_flags,
)
from mailgauge.jobs.joined_table import JoinedTable
from mailgauge.jobs.raw_delivery import summarise_raw_files
from mailgauge.jobs.refresh import load_dashboard, refresh, write_panels
from mailgauge.jobs.zip_table import ZipTable
from mailgauge.operators.classification import build_flag_lookup
from mailgauge.operators.cleaning import CleaningRules
from mailgauge.operators.dashboard import DEFAULT_DISTRICTS, DISTRICT_COUNTS
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.summaries import ALL_SUMMARIES, MAIN_SUMMARIES
from mailgauge.plans.catalog import discover_queries
from mailgauge.session import create_session
from mailgauge.sources.csv_files import write_csv_folder
from mailgauge.sources.deliveries import FolderExtractSource
from mailgauge.sources.extract_files import DEFAULT_HEADER, stream_extracts
from mailgauge.sources.tables import replace_table
from mailgauge.sources.zip_list import read_zip_list
from mailgauge.streaming import aggregates, rows, watchlist
from mailgauge.streaming.raw_files import RawFileStream
from mailgauge.streaming.runner import Schedule, run_chained_queries, await_termination

Arguments = argparse.Namespace
STREAMS = ("summaries", "joined", "distinct", "weekly", "watchlist")


def _build_cleaning_rules(args: Arguments) -> CleaningRules:
    return CleaningRules(args.max_margin, args.skip_nan)


def _read_inventory(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return spark.read.parquet(args.inventory) if args.inventory else None


def _build_extract_source(spark: SparkSession, args: Arguments) -> FolderExtractSource:
    return FolderExtractSource(
        spark, args.store, _read_inventory(spark, args), args.quarantine
    )


def _load_zip_flags(spark: SparkSession, args: Arguments) -> Lookup:
    return (
        ZipTable(spark, args.zip_table).flags()
        if args.zip_table
        else load_store_flags(spark, args.store, args.zip_list)
    )


def _build_summary_store(spark: SparkSession, args: Arguments) -> SummaryStore:
    return SummaryStore(
        spark, args.store, ALL_SUMMARIES, _build_cleaning_rules(args), args.retractable
    )


def _cmd_analyse(spark: SparkSession, args: Arguments) -> None:
    """Read all extracts, write the joined rows and show the three reports."""
    read_options = {
        "listing": _read_inventory(spark, args),
        "quarantine": args.quarantine,
    }
    run_analysis(
        spark,
        args.extracts,
        args.zip_list,
        args.output,
        _build_cleaning_rules(args),
        **read_options,
    )


def _cmd_update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally merge a store's new files into its summaries."""
    unweighted_store = UnweightedSummaryStore(
        spark, args.store, MAIN_SUMMARIES, _build_cleaning_rules(args)
    )
    store = unweighted_store if args.unweighted else _build_summary_store(spark, args)
    store.update(_build_extract_source(spark, args), _load_zip_flags(spark, args))


def _cmd_rebuild(spark: SparkSession, args: Arguments) -> None:
    """Reprocess a store's logged files, to migrate it or to apply a different ZIP list or cleaning rules."""
    archive_path = _build_summary_store(spark, args).rebuild(
        _build_extract_source(spark, args), _load_zip_flags(spark, args)
    )
    print(
        f"The earlier summaries and log, and the list of missing files, are in {archive_path}"
    )


def _cmd_retract(spark: SparkSession, args: Arguments) -> None:
    """Retract deleted files from the summaries of a retractable store."""
    store = SummaryStore(
        spark, args.store, ALL_SUMMARIES, _build_cleaning_rules(args), retractable=True
    )
    store.retract(
        FolderExtractSource(spark, args.store, _read_inventory(spark, args)).files()
    )


def _cmd_refresh(spark: SparkSession, args: Arguments) -> None:
    """Update a store, write the dashboard data, and show the headline metrics before and after."""
    refresh(
        _build_summary_store(spark, args),
        _build_extract_source(spark, args),
        _load_zip_flags(spark, args),
    ).show(truncate=False)


def _cmd_append(spark: SparkSession, args: Arguments) -> None:
    """Append a store's new files to a versioned joined table partitioned by week."""
    table = JoinedTable(spark, args.table, _build_cleaning_rules(args))
    table.add_new_files(
        _build_extract_source(spark, args), _load_zip_flags(spark, args)
    )
    print(f"The table is at version {table.snapshots.version()}")


def _cmd_relabel(spark: SparkSession, args: Arguments) -> None:
    """Relabel a joined table using another ZIP list, and show how much mail is reclassified."""
    flags = build_flag_lookup(read_zip_list(spark, args.zip_list))
    JoinedTable(spark, args.table).relabel(flags, f"{args.table}/results").show(
        truncate=False
    )


def _cmd_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of a joined table."""
    JoinedTable(spark, args.table).compact()


def _cmd_restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a joined table to an earlier version."""
    print(
        f"The table is at version {JoinedTable(spark, args.table).restore(args.version)}"
    )


def _cmd_panels(spark: SparkSession, args: Arguments) -> None:
    """Write the data for every dashboard panel from a folder of summaries."""
    write_panels(load_dashboard(spark, args.results), args.output, args.districts)


def _cmd_worklist(spark: SparkSession, args: Arguments) -> None:
    """Write the ordered list of pending downloads as CSV."""
    write_csv_folder(
        plan_downloads(spark, args.index, args.tracker).files.orderBy("position"),
        args.output,
    )


def _cmd_raw(spark: SparkSession, args: Arguments) -> None:
    """Summarise raw files with differing headers, and quarantine malformed lines."""
    summarise_raw_files(
        spark,
        args.folder,
        build_flag_lookup(read_zip_list(spark, args.zip_list)),
        args.output,
        _build_cleaning_rules(args),
    )


def _cmd_zips(spark: SparkSession, args: Arguments) -> None:
    """Merge a version of the ZIP list into the classification table."""
    ZipTable(spark, args.table).merge(read_zip_list(spark, args.zip_list)).groupBy(
        "action"
    ).count().show()


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates an output as extracts arrive in a folder."""
    flags = build_flag_lookup(read_zip_list(spark, args.zip_list))
    schedule = Schedule(args.every)
    start_functions = {
        "summaries": partial(
            aggregates.start_summaries, flags=flags, kinds=ALL_SUMMARIES
        ),
        "joined": partial(rows.start_joined_rows, flags=flags),
        "distinct": rows.start_distinct_rows,
        "weekly": partial(aggregates.start_weekly_rates, flags=flags),
        "watchlist": partial(watchlist.start_watchlist, flags=flags),
    }
    start_query = partial(
        start_functions[args.kind],
        output=args.output,
        schedule=schedule,
        rules=_build_cleaning_rules(args),
    )
    if not args.quarantine:
        await_termination(
            spark,
            start_query(stream_extracts(spark, args.extracts, header=args.header)),
        )
        return
    # The raw file stream writes the summaries and joined rows itself. Other kinds consume those rows downstream.
    has_downstream = args.kind not in ("summaries", "joined")
    parsed_path = f"{args.output}/parsed" if has_downstream else args.output
    raw_stream = RawFileStream(
        spark, parsed_path, args.quarantine, _build_cleaning_rules(args), ALL_SUMMARIES
    )
    query_chain = [partial(raw_stream.start, args.extracts, flags, schedule)]
    if has_downstream:
        query_chain.append(lambda: start_query(raw_stream.kept_rows()))
    run_chained_queries(spark, query_chain, schedule)


def _cmd_land(spark: SparkSession, args: Arguments) -> None:
    """Convert a store's files to the Parquet tables that the named queries read."""
    source_paths = {
        name: getattr(args, name) for name in landing.READERS if getattr(args, name)
    }
    landing.land_tables(
        spark,
        args.store,
        args.tables,
        args.quarantine,
        _read_inventory(spark, args),
        **source_paths,
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of tables, and show its first rows or save the full result."""
    query_kwargs = {"output": args.output} if args.output else {}
    result_df = discover_queries()[args.name](spark, args.tables, **query_kwargs)
    if args.save:
        replace_table(result_df, args.save)
    else:
        result_df.show(truncate=False)


def _add_inventory_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--inventory",
        help="a Parquet table of each object_name; the folder is then not walked",
    )
    return parser


def _add_quarantine_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--quarantine",
        help="read each file by its own header and keep broken lines in this folder",
    )
    return parser


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    zip_group = _add_quarantine_option(
        _add_inventory_option(parser)
    ).add_mutually_exclusive_group()
    zip_group.add_argument("--zip-list", help=f"default: {ZIP_LIST_FILE} in the store")
    zip_group.add_argument(
        "--zip-table",
        help="take the flags from the table that the command 'zips' keeps",
    )


def _add_update_options(
    parser: argparse.ArgumentParser, unweighted: bool = False
) -> None:
    _add_store_options(parser)
    merge_group = parser.add_mutually_exclusive_group()
    merge_group.add_argument(
        "--retractable",
        action="store_true",
        help="keep totals per file, to allow withdrawals",
    )
    if unweighted:
        merge_group.add_argument(
            "--unweighted",
            action="store_true",
            help="merge by the mean of old and new averages",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *path_args: str, with_cleaning: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if with_cleaning:
            subparser.add_argument(
                "--max-margin",
                type=float,
                default=CleaningRules.max_margin,
                help="default: %(default)s",
            )
            subparser.add_argument(
                "--skip-nan", action="store_true", help="treat NaN as a missing value"
            )
        return subparser

    analyse_parser = add_command(
        "analyse", _cmd_analyse, "extracts", "zip_list", "output", with_cleaning=True
    )
    _add_quarantine_option(_add_inventory_option(analyse_parser))
    _add_update_options(
        add_command("update", _cmd_update, "store", with_cleaning=True), unweighted=True
    )
    _add_update_options(
        add_command("refresh", _cmd_refresh, "store", with_cleaning=True)
    )
    _add_update_options(
        add_command("rebuild", _cmd_rebuild, "store", with_cleaning=True)
    )
    _add_inventory_option(
        add_command("retract", _cmd_retract, "store", with_cleaning=True)
    )
    _add_store_options(
        add_command("append", _cmd_append, "store", "table", with_cleaning=True)
    )
    add_command("relabel", _cmd_relabel, "table", "zip_list")
    add_command("compact", _cmd_compact, "table")
    add_command("restore", _cmd_restore, "table").add_argument("version", type=int)
    panels_parser = add_command("panels", _cmd_panels, "results", "output")
    panels_parser.add_argument(
        "--districts",
        type=int,
        choices=DISTRICT_COUNTS,
        default=DEFAULT_DISTRICTS,
        metavar="5..20",
    )
    add_command("worklist", _cmd_worklist, "index", "tracker", "output")
    add_command("raw", _cmd_raw, "folder", "zip_list", "output", with_cleaning=True)
    add_command("zips", _cmd_zips, "zip_list", "table")

    stream_parser = _add_quarantine_option(
        add_command(
            "stream", _cmd_stream, "extracts", "zip_list", "output", with_cleaning=True
        )
    )
    stream_parser.add_argument(
        "--kind", choices=STREAMS, default="summaries", help="default: %(default)s"
    )
    stream_parser.add_argument(
        "--header",
        default=DEFAULT_HEADER,
        help="the header line of the files; default: %(default)s",
    )
    stream_parser.add_argument(
        "--every", help="an interval such as '5 minutes'; default: catch up and stop"
    )

    land_parser = _add_quarantine_option(
        add_command("land", _cmd_land, "store", "tables")
    )
    land_parser.add_argument(
        "--inventory",
        help="a Parquet table of each object_name, size_bytes and updated_at",
    )
    for table in landing.READERS:
        land_parser.add_argument(
            f"--{table.replace('_', '-')}",
            metavar="PATH",
            help=f"the files of the table {table}",
        )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="see the command 'list'",
    )
    query_parser.add_argument("tables")
    query_parser.add_argument(
        "--output", help="where a query that stores something keeps it"
    )
    query_parser.add_argument(
        "--save", help="a folder to replace by the result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    queries = discover_queries()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in queries.items()))
        return
    if (
        args.command == "query"
        and args.output
        and "output" not in inspect.signature(queries[args.name]).parameters
    ):
        parser.error(f"{args.name} stores nothing; use --save for its result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mailgauge").setLevel(logging.INFO)
    args.run(create_session(), args)
