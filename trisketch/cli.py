"""Command-line interface: ``python -m trisketch <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.hashing import DEFAULT_PRIME
from trisketch.jobs.triangle_costs import compare_triangle_costs
from trisketch.jobs.triangle_files import (
    CountMode,
    compare_estimators_in_files,
    count_triangles_in_files,
    ingest_edge_files,
)
from trisketch.plans import catalog
from trisketch.session import build_session
from trisketch.sources.edge_files import read_edges
from trisketch.sources.streams import read_socket_stream, read_text_stream
from trisketch.streaming.line_stats import LineStats
from trisketch.streaming.lines import MIN_BATCH_NO, MAX_BATCH_NO, BatchWindows
from trisketch.streaming.report import (
    DEFAULT_BUDGET,
    LIVE_INTERVAL,
    ReportSettings,
    report_progress,
    report_stream,
)
from trisketch.streaming.runner import TriggerPolicy
from trisketch.workspace import resolve_output_folder

Reports = Iterator[tuple[str, DataFrame]]
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its reports, or write them to ``--output``."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trisketch").setLevel(logging.INFO)
    try:
        for name, report_df in options.run(build_session(), options):
            if options.output:
                report_df.write.parquet(f"{options.output}/{name}")
            else:
                print(name)
                report_df.show(
                    options.rows
                    or (
                        report_df.count() if name == "top_items" else _MAX_DISPLAY_ROWS
                    ),
                    truncate=False,
                )
    except ValueError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trisketch", description="Triangle counts and stream statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], Reports]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output",
            help="write each report whole, as Parquet, below this new folder",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            help=f"the rows to print otherwise: {_MAX_DISPLAY_ROWS}, but all top items",
        )
        return subparser

    triangles_parser = add_command("triangles", _triangles)
    estimators_parser = add_command("estimators", _run_estimators)
    ingest_parser = add_command("ingest", _run_ingest)
    stream_parser = add_command("stream", _run_stream)
    progress_parser = add_command("progress", _progress)
    triangles_parser.add_argument(
        "--mode",
        type=int,
        choices=list(map(int, CountMode)),
        default=1,
        help="0 estimates, 1 counts",
    )
    for command_parser in (triangles_parser, estimators_parser, ingest_parser):
        command_parser.add_argument(
            "path",
            help="an edge file, a folder of them, or a folder with one folder per data set",
        )
    costs_parser = add_command("costs", _costs)
    costs_parser.add_argument(
        "path", help="an edge file, or a folder of files that make up one graph"
    )
    for command_parser in (triangles_parser, estimators_parser, costs_parser):
        command_parser.add_argument(
            "--colors", type=int, default=4, help="more colors keep fewer edges"
        )
        command_parser.add_argument(
            "--runs",
            type=int,
            default=5,
            help="how many estimates to take the median of",
        )
        command_parser.add_argument(
            "--hash",
            type=_parse_int_pair,
            action="append",
            metavar="A,B",
            help="a run's hash",
        )
    for command_parser in (
        triangles_parser,
        estimators_parser,
        costs_parser,
        stream_parser,
        progress_parser,
    ):
        command_parser.add_argument(
            "--seed",
            type=int,
            default=0,
            help="from which hashes are drawn unless they are given",
        )
        command_parser.add_argument(
            "--prime", type=int, default=DEFAULT_PRIME, help="the modulus of the hashes"
        )
    for command_parser in (ingest_parser, stream_parser, progress_parser):
        command_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a malformed line, do not quarantine it",
        )
    ingest_parser.add_argument(
        "destination", help="the folder for the edge table and the quarantine"
    )
    _add_stream_arguments(stream_parser)
    _add_stream_arguments(progress_parser)
    stream_parser.add_argument(
        "--budget",
        type=int,
        default=DEFAULT_BUDGET,
        help="stop with the batch that reaches this",
    )
    report_parser = add_command("report", _run_report)
    expire_parser = add_command("expire", _run_expire)
    for command_parser in (report_parser, expire_parser):
        command_parser.add_argument(
            "state", help="the folder in which a stream keeps its state"
        )
    expire_parser.add_argument(
        "--before", type=int, required=True, help="the first batch to keep"
    )
    report_parser.add_argument(
        "--window",
        type=int,
        metavar="BATCHES",
        help="report on each window of so many batches",
    )
    report_parser.add_argument(
        "--every",
        type=int,
        metavar="BATCHES",
        help="how far apart windows begin, if they overlap",
    )
    report_parser.add_argument(
        "--first", type=int, default=MIN_BATCH_NO, help="the first batch to report on"
    )
    report_parser.add_argument(
        "--last", type=int, default=MAX_BATCH_NO, help="the last batch to report on"
    )
    report_parser.add_argument(
        "--port", type=int, action="append", help="a port to report on, instead of all"
    )
    report_parser.add_argument(
        "--top",
        type=int,
        default=10,
        metavar="K",
        help="how many of the most frequent items to list",
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--state", help="where a query that saves tables keeps them"
    )
    return parser


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--socket",
        metavar="HOST:PORT",
        help="read a live text socket in one-second batches",
    )
    source_group.add_argument(
        "--files", help="read a folder of text files, oldest first"
    )
    parser.add_argument(
        "--wait", action="store_true", help="keep looking for new files"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="how many files make one batch"
    )
    parser.add_argument("--depth", type=int, default=5, help="rows of the sketch")
    parser.add_argument("--width", type=int, default=512, help="buckets in a row")
    parser.add_argument(
        "--lo", type=int, required=True, help="the smallest item to count"
    )
    parser.add_argument(
        "--hi", type=int, required=True, help="the largest item to count"
    )
    parser.add_argument(
        "--top",
        type=int,
        default=10,
        metavar="K",
        help="how many of the most frequent items to list",
    )
    parser.add_argument(
        "--bucket-hash",
        type=_parse_int_pair,
        action="append",
        metavar="A,B",
        help="a row's bucket hash",
    )
    parser.add_argument(
        "--sign-hash",
        type=_parse_int_pair,
        action="append",
        metavar="A,B",
        help="a row's sign hash",
    )
    parser.add_argument(
        "--state",
        help="where to keep the state; name it again to resume a stream of files",
    )


def _parse_int_pair(text: str) -> tuple[int, int]:
    a, b = text.split(",")
    return int(a), int(b)


def _triangles(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Count or estimate the triangles in edge files."""
    yield "triangles", count_triangles_in_files(
        spark, options.path, options.mode, **_get_coloring_options(options)
    )


def _run_estimators(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Estimate the triangles in edge files both by vertex coloring and by edge partitioning."""
    yield "estimators", compare_estimators_in_files(
        spark, options.path, **_get_coloring_options(options)
    )


def _costs(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Benchmark the exact count and both estimators on one graph."""
    yield "costs", compare_triangle_costs(
        read_edges(spark, options.path), **_get_coloring_options(options)
    )


def _get_coloring_options(options: argparse.Namespace) -> dict[str, object]:
    numeric_options = {
        name: getattr(options, name) for name in ("colors", "runs", "seed", "prime")
    }
    return {**numeric_options, "hash_pairs": options.hash}


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Load edge files into a typed table and quarantine malformed lines."""
    table_store = ingest_edge_files(
        spark, options.path, options.destination, options.strict
    )
    yield "loaded", table_store.read("edges").groupBy("dataset").count()
    yield "quarantined", table_store.read("quarantine").groupBy(
        "dataset", "reason"
    ).count()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Consume an integer stream up to an item budget, then compare count sketch estimates with exact statistics."""
    settings = _build_report_settings(options, options.budget)
    lines_df, port, trigger_interval = _open_line_source(spark, options)
    report = report_stream(
        lines_df,
        [port],
        settings,
        resolve_output_folder(spark, options.state),
        trigger_interval,
    )
    yield "batches", report.state.batch_sizes().orderBy("batch_no")
    yield "top_items", report.top_items().orderBy("freq_rank", "item")
    summary_df = report.summary()
    yield "summary", summary_df.select(
        "port", *settings.as_columns(), *summary_df.columns[1:]
    )


def _progress(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Consume an integer stream with no item budget, publishing exact and estimated statistics after each batch."""
    lines_df, _, trigger_interval = _open_line_source(spark, options)
    table_store = report_progress(
        lines_df,
        _build_report_settings(options),
        resolve_output_folder(spark, options.state),
        TriggerPolicy(trigger_interval),
    )
    yield "progress", table_store.read("progress").orderBy("batch_no")
    yield "summary", table_store.read("summary")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Compare sketch estimates with exact statistics for a range of batches in a stream's saved state."""
    stats = LineStats.open(spark, options.state)
    filters = (options.first, options.last, options.port)
    if options.window is not None:
        selected_stats = stats.in_windows(
            BatchWindows(options.window, options.every or options.window), *filters
        )
    elif options.every is not None:
        raise ValueError("--every needs --window")
    else:
        selected_stats = stats.between(*filters)
    yield "top_items", selected_stats.top_items(options.top).orderBy(
        *selected_stats.sketch.keys, "freq_rank", "item"
    )
    yield "summary", selected_stats.summary(options.top).orderBy(
        *selected_stats.sketch.keys
    )


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Delete old batches from a stopped stream's state and list the remaining batches."""
    stats = LineStats.open(spark, options.state)
    stats.expire(options.before)
    yield "batches", stats.batch_sizes().orderBy("port", "batch_no")


def _open_line_source(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, int, str | None]:
    """Return the streaming DataFrame of lines, its port label and the trigger interval."""
    if options.socket:
        host, _, port = options.socket.rpartition(":")
        return read_socket_stream(spark, host, int(port)), int(port), LIVE_INTERVAL
    lines_df = read_text_stream(
        spark, options.files, port=0, files_per_batch=options.files_per_batch
    )
    return lines_df, 0, LIVE_INTERVAL if options.wait else None


def _build_report_settings(
    options: argparse.Namespace, budget: int = DEFAULT_BUDGET
) -> ReportSettings:
    return ReportSettings(
        options.depth,
        options.width,
        options.lo,
        options.hi,
        options.top,
        bucket_pairs=options.bucket_hash,
        sign_pairs=options.sign_hash,
        seed=options.seed,
        prime=options.prime,
        budget=budget,
        strict=options.strict,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Run a predefined query on a directory of tables."""
    query = catalog()[options.name]
    output_kwargs = (
        {"output_dir": options.state}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    yield options.name, query(spark, options.data_dir, **output_kwargs)
