"""Text line streaming jobs, run against the per-port lines in ``stream_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions import parsing
from trisketch.functions.numeric import sums
from trisketch.jobs.upserts import HistogramTable, split_loads
from trisketch.operators.combine import union_by_name
from trisketch.plans.standard import (
    BUCKET_PAIRS,
    ITEM_RANGE,
    SIGN_PAIRS,
    SKETCH,
    TOP_ITEMS,
)
from trisketch.sources.tables import read_table, stream_table
from trisketch.streaming.line_stats import Backlog, LineStats
from trisketch.streaming.lines import (
    BATCH_KEYS,
    BatchRangePartitioning,
    BatchWindows,
    ingest_lines,
    log_batch_sizes,
)
from trisketch.streaming.report import (
    DEFAULT_BUDGET,
    ReportSettings,
    report_backlog,
    report_progress,
)
from trisketch.workspace import resolve_output_folder


def parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line as an integer item in batch mode, dropping malformed lines."""
    return parsing.parse_items(read_table(spark, data_dir, "stream_lines"))


def stream_line_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the stream into a typed item table, quarantining malformed lines."""
    return ingest_lines(
        stream_table(spark, data_dir, "stream_lines"),
        resolve_output_folder(spark, output_dir),
    ).read("items")


def batch_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the size of each non-empty batch and the running line count for its port."""
    return log_batch_sizes(
        stream_table(spark, data_dir, "stream_lines"),
        resolve_output_folder(spark, output_dir),
    )


def stream_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: int = DEFAULT_BUDGET,
) -> DataFrame:
    """Report each port's counts, exact and estimated second moment and top-item error, up to ``budget`` lines."""
    return report_backlog(
        _read_backlog(spark, data_dir),
        _settings(budget),
        resolve_output_folder(spark, output_dir),
    ).summary()


def stream_top_items_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: int = DEFAULT_BUDGET,
) -> DataFrame:
    """Report each port's most frequent items with their exact and estimated frequencies, up to ``budget`` lines."""
    return report_backlog(
        _read_backlog(spark, data_dir),
        _settings(budget),
        resolve_output_folder(spark, output_dir),
    ).top_items()


def stream_progress_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each batch's size and its port's cumulative exact and estimated metrics while the stream runs."""
    lines = stream_table(spark, data_dir, "stream_lines")
    return report_progress(
        lines, _settings(), resolve_output_folder(spark, output_dir)
    ).read("progress")


def stream_stop_at_budget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each port's statistics up to and including the batch that reaches its budget (60% of its lines)."""
    backlog = _read_backlog(spark, data_dir)
    budgets = backlog.table.groupBy("port").agg(
        F.expr("(3 * count(*) + 4) DIV 5 AS budget")
    )
    stats = _create_line_stats(
        spark, resolve_output_folder(spark, output_dir)
    ).catch_up_to_budget(backlog, budgets)
    return stats.moments().drop("f2_norm", "f2_est_norm")


def stream_report_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the job halfway, restart it, and return each port's totals and per-row sketch moments."""
    output_path = resolve_output_folder(spark, output_dir)
    _create_line_stats(spark, output_path).follow_in_stretches(
        _read_backlog(spark, data_dir), stretches=2, stop_after=1
    )
    resumed = _create_line_stats(spark, output_path)
    resumed.follow_in_stretches(_read_backlog(spark, data_dir), stretches=2)
    metric_columns = [
        "total_items",
        "range_items",
        "distinct_items",
        "f2",
        "row_moment",
    ]
    return (
        resumed.overall().moments_by_row().select("port", "sketch_row", *metric_columns)
    )


def stream_state_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the per-batch contents of the counts, histogram and sketch state tables used by downstream reports."""
    stats = _create_line_stats(spark, resolve_output_folder(spark, output_dir))
    stats.follow(stream_table(spark, data_dir, "stream_lines"))
    return stats.batch_contents()


def stream_recent_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 8
) -> DataFrame:
    """Report each port's frequencies over the latest ``batches`` batches, using partition pruning on the state tables."""
    output_path = resolve_output_folder(spark, output_dir)
    stats = LineStats(
        spark, output_path, SKETCH, ITEM_RANGE, stretches=BatchRangePartitioning(8)
    )
    stats.follow(stream_table(spark, data_dir, "stream_lines"))
    return LineStats.open(spark, output_path).latest(batches).summary(TOP_ITEMS)


def stream_window_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: BatchWindows = BatchWindows(8, every=4),
) -> DataFrame:
    """Report each port's frequencies per sliding window (default: 8 batches, slide 4) to track skew and error drift."""
    stats = _create_line_stats(spark, resolve_output_folder(spark, output_dir))
    stats.follow(stream_table(spark, data_dir, "stream_lines"))
    return stats.in_windows(windows).summary(TOP_ITEMS)


def stream_state_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact all but each port's last four batches into a single batch and return the histogram table."""
    stats = _create_line_stats(spark, resolve_output_folder(spark, output_dir))
    stats.add(read_table(spark, data_dir, "stream_lines"), load="stream_lines")
    stats.compact(keep=4)
    return stats.store.read("histogram")


def histogram_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the lines into the ``stream_items`` histogram in loads of whole batches and return old and new counts."""
    table = HistogramTable(spark, resolve_output_folder(spark, output_dir))
    old_histogram = table.start_with(
        read_table(spark, data_dir, "stream_items")
    ).withColumnRenamed("freq", "old_freq")
    for lines in split_loads(
        read_table(spark, data_dir, "stream_lines"), F.col("batch_no"), loads
    ).values():
        table.add_batches(parsing.parse_items(lines), BATCH_KEYS)
    outcome_expr = "CASE old_freq WHEN 0 THEN 'inserted' WHEN freq THEN 'unchanged' ELSE 'updated' END AS outcome"
    comparison = (
        union_by_name([old_histogram, table.read()])
        .groupBy("item")
        .agg(*sums("old_freq", "freq"))
    )
    return comparison.selectExpr(
        "item", "old_freq", "freq - old_freq AS added", "freq", outcome_expr
    )


def _settings(budget: int = DEFAULT_BUDGET) -> ReportSettings:
    report_args = (SKETCH.depth, SKETCH.width, ITEM_RANGE.lo, ITEM_RANGE.hi, TOP_ITEMS)
    return ReportSettings(
        *report_args, bucket_pairs=BUCKET_PAIRS, sign_pairs=SIGN_PAIRS, budget=budget
    )


def _read_backlog(spark: SparkSession, data_dir: str) -> Backlog:
    return Backlog(
        read_table(spark, data_dir, "stream_lines"),
        stream_table(spark, data_dir, "stream_lines"),
    )


def _create_line_stats(spark: SparkSession, output_path: str) -> LineStats:
    return LineStats(spark, output_path, SKETCH, ITEM_RANGE)
