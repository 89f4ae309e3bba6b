"""Tests for the stream report: item budgets, stopping, resuming, strict mode and compaction."""

import logging
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    append_to_table,
    create_df,
    collect_sorted,
)
from trisketch.cli import main
from trisketch.operators.frequency.histogram import ItemRange
from trisketch.plans.line_streams import stream_report_job, stream_top_items_job
from trisketch.plans.standard import BUCKET_PAIRS, ITEM_RANGE, SIGN_PAIRS, SKETCH
from trisketch.sources.location import Location
from trisketch.sources.streams import (
    read_parquet_stream,
    read_socket_stream,
    read_text_stream,
)
from trisketch.sources.table_store import SettingsMismatchError, TableStore
from trisketch.streaming.line_stats import Backlog, LineStats
from trisketch.streaming.lines import ingest_lines
from trisketch.streaming.report import LIVE_INTERVAL, ReportSettings, report_stream

LINES_SCHEMA = "port INT, batch_no BIGINT, line_text STRING"
SMALL_SETTINGS = {
    "depth": 3,
    "width": 4,
    "lo": 1,
    "hi": 5,
    "k": 2,
    "bucket_pairs": BUCKET_PAIRS,
    "sign_pairs": SIGN_PAIRS,
}


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory with the stream 1 1 1 1 2 2 3 3 4 5 0 6 split across three text files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, digits in enumerate(["1111", "2233", "4506"]):
        path = input_dir / f"{index}.txt"
        path.write_text("\n".join(digits))
        os.utime(path, (1_700_000_000 + index,) * 2)
    return input_dir


def test_live_stream_stops_after_batch_that_reaches_budget(spark, inbox, tmp_path):
    lines_df = read_text_stream(spark, str(inbox), port=9, files_per_batch=1)
    report = report_stream(
        lines_df,
        [9],
        ReportSettings(**SMALL_SETTINGS, budget=5),
        tmp_path / "state",
        LIVE_INTERVAL,
    )
    assert not spark.streams.active
    assert_rows_equal(report.state.batch_sizes(), [(9, 0, 4, 4), (9, 1, 4, 8)])
    assert_rows_equal(
        report.top_items().select("item", "freq_rank", "freq"),
        [(1, 1, 4), (2, 2, 2), (3, 2, 2)],
    )


def test_cli_writes_summary_for_small_stream(spark, inbox, tmp_path):
    hash_args = [f"--bucket-hash={a},{b}" for a, b in BUCKET_PAIRS] + [
        f"--sign-hash={a},{b}" for a, b in SIGN_PAIRS
    ]
    size_args = ["--depth=3", "--width=4", "--lo=1", "--hi=5", "--top=2"]
    main(
        [
            "stream",
            f"--files={inbox}",
            f"--output={tmp_path}/out",
            *size_args,
            *hash_args,
        ]
    )
    expected_metrics = (12, 10, 5, 0.26, 0.34, (1 / 4 + 0 + 1) / 3)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/summary"),
        [(0, 3, 4, 1, 5, 2, *expected_metrics)],
    )


def test_socket_and_text_streams_have_same_schema(spark, inbox):
    assert (
        read_socket_stream(spark, "example.invalid", 9).schema
        == read_text_stream(spark, str(inbox), 9).schema
    )


def test_budget_includes_entire_split_batch_and_excludes_later_batches(spark, tmp_path):
    for rows in (
        [(1, 0, "7"), (1, 0, "x"), (2, 0, "7")],
        [(1, 0, "8"), (1, 1, "9"), (3, 1, "9")],
        [(1, 2, "9")],
    ):
        append_parquet_file(tmp_path / "in", rows, LINES_SCHEMA)
    stats = LineStats(spark, tmp_path / "state", SKETCH, ITEM_RANGE)
    counts = stats.follow_to_budget(
        read_parquet_stream(spark, str(tmp_path / "in"), LINES_SCHEMA, 1), {1: 2, 2: 1}
    )
    assert_rows_equal(counts.totals, [(1, 2, 0, 3, 2), (2, 1, 0, 1, 1)])
    assert_rows_equal(counts.freqs, [(1, 7, 1), (1, 8, 1), (2, 7, 1)])
    assert stats.batch_sizes().filter("batch_no = 2").isEmpty()
    assert stats.store.read("quarantine").collect() == [(1, 0, "x", "not_integer")]


def test_stopped_backlog_processes_earliest_batches_and_resumes(spark, tmp_path):
    append_parquet_file(
        tmp_path / "in", [(1, n, str(n + 1)) for n in reversed(range(80))], LINES_SCHEMA
    )

    def process_backlog(stop_after=None):
        backlog = Backlog(
            spark.read.parquet(str(tmp_path / "in")),
            read_parquet_stream(spark, str(tmp_path / "in"), LINES_SCHEMA),
        )
        stats = LineStats(spark, tmp_path / "state", SKETCH, ITEM_RANGE)
        stats.follow_in_stretches(backlog, 2, stop_after)
        return sorted(stats.batch_sizes().select("batch_no", "batch_size").collect())

    assert process_backlog(stop_after=1) == [(n, 1) for n in range(40)]
    append_parquet_file(
        tmp_path / "in", [(1, n, "7") for n in range(80, 90)], LINES_SCHEMA
    )
    assert process_backlog() == [(n, 1) for n in range(90)]
    for spec, item_range in (
        (replace(SKETCH, width=64), ITEM_RANGE),
        (SKETCH, ItemRange(1, 5)),
    ):
        with pytest.raises(SettingsMismatchError):
            LineStats(spark, tmp_path / "state", spec, item_range)


def test_empty_stream_returns_empty_report(spark, tmp_path):
    (tmp_path / "in").mkdir()
    report = report_stream(
        read_text_stream(spark, str(tmp_path / "in")),
        [0],
        ReportSettings(**SMALL_SETTINGS),
        tmp_path / "state",
    )
    assert report.summary().isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        lambda lines_df, path: report_stream(
            lines_df, [0], ReportSettings(**SMALL_SETTINGS, strict=True), path
        ),
        lambda lines_df, path: ingest_lines(lines_df, path, strict=True),
    ],
    ids=["report", "ingest"],
)
def test_strict_mode_fails_on_malformed_line_without_committing_batch(
    spark, inbox, tmp_path, job
):
    (inbox / "3.txt").write_text("seven\n")
    with pytest.raises(StreamingQueryException, match="seven"):
        job(read_text_stream(spark, str(inbox)), tmp_path / "state")
    assert not TableStore(spark, tmp_path / "state").snapshot().has_table("quarantine")


@pytest.mark.parametrize(
    "change",
    [
        {"depth": 0},
        {"width": 0},
        {"k": 0},
        {"lo": 6},
        {"depth": 6},
        {"sign_pairs": None},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        ReportSettings(**{**SMALL_SETTINGS, **change})


def test_compaction_preserves_totals_when_interrupted(spark, tmp_path, monkeypatch):
    stats = LineStats(spark, tmp_path, SKETCH, ITEM_RANGE)
    lines_df = create_df(
        spark,
        [(1, 0, "7"), (1, 1, "7"), (1, 2, "x"), (1, 5, "8"), (1, 6, ""), (2, 0, "7")],
        LINES_SCHEMA,
    )
    stats.add(lines_df, "backlog")
    stats.add(lines_df, "backlog")
    histogram_before = collect_sorted(stats.store.read("histogram"))
    cells_before = collect_sorted(stats.overall().sketch.cells.drop("sketches"))

    def simulate_crash(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_text", simulate_crash)
        stats.compact(keep=2)
    assert_rows_equal(stats.store.read("histogram"), histogram_before)
    for _ in range(2):
        stats.compact(keep=2)
        assert_rows_equal(
            stats.store.read("histogram"), [(1, 2, 7, 2), (1, 5, 8, 1), (2, 0, 7, 1)]
        )
    assert_rows_equal(stats.overall().totals, [(1, 5, 3), (2, 1, 1)])
    assert_rows_equal(stats.overall().sketch.cells.drop("sketches"), cells_before)


@pytest.mark.parametrize(
    ("budget", "batches"),
    [(3, (1, 3)), (9, (3, 6)), (99, (6, 6))],
    ids=["all", "some", "none"],
)
def test_backlog_is_processed_up_to_budget_per_port(spark, tmp_path, budget, batches):
    lines = [
        (port, batch, batch + 1)
        for batch in reversed(range(6))
        for port in (0, 0, 0, 0, 1)
    ]
    append_to_table(
        tmp_path,
        "stream_lines",
        [(n, *line[:2], str(line[2])) for n, line in enumerate(lines)],
    )
    expected_counts = Counter(line for line in lines if line[1] < batches[line[0]])
    summary_df = stream_report_job(
        spark, str(tmp_path), str(tmp_path / "state"), budget
    )
    expected_summary = [(0, 4 * batches[0], batches[0]), (1, batches[1], batches[1])]
    assert_rows_equal(
        summary_df.select("port", "total_items", "distinct_items"), expected_summary
    )
    assert_rows_equal(
        TableStore(spark, tmp_path / "state").read("histogram"),
        [(*line, n) for line, n in expected_counts.items()],
    )
    top_items_df = stream_top_items_job(
        spark, str(tmp_path), str(tmp_path / "state"), budget
    )
    assert_rows_equal(
        top_items_df.select("port", "item", "freq"),
        [(port, item, n) for (port, _, item), n in expected_counts.items()],
    )


def test_rejects_budget_increase_after_lines_were_skipped(spark, tmp_path):
    append_to_table(tmp_path, "stream_lines", [(n, 0, n, "7") for n in range(4)])
    stream_report_job(spark, str(tmp_path), str(tmp_path / "state"), budget=1)
    with pytest.raises(SettingsMismatchError):
        stream_report_job(spark, str(tmp_path), str(tmp_path / "state"), budget=2)


def test_live_job_logs_batches_and_rerun_after_completion_is_noop(
    spark, inbox, tmp_path, caplog
):
    for _ in range(2):
        lines_df = read_text_stream(spark, str(inbox), port=9, files_per_batch=2)
        with caplog.at_level(logging.INFO, "trisketch"):
            report = report_stream(
                lines_df,
                [9],
                ReportSettings(**SMALL_SETTINGS, budget=12),
                tmp_path / "state",
                LIVE_INTERVAL,
            )
        assert report.counted.totals.first().total_items == 12
    assert caplog.messages == [
        "port 9, batch 0: 8 lines saved",
        "port 9, batch 1: 4 lines saved",
    ]


def test_cli_prints_all_top_items(spark, tmp_path, capsys):
    (tmp_path / "items.txt").write_text("\n".join(str(70_000 + n) for n in range(60)))
    main(["stream", f"--files={tmp_path}", "--lo=1", "--hi=99999", "--top=100"])
    assert capsys.readouterr().out.count("|700") == 60
