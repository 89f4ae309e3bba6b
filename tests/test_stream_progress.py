"""Tests for the progress metrics a stream publishes after each batch."""

import logging
import random

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    append_to_table,
    unreadable,
)
from trisketch.cli import main
from trisketch.plans.line_streams import stream_progress_job
from trisketch.plans.line_streams_sql import STREAM_PROGRESS_JOB
from trisketch.sources.tables import SCHEMAS, stream_table
from trisketch.streaming import progress
from trisketch.streaming.line_stats import LineStats
from trisketch.streaming.report import ReportSettings, report_progress


def append_stream_lines(data_dir, lines):
    column_names = [column.split()[0] for column in SCHEMAS["stream_lines"].split(",")]
    rows = (
        dict(zip(("line_id", "port", "batch_no", "line_text"), (n, *line)))
        for n, line in enumerate(lines)
    )
    append_to_table(
        data_dir, "stream_lines", [tuple(map(row.get, column_names)) for row in rows]
    )


def test_late_arriving_lines_update_their_batch_and_all_later_batches(spark, tmp_path):
    rng = random.Random(5)

    def make_batch(port, batch_no):
        return [
            (
                port,
                batch_no,
                str(int(rng.paretovariate(0.4)) % 40 * 8191 + rng.randint(0, 2)),
            )
            for _ in range(60)
        ]

    first_load = [
        *make_batch(1, 0),
        *make_batch(1, 4),
        (1, 5, "x"),
        *make_batch(1, 7),
        (2, 1, None),
        *make_batch(3, 0),
    ]
    second_load = [
        *make_batch(1, 2),
        *make_batch(1, 7),
        (2, 3, "7"),
        (2, 3, "7"),
        (2, 4, "8"),
    ]
    for lines in (
        first_load,
        second_load,
        [(1, 6, "1"), *make_batch(1, 500), *make_batch(3, 0)],
    ):
        append_stream_lines(tmp_path, lines)
        progress_df = stream_progress_job(spark, str(tmp_path), str(tmp_path / "state"))
        assert_matches_sql(progress_df, tmp_path, STREAM_PROGRESS_JOB)


def test_new_batches_do_not_read_earlier_partitions(spark, tmp_path, large_data_paths):
    rng = random.Random(7)
    state_dir = tmp_path / "state"

    def append_and_run(*batches):
        append_stream_lines(
            tmp_path,
            [(*batch, str(rng.randint(0, 30))) for batch in batches for _ in range(40)],
        )
        return stream_progress_job(spark, str(tmp_path), str(state_dir))

    append_and_run((1, 0), (1, 130), (1, 300), (2, 5), (2, 140), (3, 400))
    unaffected_partitions = ("port=*/stretch=0", "port=1/stretch=1", "port=3")
    with unreadable(
        [
            path
            for partition in unaffected_partitions
            for path in state_dir.glob(f"*/*/{partition}/**/*.parquet")
        ]
    ):
        append_and_run((1, 301), (2, 141), (4, 900))
        progress_df = append_and_run((1, 299), (2, 141))
    assert_matches_sql(progress_df, tmp_path, STREAM_PROGRESS_JOB)


def test_progress_includes_expired_batches(spark, tmp_path):
    append_stream_lines(tmp_path, [(1, n % 4, str(n % 7)) for n in range(40)])
    stream_progress_job(spark, str(tmp_path), str(tmp_path / "state"))
    LineStats.open(spark, tmp_path / "state").expire(before=3)
    append_stream_lines(tmp_path, [(1, 3, "5"), (1, 4, "5"), (1, 4, "50")])
    progress_df = stream_progress_job(spark, str(tmp_path), str(tmp_path / "state"))
    assert_matches_sql(progress_df, tmp_path, STREAM_PROGRESS_JOB)


def test_progress_backfills_recorded_but_unpublished_batches(spark, tmp_path):
    settings = ReportSettings(depth=3, width=8, lo=0, hi=99, k=2)
    append_stream_lines(
        tmp_path, [(port, n % 3, str(n % 7)) for port in (1, 2) for n in range(40)]
    )
    writer = LineStats(
        spark, tmp_path / "late", settings.spec, settings.item_range, top_k=settings.k
    )
    writer.follow(stream_table(spark, str(tmp_path), "stream_lines"))
    append_stream_lines(tmp_path, [(1, 3, "5"), (1, 3, "50")])
    backfilled_df, expected_df = (
        report_progress(
            stream_table(spark, str(tmp_path), "stream_lines"),
            settings,
            tmp_path / dir_name,
        ).read("progress")
        for dir_name in ("late", "always")
    )
    assert_rows_equal(backfilled_df, expected_df.collect())


def test_batch_reaggregates_only_its_items_and_ties_use_one_row_per_residue(
    spark, tmp_path, monkeypatch
):
    row_counts = {"_histories": [], "_top_of": []}

    def spy_on(name, func):
        monkeypatch.setattr(
            progress,
            name,
            lambda *args: row_counts[name].append((df := func(*args)).count()) or df,
        )

    for name in row_counts:
        spy_on(name, getattr(progress, name))
    settings = ReportSettings(depth=3, width=8, lo=0, hi=10**6, k=5, prime=31)
    for lines in (
        [(1, n // 100, str(n)) for n in range(4000)],
        [(1, 40, "7"), (1, 40, "5000")],
    ):
        append_stream_lines(tmp_path, lines)
        tables = report_progress(
            stream_table(spark, str(tmp_path), "stream_lines"),
            settings,
            tmp_path / "state",
        )
    assert row_counts == {"_histories": [4000, 3], "_top_of": [40 * 31, 31 + 1]}
    expected_df = LineStats.open(spark, tmp_path / "state").overall().summary(5)
    assert_rows_equal(
        tables.read("summary").select(*expected_df.columns), expected_df.collect()
    )


def test_cli_logs_and_publishes_every_batch(spark, tmp_path, caplog):
    (tmp_path / "inbox").mkdir()
    for name in ("first", "second"):
        (tmp_path / "inbox" / f"{name}.txt").write_text("3\n3\n9\n")
    options = [
        "--files-per-batch=1",
        "--depth=3",
        "--width=4",
        "--lo=1",
        "--hi=5",
        "--top=2",
    ]
    with caplog.at_level(logging.INFO, "trisketch"):
        main(
            [
                "progress",
                f"--files={tmp_path}/inbox",
                f"--output={tmp_path}/out",
                *options,
            ]
        )
    expected = [
        (0, n, 3, 4, 1, 5, 2, 3, 3 * (n + 1), 2 * (n + 1), 1, 1.0, 1.0, 0.0)
        for n in range(2)
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/progress"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/summary"),
        [(0, 3, 4, 1, 5, 2, 6, 4, 1, 1.0, 1.0, 0.0)],
    )
    assert "port 0, batch 1: 3 lines saved" in caplog.messages


def test_latest_metrics_match_overall_summary_with_large_prime(spark, tmp_path):
    rng = random.Random(6)
    settings = ReportSettings(depth=2, width=8, lo=-99, hi=10**18, k=3, prime=2**31 - 1)
    for batches in ([3, 5], [4, 6]):
        append_stream_lines(
            tmp_path, [(1, n, str(rng.randint(-2, 9) ** 15)) for n in batches * 30]
        )
        tables = report_progress(
            stream_table(spark, str(tmp_path), "stream_lines"),
            settings,
            tmp_path / "state",
        )
    expected_df = LineStats.open(spark, tmp_path / "state").overall().summary(3)
    assert_rows_equal(
        tables.read("summary").select(*expected_df.columns), expected_df.collect()
    )
