"""Tests for partition pruning of stream statistics, which are partitioned by port and batch range (`stretch`)."""

import re
from collections import Counter

import pytest

from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    create_df,
    settings,
    unreadable,
)
from trisketch.cli import main
from trisketch.operators.frequency.sketch import build_sketch
from trisketch.plans.standard import ITEM_RANGE, SKETCH
from trisketch.session import MAX_SEGMENTS_KEY
from trisketch.sources.streams import read_parquet_stream
from trisketch.sources.table_store import SettingsMismatchError
from trisketch.streaming.line_stats import LineStats
from trisketch.streaming.lines import (
    MIN_BATCH_NO,
    MAX_BATCH_NO,
    BatchRangePartitioning,
    BatchWindows,
)

LINES_SCHEMA = "port INT, batch_no BIGINT, line_text STRING"
ITEMS = [
    (port, batch, 1 + (port * batch + n) % 7)
    for port in (1, 2)
    for batch in range(-5, 12)
    for n in (0, 0, 1)
]


def to_line_rows(items):
    return [(port, batch, str(item)) for port, batch, item in items]


def histogram(items):
    return [
        (*key, freq)
        for key, freq in Counter((port, item) for port, _, item in items).items()
    ]


def find_files_not_matching(root_dir, pattern):
    return (
        path
        for path in root_dir.rglob("*.parquet")
        if not re.search(pattern, path.as_posix())
    )


@pytest.fixture
def stats(spark, tmp_path):
    writer = LineStats(
        spark, tmp_path, SKETCH, ITEM_RANGE, stretches=BatchRangePartitioning(4)
    )
    writer.add(create_df(spark, to_line_rows(ITEMS), LINES_SCHEMA), "backlog")
    return LineStats.open(spark, tmp_path)


@pytest.mark.parametrize(
    ("first", "last", "stretches"), [(5, 9, "1|2"), (-4, -1, "-1|0")]
)
def test_report_prunes_partitions_by_port_and_batch_range(
    spark, stats, tmp_path, capsys, first, last, stretches
):
    expected_rows = [row for row in ITEMS if row[0] == 2 and first <= row[1] <= last]
    expected_sketch = build_sketch(
        create_df(spark, expected_rows, "port INT, batch_no BIGINT, item BIGINT"),
        SKETCH,
        ["port"],
    )
    with unreadable(
        find_files_not_matching(tmp_path, f"port=2/stretch=({stretches})/")
    ):
        range_stats = stats.between(first, last, ports=[2])
        assert_rows_equal(
            range_stats.totals, [(2, len(expected_rows), len(expected_rows))]
        )
        assert_rows_equal(range_stats.freqs, histogram(expected_rows))
        assert_rows_equal(range_stats.sketch.cells, expected_sketch.cells.collect())
    range_stats.freqs.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*stretch#\d+L >= .*port#\d+ = 2", plan)
    assert (
        f"GreaterThanOrEqual(batch_no,{first}), LessThanOrEqual(batch_no,{last})"
        in plan
    )


@pytest.mark.parametrize(
    "windows", [BatchWindows(3, every=3), BatchWindows(6, every=2)]
)
def test_windows_aggregate_batches_and_prune_other_partitions(
    spark, stats, tmp_path, windows
):
    expected_rows = [
        (port, window_no, item)
        for port, batch, item in ITEMS
        for window_no in range(-9, 9)
        if -3 <= batch <= 6 and 0 <= batch - window_no * windows.every < windows.batches
    ]
    expected_sketch = build_sketch(
        create_df(spark, expected_rows, "port INT, n BIGINT, item BIGINT"),
        SKETCH,
        ["port", "n"],
    )
    with unreadable(find_files_not_matching(tmp_path, "stretch=(0|1)/")):
        window_stats = stats.in_windows(windows, first=-3, last=6)
        assert_rows_equal(
            window_stats.totals,
            [
                (*key, count, count)
                for key, count in Counter(row[:2] for row in expected_rows).items()
            ],
        )
        assert_rows_equal(
            window_stats.freqs,
            [(*key, freq) for key, freq in Counter(expected_rows).items()],
        )
        assert_rows_equal(window_stats.sketch.cells, expected_sketch.cells.collect())


def test_windows_handle_min_and_max_batch_no_and_require_size_multiple_of_slide(spark):
    windows = BatchWindows(2, every=1)
    boundary_df = create_df(
        spark, [(MIN_BATCH_NO,), (MAX_BATCH_NO,)], "batch_no BIGINT"
    )
    window_numbers_df = windows.with_earlier_ones(
        boundary_df.select(windows.last_with("batch_no").alias("n")), "n"
    )
    assert_rows_equal(
        window_numbers_df, [(MIN_BATCH_NO,), (MAX_BATCH_NO - 1,), (MAX_BATCH_NO,)]
    )
    with pytest.raises(ValueError, match="multiple"):
        BatchWindows(5, every=2)


@pytest.mark.parametrize(("before", "border"), [(-2, 0), (6, 1)])
def test_expire_reads_only_boundary_partitions(spark, stats, tmp_path, before, border):
    stats.add(create_df(spark, [(1, -5, "x"), (1, 7, "y")], LINES_SCHEMA), "malformed")
    stats_before_expiry = stats.overall()
    with unreadable(find_files_not_matching(tmp_path, f"stretch={border}/")):
        stats.expire(before)
    retained_rows = [row for row in ITEMS if row[1] >= before]
    assert_rows_equal(stats.overall().freqs, histogram(retained_rows))
    assert_rows_equal(
        stats.overall().sketch.occurrences(),
        Counter(row[0] for row in retained_rows).items(),
    )
    assert_rows_equal(stats.store.read("quarantine").select("line_text"), [("y",)])
    assert_rows_equal(stats_before_expiry.freqs, histogram(ITEMS))


def test_cli_reports_on_windows_and_expires_batches(spark, stats, tmp_path):
    main(
        [
            "report",
            str(tmp_path),
            "--first=8",
            "--port=1",
            "--window=4",
            "--every=2",
            f"--output={tmp_path}/out",
        ]
    )
    summary_df = spark.read.parquet(f"{tmp_path}/out/summary")
    assert_rows_equal(
        summary_df.select("window_no", "total_items"), [(3, 6), (4, 12), (5, 6)]
    )
    for before, remaining_batches in ((11, [(1, 11, 3, 3), (2, 11, 3, 3)]), (99, [])):
        main(
            [
                "expire",
                str(tmp_path),
                f"--before={before}",
                f"--output={tmp_path}/{before}",
            ]
        )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{before}/batches"), remaining_batches
        )


def test_item_limit_prunes_later_histogram_and_sketch_partitions(stats, tmp_path):
    with unreadable(find_files_not_matching(tmp_path, "/counts/|stretch=(-1|0)/")):
        limited_stats = stats.within(20)
        assert_rows_equal(
            limited_stats.freqs, histogram(row for row in ITEMS if row[1] <= 1)
        )
        assert_rows_equal(limited_stats.sketch.occurrences(), [(1, 21), (2, 21)])


def test_compaction_skips_partitions_of_recent_batches(stats, tmp_path):
    with unreadable(find_files_not_matching(tmp_path, "/counts/|stretch=(-1|0|1)/")):
        stats.compact(keep=6)
    assert set(stats.store.snapshot().pieces("histogram")) == {
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    }
    assert_rows_equal(stats.overall().freqs, histogram(ITEMS))
    assert_rows_equal(
        stats.latest(6).freqs, histogram(row for row in ITEMS if row[1] >= 6)
    )


def test_long_running_stream_compacts_each_full_partition_to_one_file(spark, tmp_path):
    items = [row for row in ITEMS if row[0] == 1 and 0 <= row[1] < 7]
    for batch in range(7):
        append_parquet_file(
            tmp_path / "in",
            [*to_line_rows(row for row in items if row[1] == batch), (1, batch, "x")],
            LINES_SCHEMA,
        )
    stats = LineStats(
        spark,
        tmp_path / "state",
        SKETCH,
        ITEM_RANGE,
        stretches=BatchRangePartitioning(3),
    )
    with settings(spark, {MAX_SEGMENTS_KEY: "3"}):
        stats.follow(
            read_parquet_stream(
                spark, str(tmp_path / "in"), LINES_SCHEMA, files_per_batch=1
            )
        )
    for table_name in ("counts", "histogram", "sketch", "quarantine"):
        assert (
            len(
                stats.store.snapshot()
                .read(table_name, only={(1, 0), (1, 1)})
                .inputFiles()
            )
            == 2
        )
    assert_rows_equal(stats.overall().freqs, histogram(items))
    assert_rows_equal(stats.overall().sketch.occurrences(), [(1, len(items))])
    assert stats.store.read("quarantine").count() == 7


def test_cli_reports_on_saved_batches(spark, stats, tmp_path):
    main(
        [
            "report",
            str(tmp_path),
            "--first=3",
            "--last=3",
            "--port=1",
            "--top=1",
            f"--output={tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/top_items"), [(1, 4, 1, 2, 2.0, 0.0)]
    )
    with pytest.raises(SettingsMismatchError):
        LineStats(
            spark, tmp_path, SKETCH, ITEM_RANGE, stretches=BatchRangePartitioning(5)
        )
    with pytest.raises(SettingsMismatchError):
        LineStats.open(spark, tmp_path / "out")
