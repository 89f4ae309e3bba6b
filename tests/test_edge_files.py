"""Tests for the edge file jobs through the Python API and the CLI."""

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_rows_equal, append_to_table, create_df
from tests.odd_tables import EDGE_CASE_NAMES, INVALID_INTEGERS
from trisketch.cli import main
from trisketch.jobs.triangle_files import (
    compare_estimators_in_files,
    count_triangles_in_files,
    ingest_edge_files,
)
from trisketch.operators.graph.triangles import count_triangles
from trisketch.plans.edge_files import triangle_exact_job
from trisketch.sources.edge_files import read_edge_lines, read_edges, write_edge_files
from trisketch.sources.table_store import TableStore
from trisketch.sources.tables import SCHEMAS


@pytest.fixture
def folder(tmp_path):
    # The header row is an intentionally malformed record.
    files = {
        "sound/a.txt": "1,2\r\n 2 , +3 \r\n",
        "sound/b.txt": "003,1\n3,3",
        "damaged/c.txt": "from,to\n1,2\n",
    }
    for name, text in files.items():
        path = tmp_path / "edges" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(tmp_path / "edges")


def test_file_round_trip_preserves_lines_and_names(spark, tmp_path):
    lines = [
        (name, EDGE_CASE_NAMES[-n], n, INVALID_INTEGERS[n + offset])
        for n, name in enumerate(EDGE_CASE_NAMES)
        for offset in (0, 8)
    ]
    lines.append(("marked", "first", 1, "\N{BOM}1,2"))
    write_edge_files(
        create_df(spark, lines, SCHEMAS["edge_lines"]), str(tmp_path / "files")
    )
    assert_rows_equal(
        read_edge_lines(spark, str(tmp_path / "files")),
        [(*line[:2], line[3]) for line in lines],
    )


def test_read_edges_raises_on_malformed_line(spark, folder):
    assert_rows_equal(
        read_edges(spark, f"{folder}/sound"), [(1, 2), (2, 3), (3, 1), (3, 3)]
    )
    with pytest.raises(PySparkException, match="c.txt.*from,to"):
        read_edges(spark, folder).count()
    with pytest.raises(PySparkException, match="c.txt.*from,to"):
        count_triangles(read_edges(spark, folder)).collect()


def test_malformed_line_rejects_only_its_dataset_and_is_logged(spark, folder, caplog):
    report_df = count_triangles_in_files(spark, folder, mode=1)
    expected = [
        ("damaged", "rejected", 2, None, ("c.txt", "from,to", "not_integer")),
        ("sound", "ok", 4, 1, None),
    ]
    assert sorted(report_df.collect()) == expected
    assert "c.txt has the line 'from,to'" in caplog.text


def test_single_file_is_treated_as_dataset(spark, folder):
    report_df = compare_estimators_in_files(
        spark, f"{folder}/sound/a.txt", colors=2, runs=3, seed=9
    )
    assert report_df.collect() == [("a.txt", "ok", 2, 2, 3, 0.0, 0, None)]


@pytest.mark.parametrize(
    "arguments",
    [
        {"mode": 2},
        {"colors": 0},
        {"runs": 0},
        {"runs": 2, "hash_pairs": [(1, 1)]},
        {"hash_pairs": [(0, 1)]},
    ],
)
def test_rejects_invalid_arguments_before_reading(spark, arguments):
    with pytest.raises(ValueError):
        count_triangles_in_files(spark, "no such folder", **{"mode": 0, **arguments})


def test_ingest_quarantines_overwrites_and_preserves_output_on_strict_failure(
    spark, folder, tmp_path
):
    destination = str(tmp_path / "table")
    ingest_edge_files(spark, f"{folder}/sound", destination, strict=True)
    ingest_edge_files(spark, folder, destination)
    with pytest.raises(PySparkException, match="from,to"):
        ingest_edge_files(spark, folder, destination, strict=True)
    store = TableStore(spark, destination)
    assert_rows_equal(
        store.read("edges").groupBy("dataset").count(), [("sound", 4), ("damaged", 1)]
    )
    assert store.read("quarantine").collect() == [
        ("damaged", "c.txt", "from,to", "not_integer")
    ]


def test_cli_writes_report(spark, folder, tmp_path):
    main(
        [
            "triangles",
            f"{folder}/sound",
            "--mode=0",
            "--colors=1",
            "--runs=2",
            f"--output={tmp_path}/out",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out/triangles")).collect() == [
        ("sound", "ok", 4, 1, 2, 1.0, None)
    ]


def test_cli_prints_query_result(spark, data_root, capsys):
    main(["query", "edge_count", str(data_root / "sf0.001")])
    assert "|3000 " in capsys.readouterr().out


def test_cli_reports_invalid_argument(spark, folder, capsys):
    with pytest.raises(SystemExit):
        main(["estimators", folder, "--colors", "0"])
    assert "colors must be at least 1" in capsys.readouterr().err


def test_dataset_name_is_first_directory_below_root(spark, tmp_path):
    datasets_by_path = {
        "a/2025/x.txt": "a",
        "b/2025/y.txt": "b",
        "my graph+1%20/day 1.txt": "my graph+1%20",
        "top.txt": "all",
    }
    for path in datasets_by_path:
        (tmp_path / "all" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "all" / path).write_text("1,2")
    expected = [
        (dataset, path.rpartition("/")[2], "1,2")
        for path, dataset in datasets_by_path.items()
    ]
    assert_rows_equal(read_edge_lines(spark, f"{tmp_path}/all/"), expected)


def test_all_rejected_datasets_are_saved_and_logged_with_line_and_file(
    spark, tmp_path, caplog
):
    # These lines are intentionally malformed.
    append_to_table(
        tmp_path,
        "edge_lines",
        [(f"set {n}", f"file {n}", 1, f"{n},x") for n in range(25)],
    )
    triangle_exact_job(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [(f"set {n}", f"file {n}", f"{n},x", "not_integer") for n in range(25)]
    assert_rows_equal(TableStore(spark, tmp_path / "out").read("rejections"), expected)
    assert caplog.text.count("is rejected") == 25
