"""Edge file jobs, run on the files whose lines are stored in the ``edge_lines`` table.

For each rejected dataset, the triangle jobs write one malformed line and its source file to the ``rejections`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs import triangle_files
from trisketch.jobs.triangle_files import (
    CountMode,
    compare_estimators_in_files,
    count_triangles_in_files,
)
from trisketch.plans.standard import COLOR_PAIRS, COLORS, SEED
from trisketch.sources.edge_files import write_edge_files
from trisketch.sources.tables import read_table
from trisketch.workspace import resolve_output_folder, create_temporary_folder


def triangle_exact_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each dataset's line count and exact triangle count. Datasets with a malformed line are rejected."""
    report = count_triangles_in_files(
        spark, _export_edge_files(spark, data_dir), CountMode.EXACT
    )
    return triangle_files.quarantine_rejections(
        report, resolve_output_folder(spark, output_dir)
    )


def triangle_estimate_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each dataset's median of four estimates with eight colors, for files too large to count exactly."""
    input_path = _export_edge_files(spark, data_dir)
    report = count_triangles_in_files(
        spark, input_path, CountMode.ESTIMATE, colors=8, runs=4, hash_pairs=COLOR_PAIRS
    )
    return triangle_files.quarantine_rejections(
        report, resolve_output_folder(spark, output_dir)
    )


def triangle_estimators_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the vertex coloring and edge partitioning estimates for each dataset."""
    input_path = _export_edge_files(spark, data_dir)
    report = compare_estimators_in_files(
        spark, input_path, COLORS, runs=5, hash_pairs=COLOR_PAIRS, seed=SEED
    )
    return triangle_files.quarantine_rejections(
        report, resolve_output_folder(spark, output_dir)
    )


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files a full run would reject, with the reason and the location of the first malformed line."""
    return triangle_files.validate_edge_lines(read_table(spark, data_dir, "edge_lines"))


def edge_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files into a typed edge table, quarantining malformed lines so that partly corrupt data is usable."""
    ingested = triangle_files.ingest_edge_files(
        spark,
        _export_edge_files(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
    return ingested.read("edges")


def _export_edge_files(spark: SparkSession, data_dir: str) -> str:
    path = f"{create_temporary_folder(spark).path}/edge_files"
    write_edge_files(read_table(spark, data_dir, "edge_lines"), path)
    return path
