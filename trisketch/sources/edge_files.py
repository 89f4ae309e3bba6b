"""Read and write edge files: headerless text files with one ``u,v`` pair per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.parsing import parse_edge_lines, filter_valid_lines
from trisketch.sources.location import Location

_PARTITION_COLUMNS = ("dataset", "file_name")
# Spark strips a BOM from the start of a file. Doubling it on write preserves it even if its line comes first.
_BYTE_ORDER_MARK = "\N{BOM}"


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read the edge files at ``path`` as ``src, dst``. A malformed line fails the job with an error identifying it."""
    return filter_valid_lines(
        parse_edge_lines(read_edge_lines(spark, path)), strict=True
    ).select("src", "dst")


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines at ``path`` as ``dataset, file_name, line_text``.

    A single file is its own dataset. For a folder, each subfolder is a dataset that includes its files recursively,
    and the top-level files form a dataset named after the folder. For the partitioned layout written by
    ``write_edge_files``, the original dataset and file names are restored.
    """
    root = Location(spark, path)
    if root.has_match("dataset=*/file_name=*"):
        text_df = spark.read.schema(
            "value STRING, dataset STRING, file_name STRING"
        ).text(path)
        line_text = F.replace(
            "value", F.lit(2 * _BYTE_ORDER_MARK), F.lit(_BYTE_ORDER_MARK)
        )
        return text_df.select(
            *(_decode_folder_name(column) for column in _PARTITION_COLUMNS),
            line_text.alias("line_text")
        )
    text_df = spark.read.schema("value STRING").text(path, recursiveFileLookup=True)
    # Split the path into components after stripping the URI scheme and host. The last component is the file name.
    path_parts = F.split(
        F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )
    dataset_index = (
        -1
        if root.is_file()
        else F.least(F.lit(root.depth() + 1), F.size(path_parts) - 1)
    )
    return text_df.select(
        *(
            _decode_uri_path(F.element_at(path_parts, index))
            for index in (dataset_index, -1)
        ),
        "value"
    ).toDF(*_PARTITION_COLUMNS, "line_text")


def write_edge_files(lines: DataFrame, path: str) -> None:
    """Write ``dataset, file_name, line_text`` rows as text to a new path, partitioned by dataset and file name.

    Each file becomes a subfolder of part files. Each task writes the lines it reads, so line order is not preserved.
    """
    (
        lines.withColumns(
            {column: _encode_folder_name(column) for column in _PARTITION_COLUMNS}
        )
        .select(
            *_PARTITION_COLUMNS,
            F.replace(
                "line_text", F.lit(_BYTE_ORDER_MARK), F.lit(2 * _BYTE_ORDER_MARK)
            ).alias("value")
        )
        .write.partitionBy(*_PARTITION_COLUMNS)
        .text(path)
    )


def _encode_folder_name(column: str) -> Column:
    """URL-encode a partition value so it is safe on any file system and never equals Spark's null partition marker."""
    return F.replace(F.url_encode(column), F.lit("__"), F.lit("_%5F"))


def _decode_folder_name(column: str) -> Column:
    return F.coalesce(F.url_decode(column), F.lit("")).alias(column)


def _decode_uri_path(path_part: Column) -> Column:
    """Percent-decode a URI path component. Unlike in form encoding, a plus sign is literal."""
    return F.url_decode(F.replace(path_part, F.lit("+"), F.lit("%2B")))
