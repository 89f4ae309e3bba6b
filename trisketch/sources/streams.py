"""Streaming sources: Parquet files, text files and a text socket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from trisketch.sources.location import Location

# Approximate micro-batch input size per cluster core, used when ``files_per_batch`` is not set.
BYTES_PER_CORE = 128 * 2**20
# By default, Spark silently skips files that are more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first. ``path`` may also be a single file."""
    return _build_file_reader(spark, schema, files_per_batch).parquet(
        _to_file_source_path(spark, path)
    )


def read_text_stream(
    spark: SparkSession, path: str, port: int = 0, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a folder as ``port, line_text``, where ``port`` is only a label for the stream."""
    return _label_with_port(
        _build_file_reader(spark, "value STRING", files_per_batch).text(
            _to_file_source_path(spark, path)
        ),
        port,
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``port, line_text`` from a text socket. Sockets are not replayable, so the stream cannot be resumed."""
    return _label_with_port(
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .load(),
        port,
    )


def _build_file_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def _to_file_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, since file sources require a folder or glob."""
    if not Location(spark, path).is_file():
        return path
    folder, separator, file_name = path.rpartition("/")
    return f"{folder}{separator}{{{file_name}}}"


def _label_with_port(df: DataFrame, port: int) -> DataFrame:
    return df.select(F.lit(port).alias("port"), F.col("value").alias("line_text"))
