"""Input tables: Parquet files or directories named ``<table>.parquet``, read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.sources.streams import read_parquet_stream

SCHEMAS = {
    "circle_members": "circle_id BIGINT, vertex_id BIGINT",
    "edge_arrivals": "src BIGINT, dst BIGINT, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
    "edge_lines": "dataset STRING, file_name STRING, line_no BIGINT, line_text STRING",
    "friend_suggestions": "suggestion_id BIGINT, src BIGINT, dst BIGINT, accepted BOOLEAN",
    "host_labels": "host_id BIGINT, is_spam BOOLEAN",
    "item_probes": "probe_id BIGINT, item BIGINT",
    "item_ranges": "range_id BIGINT, lo BIGINT, hi BIGINT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
    "social_edges": "src BIGINT, dst BIGINT",
    "stream_items": (
        "message_id BIGINT, feed STRING, source_id BIGINT, item BIGINT,"
        " emitted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "stream_lines": "line_id BIGINT, port INT, batch_no BIGINT, line_text STRING",
    "web_links": "crawl_date DATE, src BIGINT, dst BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables as a file stream. File order is not guaranteed."""
    return read_parquet_stream(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
