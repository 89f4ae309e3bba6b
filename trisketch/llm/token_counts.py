"""Compute document lengths in flat token files, which have no index and delimit documents with an end-of-document ID.

Files are split into blocks that tasks scan independently. A prefix scan over one summary row per block then gives
each block the number of preceding documents and the start offset of the document that crosses into it.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.arrays import to_list_array
from trisketch.session import get_shuffle_partitions
from trisketch.validation import require_positive
from trisketch.workspace import materialize_as_table


def list_token_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return ``path, length`` (in bytes) for files under ``path`` whose name matches the glob, without reading them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(path).select("path", "length")


def count_tokens(
    files: DataFrame,
    end_of_document: int,
    *,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``path, document, start, n_tokens, is_terminated`` for each document in ``files`` (``path, length``).

    Documents are numbered from 0 in each file. ``start`` is a token offset, and ``n_tokens`` excludes the separator.
    ``token_type`` is a NumPy integer dtype. Tasks read byte ranges through PyArrow, so files can be of any size and
    on any filesystem that PyArrow supports.

    Two consecutive separators delimit an empty document. Tokens after the last separator form an unterminated
    document, and trailing bytes after the last complete token are ignored. Duplicate paths are read once. Rows with
    nulls, empty files and empty input produce no rows. Other columns of ``files`` are ignored.
    """
    require_positive(block_tokens=block_tokens)
    token_dtype = np.dtype(token_type)
    if not np.iinfo(token_dtype).min <= end_of_document <= np.iinfo(token_dtype).max:
        raise ValueError(
            f"end_of_document {end_of_document} does not fit tokens of type {token_type}"
        )
    blocks = (
        files.selectExpr("path", f"length DIV {token_dtype.itemsize} AS size")
        .filter("path IS NOT NULL AND size > 0")
        .groupBy("path")
        .agg(F.max("size").alias("size"))
        .selectExpr("*", f"explode(sequence(0L, size - 1, {block_tokens})) AS block")
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "block")
    )
    scan_blocks = partial(
        _scan_token_blocks,
        separator=end_of_document,
        token=token_dtype,
        block_tokens=block_tokens,
    )
    block_ends = materialize_as_table(
        blocks.mapInArrow(
            scan_blocks, "path STRING, size BIGINT, block BIGINT, ends ARRAY<BIGINT>"
        )
    ).rows
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_ends.selectExpr(
        "path", "block", "size(ends) AS documents", "array_max(ends) AS last_end"
    ).select(
        "path",
        "block",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    documents_expr = """inline(transform(ends, (stop, i) -> named_struct(
        'document', documents_before + i, 'start', if(i = 0, end_before, ends[i - 1]) + 1, 'stop', stop)))"""
    return (
        block_ends.join(block_offsets, ["path", "block"])
        .selectExpr("path", "size", documents_expr)
        .selectExpr(
            "path",
            "document",
            "start",
            "stop - start AS n_tokens",
            "stop < size AS is_terminated",
        )
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), "/:@")
    )


def _scan_token_blocks(
    batches: Iterable[pa.RecordBatch],
    separator: int,
    token: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, (path, file_tokens, block_start) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            filesystem, file_path = resolve_filesystem(path)
            num_tokens = min(block_tokens, file_tokens - block_start)
            with filesystem.open_input_file(file_path) as file:
                tokens = np.frombuffer(
                    file.read_at(
                        num_tokens * token.itemsize, block_start * token.itemsize
                    ),
                    token,
                    num_tokens,
                )
            end_offsets = block_start + np.flatnonzero(tokens == separator)
            if block_start + num_tokens == file_tokens and tokens[-1] != separator:
                end_offsets = np.append(end_offsets, file_tokens)
            yield batch.slice(row_index, 1).append_column(
                "ends", to_list_array(end_offsets, [len(end_offsets)])
            )
