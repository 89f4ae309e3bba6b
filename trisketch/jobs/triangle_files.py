"""Jobs that validate and ingest edge files, and count or estimate their triangles."""

import logging
from collections.abc import Mapping, Sequence
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, AffineHashes
from trisketch.functions.parsing import (
    REJECTION_REASONS,
    malformed,
    parse_edge_lines,
    filter_valid_lines,
    clear_valid_line_text,
)
from trisketch.operators.graph.edges import EDGE_COLUMNS
from trisketch.operators.graph.estimators import count_triangles_by_method
from trisketch.operators.graph.subgraphs import (
    ByColor,
    ByPartition,
    Exact,
    Method,
    is_needed,
)
from trisketch.operators.skew import SkewAwareLookup
from trisketch.sources.edge_files import read_edge_lines
from trisketch.sources.table_store import Snapshot, TableStore, save_table
from trisketch.validation import require_positive
from trisketch.workspace import cached, materialize

logger = logging.getLogger(__name__)

HashPairs = Sequence[tuple[int, int]]


class CountMode(IntEnum):
    """Whether ``count_triangles_in_files`` computes an estimate or an exact count."""

    ESTIMATE = 0
    EXACT = 1


def count_triangles_in_files(
    spark: SparkSession,
    path: str,
    mode: CountMode | int,
    colors: int = 1,
    runs: int = 1,
    *,
    hash_pairs: HashPairs | None = None,
    seed: int = 0,
    prime: int = DEFAULT_PRIME,
) -> DataFrame:
    """Return a dataset report with the exact ``triangles`` (mode 1) or the median coloring ``estimate`` (mode 0).

    Uses the first ``runs`` entries of ``hash_pairs`` if given, and otherwise generates pairs from the seed.
    See ``build_dataset_report`` for the output schema.
    """
    coloring = build_coloring_estimator(colors, runs, hash_pairs, seed, prime)
    if CountMode(mode) is CountMode.EXACT:
        return build_dataset_report(
            read_edge_lines(spark, path), {"triangles": Exact()}
        )
    return build_dataset_report(
        read_edge_lines(spark, path), {"estimate": coloring}, colors=colors, runs=runs
    )


def compare_estimators_in_files(
    spark: SparkSession,
    path: str,
    colors: int,
    runs: int,
    *,
    hash_pairs: HashPairs | None = None,
    seed: int = 0,
    prime: int = DEFAULT_PRIME,
) -> DataFrame:
    """Return a dataset report with the median ``color_estimate`` and a ``partition_estimate`` on ``colors`` groups."""
    methods = {
        "color_estimate": build_coloring_estimator(
            colors, runs, hash_pairs, seed, prime
        ),
        "partition_estimate": ByPartition(colors, seed),
    }
    return build_dataset_report(
        read_edge_lines(spark, path), methods, colors=colors, runs=runs
    )


def build_dataset_report(
    lines: DataFrame, methods: Mapping[str, Method], **parameters: int
) -> DataFrame:
    """Return ``dataset, status, num_edges``, the parameters, one triangle count per method, and ``rejection``.

    A dataset with any malformed line is rejected: it is excluded from triangle counting, its triangle counts are
    null, and ``rejection`` holds one such line with its file name and reason. All other datasets have status ``ok``.
    Datasets with no lines are omitted.
    """
    parsed = materialize(_select_required_lines(lines, list(methods.values())))
    edge_counts = parsed.groupBy("dataset").agg(F.sum("lines").alias("num_edges"))
    rejections = (
        parsed.filter("bad_line IS NOT NULL")
        .groupBy("dataset")
        .agg(F.min("bad_line").alias("rejection"))
    )
    statuses = edge_counts.join(rejections, "dataset", "left").withColumn(
        "status", F.expr("nvl2(rejection, 'rejected', 'ok')")
    )
    datasets = SkewAwareLookup(
        statuses,
        ["dataset"],
        "num_edges",
        rejected="count(rejection)",
        first="min(dataset)",
    )
    edges = parsed.select("dataset", *EDGE_COLUMNS)
    if datasets.stored.figures["rejected"]:
        for row in datasets.rows.filter("status = 'rejected'").toLocalIterator():
            logger.warning(
                "data set %r is rejected: %s has the line %.200r (%s)",
                row.dataset,
                *row.rejection,
            )
        edges = datasets.attach(edges, ["dataset"], status="status").filter(
            "status = 'ok'"
        )
    if datasets.stored.size == 1:
        # With a single dataset, add its name afterwards to keep that column out of every shuffle and join.
        triangle_counts = count_triangles_by_method(edges, methods).withColumn(
            "dataset", F.lit(datasets.stored.figures["first"])
        )
    else:
        triangle_counts = count_triangles_by_method(edges, methods, ["dataset"])
    return datasets.rows.join(triangle_counts, "dataset", "left").select(
        "dataset",
        "status",
        "num_edges",
        *(F.lit(value).alias(name) for name, value in parameters.items()),
        *(
            F.expr(f"if(status = 'ok', coalesce({name}, 0), NULL) AS {name}")
            for name in methods
        ),
        "rejection",
    )


def quarantine_rejections(report: DataFrame, path: str) -> DataFrame:
    """Write ``dataset, file_name, line_text, reason`` to ``rejections`` and return the report without ``rejection``."""
    save_table(
        report.filter("status = 'rejected'").select("dataset", "rejection.*"),
        path,
        "rejections",
    )
    return report.drop("rejection")


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Return the line count, error counts by reason, ``first_bad_line`` and ``accepted`` per ``dataset, file_name``."""
    return (
        parse_edge_lines(lines)
        .groupBy("dataset", "file_name")
        .agg(
            F.count("*").alias("num_lines"),
            *(
                F.count_if(F.col("reason") == reason).alias(f"{reason}_lines")
                for reason in REJECTION_REASONS
            ),
            F.expr("min(if(reason IS NULL, NULL, line_no)) AS first_bad_line"),
            F.expr("count(reason) = 0 AS accepted"),
        )
    )


def ingest_edge_files(
    spark: SparkSession, path: str, destination: str, strict: bool = False
) -> Snapshot:
    """Load edge files into the ``edges`` table at ``destination``, and malformed lines into ``quarantine``.

    Both tables are overwritten in one atomic commit. With ``strict``, a malformed line fails the job
    and leaves the existing tables unchanged.
    """
    lines = clear_valid_line_text(parse_edge_lines(read_edge_lines(spark, path)))
    table_store = TableStore(spark, destination)
    with table_store.commit() as txn, cached(lines) as parsed:
        txn.replace("edges", filter_valid_lines(parsed, strict).drop("file_name"))
        txn.replace("quarantine", malformed(parsed))
    return table_store.snapshot()


def build_coloring_estimator(
    colors: int, runs: int, hash_pairs: HashPairs | None, seed: int, prime: int
) -> ByColor:
    """Build a coloring estimator from the first ``runs`` hash pairs, generating them from the seed if not given."""
    require_positive(colors=colors, runs=runs)
    hashes = (
        AffineHashes.draw(runs, seed, prime)
        if hash_pairs is None
        else AffineHashes(hash_pairs, prime)
    )
    return ByColor(colors, hashes.first(runs))


def _select_required_lines(lines: DataFrame, methods: Sequence[Method]) -> DataFrame:
    """Validate all lines in one scan and return ``dataset, src, dst, bad_line`` with a ``lines`` count for each row.

    If the methods use sampling, valid lines that none of them samples are reduced to a count by map-side aggregation.
    """
    bad_line = F.when(
        F.isnotnull("reason"), F.struct("file_name", "line_text", "reason")
    ).alias("bad_line")
    parsed = parse_edge_lines(lines).select("dataset", *EDGE_COLUMNS, bad_line)
    is_sampled = is_needed(methods)
    if is_sampled is None:
        return parsed.withColumn("lines", F.lit(1))
    endpoints = {
        "src": F.expr("if(is_kept, least(src, dst), NULL)"),
        "dst": F.expr("if(is_kept, greatest(src, dst), NULL)"),
    }
    masked = parsed.withColumn("is_kept", is_sampled).withColumns(endpoints)
    return masked.groupBy(*parsed.columns).agg(F.count("*").alias("lines"))
