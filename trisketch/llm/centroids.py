"""K-means clustering of embeddings in exact integer arithmetic, so results do not depend on partitioning or retries.

Each iteration is one pass over the points. Each task finds the nearest centroids with Orchard's algorithm and
pre-aggregates its points, so only one partial sum per task and cluster is shuffled, regardless of cluster size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.arrays import matrix_to_list_array
from trisketch.llm.frames import pack_row, unpack_row
from trisketch.llm.orchard import OrchardIndex
from trisketch.validation import require_positive

# Every task holds all centroids and their neighbor lists in memory, which takes 200 MB at this limit.
MAX_CLUSTERS = 4096


def quantize(
    vectors: DataFrame,
    dimensions: int,
    scale: float = 1024,
    vector_column: str = "embedding",
) -> DataFrame:
    """Add a ``point`` column with each vector component quantized to the integer floor(scale * x).

    Rows are dropped if the vector is null, has the wrong length or has a null or non-finite component. Duplicate rows
    are preserved, and empty input gives empty output. An existing ``point`` column is overwritten.
    """
    require_positive(dimensions=dimensions)
    vector = F.col(vector_column).cast("ARRAY<DOUBLE>")
    valid_vectors = vectors.filter(
        (F.size(vector) == dimensions)
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
    )
    return unpack_row(
        pack_row(
            valid_vectors, point=F.transform(vector, lambda x: F.floor(x * scale))
        ),
        "point",
    )


def fit_centroids(
    points: DataFrame,
    clusters: int,
    rounds: int = 10,
    seed: int = 0,
    id_column: str = "vec_id",
) -> np.ndarray:
    """Run up to ``rounds`` k-means iterations on all quantized ``points`` and return one centroid per matrix row.

    Centroids are initialized to the points with the lowest SHA-256 of ``seed:id``, so there are fewer than ``clusters``
    if there are too few points, and none for empty input. A null id is treated as an empty string, and ties between
    duplicate ids are broken by point value. Each iteration scans the points once and updates each centroid to the
    floor of its cluster's mean, leaving it unchanged if the cluster is empty. Rows are not deduplicated.
    """
    require_positive(clusters=clusters)
    if clusters > MAX_CLUSTERS:
        raise ValueError(f"clusters must be at most {MAX_CLUSTERS}, got {clusters}")
    sort_key = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256
    )
    centroids = np.array(
        [
            row.point
            for row in points.orderBy(sort_key, "point").select("point").take(clusters)
        ],
        np.int64,
    )
    for _ in range(rounds if len(centroids) else 0):
        centroids, previous_centroids = _update_centroids(points, centroids), centroids
        if np.array_equal(centroids, previous_centroids):
            break
    return centroids


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each point's nearest ``cluster`` (lowest index on a tie) and its squared ``distance`` to that centroid.

    Requires no shuffle. Both columns are null if there are no centroids, and overwrite any columns of the same name.
    """
    if not len(centroids):
        return unpack_row(
            pack_row(points),
            cluster=F.lit(None).cast("int"),
            distance=F.lit(None).cast("long"),
        )
    orchard = OrchardIndex(centroids)

    @F.arrow_udf("cluster INT, distance BIGINT")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            orchard.nearest(_as_matrix(vectors, orchard)), ["cluster", "distance"]
        )

    return unpack_row(
        pack_row(points, found=find_nearest_centroid("point")).select("row", "found.*"),
        "cluster",
        "distance",
    )


def describe_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``cluster, centroid, size, inertia`` for every centroid. Inertia is the sum of squared distances."""
    centroid_table = pa.table(
        [np.arange(len(centroids), dtype=np.int32), centroids.tolist()],
        ["cluster", "centroid"],
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters = assignments.sparkSession.createDataFrame(
        centroid_table, "cluster INT, centroid ARRAY<BIGINT>"
    )
    return clusters.join(cluster_stats, "cluster", "left").fillna(0)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    means = (
        points.select("point")
        .mapInArrow(
            partial(_sum_by_cluster, orchard=OrchardIndex(centroids)),
            "cluster BIGINT, size BIGINT, sums ARRAY<BIGINT>",
        )
        .selectExpr("cluster", "size", "posexplode(sums) AS (axis, total)")
        .groupBy("cluster", "axis")
        .agg(
            F.expr("sum(CAST(total AS DECIMAL(28, 0))) AS total"),
            F.sum("size").alias("size"),
        )
        .selectExpr("cluster", "axis", "(total - pmod(total, size)) DIV size AS mean")
        .toArrow()
    )
    updated_centroids = centroids.copy()
    updated_centroids[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated_centroids


def _sum_by_cluster(
    batches: Iterable[pa.RecordBatch], orchard: OrchardIndex
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(orchard.centroids)
    sizes = np.zeros(len(orchard.centroids), np.int64)
    for batch in batches:
        points = _as_matrix(batch["point"], orchard)
        assignments, _ = orchard.nearest(points)
        cluster_ids, counts = np.unique(assignments, return_counts=True)
        sums[cluster_ids] += np.add.reduceat(
            points[np.argsort(assignments)], np.cumsum(counts) - counts
        )
        sizes[cluster_ids] += counts
    non_empty_ids = np.flatnonzero(sizes)
    yield pa.record_batch(
        {
            "cluster": non_empty_ids,
            "size": sizes[non_empty_ids],
            "sums": matrix_to_list_array(sums[non_empty_ids]),
        }
    )


def _as_matrix(vectors: pa.Array, orchard: OrchardIndex) -> np.ndarray:
    return (
        vectors.flatten().to_numpy().reshape(len(vectors), orchard.centroids.shape[1])
    )
