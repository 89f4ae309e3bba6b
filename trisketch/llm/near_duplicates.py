"""Group near-duplicate documents into classes using ProbMinHash LSH banding and exact verification.

Texts whose signatures match in a band share a bucket. Every similar pair within a bucket ends up in the same class,
without materializing all pairs:

1. Exact duplicates are removed before bucketing.
2. Each bucket member is compared with the bucket's leader (lowest ID). This links most near duplicates in linear time.
3. A bucket is resolved if all its other members are now in one class. In the remaining buckets, members that overlap
   too little with other classes to reach the threshold are pruned. This eliminates buckets caused by boilerplate.
4. Members outside a bucket's largest class are compared with the whole bucket, in bounded-size tiles that each return
   only a spanning forest.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trisketch.llm.frames import document_key, pack_row, unpack_row
from trisketch.llm.probminhash import (
    TOLERANCE,
    band_keys,
    build_shingle_bags,
    find_spanning_links,
)
from trisketch.llm.words import apply_text_udf, iter_text_chunks
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.components import connected_components
from trisketch.operators.skew import SkewAwareLookup
from trisketch.session import get_block_row_limit, get_shuffle_partitions
from trisketch.validation import require_positive
from trisketch.workspace import (
    MaterializedResult,
    materialize,
    store,
    materialize_as_table,
)

# Added to each text's size when sizing tiles, which bounds the number of short texts per tile.
_TEXT_OVERHEAD_BYTES = 2048


@dataclass(frozen=True)
class NearDuplicateSpec:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s^rows)^bands. With the defaults, this false
    negative rate is 6 in 100,000 at the threshold and 3 in 10,000,000 at 0.85. Lower thresholds need fewer rows per
    band. ``tile_bytes`` only affects task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0
    tile_bytes: int = 1 << 19

    def __post_init__(self):
        require_positive(
            shingle_words=self.shingle_words,
            bands=self.bands,
            rows=self.rows,
            tile_bytes=self.tile_bytes,
        )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )


def assign_duplicate_classes(
    docs: DataFrame,
    spec: NearDuplicateSpec = NearDuplicateSpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID and ``class_id``, the lowest ID in its connected component of similar texts.

    Texts are similar if the probability Jaccard similarity of their word shingle counts is at least the threshold.
    Case and punctuation are ignored. Texts without words match only exact duplicates, and null texts match nothing.

    Duplicate input rows each produce an output row. Different texts with the same lowest ID share a class. A row with
    a null ID inherits the class of an exact duplicate that has an ID, or otherwise gets a null class. Empty input
    produces empty output. Other columns are ignored. Non-integer IDs are distinguished by a 64-bit hash.
    """
    classes_df = _compute_classes(docs, spec, id_column, text_column)
    return classes_df.select(F.col("document.id").alias(id_column), "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    spec: NearDuplicateSpec = NearDuplicateSpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep rows that have the lowest ID in their class or have no class, deduplicated by ID and text.

    Retained rows are unchanged. ``versions`` optionally provides additional texts to match the documents on, such as
    their text before cleaning.
    """
    texts_df = union_by_name(
        df.select(id_column, text_column) for df in (docs, versions) if df is not None
    )
    duplicate_lookup = SkewAwareLookup(
        _compute_classes(texts_df, spec, id_column, text_column)
        .groupBy(
            "document",
            F.expr("coalesce(document.id = class_id, class_id IS NULL) AS stays"),
        )
        .count()
        .filter("count > 1 OR NOT stays"),
        ["document"],
        "count",
    )
    flagged_df = duplicate_lookup.attach(
        pack_row(docs, document=document_key(id_column, text_column)),
        ["document"],
        stays="stays",
    )
    return unpack_row(
        flagged_df.filter("stays IS NULL").unionByName(
            flagged_df.filter("stays").dropDuplicates(["document"])
        )
    )


def _compute_classes(
    docs: DataFrame, spec: NearDuplicateSpec, id_column: str, text_column: str
) -> DataFrame:
    has_integer_id = isinstance(docs.select(id_column).schema[0].dataType, IntegralType)
    numeric_id = (
        F.col(id_column).cast("long")
        if has_integer_id
        else F.when(F.isnotnull(id_column), F.xxhash64(id_column))
    )
    texts_df = docs.select(
        document_key(id_column, text_column).alias("document"),
        numeric_id.alias("id"),
        F.col(text_column).alias("text"),
    )
    compute_band_keys = partial(
        band_keys,
        shingle_words=spec.shingle_words,
        bands=spec.bands,
        rows=spec.rows,
        seed=spec.seed,
    )
    hashed_df = texts_df.select(
        "document",
        "id",
        F.expr("unhex(sha2(text, 256)) AS digest"),
        (F.octet_length("text").cast("long") + _TEXT_OVERHEAD_BYTES).alias("size"),
        apply_text_udf(compute_band_keys, "text", "ARRAY<BIGINT>").alias("buckets"),
    )
    signatures_df = materialize_as_table(hashed_df).rows
    distinct_df = materialize_as_table(
        signatures_df.groupBy("digest", "size", "buckets")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .dropna()
    ).rows
    members_df = distinct_df.selectExpr(
        "id", "size", "explode(array_remove(buckets, 0L)) AS bucket"
    )
    components_df = _relabel_by_min_id(
        _link_buckets(members_df, texts_df.drop("document"), spec)
    )
    class_lookup = SkewAwareLookup(
        distinct_df.join(components_df, "id", "left")
        .filter("copies > 1 OR class IS NOT NULL")
        .selectExpr("digest", "copies", "coalesce(class, id) AS class"),
        ["digest"],
        "copies",
    )
    joined_df = class_lookup.attach(
        signatures_df.select("document", "id", "digest"), ["digest"], shared="class"
    )
    classes_df = joined_df.selectExpr(
        "document", "document.id", "coalesce(shared, id) AS class"
    )
    return (
        classes_df if has_integer_id else _relabel_by_min_id(classes_df)
    ).selectExpr("document", "class AS class_id")


def _link_buckets(
    members_df: DataFrame, texts_df: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Return ``id, class`` for texts that are similar to another text in one of their buckets."""
    buckets_df = members_df.groupBy("bucket").agg(
        *map(F.expr, ("min(id) AS leader", "max(id) AS last", "count(*) AS count"))
    )
    leader_lookup = SkewAwareLookup(
        buckets_df.filter("leader < last"), ["bucket"], "count"
    )
    members_df = materialize_as_table(
        leader_lookup.attach(members_df, ["bucket"], "inner", leader="leader")
    ).rows
    leader_groups = store(
        members_df.selectExpr("leader AS bucket", "id", "size").distinct()
    )
    texts_df = materialize_as_table(
        texts_df.join(
            leader_groups.for_join().select("id"), "id", "left_semi"
        ).distinct()
    ).rows

    leader_edges = store(
        _find_similar_pairs(
            leader_groups.rows.selectExpr(
                "*", "id AS class", "id = bucket AS is_probe"
            ),
            texts_df,
            spec,
        )
    )
    components = _find_connected_components(leader_edges)
    non_leaders_df = members_df.filter("id <> leader").join(
        components.for_join(), "id", "left"
    )
    unresolved_df = materialize(
        _filter_multi_class_buckets(
            non_leaders_df.withColumn("class", F.coalesce("class", "id"))
        )
    )
    unresolved_df = materialize(
        unresolved_df.join(
            _filter_by_similarity_bound(unresolved_df, texts_df, spec),
            "id",
            "left_semi",
        )
    )
    extra_edges = store(
        _find_similar_pairs(_filter_multi_class_buckets(unresolved_df), texts_df, spec)
    )
    return (
        _find_connected_components(leader_edges, extra_edges)
        if extra_edges.size
        else components
    ).rows


def _filter_multi_class_buckets(members_df: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple classes, flagging those outside the largest class as probes."""
    buckets_df = (
        members_df.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, class)) AS largest"),
            F.sum("count").alias("count"),
        )
        .filter("largest.count < count")
    )
    multi_class_df = SkewAwareLookup(buckets_df, ["bucket"], "count").attach(
        members_df, ["bucket"], "inner", largest="largest.class"
    )
    return multi_class_df.selectExpr(
        "bucket", "id", "size", "class", "class <> largest AS is_probe"
    )


def _filter_by_similarity_bound(
    members_df: DataFrame, texts_df: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Keep IDs whose shingle weight shared with other classes, an upper bound on similarity, reaches the threshold."""
    shingles_df = materialize_as_table(
        members_df.select("id", "class")
        .distinct()
        .join(texts_df, "id")
        .mapInArrow(
            partial(_emit_shingles, size=spec.shingle_words),
            "id BIGINT, class BIGINT, shingle BIGINT, weight DOUBLE",
        )
    ).rows
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        F.count("*").alias("count"), F.expr("min(class) < max(class) AS is_shared")
    )
    shared_df = SkewAwareLookup(
        shingle_stats_df.filter("is_shared"), ["shingle"], "count"
    ).attach(shingles_df, ["shingle"], "inner")
    return (
        shared_df.groupBy("id")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") > spec.threshold - TOLERANCE)
    )


def _emit_shingles(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            bags = build_shingle_bags(batch["text"][chunk], size)
            row_indices = np.repeat(
                np.arange(chunk.start, chunk.stop), [len(bag.shingles) for bag in bags]
            )
            shingles, weights = map(np.concatenate, zip(*bags))
            columns = [
                *batch.select(["id", "class"]).take(row_indices).columns,
                shingles.view(np.int64),
                weights,
            ]
            yield pa.record_batch(columns, ["id", "class", "shingle", "weight"])


def _find_similar_pairs(
    members_df: DataFrame, texts_df: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Return ``src, dst`` edges that connect each probe to all similar members of its bucket.

    Each bucket is partitioned into a grid of tiles. Probes are replicated across one grid row and members across one
    grid column.
    """
    shingle_words = spec.shingle_words
    threshold = spec.threshold

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), shingle_words)
        probe_indices = np.flatnonzero(tile["is_probe"].to_numpy())
        pairs = np.array(
            [
                *find_spanning_links(
                    bags, tile["class"].to_numpy(), probe_indices, threshold
                )
            ],
            np.int64,
        )
        src, dst = pairs.reshape(-1, 2).T
        return pa.table({"src": tile["id"].take(src), "dst": tile["id"].take(dst)})

    grid_sizes_df = members_df.groupBy("bucket").agg(
        F.expr(f"ceil(sum(if(is_probe, size, 0)) / {spec.tile_bytes}) AS height"),
        F.expr(f"least(ceil(sum(size) / {spec.tile_bytes}), count(*)) AS width"),
        F.count("*").alias("count"),
    )
    grid_row_sql = "pmod(xxhash64(id, 1), height)"
    grid_column_sql = "pmod(xxhash64(id, 2), width)"
    tiles_sql = f"""array_union(
        transform(sequence(0, height - 1), y -> y * width + {grid_column_sql}),
        if(is_probe, transform(sequence(0, width - 1), x -> {grid_row_sql} * width + x), array()))"""
    return (
        SkewAwareLookup(grid_sizes_df, ["bucket"], "count")
        .attach(members_df, ["bucket"], height="height", width="width")
        .join(texts_df, "id")
        .selectExpr("*", f"explode({tiles_sql}) AS tile")
        .selectExpr(
            "bucket",
            "tile",
            "id",
            "class",
            "text",
            f"is_probe AND tile DIV width = {grid_row_sql} AS is_probe",
        )
        .repartition(get_shuffle_partitions(members_df.sparkSession), "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(find_tile_edges, "src BIGINT, dst BIGINT")
    )


def _find_connected_components(*edge_sets: MaterializedResult) -> MaterializedResult:
    """Return ``id, class`` for each vertex. Edges are coalesced into full partitions, which contract in fewer passes."""
    edges_df = union_by_name([edge_set.rows for edge_set in edge_sets])
    num_partitions = max(
        1,
        math.ceil(
            sum(edge_set.size for edge_set in edge_sets)
            / get_block_row_limit(edges_df.sparkSession)
        ),
    )
    return materialize_as_table(
        connected_components(edges_df.coalesce(num_partitions)).toDF("id", "class")
    )


def _relabel_by_min_id(classes_df: DataFrame) -> DataFrame:
    min_ids_df = classes_df.groupBy("class").agg(
        F.min("id").alias("lowest"), F.count("*").alias("count")
    )
    joined_df = SkewAwareLookup(min_ids_df, ["class"], "count").attach(
        classes_df, ["class"], lowest="lowest"
    )
    return joined_df.withColumn("class", F.col("lowest")).select(*classes_df.columns)
