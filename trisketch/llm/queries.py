"""Queries that run the corpus operators on full input tables with the standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.centroids import (
    assign_clusters,
    describe_clusters,
    fit_centroids,
    quantize,
)
from trisketch.llm.compression_bands import add_compression_metrics, narrow_bands
from trisketch.llm.decontamination import measure_contamination
from trisketch.llm.language import fit_language_model, identify_language
from trisketch.llm.licenses import scan_licenses
from trisketch.llm.line_dedup import remove_repeated_lines
from trisketch.llm.mixing import plan_repetitions, assign_cyclic_weights, word_count
from trisketch.llm.near_duplicates import assign_duplicate_classes
from trisketch.llm.positional_index import build_index
from trisketch.llm.text_statistics import STATISTIC_COLUMNS, add_text_statistics
from trisketch.llm.toxicity import fit_toxicity_model, label_documents, score_toxicity
from trisketch.llm.url_filter import ALLOW, BLOCK, classify_urls
from trisketch.llm.words import configure_small_arrow_batches
from trisketch.workspace import materialize, store, materialize_as_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_EPOCHS = 1.5
MAX_EPOCHS = 2.0
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table such as ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a 1.5-epoch mix, capped at 2 epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    plan = plan_repetitions(
        doc_sizes, weights, epochs=MIX_EPOCHS, max_epochs=MAX_EPOCHS, size=F.col("size")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (one of five)."""
    configure_small_arrow_batches(spark)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    labeled = label_documents(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, fit_toxicity_model(labeled))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the matching sentences as comma-separated lists."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    list_columns = (
        F.array_join(name, ",").alias(name)
        for name in ("licenses", "license_sentences")
    )
    return scanned.select("doc_id", *list_columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using 5-word shingles and a similarity threshold of 0.8."""
    configure_small_arrow_batches(spark)
    classes = assign_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return classes.selectExpr(
        "doc_id", "class_id", "NOT doc_id <=> class_id AS is_duplicate"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(pages, rules).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (one of three)."""
    configure_small_arrow_batches(spark)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within character edit distance 1 of an earlier line."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark, including a digest of the matched item ids."""
    configure_small_arrow_batches(spark)
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "id AS doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=8, 10 iterations), with the inertia and a digest of its centroid."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    points = materialize_as_table(
        quantize(vectors, dimensions=64).select("vec_id", "point")
    )
    centroids = fit_centroids(points.rows, clusters=8, rounds=10, seed=3)
    assignments = store(
        assign_clusters(points.rows, centroids).drop("point"), inertia="sum(distance)"
    )
    points.discard()
    clusters = describe_clusters(assignments.rows, centroids).selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )
    inertia = F.lit(assignments.figures["inertia"]).cast("long").alias("inertia")
    joined = assignments.rows.join(F.broadcast(clusters), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they have enough words, at most 50% repetition and a typical compression ratio."""
    configure_small_arrow_batches(spark)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & F.isnull("reason")}
    flagged = add_compression_metrics(
        add_text_statistics(docs), narrow_bands(docs)
    ).withColumns(flags)
    return flagged.select(
        "doc_id", *STATISTIC_COLUMNS, *flags, "compression_ratio", "reason"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
