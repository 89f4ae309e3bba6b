"""Build a training mix from raw documents: language filtering, line dedup, near-dedup, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, including any extra ones. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.decontamination import drop_contaminated
from trisketch.llm.frames import document_key, pack_row, unpack_row
from trisketch.llm.language import fit_language_model, filter_by_language_score
from trisketch.llm.line_dedup import remove_repeated_lines
from trisketch.llm.mixing import mix_sources, assign_cyclic_weights
from trisketch.llm.near_duplicates import drop_near_duplicates
from trisketch.llm.queries import (
    MAX_EPOCHS,
    MIX_EPOCHS,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from trisketch.llm.words import configure_small_arrow_batches
from trisketch.workspace import store, materialize_as_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labeled languages.

    Drops texts that are null, contain no letters or are an even mix of languages. A null ``lang`` alone does not
    exclude a document. If no document is labeled, only texts without letters are dropped.
    """
    configure_small_arrow_batches(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Documents that had no lines pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return unpack_row(retained_df, "text", n_chars=F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each group of exact or near duplicates. Null texts never count as duplicates.

    Line dedup reduces a near duplicate to just the lines that differ, so a document that has lost lines is compared
    using both its current text and its original text from the ``documents`` table.
    """
    configure_small_arrow_batches(spark)
    return drop_near_duplicates(
        docs,
        versions=_get_other_text_versions(
            docs, read_corpus_table(spark, sf_dir, "documents")
        ),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    configure_small_arrow_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target weight. ``epoch`` numbers the copies.

    A null source is its own group, a null text counts as zero words, and rows sharing an id get equal copy counts.
    Adds ``source_size``, ``target``, ``copies`` and ``epoch``, overwriting any existing columns with those names.
    """
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        epochs=MIX_EPOCHS,
        max_epochs=MAX_EPOCHS,
    )


def _get_other_text_versions(docs: DataFrame, original_docs: DataFrame) -> DataFrame:
    """Return the original documents whose id appears in ``docs`` with different text. Compares only ids and hashes."""
    doc_key = document_key("doc_id", "text")
    current_keys = docs.select(doc_key.alias("now")).distinct()
    original_keys = original_docs.select(doc_key.alias("document")).distinct()
    changed_keys = store(
        original_keys.join(
            current_keys,
            F.expr("document.id = now.id AND document <> now"),
            "left_semi",
        )
    )
    return original_docs.select("doc_id", "text", doc_key.alias("document")).join(
        changed_keys.for_join(), "document", "left_semi"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir)).rows
    return docs
