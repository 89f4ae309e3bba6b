"""Word-based language identification with character n-gram backoff (Jauhiainen, Linden and Jauhiainen, 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean over its known 4-grams, backing off to 3-grams and so on. A text's score for a language is the mean over its words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.arrays import expand_ranges, sizes_to_offsets, mix64
from trisketch.llm.frames import pack_row, unpack_row
from trisketch.llm.words import (
    TokenizedTexts,
    tokenize_letters,
    apply_text_udf,
    iter_text_chunks,
)
from trisketch.operators.skew import SkewAwareLookup
from trisketch.validation import require_positive
from trisketch.workspace import materialize_as_table

UNDETERMINED = "und"
NGRAM_ORDERS = (4, 3, 2, 1)
# Relative frequency floor, applied to words and n-grams that are unseen or rarer than this in a language.
UNSEEN_FREQUENCY = 1e-7

_WORD_ORDER = 0
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"


@dataclass(frozen=True)
class LanguageModel:
    """Parallel arrays of word or n-gram hash, language index and gain, sorted by hash.

    The gain is the log of the feature's relative frequency divided by ``UNSEEN_FREQUENCY``, floored at 0.
    """

    languages: list[str]
    features: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = tokenize_letters(texts)
        text_idx = words.owners()
        totals = [
            np.bincount(text_idx, gains[words.ids], len(texts))
            for gains in self._word_gains(words).T
        ]
        means = np.column_stack(totals) / np.maximum(words.lengths, 1)[:, None]
        confidence = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        predicted = pc.if_else(
            has_letter,
            pa.array(self.languages).take(means.argmax(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [predicted, pc.if_else(has_letter, confidence, 0.0)], ["lang_pred", "score"]
        )

    def _word_gains(self, words: TokenizedTexts) -> np.ndarray:
        """Return a gain matrix with one row per vocabulary word and one column per language."""
        vocab_size = len(words.vocabulary)
        gains, is_known = self._mean_gains(
            np.arange(vocab_size), words.hashes().view(np.int64), vocab_size
        )
        unknown = np.flatnonzero(~is_known)
        for order in NGRAM_ORDERS:
            gains[unknown], is_known = self._mean_gains(
                *_hash_ngrams(words.vocabulary.take(unknown), order), len(unknown)
            )
            unknown = unknown[~is_known]
        return gains

    def _mean_gains(
        self, word_idx: np.ndarray, features: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gains over known features for each of ``size`` words, and a mask of the words that have any."""
        starts = np.searchsorted(self.features, features)
        n_entries = np.searchsorted(self.features, features, "right") - starts
        feature_idx, entry_idx = expand_ranges(starts, n_entries)
        n_languages = len(self.languages)
        totals = np.bincount(
            word_idx[feature_idx] * n_languages + self.language[entry_idx],
            self.gain[entry_idx],
            size * n_languages,
        )
        n_known = np.bincount(word_idx[n_entries > 0], minlength=size)
        return (
            totals.reshape(size, n_languages) / np.maximum(n_known, 1)[:, None],
            n_known > 0,
        )


def fit_language_model(
    labeled_docs: DataFrame,
    *,
    documents_per_language: int = 10_000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit word and n-gram frequencies on a sample of about ``documents_per_language`` full texts per language.

    Texts are sampled by hash and deduplicated. The sample size is the only limit on model size: every word and n-gram
    in the sample is kept, at 16 bytes each in every task. Rows with a null label or no letters are ignored. If there
    is no usable training data, the model's only language is ``und``.
    """
    require_positive(documents_per_language=documents_per_language)
    texts = labeled_docs.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    doc_counts = SkewAwareLookup(
        texts.filter("lang IS NOT NULL").groupBy("lang").count(), ["lang"], "count"
    )
    feature_counts = materialize_as_table(
        doc_counts.attach(texts.dropna(), ["lang"], documents="count")
        .filter(F.pmod(F.xxhash64("text"), "documents") < documents_per_language)
        .distinct()
        .mapInArrow(
            _count_features, "lang STRING, order INT, feature BIGINT, count BIGINT"
        )
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
    )
    group_keys = ["lang", "order"]
    totals = feature_counts.rows.groupBy(*group_keys).agg(
        F.sum("count").alias("total"), F.count("*").alias("features")
    )
    entries = (
        SkewAwareLookup(totals, group_keys, "features")
        .attach(feature_counts.rows, group_keys, total="total")
        .selectExpr(
            "lang",
            "feature",
            f"float(ln(greatest(count / total / {UNSEEN_FREQUENCY}, 1))) AS gain",
        )
        .toArrow()
        .sort_by("feature")
    )
    feature_counts.discard()
    languages = sorted(entries["lang"].unique().to_pylist()) or [UNDETERMINED]
    language_idx = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()
    return LanguageModel(
        languages,
        entries["feature"].to_numpy(),
        language_idx,
        entries["gain"].to_numpy(),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the posterior for an average word, which is low for mixed-language texts.

    Rows are classified independently on their full text with no shuffle, and empty input gives empty output. Texts
    that are null or have no letters get ``und`` with score 0. Ties go to the language that sorts first. Existing
    columns with the same names are overwritten.
    """
    predictions = pack_row(
        docs, found=apply_text_udf(model.predict, text_column, _PREDICTION_SCHEMA)
    )
    return unpack_row(predictions.select("row", "found.*"), "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, without adding columns."""
    return docs.filter(
        apply_text_udf(model.predict, text_column, _PREDICTION_SCHEMA)["score"]
        >= min_score
    )


def _hash_ngrams(vocabulary: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram, padding each word with a space on both sides."""
    padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_idx, starts = expand_ranges(
        sizes_to_offsets(lengths)[:-1], np.maximum(lengths - order + 1, 0)
    )
    hashes = mix64(np.full(len(starts), order, np.uint64))
    for offset in range(order):
        hashes = mix64(hashes + code_points[starts + offset])
    return word_idx, hashes.view(np.int64)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(texts):
                for order, features, counts in _extract_features(
                    tokenize_letters(texts[chunk])
                ):
                    key_arrays = [
                        pa.repeat(language, len(features)),
                        np.full(len(features), order, np.int32),
                    ]
                    yield pa.record_batch(
                        [*key_arrays, features, counts],
                        ["lang", "order", "feature", "count"],
                    )


def _extract_features(
    words: TokenizedTexts,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    yield _WORD_ORDER, words.hashes().view(np.int64), counts
    for order in NGRAM_ORDERS:
        word_idx, hashes = _hash_ngrams(words.vocabulary, order)
        features, feature_idx = np.unique(hashes, return_inverse=True)
        yield order, features, np.bincount(feature_idx, counts[word_idx]).astype(
            np.int64
        )
