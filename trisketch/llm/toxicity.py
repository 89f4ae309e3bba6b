"""Toxicity scoring with two class-conditional bigram models and interpolated Kneser-Ney smoothing.

With discount D, the probability of word w following word v in class c is

    P_c(w | v) = s_c(v, w) * (n(v, w) - D) / n_c(v)  +  backoff_c(v) * P_c(w)
    P_c(w)     = s_c(w) * (T(w) - D) / T_c           +  backoff_c    * P(w)

where n is the bigram count, T(w) is the continuation count (the number of distinct words seen before w), s_c is the
class's share of a count, and P(w) is estimated from the pooled continuation counts of both classes.

Most n-grams are too rare for a reliable estimate of their class share, and their noise would outweigh the few words
that make a text toxic, so the class share also backs off. A bigram uses its own share only if it is significantly
toxic or non-toxic, and otherwise falls back to that of its last word. A word uses its own share only if it is
significantly toxic, and otherwise falls back to the sample prior. Since toxic texts consist mostly of ordinary
language, the toxic model is then interpolated with the ordinary one, which caps how much any word can lower the score.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import deterministic_randint
from trisketch.llm.arrays import find_sorted, release_memory
from trisketch.llm.frames import pack_row, unpack_row
from trisketch.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    apply_text_udf,
    iter_text_chunks,
)
from trisketch.validation import require_positive
from trisketch.workspace import store

DISCOUNT = 0.75
# An n-gram uses its own class share if its odds ratio exceeds this threshold by the given number of standard errors.
# Bigrams need stronger evidence because they are far more numerous and near-duplicate texts inflate their counts.
MIN_ODDS_RATIO = 3.0
WORD_STANDARD_ERRORS = 2.0
PAIR_STANDARD_ERRORS = 4.0
# Interpolation weight of the ordinary model in the toxic model.
ORDINARY_WEIGHT = 0.75
# The score is a posterior that scales the per-word log-likelihood ratio by an effective length of at most this value.
PASSAGE_WORDS = 250

_CLASSES = ("ordinary", "toxic")
# Sentinel hash for the start-of-text token.
_START_TOKEN_HASH = 0
# Sampling selects whole levels (log-scale hash buckets), each holding about 2% more texts than the previous one.
_LEVELS_PER_DOUBLING = 32


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted 64-bit word hashes (``words``) and bigram keys (``pairs``), with lookup tables of one column per class.

    ``discounted`` is the first term of the bigram probability. The last row of each table is used for unseen entries.
    """

    words: np.ndarray
    word_probability: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray
    prior: float

    def log_likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``length`` in words and its log-likelihood under the ``ordinary`` and ``toxic`` models."""
        tokenized = tokenize_alphanumeric(texts)
        context_ids, word_ids = _lookup_bigram_values(
            tokenized, find_sorted(self.words, _hash_vocabulary(tokenized))
        )
        # Look up the keys in sorted order for better CPU cache locality.
        unique_keys, inverse = np.unique(
            context_ids << 32 | word_ids, return_inverse=True
        )
        bigram_ids = find_sorted(self.pairs, unique_keys)[inverse]
        ordinary, toxic = (
            self.discounted[bigram_ids]
            + self.backoff[context_ids] * self.word_probability[word_ids]
        ).T
        likelihoods = (ordinary, toxic + ORDINARY_WEIGHT * (ordinary - toxic))
        text_indices = tokenized.owners()
        log_sums = (
            np.bincount(text_indices, np.log(probs), len(texts)).astype(np.float64)
            for probs in likelihoods
        )
        return pa.StructArray.from_arrays(
            [tokenized.lengths, *log_sums], ["length", *_CLASSES]
        )


def label_documents(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 50_000, seed: int = 0
) -> DataFrame:
    """Return ``text, toxic`` for a seeded sample of about ``rows_per_class`` labels (``doc_id, toxic``) per class.

    Labels are sampled before the join so they are small enough to broadcast, which avoids shuffling the documents.
    Null labels and labels without a matching document are dropped. Either input may be empty.
    """
    require_positive(rows_per_class=rows_per_class)
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    class_counts = dict(labels.groupBy("toxic").count().collect())
    class_size = F.when(F.col("toxic"), class_counts.get(True, 1)).otherwise(
        class_counts.get(False, 1)
    )
    sampled_labels = store(
        labels.filter(
            deterministic_randint(class_size, seed, "doc_id") < rows_per_class
        ).distinct()
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels.for_join(), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity_model(
    labeled: DataFrame,
    *,
    bytes_per_class: int = 8 << 20,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the model on a seeded sample of whole texts, limited to ``bytes_per_class`` bytes per label.

    This is the only size limit. The model retains every word and bigram in the sample and uses about twice the
    sample size in memory per task. Texts are deduplicated per label. Rows with a null label or no words are ignored,
    as are texts larger than the limit. With no training data, every text scores 0.25.
    """
    require_positive(bytes_per_class=bytes_per_class)
    texts = labeled.select(
        F.col(text_column).alias("text"),
        F.col(label_column).cast("boolean").alias("toxic"),
    )
    model = _build_smoothed_model(
        _sample_texts_by_class(texts.dropna(), bytes_per_class, seed)
        .mapInArrow(_extract_bigrams, "context BIGINT, word BIGINT, toxic BOOLEAN")
        .groupBy("context", "word")
        .agg(F.expr("int(count(*)) AS count"), F.expr("int(count_if(toxic)) AS toxic"))
        .toArrow()
    )
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` between 0 and 1 and the per-word ``toxic_log_likelihood`` and ``ordinary_log_likelihood``.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get the same score and
    empty input gives empty output. A text that is null or has no words gets log-likelihoods of 0 and the prior as its
    score. Existing columns with the same names are overwritten.
    """
    log_sums = apply_text_udf(
        model.log_likelihoods,
        text_column,
        "length BIGINT, ordinary DOUBLE, toxic DOUBLE",
    )
    likelihoods_df = pack_row(docs, sums=log_sums).select("row", "sums.*")
    length = F.col("length")
    ordinary, toxic = (F.col(name) / F.greatest(length, F.lit(1)) for name in _CLASSES)
    log_ratio = (toxic - ordinary) * length * PASSAGE_WORDS / (length + PASSAGE_WORDS)
    score = (
        1 + F.tanh((log_ratio + math.log(model.prior / (1 - model.prior))) / 2)
    ) / 2
    return unpack_row(
        likelihoods_df,
        score=score,
        toxic_log_likelihood=toxic,
        ordinary_log_likelihood=ordinary,
    )


def _sample_texts_by_class(texts: DataFrame, max_bytes: int, seed: int) -> DataFrame:
    """Hash each text to a level and keep, per class, the distinct texts of the lowest levels that fit ``max_bytes``."""
    hashed = texts.withColumns(
        {
            "lot": deterministic_randint(2**62, seed, "text") + 1,
            "size": F.octet_length("text"),
        }
    )
    candidates = hashed.filter(F.col("size") <= max_bytes).withColumn(
        "level", F.floor(_LEVELS_PER_DOUBLING * F.log2("lot"))
    )
    max_level_by_class = dict(
        candidates.drop("text")
        .distinct()
        .groupBy("toxic", "level")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "so_far", F.sum("size").over(Window.partitionBy("toxic").orderBy("level"))
        )
        .filter(F.col("so_far") <= max_bytes)
        .groupBy("toxic")
        .max("level")
        .collect()
    )
    max_level = F.when(F.col("toxic"), max_level_by_class.get(True, -1)).otherwise(
        max_level_by_class.get(False, -1)
    )
    return (
        candidates.filter(F.col("level") <= max_level)
        .select("text", "toxic")
        .distinct()
    )


def _hash_vocabulary(tokenized: TokenizedTexts) -> np.ndarray:
    """Return the vocabulary hashes followed by the start token hash."""
    return np.append(tokenized.hashes().view(np.int64), _START_TOKEN_HASH)


def _lookup_bigram_values(
    tokenized: TokenizedTexts, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the previous and current word of each bigram in ``values``, ordered as in ``_hash_vocabulary``."""
    word_values = values[tokenized.ids]
    context_values = np.roll(word_values, 1)
    context_values[tokenized.offsets[:-1][tokenized.lengths > 0]] = values[-1]
    return context_values, word_values


def _extract_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            tokenized = tokenize_alphanumeric(batch["text"][chunk])
            columns = [
                *_lookup_bigram_values(tokenized, _hash_vocabulary(tokenized)),
                batch["toxic"][chunk].take(tokenized.owners()),
            ]
            yield pa.record_batch(columns, ["context", "word", "toxic"])


def _build_smoothed_model(counts: pa.Table) -> ToxicityModel:
    words = np.union1d(counts["word"].unique(), [_START_TOKEN_HASH])
    bigrams = find_sorted(words, counts["context"].to_numpy()) << 32 | find_sorted(
        words, counts["word"].to_numpy()
    )
    order = np.argsort(bigrams)
    bigrams, count, toxic_count = (
        values[order]
        for values in (bigrams, counts["count"].to_numpy(), counts["toxic"].to_numpy())
    )
    context_ids = (bigrams >> 32).astype(np.int32)
    word_ids = bigrams.astype(np.int32)
    num_rows = len(words) + 1

    # Each distinct bigram adds 1 to its word's continuation count, split by class in proportion to its occurrences.
    continuations = np.bincount(word_ids, minlength=num_rows)
    toxic_continuations = np.bincount(word_ids, toxic_count / count, num_rows)
    prior = (toxic_continuations.sum() + 1) / (len(bigrams) + 4)
    seen_ids = np.flatnonzero(continuations)
    word_share = np.full(num_rows, prior)
    toxic_ids = seen_ids[
        _is_significantly_above(
            toxic_continuations[seen_ids],
            continuations[seen_ids],
            prior,
            WORD_STANDARD_ERRORS,
        )
    ]
    word_share[toxic_ids] = np.minimum(
        toxic_continuations[toxic_ids] / continuations[toxic_ids], 1
    )
    bigram_share = np.where(
        _is_significantly_above(count - toxic_count, count, 0.5, PAIR_STANDARD_ERRORS),
        prior,
        word_share[word_ids],
    )
    bigram_share = np.where(
        _is_significantly_above(toxic_count, count, prior, PAIR_STANDARD_ERRORS),
        toxic_count / count,
        bigram_share,
    )

    # Out-of-vocabulary words get the same total probability mass as the words seen in only one context.
    pooled_counts = np.append(
        continuations[:-1], max(np.count_nonzero(continuations == 1), 1)
    )
    unigram_discounted, unigram_backoff = _discount_counts(
        np.zeros_like(seen_ids), 1, continuations[seen_ids], word_share[seen_ids], prior
    )
    word_probability = unigram_backoff * (pooled_counts / pooled_counts.sum())[:, None]
    word_probability[seen_ids] += unigram_discounted
    discounted, backoff = _discount_counts(
        context_ids, num_rows, count, bigram_share, prior
    )
    return ToxicityModel(
        words,
        word_probability,
        backoff,
        bigrams,
        np.pad(discounted, [(0, 1), (0, 0)]),
        float(prior),
    )


def _is_significantly_above(
    successes: np.ndarray, trials: np.ndarray, expected: float, z_score: float
) -> np.ndarray:
    """Check whether the odds at the Wilson lower bound exceed ``MIN_ODDS_RATIO`` times the odds of ``expected``."""
    margin = z_score * np.sqrt(
        successes * np.maximum(1 - successes / trials, 0) + z_score**2 / 4
    )
    lower_bound = (successes + z_score**2 / 2 - margin) / (trials + z_score**2)
    return lower_bound * (1 - expected) > MIN_ODDS_RATIO * expected * (1 - lower_bound)


def _discount_counts(
    group_ids: np.ndarray,
    num_groups: int,
    count: np.ndarray,
    toxic_share: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per class, each count's discounted probability within its group and each group's backoff weight.

    Each group also gets one pseudo-count for unseen events, split by the class prior and assigned entirely to backoff.
    """
    discounted = np.zeros((len(count), 2), np.float32)
    backoff = np.zeros((num_groups, 2))
    for class_index, (share, pseudo_count) in enumerate(
        [(1 - toxic_share, 1 - prior), (toxic_share, prior)]
    ):
        group_totals = np.bincount(group_ids, share * count, num_groups) + pseudo_count
        discounted[:, class_index] = (
            share * (count - DISCOUNT) / group_totals[group_ids]
        )
        backoff[:, class_index] = (
            DISCOUNT * np.bincount(group_ids, share, num_groups) + pseudo_count
        ) / group_totals
    return discounted, backoff
