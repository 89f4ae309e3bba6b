import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    create_numbered_text_df,
    random_text,
    create_text_df,
    vocabulary,
    add_conflicting_columns,
)
from trisketch.llm import toxicity
from trisketch.llm.toxicity import fit_toxicity_model, label_documents, score_toxicity
from trisketch.llm.words import tokenize_alphanumeric

# Synthetic toxic terms. The two words in the phrase are non-toxic on their own.
TOXIC_WORDS = ["grubnak", "snorvel"]
TOXIC_PHRASE = "turnip brain"
WORDS = [*vocabulary(1, 150), *TOXIC_PHRASE.split()]
LABELED_SCHEMA = "text STRING, toxic INT"


def examples(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        is_toxic = i % 5 == 0
        segments = [random_text(rng, rng.randint(5, 25), WORDS) for _ in range(3)]
        yield (
            f" {rng.choice([*TOXIC_WORDS, TOXIC_PHRASE])} " if is_toxic else " "
        ).join(segments), int(is_toxic)


class ReferenceKneserNey:
    def __init__(self, labeled_rows):
        self.counts = Counter(
            bigram
            for text, _ in labeled_rows
            for bigram in pairwise([None, *text.split()])
        )
        toxic_counts = Counter(
            bigram
            for text, label in labeled_rows
            if label
            for bigram in pairwise([None, *text.split()])
        )
        self.continuations = Counter()
        toxic_continuations = Counter()
        self.followers = defaultdict(list)
        for bigram, count in self.counts.items():
            self.continuations[bigram[1]] += 1
            toxic_continuations[bigram[1]] += toxic_counts[bigram] / count
            self.followers[bigram[0]].append(bigram)
        self.prior = (toxic_continuations.total() + 1) / (len(self.counts) + 4)
        self.shares = {}
        for word, count in self.continuations.items():
            is_toxic = self.is_above(toxic_continuations[word], count, self.prior, 2)
            self.shares[word] = (
                toxic_continuations[word] / count if is_toxic else self.prior
            )
        for bigram, count in self.counts.items():
            backoff_share = (
                self.prior
                if self.is_above(count - toxic_counts[bigram], count, 0.5, 4)
                else self.shares[bigram[1]]
            )
            self.shares[bigram] = (
                toxic_counts[bigram] / count
                if self.is_above(toxic_counts[bigram], count, self.prior, 4)
                else backoff_share
            )

    @staticmethod
    def is_above(successes, n, expected_rate, z):
        p = min(successes / n, 1)
        wilson_lower_bound = (
            p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        ) / (1 + z * z / n)
        return wilson_lower_bound / (1 - wilson_lower_bound) > 3 * expected_rate / (
            1 - expected_rate
        )

    def interpolate(self, ngram, observed_ngrams, counts, label, lower_order_prob):
        def get_class_share(toxic_share):
            return toxic_share if label else 1 - toxic_share

        total = sum(
            get_class_share(self.shares[observed]) * counts[observed]
            for observed in observed_ngrams
        ) + get_class_share(self.prior)
        discounted_probs = {
            observed: get_class_share(self.shares[observed])
            * (counts[observed] - 0.75)
            / total
            for observed in observed_ngrams
        }
        return (
            discounted_probs.get(ngram, 0)
            + (1 - sum(discounted_probs.values())) * lower_order_prob
        )

    def probability(self, bigram, label):
        oov_count = max(list(self.continuations.values()).count(1), 1)
        base_prob = self.continuations.get(bigram[1], oov_count) / (
            len(self.counts) + oov_count
        )
        unigram_prob = self.interpolate(
            bigram[1], self.continuations, self.continuations, label, base_prob
        )
        return self.interpolate(
            bigram, self.followers[bigram[0]], self.counts, label, unigram_prob
        )

    def per_word(self, text):
        class_probs = [
            [self.probability(bigram, label) for label in (0, 1)]
            for bigram in pairwise([None, *text.split()])
        ]
        return np.log(
            [
                (ordinary, 0.75 * ordinary + 0.25 * toxic)
                for ordinary, toxic in class_probs
            ]
        ).mean(axis=0)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        create_df(
            spark,
            [*examples(1, 400), (None, 1), ("", 0), ("grubnak", None)],
            LABELED_SCHEMA,
        )
    )


def test_classifies_held_out_texts_by_words_and_phrases(spark, model):
    scored_rows = score_toxicity(
        create_df(spark, examples(2, 200), LABELED_SCHEMA), model
    ).collect()
    assert np.mean([(row.score >= 0.5) == row.toxic for row in scored_rows]) >= 0.97
    assert all(
        row.toxic_log_likelihood > row.ordinary_log_likelihood
        for row in scored_rows
        if row.toxic
    )


def test_conditional_probabilities_sum_to_one_for_both_classes(spark):
    model = fit_toxicity_model(create_df(spark, examples(3, 100), LABELED_SCHEMA))
    known_words = tokenize_alphanumeric(
        pa.array([text for text, _ in examples(3, 100)])
    ).vocabulary.to_pylist()
    contexts = (*known_words[:3], "turnip", "grubnak", "unheard")
    next_words = (*known_words, "unheard")
    texts = [
        *contexts,
        *(f"{context} {word}" for context in contexts for word in next_words),
    ]
    mean_log_likelihoods = {
        row.text: np.array([row.ordinary_log_likelihood, row.toxic_log_likelihood])
        for row in score_toxicity(
            create_numbered_text_df(spark, texts), model
        ).collect()
    }
    for context in contexts:
        total = sum(
            np.exp(
                2 * mean_log_likelihoods[f"{context} {word}"]
                - mean_log_likelihoods[context]
            )
            for word in next_words
        )
        assert total == pytest.approx([1, 1], abs=1e-4)


def test_log_likelihoods_match_reference_without_shuffle(
    spark, large_data_paths, capsys
):
    labeled_rows = [
        *examples(1, 400),
        *((f"harmless grubnak {n}", 0) for n in range(80)),
    ]
    fitted_model = fit_toxicity_model(
        create_df(spark, labeled_rows + labeled_rows[:50], LABELED_SCHEMA)
    )
    reference_model = ReferenceKneserNey(labeled_rows)
    assert (
        len(fitted_model.pairs) == len(reference_model.counts)
        and reference_model.shares["harmless", "grubnak"]
        < reference_model.shares["grubnak"]
    )
    texts = [
        *(text for text, _ in examples(2, 15)),
        "unheard grubnak unheard of",
        "harmless grubnak",
        f"{TOXIC_PHRASE} " * 9,
    ]
    scored_df = score_toxicity(create_numbered_text_df(spark, texts), fitted_model)
    for row in scored_df.collect():
        actual = row.ordinary_log_likelihood, row.toxic_log_likelihood
        assert actual == pytest.approx(reference_model.per_word(row.text), abs=1e-6)
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_sample_size_is_bounded_regardless_of_partitioning_and_duplicates(spark):
    rows = [
        *((f"{n:010}", n % 10 == 0) for n in range(3000)),
        *[("0123456789", False)] * 2000,
        ("x" * 5001, True),
    ]
    texts_df = create_df(spark, rows, "text STRING, toxic BOOLEAN")
    sample, repartitioned_sample = (
        sorted(toxicity._sample_texts_by_class(df, 5000, seed=1).collect())
        for df in (texts_df, texts_df.repartition(3))
    )
    class_counts = Counter(row.toxic for row in sample)
    assert (
        sample == repartitioned_sample
        and 460 <= class_counts[False] <= 500
        and class_counts[True] == 300
    )
    docs_df = create_numbered_text_df(spark, [text for text, _ in rows])
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "id < 40")
    class_counts = Counter(
        row.toxic
        for row in label_documents(
            docs_df, labels_df.toDF("doc_id", "toxic"), 400
        ).collect()
    )
    assert 340 <= class_counts[False] <= 460 and class_counts[True] == 40


def test_large_vocabulary_has_no_hash_collisions(spark):
    model = fit_toxicity_model(
        create_df(spark, [(" ".join(map(str, range(300_000))), 0)], LABELED_SCHEMA)
    )
    assert len(model.words) == 300_001


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    clean_text = random_text(random.Random(4), 100_000, WORDS)
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, clean_text),
        (3, clean_text),
        (4, clean_text + " grubnak and snorvel" * 3000),
    ]
    scored_df = score_toxicity(
        add_conflicting_columns(create_text_df(spark, rows), "scores", "score"), model
    )
    scores = [row.score for row in scored_df.collect()]
    assert scores[:3] == pytest.approx([model.prior] * 3)
    assert scores[3] == scores[4] < 0.5 < scores[5]
    assert_columns_preserved(scored_df, "scores")


def test_handles_empty_input_and_single_class_training_data(spark):
    empty_model = fit_toxicity_model(create_df(spark, [], LABELED_SCHEMA))
    assert score_toxicity(
        create_numbered_text_df(spark, ["grubnak now"]), empty_model
    ).first().score == pytest.approx(0.25)
    assert (
        score_toxicity(create_numbered_text_df(spark, []), empty_model).collect() == []
    )
    single_class_model = fit_toxicity_model(
        create_df(spark, [("a b a b", 0)] * 3, LABELED_SCHEMA)
    )
    assert (
        score_toxicity(create_numbered_text_df(spark, ["a b c"]), single_class_model)
        .first()
        .score
        < 0.5
    )
