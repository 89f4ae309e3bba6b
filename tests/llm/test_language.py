import math
import random
from collections import Counter
from itertools import product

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
from trisketch.llm.language import (
    UNSEEN_FREQUENCY,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from trisketch.llm.words import tokenize_letters

ALPHABETS = {"xa": "aeioutnrs", "xb": "äöeichtzs", "xc": "абвгдеж"}
LABELED_SCHEMA = "lang STRING, text STRING"


def examples(seed, docs_per_lang, n_words=30):
    rng = random.Random(seed)
    vocab_by_lang = {
        lang: vocabulary(seed, 200, letters) for lang, letters in ALPHABETS.items()
    }
    return [
        (lang, random_text(rng, n_words, vocab_by_lang[lang]))
        for lang in ALPHABETS
        for _ in range(docs_per_lang)
    ]


def pieces(word, order):
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_predict_language(training_rows, text):
    counts = {(lang, order): Counter() for lang in ALPHABETS for order in range(5)}
    for lang, example in training_rows:
        for order in range(5):
            counts[lang, order].update(
                ngram for word in example.split() for ngram in pieces(word, order)
            )
    log_scores = Counter()
    for word in text.split():
        for order in (0, 4, 3, 2, 1):
            if known_ngrams := [
                ngram
                for ngram in pieces(word, order)
                if any(ngram in counts[lang, order] for lang in ALPHABETS)
            ]:
                break
        for lang in ALPHABETS:
            ngram_counts = counts[lang, order]
            log_scores[lang] += sum(
                math.log(ngram_counts[ngram] / ngram_counts.total() or UNSEEN_FREQUENCY)
                for ngram in known_ngrams
            ) / len(known_ngrams)
    likelihoods = {
        lang: math.exp(total / len(text.split())) for lang, total in log_scores.items()
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_df(
            spark,
            [*examples(1, 10), (None, "tot"), ("xa", None), ("zz", "12")],
            LABELED_SCHEMA,
        )
    )


def test_scores_match_reference_at_every_backoff_level(spark, model):
    texts = [
        *(text for _, text in examples(1, 1, 2) + examples(2, 2, 2)),
        "qtq",
        "tse",
        "qqeiq sжs",
    ]
    for row in identify_language(
        create_numbered_text_df(spark, texts), model
    ).collect():
        expected_lang, expected_score = reference_predict_language(
            examples(1, 10), row.text
        )
        assert (row.lang_pred, row.score) == (
            expected_lang,
            pytest.approx(expected_score, abs=1e-4),
        )


def test_model_fit_on_small_sample_generalizes_to_unseen_words(spark, large_data_paths):
    model = fit_language_model(
        create_df(spark, examples(3, 60), LABELED_SCHEMA), documents_per_language=20
    )
    held_out_predictions = identify_language(
        create_df(spark, examples(4, 30), LABELED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang for row in held_out_predictions)


def test_model_with_over_a_million_features_is_not_truncated(spark):
    words = [
        "".join(letters)
        for letters in product("abcdefgh", "abcdefghijklm", *["nopqrstuvw"] * 4)
    ]
    model = fit_language_model(
        create_df(
            spark, [("xa", " ".join(words[n::20])) for n in range(20)], LABELED_SCHEMA
        )
    )
    assert (
        len(words) > 10**6
        and np.isin(
            tokenize_letters(pa.array(words)).hashes().view(np.int64), model.features
        ).all()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = examples(1, 1, 20_000)[0][1] + " " + examples(1, 1, 80_000)[2][1]
    rows = [
        (1, None),
        (2, ""),
        (None, "12 ?! \u0301"),
        (3, long_text),
        (3, long_text),
        (4, "語"),
    ]
    docs = add_conflicting_columns(create_text_df(spark, rows), "found", "score")
    result_df = identify_language(docs, model)
    predictions = result_df.select("lang_pred", "score").collect()
    assert (
        predictions[:3] == [("und", 0.0)] * 3
        and predictions[3] == predictions[4]
        and predictions[3].lang_pred == "xc"
    )
    assert predictions[5].lang_pred in ALPHABETS and predictions[5].score < 0.4
    assert_columns_preserved(result_df, "found")
    assert filter_by_language_score(docs, model).collect() == docs.collect()[3:5]


def test_handles_ties_and_empty_input(spark):
    tied_model = fit_language_model(
        create_df(spark, [("b", "same"), ("a", "same")], LABELED_SCHEMA)
    )
    assert identify_language(
        create_numbered_text_df(spark, ["same"]), tied_model
    ).first()[2:] == ("a", 0.5)
    empty_model = fit_language_model(create_df(spark, [], LABELED_SCHEMA))
    assert (
        identify_language(create_numbered_text_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_language(create_numbered_text_df(spark, []), empty_model).collect()
        == []
    )
