"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def vocabulary(seed, size=400, letters="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(size)]


def random_text(rng, n_words, words=vocabulary(0)):
    return " ".join(rng.choices(words, k=n_words))


def create_text_df(spark, rows):
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def create_numbered_text_df(spark, texts):
    return create_text_df(spark, list(enumerate(texts)))


def add_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal columns. Each holds its own name as its value."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in ("row", "count", "_shards", "a.b", *column_names)
        ),
    )


def assert_columns_preserved(result_df, *column_names):
    column_names = ("row", "count", "_shards", "a.b", *column_names)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {
        tuple(row[name] for name in column_names) for row in result_df.collect()
    } == {column_names}
