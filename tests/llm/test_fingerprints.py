import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.helpers import create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    create_numbered_text_df,
    random_text,
    create_text_df,
    vocabulary,
    add_conflicting_columns,
)
from trisketch.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_documents,
    fingerprint_similarity,
    weighted_samples,
)

GOLDEN_GAMMA = 0x9E3779B97F4A7C15
TEXT_PAIRS = [
    ("a b c d", "c d e f"),
    ("a " * 9 + "b", "a " + "b " * 9),
    ("a", "a " * 4),
    ("a b", "c d"),
    tuple(random_text(random.Random(seed), 300, vocabulary(1, 40)) for seed in (1, 2)),
]


def plain_fingerprint(text, samples=64, seed=0):
    """Compute a reference fingerprint term by term, using Ioffe's consistent weighted sampling and SplitMix64."""

    def mix64(bits):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            bits = (bits ^ bits >> shift) * factor % 2**64
        return bits

    def sample_term(word, count, sample_index):
        keys = (
            mix64((mix64(seed) + GOLDEN_GAMMA * n) % 2**64)
            for n in (2 * sample_index, 2 * sample_index + 1)
        )
        term_hash = xxhash.xxh3_64_intdigest(word.encode())
        u, v = (
            [
                (mix64(term_hash ^ key) // 2 ** (21 * n) % 2**21 + 0.5) / 2**21
                for n in range(3)
            ]
            for key in keys
        )
        r = -math.log(u[0] * u[1])
        c = -math.log(v[0] * v[1])
        beta = u[2]
        t = math.floor(math.log(count) / r + beta)
        return (
            c / (math.exp(r * (t - beta)) * math.exp(r)),
            (term_hash + t * GOLDEN_GAMMA) % 2**31,
        )

    term_counts = Counter(text.split())
    return [
        min(
            (sample_term(*term, sample_index) for term in term_counts.items()),
            default=(0, 0),
        )[1]
        for sample_index in range(samples)
    ]


def test_fingerprints_match_reference(spark):
    texts = ["", "é語 é語 x", *(text for pair in TEXT_PAIRS for text in pair)]
    result_rows = fingerprint_documents(create_numbered_text_df(spark, texts)).collect()
    assert [row.fingerprint for row in result_rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("texts", TEXT_PAIRS, ids=range(len(TEXT_PAIRS)))
def test_sample_collision_rate_approximates_generalized_jaccard_similarity(texts):
    left_counts, right_counts = (Counter(text.split()) for text in texts)
    samples = weighted_samples(pa.array(texts), 3000, seed=5).to_pylist()
    assert np.equal(*samples).mean() == pytest.approx(
        (left_counts & right_counts).total() / (left_counts | right_counts).total(),
        abs=0.03,
    )


def test_fingerprint_depends_only_on_text_and_seed():
    single_fingerprint, batched_fingerprint = (
        weighted_samples(pa.array(texts), 32, 1)[-1]
        for texts in (["b a a"], ["z b", None, "A, a. B"])
    )
    assert (
        single_fingerprint
        == batched_fingerprint
        != weighted_samples(pa.array(["b a a"]), 32, 2)[0]
    )


def test_fingerprint_similarity_and_hex_encoding(spark):
    pair_df = create_df(
        spark, [([1, 2, 3, 255], [1, 0, 3, 255])], "a ARRAY<INT>, b ARRAY<INT>"
    )
    assert pair_df.select(
        fingerprint_similarity("a", "b"), fingerprint_to_hex("b")
    ).first() == (0.75, "000000010000000000000003000000ff")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = random_text(random.Random(1), 100_000)
    rows = [
        (1, None),
        (None, ""),
        (2, "?!"),
        (3, long_text),
        (3, long_text),
        (4, long_text + " ending" * 100_000),
    ]
    result_df = fingerprint_documents(
        add_conflicting_columns(create_text_df(spark, rows), "fingerprint")
    )
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert fingerprints[:3] == [[0] * 64] * 3 and fingerprints[3] == fingerprints[4]
    assert 0.3 < np.equal(fingerprints[4], fingerprints[5]).mean() < 0.7
    assert_columns_preserved(result_df)
    assert fingerprint_documents(create_numbered_text_df(spark, [])).collect() == []
