import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    create_numbered_text_df,
    random_text,
    create_text_df,
    add_conflicting_columns,
)
from trisketch.llm.near_duplicates import (
    NearDuplicateSpec,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from trisketch.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def reference_similarity(first, second):
    x, y = (
        np.array([bag[shingle] for shingle in first | second])
        for bag in (first, second)
    )
    return sum(
        1 / np.maximum(x / first[shingle], y / second[shingle]).sum()
        for shingle in first.keys() & second.keys()
    )


def reference_duplicate_classes(texts):
    bags, class_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        is_candidate = (
            sum(bags[i][shingle] for shingle in bags[i].keys() & bags[j].keys())
            >= 0.79 * bags[i].total()
        )
        if is_candidate and reference_similarity(bags[i], bags[j]) >= 0.8 - 1e-9:
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(enumerate(class_ids))


def generate_near_duplicate_corpus():
    """Generate variants near the similarity threshold, a chain of successive edits, templated texts and exact duplicates."""
    rng = random.Random(1)

    def replace_random_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        return " ".join(words)

    base_text = random_text(rng, 120)
    template = random_text(rng, 80)
    edit_chain = [random_text(rng, 100)]
    variants = [replace_random_words(base_text, rng.randint(1, 3)) for _ in range(70)]
    for _ in range(20):
        edit_chain.append(replace_random_words(edit_chain[-1], 2))
    texts = [
        *variants,
        *(replace_random_words(text, 2) for text in variants[:30]),
        *edit_chain,
        *[random_text(rng, 30)] * 40,
    ]
    texts += [f"{template} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c d", "c d e f"),
        ("a a a a b c", "a b b b d"),
        ("a b", "a b a b"),
        ("a", "b"),
    ],
)
def test_exact_and_estimated_similarity_match_reference(texts):
    bags = build_shingle_bags(pa.array(texts), 1)
    expected = reference_similarity(*(shingles(text, 1) for text in texts))
    assert probability_jaccard(*bags) == pytest.approx(expected)
    assert np.equal(*compute_signatures(bags, 8000, seed=1)).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_signatures_are_independent_of_batching():
    bags = build_shingle_bags(
        pa.array([random_text(random.Random(n), n) for n in (0, 3, 50, 5000)]), 5
    )
    assert compute_signatures(bags, 64, 1).tolist() == [
        compute_signatures([bag], 64, 1)[0].tolist() for bag in bags
    ]


def test_tiling_skewed_buckets_preserves_duplicate_classes(spark, large_data_paths):
    texts = generate_near_duplicate_corpus()
    assert_rows_equal(
        assign_duplicate_classes(
            create_numbered_text_df(spark, texts), NearDuplicateSpec(tile_bytes=20_000)
        ),
        reference_duplicate_classes(texts),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(2)
    prefix, suffix, other_suffix = (random_text(rng, 40_000) for _ in range(3))
    cases = [(1, None, 1), (2, None, 2), (3, "", 3), (4, "", 3), (5, "?!", 5)]
    cases += [(6, "Two words", 6), (7, "two, WORDS", 6)]
    cases += [
        (8, "repeated row", 8),
        (8, "repeated row", 8),
        (None, "Two words", 6),
        (None, "nameless", None),
    ]
    cases += [
        (9, f"{prefix} {suffix}", -5),
        (-5, f"new {prefix} {suffix}", -5),
        (10, f"{prefix} {other_suffix}", 10),
    ]
    cases += [(11, "a b c d e f g h", 11), (12, "a b c d e f g h i", 11)]
    docs_df = add_conflicting_columns(
        create_text_df(spark, [case[:2] for case in cases]),
        "id",
        "document",
        "stays",
        "class_id",
    )
    assert_rows_equal(
        assign_duplicate_classes(docs_df),
        [(doc_id, class_id) for doc_id, _, class_id in cases],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {case[:2] for case in cases if case[0] == case[2]},
    )
    assert_columns_preserved(deduped_df, "id", "document", "stays", "class_id")


def test_supports_string_ids_and_matches_alternate_text_versions(spark):
    text = random_text(random.Random(3), 100)
    schema = "doc_id STRING, text STRING"
    rows = [
        ("b", text),
        ("a", f"{text} more"),
        ("c", text),
        ("d", "cut"),
        ("e", "own"),
        (None, "nameless"),
    ]
    docs_df = create_df(spark, rows, schema)
    deduped_df = drop_near_duplicates(
        docs_df,
        versions=create_df(spark, [("d", f"cut {text}"), ("e", "own words")], schema),
    )
    assert_rows_equal(deduped_df.select("doc_id"), [("a",), ("e",), (None,)])


def test_handles_empty_input(spark):
    assert assign_duplicate_classes(create_numbered_text_df(spark, [])).collect() == []
