import os
import random

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    create_numbered_text_df,
    random_text,
    create_text_df,
    add_conflicting_columns,
)
from trisketch.llm.line_dedup import remove_repeated_lines
from trisketch.operators import sieve


def is_within_edit_distance(first, second, max_edits):
    if first == second or not max_edits:
        return first == second
    prefix_len = len(os.path.commonprefix([first, second]))
    return any(
        is_within_edit_distance(
            first[prefix_len + i :], second[prefix_len + j :], max_edits - 1
        )
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def reference_line_dedup(texts, max_edits):
    seen = []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not (
                line.strip()
                and any(
                    is_within_edit_distance(line, other, max_edits) for other in seen
                )
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        yield doc_id, "\n".join(retained_lines), sum(
            bool(line.strip()) for line in lines
        ), len(lines) - len(retained_lines)


def generate_edited_texts(seed, lengths):
    """Generate texts whose lines are derived from one another by random insertions, deletions and substitutions."""
    rng, alphabet = random.Random(seed), "abé😀 "
    lines = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    for _ in range(400):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                [
                    0,
                    len(line),
                    len(line) // 2,
                    rng.randint(0, len(line)),
                    rng.randint(0, len(line)),
                ]
            )
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


def test_single_edit_matches_brute_force_across_positions_and_line_lengths(
    spark, both_paths
):
    texts = (
        generate_edited_texts(1, [0, 1, 2, 15, 16, 17, 32, 33, 65, 300, 5000])
        + ["the same footer"] * 40
    )
    assert_rows_equal(
        remove_repeated_lines(create_numbered_text_df(spark, texts)),
        reference_line_dedup(texts, 1),
    )


@pytest.mark.parametrize("edits", [0, 2])
def test_custom_max_edits_matches_brute_force(spark, edits):
    texts = generate_edited_texts(2, [0, 3, 6, 9, 12, 12, 14])
    assert_rows_equal(
        remove_repeated_lines(create_numbered_text_df(spark, texts), max_edits=edits),
        reference_line_dedup(texts, edits),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = random_text(random.Random(1), 60_000)
    cases = [
        (None, "first", "first", 1, 0),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, "first\r\n\n \nabcd\n\nabdc\n", "\n \nabcd\n\nabdc\n", 3, 1),
        (4, "twice\ntwice", "twice", 2, 1),
        (4, "twice\ntwice", "twice", 2, 1),
        (5, long_line, long_line, 1, 0),
        (6, long_line[:-9] + "#" + long_line[-9:], "", 1, 1),
        (7, "again\n" * 50_000, "again\n", 50_000, 49_999),
    ]
    docs_df = add_conflicting_columns(
        create_text_df(spark, [case[:2] for case in cases]),
        "line",
        "lines",
        "document",
        "n_lines",
    )
    deduped_df = remove_repeated_lines(docs_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_columns_preserved(deduped_df, "line", "lines", "document")


def test_broadcast_size_is_bounded_with_many_duplicate_lines(
    spark, broadcasts, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 8)
    text = "\n".join(generate_edited_texts(3, [12, 20, 40]))
    assert_rows_equal(
        remove_repeated_lines(create_numbered_text_df(spark, [text, text])),
        reference_line_dedup([text, text], 1),
    )
    assert max(df.count() for df in broadcasts) <= 8


def test_broadcast_size_is_bounded_with_many_affected_documents(
    spark, broadcasts, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 8)
    texts = generate_edited_texts(4, [12, 20, 40]) + ["a line that no other text has"]
    assert_rows_equal(
        remove_repeated_lines(create_numbered_text_df(spark, texts)),
        reference_line_dedup(texts, 1),
    )
    assert max(df.count() for df in broadcasts) <= 8
