import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import add_conflicting_columns
from trisketch.llm.token_counts import count_tokens, list_token_files

END_TOKEN_ID = 257
FILES_SCHEMA = "path STRING, length BIGINT"


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">i4", 64)]
)
def test_document_lengths_round_trip_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    rng, expected = random.Random(block_tokens), []
    for filename in ("a.bin", "with space%20.bin"):
        tokens = []
        for doc_index, length in enumerate(
            [0, 0, 6, 300, *(rng.randint(0, 9) for _ in range(20))]
        ):
            expected.append(
                (f"file:{tmp_path / filename}", doc_index, len(tokens), length, True)
            )
            # When adjacent, tokens 256 and 1 contain the separator's byte pattern at an unaligned offset.
            tokens += [*rng.choices([256, 1], k=length), END_TOKEN_ID]
        np.array(tokens, token_type).tofile(tmp_path / filename)
    (tmp_path / "notes.txt").write_text("not tokens")
    files_df = list_token_files(spark, str(tmp_path), "*.bin")
    assert_rows_equal(
        count_tokens(
            files_df, END_TOKEN_ID, token_type=token_type, block_tokens=block_tokens
        ),
        expected,
    )


def test_handles_edge_case_files_and_rows(spark, tmp_path):
    truncated_path, unterminated_path, empty_path = (
        tmp_path / filename for filename in ("cut", "endless", "empty")
    )
    truncated_path.write_bytes(
        np.array([5, END_TOKEN_ID, 6, 7], "<u2").tobytes() + b"\x01"
    )
    np.ones(1_000_000, "<u2").tofile(unterminated_path)
    empty_path.touch()
    rows = [
        *(
            (str(path), path.stat().st_size)
            for path in (truncated_path, truncated_path, unterminated_path, empty_path)
        ),
        (None, 4),
        ("gone", None),
    ]
    counts_df = count_tokens(
        add_conflicting_columns(create_df(spark, rows, FILES_SCHEMA), "size", "block"),
        END_TOKEN_ID,
        block_tokens=50_000,
    )
    assert_rows_equal(
        counts_df,
        [
            (str(truncated_path), 0, 0, 1, True),
            (str(truncated_path), 1, 2, 2, False),
            (str(unterminated_path), 0, 0, 10**6, False),
        ],
    )
    assert (
        count_tokens(create_df(spark, [], FILES_SCHEMA), END_TOKEN_ID).collect() == []
    )


def test_rejects_separator_outside_token_dtype_range(spark):
    with pytest.raises(ValueError, match="does not fit"):
        count_tokens(create_df(spark, [], FILES_SCHEMA), 100_257)
