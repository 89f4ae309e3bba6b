"""Per-text word, symbol and repetition counts for heuristic quality filters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trisketch.llm.frames import pack_row, unpack_row
from trisketch.llm.words import apply_text_udf

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 3


def add_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``STATISTIC_COLUMNS`` for each full text. Words are split on ASCII whitespace and are case-sensitive.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any trigram
    that occurs more than once in the text, including its first occurrence.

    Rows are processed independently, without a shuffle, and empty input produces empty output. Null or empty texts
    get zeros. Existing columns with the same names are replaced.
    """
    stats = apply_text_udf(
        _compute_statistics,
        text_column,
        ", ".join(f"{name} BIGINT" for name in STATISTIC_COLUMNS),
    )
    return unpack_row(
        pack_row(docs, found=stats).select("row", "found.*"), *STATISTIC_COLUMNS
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    texts = texts.fill_null("")
    words, text_idx = _filter_non_blank(pc.ascii_split_whitespace(texts))
    lines, line_text_idx = _filter_non_blank(pc.split_pattern(texts, "\n"))
    first_occurrences = np.unique(
        _encode_within_text(lines, line_text_idx), return_index=True
    )[1]
    symbols = pc.count_substring_regex(words.dictionary, f"[{SYMBOLS}]")
    bincount_args = [
        (text_idx, None),
        *(
            (text_idx, counts.take(words.indices).to_numpy())
            for counts in (pc.utf8_length(words.dictionary), symbols)
        ),
        (np.delete(line_text_idx, first_occurrences), None),
        (text_idx[_repeated_ngram_mask(_encode_within_text(words, text_idx))], None),
    ]
    totals = [
        np.bincount(indices, weights, len(texts)).astype(np.int64)
        for indices, weights in bincount_args
    ]
    return pa.StructArray.from_arrays(totals, STATISTIC_COLUMNS)


def _filter_non_blank(tokens: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the non-blank tokens, dictionary-encoded, and the index of the text each belongs to."""
    flat = tokens.flatten()
    non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(flat), "")
    return (
        flat.filter(non_blank).dictionary_encode(),
        pc.list_parent_indices(tokens).filter(non_blank).to_numpy(),
    )


def _encode_within_text(tokens: pa.DictionaryArray, text_idx: np.ndarray) -> np.ndarray:
    """Encode tokens as integer ids, with one id per distinct (text, token) pair."""
    return _encode_pairs(text_idx, tokens.indices.to_numpy())


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_ngram_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    Word ids are never shared between texts, so an n-gram that spans a text boundary is never repeated.
    """
    ngram_ids = word_ids
    for shift in range(1, REPEAT_NGRAM_SIZE):
        ngram_ids = _encode_pairs(ngram_ids[:-1], word_ids[shift:])
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return is_covered
