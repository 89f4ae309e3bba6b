import re

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from trisketch.llm.words import (
    tokenize_alphanumeric,
    tokenize_ascii_delimited,
    tokenize_letters,
    iter_text_chunks,
)

TEXTS = st.lists(
    st.none() | st.text("aZ9 \n\x00_.ÉéßЖ語—\u00a0٣😀", max_size=12), max_size=6
)


def to_token_lists(tokenized):
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    return [
        tokens[start:stop]
        for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@given(TEXTS)
def test_tokenizers_match_reference_regexes(texts):
    batch, texts = pa.array(["skipped", *texts], pa.string())[1:], [
        text or "" for text in texts
    ]
    assert to_token_lists(tokenize_alphanumeric(batch)) == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", t.lower()) for t in texts
    ]
    assert to_token_lists(tokenize_letters(batch)) == [
        regex.findall(r"[\p{L}\p{M}]+", t.lower()) for t in texts
    ]
    ascii_lowercased = [text.encode().lower().decode() for text in texts]
    assert to_token_lists(tokenize_ascii_delimited(batch)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t) for t in ascii_lowercased
    ]


@given(TEXTS, st.integers(1, 2000))
def test_chunks_cover_every_text_once(texts, chunk_size):
    assert [
        text
        for chunk in iter_text_chunks(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk]
    ] == texts
