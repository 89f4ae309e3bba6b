"""Word tokenizers for Arrow text batches, and helpers for applying Arrow UDFs to Spark text columns."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.arrays import sizes_to_offsets, slice_by_capacity, release_memory

# Approximate bytes of text a task processes at a time. Each row adds a fixed overhead to account for its result.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

_SPACE = ord(" ")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across batches."""
        entries = self.vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters, marks and digits. Null texts yield no words."""
    return _tokenize(
        _normalize_text(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"),
        string.ascii_letters + string.digits,
    )


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters and marks. Null texts yield no words."""
    return _tokenize(
        _normalize_text(texts, r"[^\x00-\x7F\p{L}\p{M}]+"), string.ascii_letters
    )


def tokenize_ascii_delimited(texts: pa.Array) -> TokenizedTexts:
    """Split texts on non-alphanumeric ASCII characters, lowercasing only A-Z.

    This needs no Unicode tables, so other tools can reproduce the word positions. Null texts yield no words.
    """
    return _tokenize(texts, string.ascii_letters + string.digits)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of about ``chunk_bytes``, keeping each text whole."""
    return slice_by_capacity(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def configure_small_arrow_batches(spark: SparkSession) -> None:
    """Configure the session to send small Arrow batches to Python, unless the batch size is already set.

    A task holds several off-heap copies of a batch, and Spark's default allows 64 MB for each. Operators do not modify
    the session config, so call this at the job level.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk of texts at a time."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )
        release_memory()
        return results

    return apply_in_chunks(text)


def _normalize_text(texts: pa.Array, separator_pattern: str) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " ")


def _tokenize(texts: pa.Array, ascii_word_chars: str) -> TokenizedTexts:
    separators = bytes(code for code in range(128) if chr(code) not in ascii_word_chars)
    encoded = texts.fill_null("").cast(pa.large_binary())
    joined = b" ".join(encoded.to_numpy(zero_copy_only=False))
    space_delimited = joined.translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(space_delimited, np.uint8) != _SPACE,
            prepend=False,
            append=False,
        )
    )
    starts, stops = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(joined.translate(None, separators).lower()),
    ]
    dict_array = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    text_starts = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return TokenizedTexts(
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
    )
