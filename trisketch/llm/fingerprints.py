"""Document fingerprinting with weighted MinHash, using improved consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words weighted by term frequency. The probability that two fingerprints match at a given position
equals the generalized Jaccard similarity of the bags: the sum of the minimum counts over the sum of the maximum counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.arrays import GOLDEN, random_keys, matrix_to_list_array, mix64
from trisketch.llm.words import tokenize_alphanumeric, apply_text_udf
from trisketch.validation import require_positive

# A word's random values are drawn once per chunk, so larger chunks amortize the cost.
_CHUNK_BYTES = 8 << 20
_SAMPLE_MASK = np.uint64(2**31 - 1)
_DRAW_BITS = 21


def fingerprint_documents(
    docs: DataFrame, *, samples: int = 64, seed: int = 0, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, an array of ``samples`` integers that depends only on the text's words and the seed.

    Rows are processed independently on their full text with no shuffle, and empty input gives empty output. Texts that
    are null or have no words get an all-zero fingerprint. An existing ``fingerprint`` column is overwritten.
    """
    require_positive(samples=samples)
    sample_fn = partial(weighted_samples, samples=samples, seed=seed)
    return docs.withColumn(
        "fingerprint",
        apply_text_udf(sample_fn, text_column, "ARRAY<INT>", _CHUNK_BYTES),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions where two fingerprints match. The standard error is at most 0.5 / sqrt(samples)."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.array_size(matches) / F.array_size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per sample."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda sample: F.lpad(F.hex(sample), 8, "0")), ""
        )
    )


def weighted_samples(texts: pa.Array, samples: int, seed: int) -> pa.ListArray:
    """Compute each text's weighted MinHash signature. Each sample hashes the selected word and its quantized log weight."""
    words = tokenize_alphanumeric(texts)
    text_word_pairs, counts = np.unique(
        words.owners() << 32 | words.ids, return_counts=True
    )
    nonempty_idx, starts = np.unique(text_word_pairs >> 32, return_index=True)
    encoded_terms = pa.array(text_word_pairs << 32 | counts).dictionary_encode()
    terms = encoded_terms.dictionary.to_numpy()
    term_idx = encoded_terms.indices.to_numpy().astype(np.intp)
    hashes = words.hashes()[terms >> 32]
    log_weights = np.log(terms & 0xFFFFFFFF)
    fingerprints = np.zeros((len(texts), samples), np.int32)
    for sample_idx, keys in enumerate(
        random_keys(seed, 0, 2 * samples).reshape(samples, 2)
    ):
        sample_keys = _pack_sample_keys(hashes, log_weights, keys)
        fingerprints[nonempty_idx, sample_idx] = (
            np.minimum.reduceat(sample_keys.take(term_idx), starts) & _SAMPLE_MASK
        )
    return matrix_to_list_array(fingerprints)


def _pack_sample_keys(
    hashes: np.ndarray, log_weights: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Pack each term's random value into the high bits and its sample into the low bits, so one min selects both."""
    bits_a = mix64(hashes ^ keys[0])
    bits_b = mix64(hashes ^ keys[1])
    # The negative log of the product of two uniform draws follows a Gamma(2, 1) distribution.
    step = -np.log(_bits_to_uniform(bits_a, 0) * _bits_to_uniform(bits_a, 1))
    scale = -np.log(_bits_to_uniform(bits_b, 0) * _bits_to_uniform(bits_b, 1))
    offset = _bits_to_uniform(bits_a, 2)
    level = np.floor(log_weights / step + offset)
    value = scale * np.exp(step * (offset - level - 1))
    return (
        value.view(np.uint64) & ~_SAMPLE_MASK
        | (hashes + level.astype(np.uint64) * GOLDEN) & _SAMPLE_MASK
    )


def _bits_to_uniform(bits: np.ndarray, field_idx: int) -> np.ndarray:
    return (
        (bits >> field_idx * _DRAW_BITS & 2**_DRAW_BITS - 1) + 0.5
    ) * 2.0**-_DRAW_BITS
