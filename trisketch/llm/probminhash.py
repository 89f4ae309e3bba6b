"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

Probability Jaccard similarity (Moulton and Jiang, 2018) generalizes Jaccard similarity to weighted sets. The two are
equal when no shingle repeats within a text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trisketch.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    random_keys,
    matrix_to_list_array,
    mix64,
)
from trisketch.llm.words import tokenize_alphanumeric

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9


class ShingleBag(NamedTuple):
    """Sorted hashes of a text's distinct shingles, weighted by relative frequency."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, size: int) -> list[ShingleBag]:
    """Return each text's bag of ``size``-word shingles. A shorter text has one shingle, or none if it has no words."""
    words = tokenize_alphanumeric(texts)
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * size, np.uint64)
    padded[np.arange(len(words.ids)) + words.owners() * size] = words.hashes()[
        words.ids
    ]
    hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        hashes = hashes * GOLDEN + padded[shift : shift + len(hashes)]
    starts = words.offsets[:-1] + np.arange(len(texts)) * size
    counts = np.maximum(words.lengths - size + 1, np.minimum(words.lengths, 1))
    histograms = (
        np.unique(hashes[start : start + count], return_counts=True)
        for start, count in zip(starts, counts)
    )
    return [
        ShingleBag(shingles, freqs / max(count, 1))
        for (shingles, freqs), count in zip(histograms, counts)
    ]


def compute_signatures(
    bags: Sequence[ShingleBag], length: int, seed: int
) -> np.ndarray:
    """Return one signature of ``length`` shingle hashes per bag.

    Two signatures collide in a given slot with probability equal to the bags' probability Jaccard similarity.

    Each shingle is a Poisson process with its weight as the rate. Each arrival is assigned to a random slot, which
    keeps the earliest one. A shingle stops sampling once it can no longer improve any slot, so a text of n shingles
    needs about n + length * ln(length) arrivals rather than n * length.
    """
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    shingle, rate = (np.concatenate(column) for column in zip(*bags))
    first_arrival = np.full(len(bags) * length, np.inf)
    signatures = np.zeros(len(bags) * length, np.uint64)
    elapsed, num_draws = np.zeros(len(shingle)), 0
    while len(shingle):
        keys = random_keys(seed, num_draws, num_draws + 1 + num_draws // 2)
        bits = mix64(shingle ^ keys[:, None])
        times = (
            elapsed + np.cumsum(-np.log(((bits >> 24) + 0.5) * 2.0**-40), axis=0) / rate
        )
        slots = bag_idx * length + ((bits & 2**24 - 1) * length >> 24).astype(np.int64)
        np.minimum.at(first_arrival, slots.ravel(), times.ravel())
        is_earliest = times == first_arrival[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(shingle, is_earliest.shape)[
            is_earliest
        ]
        active = np.flatnonzero(
            times[-1] < first_arrival.reshape(-1, length).max(axis=1)[bag_idx]
        )
        bag_idx = bag_idx[active]
        shingle = shingle[active]
        rate = rate[active]
        elapsed = times[-1, active]
        num_draws += len(keys)
    return signatures.reshape(-1, length)


def band_keys(
    texts: pa.Array, shingle_words: int, bands: int, rows: int, seed: int
) -> pa.ListArray:
    """Return one hash per LSH band of each text's signature. Texts without words get zeros."""
    signatures = compute_signatures(
        build_shingle_bags(texts, shingle_words), bands * rows, seed
    )
    weighted = signatures * (random_keys(seed, 0, bands * rows) | 1)
    return matrix_to_list_array(
        weighted.reshape(-1, bands, rows).sum(axis=2).view(np.int64)
    )


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Return the sum over shared shingles d of 1 / sum over all shingles e of max(p(e) / p(d), q(e) / q(d))."""
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    p = left.weights[left_idx[order]]
    q = right.weights[right_idx[order]]
    # When sorted by p / q, the maximum is the q term up to d and the p term after it.
    return float(
        np.sum(1 / ((1 - np.cumsum(p)) / p + (1 - q.sum() + np.cumsum(q)) / q))
    )


def find_spanning_links(
    bags: Sequence[ShingleBag],
    components: np.ndarray,
    probes: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges that connect each probe to every bag similar to it.

    Bags in the same component are already connected. Each edge merges two components, so there are fewer edges
    than bags.
    """
    components = components.copy()
    sizes = [len(bag.shingles) for bag in bags]
    bag_idx = np.repeat(np.arange(len(bags)), sizes)
    offsets = sizes_to_offsets(sizes)
    shingles, weights = (np.concatenate(column) for column in zip(*bags))
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    for probe in probes:
        probe_weights = np.zeros(len(vocabulary))
        probe_weights[shingle_ids[offsets[probe] : offsets[probe + 1]]] = bags[
            probe
        ].weights
        shared = probe_weights[shingle_ids]
        # If the shared shingles have total weights a and b in the two bags, similarity is at most ab / (a + b - ab).
        a = np.bincount(bag_idx, shared, len(bags))
        b = np.bincount(bag_idx, weights * (shared > 0), len(bags))
        for candidate in np.flatnonzero(
            a * b > (threshold - TOLERANCE) * (a + b - a * b)
        ):
            is_disconnected = components[candidate] != components[probe]
            if (
                is_disconnected
                and probability_jaccard(bags[probe], bags[candidate])
                >= threshold - TOLERANCE
            ):
                components[components == components[candidate]] = components[probe]
                yield probe, candidate
