"""Positional inverted index stored in Parquet, with phrase and proximity search between two indexes.

The index is partitioned by document. A ``segment`` covers a few megabytes of whole texts, with word positions numbered
consecutively across them, and has one row per ``term`` with its delta-encoded positions in ``gaps``. This bounds every
posting list by the segment size, even for the most frequent term, and lets the index be built without a shuffle. The
row for the empty term is the segment's directory: its positions are the texts' end offsets and ``ids`` holds their ids.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trisketch.llm.arrays import (
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    slice_by_capacity,
    release_memory,
)
from trisketch.llm.words import tokenize_ascii_delimited, iter_text_chunks
from trisketch.operators.combine import union_by_name
from trisketch.operators.skew import hot_keys, salted_join
from trisketch.session import get_shuffle_partitions
from trisketch.validation import require_positive
from trisketch.workspace import store, create_temporary_folder

SEGMENT_BYTES = 8 << 20
# Target word count of each query block sent to the tasks. A block may exceed it by less than one segment.
BLOCK_WORDS = 2_000_000

# Per-task batch sizes for phrases and for their candidate start positions.
_PHRASE_BATCH_SIZE = 50_000
_START_BATCH_SIZE = 1_000_000


def build_index(
    docs: DataFrame,
    id_column: Column | str = "doc_id",
    text_column: str = "text",
    *,
    path: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Write the postings of every word to a new directory and return them. Ids may have any type.

    Without a ``path``, the index is temporary and lasts until the application exits. Otherwise it can be reloaded with
    ``spark.read.parquet``. Each row is indexed separately, even if ids repeat. Null or empty texts have no postings.
    """
    require_positive(segment_bytes=segment_bytes)
    spark = docs.sparkSession
    texts = docs.select(id_column, text_column).toDF("id", "text")
    schema = StructType.fromDDL("segment BIGINT, term STRING, gaps ARRAY<INT>")
    schema.add("ids", ArrayType(texts.schema["id"].dataType))
    path = path or create_temporary_folder(spark).path + "/index"
    texts.mapInArrow(
        partial(_index_partition, segment_bytes=segment_bytes), schema
    ).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def get_indexed_texts(index: DataFrame) -> DataFrame:
    """Return ``segment, ordinal, id, n_words`` for every indexed text. ``(segment, ordinal)`` is a unique key."""
    exploded = index.filter("term = ''").selectExpr(
        "segment", "posexplode(arrays_zip(ids, gaps)) AS (ordinal, text)"
    )
    return exploded.selectExpr(
        "segment", "ordinal", "text.ids AS id", "bigint(text.gaps) AS n_words"
    )


def find_phrases(
    index: DataFrame,
    queries: DataFrame,
    *,
    window: int = 13,
    slop: int = 0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Find spans in ``index`` that match ``window`` consecutive words of any text in the ``queries`` index.

    A shorter query is treated as one phrase. A match has the words in order with at most ``slop`` intervening words.
    Overlapping matches of one query are merged into a row ``segment, ordinal, id, query_id, start, stop, slop``, where
    ``[start, stop)`` is the zero-based word range and ``slop`` is the minimum over the merged matches.

    Only the postings of query terms are shuffled, and only once, regardless of the number or partitioning of the
    queries. The queries are batched into blocks by word count, and each block is sent to the tasks.
    """
    require_positive(window=window, block_words=block_words)
    if slop < 0:
        raise ValueError(f"slop must not be negative, got {slop}")
    schema = StructType.fromDDL(
        "segment BIGINT, ordinal INT, start BIGINT, stop BIGINT, slop BIGINT"
    )
    schema.add("id", index.schema["ids"].dataType.elementType)
    schema.add("query_id", queries.schema["ids"].dataType.elementType)
    sizes = (
        queries.groupBy("segment")
        .agg(F.sum(F.size("gaps")).alias("words"))
        .toArrow()
        .sort_by("segment")
    )
    segments = _filter_postings_by_query_terms(index, queries).repartition(
        get_shuffle_partitions(index.sparkSession), "segment"
    )

    def search_block(segment_ids: list[int]) -> DataFrame:
        block = _Queries.of(
            queries.filter(
                F.col("segment").between(segment_ids[0], segment_ids[-1])
            ).toArrow()
        )

        def search(postings: pa.Table) -> pa.Table:
            matches = _search_segment(postings, block, window, slop)
            release_memory()
            return matches

        return segments.groupBy("segment").applyInArrow(search, schema)

    blocks = (
        sizes["segment"][batch].to_pylist()
        for batch in slice_by_capacity(sizes["words"].to_numpy(), block_words)
    )
    result = union_by_name(
        [*map(search_block, blocks)]
        or [index.sparkSession.createDataFrame([], schema).limit(0)]
    )
    return result.select(
        "segment", "ordinal", "id", "query_id", "start", "stop", "slop"
    )


def _filter_postings_by_query_terms(index: DataFrame, queries: DataFrame) -> DataFrame:
    terms = store(queries.select("term").distinct())
    hot_terms = hot_keys(index, ["term"])
    return salted_join(
        index,
        terms.rows,
        ["term"],
        "left_semi",
        hot_left=hot_terms,
        right_size=terms.size,
    )


def _index_partition(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_chunks(batch["text"], segment_bytes)
    )
    for segment_id, texts in enumerate(
        segments, start=TaskContext.get().partitionId() << 32
    ):
        yield _index_segment(texts, segment_id)
        release_memory()


def _index_segment(texts: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    words = tokenize_ascii_delimited(texts["text"])
    term_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    positions = np.sort(
        words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
    ).astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    list_starts = sizes_to_offsets(term_counts)[:-1]
    gaps[list_starts] = positions[list_starts]
    return pa.record_batch(
        {
            "segment": np.full(len(term_counts) + 1, segment_id),
            "term": pa.concat_arrays(
                [pa.array([""]), words.vocabulary.cast(pa.string())]
            ),
            "gaps": to_list_array(
                np.append(np.int32(words.lengths), gaps),
                np.append(len(texts), term_counts),
            ),
            "ids": to_list_array(texts["id"], np.append(len(texts), 0 * term_counts)),
        }
    )


class _Postings:
    """Decoded posting lists, packed into sorted keys: list index in the high 32 bits, position in the low 32 bits."""

    def __init__(self, gaps: pa.ChunkedArray):
        self.sizes = pc.list_value_length(gaps).to_numpy().astype(np.int64)
        self.offsets = sizes_to_offsets(self.sizes)
        self.terms = np.repeat(np.arange(len(self.sizes)), self.sizes)
        prefix_sums = sizes_to_offsets(pc.list_flatten(gaps).to_numpy())
        self.positions = prefix_sums[1:] - prefix_sums[self.offsets[:-1]][self.terms]
        self._keys = np.append(self.terms << 32 | self.positions, len(self.sizes) << 32)

    def of(self, term: int) -> np.ndarray:
        return self.positions[self.offsets[term] : self.offsets[term + 1]]

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        return self._keys[np.searchsorted(self._keys, terms << 32 | positions)] - (
            terms << 32
        )


@dataclass(frozen=True)
class _Queries:
    """A block of queries: their concatenated ``words`` as indices into ``vocabulary``, plus their lengths and ids."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, segments: pa.Table) -> "_Queries":
        rows = segments.sort_by("segment")
        is_directory = pc.equal(rows["term"], "")
        directories = rows.filter(is_directory)
        term_rows = rows.filter(pc.invert(is_directory))
        postings = _Postings(term_rows["gaps"])
        terms = term_rows["term"].combine_chunks().dictionary_encode()
        word_order = np.lexsort(
            [postings.positions, term_rows["segment"].to_numpy()[postings.terms]]
        )
        lengths, ids = (
            pc.list_flatten(directories[name]).combine_chunks()
            for name in ("gaps", "ids")
        )
        return cls(
            terms.dictionary,
            terms.indices.to_numpy()[postings.terms[word_order]],
            lengths.to_numpy(),
            ids,
        )


def _search_segment(
    rows: pa.Table, queries: _Queries, window: int, slop: int
) -> pa.Table:
    postings = _Postings(rows["gaps"])
    term_ids = (
        pc.index_in(queries.vocabulary, rows["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[queries.words]
    )
    directory_idx = pc.index(rows["term"], "").as_py()
    text_ends = postings.of(directory_idx)
    spans = np.zeros((4, 0), np.int64)
    for query, terms, offsets in _iter_phrases(term_ids, queries.lengths, window):
        for phrase, start in _intersect_postings(postings, terms, offsets, slop):
            stop = _follow(postings, terms, offsets, phrase, start)
            match_slop = stop - start - offsets[phrase, -1] - 1
            is_match = (match_slop <= slop) & (
                stop <= text_ends[np.searchsorted(text_ends, start, "right")]
            )
            spans = _merge(
                np.hstack(
                    [
                        spans,
                        np.stack([query[phrase], start, stop, match_slop])[:, is_match],
                    ]
                )
            )
    query, start, stop, match_slop = spans
    ordinal = np.searchsorted(text_ends, start, "right")
    text_start = np.append(0, text_ends)[ordinal]
    return pa.table(
        {
            "segment": pa.repeat(rows["segment"][0], len(start)),
            "ordinal": ordinal.astype(np.int32),
            "start": start - text_start,
            "stop": stop - text_start,
            "slop": match_slop,
            "id": rows["ids"][directory_idx].values.take(ordinal),
            "query_id": queries.ids.take(query),
        }
    )


def _iter_phrases(
    term_ids: np.ndarray, lengths: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of query indices, terms and term offsets for phrases whose terms all occur in the segment.

    Short phrases are padded by repeating their last word.
    """
    query, start = expand_ranges(
        sizes_to_offsets(lengths)[:-1],
        np.maximum(lengths - window + 1, np.minimum(lengths, 1)),
    )
    for batch in slice_by_capacity(np.ones(len(query), np.int64), _PHRASE_BATCH_SIZE):
        offsets = np.minimum(
            np.arange(min(window, lengths.max())), lengths[query[batch], None] - 1
        )
        terms = term_ids[start[batch, None] + offsets]
        has_all_terms = terms.min(axis=1) >= 0
        yield query[batch][has_all_terms], terms[has_all_terms], offsets[has_all_terms]


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, offsets: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate phrase starts, generated from the rarest term and filtered by the others at their offsets."""
    by_frequency = np.argsort(postings.sizes[terms], axis=1)
    terms = np.take_along_axis(terms, by_frequency, 1)
    offsets = np.take_along_axis(offsets, by_frequency, 1)
    rarest = terms[:, 0]
    for batch in slice_by_capacity(
        postings.sizes[rarest] * (slop + 1), _START_BATCH_SIZE
    ):
        phrase, posting = expand_ranges(
            postings.offsets[rarest[batch]], postings.sizes[rarest[batch]]
        )
        max_start = postings.positions[posting] - offsets[batch.start + phrase, 0]
        min_start = np.maximum(max_start - slop, 0)
        candidate, start = expand_ranges(
            min_start, np.maximum(max_start - min_start + 1, 0)
        )
        phrase = batch.start + phrase[candidate]
        for term, offset in zip(terms.T[1:], offsets.T[1:]):
            expected = start + offset[phrase]
            within_slop = postings.next_from(term[phrase], expected) <= expected + slop
            phrase = phrase[within_slop]
            start = start[within_slop]
        is_anchored = (
            postings.next_from(
                terms[np.arange(len(terms)), offsets.argmin(axis=1)][phrase], start
            )
            == start
        )
        yield phrase[is_anchored], start[is_anchored]


def _follow(
    postings: _Postings,
    terms: np.ndarray,
    offsets: np.ndarray,
    phrase: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Return each phrase's exclusive end position, greedily matching each word at its next occurrence."""
    stop = start + 1
    for word_idx in range(1, terms.shape[1]):
        next_position = np.minimum(
            postings.next_from(terms[phrase, word_idx], stop), np.iinfo(np.int32).max
        )
        stop = np.where(offsets[phrase, word_idx] == word_idx, next_position + 1, stop)
    return stop


def _merge(spans: np.ndarray) -> np.ndarray:
    query, start, stop, match_slop = spans[:, np.argsort(spans[0] << 32 | spans[1])]
    max_stop_key = np.maximum.accumulate(query << 32 | stop)
    group_starts = np.flatnonzero(
        query << 32 | start >= np.append(0, max_stop_key)[:-1]
    )
    stop = np.maximum.reduceat(stop, group_starts)
    match_slop = np.minimum.reduceat(match_slop, group_starts)
    return np.stack([query[group_starts], start[group_starts], stop, match_slop])
