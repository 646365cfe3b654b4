"""Substring deduplication using sliding windows of sentences.

Every span of a few consecutive sentences is hashed. The hashes are grouped across the corpus to find the first
document containing each span, and every later occurrence is removed. Only hashes and ids are grouped, and each
span's minimum id is partially aggregated before the shuffle, so a passage can appear in any number of documents.

A passage pasted into the middle of a sentence may contain too few complete sentences to form a span. To catch
these, some spans ignore sentence boundaries. They are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.frames import (
    join_lookup,
    unique_column_name,
    limit_arrow_batches,
    with_results,
    working_tables,
)
from sluiceway.llm.texts import (
    Words,
    bytes_isin,
    counts_to_offsets,
    hash_runs,
    list_array,
    parent_indices,
    positions_in_lists,
    split_words,
    struct_array,
    segment_sums,
    text_bytes,
    text_udf,
)
from sluiceway.sources.scratch import materialize

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_MARKS = list(b"\"')]")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPORT_COLUMNS = ["n_sentences", "n_removed_sentences", "n_removed_chars", "removed"]
_REMOVAL_RESULT_TYPE = (
    "text string, n_sentences long, n_removed_sentences long, n_removed_chars long, "
    "removed array<struct<start: long, end: long>>"
)


class SpanRule(NamedTuple):
    """Length thresholds for the spans to deduplicate.

    A span is a shortest run of sentences with at least ``sentences`` sentences and ``min_words`` words, or with at
    least ``ample_words`` words. ``min_words`` preserves short phrases, which recur by chance or as harmless
    boilerplate. ``ample_words`` catches passages of one or two long sentences.

    Every window of ``passage_words`` words also contains a loose span of ``loose_words`` words that ignores sentence
    boundaries. Set ``passage_words`` to None to disable loose spans, so that only complete sentences are removed.
    """

    sentences: int = 3
    min_words: int = 40
    ample_words: int = 50
    passage_words: int | None = 51
    loose_words: int = 40


class _Spans(NamedTuple):
    """The spans in a batch of texts, sorted by position. ``starts`` and ``ends`` are word offsets."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_loose: np.ndarray
    is_first_in_text: np.ndarray


def remove_repeated_spans(
    documents: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the sentences of every span already seen in a document with a smaller id or earlier in the same text.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing
    quote or bracket. Spans are compared by a 64-bit hash of their words, ignoring whitespace. A duplicate run of
    complete sentences at least one span long is removed entirely. A passage of more than 50 words from an earlier
    document that contains no such run is removed except for at most 11 words at each end; surrounding words are kept.

    Returns every row with its cleaned text plus ``n_sentences``, ``n_removed_sentences`` (fully removed only),
    ``n_removed_chars`` and ``removed``, the half-open code point ranges removed from the original. All other
    text is unchanged, a null text stays null and a fully duplicated text becomes empty. Rows with the same id
    are not deduplicated against each other, and a row with a null id is deduplicated only against itself.
    """
    if min(rule.sentences, rule.ample_words) < 1:
        raise ValueError(f"a span needs at least one sentence and one word, got {rule}")
    if (
        rule.passage_words is not None
        and not 1 <= rule.loose_words <= rule.passage_words
    ):
        raise ValueError(
            f"a loose span needs at least one word and must fit into a passage, got {rule}"
        )
    limit_arrow_batches(documents.sparkSession)
    hashes = text_udf(lambda texts: _distinct_hashes(texts, rule), "array<long>")(
        text_column
    )
    with working_tables(documents.sparkSession) as store:
        hashed = store(
            documents.filter(F.isnotnull(id_column))
            .select(id_column, hashes)
            .toDF("id", "spans")
        )
        spans = hashed.select("id", F.explode("spans").alias("span"))
        id_ranges = spans.groupBy("span").agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        repeated = store(id_ranges.filter("first_id < last_id").drop("last_id"))
        duplicates = spans.join(repeated, "span").filter("id > first_id")
        duplicates_by_id = materialize(
            duplicates.groupBy("id").agg(F.collect_set("span").alias("spans"))
        )

    lookup_col = unique_column_name(documents, "seen")
    result_col = unique_column_name(documents, "cut")
    dedup_udf = text_udf(
        lambda texts, seen_hashes: _remove_spans(texts, seen_hashes, rule),
        _REMOVAL_RESULT_TYPE,
    )
    joined = join_lookup(
        documents, duplicates_by_id, {"id": F.col(id_column)}, lookup_col
    )
    cleaned = joined.withColumn(
        result_col, dedup_udf(text_column, f"{lookup_col}.spans")
    ).withColumn(text_column, F.col(result_col)["text"])
    return with_results(
        cleaned,
        {name: F.col(result_col)[name] for name in _REPORT_COLUMNS},
        lookup_col,
        result_col,
    )


def _sentence_bounds(data: bytes, words: Words) -> np.ndarray:
    """Return sentence boundaries as word offsets. A sentence never crosses a text boundary."""
    values = np.frombuffer(data, np.uint8)
    last = values[words.ends - 1]
    second_last = values[np.maximum(words.ends - 2, words.starts)]
    is_end = np.isin(last, _SENTENCE_TERMINATORS) | (
        np.isin(last, _CLOSING_MARKS) & np.isin(second_last, _SENTENCE_TERMINATORS)
    )
    is_boundary = np.concatenate([[True], is_end])
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(bytes_isin(data, b"\r\n")))
    ] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _sentence_spans(
    words: Words, sentence_offsets: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the start and end word offsets of the shortest spans that start or end with each sentence."""
    thresholds = rule.min_words, rule.ample_words
    text_offsets = np.searchsorted(sentence_offsets, words.bounds)
    text_indices = parent_indices(text_offsets)
    sentence_indices = np.arange(len(text_indices))
    min_bound, ample_bound = (
        np.searchsorted(sentence_offsets, sentence_offsets[:-1] + n) for n in thresholds
    )
    ends = np.minimum(
        np.maximum(sentence_indices + rule.sentences, min_bound), ample_bound
    )
    min_bound, ample_bound = (
        np.searchsorted(sentence_offsets, sentence_offsets[1:] - n, "right") - 1
        for n in thresholds
    )
    starts = np.maximum(
        np.minimum(sentence_indices + 1 - rule.sentences, min_bound), ample_bound
    )
    forward = np.stack([sentence_indices, ends])[
        :, ends <= text_offsets[text_indices + 1]
    ]
    backward = np.stack([starts, sentence_indices + 1])[
        :, starts >= text_offsets[text_indices]
    ]
    return sentence_offsets[np.hstack([forward, backward])]


def _minimizer_spans(words: Words, rule: SpanRule) -> np.ndarray:
    """Return the start and end of the minimum-hash span in each window. Identical windows select the same span."""
    lengths = np.diff(words.bounds)
    if rule.passage_words is None or not (lengths >= rule.passage_words).any():
        return np.empty((2, 0), np.int64)
    candidate_starts = np.arange(len(words.hashes) - rule.loose_words + 1)
    hashes = hash_runs(
        words.hashes, candidate_starts, candidate_starts + rule.loose_words
    )
    offsets = sliding_window_view(
        hashes, rule.passage_words - rule.loose_words + 1
    ).argmin(axis=1)
    counts = np.maximum(lengths - rule.passage_words + 1, 0)
    window_starts = np.repeat(words.bounds[:-1], counts) + positions_in_lists(counts)
    minimizer_starts = window_starts + offsets[window_starts]
    starts = minimizer_starts[np.diff(minimizer_starts, prepend=-1) != 0]
    return np.stack([starts, starts + rule.loose_words])


def _extract_spans(
    words: Words, sentence_offsets: np.ndarray, rule: SpanRule
) -> _Spans:
    """Return sentence and loose spans, deduplicated by position. A span that is both counts as a sentence span."""
    sentence_spans = _sentence_spans(words, sentence_offsets, rule)
    all_spans = np.hstack([sentence_spans, _minimizer_spans(words, rule)])
    _, unique_indices = np.unique(
        all_spans[0] * (len(words.hashes) + 1) + all_spans[1], return_index=True
    )
    starts, ends = all_spans[:, unique_indices]
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1

    hashes = hash_runs(words.hashes, starts, ends).view(np.int64)
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes + text_indices, return_index=True)[1]] = True
    return _Spans(
        hashes,
        text_indices,
        starts,
        ends,
        unique_indices >= sentence_spans.shape[1],
        is_first,
    )


def _distinct_hashes(texts: pa.Array, rule: SpanRule) -> pa.Array:
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    spans = _extract_spans(words, _sentence_bounds(data, words), rule)
    counts = np.bincount(spans.texts[spans.is_first_in_text], minlength=len(texts))
    return list_array(spans.hashes[spans.is_first_in_text], counts_to_offsets(counts))


def _remove_spans(texts: pa.Array, seen_hashes: pa.Array, rule: SpanRule) -> pa.Array:
    """Remove the spans listed in each text's ``seen_hashes``, as well as duplicates within the text itself."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    sentence_offsets = _sentence_bounds(data, words)
    spans = _extract_spans(words, sentence_offsets, rule)
    seen_keys = (
        pc.list_flatten(seen_hashes).to_numpy()
        + pc.list_parent_indices(seen_hashes).to_numpy()
    )
    is_removed = _word_removal_mask(
        spans, np.isin(spans.hashes + spans.texts, seen_keys), len(words.hashes)
    )

    text_offsets = np.searchsorted(sentence_offsets, words.bounds)
    ranges = _byte_ranges_to_remove(is_removed, words, data, offsets)
    range_offsets = np.searchsorted(ranges[:, 0], offsets)
    retained_ranges = np.concatenate([[0], ranges.ravel(), [len(data)]]).reshape(-1, 2)
    new_offsets = (
        offsets - counts_to_offsets(ranges[:, 1] - ranges[:, 0])[range_offsets]
    )
    buffers = [
        None,
        pa.py_buffer(new_offsets.astype(np.int32)),
        pa.py_buffer(b"".join(data[a:b] for a, b in retained_ranges)),
    ]

    continuations = np.flatnonzero(bytes_isin(data, _CONTINUATION_BYTES))
    byte_positions = np.column_stack([ranges, offsets[parent_indices(range_offsets)]])
    starts, ends, text_starts = (
        byte_positions - np.searchsorted(continuations, byte_positions)
    ).T
    return struct_array(
        text=pc.if_else(
            texts.is_valid(),
            pa.Array.from_buffers(pa.string(), len(texts), buffers),
            None,
        ),
        n_sentences=np.diff(text_offsets),
        n_removed_sentences=segment_sums(
            segment_sums(is_removed, sentence_offsets) == np.diff(sentence_offsets),
            text_offsets,
        ),
        n_removed_chars=segment_sums(ends - starts, range_offsets),
        removed=list_array(
            struct_array(start=starts - text_starts, end=ends - text_starts),
            range_offsets,
        ),
    )


def _word_removal_mask(
    spans: _Spans, is_seen: np.ndarray, num_words: int
) -> np.ndarray:
    """Return a boolean mask of the words to remove.

    Loose spans that overlap a removed sentence are ignored, so those removals stay aligned to sentence boundaries.
    """

    def to_word_mask(span_mask: np.ndarray) -> np.ndarray:
        opened, closed = (
            np.bincount(edge[span_mask], minlength=num_words + 1)
            for edge in (spans.starts, spans.ends)
        )
        return np.cumsum(opened - closed)[:-1] > 0

    in_removed_sentence = to_word_mask(
        ~spans.is_loose & (is_seen | ~spans.is_first_in_text)
    )
    removed_cumsum = counts_to_offsets(in_removed_sentence)
    return in_removed_sentence | to_word_mask(
        is_seen & (removed_cumsum[spans.starts] == removed_cumsum[spans.ends])
    )


def _byte_ranges_to_remove(
    is_removed: np.ndarray, words: Words, data: bytes, offsets: np.ndarray
) -> np.ndarray:
    """Return a (start, end) byte range for each run of removed words.

    For a run between two retained words, whitespace is kept on one side: before the run if that whitespace
    contains a newline, otherwise after it.
    """
    text_indices = parent_indices(words.bounds)
    starts = words.starts
    ends = words.ends
    is_text_start = np.diff(text_indices, prepend=-1) != 0
    is_text_end = np.diff(text_indices, append=-1) != 0
    first_words = np.flatnonzero(is_removed & (is_text_start | ~np.roll(is_removed, 1)))
    last_words = np.flatnonzero(is_removed & (is_text_end | ~np.roll(is_removed, -1)))
    ranges = np.empty((len(first_words), 2), np.int64)
    for row, (first, last) in enumerate(zip(first_words, last_words)):
        start = (
            offsets[text_indices[first]] if is_text_start[first] else ends[first - 1]
        )
        end = offsets[text_indices[last] + 1] if is_text_end[last] else starts[last + 1]
        if not is_text_start[first] and not is_text_end[last]:
            start, end = (
                (starts[first], end)
                if b"\n" in data[start : starts[first]]
                else (start, ends[last])
            )
        ranges[row] = start, end
    return ranges
