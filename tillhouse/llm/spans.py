"""Half-open text spans, with helpers to merge them in NumPy and remove them from text in Spark."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    size,
    when,
    zip_with,
)

from tillhouse.functions.binding import bind
from tillhouse.llm.arrays import (
    flatten_lists,
    to_list_array,
    bounds_to_segment_ids,
    to_struct_array,
)
from tillhouse.llm.words import Words

SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Spans:
    """A batch of byte or word spans. Span `i` covers `[start[i], end[i])` in text `owner[i]`."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_lists(cls, span_lists: pa.Array) -> "Spans":
        spans, bounds = flatten_lists(span_lists)
        return cls(
            bounds_to_segment_ids(bounds),
            spans.field("start").to_numpy(),
            spans.field("end").to_numpy(),
        )

    def to_lists(self, n_texts: int) -> pa.Array:
        """Return one list of spans per text. The spans must be sorted by `owner`."""
        spans = to_struct_array(
            start=self.start.astype(np.int32), end=self.end.astype(np.int32)
        )
        return to_list_array(spans, np.searchsorted(self.owner, np.arange(n_texts + 1)))

    def __getitem__(self, index: np.ndarray) -> "Spans":
        return Spans(self.owner[index], self.start[index], self.end[index])

    def __add__(self, other: "Spans") -> "Spans":
        return Spans(
            np.append(self.owner, other.owner),
            np.append(self.start, other.start),
            np.append(self.end, other.end),
        )

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans and return them in sorted order."""
        key_prefix = self.owner.astype(np.int64) << 32
        starts = np.sort(key_prefix + self.start)
        ends = np.sort(key_prefix + self.end)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def totals(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.owner, self.end - self.start, n_texts).astype(np.int64)

    def in_bytes(self, words: Words) -> "Spans":
        """Convert word spans to byte spans, from the first word's start to the last word's end."""
        word_offset = words.bounds[self.owner]
        byte_offset = words.byte_bounds[self.owner]
        start = words.starts[word_offset + self.start]
        end = words.ends[word_offset + self.end - 1]
        return Spans(self.owner, start - byte_offset, end - byte_offset)

    def in_words(self, words: Words) -> "Spans":
        """Convert byte spans to word spans; the inverse of `in_bytes`."""
        word_offset = words.bounds[self.owner]
        byte_offset = words.byte_bounds[self.owner]
        start, end = np.searchsorted(
            words.starts, [byte_offset + self.start, byte_offset + self.end]
        )
        return Spans(self.owner, start - word_offset, end - word_offset)


def merge_spans(spans: Column) -> Column:
    """Sort an array of spans and merge those that overlap or are adjacent."""

    @arrow_udf(SPANS_TYPE)
    def merge(span_lists: pa.Array) -> pa.Array:
        return Spans.from_lists(span_lists).merged().to_lists(len(span_lists))

    return merge(spans)


def spans_or_empty(spans: Column) -> Column:
    """Return `spans`, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def covered_length(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` with sorted, disjoint byte `spans` removed. Null stays null."""

    def concat_remaining_bytes(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        parts = zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        # array_join only accepts strings. Neither cast validates or modifies the bytes.
        return array_join(parts.cast("array<string>"), "").cast("binary")

    data = text.cast("binary")
    return when(text.isNull() | (size(spans) == 0), data).otherwise(
        bind(data, concat_remaining_bytes)
    )
