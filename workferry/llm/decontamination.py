"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are ASCII-lowercased and tokenized into alphanumeric words. A window
is a word n-gram of an item; a non-empty item with fewer than n words forms a single window. The
window hashes are broadcast, each document's windows are looked up in them, and every match is
verified byte by byte. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat_ws,
    octet_length,
    sort_array,
    struct,
)

from workferry.functions.columns import quote_identifier
from workferry.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_row_indices,
    concat_ranges,
)
from workferry.llm.running import with_exclusive_prefix_sums
from workferry.llm.tasks import broadcast_model, make_text_udf
from workferry.llm.words import ALPHANUMERIC, WordSpans, window_hashes
from workferry.sources.scratch import stage

_SPANS = "array<struct<first_word: bigint, words: bigint, start: bigint, end: bigint>>"
_FINDINGS = f"n_words bigint, n_hit bigint, spans {_SPANS}, item_ids array<string>"
# Slots per window in the prefilter that rejects nearly all non-matches before the binary search.
_SLOTS_PER_WINDOW = 16
# Memory overhead per benchmark item, excluding its ID and text.
_ITEM_BYTES = 16


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination settings. ``window_words`` is the n-gram size. A document is contaminated if at
    least one word, and at least ``min_percent`` percent of its words, match. The benchmark is
    broadcast in chunks of ``part_bytes`` plus at most one item, with one corpus pass per chunk.
    """

    window_words: int = 13
    min_percent: int = 5
    part_bytes: int = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for each input row.

    A word matches if it falls within any occurrence of a benchmark window. ``spans`` are the
    maximal runs of matched words, given as word indices and as UTF-8 byte ranges ``[start, end)``,
    all zero-based. ``item_ids`` are the distinct IDs of the matched items, sorted as strings.

    Null and empty texts have no words in either input. Items that share an ID count as one item,
    and an item with a null ID matches words but is not listed. Each row is evaluated in full and
    independently, including duplicates. Other columns are ignored, and an empty benchmark matches
    nothing.
    """
    scanned_df = _scan_documents(documents.select("doc_id", "text"), benchmark, config)
    return scanned_df.select(
        "document.doc_id", "found.*", _is_contaminated(config).alias("contaminated")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    return (
        _scan_documents(documents, benchmark, config)
        .filter(~_is_contaminated(config))
        .select("document.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove the matched spans from each row's ``text``, preserving all rows and other columns."""
    cleaned_text = make_text_udf(_remove_spans, "binary")(
        "document.text", "found.spans"
    ).cast("string")
    columns = (
        (
            cleaned_text
            if name == "text"
            else col(f"document.{quote_identifier(name)}")
        ).alias(name)
        for name in documents.columns
    )
    return _scan_documents(documents, benchmark, config).select(*columns)


class WindowSet:
    """Index of the windows of one width, sorted by hash and mapped to the items containing them."""

    def __init__(
        self, words: WordSpans, hashes: np.ndarray, item_indices: np.ndarray, width: int
    ):
        window_counts = words.counts[item_indices] - width + 1
        positions = concat_ranges(words.offsets[item_indices], window_counts)
        keys = window_hashes(hashes, width)[positions]
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
        same_hash_idx = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        duplicate_idx = same_hash_idx[
            _windows_equal(
                words,
                positions[same_hash_idx],
                words,
                positions[same_hash_idx - 1],
                width,
            )
        ]
        unique_idx = np.delete(np.arange(len(keys)), duplicate_idx)

        self.words, self.width = words, width
        self.keys = keys[unique_idx]
        self.positions = positions[unique_idx]
        self.items = np.repeat(item_indices, window_counts)[order]
        self.item_offsets = np.append(unique_idx, len(keys))
        self.shift = 64 - (len(unique_idx) * _SLOTS_PER_WINDOW).bit_length()
        self.is_taken = np.zeros(1 << (64 - self.shift), bool)
        self.is_taken[self.keys >> self.shift] = True

    def occurrences(
        self, words: WordSpans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of each verified match."""
        keys = window_hashes(hashes, self.width)
        starts = np.flatnonzero(self.is_taken[(keys >> self.shift).view(np.int64)])
        starts = starts[starts + self.width <= words.offsets[words.text_of(starts) + 1]]
        lower_bounds = np.searchsorted(self.keys, keys[starts])
        candidate_counts = (
            np.searchsorted(self.keys, keys[starts], "right") - lower_bounds
        )
        starts = np.repeat(starts, candidate_counts)
        window_indices = concat_ranges(lower_bounds, candidate_counts)
        verified = _windows_equal(
            words, starts, self.words, self.positions[window_indices], self.width
        )
        return starts[verified], window_indices[verified]

    def items_of(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> np.ndarray:
        """Map (text, window) index pairs to (text, item) index pairs, as a two-row matrix."""
        text_indices, window_indices = np.divmod(
            np.unique(text_indices * len(self.keys) + window_indices), len(self.keys)
        )
        starts = self.item_offsets[window_indices]
        counts = self.item_offsets[window_indices + 1] - starts
        return np.stack(
            [np.repeat(text_indices, counts), self.items[concat_ranges(starts, counts)]]
        )


class BenchmarkIndex:
    """Index of all windows in a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = WordSpans.of(items["text"].combine_chunks(), ALPHANUMERIC)
        hashes = words.hashes()
        widths = np.minimum(words.counts, window_words)
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = [
            WindowSet(words, hashes, np.flatnonzero(widths == width), width)
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def scan(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Return the matches for a batch of texts, merging in the spans from previous passes."""
        words = WordSpans.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        flat_spans = previous_spans.flatten()
        base_offsets = words.offsets[
            lengths_to_row_indices(previous_spans.value_lengths().to_numpy())
        ]
        starts = [base_offsets + flat_spans.field("first_word").to_numpy()]
        stops = [starts[0] + flat_spans.field("words").to_numpy()]
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for window_set in self.sets:
            match_starts, window_indices = window_set.occurrences(words, hashes)
            starts.append(match_starts)
            stops.append(match_starts + window_set.width)
            text_item_pairs.append(
                window_set.items_of(words.text_of(match_starts), window_indices)
            )

        span_starts, span_stops = _merge_spans(
            np.concatenate(starts), np.concatenate(stops), words
        )
        text_indices = words.text_of(span_starts)
        spans = to_struct_array(
            first_word=span_starts - words.offsets[text_indices],
            words=span_stops - span_starts,
            start=words.starts[span_starts] - words.text_starts[text_indices],
            end=words.starts[span_stops - 1]
            + words.lengths[span_stops - 1]
            - words.text_starts[text_indices],
        )
        matched_texts, matched_items = np.unique(
            np.concatenate(text_item_pairs, axis=1), axis=1
        )
        return to_struct_array(
            n_words=words.counts,
            n_hit=np.bincount(
                text_indices, span_stops - span_starts, len(texts)
            ).astype(np.int64),
            spans=to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
            item_ids=to_list_array(
                self.item_ids.take(matched_items),
                np.bincount(matched_texts, None, len(texts)),
            ),
        )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each input row as a ``document`` struct, with its matches in a ``found`` struct."""
    empty_matches = struct(
        array().cast(_SPANS).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    rows = documents.select(struct("*").alias("document"), empty_matches.alias("found"))
    staged = None
    for chunk_index, items in enumerate(_split_benchmark(benchmark, config.part_bytes)):
        if chunk_index:
            # Materialize the previous pass so executors do not hold several chunks at once.
            previous, staged = staged, stage(rows)
            rows = staged.rows
            if previous:
                previous.discard()
        rows = _add_matches(rows, BenchmarkIndex(items, config.window_words))
    return rows


def _add_matches(rows: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = broadcast_model(index)
    scan_udf = make_text_udf(
        lambda texts, spans: broadcast_index.value.scan(texts, spans), _FINDINGS
    )
    item_ids = sort_array(array_union("found.item_ids", array_compact("more.item_ids")))
    scanned_df = rows.withColumn("more", scan_udf("document.text", "found.spans"))
    return scanned_df.select(
        "document", col("more").withField("item_ids", item_ids).alias("found")
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into Arrow tables of about ``part_bytes``, yielding at least one."""
    items_df = benchmark.select(col("item_id").cast("string"), "text")
    sized_df = items_df.withColumn(
        "bytes", octet_length(concat_ws("", *items_df.columns)) + _ITEM_BYTES
    )
    total_bytes = sized_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items_df.toArrow()
        return
    staged = stage(
        with_exclusive_prefix_sums(sized_df.distinct(), items_df.columns, ["bytes"])
    )
    for start in range(0, total_bytes, part_bytes):
        in_chunk = col("bytes_before").between(start, start + part_bytes - 1)
        yield staged.rows.filter(in_chunk).select(*items_df.columns).toArrow()
    staged.discard()


def _is_contaminated(config: ContaminationConfig) -> Column:
    matched_words = col("found.n_hit")
    total_words = col("found.n_words")
    return (matched_words > 0) & (
        100 * matched_words >= config.min_percent * total_words
    )


def _windows_equal(
    left: WordSpans,
    left_starts: np.ndarray,
    right: WordSpans,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the indices of the position pairs whose ``width``-word windows are identical."""
    pairs = np.arange(len(left_starts))
    for offset in range(width):
        lengths = left.lengths[left_starts[pairs] + offset]
        pairs = pairs[lengths == right.lengths[right_starts[pairs] + offset]]
        left_idx = left_starts[pairs] + offset
        right_idx = right_starts[pairs] + offset
        lengths = left.lengths[left_idx]
        is_mismatch = (
            left.octets[concat_ranges(left.starts[left_idx], lengths)]
            != right.octets[concat_ranges(right.starts[right_idx], lengths)]
        )
        pairs = np.delete(pairs, lengths_to_row_indices(lengths)[is_mismatch])
    return pairs


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (np.diff(words.text_of(starts)) > 0)
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, text_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            None,
        ]
        cleaned_texts.append(
            text and b"".join(text[start:end] for start, end in zip(starts, ends))
        )
    return pa.array(cleaned_texts, pa.binary())
