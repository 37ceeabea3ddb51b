"""Count tokens per document section or field using the tokens' character offsets.

Tokens merge across section boundaries, so encoding sections separately would count tokens that a
model never sees. Instead, each text is encoded once and its token spans are joined to its section
spans. Both are in the same row, so the join is a binary search and needs no shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from enum import Enum
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    struct,
)

from workferry.functions.columns import column
from workferry.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from workferry.llm.tasks import broadcast_model, make_text_udf

# Pre-tokenization pattern that GPT-2 style vocabularies apply before BPE merges.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"

_COUNTS_SCHEMA = (
    "doc_tokens bigint, sections array<struct<"
    "section: string, start: bigint, end: bigint, tokens: double, crossing: bigint>>"
)
_LINE_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")


class AllocationStrategy(Enum):
    """How to allocate a token that crosses a section boundary."""

    FIRST = "in the section of its first character"
    LAST = "in the section of its last character"
    MIDDLE = "in the section of its middle character, the earlier of two"
    SHARED = "in every section by its share of the token's characters"

    def before(self, fraction: np.ndarray) -> np.ndarray:
        """Return the weight allocated before a boundary, given the token's ``fraction`` (< 1) before it."""
        weights = {
            "FIRST": fraction > 0,
            "LAST": 0 * fraction,
            "MIDDLE": fraction >= 0.5,
            "SHARED": fraction,
        }
        return weights[self.name].astype(np.float64)


class SpanEncoder:
    """A byte-level BPE encoder, loaded from a ``tiktoken`` rank file, that returns character spans."""

    def __init__(self, path: str | Path, pattern: str = GPT2_PATTERN):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.pattern = pattern
        self.encoding = self._encoding(pattern)
        # Per token: how many characters start in it, and whether its first byte is a UTF-8 continuation.
        self.begun, self.continues = np.zeros(
            (2, max(self.ranks.values()) + 1), np.int64
        )
        for token, rank in self.ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self.begun[rank], self.continues[rank] = is_continuation.count(False), any(
                is_continuation[:1]
            )

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets in the concatenated texts, and each text's token count.

        A token that contains only some bytes of a character spans that whole character.
        """
        encoded = [self._encode(text) for text in texts]
        ids = np.concatenate(encoded).astype(np.intp)
        char_counts = self.begun[ids]
        ends = np.cumsum(char_counts)
        return (
            ends - char_counts - self.continues[ids],
            ends,
            np.array([len(text_ids) for text_ids in encoded]),
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on a run of a million same-class characters.
            no_split_encoding = self._encoding("(?s).+")
            pretokens = regex.findall(self.pattern, text)
            return np.array(
                [
                    token
                    for pretoken in pretokens
                    for token in no_split_encoding.encode_ordinary(pretoken)
                ]
            )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "spans", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def count_section_tokens(
    documents: DataFrame,
    encoder: SpanEncoder,
    sections_col: str | None = None,
    allocation: AllocationStrategy = AllocationStrategy.MIDDLE,
) -> DataFrame:
    """Return ``doc_id, doc_tokens, section_no, section, start, end, tokens, crossing`` per section.

    ``sections_col`` names a column of :data:`SECTIONS_TYPE` holding zero-based character ranges
    ``[start, end)``. If omitted, each line, including its newline, is a section. ``tokens`` counts
    the tokens allocated to the section and ``crossing`` those only partly inside it. Sections may
    overlap or leave gaps; if they cover the text exactly once, their counts sum to ``doc_tokens``
    under every allocation strategy.

    Null text is treated as empty. Bounds are clipped to the text, null bounds default to its start
    or end, and a section that ends before it starts is empty. A document without sections yields
    one row with null section columns. Rows are not deduplicated, and other columns are ignored.
    """
    encoder_broadcast = broadcast_model(encoder)

    def count_tokens(texts: pa.Array, sections: pa.Array | None = None) -> pa.Array:
        text_list = texts.fill_null("").to_pylist()
        return _allocate_tokens(
            text_list,
            _line_sections(text_list) if sections is None else sections,
            encoder_broadcast.value,
            allocation,
        )

    udf_args = [make_valid_utf8("text")]
    if sections_col:
        udf_args.append(column(sections_col).cast(SECTIONS_TYPE))
    counts_df = documents.select(
        "doc_id", make_text_udf(count_tokens, _COUNTS_SCHEMA)(*udf_args).alias("counts")
    )
    exploded_sections = posexplode_outer("counts.sections").alias("section_no", "found")
    return (
        counts_df.select("doc_id", "counts.doc_tokens", exploded_sections)
        .select("*", "found.*")
        .drop("found")
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` and return ``doc_id, text, sections``, with one section per field.

    Null fields are treated as empty. Each separator belongs to the preceding field, so the sections
    cover the text without gaps or overlaps.
    """
    values = [coalesce(column(name).cast("string"), lit("")) for name in fields]
    parts = [*(concat(value, lit(separator)) for value in values[:-1]), values[-1]]
    sections, start = [], lit(0)
    for name, part in zip(fields, parts):
        sections.append(struct(lit(name), start, start + length(part)))
        start += length(part)
    text = concat(*parts)
    spans = array(*sections).cast(SECTIONS_TYPE)
    return df.select("doc_id", text.alias("text"), spans.alias("sections"))


def _line_sections(texts: list[str]) -> pa.ListArray:
    spans = [[line.span() for line in _LINE_PATTERN.finditer(text)] for text in texts]
    starts, ends = (
        np.array([span for text_spans in spans for span in text_spans], np.int64)
        .reshape(-1, 2)
        .T
    )
    lines = to_struct_array(name=pa.repeat("line", len(starts)), start=starts, end=ends)
    return to_list_array(lines, [len(text_spans) for text_spans in spans])


def _allocate_tokens(
    texts: list[str],
    sections: pa.ListArray,
    encoder: SpanEncoder,
    allocation: AllocationStrategy,
) -> pa.StructArray:
    token_starts, token_ends, doc_tokens = encoder.spans(texts)
    text_lengths = np.array([len(text) for text in texts])
    text_offsets = lengths_to_offsets(text_lengths)
    section_counts = sections.value_lengths().fill_null(0).to_numpy()
    # Append a sentinel token after the last text so that every boundary has a next token.
    token_starts = np.append(token_starts, text_offsets[-1])
    token_ends = np.append(token_ends, text_offsets[-1] + 1)

    rows = lengths_to_row_indices(section_counts)
    names, starts, ends = sections.flatten().flatten()
    starts = starts.fill_null(0).to_numpy().clip(0, text_lengths[rows])
    ends = (
        pc.coalesce(ends, pa.array(text_lengths[rows]))
        .to_numpy()
        .clip(starts, text_lengths[rows])
    )

    # For each boundary, find the first token ending after it and that token's fraction before it.
    boundaries = text_offsets[rows] + np.stack([starts, ends])
    token_indices = np.searchsorted(token_ends, boundaries, "right")
    fractions = (boundaries - token_starts[token_indices]) / (
        token_ends[token_indices] - token_starts[token_indices]
    )
    tokens_before = token_indices + allocation.before(fractions)
    is_split = fractions > 0
    crossing = (
        is_split.sum(axis=0) - (is_split[0] & (token_indices[0] == token_indices[1]))
    ) * (starts < ends)
    section_stats = to_struct_array(
        section=names,
        start=starts,
        end=ends,
        tokens=tokens_before[1] - tokens_before[0],
        crossing=crossing,
    )
    return to_struct_array(
        doc_tokens=doc_tokens, sections=to_list_array(section_stats, section_counts)
    )
