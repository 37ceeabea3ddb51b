import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import row_multiset, make_df, get_physical_plan
from workferry.llm.token_counts import (
    SECTIONS_TYPE,
    AllocationStrategy,
    SpanEncoder,
    count_section_tokens,
    join_fields,
)
from workferry.llm.tokenizing import resolve_tokenizer_file

SECTIONED_DOCUMENTS_SCHEMA = f"doc_id long, text string, parts {SECTIONS_TYPE}"


@pytest.fixture(scope="module")
def encoder():
    return SpanEncoder(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes reference token spans with Hugging Face tokenizers.

    It uses the same vocabulary as the encoder. Its token strings have one character per byte.
    """
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))

    def iter_spans(text):
        byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
        offset = 0
        for token in tokenizer.encode(text, add_special_tokens=False).tokens:
            yield byte_to_char[offset], byte_to_char[offset + len(token) - 1] + 1
            offset += len(token)

    return lambda text: list(iter_spans(text or ""))


def brute_force_token_counts(spans, start, end, allocation):
    token_count = crossing_count = 0
    for token_start, token_end in spans:
        in_section = [start <= pos < end for pos in range(token_start, token_end)]
        crossing_count += any(in_section) and not all(in_section)
        token_count += {
            AllocationStrategy.FIRST: in_section[0],
            AllocationStrategy.LAST: in_section[-1],
            AllocationStrategy.MIDDLE: in_section[(len(in_section) - 1) // 2],
            AllocationStrategy.SHARED: sum(in_section) / len(in_section),
        }[allocation]
    return float(token_count), crossing_count


@pytest.mark.parametrize("allocation", AllocationStrategy)
def test_section_token_counts_follow_allocation_strategy(
    spark, encoder, spans_of, allocation
):
    rng, rows, expected = random.Random(7), [], []
    for doc_id in range(25):
        text = (
            prose(rng, 12, rng.choice(["aa", "bb", "cc"])) + " 😀漢字 international\n\n"
        )
        bounds = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(12)]
        bounds += [(pos, pos + 1) for pos in range(len(text) - 22, len(text))]
        rows.append((doc_id, text, [("part", *bound) for bound in bounds]))
        spans = spans_of(text)
        for section_index, bound in enumerate(bounds):
            counts = brute_force_token_counts(spans, *bound, allocation)
            expected.append(
                (doc_id, len(spans), section_index, "part", *bound, *counts)
            )
    actual_df = count_section_tokens(
        make_df(spark, rows, SECTIONED_DOCUMENTS_SCHEMA).coalesce(2),
        encoder,
        "parts",
        allocation,
    )
    assert row_multiset(actual_df) == row_multiset(expected)


def test_line_token_counts_sum_to_document_total(spark, encoder, spans_of):
    rows = list(
        enumerate(["a\n\n\n b\r\nlast", "\n", "line\n" * 3000, *EDGE_CASE_TEXTS])
    )
    counts_df = count_section_tokens(
        make_documents_df(spark, [*rows, (None, "x"), (None, "x")]), encoder
    )
    actual = counts_df.collect()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert [row.tokens for row in actual if row.doc_id is None] == [1, 1]
    assert [row.end for row in actual if row.doc_id == 0] == [2, 3, 4, 8, 12]
    for doc_id, text in rows:
        doc_rows = [row for row in actual if row.doc_id == doc_id]
        assert {row.doc_tokens for row in doc_rows} == {
            sum(row.tokens or 0 for row in doc_rows)
        }
        assert doc_rows[0].doc_tokens == len(spans_of(text))


def test_null_and_invalid_section_bounds_are_clamped(spark, encoder):
    sections = [("all", None, None), ("wide", -5, 99), ("backwards", 5, 2), None]
    df = make_df(
        spark,
        [(1, "one two", sections), (2, "one", None), (3, None, sections[:1])],
        SECTIONED_DOCUMENTS_SCHEMA,
    )
    actual = count_section_tokens(df.coalesce(1), encoder, "parts").collect()
    assert list(map(tuple, actual)) == [
        (1, 2, 0, "all", 0, 7, 2, 0),
        (1, 2, 1, "wide", 0, 7, 2, 0),
        (1, 2, 2, "backwards", 5, 5, 0, 0),
        (1, 2, 3, None, 0, 7, 2, 0),
        (2, 1, None, None, None, None, None, None),
        (3, 0, 0, "all", 0, 0, 0, 0),
    ]


def test_field_tokens_are_counted_within_concatenated_text(spark, encoder):
    df = make_df(
        spark,
        [(1, "A title", None, "some text")],
        "doc_id long, a string, b int, text string",
    )
    counts_df = count_section_tokens(
        join_fields(df, ["a", "text", "b"], " "), encoder, "sections"
    )
    actual_df = counts_df.select("section", "tokens", "crossing")
    assert row_multiset(actual_df) == row_multiset(
        [("a", 2.0, 1), ("text", 3.0, 1), ("b", 0.0, 0)]
    )


def test_encodes_very_long_whitespace_run(encoder):
    _, ends, counts = encoder.spans([" " * 1_200_000 + "x"])
    assert (ends[-1], counts[0]) == (1_200_001, 1_200_000)


def test_empty_input_returns_no_rows(spark, encoder):
    assert count_section_tokens(make_documents_df(spark, []), encoder).collect() == []
