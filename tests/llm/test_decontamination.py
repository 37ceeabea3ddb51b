import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import row_multiset, collect_by_key, make_df, get_physical_plan
from workferry.llm import decontamination
from workferry.llm.decontamination import (
    ContaminationConfig,
    WindowSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from workferry.llm.words import ALPHANUMERIC, WordSpans

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = " ".join(f"w{i}" for i in range(13))


def brute_force_contamination(text, items):
    words = split_words(text, ALPHANUMERIC + "+")
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text, ALPHANUMERIC + "+")
        width = min(13, len(item_words))
        windows = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if item_words
        ]
        for i in range(len(words)):
            if words[i : i + width] in windows:
                matched_positions |= set(range(i, i + width))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(part_bytes=900)]
)
def test_contamination_matches_brute_force(spark, rule):
    rng = random.Random(4)
    passages = [prose(rng, size) for size in (2, 3, 12, 13, 14, 30, 60)] + [
        "İ ß 😀",
        "one",
    ]
    items = [
        *enumerate(passages, 5),
        (2, passages[5]),
        (2, "?!"),
        (3, None),
        (None, PASSAGE),
    ] * 2
    texts = [
        prose(rng, rng.randint(0, 300))
        + f" {replace_random_words(rng, passage, num_edits).upper()}".replace(
            " ", separator
        )
        for passage in [*passages, PASSAGE]
        for num_edits, separator in ((0, " "), (1, ", "), (0, "_\n"))
    ]
    halves = PASSAGE.split(" w6 ")
    rows = list(
        enumerate(
            [
                *texts,
                halves[0] + " w6",
                halves[1],
                f"{PASSAGE} " * 900,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    result_df = find_contamination(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), rule
    )
    assert collect_by_key(result_df.drop("spans")) == {
        doc_id: brute_force_contamination(text, items) for doc_id, text in rows
    }


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    clean_rows = [(2, PASSAGE + " x" * 248), (None, "no id"), (3, None), (3, None)]
    docs_df = make_documents_df(spark, [(1, PASSAGE + " x" * 247), *clean_rows])
    result_df = drop_contaminated(
        docs_df, make_df(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA)
    )
    assert row_multiset(result_df) == row_multiset(make_documents_df(spark, clean_rows))
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_contaminated_spans(spark):
    rows = [
        (1, f"Ünï: {PASSAGE.upper()}, then «  {PASSAGE}"),
        (2, None),
        (3, ""),
        (4, "Clean."),
    ]
    result_df = remove_contaminated_spans(
        make_documents_df(spark, rows), make_df(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA)
    )
    assert row_multiset(result_df) == row_multiset(
        make_documents_df(spark, [(1, "Ünï: , then «  "), *rows[1:]])
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    items = WordSpans.of(pa.array(["a b", "c d", "a b"]))
    text = WordSpans.of(pa.array(["a c d ab b a b"]))
    windows = WindowSet(items, items.hashes(), np.arange(3), 2)
    assert set(windows.occurrences(text, text.hashes())[0]) == {1, 5}


def test_empty_tables(spark):
    empty_benchmark_df, benchmark_df = (
        make_df(spark, rows, BENCHMARK_SCHEMA) for rows in ([], [(1, PASSAGE)])
    )
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, PASSAGE)]), empty_benchmark_df
    )
    assert collect_by_key(result_df) == {1: (13, 0, [], [], False)}
