"""Tests for the language, quality and toxicity classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    replace_random_words,
    prose,
)
from tests.support import row_multiset, collect_by_key, make_df, get_physical_plan
from workferry.llm.language_id import (
    NgramHasher,
    fit_language_identifier,
    identify_languages,
    filter_by_language_score,
)
from workferry.llm.lexicons import mine_lexicons
from workferry.llm.quality import fit_quality_model, score_quality
from workferry.llm.toxicity import fit_toxicity_classifier, score_toxicity

EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS, 10_000), (None, "no id"), (None, "no id")]
EDGE_CASE_LABELS = [
    (10_000, 1),
    (10_001, None),
    (10_004, 0),
    (10_004, 1),
    (None, 1),
    (77_777, 0),
]


def collect_checked_scores(scored_df, input_rows):
    """Assert that every row is scored in [0, 1] without a shuffle, and return scores by ID."""
    scored_rows = scored_df.collect()
    assert row_multiset((row.doc_id,) for row in scored_rows) == row_multiset(
        row[:1] for row in input_rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert "Exchange" not in get_physical_plan(scored_df)
    return {row.doc_id: row.score for row in scored_rows}


def test_identifies_languages_despite_class_imbalance(spark):
    rng = random.Random(12)
    languages = ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 6
    train_rows = [(i, prose(rng, 40, lang), lang) for i, lang in enumerate(languages)]
    train_rows += [
        train_rows[0],
        (900, None, "dd"),
        (901, "text", None),
        (None, "text", "ee"),
    ]
    model = fit_language_identifier(
        make_documents_df(spark, train_rows), landmarks=24, rows_per_language=50
    )
    assert model.languages == ("aa", "bb", "cc")

    rows = [
        (i, prose(rng, 3 + i**2, lang).upper(), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    collect_checked_scores(
        identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), model),
        EDGE_CASE_ROWS,
    )
    predictions = collect_by_key(
        identify_languages(make_documents_df(spark, rows + EDGE_CASE_ROWS[:4]), model)
    )
    assert [predictions[doc_id][0] for doc_id, _, _ in rows] == [
        lang for _, _, lang in rows
    ]
    assert {predictions[doc_id] for doc_id, _ in EDGE_CASE_ROWS[:4]} == {("und", 0)}

    unknown_lang_row = (
        500,
        "これは日本語で書かれた文章なので、学んだどの言語にも似ていません。",
    )
    filtered_df = filter_by_language_score(
        make_documents_df(
            spark, [*rows, rows[0], unknown_lang_row, *EDGE_CASE_ROWS[:4]]
        ),
        model,
        0.4,
    )
    assert row_multiset(filtered_df) == row_multiset(
        make_documents_df(spark, [*rows, rows[0]])
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(13)
    train_rows = [
        (i, prose(rng, 4, lang), lang) for i, lang in enumerate([*SYLLABLES] * 3)
    ]
    test_texts = [prose(rng, 3, lang) for lang in SYLLABLES]
    model = fit_language_identifier(
        make_documents_df(spark, train_rows), NgramHasher(3, 20), ridge=0.5
    )

    def compute_kernel(texts):
        def extract_ngrams(text):
            data = f" {text} ".encode()
            return {
                data[i : i + size]
                for size in (1, 2, 3)
                for i in range(len(data) - size + 1)
            }

        train_ngrams = [extract_ngrams(text) for _, text, _ in train_rows]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in map(extract_ngrams, texts)
            ]
        )

    gram_matrix = compute_kernel([text for _, text, _ in train_rows])
    dual_coef = np.linalg.solve(
        gram_matrix + 0.5 * np.eye(9), np.tile(np.eye(3), (3, 1))
    )
    assert np.allclose(
        model.regressions(pa.array(test_texts)),
        compute_kernel(test_texts) @ dual_coef,
        atol=1e-4,
    )


def junk(rng, words):
    """Generate low-quality text: a navigation menu, all caps or repeated words."""
    words = prose(rng, words).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words * 6))]
    )


def test_quality_score_is_weighted_knn_average(spark):
    rng = random.Random(14)
    rows = [
        (i, (prose if i % 3 else junk)(rng, rng.randint(20, 200))) for i in range(600)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(400)]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    labels_df = make_df(
        spark, labels * 2 + EDGE_CASE_LABELS, "doc_id long, quality int, text int"
    )
    model = fit_quality_model(
        docs_df, labels_df, max_rows=200, neighbours=90, sharpness=2
    )
    scores = collect_checked_scores(
        score_quality(docs_df, model), rows + EDGE_CASE_ROWS
    )
    assert 199 <= len(model.labels) <= 200
    assert scores[10_000] == scores[10_001] == scores[10_002] == 0

    for doc_id, text in rows[400:420]:
        cosines = (model.embed(pa.array([text])) @ model.vectors.T)[0]
        nearest = np.argsort(-cosines)[:90]
        expected = np.average(
            model.labels[nearest], weights=cosines[nearest].clip(min=0) ** 2
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-4)

    scores = collect_by_key(
        score_quality(
            make_documents_df(spark, rows[400:]), fit_quality_model(docs_df, labels_df)
        )
    )
    assert (
        np.mean([(score >= 0.7) == (i % 3 > 0) for i, score in scores.items()]) >= 0.97
    )


def generate_toxic_rows(rng, vocabularies, count):
    """Yield ``(doc_id, text)`` rows, adding toxic words from one vocabulary to every fifth text."""
    for doc_id in range(count):
        words = prose(rng, rng.randint(20, 150)).split()
        if doc_id % 5 == 0:
            words += rng.choices(rng.choice(vocabularies), k=rng.randint(3, 6))
            rng.shuffle(words)
        yield doc_id, " ".join(words)


def test_learns_toxic_terms_in_unknown_language_from_few_labels(spark):
    synthetic_terms = [
        f"Grözk{vowel}{consonant}!" for vowel in "aeiou" for consonant in "lmnrst"
    ]
    rows = list(
        generate_toxic_rows(
            random.Random(15), [["idiot", "scum", "Loser"], synthetic_terms], 1500
        )
    )
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    labels_df = make_df(spark, labels * 2 + EDGE_CASE_LABELS, "doc_id long, toxic int")
    scores = collect_checked_scores(
        score_toxicity(docs_df, fit_toxicity_classifier(docs_df, labels_df)),
        rows + EDGE_CASE_ROWS,
    )
    assert (
        np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 1500)]) >= 0.99
    )
    assert scores[10_000] == scores[10_001] == scores[10_003] == 0


def test_builtin_lexicons_work_without_labels(spark):
    rows = list(
        generate_toxic_rows(
            random.Random(16), [["idiot", "moron", "scum", "vile", "crap"]], 500
        )
    )
    docs_df = make_documents_df(spark, rows)
    labels_df = make_df(spark, [], "doc_id long, toxic int")
    scores = collect_by_key(
        score_toxicity(docs_df, fit_toxicity_classifier(docs_df, labels_df))
    )
    assert (
        np.mean([(score >= 0.5) == (i % 5 == 0) for i, score in scores.items()]) >= 0.98
    )


def test_near_duplicate_toxic_texts_do_not_add_lexicon_terms(spark):
    rng = random.Random(17)
    base_text = prose(rng, 150, "bb")
    rows = [
        (i, int(i % 5 == 0), text)
        for i, text in generate_toxic_rows(rng, [["grok"]], 300)
    ]
    rows += [(i, 1, replace_random_words(rng, base_text, 1)) for i in range(300, 340)]
    lexicons = mine_lexicons(
        make_df(spark, rows, "doc_id long, label int, text string"), 100
    )
    assert [term for lexicon in lexicons for term in lexicon.terms] == [b"grok"]


def test_models_fitted_on_empty_tables_can_score(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "some text")])
    labels_df = make_df(spark, [], "doc_id long, quality int, toxic int")
    classifiers = [
        (identify_languages, fit_language_identifier(empty_df)),
        (score_quality, fit_quality_model(empty_df, labels_df)),
        (score_toxicity, fit_toxicity_classifier(empty_df, labels_df)),
    ]
    for score_fn, model in classifiers:
        assert score_fn(empty_df, model).collect() == []
        assert score_fn(single_doc_df, model).first().score < 0.5
