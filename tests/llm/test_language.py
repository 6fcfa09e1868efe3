"""Tests for language identification on three synthetic languages with different alphabets."""

from __future__ import annotations

import random

import pytest

from sheetmart.llm import language
from sheetmart.llm.language import identify_languages, learn_dictionaries
from tests.comparing import assert_same_rows
from tests.llm.corpus import prose, table, with_conflicting_columns

ALPHABETS = {"aa": "aeilnrst", "bb": "aoukmpst", "cc": "абвгдеио"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [
        (n, prose(rng, 99, ALPHABETS[lang]), lang)
        for n in range(20)
        for lang in ALPHABETS
    ]
    edge_cases = [
        (1, None, "aa"),
        (2, "123", "digits"),
        (None, "unlabelled", None),
        *[rows[0]] * 9,
    ]
    return with_conflicting_columns(
        table(spark, "documents", rows + edge_cases), "draw excerpt rank"
    )


def predict_languages(spark, texts, dictionaries):
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text in texts]), "score lang"
    )
    predictions = identify_languages(docs, dictionaries).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    return [(row.lang_pred, row.rejected) for row in predictions]


def test_classifies_unseen_edge_case_long_and_duplicate_texts(spark, labelled):
    rng = random.Random(8)
    dictionaries = learn_dictionaries(labelled)
    assert list(dictionaries) == list(ALPHABETS)
    cases = [
        (prose(rng, 40, ALPHABETS[lang]).upper(), lang) for lang in list(ALPHABETS) * 9
    ] * 2
    cases.append(
        (prose(rng, 9000, ALPHABETS["aa"]) + prose(rng, 40_000, ALPHABETS["bb"]), "bb")
    )
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 😀")]
    expected = [(lang, lang == "und") for _, lang in cases]
    assert (
        predict_languages(spark, [text for text, _ in cases], dictionaries) == expected
    )

    ((lang_pred, rejected),) = predict_languages(
        spark, [prose(rng, 300, "αβγδεζηθ")], dictionaries
    )
    assert rejected and lang_pred in ALPHABETS


def test_handles_ties_single_language_and_empty_inputs(spark):
    text = prose(random.Random(9), 60)
    assert predict_languages(spark, [text], dict.fromkeys("ba", text.encode())) == [
        ("a", True)
    ]
    assert predict_languages(spark, [text], {"a": text.encode()}) == [("a", False)]
    assert predict_languages(
        spark, [text], learn_dictionaries(table(spark, "documents", []))
    ) == [("und", True)]
    assert predict_languages(spark, [], {"a": text.encode()}) == []


def test_model_is_size_bounded_and_independent_of_partitioning(labelled, monkeypatch):
    model = learn_dictionaries(labelled, sample_docs=5, dictionary_bytes=400)
    assert_same_rows(
        [(lang, len(model[lang])) for lang in model], [(a, 400) for a in ALPHABETS]
    )
    assert learn_dictionaries(labelled.repartition(5), 5, dictionary_bytes=400) == model
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="dictionary_bytes"):
        learn_dictionaries(labelled)
