"""Tests for language identification on held-out text, including rejected predictions."""

import pytest

from fxspark.llm.language import fit_dictionaries, with_language
from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

LANGUAGES = list(SYLLABLES) * 40


@pytest.fixture(scope="module")
def training(spark):
    texts = [generate_text(n, 120, language) for n, language in enumerate(LANGUAGES)]
    edge_cases = {None: "unlabelled text", "numbers": "12 34", "nothing": None}
    return make_documents(
        spark, [*texts, *edge_cases.values()], lang=[*LANGUAGES, *edge_cases]
    )


@pytest.fixture(scope="module")
def dictionaries(training):
    return fit_dictionaries(training)


def test_classifies_held_out_texts_regardless_of_label_and_case(spark, dictionaries):
    texts = [
        generate_text(1000 + n, 8 + n, language) for n, language in enumerate(LANGUAGES)
    ]
    texts[::2] = map(str.upper, texts[::2])
    rows = collect_sorted_by_id(
        with_language(
            make_documents(spark, texts, lang=["east"] * len(texts)), dictionaries
        )
    )
    assert [row["lang_pred"] for row in rows] == LANGUAGES
    assert all(row["accepted"] and 0 < row["score"] < 1 for row in rows)


def test_prediction_uses_full_text(spark, dictionaries):
    text = f"{generate_text(1, 50_000)} {generate_text(2, 150_000, 'south')}"
    assert (
        with_language(make_documents(spark, [text]), dictionaries).first().lang_pred
        == "south"
    )


def test_texts_without_letters_are_undetermined_and_low_margins_are_rejected(
    spark, dictionaries
):
    rows = collect_sorted_by_id(
        with_language(
            make_documents(spark, [None, "", "12 ½ !", "言語の識別"]), dictionaries
        )
    )
    assert [row["lang_pred"] for row in rows[:3]] == ["und"] * 3
    assert rows[3]["lang_pred"] in SYLLABLES
    assert {(row["score"], row["accepted"]) for row in rows} == {(0, False)}


def test_dictionaries_are_bounded_and_independent_of_duplicates_and_partitioning(
    training,
):
    small_dictionaries = fit_dictionaries(training, excerpts=5, excerpt_chars=100)
    assert set(small_dictionaries) == set(SYLLABLES)
    assert all(
        400 < len(content.decode()) < 520 for content in small_dictionaries.values()
    )
    duplicated_df = training.union(training.where("doc_id < 9")).repartition(5)
    assert (
        fit_dictionaries(duplicated_df, excerpts=5, excerpt_chars=100)
        == small_dictionaries
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(training, max_languages=2)


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    documents_df = make_documents(
        spark, [generate_text(500, 50), generate_text(501, 50, "east")]
    )
    single_language_rows = collect_sorted_by_id(
        with_language(documents_df, {"north": dictionaries["north"]})
    )
    predictions = [(row["lang_pred"], row["accepted"]) for row in single_language_rows]
    assert predictions == [("north", True), ("north", False)]
    assert {
        row["lang_pred"]
        for row in collect_sorted_by_id(with_language(documents_df, {}))
    } == {"und"}
