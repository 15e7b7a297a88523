import math
from collections import Counter

import pytest

from seatwise.llm.language import NGrams, fit_language_model, identify_language
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, generate_text

LABELLED_ROWS = [
    (n, generate_text(n, 30, lang), lang) for lang in SYLLABLES for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*LABELLED_ROWS, (98, None, "dd"), (99, "words", None)])
    )


def test_identifies_language_of_unseen_two_word_texts(spark, model):
    rows = [
        (n, generate_text(n, 2, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(100, 130)
    ]
    predictions = identify_language(
        documents(spark, rows), model, keep=["lang", "score"]
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_posterior_matches_naive_bayes(model):
    def get_buckets(*texts: str) -> list[int]:
        return [
            bucket for ngrams in NGrams().of(texts) for bucket in ngrams.values.tolist()
        ]

    def likelihood(lang: str, text: str) -> float:
        counts = Counter(
            get_buckets(
                *[train_text for _, train_text, label in LABELLED_ROWS if label == lang]
            )
        )
        frequencies = [
            counts[bucket] / counts.total() for bucket in get_buckets(text) if bucket
        ]
        return math.prod(0.99 * freq + 0.01 / (1 << 16) for freq in frequencies) ** (
            1 / 4
        )

    likelihoods = [likelihood(lang, "ne e") for lang in SYLLABLES]
    assert model.predict(["ne e"])[1][0] == pytest.approx(
        max(likelihoods) / sum(likelihoods), rel=1e-4
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    assert model.predict(
        [generate_text(1, 3000, "aa") + " " + generate_text(2, 9000, "bb")]
    )[0] == ["bb"]
    assert (
        model.predict(["n", generate_text(1, 9, "cc")])[1][0]
        == model.predict(["n"])[1][0]
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_language(
        documents(spark, edge_case_rows()), model, keep=["text"]
    ).collect()
    assert len(predictions) == len(edge_case_rows())
    for text, language, score in predictions:
        has_letters = any(character.isalpha() for character in text or "")
        assert (
            (language in model.languages and score > 0)
            if has_letters
            else language == "und"
        )


def test_tie_resolves_to_first_language(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "same", "zz"), (2, "same", "mm")])
    )
    assert tied_model.predict(["same"]) == (["mm"], [0.5])


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_language(
        documents(spark, [(1, "word")]), empty_model
    ).collect() == [(1, "und", 0)]
    assert identify_language(documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="256 languages"):
        fit_language_model(documents(spark, [(n, "word", f"l{n}") for n in range(257)]))
