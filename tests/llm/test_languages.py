import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.languages import (
    LanguageModel,
    fit_language_model,
    fit_proportions,
    identify_languages,
    keep_known_languages,
    predict_language_mixtures,
)
from tests.llm.corpus import collect_column, documents, with_clashing_columns

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "sch ung ei ber tz ra",
    "cc": "eau qui oi é ent lo",
}


def random_language_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [*SYLLABLES] * 4
    texts = [
        random_language_text(label, 300, seed) for seed, label in enumerate(labels, 100)
    ]
    edge_case_texts = [None, "", "123", "кот"]
    edge_case_labels = ["aa", "bb", "no letters", None]
    return fit_language_model(
        documents(spark, texts + edge_case_texts, lang=labels + edge_case_labels)
    )


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_predicts_single_language_for_unseen_monolingual_texts(model):
    labels = [*SYLLABLES] * 20
    predictions = predict_language_mixtures(
        [random_language_text(label, 8, seed) for seed, label in enumerate(labels)],
        model,
    )
    assert [(lang, shares) for lang, _, _, shares in predictions] == [
        (x, [(x, 1.0)]) for x in labels
    ]


def test_recovers_mixture_proportions(model):
    text = " ".join(
        [
            random_language_text("cc", 100),
            random_language_text("aa", 600),
            random_language_text("bb", 300),
        ]
    )
    [(lang, score, known_share, shares)] = predict_language_mixtures([text], model)
    assert (
        lang == "aa"
        and score == pytest.approx(0.6, abs=0.02)
        and known_share == pytest.approx(1)
    )
    assert dict(shares) == pytest.approx({"aa": 0.6, "bb": 0.3, "cc": 0.1}, abs=0.02)


def test_penalty_prevents_single_foreign_word_from_adding_language(model):
    text = f"{random_language_text('aa', 50)} schungeiber"
    assert len(predict_language_mixtures([text], model)[0][3]) == 1
    assert len(predict_language_mixtures([text], model, penalty=0)[0][3]) == 2


def char_ngrams(word: str) -> list[tuple]:
    ends = range(1, len(word) + 2)
    return [
        (n, f"{word} "[max(end - n, 0) : end]) for n in (1, 2, 3, 4) for end in ends
    ]


def brute_force_language_proportions(
    text: str, counts: dict[str, Counter]
) -> dict[str, float]:
    """Estimate language proportions from raw n-gram counts by fitting every component subset."""
    log_ratios = np.zeros((len(counts) + 1, len(text.split())))
    for row, ngram_counts in zip(log_ratios, counts.values()):
        scale = 0.99 * 2**18 / ngram_counts.total()
        for i, word in enumerate(text.split()):
            row[i] = (
                sum(
                    math.log(ngram_counts[ngram] * scale + 0.01)
                    for ngram in char_ngrams(word)
                )
                / 4
            )
    likelihoods = np.exp(np.maximum(log_ratios - log_ratios.max(axis=0), -9))
    candidates = []
    for components in (
        list(subset) for n in range(1, 5) for subset in combinations(range(4), n)
    ):
        subset_likelihoods, shares = likelihoods[components], np.full(
            len(components), 1 / len(components)
        )
        for _ in range(300):
            shares *= (subset_likelihoods / (shares @ subset_likelihoods)).mean(axis=1)
        penalty = (len(components) - 1) * (10 + math.log(log_ratios.shape[1]) / 2)
        candidates.append(
            (np.log(shares @ subset_likelihoods).sum() - penalty, components, shares)
        )
    _, components, shares = max(candidates)
    return {
        [*counts][i]: share for i, share in zip(components, shares) if i < len(counts)
    }


def test_mixtures_match_brute_force(model):
    counts = {language: Counter() for language in SYLLABLES}
    rng = random.Random(1)
    mixture_sizes = set()
    for seed, language in enumerate([*SYLLABLES] * 4, 100):
        for word in random_language_text(language, 300, seed).split():
            counts[language].update(char_ngrams(word))
    for seed in range(30):
        parts = [
            random_language_text(language, rng.choice([1, 1, 6, 40]), seed)
            for language in SYLLABLES
        ]
        text = " ".join(
            [random_language_text("aa", 10), *parts, *["кот"] * rng.choice([0, 9])]
        )
        expected = brute_force_language_proportions(text, counts)
        assert dict(predict_language_mixtures([text], model)[0][3]) == pytest.approx(
            expected, abs=0.01
        )
        mixture_sizes.add(len(expected))
    assert mixture_sizes == {1, 2, 3}


def test_breaks_language_ties_alphabetically(model):
    tied_model = LanguageModel(("aa", "ab", "bb"), model.log_ratios[:, [0, 0, 1]])
    assert predict_language_mixtures([random_language_text("aa", 30)], tied_model)[0][
        :2
    ] == ("aa", pytest.approx(0.5))


def test_batch_predictions_match_individual_predictions(model):
    texts = [
        f"{random_language_text('aa', 5 * n, n)} {random_language_text('cc', 30, n)}"
        for n in range(12)
    ]
    assert predict_language_mixtures(texts, model) == [
        predict_language_mixtures([text], model)[0] for text in texts
    ]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((2, 400), np.float32) ** [[1], [2]]
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    shares, [log_likelihood] = fit_proportions(
        likelihoods, np.array([400]), np.ones((2, 1))
    )
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.01)
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=0.05)


def test_handles_edge_case_rows(spark, model):
    long_text = (
        f"{random_language_text('aa', 20_000)} {random_language_text('bb', 40_000)}"
    )
    texts = [
        None,
        "",
        "12 !! \u0301",
        "совсем другой язык " * 2,
        long_text,
        "kalo",
        "kalo",
    ]
    docs = with_clashing_columns(documents(spark, texts), "language", "score")
    predictions = collect_column(identify_languages(docs, model), "language")
    assert [(row.lang, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert (
        predictions[3].lang in SYLLABLES
        and predictions[3].score == predictions[3].known_share == 0
    )
    assert predictions[4].shares == pytest.approx({"bb": 2 / 3, "aa": 1 / 3}, abs=0.02)
    filtered_df = keep_known_languages(docs, model)
    assert filtered_df.columns == docs.columns and collect_column(
        filtered_df, "doc_id"
    ) == [4, 5, 6]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["kalo"], lang=["aa"])
    empty_model = fit_language_model(docs.limit(0))
    assert identify_languages(docs, empty_model).first().language.lang == "und"
    assert identify_languages(docs.limit(0), empty_model).count() == 0
    filtered_df = keep_known_languages(
        documents(spark, ["kalo", "12", None]), empty_model
    )
    assert collect_column(filtered_df, "text") == ["kalo"]


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            documents(spark, ["a", "b"], lang=["aa", "bb"]), max_languages=1
        )
