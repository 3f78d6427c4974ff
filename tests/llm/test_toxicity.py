import math
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.arrays import HashIndex
from tallyhouse.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tallyhouse.llm.toxicity_features import (
    FEATURES,
    HOMOGLYPHS,
    SECOND_PERSON,
    WORD_LISTS,
    Lexicon,
    build_feature_matrix,
)
from tallyhouse.llm.words import hash_words
from tallyhouse.sources.tables import create_literal_table
from tests.llm.corpus import (
    collect_column,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_SETTINGS = ToxicitySettings(n_trees=3)
# The abusive text in this file is synthetic; these words are not in any built-in word list.
SLANG = ["wyxquib", "jhoxxel", "qwacck"]


def extract_feature_dicts(*texts: str) -> list[dict[str, float]]:
    lexicon = Lexicon(HashIndex(hash_words(SLANG)[0]), np.array([3.0, 4.0, 5.0]))
    return [dict(zip(FEATURES, row)) for row in build_feature_matrix(texts, lexicon)]


def test_features_match_hand_computed_values():
    insult, empty, shouting, masked, untargeted, _ = extract_feature_dicts(
        "you utter idiot wyxquib",
        "",
        "GO away!!",
        "1d10t st*pid sooo",
        "a moron",
        "you",
    )
    assert (insult["insult_density"], insult["abusive_density"]) == (1 / 4, 2 / 4)
    assert (insult["learned_peak"], insult["second_person_proximity"]) == (3, 1 / 2)
    assert not any(empty.values())
    assert (shouting["capital_rate"], shouting["exclamation_rate"]) == (2 / 6, 2 / 10)
    assert masked["disguised_word_density"] == 1 / 4
    assert masked["masked_letter_rate"] == masked["stretched_letter_rate"] == 1 / 11
    assert (
        untargeted["insult_density"] == 1 / 2
        and untargeted["second_person_proximity"] == 0
    )


def reference_features(text: str) -> dict[str, float]:
    """Compute the expected features for ASCII text using word counts and regular expressions."""
    words = re.findall("[a-z0-9]+", text.lower())
    normalized_words = re.findall(
        "[a-z0-9]+", text.lower().translate(str.maketrans(HOMOGLYPHS))
    )
    n_words = len(words) or 1
    n_letters = sum(map(str.isalpha, text)) or 1
    builtin_words = " ".join(WORD_LISTS.values()).split()
    learned_weights = [3 + SLANG.index(word) for word in words if word in SLANG]
    abusive_positions = [
        i for i, word in enumerate(words) if word in builtin_words + SLANG
    ]
    pronoun_positions = [
        i for i, word in enumerate(words) if word in SECOND_PERSON.split()
    ]
    proximities = [
        1 / (abs(i - j) or 1) for i in abusive_positions for j in pronoun_positions
    ]
    n_disguised = sum(map(normalized_words.count, builtin_words)) - sum(
        map(words.count, builtin_words)
    )

    def count_matches(pattern: str) -> int:
        return len(re.findall(f"(?={pattern})", text))

    counts = {
        name: sum(map(words.count, word_list.split()))
        for name, word_list in WORD_LISTS.items()
    }
    counts |= {
        "learned": sum(learned_weights),
        "abusive": len(abusive_positions),
        "second_person": len(pronoun_positions),
    }
    return {f"{name}_density": count / n_words for name, count in counts.items()} | {
        "learned_total": sum(learned_weights),
        "learned_peak": max(learned_weights, default=0),
        "second_person_proximity": max(proximities, default=0),
        "capital_rate": count_matches("[A-Z]") / n_letters,
        "shouting_rate": count_matches("[A-Z]{2}") / n_letters,
        "punctuation_rate": count_matches(r"[^\w\s]") / (len(text) + 1),
        "exclamation_rate": count_matches("!") / (len(text) + 1),
        "masked_letter_rate": count_matches(r"[A-Za-z][^A-Za-z\s'-][A-Za-z]")
        / n_letters,
        "stretched_letter_rate": count_matches(r"([A-Za-z])\1\1") / n_letters,
        "disguised_word_density": max(n_disguised, 0) / n_words,
        "log_words": math.log1p(len(words)),
    }


def test_features_match_reference_implementation():
    rng = random.Random(1)
    fragments = [
        *SLANG,
        *"you YOUR idiot 1d10t $cum st*pid damn kill sooo it's nice 42 !! ,".split(),
    ]
    fragments += [" "] * 20
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)]
    for text, actual in zip(texts, extract_feature_dicts(*texts), strict=True):
        assert actual == pytest.approx(reference_features(text))


def test_calibration_matches_isotonic_regression_min_max_formula(spark, monkeypatch):
    rng = random.Random(2)
    points = [
        (float(x), int(rng.random() < x / 12)) for x in rng.choices(range(12), k=90)
    ]
    examples_df = create_literal_table(spark, points, "margin double, label int")
    monkeypatch.setattr(toxicity, "_with_margin", lambda df, trees: df)

    def mean_label(low: int, high: int) -> float:
        return np.mean([label for margin, label in points if low <= margin <= high])

    calibrated_df = toxicity._fit_calibration(examples_df, None).transform(examples_df)
    expected = [
        max(
            min(mean_label(low, high) for high in range(int(x), 12))
            for low in range(int(x) + 1)
        )
        for x, _ in points
    ]
    assert [row.calibrated for row in calibrated_df.collect()] == pytest.approx(
        expected
    )


def test_learns_slang_and_calibrates_scores_from_noisy_labels(spark):
    rng = random.Random(1)
    slang_flags = [n % 4 == 0 for n in range(3000)]
    texts = [
        f"{random_text(n, 12)} {rng.choice(SLANG) * has_slang}"
        for n, has_slang in enumerate(slang_flags)
    ]
    labels = [
        (n, int(has_slang and rng.random() < 0.85))
        for n, has_slang in enumerate(slang_flags)
    ]
    labels += [(None, 1), (1, None), (2, 7), (9999, 1), labels[0]]
    model = fit_toxicity_model(
        documents(spark, texts),
        create_literal_table(spark, labels, LABELS_SCHEMA),
        FAST_SETTINGS,
    )

    text_with_toxic_suffix = random_text(5002, 36_000) + " qwacck" * 3000
    unseen_texts = [
        f"{random_text(5000, 12)} qwacck",
        random_text(5001, 12),
        None,
        "",
        text_with_toxic_suffix,
    ]
    docs = with_clashing_columns(
        documents(spark, unseen_texts), "features", "prediction", "score", "a.b"
    )
    scored_df = score_toxicity(docs, model)
    toxic_score, clean_score, null_score, empty_score, long_text_score = collect_column(
        scored_df, "score"
    )
    assert toxic_score == pytest.approx(0.85, abs=0.1) and long_text_score > 0.5
    assert clean_score < 0.05 and null_score == empty_score < 0.05
    assert collect_column(score_toxicity(docs.union(docs), model), "score")[:2] == [
        toxic_score,
        toxic_score,
    ]
    assert sorted(scored_df.columns) == sorted(docs.columns)
    assert rows(score_toxicity(docs.limit(0), model)) == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs = documents(spark, ["one", None])
    model = fit_toxicity_model(docs, create_literal_table(spark, marks, LABELS_SCHEMA))
    assert collect_column(score_toxicity(docs, model), "score") == [score, score]


def test_fits_model_on_only_empty_and_null_texts(spark):
    docs = documents(spark, ["", None])
    model = fit_toxicity_model(
        docs,
        create_literal_table(spark, [(0, 0), (1, 1)], LABELS_SCHEMA),
        FAST_SETTINGS,
    )
    assert collect_column(score_toxicity(docs, model), "score") == [0.5, 0.5]
