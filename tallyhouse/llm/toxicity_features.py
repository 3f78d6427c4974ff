"""Dense feature extraction for the toxicity classifier."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex

from tallyhouse.llm.arrays import HashIndex, lengths_to_offsets
from tallyhouse.llm.words import (
    alphabet,
    to_code_points,
    all_unicode_chars,
    iter_word_chunks,
    hash_words,
)

# Common abusive words in English. The learned lexicon covers other languages and slang.
WORD_LISTS = {
    "insult": """asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak
        garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid
        trash ugly useless vermin worthless""",
    "profanity": "bullshit crap damn dick fuck fucked fucker fucking piss shit shitty stfu wtf",
    "threat": "choke destroy die hang hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = """you your yours yourself yourselves u ur tu toi te vous votre vos du dich dir dein
    deine euch tú ti tus usted ustedes vosotros"""
# Characters substituted for letters to evade word filters.
HOMOGLYPHS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

FEATURES = (
    *(f"{name}_density" for name in WORD_LISTS),
    "learned_density",
    "learned_total",
    "learned_peak",
    "abusive_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "masked_letter_rate",
    "stretched_letter_rate",
    "disguised_word_density",
    "log_words",
)

# A lexicon contains whole words, plus prefixes of these lengths that act as stems.
STEM_LENGTHS = (4, 5, 7)

_SPACE, _SMALL, _CAPITAL, _DIGIT, _JOINER, _SIGN, _EXCLAMATION = range(7)
_CHAR_CLASS_PATTERNS = {
    _SMALL: r"\p{L}\p{M}",
    _CAPITAL: r"\p{Lu}",
    _DIGIT: r"\p{N}",
    _SIGN: r"\p{P}\p{S}\p{Cf}",
    _JOINER: "-'’",
    _EXCLAMATION: "!",
}


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their toxicity weights, as log-odds."""

    terms: HashIndex
    weights: np.ndarray


def hash_word_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes (one column per word: word, then stems) and each word's text index."""
    terms, text_indices = [], []
    for chunk in iter_word_chunks(texts, alphabet()):
        stems = [chunk.hashes(length) + np.uint64(length) for length in STEM_LENGTHS]
        terms.append(np.stack([chunk.hashes(), *stems]))
        text_indices.append(chunk.owners)
    return np.hstack(terms), np.concatenate(text_indices)


def build_feature_matrix(texts: Sequence[str], lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text. An empty text yields all zeros."""
    features = _extract_word_features(texts, lexicon) | _extract_character_features(
        texts
    )
    return np.column_stack([features[name] for name in FEATURES])


def _extract_word_features(
    texts: Sequence[str], lexicon: Lexicon
) -> dict[str, np.ndarray]:
    terms, text_indices = hash_word_terms(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))

    def density(positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices[positions], weights, len(texts)) / np.maximum(
            n_words, 1
        )

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_indices[positions], values)
        return maxima

    weights = np.zeros(len(text_indices))
    for hashes in terms:
        positions, entries = lexicon.terms.find(hashes)
        weights[positions] = np.maximum(weights[positions], lexicon.weights[entries])
    lexicon_hits = np.flatnonzero(weights)
    list_hits = {
        name: _build_word_index(words).find(terms[0])[0]
        for name, words in WORD_LISTS.items()
    }
    abusive_hits = np.unique(np.concatenate([lexicon_hits, *list_hits.values()]))
    pronoun_hits = _build_word_index(SECOND_PERSON).find(terms[0])[0]

    normalized_hashes, n_normalized_words = hash_words(texts, _build_homoglyph_table())
    normalized_hits = _build_word_index(" ".join(WORD_LISTS.values())).find(
        normalized_hashes
    )[0]
    n_normalized_hits = np.diff(
        np.searchsorted(normalized_hits, lengths_to_offsets(n_normalized_words))
    )
    n_raw_hits = np.bincount(
        text_indices[np.concatenate(list(list_hits.values()))], minlength=len(texts)
    )
    return {
        f"{name}_density": density(positions) for name, positions in list_hits.items()
    } | {
        "learned_density": density(lexicon_hits, weights[lexicon_hits]),
        "learned_total": np.bincount(
            text_indices[lexicon_hits], weights[lexicon_hits], len(texts)
        ),
        "learned_peak": max_per_text(lexicon_hits, weights[lexicon_hits]),
        "abusive_density": density(abusive_hits),
        "second_person_density": density(pronoun_hits),
        "second_person_proximity": max_per_text(
            abusive_hits, _compute_proximity(abusive_hits, pronoun_hits, text_indices)
        ),
        "disguised_word_density": np.maximum(n_normalized_hits - n_raw_hits, 0)
        / np.maximum(n_words, 1),
        "log_words": np.log1p(n_words),
    }


def _compute_proximity(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target in its text, or 0 if none."""
    proximity = np.zeros(len(positions))
    if len(targets):
        next_indices = np.searchsorted(targets, positions)
        for neighbour in targets[
            np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)
        ]:
            same_text = text_indices[neighbour] == text_indices[positions]
            proximity = np.maximum(
                proximity, same_text / np.maximum(abs(neighbour - positions), 1)
            )
    return proximity


def _extract_character_features(texts: Sequence[str]) -> dict[str, np.ndarray]:
    codes = to_code_points(f" {' '.join(texts)}  ")
    classes = _build_char_class_table()[codes]
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    is_letter = (classes == _SMALL) | (classes == _CAPITAL)
    previous, current = classes[:-2], classes[1:-1]

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    n_chars = np.diff(offsets)
    n_letters = np.maximum(n_chars - count(~is_letter[1:-1]), 1)
    inside_word = is_letter[:-2] & is_letter[2:]
    is_tripled = (codes[:-2] == codes[1:-1]) & (codes[1:-1] == codes[2:])
    return {
        "capital_rate": count(current == _CAPITAL) / n_letters,
        "shouting_rate": count((current == _CAPITAL) & (previous == _CAPITAL))
        / n_letters,
        "punctuation_rate": count(current >= _JOINER) / n_chars,
        "exclamation_rate": count(current == _EXCLAMATION) / n_chars,
        "masked_letter_rate": count(
            inside_word & ((current == _DIGIT) | (current >= _SIGN))
        )
        / n_letters,
        "stretched_letter_rate": count(inside_word & is_tripled) / n_letters,
    }


@functools.cache
def _build_word_index(words: str) -> HashIndex:
    return HashIndex(np.unique(hash_words([words])[0]))


@functools.cache
def _build_homoglyph_table() -> np.ndarray:
    table = alphabet().copy()
    for homoglyph, letter in HOMOGLYPHS.items():
        table[ord(homoglyph)] = ord(letter)
    return table


@functools.cache
def _build_char_class_table() -> np.ndarray:
    characters = all_unicode_chars()
    table = np.full(len(characters), _SPACE, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(f"[{pattern}]+", characters):
            table[match.start() : match.end()] = char_class
    return table
