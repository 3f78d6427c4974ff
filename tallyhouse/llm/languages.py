"""Language identification with per-language proportions for mixed-language text.

Each word is modelled as drawn from one language, with a likelihood given by its character n-grams.
Expectation-maximisation (EM) estimates the mixture weights for each text, and a language is
selected only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tallyhouse.functions.values import named
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.tasks import map_texts, chunk_texts, prepare_workers, sanitize_text
from tallyhouse.llm.words import LETTERS, WordChunk, alphabet, iter_word_chunks
from tallyhouse.sources.workspace import stage

UNDETERMINED = "und"

_MAX_ORDER = 4
_SLOT_BITS = 18
_SLOTS = 1 << _SLOT_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Fraction of each language's probability mass spread uniformly over all n-grams.
_SMOOTHING = 0.01
# Cap on the log-likelihood a language can lose to one word, which may be a name or a loanword.
_MAX_EVIDENCE = 9.0
# EM has converged when no mixture weight changes by more than this in an iteration.
_TOLERANCE = 1e-3

_LETTER = regex.compile(r"\p{L}")
_RESULT_SCHEMA = "struct<lang: string, score: double, known_share: double, shares: map<string, double>>"
_UNDETERMINED_RESULT = (UNDETERMINED, 0.0, 0.0, [])


@dataclass(frozen=True)
class LanguageModel:
    """Log probability ratios against a uniform distribution, per hashed n-gram and language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", max_languages: int = 256
) -> LanguageModel:
    """Fit a character n-gram model on the full text of every labelled row.

    Each task aggregates n-gram counts into a fixed number of hash slots, so the model takes 1 MB
    per language regardless of corpus size. Raises ValueError for more than `max_languages` labels.
    Rows with no label or no letters are ignored, and duplicate rows are counted each time.
    """
    prepare_workers(docs.sparkSession)
    labelled_df = docs.select(
        named(label).cast("string").alias("lang"), sanitize_text(text)
    )
    counts_df = stage(
        labelled_df.filter(col("lang").isNotNull())
        .mapInArrow(_count_ngrams, "lang string, slot int, n bigint")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    label_rows = counts_df.select("lang").distinct().limit(max_languages + 1).collect()
    if len(label_rows) > max_languages:
        raise ValueError(f"{label} has more than max_languages={max_languages} values")
    languages = sorted(row.lang for row in label_rows)
    lang_id_col = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    slots, lang_ids, n = map(
        np.asarray, counts_df.select("slot", lang_id_col, "n").toArrow().columns
    )
    ratios = np.zeros((_SLOTS, len(languages)), np.float32)
    ratios[slots, lang_ids] = (
        n / np.bincount(lang_ids, n)[lang_ids] * (1 - _SMOOTHING) * _SLOTS
    )
    return LanguageModel(tuple(languages), np.log(ratios + _SMOOTHING))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    output: str = "language",
    penalty: float = 10.0,
) -> DataFrame:
    """Add a struct column `output` with each text's `lang`, `score`, `known_share` and `shares`.

    `shares` maps the selected languages to their proportion of the words, in descending order.
    Each language after the first must improve the log-likelihood by `penalty` plus half the log of
    the word count. A uniform background component absorbs words in unknown scripts, and
    `known_share` is the remaining proportion. `lang` is the model language with the largest share,
    with ties broken alphabetically; `score` is that share times the language's probability
    relative to the unselected languages.

    Null texts and texts with no letters get `und`, zeros and no shares, as do all texts if the
    model has no languages. Long texts are not truncated and use about 20 bytes per word per
    language. Rows are scored independently, without a shuffle, and all are preserved, including
    duplicates. Empty input gives empty output, and an existing `output` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction_col = map_texts(
        docs,
        text,
        _RESULT_SCHEMA,
        lambda texts: predict_language_mixtures(texts, broadcast_model.value, penalty),
    )
    return docs.withColumn(output, prediction_col)


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_share: float = 0.5
) -> DataFrame:
    """Filter to rows where the model's languages make up at least `min_share` of the words.

    Drops texts that are null, have no letters or are mostly in an unknown script. A model with no
    languages cannot classify any script, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(named(text).rlike(_LETTER.pattern))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_known_language(texts: list[str]) -> list[bool]:
        predictions = predict_language_mixtures(texts, broadcast_model.value)
        return [
            bool(shares) and known_share >= min_share
            for _, _, known_share, shares in predictions
        ]

    return docs.filter(map_texts(docs, text, "boolean", is_known_language))


def predict_language_mixtures(
    texts: list[str], model: LanguageModel, penalty: float = 10.0
) -> list[tuple]:
    """Return `(lang, score, known_share, shares)` for each text; see `identify_languages`."""
    results = [_UNDETERMINED_RESULT] * len(texts)
    valid_indices = [
        text_idx for text_idx, text in enumerate(texts) if _LETTER.search(text)
    ]
    if not valid_indices or not model.languages:
        return results
    word_log_likelihoods, n_words = _compute_word_log_likelihoods(
        [texts[text_idx] for text_idx in valid_indices], model
    )
    text_log_likelihoods = np.add.reduceat(
        word_log_likelihoods, lengths_to_offsets(n_words)[:-1], axis=1, dtype=np.float64
    )
    shares = _select_languages(
        np.exp(word_log_likelihoods), n_words, text_log_likelihoods, penalty
    )
    # Exclude the last component, which represents unknown languages.
    for text_idx, known_shares, log_likelihoods in zip(
        valid_indices, shares[:-1].T, text_log_likelihoods[:-1].T
    ):
        order = np.lexsort((-log_likelihoods, -known_shares))
        candidate_mask = known_shares == 0
        candidate_mask[order[0]] = True
        confidence = np.exp(
            log_likelihoods[order[0]]
            - np.logaddexp.reduce(log_likelihoods[candidate_mask])
        )
        selected = [
            (model.languages[lang_id], known_shares[lang_id])
            for lang_id in order
            if known_shares[lang_id] > 0
        ]
        score = min(known_shares[order[0]] * confidence, 1.0)
        results[text_idx] = (
            model.languages[order[0]],
            score,
            min(known_shares.sum(), 1.0),
            selected,
        )
    return results


def fit_proportions(
    likelihoods: np.ndarray, n_words: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their mixture weights and log-likelihoods.

    `likelihoods` has one row per component and one column per word; `component_mask` and the
    weights have one column per text. Convergence is checked per text, so results do not depend on
    the other texts in the batch.
    """
    shares = component_mask / component_mask.sum(axis=0)
    active_indices = np.arange(len(n_words))
    active_likelihoods = likelihoods
    word_counts = n_words
    while len(active_indices):
        responsibilities = (
            np.repeat(shares[:, active_indices].astype(np.float32), word_counts, axis=1)
            * active_likelihoods
        )
        responsibilities /= responsibilities.sum(axis=0)
        new_shares = np.add.reduceat(
            responsibilities, lengths_to_offsets(word_counts)[:-1], axis=1
        ).astype(np.float64)
        new_shares /= new_shares.sum(axis=0)
        unconverged = (
            np.abs(new_shares - shares[:, active_indices]).max(axis=0) > _TOLERANCE
        )
        shares[:, active_indices] = new_shares
        if not unconverged.all():
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active_indices = active_indices[unconverged]
            word_counts = word_counts[unconverged]
    mixture_likelihoods = (
        np.repeat(shares.astype(np.float32), n_words, axis=1) * likelihoods
    ).sum(axis=0)
    return shares, np.add.reduceat(
        np.log(mixture_likelihoods), lengths_to_offsets(n_words)[:-1], dtype=np.float64
    )


def _select_languages(
    likelihoods: np.ndarray,
    n_words: np.ndarray,
    text_log_likelihoods: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return mixture weights for the component subset with the best penalised log-likelihood.

    Forward selection starts from the best single component and adds others in order of their
    weight in the full mixture. The full mixture's likelihood is an upper bound for any subset,
    which lets most texts stop early.
    """
    full_shares, upper_bound = fit_proportions(
        likelihoods, n_words, np.ones(text_log_likelihoods.shape)
    )
    full_shares[text_log_likelihoods.argmax(axis=0), np.arange(len(n_words))] = np.inf
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    shares = (rank == 0).astype(float)
    best_scores = text_log_likelihoods.max(axis=0)
    for n_components in range(2, len(text_log_likelihoods) + 1):
        total_penalty = (n_components - 1) * (penalty + np.log(n_words) / 2)
        can_improve = upper_bound - total_penalty > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, n_words), axis=1
        )
        candidate_shares, log_likelihoods = fit_proportions(
            active_likelihoods,
            n_words[can_improve],
            rank[:, can_improve] < n_components,
        )
        improved = (
            log_likelihoods - total_penalty[can_improve] > best_scores[can_improve]
        )
        improved_indices = np.flatnonzero(can_improve)[improved]
        shares[:, improved_indices], best_scores[improved_indices] = (
            candidate_shares[:, improved],
            log_likelihoods[improved] - total_penalty[improved_indices],
        )
    return shares


def _compute_word_log_likelihoods(
    texts: list[str], model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return component log-likelihoods relative to each word's maximum, and per-text word counts."""
    chunk_results = []
    n_words = np.zeros(len(texts), np.int64)
    for chunk in iter_word_chunks(texts, alphabet(LETTERS)):
        char_log_ratios = sum(
            model.log_ratios.take(slots, axis=0) for slots in _iter_ngram_slots(chunk)
        )
        log_likelihoods = np.zeros(
            (len(model.languages) + 1, len(chunk.starts)), np.float32
        )
        # Average over the n-gram orders, since they all cover the same characters.
        log_likelihoods[:-1] = (
            np.add.reduceat(char_log_ratios, chunk.starts).T / _MAX_ORDER
        )
        chunk_results.append(
            np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_EVIDENCE)
        )
        n_words += np.bincount(chunk.owners, minlength=len(texts))
    return np.hstack(chunk_results), n_words


def _iter_ngram_slots(chunk: WordChunk) -> Iterator[np.ndarray]:
    """Yield, per order, the hash slot of the within-word n-gram ending at each letter or word end."""
    codes = chunk.codes
    multipliers = np.where(codes[:-1] != 0, _MULTIPLIER, np.uint32(0))
    hashes = np.zeros_like(codes)
    for order in range(1, _MAX_ORDER + 1):
        prefix_hashes = hashes[:-1] * multipliers
        hashes = codes + np.uint32(order << 24)
        hashes[1:] += prefix_hashes
        yield (hashes * _MULTIPLIER) >> (32 - _SLOT_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_SLOTS, np.int64))
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for text_chunk in chunk_texts(texts):
                for word_chunk in iter_word_chunks(text_chunk, alphabet(LETTERS)):
                    slots = np.concatenate(list(_iter_ngram_slots(word_chunk)))
                    counts[language] += np.bincount(slots, minlength=_SLOTS)
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "n": slot_counts[slots],
            }
        )
