"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so at least one seed must match exactly.
An Aho-Corasick automaton finds all seeds, and fuzzy matching runs only around those hits.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.tasks import map_texts


class Notice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# License names, matched exactly on word boundaries.
EXACT_NOTICES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
# Standard license phrases, allowing about one edit per twelve characters.
FUZZY_NOTICES = (
    Notice("agpl", "gnu affero general public license", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache license version 2 0", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("gfdl", "gnu free documentation license", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
)
NOTICES = EXACT_NOTICES + FUZZY_NOTICES

# A word consists of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_RESULT_SCHEMA = """struct<n_words: bigint, matches: array<struct<
    word: bigint, notice: int, label: string, start: bigint, end: bigint, edits: int,
    similarity: double>>>"""


class Match(NamedTuple):
    """An occurrence of a license notice; `notice` is its index in the notice list."""

    word: int
    notice: int
    label: str
    start: int
    end: int
    edits: int
    similarity: float


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    output: str = "licenses",
    notices: Sequence[Notice] = NOTICES,
) -> DataFrame:
    """Add a struct column `output` with each text's `n_words` and license notice `matches`.

    Texts are normalized by lowercasing A-Z and joining words with single spaces. Matches cover
    whole words. Each has the index of its first `word`, the index of its `notice` in `notices`,
    its `label`, its `start` and `end` as code point offsets in the original text, its number of
    `edits`, and a `similarity` of 1 - edits / phrase length. Matches are sorted by word and
    notice. Among overlapping fuzzy matches of a notice, the one with the fewest edits is
    returned, with ties going to the earliest. All exact matches are returned.

    Rows are processed independently, without a shuffle, and all are preserved, including
    duplicates. Texts are never truncated; null or empty texts have no words and no matches. Empty
    input gives empty output, and an existing `output` column is overwritten.
    """
    finder = NoticeFinder(notices)
    result_col = map_texts(
        docs,
        text,
        _RESULT_SCHEMA,
        lambda texts: [finder.search(doc_text) for doc_text in texts],
    )
    return docs.withColumn(output, result_col)


class NoticeFinder:
    """Matches license notices using a seed automaton and precompiled fuzzy patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = [
            notice._replace(phrase=_normalize_text(notice.phrase)) for notice in notices
        ]
        if not notices or any(
            len(notice.phrase) <= 2 * notice.max_edits for notice in self._notices
        ):
            raise ValueError(
                "Give notices that are more than twice as long as their errors"
            )
        self._patterns = [
            regex.compile(f"(?b)(?:{regex.escape(phrase)}){{e<={max_edits}}}")
            for _, phrase, max_edits in self._notices
        ]
        occurrences_by_seed = defaultdict(list)
        for notice_idx, (_, phrase, max_edits) in enumerate(self._notices):
            boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries):
                occurrences_by_seed[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in occurrences_by_seed.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def search(self, text: str) -> tuple[int, list[Match]]:
        """Return the text's word count and notice matches."""
        normalized = _normalize_text(text)
        n_words = normalized.count(" ") + bool(normalized)
        padded = f" {normalized} "
        candidate_starts = defaultdict(set)
        for last_offset, occurrences in self._seeds.iter(padded):
            for notice_idx, seed_end in occurrences:
                candidate_starts[notice_idx].add(last_offset + 1 - seed_end)
        matches = sorted(
            (start, notice_idx, end, edits)
            for notice_idx, starts in candidate_starts.items()
            for start, end, edits in _resolve_overlapping_matches(
                self._verified(padded, notice_idx, starts)
            )
        )
        return n_words, (
            list(self._in_original(text, padded, matches)) if matches else []
        )

    def _verified(
        self, padded: str, notice_idx: int, starts: set[int]
    ) -> Iterator[tuple]:
        """Yield whole-word matches near `starts` within the notice's edit limit, in offset order."""
        _, phrase, max_edits = self._notices[notice_idx]
        boundaries = {
            boundary
            for start in starts
            for boundary in _find_nearby_spaces(padded, start - 1, max_edits)
        }
        for boundary in sorted(boundaries):
            for end in _find_nearby_spaces(
                padded, boundary + 1 + len(phrase), max_edits
            ):
                if match := self._patterns[notice_idx].fullmatch(
                    padded[boundary + 1 : end]
                ):
                    yield boundary + 1, end, sum(match.fuzzy_counts)

    def _in_original(
        self, text: str, padded: str, matches: list[tuple]
    ) -> Iterator[Match]:
        word_matches, word_idx, prev_start = [], -1, 0
        for start, notice_idx, end, edits in matches:
            word_idx += padded.count(" ", prev_start, start)
            prev_start = start
            word_matches.append(
                (word_idx, word_idx + padded.count(" ", start, end), notice_idx, edits)
            )
        boundary_words = {
            word_idx for first, last, _, _ in word_matches for word_idx in (first, last)
        }
        original_words = zip(range(max(boundary_words) + 1), _WORD.finditer(text))
        spans = {
            word_idx: word.span()
            for word_idx, word in original_words
            if word_idx in boundary_words
        }
        for first, last, notice_idx, edits in word_matches:
            label, phrase, _ = self._notices[notice_idx]
            similarity = 1 - edits / len(phrase)
            yield Match(
                first,
                notice_idx,
                label,
                spans[first][0],
                spans[last][1],
                edits,
                similarity,
            )


def _normalize_text(text: str) -> str:
    normalized = text.encode().translate(_NORMALIZATION_TABLE)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized.strip(b" ").decode()


def _find_nearby_spaces(text: str, position: int, max_distance: int) -> list[int]:
    window = range(
        max(position - max_distance, 0), min(position + max_distance + 1, len(text))
    )
    return [offset for offset in window if text[offset] == " "]


def _resolve_overlapping_matches(matches: Iterator[tuple]) -> list[tuple]:
    """Drop fuzzy matches that overlap a better match, given sorted `(start, end, edits)` tuples."""
    resolved = []
    for start, end, edits in matches:
        if not resolved or start >= resolved[-1][1] or edits == resolved[-1][2] == 0:
            resolved.append((start, end, edits))
        elif edits < resolved[-1][2]:
            resolved[-1] = (start, end, edits)
    return resolved
