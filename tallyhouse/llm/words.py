"""Vectorized tokenization of text batches into lowercase words, and word hashing."""

import functools
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_row_indices,
)
from tallyhouse.llm.tasks import MAX_CHUNK_CHARS

LETTERS = r"\p{L}\p{M}"
LETTERS_AND_DIGITS = LETTERS + r"\p{N}"

_WORD_SEPARATOR = regex.compile(r"[\s\p{P}]")
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, Han.
_UNSPACED_SCRIPTS = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\uff66-\uff9f"
    "\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+"
)


def all_unicode_chars() -> str:
    """Return a string of all Unicode characters, indexed by code point."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    return codes.tobytes().decode("utf-32-le", "surrogatepass")


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@functools.cache
def alphabet(members: str = LETTERS_AND_DIGITS) -> np.ndarray:
    """Build a table mapping code points in the character class `members` to lowercase, else 0."""
    characters = all_unicode_chars()
    table = np.zeros(len(characters), np.uint32)
    for match in regex.finditer(f"[{members}]+", characters):
        table[match.start() : match.end()] = np.arange(*match.span())
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


@dataclass
class WordChunk:
    """A chunk of tokenized text. `codes` holds the code points, with a 0 terminating each word."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_length` characters if given."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return mix64(
            self._running_sums[self.starts + lengths] - self._running_sums[self.starts]
        )

    @functools.cached_property
    def _running_sums(self) -> np.ndarray:
        packed_chars = ranges(0, self.lengths + 1).view(np.uint64)
        packed_chars <<= 21
        packed_chars |= self.codes
        sums = np.zeros(len(packed_chars) + 1, np.uint64)
        np.cumsum(mix64(packed_chars), out=sums[1:])
        return sums


def iter_word_chunks(texts: Sequence[str], table: np.ndarray) -> Iterator[WordChunk]:
    """Yield all words in order, in bounded chunks. `owners` holds each word's text index."""
    joined = " ".join(texts)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    start = 0
    while start <= len(joined):
        separator = _WORD_SEPARATOR.search(joined, start + MAX_CHUNK_CHARS)
        end = separator.start() if separator else len(joined)
        codes = table.take(to_code_points(f" {joined[start:end]} "))
        mask = codes != 0
        boundaries = np.flatnonzero(mask[1:] != mask[:-1])
        word_starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        mask[boundaries[1::2] + 1] = True
        text_indices = lengths_to_row_indices(
            np.diff(np.searchsorted(word_starts + start, text_offsets))
        )
        yield WordChunk(
            codes[mask], lengths_to_offsets(lengths + 1)[:-1], lengths, text_indices
        )
        start = end + 1


def hash_words(
    texts: Sequence[str], table: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    hashes = []
    counts = np.zeros(len(texts), np.int64)
    for chunk in iter_word_chunks(texts, alphabet() if table is None else table):
        hashes.append(chunk.hashes())
        counts += np.bincount(chunk.owners, minlength=len(texts))
    return np.concatenate(hashes), counts


def segment_unspaced_scripts(texts: Sequence[str]) -> list[str]:
    """Add spaces around each character of an unspaced script so it is tokenized as a word."""
    return [
        (
            text
            if text.isascii()
            else _UNSPACED_SCRIPTS.sub(lambda m: f" {' '.join(m[0])} ", text)
        )
        for text in texts
    ]


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive word hashes."""
    count = max(len(word_hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[offset : offset + count]
    return mix64(combined)


def hash_shingles(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, and the shingle count of each text.

    A text with fewer than `width` words yields one shingle; a text with no words yields none.
    """
    word_hashes, counts = hash_words(segment_unspaced_scripts(texts))
    offsets = lengths_to_offsets(np.maximum(counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], counts)] = word_hashes
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    return hash_ngrams(padded, width)[ranges(offsets[:-1], n_shingles)], n_shingles
