"""Minimizer-based selection of the suffixes to sort when finding all duplicate windows in a text.

A window's anchor is the start of its minimizer: its smallest n-gram under a fixed ordering. It
depends only on the window's bytes, so identical windows have anchors at the same offset, and the
suffixes starting there sort next to each other. Adjacent windows usually share an anchor.

Frequent n-grams rank last. A window that partly overlaps boilerplate is therefore anchored in its
own rare text, which avoids skew from one n-gram anchoring the context of all its occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, pmod, xxhash64

from tallyhouse.llm.arrays import GOLDEN_RATIO_64, find_run_starts
from tallyhouse.llm.tasks import MAX_CHUNK_CHARS

MAX_GRAM_BYTES = 24

_POSITION_BITS = MAX_CHUNK_CHARS.bit_length()
_SLOT_BITS = 22
# Frequencies only affect load balancing, so estimate them from a 1-in-N sample of documents.
_SAMPLING = 512
_MIN_SAMPLED_COUNT = 8


@dataclass(frozen=True)
class AnchorModel:
    """The window size and, per hash slot, the log2 of the highest sampled n-gram count."""

    window: int
    frequency_classes: np.ndarray

    @property
    def gram(self) -> int:
        """The n-gram size: the number of bytes from the anchor guaranteed to be in the window."""
        return min(MAX_GRAM_BYTES, self.window)

    def segments(
        self, data: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, anchors and ends of maximal runs of windows that share an anchor.

        `data` is processed in bounded chunks, and every window belongs to exactly one run.
        """
        chunk_size = MAX_CHUNK_CHARS
        ngrams_per_window = self.window - self.gram + 1
        for offset in range(0, len(data) - self.window + 1, chunk_size):
            hashes = hash_ngrams(
                data[offset : offset + chunk_size + self.window - 1], self.gram
            )
            classes = self.frequency_classes.take(_hashes_to_slots(hashes))
            # Pack frequency class, hash and position into one key, so a minimum keeps its position.
            keys = (hashes >> (8 + _POSITION_BITS) << _POSITION_BITS).view(np.int64)
            keys |= (classes.astype(np.int64) << 56) | np.arange(len(hashes))
            span = 1
            while span < ngrams_per_window:
                step = min(span, ngrams_per_window - span)
                keys = np.minimum(keys[:-step], keys[step:])
                span = span + step
            starts = find_run_starts(keys)
            ends = np.append(starts[1:], len(keys)) + self.window - 1
            yield starts + offset, keys[starts] % (
                1 << _POSITION_BITS
            ) + offset, ends + offset


def fit_anchor_model(texts_df: DataFrame, window_size: int) -> AnchorModel:
    """Estimate a fixed-size n-gram frequency table from rows of `id` and binary `text`."""
    ngram_size = min(MAX_GRAM_BYTES, window_size)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 1 << 20
        for data in (data for batch in batches for data in batch["text"].to_pylist()):
            for offset in range(0, len(data) - ngram_size + 1, chunk_size):
                hashes = hash_ngrams(
                    data[offset : offset + chunk_size + ngram_size - 1], ngram_size
                )
                hashes, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch(
                    {
                        "slot": _hashes_to_slots(hashes),
                        "hash": hashes.view("i8"),
                        "n": counts,
                    }
                )

    frequencies_df = (
        texts_df.filter(pmod(xxhash64("id"), lit(_SAMPLING)) == 0)
        .mapInArrow(count_ngrams, "slot bigint, hash bigint, n bigint")
        .groupBy("slot", "hash")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= _MIN_SAMPLED_COUNT)
        .groupBy("slot")
        .agg(log2(F.max("n")).cast("tinyint"))
    )
    slots, classes = map(np.asarray, frequencies_df.toArrow().columns)
    frequency_table = np.zeros(1 << _SLOT_BITS, np.int8)
    frequency_table[slots] = classes
    return AnchorModel(window_size, frequency_table)


def hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash the `ngram_size` bytes starting at each position, reading eight bytes at a time."""
    count = len(data) - ngram_size + 1
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=1).copy()
    hashes = np.zeros(count, np.uint64)
    for start in range(0, ngram_size, 8):
        hashes ^= hashes >> 29
        hashes += words[start : start + count] << 8 * max(start + 8 - ngram_size, 0)
        hashes *= GOLDEN_RATIO_64
    return hashes


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
