"""A BM25 inverted index that uses block-max WAND to find all entries reaching a score threshold.

Scores are normalized by each entry's score against its own terms, so one threshold works for
entries of any length: it is the fraction of an entry's BM25 weight that the query must match.

The search follows Ding and Suel (2011), with blocks aligned to the same entry IDs in every posting
list. Block maxima can then be summed for a batch of queries, and the cursors visit only the
blocks whose sum reaches the threshold (Dimopoulos, Nepomnyachiy and Suel, 2013).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    ranges,
    lengths_to_row_indices,
    find_run_starts,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

# Floating-point sums of the same weights can differ with summation order.
_ROUNDING_TOLERANCE = 1e-9
_BOUNDS_PER_BATCH = 1 << 17


class CollectionStats(NamedTuple):
    """Collection statistics. `n_holders` is the document frequency of the sorted term `hashes`."""

    n_entries: int
    mean_length: float
    hashes: np.ndarray
    n_holders: np.ndarray

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of the given terms."""
        doc_freqs = self.n_holders[np.searchsorted(self.hashes, hashes)]
        return np.log1p((self.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))


class _BlockMaxima:
    """Each term's maximum weight per block, built from postings sorted by term and block."""

    def __init__(self, terms: np.ndarray, blocks: np.ndarray, weights: np.ndarray):
        run_starts = find_run_starts(terms, blocks)
        terms = terms[run_starts]
        self._blocks = blocks[run_starts]
        self.count = blocks.max() + 1
        self._maxima = np.maximum.reduceat(weights, run_starts)
        self._lengths = np.bincount(terms)
        self._starts = lengths_to_offsets(self._lengths)

    def bounds(self, terms: np.ndarray, terms_per_query: np.ndarray) -> np.ndarray:
        """Return an upper bound on the entry scores for each query and block."""
        lengths = self._lengths[terms]
        positions = ranges(self._starts[terms], lengths)
        flat_indices = (
            np.repeat(lengths_to_row_indices(terms_per_query) * self.count, lengths)
            + self._blocks[positions]
        )
        sums = np.bincount(
            flat_indices, self._maxima[positions], len(terms_per_query) * self.count
        )
        return sums.reshape(-1, self.count)


class Bm25Index:
    """An inverted index over entries, each of which is an array of term hashes.

    When indexing a shard, pass `collection` to weight it by the full collection's statistics.
    """

    def __init__(
        self, entries: Sequence[np.ndarray], collection: CollectionStats | None = None
    ):
        lengths = np.array([len(entry) for entry in entries])
        hashes, terms = np.unique(np.concatenate(entries), return_inverse=True)
        self.terms = HashIndex(hashes)
        self._n_terms = len(hashes)

        occurrences = terms * len(entries) + lengths_to_row_indices(lengths)
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        terms, entry_ids = np.divmod(postings, len(entries))
        doc_freqs = np.bincount(terms)
        collection = collection or CollectionStats(
            len(entries), lengths.mean(), hashes, doc_freqs
        )
        length_norms = K1 * (1 - B + B * lengths / collection.mean_length)
        weights = (
            collection.rarity(hashes)[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[entry_ids])
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]

        self._owners = entry_ids.tolist()
        self._weights = weights.tolist()
        self._list_starts = lengths_to_offsets(doc_freqs).tolist()
        self._list_maxima = np.maximum.reduceat(
            weights, self._list_starts[:-1]
        ).tolist()
        self._blocks = _BlockMaxima(terms, entry_ids // BLOCK_ENTRIES, weights)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query ID, entry ID, score) for every match scoring at least `threshold`.

        Query `query_ids[i]` contains the term `terms[i]`; terms are deduplicated per query.
        """
        pairs = np.sort(query_ids * self._n_terms + terms)
        query_ids, terms = np.divmod(pairs[find_run_starts(pairs)], self._n_terms)
        query_offsets = np.append(find_run_starts(query_ids), len(query_ids))
        batch_size = max(_BOUNDS_PER_BATCH // self._blocks.count, 1)
        threshold = threshold - _ROUNDING_TOLERANCE
        for batch_start in range(0, len(query_offsets) - 1, batch_size):
            offsets = query_offsets[batch_start : batch_start + batch_size + 1]
            is_candidate = (
                self._blocks.bounds(terms[offsets[0] : offsets[-1]], np.diff(offsets))
                >= threshold
            )
            for query_idx in np.flatnonzero(is_candidate.any(axis=1)):
                query_terms = terms[
                    offsets[query_idx] : offsets[query_idx + 1]
                ].tolist()
                for hit in self._wand(
                    query_terms,
                    np.flatnonzero(is_candidate[query_idx]).tolist(),
                    threshold,
                ):
                    yield int(query_ids[offsets[query_idx]]), *hit

    def _wand(
        self, terms: list[int], candidate_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Traverse the posting lists, scoring only entries whose upper bounds reach `threshold`."""
        entry_ids = self._owners
        starts = self._list_starts
        # Each cursor is (current entry ID, position in the postings, term).
        cursors = sorted(
            (entry_ids[starts[term]], starts[term], term) for term in terms
        )
        while (pivot := self._pivot(cursors, threshold)) is not None:
            next_block_idx = bisect_left(candidate_blocks, pivot // BLOCK_ENTRIES)
            if next_block_idx == len(candidate_blocks):
                return
            target = max(pivot, candidate_blocks[next_block_idx] * BLOCK_ENTRIES)
            if cursors[0][0] == target:
                score = sum(
                    self._weights[pos]
                    for entry_id, pos, _ in cursors
                    if entry_id == target
                )
                if score >= threshold:
                    yield target, min(score, 1.0)
                target += 1
            n_to_advance = bisect_left(cursors, (target,))
            cursors[:n_to_advance] = [
                (entry_ids[next_pos], next_pos, term)
                for _, pos, term in cursors[:n_to_advance]
                if (next_pos := bisect_left(entry_ids, target, pos, starts[term + 1]))
                < starts[term + 1]
            ]
            cursors.sort()

    def _pivot(self, cursors: list[tuple], threshold: float) -> int | None:
        """Return the first entry ID where the cumulative upper bound reaches `threshold`."""
        upper_bound = 0.0
        for entry_id, _, term in cursors:
            upper_bound += self._list_maxima[term]
            if upper_bound >= threshold:
                return entry_id
        return None
