"""DartMinHash: signatures of weighted sets (Christiani, 2020).

Each element's hash seeds pseudorandom points (the paper's "darts") in the weight-rank plane. A
dart hits a set if it falls within the set's weight for that element. Darts are hashed into
signature buckets, and each bucket keeps its lowest-ranked dart. Two sets then match in a bucket
with probability equal to their weighted Jaccard similarity, and a signature of length k costs
about k log k darts rather than k hashes per element.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np

from tallyhouse.llm.arrays import mix64, ranges, lengths_to_row_indices

# Inverse CDF table mapping 16 hash bits to the Poisson-distributed dart count of a unit-area cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


def compute_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    n_sets: int,
    n_hashes: int,
) -> np.ndarray:
    """Return one row of `n_hashes` dart hashes per set, with all zeros for an empty set.

    Entry i means that set `set_ids[i]` contains the hash `elements[i]` with a positive weight.
    """
    total_weights = np.bincount(set_ids, weights, n_sets)
    min_ranks = np.full(n_sets * n_hashes, np.inf)
    signatures = np.zeros(n_sets * n_hashes, np.uint64)
    n_darts = n_hashes * (math.log(n_hashes) + 2)
    while len(set_ids):
        for entry_idx, rank, dart in _generate_darts(
            elements, weights, n_darts / total_weights[set_ids]
        ):
            bucket = set_ids[entry_idx] * n_hashes + (
                (dart >> 32) * n_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, bucket, rank)
            is_min_rank = rank == min_ranks[bucket]
            signatures[bucket[is_min_rank]] = dart[is_min_rank]
        # Higher-ranked darts cannot change a filled bucket, so only retry sets with empty buckets.
        is_incomplete = (
            np.isinf(min_ranks).reshape(n_sets, n_hashes).any(axis=1)[set_ids]
        )
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        set_ids = set_ids[is_incomplete]
        n_darts *= 2
    return signatures.reshape(n_sets, n_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the entry indices, ranks and hashes of darts within each entry's weight and max rank.

    Both axes are split into regions of doubling size, and each region into unit-area cells, shaped
    so that few are wasted regardless of the query rectangle's aspect ratio.
    """
    n_regions = (
        int(math.log2(1 + limits.max())) + 1 for limits in (weights, max_ranks)
    )
    for weight_region, rank_region in product(*map(range, n_regions)):
        weight_start = 2.0**weight_region - 1
        rank_start = 2.0**rank_region - 1
        width = 2.0 ** (weight_region - rank_region)
        height = 2.0 ** (rank_region - weight_region)
        active_entries = np.flatnonzero(
            (weights > weight_start) & (max_ranks > rank_start)
        )
        if not len(active_entries):
            continue
        n_columns = np.minimum(
            np.ceil((weights[active_entries] - weight_start) / width), 2**rank_region
        ).astype(int)
        n_rows = np.minimum(
            np.ceil((max_ranks[active_entries] - rank_start) / height), 2**weight_region
        ).astype(int)
        active_idx = lengths_to_row_indices(n_columns * n_rows)
        entry_idx = active_entries[active_idx]
        column, row = np.divmod(ranges(0, n_columns * n_rows), n_rows[active_idx])
        cell_keys = (
            (((column << weight_region) + row) << 12)
            + (weight_region << 6)
            + rank_region
        )
        cell_hashes = mix64(elements[entry_idx] + cell_keys.view(np.uint64))

        counts = _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
        cell_idx = lengths_to_row_indices(counts)
        darts = mix64(cell_hashes[cell_idx] + ranges(0, counts).view(np.uint64))
        weight = (
            weight_start
            + (column[cell_idx] + (darts >> 32).view(np.int64) / 2**32) * width
        )
        rank = (
            rank_start
            + (row[cell_idx] + (darts & 0xFFFFFFFF).view(np.int64) / 2**32) * height
        )
        entry_idx = entry_idx[cell_idx]
        hits = np.flatnonzero(
            (weight < weights[entry_idx]) & (rank < max_ranks[entry_idx])
        )
        yield entry_idx[hits], rank[hits], mix64(darts[hits])
