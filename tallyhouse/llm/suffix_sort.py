"""Per-task steps of the distributed merge sort of anchored suffixes.

A key represents all windows that share an anchor. It consists of the suffix from the anchor to the
end of the last window, followed by the `lead` bytes before the anchor. The window that starts
`offset` bytes before the anchor is thus the key's last `offset` bytes followed by its first bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallyhouse.llm.anchors import AnchorModel
from tallyhouse.llm.arrays import mix64, lengths_to_offsets, ranges, find_run_starts
from tallyhouse.llm.suffix_runs import (
    compute_lcp_array,
    front_decode,
    front_encode,
    merge_runs,
)
from tallyhouse.llm.tasks import chunk_texts

# Source location of a key: document id, start offset, length, and the number of bytes before
# the anchor.
LOCATION_DTYPE = np.dtype(
    [("id", "<i8"), ("start", "<i4"), ("length", "<i2"), ("lead", "<i2")]
)
EMPTY_LOCATIONS = np.empty(0, LOCATION_DTYPE)

_KEY_BATCH_SIZE = 1 << 16


class PackedRun(NamedTuple):
    """The compressed columns of a front-coded run."""

    tails: bytes
    shared: bytes
    places: bytes


@dataclass(frozen=True)
class Run:
    """Sorted keys with their longest common prefix (LCP) array `shared` and locations `places`."""

    keys: list[bytes]
    shared: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> "Run":
        """Select the keys at ascending `indices`, deriving their LCPs from the existing array."""
        lcps = np.zeros(len(indices), np.int16)
        if len(indices) > 1:
            lcps[1:] = np.minimum.reduceat(
                self.shared[: indices[-1] + 1], indices[:-1] + 1
            )
        return Run([self.keys[i] for i in indices.tolist()], lcps, self.places[indices])

    def without_copies(self) -> tuple["Run", np.ndarray]:
        """Deduplicate adjacent keys, keeping the earliest; also return the duplicates' locations."""
        locations = self.places
        is_new = self.shared < locations["length"]
        is_new[find_run_starts(locations["lead"])] = True
        order = np.lexsort((locations["start"], locations["id"], np.cumsum(is_new)))
        earliest = order[is_new]
        # A row that appears twice in the table does not count as a duplicate of itself.
        is_duplicate = locations[order] != locations[earliest[np.cumsum(is_new) - 1]]
        return self.take(earliest), locations[order[is_duplicate]]


def iter_anchored_keys(
    batches: Iterable[pa.RecordBatch], anchor_model: AnchorModel, keys_per_run: int
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield window keys and locations for rows of `id` and `text`, about `keys_per_run` at a time.

    A text's keys do not depend on neighbouring texts, so they are stable across task retries.
    """
    keys, locations = [], []
    for ids, texts in _iter_chunks_with_ids(batches):
        data, offsets = b"".join(texts), lengths_to_offsets(
            [len(text) for text in texts]
        )
        for starts, anchors, ends in anchor_model.segments(data):
            # Clip each segment to its anchor's text to drop windows that cross text boundaries.
            text_idx = np.searchsorted(offsets, anchors, "right") - 1
            starts = np.maximum(starts, offsets[text_idx])
            ends = np.minimum(ends, offsets[text_idx + 1])
            has_full_window = ends - starts >= anchor_model.window
            starts, anchors, ends, text_idx = np.stack(
                [starts, anchors, ends, text_idx]
            )[:, has_full_window]
            spans = zip(starts.tolist(), anchors.tolist(), ends.tolist())
            keys += [
                data[anchor:end] + data[start:anchor] for start, anchor, end in spans
            ]
            fields = (
                ids[text_idx],
                starts - offsets[text_idx],
                ends - starts,
                anchors - starts,
            )
            locations.append(_to_location_array(fields))
            if len(keys) >= keys_per_run:
                yield keys, np.concatenate(locations)
                keys, locations = [], []
    if keys:
        yield keys, np.concatenate(locations)


def compute_routing_hashes(keys: Sequence[bytes], gram_size: int) -> np.ndarray:
    """Hash each key's first n-gram, so keys that share a window get the same hash."""
    n_words = -(-gram_size // 8)
    grams = np.array(keys, f"S{gram_size}").astype(f"S{8 * n_words}")
    hashes = np.zeros(len(keys), np.uint64)
    for word in grams.view("<u8").reshape(-1, n_words).T:
        hashes = mix64(hashes + word)
    return hashes


def group_indices_by_partition(
    partition_ids: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Return the indices of each partition's entries in ascending order."""
    partition_ids = partition_ids.astype(np.int32)
    sizes = np.bincount(partition_ids, minlength=n_partitions)
    return np.split(
        np.argsort(partition_ids, kind="stable"), lengths_to_offsets(sizes)[1:-1]
    )


def build_sorted_run(keys: Sequence[bytes], locations: np.ndarray) -> Run:
    """Build a sorted run from unsorted keys and their locations."""
    order = pc.sort_indices(pa.array(keys, pa.binary())).to_numpy()
    sorted_keys = [keys[i] for i in order.tolist()]
    return Run(sorted_keys, compute_lcp_array(sorted_keys), locations[order])


def pack_run(run: Run) -> PackedRun:
    """Front-code and compress a run for the shuffle."""
    tails = zstandard.compress(front_encode(run.keys, run.shared))
    return PackedRun(tails, pack_array(run.shared), pack_array(run.places))


def pack_array(values: np.ndarray) -> bytes:
    """Compress a numeric or location array, byte-shuffling it first for better compression."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    )


def unpack_array(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore an array compressed by `pack_array`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def merge_packed(packed_runs: Sequence[PackedRun]) -> tuple[Run, np.ndarray]:
    """Merge packed runs, returning one deduplicated run and the duplicates' locations.

    Duplicates are dropped during the merge, so only distinct keys accumulate in memory.
    """
    runs, locations = [], []
    for packed in packed_runs:
        locations.append(unpack_array(packed.places, LOCATION_DTYPE))
        lcps = unpack_array(packed.shared, np.dtype(np.int16))
        runs.append(
            front_decode(
                zstandard.decompress(packed.tails), locations[-1]["length"], lcps
            )
        )
    run_cursors = lengths_to_offsets(
        [len(run_locations) for run_locations in locations]
    )[:-1]
    locations = np.concatenate(locations)

    merged = merge_runs(runs)
    batches = []
    duplicates = []
    while entries := list(islice(merged, _KEY_BATCH_SIZE)):
        keys, lcps, run_ids = zip(*entries)
        run_counts = np.bincount(run_ids, minlength=len(runs))
        batch_locations = np.empty(len(keys), LOCATION_DTYPE)
        batch_locations[np.argsort(run_ids, kind="stable")] = locations[
            ranges(run_cursors, run_counts)
        ]
        run_cursors += run_counts
        batch, batch_duplicates = Run(
            list(keys), np.array(lcps, np.int16), batch_locations
        ).without_copies()
        batch.shared[0] = lcps[0]
        batches.append(batch)
        duplicates.append(batch_duplicates)
    merged_run = Run(
        [key for batch in batches for key in batch.keys],
        np.concatenate([np.empty(0, np.int16), *(batch.shared for batch in batches)]),
        np.concatenate([EMPTY_LOCATIONS, *(batch.places for batch in batches)]),
    )
    merged_run, cross_batch_duplicates = merged_run.without_copies()
    return merged_run, np.concatenate([*duplicates, cross_batch_duplicates])


def find_repeated_windows(run: Run, window_size: int, gram_size: int) -> np.ndarray:
    """Return the locations covered by windows with an earlier occurrence in a fully merged run.

    Two keys share the window at a given offset if their last `offset` bytes and their first
    `window_size - offset` bytes match. These checks use the LCP arrays of the reversed leads and of
    the run itself. A key's windows all overlap, so its repeated ones cover one contiguous span.
    """
    shares_gram = np.append(run.shared >= gram_size, False)
    run = run.take(np.flatnonzero(shares_gram[:-1] | shares_gram[1:]))
    locations = run.places
    reversed_leads = [
        key[: -lead - 1 : -1] for key, lead in zip(run.keys, locations["lead"].tolist())
    ]
    lead_run = build_sorted_run(reversed_leads, np.arange(len(reversed_leads)))
    ids = locations["id"]
    anchors = locations["start"] + locations["lead"]
    lead_rank = np.argsort(lead_run.places)
    corpus_order = np.lexsort((anchors, ids))
    max_offsets = locations["lead"][corpus_order]
    min_offsets = (locations["lead"] + window_size - locations["length"])[corpus_order]

    min_dup_offsets = np.full(len(locations), window_size)
    max_dup_offsets = np.full(len(locations), -1)
    for offset in range(window_size - gram_size + 1):
        candidates = corpus_order[(min_offsets <= offset) & (offset <= max_offsets)]
        suffix_groups = np.cumsum(run.shared < window_size - offset)[candidates]
        lead_groups = np.cumsum(lead_run.shared < offset)[lead_rank[candidates]]
        window_ids = suffix_groups * (len(locations) + 1) + lead_groups
        _, first_idx, inverse = np.unique(
            window_ids, return_index=True, return_inverse=True
        )
        earliest = candidates[first_idx[inverse]]
        dup_idx = candidates[
            (ids[candidates] != ids[earliest])
            | (anchors[candidates] != anchors[earliest])
        ]
        min_dup_offsets[dup_idx], max_dup_offsets[dup_idx] = (
            np.minimum(min_dup_offsets[dup_idx], offset),
            offset,
        )
    return _to_location_array(
        (
            ids,
            anchors - max_dup_offsets,
            window_size + max_dup_offsets - min_dup_offsets,
            max_dup_offsets,
        )
    )[max_dup_offsets >= 0]


def _iter_chunks_with_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list]]:
    for batch in batches:
        ids = iter(batch["id"].to_pylist())
        for texts in chunk_texts(batch["text"].to_pylist()):
            yield np.fromiter(ids, np.int64, len(texts)), texts


def _to_location_array(fields: Sequence[np.ndarray]) -> np.ndarray:
    locations = np.empty(len(fields[0]), LOCATION_DTYPE)
    for name, values in zip(LOCATION_DTYPE.names, fields, strict=True):
        locations[name] = values
    return locations
