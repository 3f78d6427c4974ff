"""Front-code and merge sorted runs of byte strings using longest common prefixes (LCPs).

The merge is the LCP-aware loser tree of Bingmann, Eberle and Sanders (2017).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

# A string and the length of its LCP with the previous string in its run.
type Entry = tuple[bytes, int]

_EXHAUSTED = (b"", -1)
_BYTES_ONE_BY_ONE = 8


def compute_lcp_array(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with its predecessor, or 0 for the first string."""
    lengths = np.fromiter(map(len, strings), np.int16, len(strings))
    width = int(lengths.max(initial=0)) + 1
    matrix = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    lcps = np.zeros(len(strings), np.int16)
    lcps[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcps


def front_encode(strings: Sequence[bytes], shared: np.ndarray) -> bytes:
    """Concatenate the strings, omitting the prefix that each shares with its predecessor."""
    return b"".join([string[lcp:] for string, lcp in zip(strings, shared.tolist())])


def front_decode(
    tails: bytes, lengths: np.ndarray, shared: np.ndarray
) -> Iterator[Entry]:
    """Yield the entries of a front-coded run, given the strings' full lengths."""
    string = b""
    offsets = lengths_to_offsets(lengths - shared).tolist()
    for lcp, start, end in zip(shared.tolist(), offsets, offsets[1:]):
        string = string[:lcp] + tails[start:end]
        yield string, lcp


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs, yielding (string, LCP length with the previous string, run index).

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. Along
    the path of the last emitted string, all of those LCPs are relative to that string, as is its
    successor's. The longer LCP therefore wins without comparing any bytes, and on a tie the
    comparison starts after the common prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    padded_runs = [*runs, *[iter(())] * (n_leaves - len(runs))]
    heads = [b""] * n_leaves
    lcps = [0] * n_leaves
    losers = [None] * n_leaves
    pending_leaves = list(range(n_leaves))
    winner = pending_leaves.pop()
    while True:
        heads[winner], lcp = next(padded_runs[winner], _EXHAUSTED)
        node = winner + n_leaves
        while node := node >> 1:
            opponent = losers[node]
            if opponent is None:
                # During initialization, store the first entry at a node until it has an opponent.
                losers[node], lcps[node], winner = winner, lcp, pending_leaves.pop()
                break
            opponent_lcp = lcps[node]
            if opponent_lcp > lcp:
                losers[node], lcps[node], winner, lcp = (
                    winner,
                    lcp,
                    opponent,
                    opponent_lcp,
                )
            elif opponent_lcp == lcp >= 0:
                lcps[node], opponent_is_less = _compare_from(
                    heads[opponent], heads[winner], lcp
                )
                if opponent_is_less:
                    losers[node], winner = winner, opponent
        else:
            if lcp < 0:
                return
            yield heads[winner], lcp, winner


def _compare_from(first: bytes, second: bytes, start: int) -> tuple[int, bool]:
    """Return (LCP length, `first < second`) for strings known to be equal before `start`."""
    # Most pairs differ within a few bytes. The rest are often duplicates, so compare them in bulk.
    bytewise_end = start + _BYTES_ONE_BY_ONE
    try:
        while start < bytewise_end:
            if first[start] != second[start]:
                return start, first[start] < second[start]
            start += 1
    except IndexError:
        return start, len(first) < len(second)
    end = min(len(first), len(second))
    diff_bits = int.from_bytes(first[start:end]) ^ int.from_bytes(second[start:end])
    start = end - (diff_bits.bit_length() + 7) // 8
    return start, (
        first[start] < second[start] if start < end else len(first) < len(second)
    )
