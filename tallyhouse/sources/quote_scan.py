"""Track the quote state within a single task's byte range of a CSV file.

A task cannot know whether its first line starts inside a quoted field, so it tracks both possible
entry states. Consecutive lines are merged into one fragment if no record can start between them in
either case. Memory use is bounded by one batch of lines, even if a quote is never closed.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Quote states at a line boundary. BROKEN is a terminal state.
OUTSIDE, INSIDE, BROKEN = 0, 1, 2
# Sentinel record number for lines that continue a record from an earlier range.
PREVIOUS_RANGE_RECORD = -1

# Line numbers are 0-based within a range; a record is identified by its first line number.
FRAGMENT_SCHEMA = """
    file_id bigint, start bigint, line bigint, n_lines bigint, n_bytes bigint, is_blank boolean,
    text binary, record_if_outside bigint, record_if_inside bigint,
    exit_if_outside byte, exit_if_inside byte
"""

UTF8 = "utf-8"
_QUOTED_CONTENT_PATTERN = '[^"]*(?:""[^"]*)*'


def split_into_fragments(
    batches: Iterator[pa.RecordBatch], separator: str, encoding: str = UTF8
) -> Iterator[pa.RecordBatch]:
    """Group ordered lines (`file_id`, range `start`, binary `text`) into `FRAGMENT_SCHEMA` rows."""
    scan_state = None
    for batch in batches:
        keys = np.column_stack([batch["file_id"], batch["start"]])
        range_boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise(sorted({0, *range_boundaries.tolist(), len(batch)})):
            if scan_state is None or scan_state.key != tuple(keys[start]):
                scan_state = _RangeScanState(tuple(keys[start]))
            yield scan_state.advance(
                _transcode_to_utf8(batch["text"][start:end], encoding), separator
            )


def _transcode_to_utf8(lines: pa.Array, encoding: str) -> pa.Array:
    """Transcode lines to UTF-8, mapping undefined bytes to invalid UTF-8 to flag their records."""
    if encoding == UTF8:
        return lines
    text = b"\n".join(lines.to_pylist()).decode(encoding, "replace")
    transcoded = text.encode().replace("\N{REPLACEMENT CHARACTER}".encode(), b"\xff")
    return pa.array(transcoded.split(b"\n"), lines.type)


class _RangeScanState:
    """Track the lines read in a range, and the current quote state and record per entry state."""

    def __init__(self, key: tuple[int, int]):
        self.key, self.n_lines = key, 0
        self.states = np.array([OUTSIDE, INSIDE])
        self.records = np.array([PREVIOUS_RANGE_RECORD, PREVIOUS_RANGE_RECORD])

    def advance(self, lines: pa.Array, separator: str) -> pa.RecordBatch:
        line_numbers = self.n_lines + np.arange(len(lines))
        states = _compute_line_states(lines, self.states.tolist(), separator)
        starts_record = states[:, :-1] == OUTSIDE
        records = np.maximum.accumulate(
            np.where(starts_record, line_numbers, self.records[:, None]), 1
        )
        self.n_lines, self.states, self.records = (
            line_numbers[-1] + 1,
            states[:, -1],
            records[:, -1],
        )

        offsets = np.flatnonzero(np.r_[True, starts_record[:, 1:].any(axis=0), True])
        fragment_starts = offsets[:-1]
        grouped_lines = pa.ListArray.from_arrays(offsets.astype(np.int32), lines)
        texts = pc.binary_join(grouped_lines, pa.scalar(b"\n", lines.type))
        return pa.record_batch(
            {
                "file_id": np.full(len(fragment_starts), self.key[0]),
                "start": np.full(len(fragment_starts), self.key[1]),
                "line": line_numbers[fragment_starts],
                "n_lines": np.diff(offsets),
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "is_blank": _matches(texts, r"\r*"),
                "text": texts,
                "record_if_outside": records[OUTSIDE, fragment_starts],
                "record_if_inside": records[INSIDE, fragment_starts],
                "exit_if_outside": states[OUTSIDE, offsets[1:]],
                "exit_if_inside": states[INSIDE, offsets[1:]],
            }
        )


def _compute_line_states(
    lines: pa.Array, entry_states: list[int], separator: str
) -> np.ndarray:
    """Return the quote state before each line and after the last, for each entry state."""
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    lines_with_quotes = lines.filter(has_quote)
    transitions = np.full((len(lines_with_quotes), 3), BROKEN)
    for from_state, (closed_pattern, open_pattern) in _build_line_patterns(
        separator
    ).items():
        transitions[_matches(lines_with_quotes, closed_pattern), from_state] = OUTSIDE
        transitions[_matches(lines_with_quotes, open_pattern), from_state] = INSIDE
    transitions = transitions.tolist()
    state_sequences = [
        list(
            accumulate(
                transitions,
                lambda state, transition: transition[state],
                initial=entry_state,
            )
        )
        for entry_state in entry_states
    ]
    return np.array(state_sequences, np.int8)[:, np.r_[0, np.cumsum(has_quote)]]


def _build_line_patterns(separator: str) -> dict[int, tuple[str, str]]:
    """Map each starting state to regexes for lines that end a record and lines that end in quotes."""
    sep = re.escape(separator)
    # A quote is special only at the start of a field; elsewhere in an unquoted field it is literal.
    field = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^"{sep}][^{sep}]*)?'
    record_end_pattern = rf"(?:{sep}{field})*\r*"
    open_quote_pattern = f'(?:{field}{sep})*"{_QUOTED_CONTENT_PATTERN}'
    return {
        OUTSIDE: (field + record_end_pattern, open_quote_pattern),
        INSIDE: (
            f'{_QUOTED_CONTENT_PATTERN}"{record_end_pattern}',
            f'{_QUOTED_CONTENT_PATTERN}(?:"{sep}{open_quote_pattern})?',
        ),
    }


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, rf"\A(?:{pattern})\z").to_numpy(
        zero_copy_only=False
    )
