import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.licenses import (
    EXACT_NOTICES,
    NOTICES,
    Notice,
    NoticeFinder,
    find_licenses,
)
from tests.llm.corpus import (
    collect_column,
    documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = ["CC BY", "cc", "by", "MIT", "Apache", "License", " ", "-", "_\n", "É", "x"]
EDITS = st.tuples(st.integers(0, 30), st.integers(0, 1), st.text("xl ", max_size=1))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_exact_notices_match_consecutive_whole_words(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    expected = [
        (i, label)
        for i in range(len(words))
        for label, phrase, _ in EXACT_NOTICES
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    n_words, matches = NoticeFinder(EXACT_NOTICES).search(text)
    assert (n_words, [(match.word, match.label) for match in matches]) == (
        len(words),
        expected,
    )


@settings(max_examples=300)
@given(st.lists(EDITS, max_size=4))
def test_seeded_fuzzy_search_matches_brute_force_edit_distance(edits):
    notice = Notice("gpl", "general public license", 2)
    text = "the general public license v3"
    for offset, n_removed, inserted in edits:
        text = text[:offset] + inserted + text[offset + n_removed :]
    words = text.split()
    candidates = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    min_distance = min(
        edit_distance(candidate, notice.phrase) for candidate in candidates
    )
    _, matches = NoticeFinder([notice]).search(text)
    assert [match.edits for match in matches] == (
        [min_distance] if min_distance <= 2 else []
    )


def test_spans_refer_to_original_text():
    # The misspellings are intentional.
    text = "😀  (see: GNU  Genral Public\nLicence), All rights reserved."
    _, matches = NoticeFinder(NOTICES).search(text)
    assert [
        (match.label, text[match.start : match.end], match.edits) for match in matches
    ] == [
        ("gpl", "GNU  Genral Public\nLicence", 2),
        ("all-rights-reserved", "All rights reserved", 0),
    ]


def test_rejects_notice_too_short_for_allowed_edits():
    with pytest.raises(ValueError):
        NoticeFinder([Notice("mit", "mit", 2)])


def test_searches_edge_case_rows_without_truncation(spark):
    texts = [
        None,
        "",
        "...",
        random_text(1, 50_000) + " MIT license",
        "cc by cc by",
        "cc by cc by",
    ]
    docs = with_clashing_columns(documents(spark, texts), "licenses", "matches")
    results = collect_column(find_licenses(docs), "licenses")
    assert [
        (row.n_words, [match.word for match in row.matches]) for row in results
    ] == [
        *[(0, [])] * 3,
        (50_002, [50_000]),
        *[(4, [0, 2])] * 2,
    ]
    assert find_licenses(docs.limit(0)).count() == 0
