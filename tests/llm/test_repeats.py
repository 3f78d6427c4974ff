import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import suffix_runs
from tallyhouse.llm.anchors import AnchorModel, fit_anchor_model
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.suffix_sort import iter_anchored_keys
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import assert_rows_equal, rows

STRINGS = st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 7]), max_size=6).map(
    b"".join
)


def brute_force_remove_repeats(
    texts: dict[int, str | None], window: int
) -> list[tuple]:
    """Return the ID, size in bytes, removed spans and kept bytes for each document."""
    seen, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                list(zip(boundaries[::2], boundaries[1::2])),
                kept_bytes,
            )
        )
    return results


def outcome(df) -> list[tuple]:
    return [
        (doc_id, size, [*map(tuple, spans)], bytes(kept))
        for doc_id, size, spans, kept in rows(df)
    ]


def coded_run(strings: list[bytes]):
    strings = sorted(strings)
    lcp_array = suffix_runs.compute_lcp_array(strings)
    lengths = np.array(list(map(len, strings)), int)
    return suffix_runs.front_decode(
        suffix_runs.front_encode(strings, lcp_array), lengths, lcp_array
    )


@settings(max_examples=300)
@given(st.lists(st.lists(STRINGS, max_size=8), max_size=7))
def test_merge_runs_returns_sorted_strings_with_lcp_lengths(runs):
    merged = list(suffix_runs.merge_runs([coded_run(run) for run in runs]))
    expected = sorted(string for run in runs for string in run)
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert [(string, lcp) for string, lcp, _ in merged] == list(
        zip(expected, expected_lcps)
    )
    for run_index, run in enumerate(runs):
        assert [
            string for string, _, source in merged if source == run_index
        ] == sorted(run)


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    original_compare = suffix_runs._compare_from
    matched_byte_counts = []

    def compare_spy(first: bytes, second: bytes, start: int):
        end, is_less = original_compare(first, second, start)
        matched_byte_counts.append(end - start)
        return end, is_less

    monkeypatch.setattr(suffix_runs, "_compare_from", compare_spy)
    rng = random.Random(1)
    strings = [b"x" * 80 + bytes(rng.choices(b"ab", k=20)) for _ in range(400)]
    runs = [sorted(strings[offset::8]) for offset in range(8)]
    lcp_sum_before = sum(int(suffix_runs.compute_lcp_array(run).sum()) for run in runs)
    lcp_sum_after = sum(
        lcp for _, lcp, _ in suffix_runs.merge_runs(list(map(coded_run, runs)))
    )
    assert sum(matched_byte_counts) == lcp_sum_after - lcp_sum_before


@pytest.mark.parametrize(
    ("window", "run_keys", "fan_out"),
    [(100, 150_000, 256), (100, 60, 3), (30, 900, 4), (5, 9000, 8)],
)
def test_remove_repeats_matches_brute_force_across_sort_depths(
    spark, window, run_keys, fan_out
):
    rng = random.Random(2)
    source_text = random_text(1, 400)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(60, 200)] + random_text(
            rng.random(), rng.randint(0, 4)
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 5))) for _ in range(70)
    ]
    texts += [
        "".join(rng.choices(["ab", "abb", "\0"], [30, 1, 1], k=300)) for _ in range(6)
    ]
    texts += [
        None,
        "",
        "a" * 100,
        "a" * 101,
        "b" * 99,
        "b" * 99,
        "é" * 400,
        *[source_text[:300]] * 30,
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = documents(spark, list(texts_by_id.values()), list(texts_by_id))
    result_df = remove_repeats(docs, window, run_keys=run_keys, fan_out=fan_out)
    assert_rows_equal(
        outcome(result_df), brute_force_remove_repeats(texts_by_id, window)
    )


def test_handles_edge_case_rows_and_very_long_text(spark):
    long_text = random_text(3, 30_000)
    short_text = random_text(4, 60)
    texts_by_id = {
        1: long_text + long_text[1000:1300],
        2: short_text,
        3: long_text[-5000:] + short_text[:150],
        4: "z" * 80_000,
    }
    docs = documents(
        spark, [*texts_by_id.values(), short_text, short_text], [*texts_by_id, 2, None]
    )
    expected = brute_force_remove_repeats(texts_by_id, 100)
    result_df = remove_repeats(with_clashing_columns(docs, "id", "start", "kept"))
    assert_rows_equal(
        outcome(result_df), [*expected, expected[1], (None, *expected[1][1:])]
    )
    assert rows(remove_repeats(docs.limit(0))) == []


def test_boilerplate_ngrams_are_not_selected_as_anchors(spark):
    boilerplate = random_text(5, 10).encode()
    texts_df = spark.range(20_000).selectExpr(
        "id", f"unhex('{boilerplate.hex()}') AS text"
    )
    anchor_model = fit_anchor_model(texts_df, 100)
    data = b" ".join(
        random_text(seed, 30).encode() + boilerplate for seed in range(10, 60)
    )
    [(_, anchors, _)] = anchor_model.segments(data)
    ngrams = [data[offset : offset + anchor_model.gram] for offset in anchors]
    assert ngrams and not any(ngram in boilerplate for ngram in ngrams)


def test_anchored_keys_are_independent_of_row_order():
    anchor_model = AnchorModel(100, np.zeros(1 << 22, np.int8))
    records = [
        {"id": n, "text": random_text(n, 20_000 if n == 7 else 900).encode()}
        for n in range(40)
    ]

    def collect_keys(ordered_records: list[dict]) -> set:
        [(keys, positions)] = iter_anchored_keys(
            [pa.RecordBatch.from_pylist(ordered_records)], anchor_model, 10**6
        )
        return set(zip(keys, positions.tolist()))

    assert collect_keys(records) == collect_keys(records[::-1])


def test_different_texts_sharing_an_id_are_left_unchanged(spark):
    texts = [
        random_text(1, 60),
        random_text(1, 60),
        random_text(2, 60),
        random_text(1, 60),
    ]
    result_df = remove_repeats(documents(spark, texts, [0, 1, 1, 2])).select(
        "doc_id", "kept"
    )
    unchanged_rows = [(doc_id, text.encode()) for doc_id, text in zip([0, 1, 1], texts)]
    assert_rows_equal(result_df, [*unchanged_rows, (2, b"")])
