import hashlib
import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import infilling
from tallyhouse.llm.infilling import (
    InfillSettings,
    InfillParts,
    fill_in_middle,
    extract_parts,
    restore_original_text,
)
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import assert_rows_equal, get_executed_plan, rows

ALWAYS_INFILL_SETTINGS = InfillSettings(infill_percent=100, suffix_first_percent=50)
SPLITTERS = {
    infilling.WORD_PATTERN: re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+").findall,
    infilling.LINE_PATTERN: re.compile(r".*\n|.+").findall,
    infilling.CHARACTER_PATTERN: list,
}


def reference_infill(
    doc_id: int | None, text: str | None, config: InfillSettings
) -> tuple:
    """Return the expected ID, unit count, form, output, prefix, middle, suffix and original text."""
    text, sentinels = text or "", config.sentinels
    units = SPLITTERS[config.unit](text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    hashes = [int.from_bytes(digest[offset : offset + 4]) for offset in range(0, 16, 4)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hashes[2] % 100 >= config.infill_percent
    ):
        return doc_id, len(units), "plain", text, None, None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    parts = ["".join(span) for span in (units[:start], units[start:end], units[end:])]
    tagged_parts = dict(zip("pms", map(str.__add__, sentinels, parts)))
    form = "spm" if hashes[3] % 100 < config.suffix_first_percent else "psm"
    return doc_id, len(units), form, "".join(map(tagged_parts.get, form)), *parts, text


def assert_matches_reference(
    spark, texts: list, ids: list, config: InfillSettings
) -> set[str]:
    infill_args = col("infill.text"), col("infill.form"), config
    result_df = fill_in_middle(documents(spark, texts, ids), config)
    expected = [
        reference_infill(doc_id, text, config) for doc_id, text in zip(ids, texts)
    ]
    assert_rows_equal(
        result_df.select(
            "doc_id",
            "infill.*",
            *extract_parts(*infill_args),
            restore_original_text(*infill_args),
        ),
        expected,
    )
    return {row[2] for row in expected}


@pytest.mark.parametrize(
    "chosen",
    [
        InfillSettings(),
        *[replace(ALWAYS_INFILL_SETTINGS, unit=unit) for unit in SPLITTERS],
    ],
)
def test_splits_match_reference_on_edge_cases(spark, chosen):
    edge_cases = [
        None,
        "",
        " \n\t",
        "one",
        " padded ",
        "has <M> inside",
        "<P",
        "a\r\nb\n",
        "$1 \\2 $",
    ]
    edge_cases += ["\N{SHIP} \N{SHIP}\xa0é\x85 x\u2028y\0 z", random_text(1, 50)]
    texts = edge_cases * 12 + ["twice the same row"] * 2 + ["a row without an id"]
    forms = assert_matches_reference(
        spark, texts, [*range(-5, len(edge_cases) * 12 - 5), 7, 7, None], chosen
    )
    assert forms == {"plain", "psm", "spm"}


@settings(max_examples=4)
@given(st.lists(st.text("ab <>PSM\n\x0b\x1c\N{SHIP}"), min_size=100, max_size=200))
def test_any_text_is_restored_exactly(spark, texts):
    assert_matches_reference(
        spark, texts, list(range(len(texts))), ALWAYS_INFILL_SETTINGS
    )


@pytest.mark.parametrize("unit", SPLITTERS)
def test_very_long_texts_are_split_without_truncation(spark, unit):
    texts = ["ab\n" * 400_000, " " * 1_000_000, "x" * 1_000_000]
    assert "plain" not in assert_matches_reference(
        spark, texts, [1, 2, 3], replace(ALWAYS_INFILL_SETTINGS, unit=unit)
    )


def test_sentinels_are_treated_as_literals(spark):
    config = replace(
        ALWAYS_INFILL_SETTINGS, sentinels=InfillParts("[$1|pre]", "7\\mid;", "(suf.*)")
    )
    assert_matches_reference(
        spark, [random_text(n, 9) for n in range(20)], list(range(20)), config
    )


@pytest.mark.parametrize("marks", ["<P>,<P>,<S>", ",b,c", "ab,bc,x", "aa,b,c"])
def test_rejects_empty_or_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        InfillSettings(sentinels=InfillParts(*marks.split(",")))


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, ["a b c"]), "n_units", "digest", "form", "infill"
    )
    result_df = fill_in_middle(docs, ALWAYS_INFILL_SETTINGS)
    assert result_df.columns == docs.columns and result_df.first().infill.n_units == 3
    assert rows(result_df.drop("infill")) == [(0, "a b c", "mine", "mine", "mine")]
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_plan_evaluates_each_regex_once_without_shuffle_or_python_udf(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "repeat('a ', int(id)) AS text")
    infill_cols = col("infill.text"), col("infill.form")
    plan = get_executed_plan(
        fill_in_middle(docs).select(
            *infill_cols,
            *extract_parts(*infill_cols),
            restore_original_text(*infill_cols),
        )
    )
    assert plan.count("regexp_extract_all") == plan.count("regexp_replace") == 1
    assert not re.search("Exchange|Python", plan)
