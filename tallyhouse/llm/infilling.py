"""Fill-in-the-middle (FIM): move a span of each text to the end so a model learns to infill.

Texts are split with a per-row regular expression. `regexp_count` counts the units, two pseudorandom
values give the split points a and b, and `(unit{a}+)(unit{b-a}+)(.*)` captures prefix, middle and
suffix in one match. Possessive quantifiers never backtrack, so matching takes linear time and
constant stack space for any text length. Everything runs in the JVM, without a shuffle.
"""

import itertools
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    when,
)

from tallyhouse.functions.values import named
from tallyhouse.llm.tasks import sanitize_text

# Split units. A pattern must have no empty matches or capture groups, and cover any text fully.
WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
CHARACTER_PATTERN = r"(?s:.)"

# Output formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


class InfillParts[Part](NamedTuple):
    """One value each for the prefix, middle and suffix of a text."""

    prefix: Part
    middle: Part
    suffix: Part


@dataclass(frozen=True)
class InfillSettings:
    """Settings for splitting texts and inserting sentinel tokens.

    `infill_percent` percent of texts are transformed, and `suffix_first_percent` percent of those
    start with the suffix. The `sentinels` mark the start of each part. They must not overlap or
    contain one another, since one could then appear by accident where a part meets a sentinel.
    """

    seed: int = 42
    infill_percent: int = 50
    suffix_first_percent: int = 80
    unit: str = WORD_PATTERN
    sentinels: InfillParts[str] = InfillParts("<P>", "<M>", "<S>")

    def __post_init__(self):
        suffixes = tuple(
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        )
        is_nested = any(
            sentinel in other
            for sentinel, other in itertools.permutations(self.sentinels, 2)
        )
        if is_nested or any(
            sentinel.startswith(suffixes) for sentinel in self.sentinels
        ):
            raise ValueError(f"The sentinels {tuple(self.sentinels)} overlap")


def fill_in_middle(
    docs: DataFrame,
    settings: InfillSettings = InfillSettings(),
    key: str = "doc_id",
    text: str = "text",
    output: str = "infill",
) -> DataFrame:
    """Add a struct column `output` with `n_units`, the format (`form`) and the transformed `text`.

    Split points and format are derived from a hash of the seed and the id, so reruns, task retries
    and duplicate rows give the same result. Null ids and texts are treated as empty strings. Split
    points may coincide or fall at either end, leaving a part empty. Empty texts and texts that
    contain a sentinel stay plain, so that `restore_original_text` is always lossless. Texts are
    never truncated. All rows are kept, empty input gives empty output, and an existing `output`
    column is replaced.
    """
    seeded_key = concat(
        lit(f"{settings.seed}:"), coalesce(named(key).cast("string"), lit(""))
    )
    input_struct = struct(
        sanitize_text(text).alias("text"),
        regexp_count(sanitize_text(text), lit(settings.unit))
        .cast("bigint")
        .alias("n_units"),
        sha2(seeded_key, 256).alias("digest"),
    )
    row = named(output)
    random_values = [
        conv(row.digest.substr(pos, 8), 16, 10).cast("bigint")
        for pos in range(1, 32, 8)
    ]
    split_points = [value % (row.n_units + 1) for value in random_values[:2]]
    infill_format = _choose_infill_format(
        row.text, random_values[2] % 100, random_values[3] % 100, settings
    )
    infill_text = _apply_infill_format(
        row.text, least(*split_points), greatest(*split_points), infill_format, settings
    )
    result = struct(
        row.n_units.alias("n_units"),
        infill_format.alias("form"),
        when(infill_format == PLAIN, row.text).otherwise(infill_text).alias("text"),
    )
    return docs.withColumn(output, input_struct).withColumn(output, result)


def extract_parts(
    text: Column, infill_format: Column, settings: InfillSettings = InfillSettings()
) -> InfillParts[Column]:
    """Extract the prefix, middle and suffix of a transformed text; null if its format is plain."""
    sentinels = settings.sentinels
    infill_text = when(infill_format != PLAIN, text)
    context = substring_index(infill_text, sentinels.middle, 1)

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(context, opening, -1), closing, 1)

    middle = substring_index(infill_text, sentinels.middle, -1)
    return InfillParts(
        extract_between(sentinels.prefix, sentinels.suffix),
        middle,
        extract_between(sentinels.suffix, sentinels.prefix),
    )


def restore_original_text(
    text: Column, infill_format: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Reconstruct the original text from the transformed text and its format."""
    return coalesce(concat(*extract_parts(text, infill_format, settings)), text)


def _choose_infill_format(
    text: Column, infill_bucket: Column, order_bucket: Column, settings: InfillSettings
) -> Column:
    skip_infill = (text == "") | (infill_bucket >= settings.infill_percent)
    for sentinel in settings.sentinels:
        skip_infill |= text.contains(sentinel)
    return (
        when(skip_infill, PLAIN)
        .when(order_bucket < settings.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )


def _apply_infill_format(
    text: Column,
    middle_start: Column,
    middle_end: Column,
    infill_format: Column,
    settings: InfillSettings,
) -> Column:
    def build_capture_group(n_units: Column) -> Column:
        return concat(
            lit(f"((?:{settings.unit}){{"), n_units.cast("string"), lit("}+)")
        )

    pattern = concat(
        lit(r"\A"),
        build_capture_group(middle_start),
        build_capture_group(middle_end - middle_start),
    )
    prefix, middle, suffix = (
        sentinel.replace("\\", r"\\").replace("$", r"\$") + f"${group}"
        for group, sentinel in enumerate(settings.sentinels, 1)
    )
    replacement = when(infill_format == SUFFIX_FIRST, suffix + prefix + middle)
    return regexp_replace(
        text,
        concat(pattern, lit("(?s)(.*+)")),
        replacement.otherwise(prefix + suffix + middle),
    )
