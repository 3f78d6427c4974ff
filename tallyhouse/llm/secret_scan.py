"""Detect and redact credentials, including those in encoded or compressed content."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.layers import decode_layers
from tallyhouse.llm.tasks import map_texts

# Secret kind -> (pattern, capture group holding the secret, minimum length of that group).
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f][0-9a-f]{31,}"), 0, 32),
}
# Marks encoded content that was too large to decode, and so cannot be assumed clean.
UNSCANNED = "unscanned"
KINDS = (*RULES, UNSCANNED)

MAX_DECODED_CHARS = 1 << 26
PLACEHOLDER = "[REDACTED]"

_FREE_LAYERS = 32
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"
)


class Secret(NamedTuple):
    """A detected secret, spanning code points [start, end) of the original text."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    output: str = "secrets",
    max_decoded_chars: int = MAX_DECODED_CHARS,
    whole_match: bool = False,
) -> DataFrame:
    """Add an array column `output` of each text's secrets: `kind`, `start`, `end` and `encodings`.

    Encoded layers are decoded and scanned recursively until no new layer appears. This covers
    URL, string and HTML escapes, invisible and full-width characters, UTF-16, base64 with any line
    width and indentation, and all members of gzip, zlib, bzip2, xz and zstd streams at any offset.

    A secret in a decoded layer is reported with the span of the characters that encode it (the
    whole stream, if compressed) and its enclosing encodings, with `+` joining those decoded in one
    step. The list is empty for a plaintext secret. For an assignment, the span covers the value;
    with `whole_match` it starts at the name. Findings are sorted by start, then in `KINDS` order.

    To guard against decompression bombs, decoded output is limited to 32 times the text length
    plus `max_decoded_chars`. Content over the limit is reported as an `unscanned` finding, never
    treated as clean.

    Rows are scanned independently without a shuffle, and all are preserved, including duplicates.
    Texts are never truncated, and null or empty texts have no secrets. Empty input gives empty
    output, and an existing `output` column is replaced.
    """

    def scan_texts(texts: list[str]) -> list[list[Secret]]:
        return [scan_text(doc, max_decoded_chars, whole_match) for doc in texts]

    return docs.withColumn(output, map_texts(docs, text, _FINDINGS_SCHEMA, scan_texts))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
    max_decoded_chars: int = MAX_DECODED_CHARS,
) -> DataFrame:
    """Replace each span detected by `find_secrets` with `placeholder`, merging overlapping spans.

    All rows and other columns are preserved. A null text becomes an empty string.
    """

    def redact_texts(texts: list[str]) -> list[str]:
        return [
            _redact_text(doc, scan_text(doc, max_decoded_chars), placeholder)
            for doc in texts
        ]

    return docs.withColumn(text, map_texts(docs, text, "string", redact_texts))


def scan_text(
    text: str, max_decoded_chars: int = MAX_DECODED_CHARS, whole_match: bool = False
) -> list[Secret]:
    """Return the secrets in a text, each with the shortest encoding chain that reveals it."""
    findings = {}
    for layer in decode_layers(text, max_decoded_chars + _FREE_LAYERS * len(text)):
        matches = (
            [(UNSCANNED, 0, 0)]
            if layer.text is None
            else _iter_rule_matches(layer.text, whole_match)
        )
        for kind, *span in matches:
            secret = Secret(kind, *layer.locate(*span))
            findings.setdefault((secret.start, KINDS.index(kind), secret.end), secret)
    # Drop nested findings: one line of a value or stream, decoded separately, can match part of a
    # secret that is also found in full.
    max_end_by_group = {}
    for key in sorted(findings, key=lambda key: (key[0], -key[2])):
        secret = findings[key]
        group = (secret.kind, *secret.encodings[-1:])
        if secret.end <= max_end_by_group.get(group, -1):
            del findings[key]
        else:
            max_end_by_group[group] = secret.end
    return [findings[key] for key in sorted(findings)]


def _iter_rule_matches(text: str, whole_match: bool) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in RULES.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if whole_match else group)


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            parts += text[position : secret.start], placeholder
        position = max(position, secret.end)
    return "".join(parts) + text[position:]
