import base64
import bz2
import gzip
import html
import json
import lzma
import re
import zlib
from urllib.parse import quote_from_bytes, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import layers
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.llm.corpus import (
    collect_column,
    documents,
    random_text,
    with_clashing_columns,
)

# All credentials in this file are fake test values.
FAKE_AWS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_PASSWORD_ASSIGNMENT = "password=not-a-real-one"
FRAGMENTS = ["Token", "api_KEY", "ſecret", *'=:" 😀', "AKIA", "ABCDEF", "0a1b2c3d" * 2]


def in_base64(data: bytes | str) -> str:
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(33, 127)}
    ),
    "base64": in_base64,
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "gzip": lambda text: in_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: in_base64(zlib.compress(text.encode())),
    "bzip2": lambda text: in_base64(bz2.compress(text.encode())),
    "xz": lambda text: in_base64(lzma.compress(text.encode(), preset=0)),
    "zstd": lambda text: in_base64(zstandard.compress(text.encode())),
}


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_plaintext_findings_match_reference_regexes(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    expected = [
        (*m.span(2), "assign")
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 8
    ]
    expected += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]{12,}", text)]
    expected += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    actual = [
        (finding.start, finding.end, finding.kind)
        for finding in scan_text(text)
        if not finding.encodings
    ]
    assert actual == sorted(expected, key=lambda span: span[0])


@settings(max_examples=300)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_decodes_nested_encodings_and_maps_spans_to_source(encoder_names):
    blob = FAKE_AWS_KEY
    for name in encoder_names:
        blob = ENCODERS[name](blob)
    findings = [
        finding
        for finding in scan_text(f"é😀 see {blob} there")
        if finding.kind == "access"
    ]
    assert all(
        finding.encodings and 7 <= finding.start < finding.end <= 7 + len(blob)
        for finding in findings
    )
    assert max(finding.end - finding.start for finding in findings) >= 0.8 * len(blob)


def test_span_covers_only_the_encoded_secret():
    text = "x%20y?pass%77ord%3Dnot%2Da-real-one&z=1"
    [finding] = scan_text(text)
    assert text[
        finding.start : finding.end
    ] == "not%2Da-real-one" and finding.encodings == ["url"]

    text = in_base64(f"{'.' * 30}{FAKE_AWS_KEY}X{' ' * 30}")
    assert scan_text(text) == [("access", 40, 68, ["base64"])]


def test_detects_secrets_despite_zero_width_chars_line_wraps_and_prefixes():
    assert scan_text("AK\u200bIA" + FAKE_AWS_KEY[4:]) == [
        ("access", 0, 21, ["unicode"])
    ]
    wrapped = base64.encodebytes(
        f"{' ' * 48}{FAKE_AWS_KEY}{' ' * 60}".encode()
    ).decode()
    assert scan_text(wrapped) == [("access", 64, 92, ["base64"])]
    assert [
        finding.kind
        for finding in scan_text("blobs/" + in_base64(FAKE_PASSWORD_ASSIGNMENT))
    ] == ["assign"]


def test_scans_readable_prefix_of_truncated_stream():
    stream = gzip.compress(f"{FAKE_AWS_KEY} {random_text(1, 500)}".encode())
    assert [finding.encodings for finding in scan_text(in_base64(stream[:600]))] == [
        ["base64", "gzip"]
    ]


@pytest.mark.parametrize("codec", [gzip, zlib, bz2, lzma, zstandard])
def test_scans_every_member_of_concatenated_stream(codec):
    members = [
        "first day\n",
        "",
        random_text(1, 20_000),
        f" {FAKE_AWS_KEY} {random_text(2, 500)}",
    ]
    stream = b"".join(codec.compress(member.encode()) for member in members)
    assert FAKE_AWS_KEY.encode() not in stream
    for suffix in (b"", b"trailing junk"):
        assert [finding.kind for finding in scan_text(in_base64(stream + suffix))] == [
            "access"
        ]


@pytest.mark.parametrize("codec", [gzip, zlib, bz2, lzma, zstandard])
@pytest.mark.parametrize(
    ("before", "encode"),
    [("host.com/blobs/", in_base64), ("?d=", quote_from_bytes), ("?d=", quote_plus)],
)
def test_decompresses_stream_at_any_offset(codec, before, encode):
    stream = codec.compress(
        f"{random_text(1, 200)} {FAKE_AWS_KEY} {random_text(2, 200)}".encode()
    )
    assert FAKE_AWS_KEY.encode() not in stream
    blob = encode(stream).rstrip("=")
    text = f"é😀 {before}{blob}&next {before}{blob}&end"
    actual = [
        (finding.kind, finding.start, finding.end)
        for finding in scan_text(text)
        if len(finding.encodings) == 2
    ]
    assert actual == [("access", *m.span()) for m in re.finditer(re.escape(blob), text)]


@pytest.mark.parametrize("width", [1, 4, 16, 30, 40, 59, 64, 76])
@pytest.mark.parametrize("line_break", ["\n", "\n    ", " \r\n\t"])
def test_decodes_line_wrapped_and_indented_base64(width, line_break):
    def wrap_lines(encoded: str) -> str:
        return line_break.join(
            encoded[i : i + width] for i in range(0, len(encoded), width)
        )

    encoded = in_base64(f"{' ' * 42}{FAKE_AWS_KEY}X{' ' * 60}")
    text = f"data: |{line_break}{wrap_lines(encoded)}"
    [finding] = scan_text(text)
    span = text[finding.start : finding.end]
    assert span.replace(line_break, "") == encoded[56:84] and span == span.strip()
    compressed = wrap_lines(ENCODERS["gzip"](f"{random_text(1, 100)} {FAKE_AWS_KEY}"))
    assert [finding.encodings for finding in scan_text(compressed)] == [
        ["base64", "gzip"]
    ]


def test_scans_separate_base64_values_on_adjacent_lines():
    first = in_base64("token=not-a-real-1")
    second = in_base64("token: not-a-real-2")
    findings = scan_text(f"{first}\n{second}")
    assert [finding.start for finding in findings] == [8, len(first) + 10]


def test_scans_readable_prefix_of_corrupt_inline_stream():
    # Synthetic stream with its checksum deliberately removed.
    text = f"?d={quote_from_bytes(gzip.compress(FAKE_PASSWORD_ASSIGNMENT.encode(), mtime=0)[:-8])}&next=some-page"
    assert ("assign", ["url", "gzip"]) in [
        (finding.kind, finding.encodings) for finding in scan_text(text)
    ]


def test_reports_inline_decompression_bomb_as_unscanned():
    text = f"?d={quote_from_bytes(gzip.compress(bytes(5_000_000), mtime=0))}"
    findings = scan_text(text, max_decoded_chars=100_000)
    assert ("unscanned", 3, len(text), ["url", "gzip"]) in findings


def test_coincidental_magic_bytes_in_binary_data_yield_no_findings():
    # Synthetic bytes that decompress to a run of digits before decompression fails.
    noise = b"\xfe" * 30 + zlib.compress(b"0" * 100)[:-4] + b"\xfe" * 30
    assert not scan_text(in_base64(noise))


def test_magic_bytes_in_plain_text_add_no_layer():
    text = "so " + "x^2 + x^k = BZh, x^{n-1} " * 5000 + "x^c"
    assert len(list(layers.decode_layers(text, 10**6))) == 1


@pytest.mark.parametrize("quote", [json.dumps, html.escape])
def test_detects_secret_under_nested_json_or_html_escaping(quote):
    text = '{"password": "not-a-real-one"}'
    for depth in (1, 2, 3):
        text = quote(text)
        [finding] = scan_text(text)
        assert text[finding.start : finding.end] == "not-a-real-one"
        assert finding.encodings == ["unicode"] * depth


def test_escaped_slashes_and_line_breaks_do_not_split_secret():
    assert scan_text(r"token=not\/a\/real\/one") == [("assign", 6, 23, ["unicode"])]
    wrapped = base64.encodebytes(
        f"{' ' * 48}{FAKE_AWS_KEY}{' ' * 60}".encode()
    ).decode()
    assert scan_text(json.dumps(wrapped)) == [("access", 65, 94, ["unicode", "base64"])]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_decodes_utf16(encoding):
    text = in_base64(f"run --key {FAKE_AWS_KEY}".encode(encoding))
    assert [(finding.kind, finding.encodings) for finding in scan_text(text)] == [
        ("access", ["base64", "utf-16"])
    ]


def test_null_byte_padding_adds_no_layer():
    assert len(list(layers.decode_layers("name" + "\0" * 5000 + "content", 10**6))) == 1


def test_decoding_terminates_when_stream_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(
        layers, "_COMPRESSIONS", [("loop", ("LOOP",), lambda data: [data])]
    )
    assert [layer.text for layer in layers.decode_layers("LOOP", 1000)] == [
        "LOOP",
        "LOOP",
    ]


def test_reports_decompression_bomb_as_unscanned():
    bomb = in_base64(gzip.compress(bytes(5_000_000) + FAKE_AWS_KEY.encode()))
    assert [finding.kind for finding in scan_text(bomb, max_decoded_chars=100_000)] == [
        "unscanned"
    ]
    assert [finding.kind for finding in scan_text(bomb)] == ["access"]


def test_benign_encodings_and_malformed_escapes_yield_no_findings():
    assert not scan_text(
        f"100%% %zz \\u12 &#9999999; \\ud800 {in_base64(random_text(1, 40))} BZh"
    )
    assert not scan_text(
        r"R&D; &nosuch; a &lt; b, C:\new\token \"secret\": \"short\" \\"
    )


@pytest.mark.parametrize("repeats", [1, 100])
def test_independent_escapes_do_not_cause_combinatorial_layer_growth(repeats):
    nested_escapes = f"a%25252520b c&amp;amp;amp;quot;d e{'\\' * 15}\"f soft\xadhyphen "
    text = f"{random_text(1, 80_000)} {nested_escapes * repeats}"
    decoded_layers = list(layers.decode_layers(text, 10**9))[1:]
    assert (
        len(decoded_layers) < 40
        and max(len(layer.text) for layer in decoded_layers) < 100 + 70 * repeats
    )
    assert scan_text(text, max_decoded_chars=0) == []


def test_detects_secret_with_mixed_escapes_in_long_line():
    escaped_secret = r"pass%2577or\u0064  &amp;equals;   not-a%2Dreal-one"
    text = f"{random_text(1, 500)} {escaped_secret} {random_text(2, 500)}"
    [match] = [
        finding
        for finding in scan_text(text)
        if text[finding.start : finding.end] == "not-a%2Dreal-one"
    ]
    assert match.encodings == ["url+unicode"] * 2


def test_detects_url_encoded_secret_despite_spurious_backslash_escape():
    assert scan_text(r"C:\token%253Dnot-a-real-one") == [
        ("assign", 13, 27, ["url", "url"])
    ]


def test_scans_edge_case_rows_without_truncation(spark):
    long_text = f"{random_text(2, 60_000)} {FAKE_AWS_KEY}"
    docs = with_clashing_columns(
        documents(
            spark,
            [None, "", long_text, FAKE_PASSWORD_ASSIGNMENT, FAKE_PASSWORD_ASSIGNMENT],
        ),
        "secrets",
    )
    findings_per_doc = collect_column(find_secrets(docs), "secrets")
    assert [
        [(finding.kind, finding.start) for finding in findings]
        for findings in findings_per_doc
    ] == [
        [],
        [],
        [("access", len(long_text) - len(FAKE_AWS_KEY))],
        [("assign", 9)],
        [("assign", 9)],
    ]
    assert find_secrets(docs.limit(0)).count() == 0


def test_redacts_plaintext_and_encoded_secrets(spark):
    compressed = ENCODERS["gzip"](FAKE_PASSWORD_ASSIGNMENT).rstrip("=")
    texts = [f'token="{"ab12" * 8}" ok', f"a {compressed} b", "clean", None]
    assert collect_column(redact_secrets(documents(spark, texts)), "text") == [
        'token="[REDACTED]" ok',
        "a [REDACTED] b",
        "clean",
        "",
    ]
