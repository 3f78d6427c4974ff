"""Decode arbitrarily nested URL escapes, Unicode escapes, base64 and compressed streams in text."""

import binascii
import bz2
import hashlib
import heapq
import io
import lzma
import re
import sys
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from html.entities import html5
from operator import attrgetter
from typing import NamedTuple

import regex
import zstandard

type Span = tuple[int, int]
type Marks = Sequence[int]

# Decoded base64 is kept only if it is compressed or has this many consecutive printable characters
# in UTF-8 or UTF-16.
_READABLE = re.compile(
    r"(?:[ -~]|[\xc2-\xef][\x80-\xbf]{1,2}){14}|(?:[ -~]\0){13}[ -~]"
)
_MIN_DIGITS = 19
_DIGITS = re.compile(r"[\w+/-]+", re.ASCII)
# Standard or URL-safe base64, on a single line or across several long lines.
_BASE64 = re.compile(
    rf"(?<![\w+/-])[\w+/-]{{{_MIN_DIGITS},}}(?:(?<=[\w+/-]{{60}})\r?\n[\w+/-]+)*",
    re.ASCII,
)
# Base64 wrapped across lines of any width and indentation.
_WRAPPED_BASE64 = re.compile(
    r"(?<![\w+/-])[\w+/-]++(?:[ \t]*+(?:\r\n?|\n)[ \t]*+[\w+/-]++)++", re.ASCII
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n \t")

_URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_FORM_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\+")
_CODE_ESCAPE = re.compile(
    r"\\(?:x([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|u\{([0-9A-Fa-f]{1,6})\}"
    r"""|(?P<sign>["'/\\nrt]))"""
)
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
_ENTITY = re.compile(
    r"&(?:#[xX]([0-9A-Fa-f]{1,6})|#(?P<decimal>[0-9]{1,7})"
    r"|(?P<name>amp|apos|colon|equals|lowbar|percnt|period|plus|quot|shy|sol));"
)
# Invisible characters and the full-width forms of ASCII.
_DISGUISED = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
_FULL_WIDTH_SHIFT = 0xFEE0
# The same characters as UTF-8 byte sequences, for layers that store one byte per character.
_DISGUISED_BYTES = re.compile(
    "\xc2\xad|\xe2[\x80\x81][\x80-\xbf]|\xef[\xbb-\xbd][\x80-\xbf]"
)
# The null byte between two ASCII characters in UTF-16 of either byte order.
_WIDENING = re.compile(r"\0(?<=[ -~]\0)(?=[ -~])")

# Safe split points: no secret, base64 value or stream spans a line ending or eight plain words.
# Plain words exclude two characters and one range that can be part of an escape sequence.
_PLAIN_WORDS = r" (?:[[\p{L}\p{N}]--[\xe2\xef\uff01-\uff5e]]++[.,]? ){8}"
_CUT_BEFORE = regex.compile(
    f"^|{_PLAIN_WORDS}", regex.V1 | regex.MULTILINE | regex.REVERSE
)
_CUT_AFTER = regex.compile(f"$|{_PLAIN_WORDS}", regex.V1 | regex.MULTILINE)

_ZEROS = re.compile(r"\0*")
_MIN_VARIETY = 8

# Stream read size in bytes. Bounds the cost of a false header match or a decompression bomb.
_STEP = 256
_MAX_PART = 1 << 16


class _EscapeScheme(NamedTuple):
    """A character-level escape scheme that is decoded in place."""

    encoding: str
    pattern: re.Pattern
    decode: Callable[[re.Match], str]


@dataclass(frozen=True, eq=False)
class Layer:
    """Decoded text with an offset mapping back to its parent layer.

    Binary content is stored as one character per byte. `text` is None if the decoding budget was
    exhausted and the content is unknown. `inflated` holds the start offsets of the intact
    compressed members found in this layer. If `escapes` is set, only those schemes are searched.
    """

    text: str | None
    encoding: str = ""
    parent: "Layer | None" = None
    in_parent: Callable[[int, int], Span] | None = None
    inflated: set[int] = field(default_factory=set)
    is_unescaped: bool = False
    escapes: Sequence[_EscapeScheme] = ()

    def locate(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Return the span's offsets in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent is not None:
            start, end = layer.in_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return start, end, encodings[::-1]


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the original text and every layer decodable from it, in breadth-first order.

    Layers are deduplicated by content and original span, which breaks cycles and merges decodings
    that differ only in order. Once `budget` characters have been decoded, further layers are
    yielded without content.
    """
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        yield layer
        for child in filter(attrgetter("text"), _decode_child_layers(layer, budget)):
            digest = hashlib.blake2b(
                child.text.encode("utf-8", "surrogatepass")
            ).digest()
            dedup_key = (digest, *child.locate(0, len(child.text))[:2], *child.escapes)
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child.text) <= budget:
                queue.append(child)
            else:
                parent_span = child.in_parent(0, len(child.text))
                yield Layer(
                    None, child.encoding, layer, partial(_map_fixed_span, parent_span)
                )
            budget = max(budget - len(child.text), 0)


def _decode_child_layers(layer: Layer, budget: int) -> Iterator[Layer]:
    yield from _decode_escapes(layer)
    # Adjacent lines may be one value or several, so decode them both joined and separately.
    for pattern in (_BASE64, _WRAPPED_BASE64):
        for match in pattern.finditer(layer.text):
            yield from _decode_base64_alignments(layer, match)
    yield from _decompress_streams(layer, budget)


def _decompress_streams(layer: Layer, budget: int) -> Iterator[Layer]:
    """Yield a decompressed layer for each compressed stream, at any offset in the layer.

    Concatenated members, as in a file that has been appended to, are treated as one stream.
    """
    text, position = layer.text, 0
    stream_starts = sorted(_find_stream_starts(text))
    data = memoryview(text.encode("latin-1", "replace") if stream_starts else b"")
    for start, encoding, decompress in stream_starts:
        if start < position or _was_intact_before_unescaping(layer, start):
            continue
        content, position, end = bytearray(), start, start
        while position < len(data):
            previous_size = len(content)
            n_read, is_intact = _read_member(
                decompress(data[position:]), content, budget
            )
            if is_intact or len(content) > previous_size:
                end = len(data) if n_read is None else position + n_read
            if not is_intact:
                break
            layer.inflated.add(position)
            position = _ZEROS.match(text, end).end()
        decoded = content.decode("latin-1")
        # The two-byte zlib header also occurs by chance, as in "x^2". Decompression then fails
        # within a few bytes, and the garbage output must not be reported as a secret.
        is_suspect = (
            encoding == "zlib" and 0 < start == position and end - start <= _STEP
        )
        if content and (
            not is_suspect or len(content) > budget or _is_varied_text(decoded)
        ):
            yield Layer(
                decoded, encoding, layer, partial(_map_fixed_span, (start, end))
            )
            if len(content) > budget:
                return
            budget -= len(content)


def _find_stream_starts(text: str) -> Iterator[tuple[int, str, Callable]]:
    for encoding, magic_numbers, decompress in _COMPRESSIONS:
        for magic in magic_numbers:
            start = -1
            while (start := text.find(magic, start + 1)) >= 0:
                yield start, encoding, decompress


def _was_intact_before_unescaping(layer: Layer, start: int) -> bool:
    """Check whether the member was already intact, in which case unescaping can only corrupt it."""
    while layer.is_unescaped:
        start = layer.in_parent(start, start)[0]
        layer = layer.parent
        if start in layer.inflated:
            return True
    return False


def _is_varied_text(decoded: str) -> bool:
    return any(len(set(run)) >= _MIN_VARIETY for run in _READABLE.findall(decoded))


def _has_compressed_stream(layer: Layer) -> bool:
    return any(_decompress_streams(layer, _MAX_PART))


def _read_member(
    chunks: Iterable[bytes], content: bytearray, budget: int
) -> tuple[int | None, bool]:
    """Append a member to `content`. Return the bytes read, if known, and whether it was intact."""
    chunks = iter(chunks)
    unknown_result = (None, False)
    try:
        while len(content) <= budget:
            content += next(chunks)
    except StopIteration as stop:
        return stop.value or unknown_result
    return unknown_result


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Yield layers for spans containing escapes, decoded in place with their surrounding text.

    All schemes are decoded in one pass, so the layer count grows with nesting depth rather than
    with the number of decoding orders. An apparent escape in one scheme may be literal data in
    another, as in a compressed stream, so each scheme is also decoded separately.
    """
    text = layer.text
    detected_schemes = [
        scheme for scheme in layer.escapes or _ESCAPES if scheme.pattern.search(text)
    ]
    for span in _find_escaped_spans(text, detected_schemes) if detected_schemes else ():
        schemes = [
            scheme for scheme in detected_schemes if scheme.pattern.search(text, *span)
        ]
        for scheme in schemes if len(schemes) > 1 else ():
            yield _unescape_span(layer, span, [scheme], then=[scheme])
        yield _unescape_span(layer, span, schemes, then=layer.escapes)
        # Form encoding writes byte 0x20 as a plus sign, which would corrupt a compressed stream.
        if _URL in schemes and text.find("+", *span) >= 0:
            yield from filter(
                _has_compressed_stream,
                [_unescape_span(layer, span, [_FORM], then=[_URL])],
            )


def _find_escaped_spans(text: str, schemes: Sequence[_EscapeScheme]) -> Iterator[Span]:
    """Yield spans covering all escapes, each with enough context to contain a whole secret."""
    end = 0
    for escape in _find_escapes(text, (0, len(text)), schemes):
        if escape.start() >= end:
            end = _CUT_AFTER.search(text, escape.end()).end()
            yield _CUT_BEFORE.search(text, 0, escape.start()).start(), end


def _find_escapes(
    text: str, span: Span, schemes: Sequence[_EscapeScheme]
) -> Iterator[re.Match]:
    return heapq.merge(
        *[scheme.pattern.finditer(text, *span) for scheme in schemes],
        key=re.Match.start,
    )


def _unescape_span(
    layer: Layer,
    span: Span,
    schemes: Sequence[_EscapeScheme],
    then: Sequence[_EscapeScheme],
) -> Layer:
    text, (position, end) = layer.text, span
    decoders = {scheme.pattern.pattern: scheme.decode for scheme in schemes}
    # A span may contain millions of escapes, so avoid storing a Python object for each one.
    buffer = io.StringIO()
    inner_marks = array("q", [0])
    outer_marks = array("q", [position])
    for escape in _find_escapes(text, span, schemes):
        if escape.start() >= position:
            buffer.write(
                text[position : escape.start()] + decoders[escape.re.pattern](escape)
            )
            position = escape.end()
            inner_marks.append(buffer.tell())
            outer_marks.append(position)
    return Layer(
        buffer.getvalue() + text[position:end],
        "+".join(dict.fromkeys(scheme.encoding for scheme in schemes)),
        layer,
        partial(_map_shifted_span, inner_marks, outer_marks),
        is_unescaped=True,
        escapes=then,
    )


def _decode_base64_alignments(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode a base64 match at all four alignments, since it may have an unrelated prefix."""
    encoded = match[0].translate(_TO_STANDARD_BASE64)
    if len(encoded) < _MIN_DIGITS:
        return
    marks = _compute_line_offsets(match)
    for skipped in range(4):
        end = len(encoded) - ((len(encoded) - skipped) % 4 == 1)
        decoded = binascii.a2b_base64(encoded[skipped:end] + "==").decode("latin-1")
        candidate = Layer(
            decoded, "base64", layer, partial(_map_base64_span, marks, skipped)
        )
        if _READABLE.search(decoded) or _has_compressed_stream(candidate):
            yield candidate


def _compute_line_offsets(match: re.Match) -> tuple[Marks, Marks]:
    """Return each line's start offset in the unwrapped base64 string and in the source text."""
    inner_marks = array("q")
    outer_marks = array("q")
    n_chars = 0
    for line in _DIGITS.finditer(match.string, *match.span()):
        inner_marks.append(n_chars)
        outer_marks.append(line.start())
        n_chars += len(line[0])
    return inner_marks, outer_marks


def _map_shifted_span(
    inner_marks: Marks, outer_marks: Marks, start: int, end: int
) -> Span:
    """Map a span to the parent text using the nearest preceding pair of aligned offsets."""

    def to_parent_offset(position: int) -> int:
        mark_idx = bisect_right(inner_marks, position) - 1
        return outer_marks[mark_idx] + position - inner_marks[mark_idx]

    return to_parent_offset(start), to_parent_offset(end)


def _map_base64_span(
    marks: tuple[Marks, Marks], skipped: int, start: int, end: int
) -> Span:
    # Map the inclusive end offset so that a trailing line break stays out of the span.
    first, last = _map_shifted_span(
        *marks, skipped + start * 4 // 3, skipped + (end * 4 - 1) // 3
    )
    return first, last + 1


def _map_fixed_span(span: Span, _start: int, _end: int) -> Span:
    return span


def _decode_url_escape(escape: re.Match) -> str:
    return " " if escape[0] == "+" else chr(int(escape[0][1:], 16))


def _decode_character_escape(escape: re.Match) -> str:
    if escape.lastgroup == "sign":
        return _CONTROLS.get(escape["sign"], escape["sign"])
    if escape.lastgroup == "name":
        return html5[escape[0][1:]]
    code_point = int(
        escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16
    )
    return chr(code_point) if code_point <= sys.maxunicode else "\ufffd"


def _deobfuscate_character(character: re.Match) -> str:
    return chr(ord(character[0]) - _FULL_WIDTH_SHIFT) if character[0] > "\uff00" else ""


def _decompress_member(
    open_member: Callable, drain: Callable, data: memoryview
) -> Generator[bytes, None, tuple[int, bool]]:
    """Yield the first member's decompressed chunks. Return the bytes read and its EOF flag."""
    member = open_member()
    n_read = 0
    n_yielded = 0
    n_decompressed = 0
    step = _STEP
    n_valid = len(data)
    while n_read < len(data) and not member.eof:
        piece = data[n_read : n_read + (_STEP if n_read < n_valid else step)]
        try:
            for chunk in drain(member, piece):
                yield chunk[max(n_yielded - n_decompressed, 0) :]
                n_decompressed += len(chunk)
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            if step == 1:
                return n_read, False
            # A failed read has no output, so retry byte by byte to recover data up to the error.
            n_valid, n_yielded, step = n_read, n_decompressed, 1
            member, n_read, n_decompressed = open_member(), 0, 0
        else:
            n_read += len(piece)
    return n_read - len(member.unused_data), member.eof


def _decompress_whole(member, piece: memoryview) -> Iterator[bytes]:
    yield member.decompress(piece)


def _decompress_in_chunks(member, piece: memoryview) -> Iterator[bytes]:
    """Yield output in bounded chunks, for formats where a single read can expand enormously."""
    while not member.eof and (chunk := member.decompress(piece, _MAX_PART)):
        yield chunk
        piece = b""


def _open_zstd():
    return zstandard.ZstdDecompressor().decompressobj()


# Adding 32 to wbits auto-detects gzip and zlib headers.
_open_deflate = partial(zlib.decompressobj, zlib.MAX_WBITS + 32)
_decompress_deflate = partial(_decompress_member, _open_deflate, _decompress_whole)

_URL = _EscapeScheme("url", _URL_ESCAPE, _decode_url_escape)
_FORM = _EscapeScheme("url", _FORM_ESCAPE, _decode_url_escape)
_ESCAPES = (
    _URL,
    _EscapeScheme("unicode", _CODE_ESCAPE, _decode_character_escape),
    _EscapeScheme("unicode", _ENTITY, _decode_character_escape),
    _EscapeScheme("unicode", _DISGUISED, _deobfuscate_character),
    _EscapeScheme(
        "utf-8", _DISGUISED_BYTES, lambda match: match[0].encode("latin-1").decode()
    ),
    _EscapeScheme("utf-16", _WIDENING, lambda _match: ""),
)
# Supported compression formats as (name, magic numbers, decompression function).
_COMPRESSIONS = (
    ("gzip", ("\x1f\x8b\x08",), _decompress_deflate),
    ("zlib", ("x\x01", "x^", "x\x9c", "x\xda"), _decompress_deflate),
    (
        "bzip2",
        ("BZh",),
        partial(_decompress_member, bz2.BZ2Decompressor, _decompress_in_chunks),
    ),
    (
        "xz",
        ("\xfd7zXZ\x00",),
        partial(_decompress_member, lzma.LZMADecompressor, _decompress_in_chunks),
    ),
    (
        "zstd",
        ("(\xb5/\xfd",),
        partial(_decompress_member, _open_zstd, _decompress_whole),
    ),
)
