"""Streaming byte-level BPE encoder and decoder that run in constant memory.

Appending input can change earlier tokens only through a chain of merges of increasing rank, each
extending one token further left. The longest such chain defines the merge list's lookahead: a
token that ends at least that many bytes before the end of the input seen so far is final.
"""

import codecs
import functools
import json
import re
import sys
from array import array
from collections.abc import Iterable, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import regex

from tallyhouse.llm.words import all_unicode_chars

# Letters and numbers added after Unicode 16. Tokenizer files target a library that does not
# recognize them, and so splits them off like punctuation.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
# A piece can still change while fewer characters than this follow it: "'l" may become "'ll".
_SPLIT_LOOKAHEAD = 2
# Number of trailing characters needed to resume matching an incomplete piece.
_PIECE_TAIL = 4
_CACHED_PIECES, _CACHED_LENGTH = 1 << 19, 32


class Vocabulary:
    """The tokens and ranked merges of a byte-level BPE, with their required `lookahead`."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int] | None = None,
    ):
        self.specials = dict(special_tokens or {})
        self.bytes_of = {token_id: token for token, token_id in tokens.items()}
        self.bytes_of |= {
            token_id: text.encode() for text, token_id in self.specials.items()
        }
        self.lookahead = compute_required_lookahead(merges)
        self.pieces = _PieceCache(self)
        self._byte_ids = [tokens[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._products = [tokens[a + b] for a, b in merges]

    @classmethod
    def from_json(cls, content: str) -> "Vocabulary":
        """Parse a tokenizer file, ignoring its truncation, padding and post-processing."""
        config = json.loads(content)
        model = config["model"]
        pretokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pretokenizer["add_prefix_space"]
            or not pretokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("Only plain byte-level BPE is supported")
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        tokens = {
            _token_to_bytes(text): token_id
            for text, token_id in model["vocab"].items()
            if text not in special_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            tokens,
            [(_token_to_bytes(a), _token_to_bytes(b)) for a, b in pairs],
            special_tokens,
        )

    def merge(self, data: bytes) -> list[int]:
        """Encode bytes as token ids, applying the lowest-ranked merge first (leftmost on ties)."""
        get_rank = self._ranks.get
        # The trailing None is a sentinel for both ends of the linked list, and is never merged.
        ids = [*map(self._byte_ids.__getitem__, data), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if get_rank((ids[pos], ids[removed_pos])) != rank:
                continue
            ids[pos], ids[removed_pos] = self._products[rank], None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], ids[pos]))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((ids[pos], ids[right]))) is not None:
                heappush(heap, (rank, pos))
        return [token for token in ids if token is not None]


def compute_required_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes can be tokenized differently when more input arrives.

    A merge (a, b) propagates a change to `a` only if `b` starts with a token affected by an earlier
    merge, or starts at the end of the input. The result is the length of the longest such chain.
    """
    left_child, lookahead_by_token = {}, {}
    for left, right in merges:
        parts_defined = all(
            len(part) == 1 or part in left_child for part in (left, right)
        )
        if not parts_defined or left + right in left_child:
            raise ValueError(
                "Each token must be made by one merge, before any merge that uses it"
            )
        right_lookahead, prefix = 0, right
        while prefix is not None:
            right_lookahead = max(right_lookahead, lookahead_by_token.get(prefix, 0))
            prefix = left_child.get(prefix)
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), len(left) + right_lookahead
        )
        left_child[left + right] = left
    return max(lookahead_by_token.values(), default=0)


class Encoder:
    """Incrementally encodes text as token ids. Chunk boundaries do not affect the output."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_lookahead = len(special_tokens[0]) - 1 if special_tokens else 0
        # Buffers, from newest to oldest: text that may start a special token, text whose pieces
        # may still change, and bytes of a long piece whose tokens may still change.
        self._unsearched = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._unsearched) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str, final: bool = False) -> array:
        """Return the ids finalized by `chunk`. Set `final` to flush and reset for a new text."""
        ids = array("I")
        text = self._unsearched + chunk
        pos = 0
        stable_end = len(text) if final else len(text) - self._special_lookahead
        for match in self._special.finditer(text):
            if match.start() >= stable_end:
                break
            self._split(text[pos : match.start()], True, ids)
            ids.append(self._vocabulary.specials[match[0]])
            pos = match.end()
        stable_end = max(stable_end, pos)
        self._split(text[pos:stable_end], final, ids)
        self._unsearched = text[stable_end:]
        return ids

    def _split(self, chunk: str, final: bool, ids: array) -> None:
        text = self._unsplit + chunk
        pieces = _compile_pretokenizer(bool(_NON_BMP_PATTERN.search(text))).findall(
            text
        )
        pending = ""
        while pieces and not final and len(pending) < _SPLIT_LOOKAHEAD:
            pending = pieces.pop() + pending
        if pieces and self._unmerged:
            self._advance(pieces.pop(0).encode(), ids)
            ids.extend(self._vocabulary.merge(self._unmerged))
            self._unmerged = b""
        ids.frombytes(b"".join(map(self._vocabulary.pieces.__getitem__, pieces)))
        if len(pending) > _CACHED_LENGTH:
            self._advance(pending[:-_PIECE_TAIL].encode(), ids)
            pending = pending[-_PIECE_TAIL:]
        self._unsplit = pending

    def _advance(self, data: bytes, ids: array) -> None:
        """Buffer more bytes of an incomplete piece and append any stable tokens to `ids`."""
        data = self._unmerged + data
        stable_end = len(data) - self._vocabulary.lookahead
        consumed = 0
        # Waiting for at least `lookahead` stable bytes keeps the runtime linear for tiny chunks.
        if stable_end >= self._vocabulary.lookahead:
            for token in self._vocabulary.merge(data):
                end = consumed + len(self._vocabulary.bytes_of[token])
                if end > stable_end:
                    break
                ids.append(token)
                consumed = end
        self._unmerged = data[consumed:]


class Decoder:
    """Incrementally decodes token ids into text.

    A token may end mid-character, so an incremental UTF-8 decoder buffers up to three bytes.
    Invalid sequences become U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._bytes_of = vocabulary.bytes_of.get
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Return the characters completed by `ids`. Set `final` to flush and reset the decoder."""
        return self._characters.decode(
            b"".join(filter(None, map(self._bytes_of, ids))), final
        )


class _PieceCache(dict):
    """Cache of packed token ids for short pieces. Evicts the newest half when full."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self._vocabulary.merge(piece.encode())).tobytes()
        if len(piece) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_PIECES:
                for _ in range(_CACHED_PIECES // 2):
                    self.popitem()
            self[piece] = packed
        return packed


@functools.cache
def _compile_pretokenizer(all_planes: bool) -> re.Pattern:
    """Compile the regex that splits text into pieces. It is much faster when limited to the BMP."""
    characters = all_unicode_chars()[: sys.maxunicode + 1 if all_planes else 1 << 16]
    excluded_ranges = re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
    )

    def build_char_ranges(category: str) -> str:
        runs = regex.findall(
            rf"(?V1)[\p{{{category}}}--[{excluded_ranges}]]+", characters
        )
        return "".join(f"{run[0]}-{run[-1]}" for run in runs)

    letter = build_char_ranges("L")
    number = build_char_ranges("N")
    space = build_char_ranges("White_Space")
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


@functools.cache
def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 up to the unprintable bytes they encode in tokenizer files."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(unprintable, 0x100))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_build_unicode_to_byte_map()).encode("latin-1")
