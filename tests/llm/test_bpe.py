import os
import random
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import Decoder, Encoder, Vocabulary, compute_required_lookahead
from tallyhouse.llm.tokenization import (
    DEFAULT_TOKENIZER,
    decode,
    encode,
    load_vocabulary,
    round_trip,
    unpack_ids,
)
from tallyhouse.llm.words import all_unicode_chars
from tests.llm.corpus import documents, random_text, with_clashing_columns

FRAGMENTS = [
    *"a'ls1. \n\té😀\x1c\x85",
    "'ll",
    "re",
    "the",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
LONG_PIECES = [
    " " * 70,
    "\n" * 70,
    "ab" * 200,
    "'" * 70,
    "=" * 900,
    "7" * 300,
    "語" * 200,
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def encode_in_chunks(vocabulary: Vocabulary, text: str, chunk_size: int) -> list[int]:
    encoder = Encoder(vocabulary)
    ids = [
        n for chunk in batched(text, chunk_size) for n in encoder.feed("".join(chunk))
    ]
    return ids + list(encoder.feed("", final=True))


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS + LONG_PIECES), max_size=12).map("".join),
    st.sampled_from([1, 2, 3, 7, 50, 10_000]),
)
def test_token_ids_match_huggingface_for_any_chunk_size(
    vocabulary, library, text, chunk_size
):
    assert encode_in_chunks(vocabulary, text, chunk_size) == library.encode(text).ids


def test_tokenization_matches_huggingface_across_unicode_planes(vocabulary, library):
    characters = all_unicode_chars()
    sampled_chars = (
        characters[:0x3000]
        + characters[0x3000:0xD800:7]
        + characters[0xE000:0x40000:23]
    )
    text = "".join(f"{character}'s" for character in sampled_chars)
    assert encode_in_chunks(vocabulary, text, 4096) == library.encode(text).ids


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    subwords = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            subwords, [1 / len(token) ** 2 for token in subwords], k=2
        )
        if left + right not in subwords:
            merges.append((left, right))
            subwords.append(left + right)
    tokens = [bytes([byte]) for byte in range(256)] + subwords[3:]
    vocabulary = Vocabulary({token: n for n, token in enumerate(tokens)}, merges)
    text = "".join(rng.choices("abc", k=3000))
    assert encode_in_chunks(vocabulary, text, 1) == vocabulary.merge(text.encode())


def test_lookahead_equals_longest_merge_chain_of_increasing_rank():
    right_to_left_merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert compute_required_lookahead(right_to_left_merges) == 4
    assert compute_required_lookahead(right_to_left_merges[::-1]) == 1
    with pytest.raises(ValueError):
        compute_required_lookahead([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("unit", ["ab", " ", "=", "語"])
def test_unbounded_pretoken_is_encoded_in_constant_memory(vocabulary, unit):
    encoder = Encoder(vocabulary)
    for _ in range(300):
        encoder.feed(unit * 50)
        assert encoder.held <= 2 * vocabulary.lookahead + 200


@settings(max_examples=300)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_huggingface(vocabulary, library, ids):
    decoder = Decoder(vocabulary)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_handles_edge_cases(spark, vocabulary, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a<|endoftext|> b\0",
        random_text(1, 20_000),
        "x" * 50_000,
    ]
    docs = with_clashing_columns(documents(spark, texts), "token_ids", "back")
    result = decode(encode(docs, vocabulary), vocabulary, output="back").collect()
    assert len(result) == len(texts)
    assert round_trip(docs, vocabulary, decoded="back").collect() == result
    for row in result:
        assert unpack_ids(row.token_ids).tolist() == library.encode(row.text or "").ids
        assert row.back == (row.text or "")
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).count() == 0
