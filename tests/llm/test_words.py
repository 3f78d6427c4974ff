import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import HashIndex, mix64
from tallyhouse.llm.tasks import MAX_CHUNK_CHARS, chunk_texts
from tallyhouse.llm.words import hash_shingles, hash_words
from tests.llm.corpus import random_text


@settings(max_examples=200)
@given(st.lists(st.text("abAB1é É,\n😀", max_size=12), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    expected = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    hashes, counts = hash_words(texts)
    words = [word for text_words in expected for word in text_words]
    assert counts.tolist() == list(map(len, expected))
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_text_is_split_only_at_word_boundaries():
    text = random_text(1, MAX_CHUNK_CHARS // 2)
    assert np.array_equal(hash_words([text])[0], hash_words(text.split())[0])


def test_shingles_do_not_cross_text_boundaries():
    hashes, counts = hash_shingles(["a b c d", "", "b c", "B, c! D"], 3)
    assert counts.tolist() == [2, 0, 1, 1]
    assert hashes[1] == hashes[3] and len(set(hashes)) == 3


def test_chunking_preserves_all_texts_and_isolates_long_ones():
    texts = ["a"] * 2000 + ["b" * MAX_CHUNK_CHARS] + [""] * 3
    chunks = list(chunk_texts(texts))
    assert [text for chunk in chunks for text in chunk] == texts
    assert ["b" * MAX_CHUNK_CHARS] in chunks and max(map(len, chunks)) < 2000


def test_hash_index_finds_only_indexed_hashes():
    hashes = mix64(np.arange(5000, dtype=np.uint64))
    query_positions, index_positions = HashIndex(hashes[::7]).find(hashes)
    assert (
        query_positions.tolist()
        == list(range(0, 5000, 7))
        == (7 * index_positions).tolist()
    )
    assert len(HashIndex(hashes[:0]).find(hashes)[0]) == 0
