import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm.arrays import mix64, lengths_to_row_indices
from tallyhouse.llm.bm25 import Bm25Index
from tallyhouse.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    parse_benchmark_items,
)
from tallyhouse.sources.tables import create_literal_table
from tests.llm.corpus import (
    collect_column,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def bm25(query: set, entry: list, entries: list[list]) -> float:
    mean_length = sum(map(len, entries)) / len(entries)
    score = 0.0
    for term, tf in Counter(entry).items():
        if term in query:
            doc_freq = sum(term in doc for doc in entries)
            idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += (
                idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
    return score


@pytest.mark.parametrize("threshold", [0.15, 0.6, 1.0])
def test_index_search_matches_brute_force_bm25(threshold):
    rng = np.random.default_rng(1)
    entries = [
        mix64(rng.zipf(1.4, rng.integers(3, 20)).astype(np.uint64)) for _ in range(42)
    ]
    queries = [mix64(rng.zipf(1.4, 60).astype(np.uint64)) for _ in range(30)] + entries[
        ::5
    ]
    term_lists = [entry.tolist() for entry in entries]
    self_scores = [bm25(set(entry), entry, term_lists) for entry in term_lists]
    scores = {
        (q, e): bm25(set(query.tolist()), entry, term_lists) / self_scores[e]
        for q, query in enumerate(queries)
        for e, entry in enumerate(term_lists)
    }
    index = Bm25Index(entries)
    positions, terms = index.terms.find(np.concatenate(queries))
    hits = index.search(
        lengths_to_row_indices(list(map(len, queries)))[positions], terms, threshold
    )
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert expected and {(q, e): score for q, e, score in hits} == pytest.approx(
        expected
    )


def test_benchmark_text_is_split_into_question_and_answer(spark):
    texts = [
        "Why? Say it. Answer: so",
        "Who? Me? Yes. Sure.",
        "One. Two.\nThree.",
        "One.",
        None,
    ]
    benchmark = create_literal_table(
        spark, list(enumerate(texts)), "item_id bigint, text string"
    )
    assert rows(parse_benchmark_items(benchmark).drop("item_id")) == [
        ("Why? Say it.", "so"),
        ("Who? Me?", "Yes. Sure."),
        ("One. Two.", "Three."),
        ("One.", ""),
        ("", ""),
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_detects_leaks_at_any_position_and_verifies_word_order(spark, index_bytes):
    question = random_text(1, 30)
    answer = random_text(2, 10)
    long_item = random_text(3, 500)
    items = [(n, random_text(n, 20), random_text(n + 100, 5)) for n in range(10, 30)]
    items += [(1, question, answer), (1, question, answer), (2, long_item, None)]
    items += [(3, None, None), (4, "too short", "to tell")]
    texts = [
        f"{random_text(4, 40_000)} {question.upper()}?\n{answer}",
        f"{random_text(5, 50)} {question} {random_text(6, 50)}",
        f"{random_text(7, 100)} {long_item}",
        " ".join(reversed(f"{question} {answer}".split())),
        f"{question[:60]} {random_text(8, 50)} too short to tell",
        None,
        "",
        f"{question[:60]} too short {random_text(8, 50)} to tell",
    ]
    docs = with_clashing_columns(documents(spark, texts), "leaks", "item_id")
    items = create_literal_table(spark, items, ITEMS_SCHEMA)
    settings = LeakSettings(index_bytes=index_bytes)
    leaks = collect_column(find_leaks(docs, items, settings), "leaks")
    assert [[(leak[0], *leak[2:]) for leak in row] for row in leaks] == [
        [(1, 1.0, 1.0)],
        [(1, 1.0, 0.0)],
        [(2, 1.0, None)],
        [],
        [(4, 1.0, 1.0)],
        *[[]] * 3,
    ]
    clean_df = drop_contaminated(docs.union(docs), items, settings)
    assert clean_df.columns == docs.columns and collect_column(clean_df, "doc_id") == [
        3,
        3,
        5,
        5,
        6,
        6,
        7,
        7,
    ]


def test_detects_item_with_substituted_word_at_every_offset(spark):
    item_words = random_text(1, 64).split()
    edited_text = " ".join([*item_words[:30], "other", *item_words[31:]])
    texts = [
        f"{random_text(2, offset)} {edited_text} {random_text(3, offset % 70)}"
        for offset in range(200)
    ]
    items = create_literal_table(spark, [(1, " ".join(item_words), "")], ITEMS_SCHEMA)
    assert rows(drop_contaminated(documents(spark, texts), items)) == []


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(n))))


def brute_force_leaks(
    texts: list[str], items: list[tuple], ngram_size: int
) -> list[list[tuple]]:
    """Score and verify every chunk of every item against every passage, without an index."""
    chunks, leaks = [], []
    for item_id, question, answer in items:
        words, answer_start = f"{question} {answer}".split(), len(question.split())
        fields = [
            field
            for field in (range(answer_start), range(answer_start, len(words)))
            if len(field) >= 8
        ]
        for span in {range(len(words)), *fields}:
            for positions in np.array_split(span, math.ceil(len(span) / 64)):
                chunks.append((item_id, positions, [words[pos] for pos in positions]))
    entries = [word_ngrams(words, ngram_size) for _, _, words in chunks]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    idf = {
        term: math.log1p((len(entries) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    for doc_words in map(str.split, texts):
        scores, overlaps = defaultdict(float), defaultdict(set)
        passages = [
            doc_words[start : start + 128]
            for start in range(0, max(len(doc_words) - 64, 1), 64)
        ]
        for passage, ((item_id, positions, words), entry) in product(
            passages, zip(chunks, entries)
        ):
            passage_ngrams = set(word_ngrams(passage, 4))
            match_starts = [
                i
                for i, ngram in enumerate(word_ngrams(words, 4))
                if ngram in passage_ngrams
            ]
            covered = {i + offset for i in match_starts for offset in range(4)}
            covered_terms = [
                term
                for i, term in enumerate(entry)
                if {i, i + ngram_size - 1} <= covered
            ]
            idf_coverage = sum(map(idf.get, covered_terms)) / sum(map(idf.get, entry))
            if len(covered) >= min(8, len(words)) and round(idf_coverage, 9) >= 0.5:
                score = bm25(set(word_ngrams(passage, ngram_size)), entry, entries)
                scores[item_id] = max(
                    scores[item_id], score / bm25(set(entry), entry, entries)
                )
                overlaps[item_id] |= {positions[i] for i in covered}
        leaks.append([])
        for item_id, *fields in items:
            n_question, n_answer = (len(field.split()) for field in fields)
            n_question_matches = sum(pos < n_question for pos in overlaps[item_id])
            answer_overlap = (
                (len(overlaps[item_id]) - n_question_matches) / n_answer
                if n_answer
                else None
            )
            leak = (
                item_id,
                pytest.approx(scores[item_id]),
                n_question_matches / n_question,
                answer_overlap,
            )
            leaks[-1] += [leak] if overlaps[item_id] else []
    return leaks


def test_detects_question_or_answer_alone_regardless_of_item_length(spark):
    items = [
        (1, random_text(1, 8), random_text(2, 50)),
        (2, random_text(3, 50), random_text(4, 8)),
    ]
    texts = [
        f"{random_text(5, 90)} {random_text(seed, 8)} {random_text(6, 90)}"
        for seed in (1, 4)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), create_literal_table(spark, items, ITEMS_SCHEMA)
    )
    assert [
        [tuple(leak) for leak in row] for row in collect_column(leaks_df, "leaks")
    ] == [
        [(1, pytest.approx(1.0), 1.0, 0.0)],
        [(2, pytest.approx(1.0), 0.0, 1.0)],
    ]


@pytest.mark.parametrize("term_words", [1, 2])
def test_find_leaks_matches_brute_force(spark, term_words):
    lengths = [(8, 50), (50, 8), (12, 150), (150, 12), (5, 5), (7, 30), (40, 0)]
    items = [
        (n, random_text(n, q), random_text(n + 50, a))
        for n, (q, a) in enumerate(lengths)
    ]
    items.append((len(items), items[0][1], items[1][2]))
    texts = []
    for _, question, answer in items:
        for words in (question.split(), answer.split(), f"{question} {answer}".split()):
            half = len(words) // 2
            fragments = [
                " ".join(words[start : start + 4]) for start in range(0, len(words), 4)
            ]
            texts += [
                f" {random_text(99, 130)} ".join(subset)
                for subset in (fragments, fragments[::2])
            ]
            texts += [
                " x ".join(fragments),
                " x ".join(fragments[::2]),
                " ".join(fragments[::-1]),
            ]
            texts += map(
                " ".join, (words, words[:half], words[: half - 1], words[half - 1 :])
            )
    settings = LeakSettings(term_words=term_words)
    leaks_df = find_leaks(
        documents(spark, texts),
        create_literal_table(spark, items, ITEMS_SCHEMA),
        settings,
    )
    leaks = [[tuple(leak) for leak in row] for row in collect_column(leaks_df, "leaks")]
    assert leaks == brute_force_leaks(texts, items, term_words)
    assert len(texts) / 3 < sum(map(bool, leaks)) < len(texts) * 2 / 3


def test_candidates_below_min_score_are_not_verified(spark):
    items = create_literal_table(spark, [(1, random_text(1, 21), "")], ITEMS_SCHEMA)
    docs = documents(spark, [f"{random_text(1, 15)} {random_text(2, 30)}"])
    results = [
        find_leaks(docs, items, LeakSettings(min_score=threshold))
        for threshold in (0.69, 0.71)
    ]
    assert [rows(df.selectExpr("inline(leaks)")) for df in results] == [
        [(1, pytest.approx(14 / 20), 15 / 21, None)],
        [],
    ]


def test_boilerplate_and_scattered_fragments_are_not_leaks(spark):
    # These questions and texts are synthetic test data.
    boilerplate = "Which of the following statements is true about the"
    items = [(n, f"{boilerplate} {random_text(n, 3)}?", "B") for n in range(20)]
    items += [
        (20, "Which of the following is a prime number?", "7"),
        (21, "Paris", None),
    ]
    fragments = [random_text(seed, 5) for seed in range(30, 34)]
    items.append((22, " ".join(fragments), ""))
    texts = [
        "Tick which of the following boxes apply to your household.",
        f"{boilerplate} new tax rules? Ask in Paris.",
        f" {random_text(40, 200)} ".join(fragments),
        f"Quiz: {boilerplate} {random_text(7, 3)}?",
        "Quiz: which of the following is a prime number?",
    ]
    leaks_df = find_leaks(
        documents(spark, texts), create_literal_table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_column(leaks_df.select("doc_id", "leaks.item_id"), "item_id") == [
        [],
        [],
        [],
        [7],
        [20],
    ]


def test_detects_item_in_cjk_text_without_spaces(spark):
    # Synthetic test data: consecutive Han characters with no meaning.
    han_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    docs = documents(spark, [han_text, han_text[::-1]])
    clean_df = drop_contaminated(
        docs, create_literal_table(spark, [(1, han_text[100:122], "")], ITEMS_SCHEMA)
    )
    assert collect_column(clean_df, "doc_id") == [1]


def test_scores_are_independent_of_index_shard_count(spark):
    questions = [
        f"{random_text(n % 3, 5)} {random_text(n + 10, 10 + n)}" for n in range(20)
    ]
    items = create_literal_table(
        spark,
        [(n, question, random_text(5, 9)) for n, question in enumerate(questions)],
        ITEMS_SCHEMA,
    )
    docs = documents(spark, [" ".join(question.split()[:-4]) for question in questions])

    def collect_scores(index_bytes: int) -> list[float]:
        leaks_df = find_leaks(docs, items, LeakSettings(index_bytes=index_bytes))
        return [leak.score for row in collect_column(leaks_df, "leaks") for leak in row]

    single_shard_scores = collect_scores(1 << 20)
    assert len(single_shard_scores) == 20 and max(single_shard_scores) < 1
    assert collect_scores(2500) == pytest.approx(single_shard_scores, abs=1e-12)


def test_short_item_requires_full_match(spark):
    # These questions and answers are synthetic test data.
    benchmark = [
        (1, "Who wrote Hamlet? Answer: William Shakespeare"),
        (2, "7*6? 42"),
        (3, "?!"),
    ]
    items = parse_benchmark_items(
        create_literal_table(spark, benchmark, "item_id bigint, text string")
    )
    texts = [
        f"{random_text(1, 125)} Who wrote Hamlet? Answer: William Shakespeare {random_text(2, 90)}",
        "who wrote HAMLET\nWilliam Shakespeare.",
        "so 7*6? 42",
        "William Shakespeare, who wrote Hamlet",
        "Who wrote Hamlet? Not William Shakespeare",
        "Who wrote Hamlet?",
        "William Shakespeare",
    ]
    leaks = collect_column(
        find_leaks(documents(spark, texts).coalesce(1), items), "leaks"
    )
    assert [[tuple(leak) for leak in row] for row in leaks] == [
        *[[(item_id, pytest.approx(1.0), 1.0, 1.0)] for item_id in (1, 1, 2)],
        *[[]] * 4,
    ]


def test_empty_tables(spark):
    docs = documents(spark, ["text"])
    items = create_literal_table(spark, [(1, random_text(1, 9), "")], ITEMS_SCHEMA)
    assert collect_column(find_leaks(docs, items.limit(0)), "leaks") == [[]]
    assert rows(find_leaks(docs.limit(0), items)) == []
