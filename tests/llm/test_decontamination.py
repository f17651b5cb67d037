import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.decontamination import (
    ContaminationThresholds,
    find_contamination,
    remove_contamination,
)
from orderloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    create_docs_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, in_order, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=14)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_overlaps_brute_force(
    docs: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1 if words else 0)):
            ngram_index[tuple(words[start : start + ngram_size])].add(str(item_id))
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return in_order(results)


@settings(deadline=None, max_examples=300)
@given(st.lists(SYMBOL_LISTS, max_size=4), st.lists(st.integers(0, 3), max_size=25))
def test_automaton_tracks_longest_match(sequences, stream):
    substrings = {
        (),
        *(
            tuple(seq[a:b])
            for seq in sequences
            for b in range(len(seq) + 1)
            for a in range(b)
        ),
    }
    ends = range(1, len(stream) + 1)
    automaton = SuffixAutomaton(sequences)
    expected = [
        max(
            size
            for size in range(end + 1)
            if tuple(stream[end - size : end]) in substrings
        )
        for end in ends
    ]
    assert [match_length for _, match_length in automaton.stream(stream)] == expected
    assert len(automaton.length) <= 2 * sum(map(len, sequences)) + 1


@pytest.mark.parametrize("automaton_bytes", [2**20, 150])
def test_overlapping_long_and_short_items_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_rows(count: int, min_length: int, max_length: int) -> list[tuple]:
        return [
            (n, " ".join(rng.choices("aAbc.d", k=rng.randint(min_length, max_length))))
            for n in range(count)
        ]

    docs = generate_rows(300, 0, 40)
    items = [
        *generate_rows(25, 4, 12),
        (90, "d d"),
        (91, "d d a"),
        (92, ""),
        (93, None),
    ]
    result = find_contamination(
        create_docs_df(spark, docs),
        create_df(spark, ITEMS_SCHEMA, items),
        ContaminationThresholds(5, 1.0, automaton_bytes),
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == find_overlaps_brute_force(docs, items, 5)


def test_benchmark_contamination_matches_brute_force_without_shuffle(spark):
    docs = read_sample_rows("documents", "doc_id", "text")
    items = read_sample_rows("benchmark", "item_id", "text")
    expected = find_overlaps_brute_force(docs, items, 10)
    result = queries.benchmark_contamination(spark, get_data_dir("sf0.01"))
    assert any(
        n_hit for _, _, n_hit, _ in expected
    ) and "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result, *result.columns[:6]) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected
    ]


def test_match_requires_minimum_item_coverage(spark):
    docs = create_docs_df(spark, [(1, "x b c d e x"), (2, "x b c x")])
    items = create_df(spark, ITEMS_SCHEMA, [(1, "a b c d e f")])
    result = find_contamination(docs, items, ContaminationThresholds(item_coverage=0.5))
    assert collect_sorted_rows(result, "doc_id", "n_hit", "longest_match") == [
        (1, 4, 4),
        (2, 0, 0),
    ]


@pytest.mark.parametrize("automaton_bytes", [2**20, 12])
def test_removes_spans_and_drops_heavily_contaminated_documents(spark, automaton_bytes):
    filler = generate_text(0, 20)
    docs = [
        (1, f"é語😀 One, TWO\nthree! {filler} (one two three)"),
        (2, "one two three x"),
        (3, f"{filler} one two four five three"),
        (4, filler),
    ]
    items = create_df(spark, ITEMS_SCHEMA, [(1, "one two three"), (2, "four five")])
    cleaned_docs = remove_contamination(
        create_docs_df(spark, docs),
        items,
        ContaminationThresholds(automaton_bytes=automaton_bytes),
    )
    assert collect_sorted_rows(cleaned_docs) == [
        (1, f"é語😀 ! {filler} ()"),
        (4, filler),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} nameless item"),
        (4, "x y twin"),
        (4, "x y twin"),
        (None, "x y double"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    edge_case_items = [(None, "nameless item"), (7, "twin"), (7, "twin"), (7, "double")]
    items = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, edge_case_items))
    assert collect_sorted_rows(
        find_contamination(docs, items), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 200_002, 2, []),
        (4, 3, 1, ["7"]),
        (4, 3, 1, ["7"]),
        (None, 3, 1, ["7"]),
    ]
    expected = [
        (1, None),
        (2, ""),
        (3, f"{long_text} "),
        (4, "x y "),
        (4, "x y "),
        (None, "x y "),
    ]
    assert (
        remove_contamination(docs, items).collect()
        == with_conflicting_columns(create_docs_df(spark, expected)).collect()
    )
    assert (
        remove_contamination(docs, create_df(spark, ITEMS_SCHEMA, [])).collect()
        == docs.collect()
    )
    assert find_contamination(create_docs_df(spark, []), items).isEmpty()


def test_removes_all_contaminated_spans_from_long_document(spark):
    clean_segments = [
        f"é語😀 {number} and some more clean words " for number in range(60_000)
    ]
    docs = create_docs_df(spark, [(1, "<leaked item>".join(clean_segments))])
    items = create_df(spark, ITEMS_SCHEMA, [(1, "Leaked item")])
    assert collect_sorted_rows(remove_contamination(docs, items)) == [
        (1, "<>".join(clean_segments))
    ]


def test_spans_report_word_code_point_and_byte_offsets(spark):
    result = find_contamination(
        create_docs_df(spark, [(1, "é語 one twö x")]),
        create_df(spark, ITEMS_SCHEMA, [(1, "one twö")]),
    )
    assert [tuple(span) for span in result.first().spans] == [(1, 3, 3, 10, 6, 14)]


def test_duplicate_items_do_not_increase_automaton_size(spark):
    items = create_df(spark, ITEMS_SCHEMA, [(1, "one two three")] * 50)
    result = find_contamination(
        create_docs_df(spark, [(1, "x one two three")]),
        items,
        ContaminationThresholds(automaton_bytes=100),
    )
    assert "Join" not in get_physical_plan(result) and collect_sorted_rows(
        result, "n_hit", "item_ids"
    ) == [(3, ["1"])]
