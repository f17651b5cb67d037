from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.packing import (
    BatchingConfig,
    find_optimal_boundaries,
    pack_documents,
)
from orderloom.llm.tokens import Vocabulary
from tests.llm.corpus import (
    create_docs_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def count_padded_tokens(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def group_tokens_by_document(rows: list, vocabulary: Vocabulary) -> dict:
    tokens = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        tokens[row.doc_id] += np.frombuffer(row.tokens, vocabulary.dtype).tolist()
    return tokens


def assert_valid_batches(rows: list, config: BatchingConfig) -> None:
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in rows), config.buckets
    )
    assert all(
        row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        for row in rows
    )
    slots_by_batch = defaultdict(list)
    for row in rows:
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= config.token_budget
        )
        assert (
            len(slots) == config.token_budget // length
            or (batch_id + 1, length) not in slots_by_batch
        )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 6),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_length_bucketed_batches_are_filled_and_decode_to_original_documents(
    spark, vocabulary
):
    rows = queries.length_bucketed_batches(spark, get_data_dir("sf0.01")).collect()
    assert_valid_batches(rows, BatchingConfig())
    tokens = group_tokens_by_document(rows, vocabulary)
    decode = vocabulary.encoding().decode
    decoded = {doc_id: decode(ids[:-1]) for doc_id, ids in tokens.items()}
    assert decoded == dict(read_sample_rows("documents", "doc_id", "text"))


def test_handles_edge_case_rows(spark, vocabulary):
    long_text = generate_text(1, 60_000)
    whitespace_text = " " * 1_200_000
    docs = create_docs_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, "a"),
            (4, "a"),
            (5, whitespace_text),
            (None, "<|endoftext|>"),
        ],
    )
    config = BatchingConfig(max_length=4096, buckets=2, token_budget=10_000)
    rows = pack_documents(with_conflicting_columns(docs), vocabulary, config).collect()
    assert_valid_batches(rows, config)
    tokens = group_tokens_by_document(rows, vocabulary)
    encoding = vocabulary.encoding()
    eot_token = vocabulary.end_of_text
    assert (
        tokens[1] == tokens[2] == [eot_token]
        and tokens[4] == [*encoding.encode_ordinary("a"), eot_token] * 2
    )
    assert tokens[3] == [*encoding.encode_ordinary(long_text), eot_token]
    assert (
        encoding.decode(tokens[5][:-1]) == whitespace_text
        and tokens[None].count(eot_token) == 1
    )
    assert pack_documents(create_docs_df(spark, []), vocabulary).isEmpty()


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="no batch"):
        BatchingConfig(max_length=100, token_budget=99)
