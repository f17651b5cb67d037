"""Batch token sequences by length, using the bucket boundaries that minimise padding."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.ordering import assign_group_row_numbers
from orderloom.llm.tokens import Vocabulary, tokenize
from orderloom.sources.scratch import save

_MIN_SALT_BUCKETS = 256
_TOKENS_PER_SALT_BUCKET = 2**24


@dataclass(frozen=True)
class BatchingConfig:
    """Batching parameters. Sequences have at most `max_length` tokens and are padded to one of at most `buckets`
    lengths. A batch holds at most `token_budget` tokens, including padding. `seed` controls batch assignment.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(f"no batch can be formed with {self}")


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` ascending boundaries that minimise the cost of padding each sequence to the next one.

    `histogram` maps a length to its positive count. If covering the first i lengths costs costs[i] tokens, adding
    a bucket up to the j-th costs costs[i] + length[j] * (count[:j] - count[:i]). Each i thus defines a line in
    length[j], and their lower envelope (the convex hull trick) solves all j in linear time, in exact integers.
    """
    lengths = sorted(histogram)
    prefix_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [
        0,
        *(
            length * count
            for length, count in zip(lengths, prefix_counts[1:], strict=True)
        ),
    ]
    backpointers = [[0] * len(costs)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        costs, starts = _add_bucket(lengths, prefix_counts, costs)
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    lengths: list[int], prefix_counts: list[int], prev_costs: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum cost of each prefix of `lengths` given one more bucket, and its last bucket's start index."""

    def evaluate_line(start: int, length: int) -> int:
        return prev_costs[start] - length * prefix_counts[start]

    def is_dominated(first: int, middle: int, last: int) -> bool:
        rise = prev_costs[middle] - prev_costs[first]
        run = prefix_counts[middle] - prefix_counts[first]
        return (prev_costs[last] - prev_costs[first]) * run <= rise * (
            prefix_counts[last] - prefix_counts[first]
        )

    envelope, costs, starts = deque([0]), [0], [0]
    for end, length in enumerate(lengths, 1):
        while len(envelope) > 1 and evaluate_line(envelope[1], length) < evaluate_line(
            envelope[0], length
        ):
            envelope.popleft()
        starts.append(envelope[0])
        costs.append(evaluate_line(envelope[0], length) + length * prefix_counts[end])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return costs, starts


def batch_sequences(
    sequences: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign a `padded_length`, `batch_id` and `slot` to each row of `sequences` (doc_id, piece, n_tokens, tokens).

    Boundaries come from the length histogram of all sequences. Batch ids and slots are consecutive from 0, a batch has
    one padded length, and only the last batch of each length may hold fewer sequences than the budget allows.
    The tokens are shuffled once, and a bucket of any size is spread over all tasks. `sequences` is scanned three
    times, twice without its tokens, so it should be materialised.
    """
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    if not all(
        length is not None and 1 <= length <= config.max_length for length in histogram
    ):
        raise ValueError(
            f"every sequence must have from 1 to {config.max_length} tokens"
        )
    boundaries = find_optimal_boundaries(histogram, config.buckets) or [
        config.max_length
    ]

    bucket_exprs, first_batch_id, prev_boundary = [], 0, 0
    for boundary in boundaries:
        batch_size = config.token_budget // boundary
        num_sequences = sum(
            count
            for length, count in histogram.items()
            if prev_boundary < length <= boundary
        )
        bucket_spec = {
            "padded_length": boundary,
            "rows": batch_size,
            "first_batch": first_batch_id,
        }
        fields = (
            F.lit(value).cast("long").alias(name) for name, value in bucket_spec.items()
        )
        bucket_exprs.append(F.when(F.col("n_tokens") <= boundary, F.struct(*fields)))
        first_batch_id, prev_boundary = (
            first_batch_id + -(-num_sequences // batch_size),
            boundary,
        )

    columns = ["doc_id", "piece", "n_tokens", "tokens"]
    numbered_df = assign_group_row_numbers(
        sequences.select(*columns, F.coalesce(*bucket_exprs).alias("bucket")),
        group=F.col("bucket.padded_length"),
        identity=[F.lit(config.seed), "doc_id", "piece", "n_tokens"],
        name="place",
        lanes=max(
            _MIN_SALT_BUCKETS,
            sum(length * count for length, count in histogram.items())
            // _TOKENS_PER_SALT_BUCKET,
        ),
    )
    return numbered_df.select(
        F.expr("bucket.first_batch + place div bucket.rows").alias("batch_id"),
        (F.col("place") % F.col("bucket.rows")).cast("int").alias("slot"),
        F.col("bucket.padded_length").cast("int").alias("padded_length"),
        *columns,
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and batch the sequences. See `tokenize` and `batch_sequences` for details.

    Nothing is truncated: a long text is split into several sequences, and a null or empty one yields only the
    end-of-text token. Duplicate rows and rows with null ids are packed like any other, an empty input produces no
    rows, and other columns are ignored.
    """
    return batch_sequences(save(tokenize(docs, vocabulary, config.max_length)), config)
