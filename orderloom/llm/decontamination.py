"""Detect and remove benchmark contamination in training documents.

Benchmark items are normalised to lower-case words and compiled into a single suffix automaton. Each task streams
its documents through it, so the corpus is read once and not shuffled, regardless of how often a passage repeats.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.suffix_automaton import SuffixAutomaton
from orderloom.llm.words import TokenizedTexts, batch_texts, encode_utf8
from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import save

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "first_byte": pa.int32(),
        "end_byte": pa.int32(),
    }
)
_FINDING_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds at which overlap with a benchmark counts as contamination.

    A word sequence shared by a document and an item is a match if it is at least `match_words` long or covers at
    least `item_coverage` of the item. At most about `automaton_bytes` of benchmark text are collected and sent to
    tasks at a time; a larger benchmark is sharded and takes one corpus scan per shard, with the same result.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if self.match_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(f"limits that every text would exceed: {self}")

    def window(self, item_word_count: int) -> int:
        """Return the minimum number of consecutive words needed to match an item of the given length."""
        return min(self.match_words, math.ceil(self.item_coverage * item_word_count))


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Compare each row of `docs_df` (doc_id, text) against all items in `benchmark_df` (item_id, text).

    Returns doc_id, `n_words`, `n_hit` (number of matched words), `longest_match` (word count of the longest match
    within a single item), `item_ids` (sorted, as strings) and `spans`. Spans are the merged matches as zero-based,
    half-open ranges in words, code points and bytes. Matching ignores A-Z case, ASCII punctuation and whitespace.

    Text is never truncated, and a null text has no words. Every input row gets a result, including duplicate rows
    and null ids. Items that share an id count as one, and an item without an id produces matches but is not
    listed. An empty benchmark matches nothing. Extra columns are ignored.
    """
    return _with_findings(
        docs_df.select("doc_id", "text"), benchmark_df, thresholds
    ).select("doc_id", "finding.*")


def remove_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    max_match_ratio: float = 0.5,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from the text of each row in `docs_df`.

    A document is dropped if more than `max_match_ratio` of its words match, or if removing the spans creates a new
    match. Documents without matches (including null and empty ones) and all other columns are left unchanged.
    """
    packed_df = docs_df.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "doc_id", "text"
    )
    is_contaminated = F.col("finding.n_hit") > 0
    stripped_df = _with_findings(packed_df, benchmark_df, thresholds).select(
        "row",
        "doc_id",
        F.when(~is_contaminated, F.col("text")).alias("untouched"),
        F.when(
            is_contaminated, _remove_spans(F.col("text"), F.col("finding.spans"))
        ).alias("text"),
        (F.col("finding.n_hit") <= max_match_ratio * F.col("finding.n_words")).alias(
            "mostly_clean"
        ),
    )
    clean_df = _with_findings(stripped_df, benchmark_df, thresholds).where(
        F.col("mostly_clean") & ~is_contaminated
    )
    return clean_df.select(
        F.col("row").withField("text", F.coalesce("text", "untouched")).alias("row")
    ).select("row.*")


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` by byte offset, since code point offsets would rescan the text from the start for each span."""

    def remove_byte_ranges(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end_byte"], 0)
        ends = F.array_append(spans["first_byte"], F.length(text_bytes))
        clean_segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(clean_segments, "")

    # Bind the bytes to a lambda variable so that all spans share a single copy.
    return F.transform(F.array(text.cast("binary")), remove_byte_ranges)[0]


def _with_findings(
    df: DataFrame, benchmark_df: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Add a `finding` struct column with the benchmark matches in each row's `text`."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length("text") + F.octet_length(encode_utf8("item_id")) + 1)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / thresholds.automaton_bytes)

    def scan_shard(shard: int, prior_findings: Column) -> Column:
        shard_items = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        return _BenchmarkMatcher(
            [item.item_id for item in shard_items],
            [bytes(item.text) for item in shard_items],
            thresholds,
        ).scan(prior_findings)

    null_findings = F.lit(None).cast(from_arrow_type(pa.list_(_FINDING_TYPE)))
    if n_shards == 1:
        return df.withColumn("finding", scan_shard(0, null_findings))

    # Persist only the matches from the other shards, keyed by text digest, and merge them in the final scan (shard 0).
    keyed_df = df.withColumn("digest", F.sha2(encode_utf8("text"), 256))
    match_dfs = [
        save(
            keyed_df.select("digest", scan_shard(shard, null_findings).alias("hit"))
            .where(F.col("hit.n_hit") > 0)
            .distinct()
        )
        for shard in range(1, n_shards)
    ]
    prior_findings_df = save(
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(F.collect_list("hit").alias("earlier"))
    )
    joined_df = salted_join(keyed_df, prior_findings_df, ["digest"], spread_by="doc_id")
    return joined_df.select(
        *df.columns, scan_shard(0, F.col("earlier")).alias("finding")
    )


class _MatchAccumulator:
    """Accumulates the matches found in a single text."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, int]] = []
        self.item_ids: set[str] = set()
        self.windows: set[int] = set()
        self.longest = 0

    def merged_spans(self) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        return merged


class _BenchmarkMatcher:
    """A suffix automaton over benchmark items, indexing the n-gram windows that end in each state and their item ids."""

    def __init__(
        self,
        item_ids: list[str | None],
        texts: list[bytes],
        thresholds: ContaminationThresholds,
    ):
        words = TokenizedTexts(texts)
        encoded = words.to_arrow().dictionary_encode()
        token_ids = encoded.indices.to_pylist()
        bounds = words.bounds
        items = [
            (item_id, token_ids[bounds[i] : bounds[i + 1]])
            for i, item_id in enumerate(item_ids)
            if words.counts[i]
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = automaton = SuffixAutomaton(sequence for _, sequence in items)

        item_ids_by_window = defaultdict(set)
        for item_id, sequence in items:
            width = thresholds.window(len(sequence))
            for state in automaton.window_states(sequence, width):
                item_ids_by_window[state, width].add(item_id)
        self._owners = [item_ids - {None} for item_ids in item_ids_by_window.values()]
        self._narrowest = min((width for _, width in item_ids_by_window), default=1)
        self._windows: list[tuple[tuple[int, int], ...]] = [()] * len(automaton.length)
        for window_id, (state, width) in enumerate(item_ids_by_window):
            self._windows[state] += ((window_id, width),)
        for state in sorted(
            range(1, len(automaton.length)), key=automaton.length.__getitem__
        ):
            self._windows[state] += self._windows[automaton.link[state]]

    def scan(self, prior_findings: Column) -> Column:
        """Scan the `text` column and merge the result with the list of `prior_findings` for the same text."""

        @F.arrow_udf(from_arrow_type(_FINDING_TYPE))
        def scan_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
            findings_iter = iter(findings.to_pylist())
            return pa.array(
                [
                    row
                    for batch in batch_texts(texts)
                    for row in self._findings(TokenizedTexts(batch), findings_iter)
                ],
                _FINDING_TYPE,
            )

        # Mark the UDF nondeterministic so Spark does not run it twice: once for a filter and again for the projection.
        return scan_texts.asNondeterministic()(encode_utf8("text"), prior_findings)

    def _findings(
        self, words: TokenizedTexts, prior_findings: Iterator[list[dict] | None]
    ) -> Iterator[tuple]:
        matches_by_text = self._stream(words)
        for text_index, n_words in enumerate(words.counts.tolist()):
            matches = matches_by_text[text_index]
            for finding in next(prior_findings) or ():
                matches.spans += [
                    (span["first_word"], span["end_word"]) for span in finding["spans"]
                ]
                matches.item_ids.update(finding["item_ids"])
                matches.longest = max(matches.longest, finding["longest_match"])
            spans = word_spans = matches.merged_spans()
            if word_spans:
                spans_by_unit = [
                    word_spans,
                    words.character_spans(text_index, word_spans),
                    words.byte_spans(text_index, word_spans),
                ]
                spans = list(map(tuple, np.hstack(spans_by_unit).tolist()))
            item_ids = sorted(
                matches.item_ids.union(
                    *(self._owners[window_id] for window_id in matches.windows)
                )
            )
            yield n_words, sum(
                end - start for start, end in word_spans
            ), matches.longest, item_ids, spans

    def _stream(self, words: TokenizedTexts) -> defaultdict[int, _MatchAccumulator]:
        matches_by_text = defaultdict(_MatchAccumulator)
        for text_index, offset, token_ids in self._known_runs(words):
            for end, (state, match_length) in enumerate(
                self._automaton.stream(token_ids), offset + 1
            ):
                for window_id, width in self._windows[state]:
                    if width <= match_length:
                        matches = matches_by_text[text_index]
                        matches.spans.append((end - width, end))
                        matches.windows.add(window_id)
                        matches.longest = max(matches.longest, match_length)
        return matches_by_text

    def _known_runs(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, token ids) for each run of in-vocabulary words long enough to contain a window.

        An out-of-vocabulary word resets the automaton to its initial state, so nothing between these runs can match.
        """
        token_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        masked_text_indices = np.where(token_ids >= 0, words.owners(), -1)
        boundaries = np.flatnonzero(np.diff(masked_text_indices, prepend=-1, append=-1))
        starts, ends = boundaries[:-1], boundaries[1:]
        is_candidate = (masked_text_indices[starts] >= 0) & (
            ends - starts >= self._narrowest
        )
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist(), strict=True
        ):
            text_index = int(masked_text_indices[start])
            yield text_index, start - int(words.bounds[text_index]), token_ids[
                start:end
            ].tolist()
