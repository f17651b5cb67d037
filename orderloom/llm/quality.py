"""Select documents that resemble a target corpus, using importance resampling.

The method follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
bag-of-n-grams models are fitted on hashed features, one for the target and one for the raw corpus. A document's
weight is the ratio of its two likelihoods, and the k documents with the largest log weight plus Gumbel noise are a
sample without replacement in proportion to those weights.

Texts are shuffled only to count duplicates. Otherwise tasks emit bucket counts, and the top k are selected by
threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import GOLDEN_GAMMA, mix64
from orderloom.llm.labels import sample_labeled_examples
from orderloom.llm.ordering import find_kth_largest, deterministic_uniform
from orderloom.llm.words import (
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    batch_texts,
    encode_utf8,
)
from orderloom.operators.bloom import apply_bloom_filter
from orderloom.sources.scratch import ScratchSpace, save

_FEATURE_BUCKETS = 2**16
_SMOOTHING = 8.0
# The probability that Gumbel noise lowers a sampling key by more than this is below 0.1%.
_NOISE_MARGIN = 2.0
# Weight of the false rejection rate (good texts dropped) relative to the false acceptance rate (bad texts kept).
_FALSE_REJECTION_COST = 10.0
# Thresholds count as tied if their costs are within this tolerance, in units of false acceptance rate.
_COST_TOLERANCE = 0.01
_BIAS_CANDIDATES = np.linspace(0, 1, 101)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw corpus probability for each feature bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of a whole text, or 0 if it is null or has no tokens."""

        @F.arrow_udf("double")
        def compute_log_weights(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([self._weigh(batch) for batch in batch_texts(texts)])
            )

        return compute_log_weights(encode_utf8(text))

    def _weigh(self, texts: list[bytes]) -> np.ndarray:
        tokens = TokenizedTexts(texts, WORDS_AND_PUNCTUATION)
        unigrams, bigrams = _hash_features(tokens, len(self.log_ratios))
        weights = np.bincount(
            tokens.owners(),
            self.log_ratios[unigrams] + self.log_ratios[bigrams],
            len(texts),
        )
        return weights.astype(np.float64)


@dataclass(frozen=True)
class ResampleResult:
    """Output of importance resampling.

    `scores` has one row per input row: doc_id, log_weight, sampling_key and a `keep` flag.
    `kept` holds the sampled input rows with all their columns, unchanged.
    """

    scores: DataFrame
    kept: DataFrame


def fit_importance_model(
    target_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = _FEATURE_BUCKETS,
    smoothing: float = _SMOOTHING,
) -> ImportanceModel:
    """Fit an importance model on the feature counts of the `text` column of both corpora.

    `smoothing` is a pseudo-count that shrinks the ratio of a rare bucket towards 1. If either corpus has no
    tokens, all weights are equal.
    """
    counts = _count_features(
        _with_unit_weights(target_df), _with_unit_weights(raw_df), num_buckets
    )
    return ImportanceModel(_compute_log_ratios(*counts, *counts.sum(axis=1), smoothing))


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> ResampleResult:
    """Sample the fraction `share` of `docs` (doc_id, text) with Gumbel top-k, rounding the row count up.

    The noise is a hash of the seed, id and text. Rows with the same id and text therefore tie, and all rows tied with
    the k-th are kept. Null ids are treated like any other id, a null or empty text has weight 1, and an empty input
    produces an empty sample. Other columns do not affect sampling, regardless of their names.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")

    def find_top_k_threshold(scores_df: DataFrame) -> float:
        k = math.ceil(round(share * scores_df.count(), 6))
        return find_kth_largest(scores_df, "sampling_key", k) if k else math.inf

    return _gumbel_sample(docs, model, seed, find_top_k_threshold)


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_examples: int = 50_000,
    seed: int = 0,
) -> ResampleResult:
    """Resample `docs`, using those labelled 1 in `labels` (doc_id, quality) as the target corpus.

    The target model is fitted on at most `max_examples` of those, and the raw model on all of `docs`. Both count
    each distinct text once, so duplicates do not lower a text's weight. Unless `share` is given, k is the number of
    rows whose sampling key reaches a threshold between held-out good and bad examples (see `_calibrate`), so it does
    not depend on the class balance of the labels. If either class has no examples, all rows are kept.
    See `resample` and `sample_labeled_examples` for edge cases.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = sample_labeled_examples(
            docs, labels, "quality", max_examples, scratch
        )
        digest_counts = docs.groupBy(_text_hash()).count()
        duplicate_digests = scratch.save(
            digest_counts.filter(F.col("count") > 1).select("digest")
        )
        target_df = examples.rows.filter(F.col("label") == 1)
        counts = _count_features(
            _with_dedup_weights(target_df, duplicate_digests),
            _with_dedup_weights(docs, duplicate_digests),
            _FEATURE_BUCKETS,
        )
        log_ratios = _compute_log_ratios(*counts, *counts.sum(axis=1), _SMOOTHING)
        if share is not None:
            return resample(docs, ImportanceModel(log_ratios), share, seed)
        bias, threshold = _calibrate(*_score_leave_one_out(examples.rows, counts))
    return _gumbel_sample(
        docs, ImportanceModel(log_ratios + bias), seed, lambda _: threshold
    )


def _gumbel_sample(
    docs: DataFrame,
    model: ImportanceModel,
    seed: int,
    threshold_fn: Callable[[DataFrame], float],
) -> ResampleResult:
    """Keep the rows whose sampling key is at least the threshold that `threshold_fn` computes from all scores."""
    log_weight = model.log_weight("text")
    noise = -F.log(-F.log(deterministic_uniform(F.lit(seed), "doc_id", "text")))
    weighted_df = docs.select(
        "doc_id", log_weight.alias("log_weight"), noise.alias("noise")
    )
    scores_df = save(
        weighted_df.select(
            "doc_id",
            "log_weight",
            (F.col("log_weight") + F.col("noise")).alias("sampling_key"),
        )
    )
    threshold = threshold_fn(scores_df)
    # Recomputing the weights is cheaper than a shuffle join of texts to scores, and needs no unique join key.
    return ResampleResult(
        scores=scores_df.withColumn("keep", F.col("sampling_key") >= threshold),
        kept=docs.filter(log_weight + noise >= threshold),
    )


def _text_hash() -> Column:
    return F.xxhash64(encode_utf8("text")).alias("digest")


def _with_unit_weights(corpus: DataFrame) -> DataFrame:
    return corpus.select("text", F.lit(1).cast("long").alias("times"))


def _with_dedup_weights(corpus: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Return (text, times) weights that sum to 1 per distinct text, adding a negative row to cancel out duplicates.

    Only texts that pass a Bloom filter on `duplicate_digests` are shuffled.
    """
    text_counts = (
        apply_bloom_filter(
            corpus.select("text", _text_hash()), duplicate_digests, "digest"
        )
        .groupBy("text")
        .count()
    )
    corrections = text_counts.filter(F.col("count") > 1).select(
        "text", (1 - F.col("count")).alias("times")
    )
    return _with_unit_weights(corpus).union(corrections)


def _count_features(
    target_df: DataFrame, raw_df: DataFrame, num_buckets: int
) -> np.ndarray:
    """Return the weighted count of each feature bucket in both corpora (text, times)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets)
        for tokens, batch in _tokenize_batches(batches):
            token_weights = np.repeat(
                batch["times"].to_numpy().astype(np.float64), tokens.counts
            )
            for features in _hash_features(tokens, num_buckets):
                counts += np.bincount(features, token_weights, num_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets].astype(np.int64),
            }
        )

    def count_corpus(corpus: DataFrame, corpus_id: int) -> DataFrame:
        partial_counts = corpus.select(encode_utf8("text"), "times").mapInArrow(
            count_partition, "bucket long, count long"
        )
        return partial_counts.withColumn("corpus", F.lit(corpus_id))

    totals = (
        count_corpus(target_df, 0)
        .union(count_corpus(raw_df, 1))
        .groupBy("corpus", "bucket")
        .sum("count")
        .toArrow()
    )
    corpus_ids, bucket_ids, bucket_totals = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros((2, num_buckets))
    counts[corpus_ids, bucket_ids] = bucket_totals
    return counts


def _compute_log_ratios(
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    target_total: np.ndarray | float,
    raw_total: float,
    smoothing: float,
) -> np.ndarray:
    expected_counts = raw_counts * (target_total / max(raw_total, 1))
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def _score_leave_one_out(examples: DataFrame, counts: np.ndarray) -> list[np.ndarray]:
    """Return the positive-label flag, log weight and feature count of each distinct text in `examples`.

    A positive text's own features are first subtracted from the target counts, so it is scored as if unlabelled.
    A text with both labels counts as positive.
    """
    (target_counts, raw_counts), (target_total, raw_total), num_buckets = (
        counts,
        counts.sum(axis=1),
        counts.shape[1],
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, batch in _tokenize_batches(batches):
            flat_indices, frequencies = np.unique(
                tokens.owners() * num_buckets + _hash_features(tokens, num_buckets),
                return_counts=True,
            )
            text_ids, bucket_ids = np.divmod(flat_indices, num_buckets)
            num_features = 2 * tokens.counts
            is_positive = batch["label"].to_numpy()[text_ids]
            loo_counts = target_counts[bucket_ids] - is_positive * frequencies
            loo_total = target_total - is_positive * num_features[text_ids]
            log_ratios = _compute_log_ratios(
                loo_counts, raw_counts[bucket_ids], loo_total, raw_total, _SMOOTHING
            )
            weights = np.bincount(
                text_ids, frequencies * log_ratios, len(num_features)
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "label": batch["label"],
                    "weight": weights,
                    "size": num_features,
                }
            )

    texts_df = examples.select(encode_utf8("text"), _text_hash(), "label")
    scored_df = texts_df.mapInArrow(
        score_partition, "digest long, label int, weight double, size long"
    )
    deduped_df = scored_df.groupBy("digest").agg(
        F.max(F.struct("label", "weight", "size")).alias("example")
    )
    labels, weights, num_features = (
        column.to_numpy() for column in deduped_df.select("example.*").toArrow().columns
    )
    return [labels == 1, weights, num_features]


def _calibrate(
    is_positive: np.ndarray, weights: np.ndarray, num_features: np.ndarray
) -> tuple[float, float]:
    """Return a bias to add to every bucket's log ratio, and the sampling key threshold that then separates the classes.

    A clean text is slightly penalised for each n-gram missing from the target, so without a bias a long one can score
    below a short low-quality text. Of the biases that separate the classes about equally well, the median is used.
    """
    if is_positive.all() or not is_positive.any():
        return 0.0, -math.inf
    biased_scores = (weights + bias * num_features for bias in _BIAS_CANDIDATES)
    costs, thresholds = np.array(
        [
            _find_min_cost_threshold(scores[is_positive], scores[~is_positive])
            for scores in biased_scores
        ]
    ).T
    best_indices = np.flatnonzero(costs <= costs.min() + _COST_TOLERANCE)
    median_index = best_indices[len(best_indices) // 2]
    return float(_BIAS_CANDIDATES[median_index]), float(thresholds[median_index])


def _find_min_cost_threshold(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Return the cost and value of the best threshold between two sets of log weights, midway between adjacent values.

    Errors are measured as per-class rates, so class imbalance has no effect. A neutral text (log weight 0) stays
    above the threshold, unless dropping such texts lowers the cost.
    """
    positives = np.sort(positives) - _NOISE_MARGIN
    negatives = np.sort(negatives)
    cutoffs = np.unique(np.concatenate([positives, negatives, [-_NOISE_MARGIN]]))
    costs = (
        _FALSE_REJECTION_COST * np.searchsorted(positives, cutoffs) / len(positives)
        + 1
        - np.searchsorted(negatives, cutoffs) / len(negatives)
    )
    best_index = costs.argmin()
    return costs[best_index], (
        (cutoffs[best_index - 1] + cutoffs[best_index]) / 2 if best_index else -math.inf
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenizedTexts, pa.RecordBatch]]:
    """Split each record batch into slices and yield (tokens of the first column, slice) pairs."""
    for batch in batches:
        offset = 0
        for texts in batch_texts(batch.column(0)):
            yield TokenizedTexts(texts, WORDS_AND_PUNCTUATION), batch.slice(
                offset, len(texts)
            )
            offset += len(texts)


def _hash_features(
    tokens: TokenizedTexts, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram bucket, and the bucket of its bigram with the previous token or start of text.

    A token that repeats the previous one is replaced by a shared sentinel. Repetitive text then shows up in a single
    bucket, instead of being diluted among the rare bigrams of a large corpus.
    """
    text_starts = tokens.bounds[:-1][tokens.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    def to_bucket(values: np.ndarray) -> np.ndarray:
        return (
            ((values >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
        ).view(np.int64)

    hashes = tokens.hashes()
    hashes[hashes == lag(hashes)] = GOLDEN_GAMMA
    return to_bucket(hashes), to_bucket(mix64(lag(hashes) * GOLDEN_GAMMA + hashes))
