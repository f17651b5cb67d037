"""Detect toxic passages by finding the maximal-scoring segments of a text.

Each word is scored by its log-odds of occurring in toxic versus clean text, under an informative Dirichlet prior
(Monroe et al., "Fightin' Words", 2008). One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean
text their scores follow an extreme-value distribution (Karlin and Altschul, 1990), which gives each segment an
E-value: the expected number of segments scoring at least as high in a clean text of the same length. As a result, a
short insult is not diluted by a long document, and a document is not flagged just for being long.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.arrays import GOLDEN_GAMMA, mix64
from orderloom.llm.labels import sample_labeled_examples
from orderloom.llm.words import TokenizedTexts, batch_texts, encode_utf8
from orderloom.operators.merge import matching
from orderloom.sources.scratch import ScratchSpace

THRESHOLD = 0.3

# Index each word both in full and by its five-byte prefix, so that unseen inflections inherit their stem's score.
_STEM_PREFIX_BYTES = (None, 5)
# Cap on the distinct word forms counted per stem in one example, so that long texts cannot dominate.
_COUNTED_FORMS = 4
_NUM_FOLDS = 4
_DEDUP_PASSES = 2
_SHINGLE_WORDS = 5

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_SCORE_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)
_VALIDATION_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "scores": pa.list_(pa.float64())}
)

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    max_examples: maximum number of labeled training documents per class.
    max_terms: maximum lexicon size.
    prior: Dirichlet pseudo-count per term, split between the classes in proportion to their sizes.
    min_log_odds, min_support: minimum log-odds and log-likelihood ratio (against equal frequency in both classes)
        for a term to get its own score. All other terms share a single negative score.
    max_e_value: maximum E-value for a segment to count as a significant passage.
    """

    max_examples: int = 20_000
    max_terms: int = 100_000
    prior: float = 1.0
    min_log_odds: float = 1.5
    min_support: float = 5.0
    max_e_value: float = 0.01


def find_maximal_segments(
    positions: list[int], scores: list[float], neutral_score: float
) -> list[Segment]:
    """Return all maximal-scoring segments of a sequence as (start, exclusive end, score), in linear time.

    The sequence has positive `scores` at the ascending `positions` and the negative `neutral_score` everywhere else.
    """
    # Each entry: start, end, cumulative score at each, and the index of the last earlier entry with a lower start total.
    candidates: list[tuple[int, int, float, float, int]] = []
    positive_total = 0.0
    for i, (position, score) in enumerate(zip(positions, scores, strict=True)):
        start, start_total = position, positive_total + neutral_score * (position - i)
        end_total = start_total + score
        positive_total += score
        predecessor = len(candidates) - 1
        while True:
            while predecessor >= 0 and candidates[predecessor][2] >= start_total:
                predecessor = candidates[predecessor][4]
            if predecessor < 0 or candidates[predecessor][3] >= end_total:
                break
            start, _, start_total, _, next_predecessor = candidates[predecessor]
            del candidates[predecessor:]
            predecessor = next_predecessor
        candidates.append((start, position + 1, start_total, end_total, predecessor))
    return [
        (start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the toxic `terms`, their `log_odds`, and the `neutral` log-odds assigned to all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    neutral: float

    def segments(self, words: TokenizedTexts) -> list[list[Segment]]:
        """Return the maximal segments of each text. Each word takes the highest score among its terms."""
        lexicon_terms = pa.array(self.terms)
        scores_by_term = np.append(self.log_odds, 0.0)
        term_indices = (
            pc.index_in(terms, lexicon_terms).fill_null(-1).to_numpy()
            for terms in _hash_terms(words)
        )
        scores = np.maximum.reduce(
            [scores_by_term[indices] for indices in term_indices]
        )
        match_positions = np.flatnonzero(scores)
        positions_by_text = np.split(
            match_positions, np.searchsorted(match_positions, words.bounds[1:-1])
        )
        return [
            (
                find_maximal_segments(
                    (positions - offset).tolist(),
                    scores[positions].tolist(),
                    self.neutral,
                )
                if len(positions)
                else []
            )
            for positions, offset in zip(
                positions_by_text, words.bounds[:-1], strict=True
            )
        ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution: a clean n-word text averages `rate * n * exp(-decay * s)` segments scoring at least s."""

    rate: float
    decay: float
    max_e_value: float

    def log_e_value(self, score: float, n_words: int) -> float:
        return math.log(self.rate * n_words) - self.decay * score

    def is_significant(self, score: float, n_words: int) -> bool:
        return self.log_e_value(score, n_words) <= math.log(self.max_e_value)

    def evidence(self, scores: list[float], n_words: int) -> float:
        """Sum the surprisal (-log p) of a text's significant segments, falling back to its top-scoring segment."""
        selected_scores = [
            score for score in scores if self.is_significant(score, n_words)
        ] or sorted(scores)[-1:]
        log_e_values = [self.log_e_value(score, n_words) for score in selected_scores]
        return math.fsum(
            -log_e if log_e < -30 else -math.log(-math.expm1(-math.exp(log_e)))
            for log_e in log_e_values
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration of evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def verdict(self, text: Column | str) -> Column:
        """Score the full text and return a struct of `score`, `evidence` and `passages`. See `score_toxicity`."""

        @F.arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    row
                    for batch in batch_texts(texts)
                    for row in self._judge(TokenizedTexts(batch))
                ],
                _SCORE_RESULT_TYPE,
            )

        return score_texts(encode_utf8(text))

    def _judge(self, words: TokenizedTexts) -> list[tuple]:
        results = []
        for text_index, (segments, n_words) in enumerate(
            zip(self.lexicon.segments(words), words.counts, strict=True)
        ):
            evidence = self.law.evidence([score for _, _, score in segments], n_words)
            significant = [
                segment
                for segment in segments
                if self.law.is_significant(segment[2], n_words)
            ]
            spans = (
                words.character_spans(
                    text_index, [segment[:2] for segment in significant]
                )
                if significant
                else []
            )
            passages = [
                (start, end, score, math.exp(self.law.log_e_value(score, n_words)))
                for (start, end), (_, _, score) in zip(spans, significant, strict=True)
            ]
            results.append(
                (
                    _sigmoid(self.intercept + self.slope * math.log1p(evidence)),
                    evidence,
                    passages,
                )
            )
        return results


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the rows of `docs` (doc_id, text) labeled 0 or 1 in `labels` (doc_id, toxic).

    Examples are approximately deduplicated and each word is counted once per document, so repetition alone cannot
    make a term toxic. Stems are weighted by their distinct word forms per document, so they can be learned from a few
    examples, though never from just one. The null distribution and calibration curve are fitted on out-of-fold
    scores. If either class has no examples, the lexicon is empty and no text is classified as toxic. See
    `sample_labeled_examples` for label edge cases.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled = sample_labeled_examples(
            docs, labels, "toxic", config.max_examples, scratch
        ).rows
        examples = _deduplicate_examples(sampled, scratch).withColumn(
            "fold", F.pmod("text_hash", F.lit(_NUM_FOLDS))
        )
        terms, counts, totals = _count_terms(examples, config.max_terms, scratch)
        all_counts = counts.sum(axis=0)
        all_totals = totals.sum(axis=0)
        fold_lexicons = [
            _build_lexicon(
                terms, all_counts - counts[fold], all_totals - totals[fold], config
            )
            for fold in range(_NUM_FOLDS)
        ]
        cv_results = _score_out_of_fold(examples, fold_lexicons)
    null_distribution = _fit_null_distribution(
        [(n_words, scores) for label, n_words, scores in cv_results if not label],
        config,
    )
    evidence = np.array(
        [
            null_distribution.evidence(scores, n_words)
            for _, n_words, scores in cv_results
        ]
    )
    calibration = _fit_calibration_curve(
        np.log1p(evidence), np.array([label for label, _, _ in cv_results])
    )
    return ToxicityModel(
        _build_lexicon(terms, all_counts, all_totals, config),
        null_distribution,
        *calibration,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, `score`, `evidence` and `passages` for each row of `docs`, without a shuffle.

    The score is the probability that the text is toxic. Passages list all significant segments in order, each with
    its zero-based, half-open span in code points, its log-odds and its E-value. Texts are never truncated. A null or
    empty text gets zero evidence and the lowest score. Duplicate rows and null ids are scored normally, empty input
    returns no rows, and other columns are ignored.
    """
    return docs.select("doc_id", model.verdict("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that `score_toxicity` scores below `threshold`, with all columns unchanged."""
    return docs.where(model.verdict("text")["score"] < threshold)


def _hash_terms(words: TokenizedTexts) -> list[np.ndarray]:
    return [
        (words.hashes(prefix_bytes) + np.uint64(salt)).view(np.int64)
        for salt, prefix_bytes in enumerate(_STEM_PREFIX_BYTES)
    ]


def _sigmoid(value: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0.0, -value))


def _deduplicate_examples(examples: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep one example per label and MinHash value, in one pass per hash function. The text is not shuffled."""

    @F.arrow_udf("array<long>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        salts = np.arange(_DEDUP_PASSES, dtype=np.uint64)[:, None]
        rows = []
        weights = np.cumprod(np.full(_SHINGLE_WORDS, GOLDEN_GAMMA))
        for words in map(TokenizedTexts, batch_texts(texts)):
            for hashes in np.split(words.hashes(), words.bounds[1:-1]):
                shingles = np.convolve(
                    np.append(hashes, GOLDEN_GAMMA), weights, "valid"
                )
                rows.append(mix64(shingles + salts).min(axis=1).view(np.int64))
        return pa.array(rows, pa.list_(pa.int64()))

    dedup_columns = {
        "smallest": compute_minhashes(encode_utf8("text")),
        "number": F.monotonically_increasing_id(),
    }
    hashed = scratch.save(
        examples.withColumns({"text_hash": F.xxhash64("text"), **dedup_columns})
    )
    deduplicated = hashed
    for hash_index in range(_DEDUP_PASSES):
        first_row = F.min(F.struct("text_hash", *dedup_columns)).alias("first")
        deduplicated = (
            deduplicated.groupBy("label", F.col("smallest")[hash_index])
            .agg(first_row)
            .select("label", "first.*")
        )
    return matching(hashed, scratch.save(deduplicated.select("number")))


def _count_terms(
    examples: DataFrame, max_terms: int, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate toxic terms, their counts by [fold, label, term], and totals over all terms by [fold, label]."""

    @F.arrow_udf("array<struct<term: long, forms: long>>")
    def count_term_forms(texts: pa.Array) -> pa.Array:
        counts_by_text = []
        for words in map(TokenizedTexts, batch_texts(texts)):
            for terms in np.split(
                np.stack(_hash_terms(words), axis=1), words.bounds[1:-1]
            ):
                _, distinct_word_indices = np.unique(terms[:, 0], return_index=True)
                counts_by_text.append(
                    np.unique(terms[distinct_word_indices], return_counts=True)
                )
        entries = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*counts_by_text, strict=True))),
            ["term", "forms"],
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(len(terms) for terms, _ in counts_by_text)]), entries
        )

    count_columns = [
        f"fold{fold}_label{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
    ]
    column_index = F.col("fold") * 2 + F.col("label")
    weight = F.least("forms", F.lit(_COUNTED_FORMS))
    sums = (
        F.sum(F.when(column_index == i, weight).otherwise(0)).alias(name)
        for i, name in enumerate(count_columns)
    )
    counts = scratch.save(
        examples.select(
            "fold", "label", F.inline_outer(count_term_forms(encode_utf8("text")))
        )
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.sum("label").alias("toxic_examples"), *sums)
    )
    totals = np.array(
        [total or 0 for total in counts.agg(*map(F.sum, count_columns)).first()]
    ).reshape(_NUM_FOLDS, 2)
    clean_total, toxic_total = totals.sum(axis=0).astype(float).tolist()
    clean_count, toxic_count = (
        sum(map(F.col, count_columns[label::2])) for label in (0, 1)
    )
    candidates = counts.where(
        (F.col("toxic_examples") > 1)
        & (toxic_count * clean_total > 2 * clean_count * toxic_total)
    )
    top_terms = (
        candidates.orderBy(toxic_count.desc(), "term").limit(max_terms).toArrow()
    )
    term_counts = np.array(
        [top_terms[name].to_numpy() for name in count_columns]
    ).reshape(_NUM_FOLDS, 2, len(top_terms))
    return top_terms["term"].to_numpy(), term_counts, totals


def _build_lexicon(
    terms: np.ndarray, counts: np.ndarray, totals: np.ndarray, config: TrainingConfig
) -> Lexicon:
    if not totals.all():
        return Lexicon(terms[:0], np.zeros(0), 0.0)
    class_proportions = (totals / totals.sum())[:, None]

    def compute_log_odds(counts_by_label: np.ndarray) -> np.ndarray:
        log_clean, log_toxic = np.log(
            counts_by_label / class_proportions + config.prior
        )
        return log_toxic - log_clean

    expected = np.maximum(counts.sum(axis=0), 1) * class_proportions
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    selected = (compute_log_odds(counts) >= config.min_log_odds) & (
        log_likelihood_ratio >= config.min_support
    )
    neutral_counts = totals[:, None] - counts[:, selected].sum(axis=1, keepdims=True)
    return Lexicon(
        terms[selected],
        compute_log_odds(counts[:, selected]),
        compute_log_odds(neutral_counts).item(),
    )


def _score_out_of_fold(
    examples: DataFrame, lexicons: list[Lexicon]
) -> list[tuple[int, int, list[float]]]:
    """Collect each example's label, word count and segment scores, using the lexicon trained without its fold."""

    @F.arrow_udf(from_arrow_type(_VALIDATION_RESULT_TYPE))
    def score_held_out(texts: pa.Array, folds: pa.Array) -> pa.Array:
        rows = []
        for fold, lexicon in enumerate(lexicons):
            for words in map(
                TokenizedTexts, batch_texts(texts.filter(pc.equal(folds, fold)))
            ):
                scores = (
                    [score for _, _, score in segments]
                    for segments in lexicon.segments(words)
                )
                rows += zip(words.counts.tolist(), scores, strict=True)
        return pa.array(rows, _VALIDATION_RESULT_TYPE).take(
            np.argsort(np.argsort(folds.to_numpy(), kind="stable"))
        )

    return (
        examples.select(
            "label", score_held_out(encode_utf8("text"), "fold").alias("trial")
        )
        .select("label", "trial.*")
        .collect()
    )


def _fit_null_distribution(
    clean_examples: list[tuple[int, list[float]]], config: TrainingConfig
) -> ExtremeValueDistribution:
    """Fit a Poisson rate with an exponential tail. One pseudo-observation supplies the theoretical decay of 1."""
    excess = [
        1.0,
        *(
            score - config.min_log_odds
            for _, scores in clean_examples
            for score in scores
        ),
    ]
    decay = len(excess) / math.fsum(excess)
    segments_per_word = len(excess) / (
        1 + sum(n_words for n_words, _ in clean_examples)
    )
    return ExtremeValueDistribution(
        segments_per_word * math.exp(decay * config.min_log_odds),
        decay,
        config.max_e_value,
    )


def _fit_calibration_curve(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with damped Newton steps. A weak prior puts even odds at a p-value of about 1/500."""
    prior, precision = np.array([-6.0, 3.0]), 0.25
    order = np.lexsort((labels, values))
    design_matrix = np.stack([np.ones(len(values)), values[order]])
    labels = labels[order]
    weights = prior.copy()
    for _ in range(100):
        predicted = _sigmoid(weights @ design_matrix)
        gradient = design_matrix @ (predicted - labels) + precision * (weights - prior)
        hessian = (
            design_matrix * (predicted * (1 - predicted))
        ) @ design_matrix.T + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.linalg.norm(step))
    return tuple(weights.tolist()) if values.any() else tuple(prior.tolist())
