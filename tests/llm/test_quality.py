import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.quality import (
    ImportanceModel,
    fit_importance_model,
    resample,
    resample_by_quality,
)
from tests.llm.corpus import (
    create_docs_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def extract_features(text: str) -> list:
    words = text.split()
    tokens = [
        "ditto" if n and word == words[n - 1] else word for n, word in enumerate(words)
    ]
    return tokens + list(zip([None, *tokens], tokens, strict=False))


def read_sample_tables(spark, scale: str) -> list:
    return [
        queries.read_table(spark, get_data_dir(scale), name)
        for name in ("documents", "labels")
    ]


def test_log_weights_match_reference_log_likelihood_ratio(spark):
    target = ["a b c", "a b ."]
    raw = ["a b c", "a b .", "x x x !!", "c a", ""]
    model = fit_importance_model(
        *(create_docs_df(spark, list(enumerate(texts))) for texts in (target, raw)),
        2**20,
        0.5,
    )
    target_counts, raw_counts = (
        Counter(feature for text in texts for feature in extract_features(text))
        for texts in (target, raw)
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((target_counts[f] + 0.5) / (raw_counts[f] * scale + 0.5))
            for f in extract_features(text)
        )
        for text in raw
    ]
    weights = collect_sorted_rows(
        create_docs_df(spark, list(enumerate(raw))).select(
            "doc_id", model.log_weight("text")
        )
    )
    assert [weight for _, weight in weights] == pytest.approx(expected)


def test_small_sample_selects_documents_in_proportion_to_weight(spark):
    raw_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    target_df = raw_df.filter(F.col("doc_id") % 6 != 1).filter(F.col("doc_id") % 6 != 3)
    counts = dict(
        collect_sorted_rows(
            resample(raw_df, fit_importance_model(target_df, raw_df), 0.025)
            .kept.groupBy("text")
            .count()
        )
    )
    # Both features of "a" are three times as likely in the target as those of "b", so the odds are nine to one.
    assert counts["a"] + counts["b"] == 1000 and 870 < counts["a"] < 930


def test_resampling_separates_held_out_documents_by_quality(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sample = resample_by_quality(docs, labels.filter(F.col("doc_id") % 2 == 0))
    held_out_df = sample.scores.join(labels.filter(F.col("doc_id") % 2 == 1), "doc_id")
    retention_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int")))
        )
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.02
    assert collect_sorted_rows(sample.kept, "doc_id") == collect_sorted_rows(
        sample.scores.filter("keep"), "doc_id"
    )
    assert "Exchange" not in get_physical_plan(sample.kept)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_small_table_retains_held_out_high_quality_documents(spark, scale):
    docs, labels = read_sample_tables(spark, scale)
    scores = resample_by_quality(docs, labels.filter("doc_id % 5 != 0")).scores
    confusion_matrix = Counter(
        collect_sorted_rows(
            scores.join(labels.filter("doc_id % 5 = 0"), "doc_id"), "quality", "keep"
        )
    )
    assert confusion_matrix[1, True] and not confusion_matrix[1, False]
    assert confusion_matrix[0, False] and confusion_matrix[0, True] <= 1


def test_unlabeled_clean_duplicates_are_retained_without_changing_weights(spark):
    docs, labels = read_sample_tables(spark, "sf0.01")
    docs, train_labels = docs.select("doc_id", "text"), labels.filter("doc_id % 5 != 0")
    clean = (
        docs.join(labels.filter("doc_id % 5 = 0 and quality = 1"), "doc_id")
        .orderBy("doc_id")
        .take(5)
    )
    duplicates = create_docs_df(
        spark, list(enumerate([row.text for row in clean] * 50, 10**9))
    )
    baseline_scores, scores_with_duplicates = (
        resample_by_quality(df, train_labels).scores
        for df in (docs, docs.union(duplicates))
    )
    assert scores_with_duplicates.filter("doc_id >= 1e9 and keep").count() == 250
    assert collect_sorted_rows(
        scores_with_duplicates.filter("doc_id < 1e9")
    ) == collect_sorted_rows(baseline_scores)


def test_overrepresented_low_quality_labels_do_not_drop_clean_documents(spark):
    # The low-quality text is synthetic.
    clean = [(n, generate_text(n, 120)) for n in range(300)]
    low_quality = [
        (n, " ### ".join(generate_text(min(n, 340), 120).split()))
        for n in range(300, 600)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, 1) for n, _ in clean[:60]] + [(n, 0) for n, _ in low_quality],
    )
    assert (
        collect_sorted_rows(
            resample_by_quality(create_docs_df(spark, clean + low_quality), labels).kept
        )
        == clean
    )


def test_quality_sample_query_retains_only_top_sampling_keys(spark):
    rows = collect_sorted_rows(
        queries.quality_sample(spark, get_data_dir("sf0.01")), "sampling_key", "keep"
    )
    assert len(rows) == len(read_sample_rows("documents", "doc_id"))
    assert (
        [keep for _, keep in rows] == sorted(keep for _, keep in rows)
        and not rows[0][1]
        and rows[-1][1]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(0, 50)),
        (3, generate_text(1, 200_000)),
        (4, generate_text(2, 50)),
        (4, generate_text(2, 50)),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, [*rows, (5, "### " * 2000)]))
    sample = resample_by_quality(
        docs, create_df(spark, LABELS_SCHEMA, [(3, 1), (5, 0)]), share=6 / 7
    )
    assert (
        sample.kept.collect() == docs.filter(~F.col("doc_id").eqNullSafe(5)).collect()
    )
    assert collect_sorted_rows(sample.scores, "doc_id", "log_weight")[:2] == [
        (1, 0.0),
        (2, 0.0),
    ]


def test_retains_all_rows_tied_at_cutoff(spark):
    docs = create_docs_df(spark, [(1, "a")] * 4)
    uniform_model = ImportanceModel(np.zeros(8))
    assert resample(docs, uniform_model, 0.25).kept.count() == 4
    assert resample(docs, uniform_model, 0).kept.isEmpty()


def test_retains_all_rows_without_labels_and_handles_empty_input(spark):
    empty_labels = create_df(spark, LABELS_SCHEMA, [])
    assert (
        resample_by_quality(
            create_docs_df(spark, [(1, "a"), (2, "###")]), empty_labels
        ).kept.count()
        == 2
    )
    assert resample_by_quality(create_docs_df(spark, []), empty_labels).scores.isEmpty()
