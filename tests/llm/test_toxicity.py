import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    create_docs_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Test placeholders for real insults.
INSULTS = ["grumbler", "snarkish", "blatherer", "dolt"]
DUPLICATED_TEXT = " ".join(f"rare{n}" for n in range(300))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(n, 80) for n in range(400)]
    texts += [
        f"{generate_text(n, 40)} {' w1 '.join(rng.sample(INSULTS, 2))} {generate_text(-n, 40)}"
        for n in range(400, 480)
    ]
    texts += [f"{DUPLICATED_TEXT} dolt grumbler copy{n}" for n in range(240)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int(n >= 400)) for n in range(len(texts))]
    )
    return fit_toxicity_model(create_docs_df(spark, list(enumerate(texts))), labels)


def find_maximal_segments_brute_force(
    scores: list[float], offset: int = 0
) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[start:end]), start - end, start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
    ]
    best_score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    before = find_maximal_segments_brute_force(scores[:start], offset)
    after = find_maximal_segments_brute_force(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, best_score), *after]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2.0, -2.0, -2.0, 1.0, 2.0, 3.0, 7.0]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [n for n, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[n] for n in positions], -2.0
    ) == find_maximal_segments_brute_force(scores)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Dolt, w2 grumbler w3 snarkish"
    last = "blatherer dolt dolt"
    text = (
        f"é語😀 {generate_text(1, 100_000)} {first}. {generate_text(2, 100_000)} {last}"
    )
    (row,) = score_toxicity(create_docs_df(spark, [(1, text)]), model).collect()
    assert row.score > 0.9 and [
        text[passage.start : passage.end] for passage in row.passages
    ] == [first, last]


def test_flags_inflections_but_not_benign_words_from_duplicated_toxic_text(
    spark, model
):
    docs = create_docs_df(
        spark, [(1, "w1 grumbling w2 blathering"), (2, DUPLICATED_TEXT)]
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [(2,)]


def test_learns_inflected_stem_but_not_repeated_word_from_two_examples(spark):
    texts = [generate_text(n, 80) for n in range(40)] + [
        f"{generate_text(n, 80)} dolt" for n in range(40, 48)
    ]
    texts += [
        f"{generate_text(n, 80)} grumbler grumbling grumbles grumbled {'teapot ' * 20}"
        for n in (48, 49)
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int(n >= 40)) for n in range(len(texts))]
    )
    model = fit_toxicity_model(create_docs_df(spark, list(enumerate(texts))), labels)
    docs = create_docs_df(
        spark, [(1, "w1 grumbly w2 grumblesome"), (2, "w1 teapot w2 teapot")]
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [(2,)]


def test_handles_edge_case_rows(spark, model):
    clean = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(3, 50)),
        (4, generate_text(4, 200_000)),
        (5, "w1"),
        (5, "w1"),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*clean, (9, "dolt snarkish"), (9, "dolt snarkish")])
    )
    scores = score_toxicity(docs, model)
    assert all(
        0 <= row.score < THRESHOLD and row.passages == []
        for row in scores.collect()
        if row.doc_id != 9
    )
    assert (
        drop_toxic(docs, model).collect()
        == docs.filter(~F.col("doc_id").eqNullSafe(9)).collect()
    )
    assert scores.count() == 9 and "Exchange" not in get_physical_plan(scores)
    assert score_toxicity(create_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0), (2, None)]])
def test_retains_all_documents_when_labels_lack_a_class(spark, labels):
    docs = create_docs_df(spark, [(1, "dolt"), (2, None)])
    assert (
        drop_toxic(
            docs, fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 2
    )


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_rows(
            scored_df.filter("held_out").groupBy("toxic").avg("predicted")
        )
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original, altered = (
        collect_sorted_rows(queries.toxicity_scores(spark, path))
        for path in (data_dir, str(tmp_path))
    )
    assert original == altered
