import pytest
from pyspark.sql import functions as F

from orderloom.llm.labels import sample_labeled_examples
from orderloom.llm.ordering import find_kth_largest, assign_group_row_numbers
from orderloom.sources.scratch import ScratchSpace
from tests.llm.corpus import create_docs_df
from tests.support import create_df, collect_sorted_rows

VALUES = [1e12, 2.0, 1.0 + 1e-12, 1.0, 1.0, -3.0]


@pytest.mark.parametrize("k", range(1, len(VALUES) + 1))
def test_kth_largest_is_exact_with_ties_and_outliers(spark, k):
    assert (
        find_kth_largest(
            create_df(spark, "value double", [(value,) for value in VALUES]), "value", k
        )
        == VALUES[k - 1]
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    def collect_numbered_rows(num_partitions: int) -> list[tuple]:
        df = spark.range(0, 500, 1, num_partitions).select(
            (F.col("id") % 450).alias("id")
        )
        return collect_sorted_rows(
            assign_group_row_numbers(df, F.col("id") < 20, ["id"], "number", lanes=7)
        )

    rows = collect_numbered_rows(1)
    assert sorted(number for key, number in rows if key < 20) == list(range(40))
    assert sorted(number for key, number in rows if key >= 20) == list(range(460))
    assert collect_numbered_rows(5) == rows


def test_sampling_caps_examples_per_class_and_handles_edge_case_labels(spark):
    docs = create_docs_df(spark, [(n, str(n)) for n in range(100)])
    edge_case_labels = [(0, 1), (1, 1), (2, None), (3, 7), (None, 1), (500, 1)]
    labels = create_df(
        spark, "doc_id long, good int", [(n, 0) for n in range(100)] + edge_case_labels
    )
    with ScratchSpace(spark) as scratch:
        examples = sample_labeled_examples(docs, labels, "good", 10, scratch)
        assert examples.labelled == (98, 2)
        assert collect_sorted_rows(examples.rows.groupBy("label").count()) == [
            (0, 10),
            (1, 2),
        ]


def test_sampling_deduplicates_by_doc_id(spark):
    rows = [
        *((1, f"text {n}") for n in range(300)),
        (2, None),
        (2, "kept"),
        (3, "single"),
    ]
    labels = create_df(spark, "doc_id long, good int", [(1, 1), (2, 0), (3, 0)])
    with ScratchSpace(spark) as scratch:
        sample, reversed_sample = (
            sample_labeled_examples(
                create_docs_df(spark, input_rows), labels, "good", 10, scratch
            )
            for input_rows in (rows, rows[::-1])
        )
        examples = collect_sorted_rows(sample.rows)
        assert sample.labelled == (2, 1) and examples == collect_sorted_rows(
            reversed_sample.rows
        )
        assert len(examples) == 3 and examples[:2] == [("kept", 0), ("single", 0)]
