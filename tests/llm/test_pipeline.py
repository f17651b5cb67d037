import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.queries import read_table
from tests.llm.corpus import create_docs_df, generate_text, with_conflicting_columns
from tests.support import get_data_dir, create_df, collect_sorted_rows

BENCHMARK_TEXT = " ".join(f"w{n}" for n in range(300, 315))


def write_tables(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": with_conflicting_columns(
            create_docs_df(spark, docs).withColumn(
                "n_chars", F.length("text").cast("long")
            )
        ),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    # The low-quality text and toxic terms are synthetic.
    clean = [(n, generate_text(n, 120)) for n in range(200)] + [
        (None, generate_text(900, 120)),
        (200, generate_text(901, 30_000)),
    ]
    low_quality = [
        (n, " ### ".join(generate_text(n, 120).split())) for n in range(300, 400)
    ]
    toxic = [
        (n, f"{generate_text(n, 60)} dolt w1 grumbler {generate_text(-n - 999, 60)}")
        for n in range(400, 440)
    ]
    duplicates = [
        (500, clean[0][1].upper()),
        clean[1],
        (501, f"{clean[-1][1]} w1"),
        (511, ""),
    ]
    contaminated = (
        600,
        f"{generate_text(600, 60)}\n{BENCHMARK_TEXT}\n{generate_text(601, 60)}",
    )
    rows = [*clean, *low_quality, *toxic, *duplicates, (510, None), contaminated]
    labels = [
        (n, int(not 300 <= n < 400), int(400 <= n < 440))
        for n, _ in rows
        if n is not None
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs = source_df = read_table(spark, data_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = docs.collect()
        assert name == "packing" or docs.schema == source_df.schema

    ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }
    assert {n for n, _ in rows} - ids["quality"] == set(range(300, 400))
    assert ids["quality"] - ids["toxicity"] == set(range(400, 440))
    assert ids["toxicity"] - ids["near_dedup"] == {500, 501, 511} and len(
        outputs["near_dedup"]
    ) == len(ids["near_dedup"])
    (decontaminated,) = (
        row for row in outputs["decontamination"] if row not in outputs["near_dedup"]
    )
    assert decontaminated[:3] == (
        600,
        contaminated[1].replace(BENCHMARK_TEXT, ""),
        len(contaminated[1]) - len(BENCHMARK_TEXT),
    )
    assert ids["near_dedup"] == ids["decontamination"] == ids["packing"]


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()


def test_pipeline_drops_low_quality_and_toxic_sample_documents(spark):
    data_dir = get_data_dir("sf0.1")
    packed_df = (
        corpus_pipeline.run(spark, data_dir)
        .filter("piece = 0")
        .select("doc_id", F.lit(1).alias("packed"))
    )
    labeled_df = (
        read_table(spark, data_dir, "labels")
        .join(packed_df, "doc_id", "left")
        .fillna(0)
    )
    retention_rates = dict(
        collect_sorted_rows(
            labeled_df.groupBy(F.expr("quality = 1 and toxic = 0")).avg("packed")
        )
    )
    assert retention_rates[True] > 0.85 and retention_rates[False] == pytest.approx(
        0, abs=0.05
    )
