"""Tests for physical plan properties that affect scalability but are not visible in results on small datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom import Scope, Store
from orderloom.ingest import normalize
from orderloom.ingest.documents import get_latest_documents, parse_documents
from orderloom.operators.skew import salted_join
from orderloom.plans.audits.queries import document_field_drift
from orderloom.plans.common import create_working_store
from orderloom.plans.reports.queries import regional_sales
from orderloom.reports.catalogue import DASHBOARD
from orderloom.sources.tables import DOCUMENTS, ITEMS, ORDERS
from tests.support import create_store, get_data_dir, create_table_df, write_table

SCOPE = Scope(date(2019, 3, 1), date(2019, 3, 31))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", DASHBOARD)
def test_reports_push_down_scope_filters_and_prune_raw_json(
    large_tables, plan_of, name
):
    store = Store.open(
        large_tables, create_working_store(large_tables, get_data_dir("sf0.001"))
    )
    plan = plan_of(DASHBOARD[name].run(store, SCOPE))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert (
        "LessThan(creation_date" in pushed_filters
        and "EqualTo(sales_channel,1)" in pushed_filters
    )
    assert not re.search(r"ReadSchema: .*(raw|user_agent):", plan)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("query", [regional_sales, document_field_drift])
def test_json_body_is_parsed_once(spark, plan_of, query):
    assert plan_of(query(spark, get_data_dir("sf0.001"))).count("from_json") == 1


def test_deduplicates_versions_and_prunes_columns_before_shuffle(spark, plan_of):
    latest_df = get_latest_documents(
        parse_documents(DOCUMENTS.read(spark, get_data_dir("sf0.001")))
    )
    plan = plan_of(latest_df.select("order_id", *normalize.amount_columns()))
    (shuffle_input,) = re.findall(r"\d\) Exchange\nInput .*", plan)
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)
    assert "body" not in shuffle_input and "items#" not in shuffle_input


def test_salted_join_distributes_hot_key_across_partitions(large_tables):
    facts_df = large_tables.range(20_000).withColumn("key", F.pmod("id", F.lit(1)))
    dimension_df = large_tables.range(10).toDF("key")
    joined_df = salted_join(facts_df, dimension_df, ["key"], spread_by="id")
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 20_000 / 2


def test_aqe_splits_skewed_order_items_partition(large_tables, plan_of, tmp_path):
    large_tables.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    large_tables.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    orders_df = ORDERS.read(large_tables, get_data_dir("sf0.001"))
    (order_id,) = SCOPE.orders(orders_df).select("order_id").first()
    for _ in range(4):
        write_table(
            tmp_path,
            ITEMS,
            [{"order_id": order_id, "quantity": n} for n in range(10_000)],
        )

    total_quantity_df = SCOPE.children(
        orders_df, ITEMS.scan(large_tables, str(tmp_path))
    ).agg(F.sum("quantity"))
    total_quantity_df.collect()
    assert "skew=true" in plan_of(total_quantity_df)


def test_key_lookup_filters_table_before_merging_increments(
    large_tables, plan_of, tmp_path
):
    order_df = create_table_df(large_tables, ORDERS, [{"order_id": "a"}])
    store = create_store(large_tables, tmp_path, {ORDERS: [{"order_id": "a"}]}).commit(
        upsert={ORDERS: order_df}
    )
    plan = plan_of(store.read(ORDERS, only=order_df.select("order_id")))
    join_types_top_down = re.findall(r"Join (Left\w+)", plan)
    assert join_types_top_down == ["LeftAnti", "LeftSemi"] * 2
