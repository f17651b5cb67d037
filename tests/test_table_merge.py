"""Test that single-table merges match a full load in every column and are idempotent."""

import pytest

from orderloom.jobs.load import load_documents
from orderloom.jobs.table_merge import TableMerge
from orderloom.plans.common import read, create_working_store
from orderloom.sources.tables import (
    CUSTOMERS,
    DOCUMENTS,
    ORDER_TABLES,
    ORDERS,
    PRODUCTS,
    PROFILES,
    SKUS,
)
from tests.support import NOW, get_data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def loaded(spark):
    data_dir = get_data_dir("sf0.001")
    return load_documents(
        spark,
        create_working_store(spark, data_dir),
        *read(spark, data_dir, DOCUMENTS, PROFILES),
        NOW
    ).store


def merge(spark, table, target_df, output_path):
    documents_df, orders_df, customers_df, profiles_df = read(
        spark, get_data_dir("sf0.001"), DOCUMENTS, ORDERS, CUSTOMERS, PROFILES
    )
    table_merge = TableMerge(
        documents_df, target_df if table == ORDERS else orders_df, NOW, output_path
    )
    merge_fns = {
        ORDERS: lambda: table_merge.merge_orders(customers_df),
        CUSTOMERS: lambda: table_merge.merge_customers(target_df, profiles_df),
        PRODUCTS: lambda: table_merge.merge_products(target_df),
        SKUS: lambda: table_merge.merge_skus(target_df),
    }
    return (
        merge_fns[table]()
        if table in merge_fns
        else table_merge.replace_children(table, target_df)
    )


@pytest.mark.parametrize(
    "table", [*ORDER_TABLES, PRODUCTS, SKUS], ids=lambda table: table.name
)
def test_merge_matches_full_load_and_is_idempotent(spark, loaded, table, tmp_path):
    merged_df = merge(
        spark, table, table.read(spark, get_data_dir("sf0.001")), str(tmp_path)
    )
    remerged_df = merge(spark, table, merged_df, str(tmp_path))
    assert (
        collect_sorted_rows(table.conform(merged_df))
        == collect_sorted_rows(table.conform(remerged_df))
        == collect_sorted_rows(loaded.read(table))
    )


def test_merged_customers_match_full_load(spark, loaded, tmp_path):
    merged_df = merge(
        spark, CUSTOMERS, CUSTOMERS.read(spark, get_data_dir("sf0.001")), str(tmp_path)
    )
    assert collect_sorted_rows(CUSTOMERS.conform(merged_df)) == collect_sorted_rows(
        loaded.read(CUSTOMERS)
    )
