"""Test store versioning, result publishing and scratch space."""

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom import Store
from orderloom.sources import files
from orderloom.sources.published import Publication, publish_table
from orderloom.sources.scratch import ScratchSpace, save, get_checkpoint_dir
from orderloom.sources.tables import ITEMS, ORDERS, PRODUCTS, Table
from orderloom.sources.versions import ConcurrentWriteError, VersionedFolder
from tests.support import (
    create_df,
    in_order,
    make_records,
    collect_sorted_rows,
    create_table_df,
    write_table,
)

INITIAL_TABLES = {
    ORDERS: make_records("order_id status", ("a", "v1"), ("b", "v1")),
    ITEMS: make_records(
        "order_id unique_item_id", ("a", "a1"), ("a", "a2"), ("b", "b1")
    ),
}


def orders(spark, *rows):
    return create_table_df(spark, ORDERS, make_records("order_id status", *rows))


def items(spark, *rows):
    return create_table_df(spark, ITEMS, make_records("order_id unique_item_id", *rows))


def collect_store_state(store):
    return collect_sorted_rows(
        store.read(ORDERS), "order_id", "status"
    ), collect_sorted_rows(store.read(ITEMS), "unique_item_id")


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_new_directory_opens_as_empty_store(spark, store_path):
    products_df = Store.open(spark, store_path).read(PRODUCTS)
    assert products_df.isEmpty() and products_df.columns == PRODUCTS.schema.names


def test_order_upsert_and_delete_cascade_to_child_rows(spark, store_with, store_path):
    store = store_with(INITIAL_TABLES)
    store = store.commit(
        upsert={
            ORDERS: orders(spark, ("a", "v2"), ("c", "v2")),
            ITEMS: items(spark, ("c", "c1")),
        }
    )
    assert collect_store_state(store) == (
        [("a", "v2"), ("b", "v1"), ("c", "v2")],
        [("b1",), ("c1",)],
    )

    store = store.commit(delete={ORDERS: orders(spark, ("b", None), ("c", None))})
    store.commit(
        upsert={ORDERS: orders(spark, ("b", "v4")), ITEMS: items(spark, ("b", "b2"))}
    )
    assert collect_store_state(Store.open(spark, store_path)) == (
        [("a", "v2"), ("b", "v4")],
        [("b2",)],
    )
    assert collect_store_state(Store.open(spark, store_path, version=1)) == (
        [("a", "v1"), ("b", "v1")],
        [("a1",), ("a2",), ("b1",)],
    )


def test_merge_increments_preserves_rows_and_older_folders(spark, store_with):
    store = store_with(INITIAL_TABLES)
    store = store.commit(
        upsert={ORDERS: orders(spark, ("a", "v2")), ITEMS: items(spark, ("a", "a3"))}
    )
    store = rewritten = store.commit(rewrite={ITEMS: store.read(ITEMS)})
    for status in ("v4", "v5"):
        store = store.commit(
            upsert={
                ORDERS: orders(spark, ("c", status)),
                ITEMS: items(spark, ("c", status)),
            }
        )
    store = store.commit(delete={ORDERS: orders(spark, ("b", None))})
    partially_merged = store.merge_increments([ORDERS])
    merged = partially_merged.merge_increments([ITEMS])

    assert (
        collect_store_state(merged)
        == collect_store_state(partially_merged)
        == collect_store_state(store)
        == ([("a", "v2"), ("c", "v5")], [("a3",), ("v5",)])
    )
    assert merged.files_of(ORDERS).adopted and len(merged.files_of(ORDERS).rows) == 1
    assert merged.files_of(ITEMS).rows[:-1] == rewritten.files_of(ITEMS).rows

    remerged = merged.commit(
        upsert={ORDERS: orders(spark, ("c", "v9"))}
    ).merge_increments([ORDERS, ITEMS])
    assert collect_store_state(remerged) == ([("a", "v2"), ("c", "v9")], [("a3",)])
    assert remerged.files_of(ORDERS).rows[:-1] == merged.files_of(ORDERS).rows


def test_only_superseded_folders_are_obsolete(spark, store_with):
    changes = {
        "upsert": {ORDERS: orders(spark, ("a", "v2"))},
        "append": {ITEMS: items(spark, ("a", "a3"))},
    }
    store_v2 = store_with(INITIAL_TABLES).commit(**changes)
    store_v3 = store_v2.commit(rewrite={ITEMS: store_v2.read(ITEMS)})
    store_v3.commit(upsert={ORDERS: orders(spark, ("a", "v4"))})
    (obsolete_folder,) = store_v2.files_of(ITEMS).rows
    assert store_v3.obsolete_folders() == [store_v2.folder.resolve(obsolete_folder)]


def test_copied_store_and_export_read_from_new_location(spark, tmp_path):
    Store.open(spark, str(tmp_path / "here/store")).commit(
        upsert={ORDERS: orders(spark, ("a", "v1"))}
    )
    publish_table(spark.range(1), str(tmp_path / "here/export"), "ids")
    copy_path = shutil.copytree(tmp_path / "here", tmp_path / "there")
    store = Store.open(spark, f"{copy_path}/store")
    export = Publication.open(spark, f"{copy_path}/export")
    for df in (store.read(ORDERS), export.read("ids")):
        assert df.count() == 1 and all(
            to_local_path(file).is_relative_to(copy_path) for file in df.inputFiles()
        )


def test_commit_is_atomic_when_one_table_fails(spark, store_with, store_path):
    store = store_with(INITIAL_TABLES)
    failing_df = items(spark, ("a", "a3")).withColumn(
        "seller", F.raise_error("the disk is full")
    )
    with pytest.raises(PySparkException, match="the disk is full"):
        store.commit(upsert={ORDERS: orders(spark, ("a", "v2")), ITEMS: failing_df})
    assert Store.open(spark, store_path) == store


def test_second_commit_from_same_version_raises_concurrent_write_error(
    spark, store_with, store_path
):
    store = store_with(INITIAL_TABLES)
    first_commit = store.commit(upsert={ORDERS: orders(spark, ("a", "first"))})
    with pytest.raises(ConcurrentWriteError):
        store.commit(upsert={ORDERS: orders(spark, ("a", "second"))})
    assert Store.open(spark, store_path) == first_commit


def test_latest_version_is_found_after_each_publish(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(20):
        assert folder.latest_version() == version
        folder.publish(version + 1, {})


def test_column_missing_from_older_files_reads_as_null(spark, tmp_path):
    legacy_table = Table(ORDERS.name, ORDERS.key, "order_id string, status string")
    write_table(ORDERS.path(str(tmp_path)), legacy_table, [{"order_id": "old"}])
    write_table(
        ORDERS.path(str(tmp_path)), ORDERS, [{"order_id": "new", "coupon": "SAVE"}]
    )
    assert collect_sorted_rows(
        ORDERS.read(spark, str(tmp_path)), "order_id", "coupon"
    ) == [("new", "SAVE"), ("old", None)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_special_characters_and_nulls(spark, tmp_path, file_format):
    texts = [
        " padded ",
        'a "quote"',
        '"',
        "a,b",
        "two\nlines",
        "a\rb",
        "a\r\nb",
        "end\\",
        '\\"',
        "#hash",
        "ação",
        "\t",
    ]
    rows = [(text, n) for n, text in enumerate([*texts, "null", "", None])]
    assert collect_sorted_rows(
        publish_table(
            create_df(spark, "text string, n int", rows),
            str(tmp_path),
            "t",
            file_format,
        )
    ) == in_order(rows)


def test_republishing_replaces_previous_result(spark, tmp_path):
    for label in ("first", 'second, "quoted"'):
        publish_table(
            create_df(spark, "label string", [(label,)]), str(tmp_path), "labels", "csv"
        )
    (output_uri,) = Publication.open(spark, str(tmp_path)).read("labels").inputFiles()
    with to_local_path(output_uri).open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [["label"], ['second, "quoted"']]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = to_local_path(scratch.save(spark.range(3)).inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            to_local_path(get_checkpoint_dir(spark))
        )
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_save_marks_only_its_own_folder_for_delete_on_exit(spark):
    folder = save(spark.range(3)).inputFiles()[0].rpartition("/")[0]
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    assert not file_system.cancelDeleteOnExit(hadoop_path.getParent())
    assert file_system.cancelDeleteOnExit(hadoop_path)
