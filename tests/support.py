"""Helpers for building small tables and for comparing results."""

import json
import math
import os
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import Store
from orderloom.sources.tables import DOCUMENTS, LIST_PAGES, Table

NOW = datetime(2024, 6, 1)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    """Return the path to the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(
            schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
        ),
        schema,
    )


def create_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `table`, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(table.schema, rows), table.schema)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_table(path: Path | str, table: Table, rows: list[dict]) -> None:
    """Append `rows` to the directory `path` as one Parquet file with the schema of `table`."""
    table_dir = Path(path)
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = next(
        file for n in count() if not (file := table_dir / f"part-{n}.parquet").exists()
    )
    pq.write_table(_to_arrow_table(table.schema, rows), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(part_path)


def create_store(
    spark: SparkSession, base_dir: Path, rows_by_table: dict[Table, list[dict]]
) -> Store:
    """Create a store at `base_dir`/store populated with the given rows."""
    for table, rows in rows_by_table.items():
        write_table(table.path(str(base_dir / "tables")), table, rows)
    return Store.adopt(spark, str(base_dir / "store"), str(base_dir / "tables"))


def order(order_id: str, changed: str | None = "2024-05-01", **fields: object) -> dict:
    """Build the body of an order document."""
    return {"orderId": order_id, "lastChange": changed, **fields}


def collect_tables(store: Store, tables: tuple[Table, ...]) -> dict[str, list[tuple]]:
    return {table.name: collect_sorted_rows(store.read(table)) for table in tables}


def make_document_rows(
    bodies: list, first_id: int = 1, landed_at: datetime = NOW
) -> list[dict]:
    """Build landed document rows with consecutive IDs. Dict bodies are serialized to JSON; others are used as is."""
    return [
        {
            "document_id": n,
            "landed_at": landed_at,
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for n, body in enumerate(bodies, first_id)
    ]


def documents(spark: SparkSession, *bodies: object, first_id: int = 1) -> DataFrame:
    return create_table_df(spark, DOCUMENTS, make_document_rows(list(bodies), first_id))


def make_page_rows(
    header_lists: list, first_id: int = 1, landed_at: datetime = NOW
) -> list[dict]:
    """Build landed list page rows with consecutive IDs and page numbers."""
    return [
        {
            "list_page_id": n,
            "landed_at": landed_at,
            "headers": headers,
            "paging": {"current_page": n},
        }
        for n, headers in enumerate(header_lists, first_id)
    ]


def pages(spark: SparkSession, *header_lists: list | None) -> DataFrame:
    return create_table_df(spark, LIST_PAGES, make_page_rows(list(header_lists)))


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return in_order(listed(df, *columns))


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL result's columns, types and rows, with a small tolerance for floats."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, in_order(expected), strict=True):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
