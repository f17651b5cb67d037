"""Generate a fuzzed copy of the sample tables. All corruption is synthetic."""

import json
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.tables import (
    ADDRESSES,
    BACKLOG,
    DOCUMENTS,
    EVENTS,
    LIST_PAGES,
    PROFILES,
    STORE_TABLES,
)

EDGE_CASE_STRINGS = [
    "",
    "",
    " x ",
    "(none)",
    "Direto",
    "(sem cupom)",
    "01",
    'a,"b"\nc',
    "\\",
    "a - b - c",
    "￮",
    "😀",
]
EDGE_CASE_TIME_STRINGS = [
    "",
    "n/a",
    "2019-02-30",
    "2019-12-15",
    "2019-12-15T10:00:00",
    "2019-12-02T00:00:00Z",
    "2020-01-02",
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2018, 3, 15, 3),
    datetime(2018, 11, 4, 2, 59),
    datetime(2019, 11, 21, 3),
    datetime(2020, 3, 1),
]

NON_NULL_COLUMNS = {
    *("order_id", "unique_item_id", "quantity", "processing_status", "attempts"),
    *(
        "landed_at",
        "created_at",
        "updated_at",
        "is_completed",
        "is_gift",
        "is_delivered",
        "is_corporate",
    ),
}


def write_fuzzed_copy(source_dir: str, target_dir: str, seed: int = 1) -> None:
    """Copy the tables, injecting nulls, blanks, ties, wrong types and edge-case labels.

    Primary and foreign keys remain valid.
    """
    rng = random.Random(seed)
    for table in (
        DOCUMENTS,
        LIST_PAGES,
        PROFILES,
        BACKLOG,
        *(t for t in STORE_TABLES if t != ADDRESSES),
        EVENTS,
    ):
        original = pq.read_table(table.path(source_dir))
        columns = (
            original.column_names if table == PROFILES else original.column_names[1:]
        )
        rows = original.to_pylist()
        for row in rows:
            row.update(
                {
                    name: _fuzz_cell(name, row[name], rng)
                    for name in columns
                    if name not in NON_NULL_COLUMNS
                }
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), table.path(target_dir)
        )


def _fuzz_cell(column: str, value: object, rng: random.Random) -> object:
    random_draw = rng.random()
    if column == "body":
        return _fuzz_body(value, rng)
    if value is None or random_draw < 0.08:
        return None
    if column == "headers":
        return [_fuzz_json(header, "header", rng) for header in value]
    if random_draw > 0.14 or column.endswith("_id") or column == "email":
        return value
    if type(value) is int:
        return rng.choice([0, -value])
    return rng.choice(
        {str: EDGE_CASE_STRINGS, datetime: EDGE_CASE_TIMESTAMPS}.get(
            type(value), [value]
        )
    )


def _fuzz_body(body: str | None, rng: random.Random) -> str | None:
    try:
        document = _fuzz_json(json.loads(body), "body", rng)
    except (TypeError, ValueError):
        return body
    if document and rng.random() < 0.1:
        document[rng.choice(sorted(document))] = rng.choice([True, 7, "7", [], {}, 1.5])
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )


def _fuzz_json(value: object, field: str, rng: random.Random) -> object:
    random_draw = rng.random()
    if random_draw < 0.03:
        return None
    if isinstance(value, dict):
        return {
            name: _fuzz_json(child, name, rng)
            for name, child in value.items()
            if rng.random() > 0.02
        }
    if isinstance(value, list):
        return (
            []
            if random_draw < 0.05
            else [_fuzz_json(element, field, rng) for element in value]
        )
    if field.lower().endswith(("date", "change")) and random_draw < 0.15:
        return rng.choice(EDGE_CASE_TIME_STRINGS)
    if isinstance(value, str) and random_draw < 0.07:
        return rng.choice(EDGE_CASE_STRINGS)
    return (
        rng.choice([0, -value]) if type(value) is int and random_draw < 0.07 else value
    )
