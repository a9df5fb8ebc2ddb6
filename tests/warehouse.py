"""Writing small input tables, and comparing results with DuckDB's."""

import json
import os
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from streamlayers.sources.tables import SCHEMAS
from streamlayers.specs import build_spec_sql

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1000

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# The columns that hold rewritten JSON, whose member order and null members are free.
JSON_COLUMNS = {
    "log_split_stream": "value",
    "log_takeover_stream": "value",
    "log_split_backfill": "value",
    "visitor_flag_repair": "value",
    "db_change_route_stream": "payload",
    "source_table_mirror": "payload",
}


def add_file(folder: Path | str, table: str, rows: Sequence[Sequence]) -> None:
    """Add rows to a table as one more file, which a stream takes after the earlier ones."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns])
    files = Path(folder, f"{table}.parquet")
    files.mkdir(parents=True, exist_ok=True)
    number = len(list(files.iterdir()))
    draft = files / "_draft"
    content = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(content, draft)
    os.utime(draft, (START.timestamp() + number,) * 2)
    draft.rename(files / f"part-{number}.parquet")


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the given tables, and all others empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def message(seq: int, value: dict | str | None, **after_start: float) -> tuple:
    text = json.dumps(value) if isinstance(value, dict) else value
    return seq, START + timedelta(**after_start), text


def record(mid: str, flag: str = "0", day: int = 0, ms: int = 0, **members) -> dict:
    ts = START_MS + day * 86_400_000 + ms
    return {"common": {"mid": mid, "is_new": flag}, "ts": ts, **members}


def change(table: str, operation: str, ts: int | None = 1, **data) -> dict:
    return {"table": table, "type": operation, "ts": ts, "data": data}


def query_duckdb(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(path.stem)
        return pa.table(connection.sql(statement))


def query_expected_rows(folder: str, job: Callable, name: str) -> list[tuple]:
    """The sorted rows of a named statement beside a job."""
    answer = query_duckdb(folder, f"{build_spec_sql(job, name)} ORDER BY ALL")
    return list(zip(*(column.to_pylist() for column in answer.columns)))


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, in a stable order."""
    chosen = rows.select(*columns) if columns else rows
    return [tuple(row) for row in chosen.orderBy(*chosen.columns).collect()]


def _without_null_members(members: dict) -> dict:
    return {name: value for name, value in members.items() if value is not None}


def count_rows(table: pa.Table, json_column: str | None = None) -> Counter:
    def comparable(column: str, value):
        if column == json_column:
            return json.dumps(
                json.loads(value, object_hook=_without_null_members), sort_keys=True
            )
        return f"{value:.9e}" if isinstance(value, float) else value

    return Counter(
        tuple(comparable(*cell) for cell in row.items()) for row in table.to_pylist()
    )


def assert_meets_spec(job: Callable, result: DataFrame, folder: str) -> None:
    actual = result.toArrow()
    expected = query_duckdb(folder, build_spec_sql(job))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    json_column = JSON_COLUMNS.get(job.__name__)
    got = count_rows(actual, json_column)
    wanted = count_rows(expected, json_column)
    assert (
        got == wanted
    ), f"surplus: {list(got - wanted)[:3]}, missing: {list(wanted - got)[:3]}"
