"""Helpers for building test data and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockwright import schema

EXPORTED_TABLES = [
    value
    for value in vars(schema).values()
    if isinstance(value, schema.Table) and value.exported
]

_HISTORY_RANGE = {"start": "2022-01-01", "end": "2024-12-31"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS_BY_TYPE = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def write_table(path, table, rows):
    """Write dict rows to a Parquet file. Decimals, dates and timestamps may be passed as strings."""
    columns = {}
    for field in table.fields:
        values = [row.get(field.name) for row in rows]
        arrow_type = _ARROW_TYPES.get(field.type) or pa.decimal128(
            *map(int, re.findall(r"\d+", field.type))
        )
        if parse := (
            Decimal
            if pa.types.is_decimal(arrow_type)
            else _PARSERS_BY_TYPE.get(field.type)
        ):
            values = [None if value is None else parse(str(value)) for value in values]
        columns[field.name] = pa.array(values, arrow_type)
    pq.write_table(pa.table(columns), path)


def write_export(data_dir, **tables):
    for table in EXPORTED_TABLES:
        write_table(
            Path(data_dir) / f"{table.name}.parquet", table, tables.pop(table.name, [])
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def read_export(data_dir):
    return {
        table.name: pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
        for table in EXPORTED_TABLES
    }


def table(columns, *rows):
    """Build dict rows from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def files(*named_payloads):
    """Build file delivery rows from ``(name, text or bytes)`` pairs, with IDs starting at 1."""
    return [
        {
            "delivery_id": delivery_id,
            "received_at": "2025-01-01",
            "channel": "file",
            "source_name": name,
            "payload": payload.encode() if isinstance(payload, str) else payload,
        }
        for delivery_id, (name, payload) in enumerate(named_payloads, 1)
    ]


def change(change_id, entity, op, order_id, at="2025-01-02", **values):
    """Build an order change event whose ``changed_at`` and ``received_at`` both default to ``at``."""
    base_fields = {
        "change_id": change_id,
        "entity": entity,
        "op": op,
        "order_id": order_id,
    }
    return {**base_fields, "changed_at": at, "received_at": at, **values}


def request(request_id, op, **values):
    """Build a catalogue request. Requests share a default timestamp, so they are ordered by ID."""
    return {
        "request_id": request_id,
        "requested_at": "2025-01-02",
        "op": op,
        "user_name": "clerk",
        **values,
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df, *columns):
    """Collect a DataFrame, or the given column expressions, as sorted tuples with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return _sort_nulls_first(map(tuple, selected_df.collect()))


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for exported_table in EXPORTED_TABLES:
        connection.execute(
            f"CREATE VIEW {exported_table.name} AS FROM '{data_dir}/{exported_table.name}.parquet'"
        )
    return connection.sql(sql)


def assert_same_rows(actual, expected):
    actual, expected = _sort_nulls_first(actual), _sort_nulls_first(expected)
    if any(isinstance(value, float) for row in expected for value in row):
        assert actual == [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected
        ]
    else:
        missing = Counter(expected) - Counter(actual)
        unexpected = Counter(actual) - Counter(expected)
        assert (
            not missing and not unexpected
        ), f"missing {list(missing)[:3]}, surplus {list(unexpected)[:3]}"


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == list(expected.columns)
    rows = collect_rows(df)
    assert rows, "an empty result proves little"
    assert_same_rows(rows, expected.fetchall())


def _sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
