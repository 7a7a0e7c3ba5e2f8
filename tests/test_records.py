"""Tests for parsing, validating and routing records. All payloads are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.operators.loading import ENTITY_COLUMNS
from stockwright.plans import inspection
from stockwright.schema import DELIVERIES
from stockwright.sources.records import is_readable, parse_json_records, decode_payload
from stockwright.sources.store import Store
from tests import row_by_row
from tests.support import (
    assert_same_rows,
    files,
    read_export,
    collect_rows,
    write_export,
)


@pytest.fixture(scope="module")
def tables(awkward_dir):
    return read_export(awkward_dir)


@pytest.fixture(scope="module")
def records(tables):
    return row_by_row.parse_file_records(tables)


def flatten_csv_cells(records):
    return [
        (*record[:2], *cell)
        for record in records
        if record.file_format == "csv"
        for cell in record.value.items()
    ]


def test_csv_cells_are_mapped_using_per_file_header(spark, awkward_dir, records):
    assert_same_rows(
        collect_rows(inspection.csv_records(spark, awkward_dir)),
        flatten_csv_cells(records),
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_csv_parsing_matches_stdlib_on_random_text(spark, tmp_path_factory, rng):
    payloads = [
        "".join(rng.choices('ab,,""\n\r \\\u2028🔧', k=rng.randint(0, 30)))
        for _ in range(300)
    ]
    deliveries = files(*(("random.csv", payload) for payload in payloads))
    data_dir = write_export(tmp_path_factory.mktemp("random"), deliveries=deliveries)
    expected = flatten_csv_cells(
        row_by_row.parse_file_records({"deliveries": deliveries})
    )
    assert_same_rows(collect_rows(inspection.csv_records(spark, data_dir)), expected)


def test_large_cell_and_long_file_are_not_truncated(spark, export):
    large_cell = 'a""b,\n' * 200_000
    data_dir = export(
        deliveries=files(
            ("cell.csv", f'text\n"{large_cell}"\n'),
            ("long.csv", "text\n" + "x\n" * 50_000),
        )
    )
    cells_df = inspection.csv_records(spark, data_dir)
    assert collect_rows(cells_df, "count(*)", "max(seq)", "max(length(value))") == [
        (50_001, 50_000, 1_000_000)
    ]


def test_json_value_types_are_preserved(spark, awkward_dir, records):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = []
    for record in (record for record in records if record.file_format == "json"):
        fields = (
            record.value
            if isinstance(record.value, dict) and record.value
            else {"": record.value}
        )
        for name, value in fields.items():
            json_type = json_types.get(type(value), "null")
            text = {"string": value, "boolean": str(value).lower()}.get(json_type)
            expected.append(
                (
                    *record[:2],
                    name,
                    json_type,
                    text,
                    float(value) if json_type == "number" else None,
                )
            )
    assert_same_rows(
        collect_rows(inspection.json_records(spark, awkward_dir)), expected
    )


def test_json_preserves_number_literals_and_last_value_of_duplicate_key(spark, export):
    payload = r'[{"a": "x", "b": 1.50, "c": -1E+2, "d": {"e": [2.0, "3:", ":\""]}, "a": "1:"}]'
    deliveries_df = Store(spark, export(deliveries=files(("a.json", payload)))).read(
        DELIVERIES
    )
    fields = parse_json_records(deliveries_df).first()["fields"]
    assert fields == {
        "a": "1:",
        "b": "1.50",
        "c": "-1E+2",
        "d": r'{"e":[2.0,"3:",":\""]}',
    }


def test_is_readable_matches_stdlib_parser_on_fuzzed_json(spark, export):
    rng = random.Random(2)
    valid_json = r'[{"a": -10.5e1, "b\"": ["\u00e9", null]}, 0, true]'
    fragments = ["", "", *'"\\{}[],:.-+e01 \n\t', "[]", '"a"', "1:", "'a'"]
    spans = (sorted(rng.choices(range(len(valid_json) + 1), k=2)) for _ in range(3000))
    payloads = {
        valid_json[:start]
        + rng.choice(fragments)
        + valid_json[rng.choice([start, start + 1, end]) :]
        for start, end in spans
    }
    deliveries_df = Store(
        spark, export(deliveries=files(*(("a.json", payload) for payload in payloads)))
    ).read(DELIVERIES)
    expected = [
        (
            payload,
            row_by_row.json_document(payload.encode()) is not row_by_row.UNREADABLE,
        )
        for payload in payloads
    ]
    assert_same_rows(
        collect_rows(deliveries_df.select(decode_payload(), is_readable())), expected
    )


@pytest.mark.parametrize(
    "job, rule",
    [
        (inspection.validate_products, row_by_row.product_problem),
        (inspection.validate_customers, row_by_row.customer_problem),
    ],
)
def test_validation_reports_first_failure_reason(
    spark, awkward_dir, records, job, rule
):
    expected = [
        (*record[:2], rule(record.value) is None, rule(record.value))
        for record in records
    ]
    assert_same_rows(collect_rows(job(spark, awkward_dir)), expected)


def test_records_are_routed_to_one_partition_per_entity(
    spark, awkward_dir, store_dir, records
):
    routed_df = inspection.route_records(spark, awkward_dir, store_dir)
    assert_same_rows(
        collect_rows(routed_df),
        [(*record[:3], row_by_row.classify_record(record)) for record in records],
    )
    output_files = (
        Store(spark, awkward_dir, store_dir)
        .read(inspection.ROUTED_RECORDS)
        .inputFiles()
    )
    partition_dirs = {path.split("/")[-2] for path in output_files}
    assert partition_dirs == {
        f"partition={entity}"
        for entity in ("product", "customer", "employee", "rejected")
    }


def test_defaults_apply_only_to_missing_numeric_fields(spark, awkward_dir, records):
    numeric_specs = dict.fromkeys(
        ["units_in_stock", "units_on_order", "reorder_level"], (3, 10**12)
    )
    numeric_specs["discontinued"] = (0, 128)
    expected = [
        (
            *record[:2],
            *(
                row_by_row.parse_number(record.value.get(name, 0), *spec)
                for name, spec in numeric_specs.items()
            ),
            len(numeric_specs.keys() - record.value.keys()),
            datetime(2025, 3, 1),
        )
        for record in records
        if row_by_row.classify_record(record) == "product"
    ]
    assert_same_rows(
        collect_rows(
            inspection.apply_defaults(spark, awkward_dir, run_time="2025-03-01")
        ),
        expected,
    )


def test_header_drift_is_reported_against_closest_schema(spark, awkward_dir, tables):
    expected = []
    for delivery in row_by_row.get_sorted_deliveries(tables, "file"):
        rows = row_by_row.csv_rows(delivery["payload"])
        if row_by_row.get_file_extension(delivery) == "csv" and rows not in (
            row_by_row.UNREADABLE,
            [],
        ):
            header = set(rows[0])
            entity = max(
                ["unknown", *ENTITY_COLUMNS],
                key=lambda name: len(header.intersection(ENTITY_COLUMNS.get(name, ()))),
            )
            expected_columns = set(ENTITY_COLUMNS.get(entity, ()))
            missing_columns = ",".join(sorted(expected_columns - header))
            counts = (len(header - expected_columns), len(rows[0]), len(rows) - 1)
            expected.append((delivery["delivery_id"], entity, missing_columns, *counts))
    assert_same_rows(
        collect_rows(inspection.header_drift(spark, awkward_dir)), expected
    )
