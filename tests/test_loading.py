"""Tests for loading files, API responses and master lists. All payloads and personal data are synthetic."""

import json
import os
import shutil
from collections import Counter
from pathlib import Path

import pytest
from stockwright.plans import loader, responses
from stockwright.plans.catalogue import REQUEST_OUTCOMES
from stockwright.sources import landing
from stockwright.sources.store import Store
from stockwright.streaming.tables import stream_landing_load
from tests import row_by_row
from tests.support import assert_same_rows, files, read_export, collect_rows

EMPLOYEE_HEADER = ",".join(row_by_row.EMPLOYEE_FIELDS)


@pytest.fixture(scope="module")
def tables(awkward_dir):
    return read_export(awkward_dir)


@pytest.fixture(scope="module")
def loaded(tables):
    return row_by_row.load(tables)


def flat(rows_by_key):
    return [(*key, *row) for key, row in rows_by_key.items()]


def build_employee_csv(*ids_and_emails):
    rows = (
        f"{employee_id},Test,Person,{email},2024-01-01,clerk,100"
        for employee_id, email in ids_and_emails
    )
    return "\n".join([EMPLOYEE_HEADER, *rows])


def test_unopenable_file_is_deferred_while_other_files_load(spark, export, tmp_path):
    (tmp_path / "a.csv").write_text("company_name\nAcme")
    (tmp_path / "b.csv").write_text("company_name\nLate")
    store = Store(spark, export())
    entries_df = landing.list_entries(spark, tmp_path)

    def read_ledger():
        return collect_rows(
            store.read(loader.FILE_LEDGER), "source_name", "status", "customers_loaded"
        )

    loader.load_folder(
        store,
        tmp_path,
        entries_df.replace("b.csv", "taken away since.csv", subset="name"),
    )
    assert read_ledger() == [("a.csv", "archive", 1)]
    loader.load_folder(store, tmp_path, entries_df)
    assert read_ledger() == [("a.csv", "archive", 1), ("b.csv", "archive", 1)]


def test_streaming_load_matches_batch_load(spark, awkward_dir, tables, loaded):
    actual = collect_rows(stream_landing_load(spark, awkward_dir))
    name_index = {"product": 0, "customer": 0, "employee": 2}
    expected = [
        (*key, entity, row[name_index[entity]])
        for entity, rows in loaded.items()
        for key, row in rows.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert len({(entity, record_id) for _, _, entity, _, record_id in actual}) == len(
        actual
    )
    max_existing_id = max(row["product_id"] for row in tables["products"])
    assert (
        min(record_id for _, _, entity, _, record_id in actual if entity == "product")
        > max_existing_id
    )


def test_responses_are_validated_only_against_requested_data_type(
    spark, awkward_dir, store_dir, tables
):
    def get_expected_outcome(data_type, value):
        if (
            row_by_row.product_problem
            if data_type == "products"
            else row_by_row.customer_problem
        )(value):
            return "INVALID", None, None, None
        if data_type == "products" and (
            row := row_by_row.parse_product_row(value, tables)
        ):
            return "LOADED", row[0], row[1], None
        if data_type == "customers" and (row := row_by_row.parse_customer_row(value)):
            return "LOADED", row[0], None, row[2]
        return "REJECTED", None, None, None

    api_responses = row_by_row.get_sorted_deliveries(tables, "api")
    expected = [
        (
            response["delivery_id"],
            seq,
            response["data_type"],
            *get_expected_outcome(response["data_type"], value),
        )
        for response in api_responses
        if response["data_type"] in ("products", "customers")
        and (response["http_status"] or 400) < 400
        for seq, value in enumerate(row_by_row.json_values(response["payload"]), 1)
    ]
    assert_same_rows(
        collect_rows(responses.api_payload_load(spark, awkward_dir, store_dir)),
        expected,
    )

    assert responses.api_payload_load(spark, awkward_dir, store_dir).isEmpty()
    store = Store(spark, awkward_dir, store_dir)
    assert store.read(loader.REJECTED_RECORDS).count() == sum(
        row[3] != "LOADED" for row in expected
    )
    status_counts = Counter(
        status
        for (status,) in collect_rows(store.read(responses.RESPONSE_LEDGER), "status")
    )
    assert status_counts.total() == len(api_responses)
    assert status_counts.keys() == {"read", "failed", "unreadable", "unknown_type"}
