"""Tests that splitting files into blocks preserves their records and validity. All payloads are synthetic."""

import io
import random

import pytest

from stockwright.sources.blocks import csv_blocks, json_blocks
from tests import row_by_row


def parse_block_records(blocks, parse_values):
    records = []
    for record_offset, payload in blocks:
        assert record_offset == len(records) or not parse_values(payload)
        records += parse_values(payload)
    return records


@pytest.mark.parametrize("block_bytes", [1, 2, 3, 7])
def test_csv_handles_quotes_newlines_and_multibyte_characters_at_block_boundaries(
    block_bytes,
):
    rng = random.Random(block_bytes)
    for _ in range(3000):
        payload = "".join(
            rng.choices('ab,,""\n\n\r é🔧', k=rng.randint(0, 40))
        ).encode()
        blocks = csv_blocks(io.BytesIO(payload).read, block_bytes)
        assert parse_block_records(
            blocks, row_by_row.csv_values
        ) == row_by_row.csv_values(payload)


@pytest.mark.parametrize("block_bytes", [1, 3, 7])
@pytest.mark.parametrize("wrapper", ["{}", '{{"k": {{"l": {}, "m": 2}}, "n": 3}}'])
def test_mutated_json_is_valid_iff_all_blocks_are_valid(block_bytes, wrapper):
    rng = random.Random(block_bytes)
    valid_json = wrapper.format(
        r'[{"a": -1, "b\",": ["🔧],", null]}, "\\", 0, [], true, {}]'
    )
    for _ in range(500):
        start = rng.randrange(len(valid_json) + 1)
        payload = (
            valid_json[:start]
            + rng.choice(["", *'"\\{}[],,: 1'])
            + valid_json[start + rng.choice([0, 0, 1, 2]) :]
        ).encode()
        blocks = list(json_blocks(io.BytesIO(payload).read, block_bytes))
        is_valid = row_by_row.json_document(payload) is not row_by_row.UNREADABLE
        assert (
            all(
                row_by_row.json_document(block) is not row_by_row.UNREADABLE
                for _, block in blocks
            )
            == is_valid
        )
        assert not is_valid or parse_block_records(
            blocks, row_by_row.json_values
        ) == row_by_row.json_values(payload)


@pytest.mark.parametrize(
    "cut, start, record, end",
    [
        (csv_blocks, b"a,b\n", b'1,"x\ny"\n', b""),
        (json_blocks, b"[", b'{"a": 1},', b"0]"),
        (json_blocks, b'{"a": [', b"1,", b"0]}"),
    ],
)
def test_block_size_is_bounded_for_large_files(cut, start, record, end):
    assert (
        max(
            len(block)
            for _, block in cut(io.BytesIO(start + record * 50_000 + end).read, 1000)
        )
        < 1100
    )
