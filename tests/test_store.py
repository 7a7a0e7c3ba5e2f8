from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from stockwright.maintenance import show_table
from stockwright.plans.common import log_events
from stockwright.schema import (
    ID_TYPE,
    ORDER_HEADERS,
    PRODUCT_CATEGORIES,
    TEXT_TYPE,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import get_staging_dir, staged
from tests.shop import SHOP_TABLES
from tests.support import collect_rows, settings

NOTES = Table(
    "notes",
    make_fields(id=ID_TYPE, note=TEXT_TYPE),
    key=("id",),
    partition="id % {buckets}",
)


def create_notes_df(spark, *ids, note="a"):
    return (
        spark.range(100)
        .filter(f"id IN ({', '.join(map(str, ids)) or -1})")
        .selectExpr("id", f"'{note}' AS note")
    )


@pytest.fixture
def reopen(spark, export, store_dir):
    data_dir = export(**SHOP_TABLES)
    return lambda: Store(spark, data_dir, store_dir, run_time="2025-03-01")


def test_append_applies_defaults_and_leaves_export_unchanged(spark, reopen):
    reopen().append(
        ORDER_HEADERS,
        spark.sql("SELECT 20 AS order_id, CAST(NULL AS TIMESTAMP_NTZ) AS order_date"),
    )
    orders = collect_rows(
        reopen().read(ORDER_HEADERS), "order_id", "order_date", "status", "created_at"
    )
    assert orders[5:] == [(20, None, "NEW", datetime(2025, 3, 1))]
    assert reopen().read_export(ORDER_HEADERS).count() == 5


def test_failed_step_is_rolled_back(spark, reopen):
    store = reopen()
    with pytest.raises(PySparkException), store.step():
        store.append(NOTES, create_notes_df(spark, 1))
        store.set_mark("progress", 1)
        assert store.read(NOTES).count() == 1
        store.replace(
            PRODUCT_CATEGORIES, spark.range(1).selectExpr("1 / id AS category_id")
        )
    for reader in (store, reopen()):
        assert (
            reader.has(NOTES),
            reader.mark("progress"),
            reader.read(PRODUCT_CATEGORIES).count(),
        ) == (False, None, 2)


def test_upsert_rewrites_only_affected_partitions_and_preserves_existing_files(
    spark, reopen, store_dir
):
    store = reopen()
    store.append(NOTES, create_notes_df(spark, 1, 2, 3))
    store.upsert(NOTES, create_notes_df(spark, 1, 4, note="b"))
    before_df = store.read(NOTES)
    files_before = set(Path(store_dir).rglob("*"))
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        reopen().upsert(NOTES, create_notes_df(spark, 4, note="c"))
    after_df = reopen().read(NOTES)
    assert collect_rows(after_df) == [(1, "b"), (2, "a"), (3, "a"), (4, "c")]
    assert collect_rows(before_df) == [(1, "b"), (2, "a"), (3, "a"), (4, "b")]
    assert {
        path.split("/")[-2]
        for path in set(after_df.inputFiles()) ^ set(before_df.inputFiles())
    } == {"partition=1"}
    assert files_before < set(Path(store_dir).rglob("*"))


def test_rewrite_overwrites_only_target_partition(spark, reopen):
    partitioned_table = Table("by_note", NOTES.fields, partition="note")
    store = reopen()
    store.replace(
        partitioned_table,
        spark.sql(
            "FROM VALUES (1, 'a'), (2, 'b'), (3, 'c'), (4, NULL) AS t(id, note) SELECT *"
        ),
    )
    store.rewrite(partitioned_table, ["a"], lambda _: create_notes_df(spark, 5))
    store.rewrite(partitioned_table, ["b"], lambda _: create_notes_df(spark))
    assert collect_rows(reopen().read(partitioned_table)) == [
        (3, "c"),
        (4, None),
        (5, "a"),
    ]


def test_log_ids_are_positive_and_increase_across_appends(spark, reopen):
    for start, end in ((0, 500), (500, 500), (400, 1000)):
        event_exprs = (
            "id AS source_id",
            "'feed' AS source_table",
            "'notes' AS table_name",
            "'INSERT' AS operation_type",
        )
        log_events(
            reopen(), spark.range(start, end, numPartitions=7).selectExpr(*event_exprs)
        )
    store = reopen()
    log_ids = [
        log_id
        for _, log_id in collect_rows(
            show_table(spark, store.data_dir, store.folder.location),
            "source_id",
            "log_id",
        )
    ]
    assert len(set(log_ids)) == len(log_ids) == 1000
    assert 0 < min(log_ids[:500]) and max(log_ids[:500]) < min(log_ids[500:])


def test_concurrent_writer_is_rejected(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(NOTES, create_notes_df(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(NOTES, create_notes_df(spark, 2))
    assert collect_rows(reopen().read(NOTES)) == [(1, "a")]


def test_staged_results_are_written_to_session_checkpoint_dir(spark):
    assert all(
        get_staging_dir(spark).removeprefix("file:") in path
        for path in staged(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(cluster_session)
