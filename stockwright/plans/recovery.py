"""Jobs that restore deleted records and reprocess quarantined rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.parsing import parse_as
from stockwright.functions.periods import timestamp_ntz_literal
from stockwright.operators import audit, catalogue, recovery
from stockwright.operators.groups import union_by_name
from stockwright.operators.loading import ENTITY_COLUMNS, PRODUCT
from stockwright.operators.recovery import LOADED, RESTORED_COLUMNS
from stockwright.plans.common import (
    save_id_high_water_mark,
    get_id_high_water_mark,
    log_events,
)
from stockwright.plans.files import merge_master_lists
from stockwright.plans.inventory import NO_WAREHOUSE, STOCK_CHECK, book_stock_movements
from stockwright.plans.loader import LOADED_RECORDS, REJECTED_RECORDS
from stockwright.schema import (
    ARCHIVED_RECORDS,
    DELETED_RECORDS_ARCHIVE,
    ID_TYPE,
    INVENTORY,
    MONEY_TYPE,
    NEW_WAREHOUSES,
    ORDER_CHANGES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    QUANTITY_TYPE,
    QUARANTINED_RECORDS,
    REJECTED_ROWS,
    RESTORE_REQUESTS,
    SUPPLIERS,
    TEXT_TYPE,
    WAREHOUSES,
    Field,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import staged

# One outcome per restore request. A request with a recorded outcome is never reprocessed.
RESTORE_OUTCOMES = Table(
    "restore_outcomes",
    make_fields(
        request_id=ID_TYPE,
        product_id=ID_TYPE,
        status=TEXT_TYPE,
        archive_id=ID_TYPE,
        product_name=TEXT_TYPE,
        unit_price=MONEY_TYPE,
        units_in_stock=QUANTITY_TYPE,
        message=TEXT_TYPE,
    ),
    key=("request_id",),
)

_MISSING_PARENTS_ONLY_PATTERN = r"\A\w+_id:unknown(,\w+_id:unknown)*\z"


def restore_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process pending restore requests: reinsert each archived product under its original ID and log the result.

    Row snapshots come from both the exported archive and the store's archive. They have no category or supplier,
    so those columns stay null. Returns the outcomes of all requests processed so far.
    """
    store = Store(spark, data_dir, store_dir)
    pending_requests = store.unseen(
        RESTORE_OUTCOMES, store.read(RESTORE_REQUESTS)
    ).distinct()
    snapshots = union_by_name(
        [store.read(ARCHIVED_RECORDS), store.read(DELETED_RECORDS_ARCHIVE)]
    )
    outcomes = staged(
        recovery.validate_restore_requests(
            pending_requests, snapshots, store.read(PRODUCTS)
        ).withColumn("op", F.lit("RESTORE"))
    )
    with store.step():
        store.append(
            PRODUCTS,
            outcomes.filter(F.col("status") == "OK").select(
                "product_id", *RESTORED_COLUMNS
            ),
        )
        store.append(RESTORE_OUTCOMES, catalogue.with_message(outcomes))
        log_events(store, audit.request_entries(outcomes, source=RESTORE_REQUESTS))
        save_id_high_water_mark(
            store, PRODUCTS, get_id_high_water_mark(store, PRODUCTS)
        )
    return store.read(RESTORE_OUTCOMES).drop("message")


def retry_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load new categories, suppliers and warehouses, then retry the quarantined product and stock rows.

    Products are loaded first because stock rows may reference them. Loaded rows are removed from quarantine; the
    rest remain with an updated reason. Rows that other jobs rejected only for a missing parent are also retried,
    under negative IDs, and stock movements are booked for order lines previously rejected for having no warehouse.
    Returns the outcome of every row retried in this run.
    """
    store = Store(spark, data_dir, store_dir)
    quarantined = store.read(QUARANTINED_RECORDS)
    pending = staged(union_by_name([quarantined, _read_retryable_rejects(store)]))
    is_loaded = F.col("outcome") == LOADED

    def get_pending_rows(table: Table) -> DataFrame:
        return pending.filter(F.col("target_table") == table.name)

    with store.step():
        store.append_missing(WAREHOUSES, store.read(NEW_WAREHOUSES))
        merge_master_lists(store)
        max_product_id = get_id_high_water_mark(
            store,
            PRODUCTS,
            at_least=max(pending.agg(F.max("product_id")).first()[0] or 0, 0),
        )
        reference_dfs = map(store.read, (PRODUCT_CATEGORIES, SUPPLIERS, PRODUCTS))
        products = recovery.validate_quarantined_products(
            get_pending_rows(PRODUCTS), *reference_dfs, max_product_id
        )
        store.append(
            PRODUCTS, _to_table_rows(store, products.filter(is_loaded), PRODUCTS)
        )
        reference_dfs = map(store.read, (WAREHOUSES, PRODUCTS, INVENTORY))
        stock_rows = staged(
            recovery.validate_quarantined_stock(
                get_pending_rows(INVENTORY), *reference_dfs
            )
        )
        store.append(
            INVENTORY, _to_table_rows(store, stock_rows.filter(is_loaded), INVENTORY)
        )

        validated = union_by_name([products, stock_rows])
        outcomes = validated.select("quarantine_id", "outcome")
        remaining = quarantined.join(outcomes, "quarantine_id", "left").filter(
            ~is_loaded.eqNullSafe(True)
        )
        store.replace(
            QUARANTINED_RECORDS,
            remaining.withColumn("reason", F.coalesce("outcome", "reason")),
        )
        _delete_loaded_rejects(store, validated.filter(is_loaded & F.col("rejected")))
        _book_quarantined_lines(store)
    price = F.when(
        is_loaded & (F.col("target_table") == PRODUCTS.name),
        F.col("unit_price").try_cast(MONEY_TYPE),
    )
    return validated.select(
        "quarantine_id",
        "target_table",
        "outcome",
        "product_id",
        price.alias("unit_price"),
    )


def _reject_id(table: Table) -> Column:
    return (
        F.xxhash64(F.lit(table.name), *table.key)
        .bitwiseOR(-(2**63))
        .alias("quarantine_id")
    )


def _read_retryable_rejects(store: Store) -> DataFrame:
    """Read rows rejected only for a missing parent into the quarantine schema. Typed rows keep their ``row_data``."""

    def parse_rejects(
        table: Table, json_column: str, fields: Iterable[Field], *extra_exprs: str
    ) -> DataFrame:
        raw_values = F.from_json(json_column, "map<string, string>")
        parsed_columns = (
            parse_as(raw_values[field.name], field.type).alias(field.name)
            for field in fields
        )
        df = store.read(table).filter(
            F.col("reason").rlike(_MISSING_PARENTS_ONLY_PATTERN)
        )
        return df.select(_reject_id(table), *parsed_columns, *map(F.expr, extra_exprs))

    record_fields = list(map(PRODUCTS.field, ENTITY_COLUMNS[PRODUCT]))
    row_fields = [*record_fields, *map(INVENTORY.field, INVENTORY.key)]
    rejects = [
        parse_rejects(
            REJECTED_RECORDS,
            "record_data",
            record_fields,
            f"'{PRODUCTS.name}' AS target_table",
        ),
        parse_rejects(
            REJECTED_ROWS,
            "row_data",
            row_fields,
            "table_name AS target_table",
            "row_data",
        ),
    ]
    retryable = union_by_name(rejects).filter(
        F.col("target_table").isin(PRODUCTS.name, INVENTORY.name)
    )
    return retryable.withColumns(
        {
            "quarantined_at": timestamp_ntz_literal(store.run_time),
            "rejected": F.lit(True),
        }
    )


def _to_table_rows(store: Store, loaded: DataFrame, table: Table) -> DataFrame:
    """Convert rows to the table's schema, deserializing ``row_data`` if present and applying defaults otherwise."""
    deserialized = (
        loaded.filter("row_data IS NOT NULL")
        .select(F.from_json("row_data", table.ddl).alias("row"))
        .select("row.*")
    )
    return table.conform(loaded.filter("row_data IS NULL"), store.run_time).unionByName(
        deserialized
    )


def _delete_loaded_rejects(store: Store, loaded: DataFrame) -> None:
    if loaded.isEmpty():
        return
    rejected_records, rejected_rows = (
        store.read(table).select("*", _reject_id(table))
        for table in (REJECTED_RECORDS, REJECTED_ROWS)
    )
    loaded_lookup = loaded.selectExpr(
        "quarantine_id", "product_id AS record_id", "product_name AS record_name"
    )
    store.append(
        LOADED_RECORDS,
        rejected_records.filter(F.col("entity") == PRODUCT).join(
            loaded_lookup, "quarantine_id"
        ),
    )
    store.replace(
        REJECTED_RECORDS,
        rejected_records.join(loaded_lookup, "quarantine_id", "left_anti"),
    )
    store.replace(
        REJECTED_ROWS, rejected_rows.join(loaded_lookup, "quarantine_id", "left_anti")
    )


def _book_quarantined_lines(store: Store) -> None:
    is_missing_warehouse = (F.col("check_name") == STOCK_CHECK) & (
        F.col("reason") == NO_WAREHOUSE
    )
    rejected = store.read(REJECTED_ROWS)
    lines = rejected.filter(is_missing_warehouse).select(
        F.from_json("row_data", ORDER_CHANGES.ddl).alias("row")
    )
    if not lines.isEmpty():
        store.replace(REJECTED_ROWS, rejected.filter(~is_missing_warehouse))
        book_stock_movements(store, lines.select("row.*"))
