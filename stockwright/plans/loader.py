"""Shared ingestion logic: validating records, writing them and maintaining the file ledger.

Each record is tracked in ``loaded_records``, with the ID of its target row, or in ``rejected_records``, with
the rejection reason. Each file load attempt adds a row to ``file_ledger``, and only failed files are retried.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators import loading
from stockwright.operators.groups import get_latest_per_group, union_by_name
from stockwright.operators.loading import (
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    REJECTED,
    filter_accepted,
)
from stockwright.plans.common import get_id_high_water_mark, with_surrogate_ids
from stockwright.schema import (
    COUNT_TYPE,
    CUSTOMERS,
    EMPLOYEES,
    ID_TYPE,
    TIMESTAMP_TYPE,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    SUPPLIERS,
    TEXT_TYPE,
    Table,
    make_fields,
)
from stockwright.sources import landing, records
from stockwright.sources.store import Store
from stockwright.staging import run_concurrently, staged

LOADED_RECORDS = Table(
    "loaded_records",
    make_fields(
        delivery_id=ID_TYPE,
        seq=ID_TYPE,
        entity=TEXT_TYPE,
        record_name=TEXT_TYPE,
        record_id=ID_TYPE,
    ),
    key=("delivery_id", "seq"),
)

REJECTED_RECORDS = Table(
    "rejected_records",
    make_fields(
        delivery_id=ID_TYPE,
        source_name=TEXT_TYPE,
        seq=ID_TYPE,
        entity=TEXT_TYPE,
        reason=TEXT_TYPE,
        record_data=TEXT_TYPE,
    ),
    key=("delivery_id", "seq"),
)

FILE_LEDGER = Table(
    "file_ledger",
    make_fields(
        delivery_id=ID_TYPE,
        attempt=COUNT_TYPE,
        received_at=TIMESTAMP_TYPE,
        source_name=TEXT_TYPE,
        name=TEXT_TYPE,
        digest=TEXT_TYPE,
        converted="boolean",
        status=TEXT_TYPE,
        stored_name=TEXT_TYPE,
        records=COUNT_TYPE,
        products_loaded=COUNT_TYPE,
        customers_loaded=COUNT_TYPE,
        employees_loaded=COUNT_TYPE,
        rejected=COUNT_TYPE,
    ),
    key=("delivery_id", "attempt"),
)

# Listing metadata for files already read and for day folders with no new files. Both are skipped
# until their size or modification time changes.
SEEN_ENTRIES = Table(
    "seen_entries",
    make_fields(
        name=TEXT_TYPE,
        size=COUNT_TYPE,
        modified_at=TIMESTAMP_TYPE,
        digest=TEXT_TYPE,
        sighting=ID_TYPE,
    ),
    key=tuple(landing.LISTING_COLUMNS),
)

_PARTIAL_LOAD_FLAG_KEY = "loader/partly_loaded_files"

# Maps each entity to its target table and the column used as ``record_name``.
_ENTITY_TARGETS = {
    PRODUCT: (PRODUCTS, "product_name"),
    CUSTOMER: (CUSTOMERS, "company_name"),
    EMPLOYEE: (EMPLOYEES, "last_name"),
}


@dataclass(frozen=True)
class FileBatch:
    """A batch of files: one metadata row per file in ``described``, and the ``blocks`` of fully readable files."""

    described: DataFrame
    blocks: DataFrame


def load_folder(store: Store, folder: str, entries: DataFrame) -> None:
    """Classify and load the new CSV and JSON files in or under ``entries`` in one transaction."""
    with store.step():
        batch = read_new_files(store, folder, entries)
        if not batch.described.isEmpty():
            _load_file_batch(store, batch)


def retry_files(store: Store, folder: str, code_page: str | None) -> None:
    """Reload the files whose latest attempt failed, in one transaction.

    Files whose content has since changed are skipped because they count as new deliveries.
    """
    failed_files = staged(
        read_latest_attempts(store).filter(F.col("status") == "error")
    )
    next_attempts = failed_files.select(
        "delivery_id", "digest", (F.col("attempt") + 1).alias("attempt")
    )
    blocks, file_metadata = _read_files(failed_files, folder, code_page)
    _load_file_batch(
        store,
        _files(blocks, file_metadata.join(next_attempts, ["delivery_id", "digest"])),
    )


def read_latest_attempts(store: Store) -> DataFrame:
    return get_latest_per_group(store.read(FILE_LEDGER), ["delivery_id"], ["attempt"])


def read_new_files(
    store: Store, folder: str, entries: DataFrame, file_filter: Column | None = None
) -> FileBatch:
    """Read new deliveries matching the optional ``file_filter`` and mark them as seen. Call within ``store.step()``.

    A file with the same name and digest as when it was last read is the same delivery, regardless of its
    modification time, so touching, copying or restoring the folder does not load duplicates.
    """
    seen_entries = store.read(SEEN_ENTRIES)
    listing = landing.expand_day_folders(
        entries.join(seen_entries, landing.LISTING_COLUMNS, "left_anti"), folder
    )
    new_entries = listing.join(seen_entries, landing.LISTING_COLUMNS, "left_anti").join(
        store.read(FILE_LEDGER), "delivery_id", "left_anti"
    )
    new_entries = staged(
        new_entries.filter(landing.is_folder() | records.file_format().isNotNull())
    )
    pending_files = new_entries.filter(~landing.is_folder())
    blocks, file_metadata = _read_files(
        pending_files if file_filter is None else pending_files.filter(file_filter),
        folder,
    )

    pending_folders = pending_files.select(
        F.concat(F.substring_index("name", "/", 1), F.lit("/")).alias("name")
    ).distinct()
    up_to_date_folders = new_entries.filter(
        landing.is_folder() & F.col("modified_at").isNotNull()
    ).join(pending_folders, "name", "left_anti")
    scanned_entries = union_by_name(
        [
            pending_files.join(file_metadata.select("name", "digest"), "name"),
            up_to_date_folders,
        ]
    )
    if not new_entries.isEmpty():
        store.append(
            SEEN_ENTRIES, with_surrogate_ids(store, scanned_entries, "sighting")
        )

    previous_versions = get_latest_per_group(
        seen_entries.join(file_metadata, "name", "left_semi"), ["name"], ["sighting"]
    )
    return _files(
        blocks,
        file_metadata.join(
            previous_versions, ["name", "digest"], "left_anti"
        ).withColumn("attempt", F.lit(1)),
    )


def load_entity(store: Store, entity: str, classified_records: DataFrame) -> DataFrame:
    """Load one entity's records and return the accepted ones. The source files remain pending for other entities."""
    with store.step():
        store.set_mark(_PARTIAL_LOAD_FLAG_KEY, 1)
        validated = validate_entity_records(
            store, entity, filter_unprocessed(store, classified_records)
        )
        write_records(store, {entity: validated})
    return filter_accepted(validated)


def filter_unprocessed(store: Store, incoming_records: DataFrame) -> DataFrame:
    """Drop records that were already loaded or rejected.

    Only needed after a partial load; otherwise the file ledger already prevents reprocessing.
    """
    if not store.mark(_PARTIAL_LOAD_FLAG_KEY):
        return incoming_records
    return incoming_records.join(
        _read_record_outcomes(store), records.RECORD_KEY, "left_anti"
    )


def validate_entity_records(
    store: Store, entity: str, classified_records: DataFrame
) -> DataFrame:
    """Validate one entity's records against the stored tables and assign new IDs where needed."""
    if entity == PRODUCT:
        validated = loading.validate_products(
            classified_records, store.read(PRODUCT_CATEGORIES), store.read(SUPPLIERS)
        )
        return loading.assign_sequential_ids(
            validated, "product_id", get_id_high_water_mark(store, PRODUCTS)
        )
    if entity == CUSTOMER:
        return loading.assign_sequential_ids(
            loading.validate_customers(classified_records),
            "customer_id",
            get_id_high_water_mark(store, CUSTOMERS),
        )
    if entity == EMPLOYEE:
        return loading.validate_employees(classified_records, store.read(EMPLOYEES))
    return loading.reject_unmatched(classified_records)


def write_records(store: Store, validated_by_entity: dict[str, DataFrame]) -> DataFrame:
    """Append accepted records to their tables and quarantine the rest. Returns all records with their ``entity``."""
    outcomes = []
    with store.step():
        for entity, validated in validated_by_entity.items():
            entity_exprs = [f"'{entity}' AS entity"]
            if entity in _ENTITY_TARGETS:
                table, name_col = _ENTITY_TARGETS[entity]
                store.append(table, filter_accepted(validated))
                entity_exprs += [
                    f"{table.key[0]} AS record_id",
                    f"{name_col} AS record_name",
                ]
            outcomes.append(
                validated.selectExpr(
                    "delivery_id",
                    "source_name",
                    "seq",
                    "fields",
                    "reason",
                    *entity_exprs,
                )
            )
        all_outcomes = union_by_name(outcomes)
        store.append(LOADED_RECORDS, filter_accepted(all_outcomes))
        store.append(REJECTED_RECORDS, rejected_records(all_outcomes))
    return all_outcomes


def write_file_batch(
    store: Store,
    batch: FileBatch,
    validated_by_entity: dict[str, DataFrame],
    stored_name: Column,
) -> None:
    """Write the batch's validated records and add each file to the ledger under ``stored_name``.

    A file gets the ``error`` status only if it cannot be decoded or parsed. A readable file is archived
    even if all of its records are rejected.
    """
    status = F.when(F.col("readable"), "archive").otherwise("error")
    file_metadata = batch.described.withColumns(
        {"status": status, "stored_name": stored_name}
    )
    is_loaded = F.col("reason").isNull()
    count_exprs = [
        F.count("*").alias("records"),
        *(
            F.count_if(is_loaded & (F.col("entity") == entity)).alias(
                f"{entity}s_loaded"
            )
            for entity in _ENTITY_TARGETS
        ),
        F.count_if(~is_loaded).alias("rejected"),
    ]
    with store.step():
        outcomes = write_records(store, validated_by_entity)
        if store.mark(_PARTIAL_LOAD_FLAG_KEY):
            outcomes = _read_record_outcomes(store)
        counts_per_file = outcomes.groupBy("delivery_id").agg(*count_exprs)
        store.append(
            FILE_LEDGER,
            file_metadata.join(counts_per_file, "delivery_id", "left").fillna(0),
        )


def rejected_records(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).withColumn(
        "record_data", F.to_json("fields")
    )


def _read_files(
    listing: DataFrame, folder: str, code_page: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of the listed files and one metadata row per file that could be opened."""
    blocks = landing.read_blocks(listing, folder, code_page)
    blocks = staged(
        blocks.withColumn("readable", records.is_readable()), large_rows=True
    )
    file_aggs = F.every("readable").alias("readable"), F.max_by("digest", "part").alias(
        "digest"
    )
    return blocks, staged(
        blocks.groupBy(*records.ORIGIN_COLUMNS, "name", "converted").agg(*file_aggs)
    )


def _files(blocks: DataFrame, file_metadata: DataFrame) -> FileBatch:
    return FileBatch(
        file_metadata,
        blocks.join(
            file_metadata.filter("readable").select("name"), "name", "left_semi"
        ),
    )


def _load_file_batch(store: Store, batch: FileBatch) -> None:
    classified_records = staged(
        loading.classify_records(
            filter_unprocessed(store, records.parse_file_records(batch.blocks))
        ).sortWithinPartitions("entity")
    )

    def validate_entity(entity: str) -> DataFrame:
        return validate_entity_records(
            store, entity, classified_records.filter(F.col("entity") == entity)
        )

    validated_by_entity = run_concurrently(
        store.spark, validate_entity, [*_ENTITY_TARGETS, REJECTED]
    )
    stored_name = F.regexp_replace(
        "source_name", r"(\.[^.]*)\z", f"_{store.run_time:%Y%m%d_%H%M%S}$1"
    )
    write_file_batch(store, batch, validated_by_entity, stored_name)


def _read_record_outcomes(store: Store) -> DataFrame:
    return union_by_name([store.read(LOADED_RECORDS), store.read(REJECTED_RECORDS)])
