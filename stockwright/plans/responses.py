"""Jobs that fetch products and customers from partners over HTTP, and load the saved responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.periods import timestamp_ntz_literal
from stockwright.operators import loading
from stockwright.operators.groups import union_by_name
from stockwright.operators.loading import CUSTOMER, PRODUCT
from stockwright.plans import loader
from stockwright.schema import (
    DELIVERIES,
    ID_TYPE,
    TIMESTAMP_TYPE,
    TEXT_TYPE,
    Field,
    Table,
    make_fields,
)
from stockwright.sources import records
from stockwright.sources.http import FetchConfig
from stockwright.sources.store import Store
from stockwright.staging import run_concurrently

FETCHED_RESPONSES = Table(
    "fetched_responses", (*DELIVERIES.fields, Field("error")), key=DELIVERIES.key
)

# Processing status of each response: read, failed, unreadable or unknown_type.
RESPONSE_LEDGER = Table(
    "response_ledger",
    make_fields(
        delivery_id=ID_TYPE,
        received_at=TIMESTAMP_TYPE,
        source_name=TEXT_TYPE,
        http_status="int",
        status=TEXT_TYPE,
    ),
    key=("delivery_id",),
)

_DATA_TYPES = {PRODUCT: "products", CUSTOMER: "customers"}
_VALIDATION_RULES = {
    PRODUCT: loading.product_problem,
    CUSTOMER: loading.customer_problem,
}


def api_fetch(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fetcher: FetchConfig | None = None,
) -> DataFrame:
    """Refetch every known product and customer URL, and save the responses for ``api_payload_load``."""
    store = Store(spark, data_dir, store_dir)
    exported_df = _read_exported_responses(store).filter(
        F.col("data_type").isin(*_DATA_TYPES.values())
    )
    return fetch_responses(
        store,
        exported_df.select("source_name", "data_type").distinct(),
        fetcher or FetchConfig(),
    )


def fetch_responses(store: Store, urls: DataFrame, fetcher: FetchConfig) -> DataFrame:
    """Fetch each ``(source_name, data_type)`` row, save the responses and return the status of each request."""
    run_timestamp = timestamp_ntz_literal(store.run_time)
    requests_df = urls.withColumns(
        {"channel": F.lit("api"), "received_at": run_timestamp}
    )
    requests_df = requests_df.withColumn(
        "delivery_id", F.xxhash64("source_name", "data_type", "received_at")
    )
    store.append(FETCHED_RESPONSES, fetcher.fetch(requests_df, "source_name"))
    responses_df = store.read(FETCHED_RESPONSES).filter(
        F.col("received_at") == run_timestamp
    )
    return responses_df.selectExpr(
        "source_name AS url",
        "data_type",
        "http_status",
        "length(payload) AS size_bytes",
        "error",
    )


def api_payload_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load unprocessed HTTP responses as the requested entity type, and return each record's outcome.

    A record is ``INVALID`` if it fails the entity's validation rule, ``REJECTED`` if it violates a table
    constraint, and ``LOADED`` otherwise.
    """
    store = Store(spark, data_dir, store_dir)
    responses_df = store.unseen(
        RESPONSE_LEDGER,
        union_by_name([_read_exported_responses(store), store.read(FETCHED_RESPONSES)]),
    )
    is_success = F.col("http_status") < 400

    def parse_and_validate(entity: str) -> DataFrame:
        records_df = records.parse_json_records(
            responses_df.filter(
                is_success & (F.col("data_type") == _DATA_TYPES[entity])
            )
        )
        validated_df = loader.validate_entity_records(
            store, entity, records_df.withColumn("reason", _VALIDATION_RULES[entity]())
        )
        return validated_df.withColumn("data_type", F.lit(_DATA_TYPES[entity]))

    status = (
        F.when(~is_success.eqNullSafe(True), "failed")
        .when(
            ~F.col("data_type").isin(*_DATA_TYPES.values()).eqNullSafe(True),
            "unknown_type",
        )
        .when(~records.is_json_array(), "unreadable")
        .otherwise("read")
    )
    with store.step():
        store.append(RESPONSE_LEDGER, responses_df.withColumn("status", status))
        records_by_entity = run_concurrently(spark, parse_and_validate, _DATA_TYPES)
        loader.write_records(store, records_by_entity)

    records_df = union_by_name(records_by_entity.values()).withColumn(
        "record_name", F.coalesce("product_name", "company_name")
    )
    is_loaded = F.col("reason").isNull()
    outcome = (
        F.when(is_loaded, "LOADED")
        .when(F.col("reason").isin(*loading.ROUTING_ERRORS), "INVALID")
        .otherwise("REJECTED")
    )
    value_columns = (
        F.when(is_loaded, F.col(name)).alias(name)
        for name in ("record_name", "unit_price", "email")
    )
    return records_df.select(
        *records.RECORD_KEY, "data_type", outcome.alias("outcome"), *value_columns
    )


def _read_exported_responses(store: Store) -> DataFrame:
    return store.read(DELIVERIES).filter(F.col("channel") == "api")
