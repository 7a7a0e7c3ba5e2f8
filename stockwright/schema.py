"""Declarative schemas for the business tables and feeds: columns, keys, constraints and defaults.

All reads, writes and constraint checks are driven by these definitions.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

ID_TYPE = "bigint"
COUNT_TYPE = "bigint"
TEXT_TYPE = "string"
DATE_TYPE = "date"
TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(18,2)"
EXACT_TOTAL_TYPE = "decimal(38,5)"
AMOUNT_TYPE = "decimal(26,5)"
QUANTITY_TYPE = "decimal(15,3)"
QUANTITY_TOTAL_TYPE = "decimal(25,3)"
FRACTION_TYPE = "decimal(3,2)"

RUN_TIME = "<run time>"

# Ranges of consecutive ids are assigned to buckets round-robin, so recent orders or products span only a few buckets.
PARTITION_BY_ORDER = "pmod(order_id >> 16, {buckets})"
PARTITION_BY_PRODUCT = "pmod(product_id >> 16, {buckets})"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL literal or ``RUN_TIME``; ``parent`` is a foreign key's target table."""

    name: str
    type: str = TEXT_TYPE
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition`` is the SQL partitioning expression, used to rewrite only changed partitions.

    ``arrives_in_order`` means each write task already holds rows from only a few partitions, so the shuffle is skipped.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    exported: bool = False
    arrives_in_order: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame, run_time: datetime) -> DataFrame:
        """Cast ``df`` to this table's schema. Missing columns get their default; existing nulls are preserved."""
        input_columns = set(df.columns)

        def value_sql(field: Field) -> str:
            if field.name in input_columns:
                return field.name
            return (
                f"'{run_time}'"
                if field.default == RUN_TIME
                else field.default or "NULL"
            )

        return df.selectExpr(
            *(f"CAST({value_sql(f)} AS {f.type}) AS {f.name}" for f in self.fields)
        )


def make_fields(**column_types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from column names and types."""
    return tuple(Field(name, data_type) for name, data_type in column_types.items())


_AUDIT_FIELDS = (
    Field("created_at", TIMESTAMP_TYPE, default=RUN_TIME),
    Field("updated_at", TIMESTAMP_TYPE, default=RUN_TIME),
)
_LOCATION_FIELDS = (
    Field("address", max_length=200),
    Field("city", max_length=50),
    Field("country", max_length=50),
)
_COMPANY_FIELDS = (
    Field("company_name", required=True, max_length=100),
    Field("contact_name", max_length=100),
    Field("phone", max_length=20),
    Field("email", max_length=100),
    *_LOCATION_FIELDS,
)

PRODUCT_CATEGORIES = Table(
    "product_categories",
    (
        Field("category_id", ID_TYPE, required=True),
        Field("category_name", required=True, max_length=100),
        Field("description", max_length=500),
        *_AUDIT_FIELDS,
    ),
    key=("category_id",),
    exported=True,
)

SUPPLIERS = Table(
    "suppliers",
    (Field("supplier_id", ID_TYPE, required=True), *_COMPANY_FIELDS, *_AUDIT_FIELDS),
    key=("supplier_id",),
    exported=True,
)

CUSTOMERS = Table(
    "customers",
    (Field("customer_id", ID_TYPE, required=True), *_COMPANY_FIELDS, *_AUDIT_FIELDS),
    key=("customer_id",),
    exported=True,
)

WAREHOUSES = Table(
    "warehouses",
    (
        Field("warehouse_id", ID_TYPE, required=True),
        Field("warehouse_name", required=True, max_length=100),
        *_LOCATION_FIELDS,
        *_AUDIT_FIELDS,
    ),
    key=("warehouse_id",),
    exported=True,
)

EMPLOYEES = Table(
    "employees",
    (
        Field("employee_id", ID_TYPE, required=True),
        Field("first_name", required=True, max_length=50),
        Field("last_name", required=True, max_length=50),
        Field("email", max_length=100),
        Field("phone", max_length=20),
        Field("hire_date", DATE_TYPE, required=True),
        Field("job_title", max_length=100),
        Field("salary", MONEY_TYPE),
        Field("manager_id", ID_TYPE, parent="employees"),
        Field("national_id"),
        *_AUDIT_FIELDS,
    ),
    key=("employee_id",),
    exported=True,
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID_TYPE, required=True),
        Field("product_name", required=True, max_length=100),
        Field("category_id", ID_TYPE, parent="product_categories"),
        Field("supplier_id", ID_TYPE, parent="suppliers"),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("units_in_stock", QUANTITY_TYPE, default="0"),
        Field("units_on_order", QUANTITY_TYPE, default="0"),
        Field("reorder_level", QUANTITY_TYPE, default="0"),
        Field("discontinued", "tinyint", default="0"),
        *_AUDIT_FIELDS,
    ),
    key=("product_id",),
    partition=PARTITION_BY_PRODUCT,
    exported=True,
)

ORDER_HEADERS = Table(
    "order_headers",
    (
        Field("order_id", ID_TYPE, required=True),
        Field("customer_id", ID_TYPE, parent="customers"),
        Field("employee_id", ID_TYPE, parent="employees"),
        Field("order_date", TIMESTAMP_TYPE, default=RUN_TIME),
        Field("required_date", TIMESTAMP_TYPE),
        Field("shipped_date", TIMESTAMP_TYPE),
        Field("ship_address", max_length=200),
        Field("ship_city", max_length=50),
        Field("ship_country", max_length=50),
        Field("status", max_length=20, default="'NEW'"),
        *_AUDIT_FIELDS,
        # Set when a change is merged. Exports don't include this column, so it is read as null.
        Field("last_change_id", ID_TYPE),
    ),
    key=("order_id",),
    partition=PARTITION_BY_ORDER,
    exported=True,
)

ORDER_DETAILS = Table(
    "order_details",
    (
        Field("order_id", ID_TYPE, required=True, parent="order_headers"),
        Field("product_id", ID_TYPE, required=True, parent="products"),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("quantity", QUANTITY_TYPE, required=True),
        Field("discount", FRACTION_TYPE, default="0"),
        *_AUDIT_FIELDS,
        Field("last_change_id", ID_TYPE),
    ),
    key=("order_id", "product_id"),
    partition=PARTITION_BY_ORDER,
    exported=True,
)

INVENTORY = Table(
    "inventory",
    (
        Field("warehouse_id", ID_TYPE, required=True, parent="warehouses"),
        Field("product_id", ID_TYPE, required=True, parent="products"),
        # Stock is a sum of inventory movements, so it needs a wider decimal type than an order line quantity.
        Field("quantity", QUANTITY_TOTAL_TYPE, default="0"),
        *_AUDIT_FIELDS,
    ),
    key=("warehouse_id", "product_id"),
    partition=PARTITION_BY_PRODUCT,
    exported=True,
)

# In foreign key dependency order: parent tables before child tables.
BUSINESS_TABLES = {
    table.name: table
    for table in (
        PRODUCT_CATEGORIES,
        SUPPLIERS,
        CUSTOMERS,
        WAREHOUSES,
        PRODUCTS,
        EMPLOYEES,
        INVENTORY,
        ORDER_HEADERS,
        ORDER_DETAILS,
    )
}

ORDER_CHANGES = Table(
    "order_changes",
    make_fields(
        change_id=ID_TYPE,
        changed_at=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
        entity=TEXT_TYPE,
        op=TEXT_TYPE,
        order_id=ID_TYPE,
        product_id=ID_TYPE,
        unit_price=MONEY_TYPE,
        quantity=QUANTITY_TYPE,
        discount=FRACTION_TYPE,
        customer_id=ID_TYPE,
        employee_id=ID_TYPE,
        order_date=TIMESTAMP_TYPE,
        required_date=TIMESTAMP_TYPE,
        shipped_date=TIMESTAMP_TYPE,
        ship_address=TEXT_TYPE,
        ship_city=TEXT_TYPE,
        ship_country=TEXT_TYPE,
        status=TEXT_TYPE,
        user_name=TEXT_TYPE,
    ),
    key=("change_id",),
    exported=True,
)

PRODUCT_REQUESTS = Table(
    "product_requests",
    make_fields(
        request_id=ID_TYPE,
        requested_at=TIMESTAMP_TYPE,
        op=TEXT_TYPE,
        product_id=ID_TYPE,
        product_name=TEXT_TYPE,
        category_id=ID_TYPE,
        supplier_id=ID_TYPE,
        unit_price="decimal(18,4)",
        units_in_stock=QUANTITY_TYPE,
        reorder_level=QUANTITY_TYPE,
        user_name=TEXT_TYPE,
    ),
    key=("request_id",),
    exported=True,
)

DELIVERIES = Table(
    "deliveries",
    make_fields(
        delivery_id=ID_TYPE,
        received_at=TIMESTAMP_TYPE,
        channel=TEXT_TYPE,
        source_name=TEXT_TYPE,
        data_type=TEXT_TYPE,
        http_status="int",
        payload="binary",
    ),
    key=("delivery_id",),
    exported=True,
)

# Each audit event records an operation triggered by one row of ``source_table``, such as a request.
OPERATION_LOGS = Table(
    "operation_logs",
    (
        *make_fields(
            log_id=ID_TYPE,
            table_name=TEXT_TYPE,
            operation_type=TEXT_TYPE,
            source_table=TEXT_TYPE,
            source_id=ID_TYPE,
            record_id=ID_TYPE,
        ),
        Field("operation_date", TIMESTAMP_TYPE, default=RUN_TIME),
        Field("user_name"),
        Field("additional_info", max_length=4000),
    ),
    key=("source_id", "source_table", "table_name", "operation_type"),
)

DELETED_RECORDS_ARCHIVE = Table(
    "deleted_records_archive",
    make_fields(
        archive_id=ID_TYPE,
        table_name=TEXT_TYPE,
        record_id=ID_TYPE,
        record_data=TEXT_TYPE,
        deletion_date=TIMESTAMP_TYPE,
        deleted_by=TEXT_TYPE,
    ),
    key=("archive_id",),
)

SALES_FACTS = Table(
    "sales_facts",
    make_fields(
        order_id=ID_TYPE,
        product_id=ID_TYPE,
        order_date=TIMESTAMP_TYPE,
        order_month=DATE_TYPE,
        customer_id=ID_TYPE,
        product_name=TEXT_TYPE,
        category_name=TEXT_TYPE,
        quantity=QUANTITY_TYPE,
        unit_price=MONEY_TYPE,
        amount=AMOUNT_TYPE,
    ),
    key=("order_id", "product_id"),
    partition="order_month",
)

# A row with null category_id and product_id is the overall summary for its period.
SALES_SUMMARIES = Table(
    "sales_summaries",
    (
        *make_fields(
            summary_id=ID_TYPE,
            period_type=TEXT_TYPE,
            period_start=DATE_TYPE,
            period_end=DATE_TYPE,
        ),
        Field("category_id", ID_TYPE, parent="product_categories"),
        Field("product_id", ID_TYPE, parent="products"),
        *make_fields(
            total_quantity=QUANTITY_TOTAL_TYPE,
            total_revenue=MONEY_TOTAL_TYPE,
            avg_order_value=MONEY_TOTAL_TYPE,
            top_selling_product=TEXT_TYPE,
            top_selling_category=TEXT_TYPE,
        ),
        Field("created_at", TIMESTAMP_TYPE, default=RUN_TIME),
    ),
    key=("period_type", "period_start", "category_id", "product_id"),
)

# Quarantine table for typed rows: stores each full row as JSON, with its rejection reason.
REJECTED_ROWS = Table(
    "rejected_rows",
    make_fields(
        check_name=TEXT_TYPE,
        table_name=TEXT_TYPE,
        row_key=TEXT_TYPE,
        reason=TEXT_TYPE,
        row_data=TEXT_TYPE,
    ),
    key=("check_name", "table_name", "row_key"),
)

# Exported tables read only by the recovery jobs.
ARCHIVED_RECORDS = Table(
    "archived_records",
    DELETED_RECORDS_ARCHIVE.fields,
    key=("archive_id",),
    exported=True,
)

NEW_WAREHOUSES = Table(
    "new_warehouses", WAREHOUSES.fields, key=WAREHOUSES.key, exported=True
)

RESTORE_REQUESTS = Table(
    "restore_requests",
    make_fields(
        request_id=ID_TYPE,
        requested_at=TIMESTAMP_TYPE,
        product_id=ID_TYPE,
        user_name=TEXT_TYPE,
    ),
    key=("request_id",),
    exported=True,
)

QUARANTINED_RECORDS = Table(
    "quarantined_records",
    make_fields(
        quarantine_id=ID_TYPE,
        quarantined_at=TIMESTAMP_TYPE,
        target_table=TEXT_TYPE,
        reason=TEXT_TYPE,
        product_id=ID_TYPE,
        product_name=TEXT_TYPE,
        category_id=ID_TYPE,
        supplier_id=ID_TYPE,
        unit_price="decimal(18,4)",
        warehouse_id=ID_TYPE,
        quantity=QUANTITY_TYPE,
    ),
    key=("quarantine_id",),
    exported=True,
)
