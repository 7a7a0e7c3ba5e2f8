"""Validate and route raw records, and parse them into product, customer or employee rows.

Routing depends only on a record's structure and is lenient: a price of ``nan`` still routes to products.
Column constraints and keys are checked afterwards. A validated record has a ``reason``, null if it is accepted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.parsing import (
    UNSIGNED_NUMBER_PATTERN,
    is_full_match,
    parse_as,
)
from stockwright.functions.planning import optimization_barrier
from stockwright.functions.text import is_email
from stockwright.operators.constraints import (
    column_violations,
    concat_reasons,
    with_parent_exists,
)
from stockwright.operators.ordering import with_row_numbers
from stockwright.operators.uniqueness import deduplicate_on_either_key
from stockwright.schema import CUSTOMERS, EMPLOYEES, PRODUCTS, TEXT_TYPE, Table
from stockwright.sources.records import ORIGIN_COLUMNS, RECORD_KEY, RECORD_ORDER
from stockwright.staging import materialize, staged

PRODUCT = "product"
CUSTOMER = "customer"
EMPLOYEE = "employee"
REJECTED = "rejected"

# The fields loaded for each entity type. All others are ignored.
ENTITY_COLUMNS = {
    PRODUCT: ("product_name", "unit_price", "category_id", "supplier_id"),
    CUSTOMER: (
        "company_name",
        "contact_name",
        "email",
        "phone",
        "address",
        "city",
        "country",
    ),
    EMPLOYEE: (
        "employee_id",
        "first_name",
        "last_name",
        "email",
        "hire_date",
        "job_title",
        "salary",
    ),
}
ROUTING_ERRORS = (
    "MISSING_FIELD",
    "BAD_NAME",
    "BAD_PRICE",
    "NEGATIVE_PRICE",
    "BAD_EMAIL",
)
PRODUCT_COUNT_COLUMNS = (
    "units_in_stock",
    "units_on_order",
    "reorder_level",
    "discontinued",
)


def text(name: str) -> Column:
    return F.expr(f"fields['{name}']")


def has(name: str) -> Column:
    return F.expr(f"map_contains_key(fields, '{name}')")


def kind(name: str) -> Column:
    """Return the JSON type of a field that is present in the record."""
    return F.expr(f"coalesce(kinds['{name}'], 'string')")


def product_problem() -> Column:
    """Return the error code that prevents routing a record as a product, or null."""
    price = F.coalesce(text("unit_price"), F.lit(""))
    return (
        F.when(~(has("product_name") & has("unit_price")), "MISSING_FIELD")
        .when(_is_invalid_name(PRODUCTS, "product_name"), "BAD_NAME")
        .when(
            ~is_full_match(
                price, f"(?i) *[+-]?(?:{UNSIGNED_NUMBER_PATTERN}|nan|inf|infinity) *"
            ),
            "BAD_PRICE",
        )
        .when(price.rlike(r"(?i)\A *-(?:[0.]*[1-9]|inf)"), "NEGATIVE_PRICE")
    )


def customer_problem() -> Column:
    """Return the error code that prevents routing a record as a customer, or null.

    The email field may be absent, but not empty or null.
    """
    return (
        F.when(~has("company_name"), "MISSING_FIELD")
        .when(_is_invalid_name(CUSTOMERS, "company_name"), "BAD_NAME")
        .when(
            has("email") & ~is_email(F.coalesce(text("email"), F.lit(""))), "BAD_EMAIL"
        )
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``entity`` from the first matching rule. Unmatched CSV records are routed as employees."""
    entity = (
        F.when(product_problem().isNull(), PRODUCT)
        .when(customer_problem().isNull(), CUSTOMER)
        .when(F.col("file_format") == "csv", EMPLOYEE)
        .otherwise(REJECTED)
    )
    return records.withColumn("entity", optimization_barrier(entity))


def routing_failure_reason() -> Column:
    """Return why a record with the required product or customer fields failed routing, or null."""
    errors = {PRODUCT: product_problem(), CUSTOMER: customer_problem()}
    return concat_reasons(
        F.concat(F.lit(f"{entity}:"), F.nullif(error, F.lit("MISSING_FIELD")))
        for entity, error in errors.items()
    )


def reject_unmatched(records: DataFrame) -> DataFrame:
    """Add a reject ``reason`` to records that match no entity."""
    return records.withColumn(
        "reason", F.coalesce(routing_failure_reason(), F.lit("MISSING_FIELD"))
    )


def validate_columns(
    records: DataFrame, table: Table, columns: Sequence[str], *extra_checks: Column
) -> DataFrame:
    """Parse fields into the table's ``columns`` and record validation errors in ``reason``.

    The reason lists each column's first violation, then any from ``extra_checks``. An existing reason is preserved.
    """
    parsed_columns = {
        name: parse_as(text(name), table.field(name).type) for name in columns
    }

    def first_violation(name: str) -> Column:
        if table.field(name).type == TEXT_TYPE:
            is_unparseable = kind(name).isin("boolean", "array", "object")
        else:
            is_unparseable = (text(name) != "") & F.col(name).isNull()
        return F.coalesce(
            F.when(is_unparseable, f"{name}:unreadable"),
            *column_violations(table, [name]),
        )

    reason = concat_reasons([*map(first_violation, columns), *extra_checks])
    if "reason" in records.columns:
        reason = F.coalesce("reason", reason)
    return records.withColumns(parsed_columns).select(
        *ORIGIN_COLUMNS, "seq", "fields", *columns, reason.alias("reason")
    )


def validate_products(
    records: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Validate product records. Category and supplier are optional foreign keys that must exist if set."""
    validated = validate_columns(records, PRODUCTS, ENTITY_COLUMNS[PRODUCT])
    for key, parents in (("category_id", categories), ("supplier_id", suppliers)):
        fk_error = F.when(F.col(key).isNotNull() & ~F.col("_found"), f"{key}:unknown")
        validated = _add_reject_reason(
            with_parent_exists(validated, key, parents.select(key), "_found"), fk_error
        ).drop("_found")
    return validated


def validate_customers(records: DataFrame) -> DataFrame:
    return validate_columns(records, CUSTOMERS, ENTITY_COLUMNS[CUSTOMER])


def validate_employees(
    records: DataFrame, employees: DataFrame, unrouted: bool = False
) -> DataFrame:
    """Validate employee records in arrival order, keeping the first accepted record per id and per email.

    Routed records may omit the email column but require a salary value. The ``unrouted`` records
    of the employees-only loader require the email column but may have an empty salary.
    """
    expected_columns = [
        name for name in ENTITY_COLUMNS[EMPLOYEE] if unrouted or name != "email"
    ]
    checks = [
        F.when(~has(name), f"{name}:absent")
        for name in expected_columns
        if not EMPLOYEES.field(name).required
    ]
    if not unrouted:
        checks.append(F.when(text("salary") == "", "salary:null"))
        # A record without an employee id was intended as another entity, so report why its routing failed.
        records = records.withColumn(
            "reason",
            F.when(
                F.coalesce(text("employee_id"), F.lit("")) == "",
                routing_failure_reason(),
            ),
        )
    validated = validate_columns(records, EMPLOYEES, ENTITY_COLUMNS[EMPLOYEE], *checks)
    with_position = staged(validated).withColumn("position", F.struct(*RECORD_ORDER))
    # The hint gives the existing emails their own shuffle; without it, a skewed email is not split.
    existing_emails = employees.select("email").distinct().hint("rebalance")
    candidates = (
        filter_accepted(with_position)
        .join(employees, "employee_id", "left_anti")
        .join(existing_emails, "email", "left_anti")
    )
    deduplicated = deduplicate_on_either_key(
        candidates, "position", ("employee_id", "email")
    )
    flagged = with_parent_exists(with_position, "position", deduplicated, "_won")
    return materialize(
        _add_reject_reason(flagged, F.when(~F.col("_won"), "key:duplicate")).drop(
            "position", "_won"
        )
    )


def assign_sequential_ids(validated: DataFrame, column: str, last_id: int) -> DataFrame:
    """Assign consecutive ids after ``last_id`` to the accepted records, in arrival order."""
    is_rejected = F.col("reason").isNotNull()
    pruned = staged(
        validated.withColumn("fields", F.when(is_rejected, F.col("fields")))
    )
    numbered = with_row_numbers(pruned, [is_rejected, *RECORD_ORDER], column)
    return numbered.withColumn(column, F.when(~is_rejected, F.col(column) + last_id))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def with_defaults(
    records: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns``, filling absent fields with the table's defaults and counting them in ``defaulted``.

    A field that is present but null, empty or unparseable stays null.
    """
    parsed_columns = [
        F.when(has(field.name), parse_as(text(field.name), field.type))
        .otherwise(F.expr(field.default).cast(field.type))
        .alias(field.name)
        for field in map(table.field, columns)
    ]
    defaulted_count = sum((~has(name)).cast("int") for name in columns)
    return records.select(
        *RECORD_KEY, *parsed_columns, defaulted_count.alias("defaulted")
    )


def validate_master_entries(records: DataFrame, table: Table) -> DataFrame:
    """Validate master data records, which supply the table's first two columns: an id and a name."""
    id_column, name_column = table.columns[:2]
    return validate_columns(
        records,
        table,
        [id_column, name_column],
        F.when(kind(name_column) == "number", f"{name_column}:unreadable"),
    )


def _is_invalid_name(table: Table, name: str) -> Column:
    return (kind(name) != "string") | (
        F.length(text(name)) > table.field(name).max_length
    )


def _add_reject_reason(validated: DataFrame, reason: Column) -> DataFrame:
    return validated.withColumn("reason", F.coalesce("reason", reason))
