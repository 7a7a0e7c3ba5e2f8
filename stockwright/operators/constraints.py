"""Row validation against the constraints declared in ``schema``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.groups import join_group_values
from stockwright.schema import TEXT_TYPE, Field, Table


def concat_reasons(reasons: Iterable[Column]) -> Column:
    """Concatenate the non-null reasons into a sorted, comma-separated string, or null if there are none."""
    return F.nullif(F.array_join(F.sort_array(F.array(*reasons)), ","), F.lit(""))


def column_violations(table: Table, columns: Sequence[str]) -> list[Column]:
    """Return one expression per constraint on ``columns``: a reason such as ``status:length`` if violated, else null.

    Empty strings count as null, and lengths are measured in code points.
    """
    violations = []
    for field in map(table.field, columns):
        value = F.col(field.name)
        if field.required:
            is_missing = (
                value.isNull() | (value == "")
                if field.type == TEXT_TYPE
                else value.isNull()
            )
            violations.append(F.when(is_missing, f"{field.name}:null"))
        if field.max_length:
            violations.append(
                F.when(F.length(value) > field.max_length, f"{field.name}:length")
            )
        if field.type.startswith("decimal"):
            violations.append(
                F.when(
                    value.isNotNull() & value.try_cast(field.type).isNull(),
                    f"{field.name}:precision",
                )
            )
    return violations


def find_orphans(df: DataFrame, foreign_key: Field, parent_ids: DataFrame) -> DataFrame:
    """Return the rows whose foreign key is non-null and has no match in ``parent_ids``."""
    key_column = foreign_key.name
    return df.filter(F.col(key_column).isNotNull()).join(
        parent_ids.toDF(key_column), key_column, "left_anti"
    )


def with_parent_exists(
    df: DataFrame, key_column: str, parent_ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column that indicates whether ``key_column`` has a match in ``parent_ids``, which must be distinct."""
    parents = parent_ids.toDF(key_column).withColumn(flag_column, F.lit(True))
    return df.join(parents, key_column, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def resolve_insert_conflicts(
    inserts: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Check inserts for primary key conflicts, adding ``outcome`` and ``winner_change_id``.

    For each key that is not already stored, the earliest insert wins.
    """
    key_columns = list(table.key)
    winners = (
        inserts.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.min(F.struct("changed_at", "change_id"))["change_id"].alias("_winner"))
        .join(stored, key_columns, "left_anti")
    )
    outcome = (
        F.when(
            F.greatest(
                F.lit(False), *(F.col(column).isNull() for column in key_columns)
            ),
            "NULL_KEY",
        )
        .when(F.col("_winner").isNull(), "IN_TABLE")
        .when(F.col("_winner") != F.col("change_id"), "IN_BATCH")
        .otherwise("ACCEPTED")
    )
    return join_group_values(inserts, winners, key_columns, "left").select(
        *inserts.columns,
        outcome.alias("outcome"),
        F.nullif("_winner", "change_id").alias("winner_change_id"),
    )


def row_key(table: Table) -> Column:
    """Format a row's primary key as a slash-separated string."""
    return F.concat_ws("/", *table.key)


def to_quarantine_rows(df: DataFrame, table: Table, check_name: str) -> DataFrame:
    """Convert the rows of ``table`` that have a non-null ``reason`` to the quarantine schema."""
    row_data = F.struct(*(column for column in table.columns if column in df.columns))
    return df.filter(F.col("reason").isNotNull()).select(
        F.lit(check_name).alias("check_name"),
        F.lit(table.name).alias("table_name"),
        row_key(table).alias("row_key"),
        "reason",
        F.to_json(
            row_data, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        ).alias("row_data"),
    )
