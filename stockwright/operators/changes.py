"""Merge a change data capture (CDC) feed of inserts, updates and deletes into orders and order lines.

The latest change per key wins, regardless of arrival order. To guarantee this across batches,
the version of each changed key is retained, even after a delete.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.constraints import column_violations, concat_reasons
from stockwright.operators.groups import split_by_membership, get_latest_per_group
from stockwright.schema import (
    ID_TYPE,
    TIMESTAMP_TYPE,
    ORDER_CHANGES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    Table,
    make_fields,
)

VERSION_COLUMNS = ["changed_at", "change_id"]

# Each range of 64 order ids maps to one of about a million buckets, so any batch's bucket ids can be broadcast.
_ORDER_BUCKET_EXPR = "pmod(order_id >> 6, 1 << 20)"


@dataclass(frozen=True)
class Entity:
    """A record type in the change feed (order or line) and its target table."""

    name: str
    table: Table

    @property
    def key(self) -> list[str]:
        return list(self.table.key)

    @property
    def values(self) -> list[str]:
        """The non-key columns that an insert or update sets."""
        return [
            name
            for name in self.table.columns
            if name in ORDER_CHANGES.columns and name not in self.key
        ]

    @property
    def versions(self) -> Table:
        fields = (
            *map(self.table.field, self.key),
            *make_fields(changed_at=TIMESTAMP_TYPE, change_id=ID_TYPE),
        )
        return Table(
            f"{self.table.name}_versions", fields, self.table.key, self.table.partition
        )

    def changes(self, feed: DataFrame, *ops: str) -> DataFrame:
        """Filter the feed to this entity and ``ops``, which defaults to inserts, updates and deletes."""
        return feed.filter(
            (F.col("entity") == self.name)
            & F.col("op").isin(*(ops or ("INSERT", "UPDATE", "DELETE")))
        )


ORDER = Entity("ORDER", ORDER_HEADERS)
LINE = Entity("LINE", ORDER_DETAILS)


def missing_required_values(entity: Entity) -> Column:
    """List the required columns that are null in a change, or null if there are none. A delete requires only its key."""
    required_columns = [
        name for name in entity.values if entity.table.field(name).required
    ]
    return concat_reasons(
        [F.when(F.col(name).isNull(), f"{name}:null") for name in entity.key]
        + [
            F.when(F.col(name).isNull() & (F.col("op") != "DELETE"), f"{name}:null")
            for name in required_columns
        ]
    )


def get_latest_changes(
    feed: DataFrame, entity: Entity, versions: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid change per key, skipping keys that have the same or a newer version in ``versions``."""
    valid_changes = entity.changes(feed).filter(
        missing_required_values(entity).isNull()
    )
    latest_changes = get_latest_per_group(
        valid_changes.select(*entity.key, *VERSION_COLUMNS, "op", *entity.values),
        entity.key,
        VERSION_COLUMNS,
    )
    if versions is None:
        return latest_changes
    applied_versions = versions.select(
        *entity.key, F.struct(*VERSION_COLUMNS).alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (
        F.col("_applied") < F.struct(*VERSION_COLUMNS)
    )
    return (
        latest_changes.join(applied_versions, entity.key, "left")
        .filter(is_newer)
        .drop("_applied")
    )


def near_and_far(stored: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows in the feed's order buckets (which may hold other orders) and the rest."""
    return split_by_membership(stored, feed, F.expr(_ORDER_BUCKET_EXPR))


def prune_to_feed_buckets(stored: DataFrame, feed: DataFrame) -> DataFrame:
    return near_and_far(stored, feed)[0]


def build_upsert_rows(
    stored: DataFrame, deciding: DataFrame, entity: Entity
) -> DataFrame:
    """Build the rows to upsert from the latest changes in ``deciding``. Existing rows keep their ``created_at``."""
    upserts = deciding.filter(F.col("op") != "DELETE")
    # Semi-join first so that a small batch is broadcast and the table is not shuffled.
    existing = stored.join(upserts, entity.key, "left_semi").select(
        *entity.key, "created_at"
    )
    return upserts.join(existing, entity.key, "left").select(
        *entity.key,
        *entity.values,
        F.coalesce("created_at", "changed_at").alias("created_at"),
        F.col("changed_at").alias("updated_at"),
        F.col("change_id").alias("last_change_id"),
    )


def merged(stored: DataFrame, deciding: DataFrame, entity: Entity) -> DataFrame:
    """Return the full table after applying the latest changes in ``deciding``."""
    return stored.join(deciding, entity.key, "left_anti").unionByName(
        build_upsert_rows(stored, deciding, entity)
    )


def change_violations() -> Column:
    """List the column constraints that an insert or update of either entity violates, or null if there are none."""
    order_violations, line_violations = (
        concat_reasons(column_violations(entity.table, entity.key + entity.values))
        for entity in (ORDER, LINE)
    )
    return F.when(F.col("entity") == ORDER.name, order_violations).otherwise(
        line_violations
    )
