"""File-level checks and repairs for problems that occur before any record can be loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.planning import optimization_barrier
from stockwright.operators.groups import join_group_values
from stockwright.operators.loading import ENTITY_COLUMNS
from stockwright.operators.ordering import running_count, with_window_measures
from stockwright.sources.records import ORIGIN_COLUMNS, csv_cells, split_csv_rows
from stockwright.staging import staged

_ARRIVAL_ORDER = ["received_at", "delivery_id"]


def number_duplicate_files(files: DataFrame) -> DataFrame:
    """Number each file in arrival order, both among files with the same content and among files with the same name.

    Payloads are hashed with SHA-256 as they are read, so they are never shuffled.
    """
    payload = F.coalesce("payload", F.lit(b""))
    size_bytes = F.length(payload).cast("bigint")
    digests = staged(
        files.select(
            *ORIGIN_COLUMNS,
            F.sha2(payload, 256).alias("digest"),
            size_bytes.alias("size_bytes")
        )
    )
    first_deliveries = digests.groupBy("digest").agg(
        F.min(F.struct(*_ARRIVAL_ORDER))["delivery_id"].alias("first_delivery_id")
    )
    numbered = with_window_measures(
        digests, ["source_name"], _ARRIVAL_ORDER, name_number=running_count()
    )
    numbered = with_window_measures(
        digests, ["digest"], _ARRIVAL_ORDER, onto=numbered, copy_number=running_count()
    )
    return join_group_values(numbered, first_deliveries, ["digest"]).select(
        "delivery_id", "first_delivery_id", "copy_number", "name_number", "size_bytes"
    )


def detect_header_drift(csv_files: DataFrame) -> DataFrame:
    """Compare each CSV header with the layout that shares the most column names with it; ties go to the first layout."""
    layouts = {"unknown": (), **ENTITY_COLUMNS}
    candidates = []
    for index, (layout, column_names) in enumerate(layouts.items()):
        expected_columns = F.array(*map(F.lit, sorted(column_names))).cast(
            "array<string>"
        )
        match_count = F.size(F.array_intersect("header", expected_columns))
        candidates.append(
            F.struct(
                match_count.alias("shared"),
                F.lit(-index).alias("tie"),
                F.lit(layout).alias("name"),
                expected_columns.alias("names"),
            )
        )
    return (
        split_csv_rows(csv_files)
        .filter(F.size("rows") > 0)
        .withColumn("closest", F.greatest(*candidates))
        .select(
            "delivery_id",
            F.col("closest.name").alias("layout"),
            F.array_join(F.array_except("closest.names", "header"), ",").alias(
                "missing"
            ),
            F.size(F.array_except("header", "closest.names")).alias("unexpected"),
            F.size("header").alias("header_cells"),
            (F.size("rows") - 1).cast("bigint").alias("records"),
        )
    )


def unwrap_quoted_lines(csv_files: DataFrame) -> DataFrame:
    """Return a repaired delivery for each CSV file in which every line is quoted as a single field."""
    return (
        split_csv_rows(csv_files)
        .filter((F.size("header") == 1) & F.get("header", 0).contains(","))
        .withColumn("lines", optimization_barrier(F.transform("rows", csv_cells)))
        .filter(F.forall("lines", lambda cells: F.size(cells) == 1))
        .select(
            *ORIGIN_COLUMNS,
            F.array_join(F.flatten("lines"), "\n").cast("binary").alias("payload")
        )
    )
