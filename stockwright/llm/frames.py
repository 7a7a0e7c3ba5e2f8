"""Shared Spark helpers for the operators: result columns, Arrow batching and materialized intermediates."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.functions.planning import optimization_barrier
from stockwright.session import default_settings
from stockwright.staging import staged

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]

# NumPy processing uses dozens of bytes of memory per byte of text, so batches are much smaller than Spark's.
BATCH_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Return a 128-bit digest of id and text, which distinguishes documents even with null or duplicate ids."""
    parts = [F.col("doc_id").cast("string"), F.lit(":"), F.col("text").cast("string")]
    return F.unhex(F.left(F.sha2(F.concat_ws("", *parts), 256), F.lit(32)))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Deduplicates map-side before the shuffle, which a later join can reuse."""
    row_number_col = temp_column_name()
    numbered = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.where(F.col(row_number_col) == 1).drop(row_number_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any existing columns with the same names."""
    struct_col = temp_column_name()
    extended = df.withColumn(struct_col, optimization_barrier(struct_expr))
    return (
        extended.drop(*extended.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def make_batch_udf(
    func: Callable[..., ColumnBatch], schema_ddl: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap a function that maps Arrow arrays to named result columns as a struct-valued Arrow UDF.

    ``func`` receives about ``batch_bytes`` of its first argument per call, and never an empty batch.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays), batch_bytes
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    udf = F.arrow_udf(process_batches, schema)
    return lambda *columns: udf(F.struct(*columns))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each partition to any number of rows, using batches with about ``batch_bytes`` in their first column."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches, batch_bytes)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the byte size of their first column (string, binary or numeric list)."""
    for batch in batches:
        first_col = batch.column(0)
        if pa.types.is_list(first_col.type):
            sizes = pc.list_value_length(first_col).fill_null(0).to_numpy() * np.int64(
                first_col.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(first_col).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // batch_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared staging directory and clean up its upstream shuffle files, which are not read again."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return staged(df)


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
