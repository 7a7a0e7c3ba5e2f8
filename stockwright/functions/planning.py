"""Column expressions related to query planning and physical execution."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimization_barrier(value: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into every filter and lambda that references it.

    The optimizer pushes filters through a projection by substituting the expression, but not through a generator.
    """
    return F.explode(F.array(value))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
