"""Global row positions in a sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves the whole table into one
task.  Here the table is sorted with Spark's range-partitioned sort (sampled
bounds, so clustered values still spread over tasks), the sorted result is
checkpointed to the session's reliable checkpoint folder, and each row's
position is its index inside its partition plus the sizes of all earlier
partitions.  The checkpoint pins the partitioning, so the per-partition sizes
and the indexes come from the same data even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcover.config import reliable_checkpoint


def with_global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "pos",
    tiebreak: bool = True,
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` over the whole table.

    With ``tiebreak`` a per-row id is appended to the sort key, so rows equal
    in ``order`` take consecutive positions in some order and a heavily
    repeated value still splits across tasks.  Pass ``tiebreak=False`` when
    ``order`` is already a total order.
    """
    columns = list(df.columns)
    keyed = df
    sort_key = list(order)
    if tiebreak:
        keyed = df.withColumn("_tie", F.monotonically_increasing_id())
        sort_key.append(F.col("_tie"))
    ordered = reliable_checkpoint(keyed.orderBy(*sort_key))

    part = F.spark_partition_id()
    indexed = ordered.select(
        *columns,
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_idx"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_part").alias("_opart"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # One offset row per partition of the checkpointed table: a fixed bound.
    joined = indexed.join(F.broadcast(offsets), F.col("_part") == F.col("_opart"))
    return joined.select(*columns, (F.col("_offset") + F.col("_idx") + 1).alias(name))
