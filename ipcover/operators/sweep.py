"""Distributed ordered sweep over boundary positions.

Coverage questions about a table of ranges reduce to a prefix sum over the
sorted boundary positions: every range adds one at its first address and
removes one just after its last.  A prefix sum needs a global order, and the
plain ``Window.orderBy(pos)`` that expresses it moves every row into a single
task.  This module computes the same result as a two-level prefix sum:

1. Positions are split into buckets by cut points taken from approximate
   quantiles of the raw positions, so each bucket holds about the same number
   of rows however the addresses cluster.
2. A small per-bucket summary (sum of deltas, row count, first position and
   its delta) is combined in address order to give each bucket its carry: the
   depth on entry, the rows before it and the first position after it.
3. The summary is joined back and an ordinary window, partitioned by bucket,
   finishes the prefix sum inside each bucket.

Only the summary, at most one row per bucket and key, is ever ordered as a
whole.  The bucket of a position is a native expression (a balanced ``CASE``
tree for short cut lists, a fixed-step binary search in one array literal for
long ones), so the plan stays inside whole-stage code generation.  Cut points
come from a KLL sketch in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bounds on the number of sweep buckets chosen by default.
MIN_BUCKETS = 8
MAX_BUCKETS = 8192

# Size range of the KLL sketch that picks cut points; larger is more exact.
KLL_MIN_SIZE = 200
KLL_MAX_SIZE = 16_384

# Input bytes per sweep bucket when the input size is known.
BYTES_PER_BUCKET = 4 << 20

# Positions sampled per bucket where no quantile sketch exists for their type.
SAMPLED_PER_BUCKET = 32

# Column holding the struct of a keyed sweep's key columns.
GROUP = "_group"


def default_bucket_count(spark: SparkSession, size_bytes: int | None = None) -> int:
    """Number of sweep buckets, within ``MIN_BUCKETS .. MAX_BUCKETS``.

    Four buckets per shuffle partition, since several buckets per partition
    smooth out hash collisions of bucket ids.  When the input's size is known,
    no more than one bucket per ``BYTES_PER_BUCKET`` of it, but never fewer
    than four per core, so small tables are not cut into hundreds of tiny
    buckets and every core still gets work.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    count = 4 * parts
    if size_bytes is not None:
        floor = 4 * spark.sparkContext.defaultParallelism
        count = min(count, max(floor, -(-size_bytes // BYTES_PER_BUCKET)))
    return max(MIN_BUCKETS, min(MAX_BUCKETS, count))


def estimated_size(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when unknown."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def choose_cut_points(
    source: DataFrame, positions: DataFrame, column: str, buckets: int | None = None
) -> list[int]:
    """Quantile cut points for a sweep over ``positions`` derived from ``source``.

    Their number is ``buckets`` or ``default_bucket_count`` for the source's
    estimated size.  Clustered addresses are balanced at every size.
    """
    n = buckets if buckets is not None else default_bucket_count(source.sparkSession, estimated_size(source))
    return quantile_cut_points(positions, column, n)


def quantile_cut_points(df: DataFrame, column: str, buckets: int) -> list[int]:
    """Sorted, distinct cut points that split ``column`` into ``buckets`` parts.

    One aggregation pass with a mergeable KLL quantile sketch, whose per-row
    cost is a fraction of the exact-guarantee sketch of ``percentile_approx``;
    only the ``buckets - 1`` cut values reach the driver.  Cut points decide
    balance only, never results, so the sketch's small random rank error is
    harmless; once taken they are fixed literals of the plan, so every task
    and every retry uses the same ones.

    Cut points on raw (not yet de-duplicated) positions bound every bucket to
    about ``rows / buckets`` rows: a heavily repeated position collapses to
    one row once aggregated, so it cannot overfill its bucket.
    """
    if buckets <= 1:
        return []
    ranks = F.array(*(F.lit(i / buckets) for i in range(1, buckets)))
    size = max(KLL_MIN_SIZE, min(KLL_MAX_SIZE, 8 * buckets))
    sketch = F.kll_sketch_agg_bigint(F.col(column).cast("long"), F.lit(size))
    row = df.agg(
        F.when(F.count(F.col(column)) > 0, F.kll_sketch_get_quantile_bigint(sketch, ranks)).alias("q")
    ).first()
    values = row["q"] if row is not None else None
    if not values:
        return []
    return sorted({int(v) for v in values if v is not None})


def sampled_cut_points(df: DataFrame, column: str, buckets: int) -> list:
    """Cut points for positions of any type that sorts, such as binary keys.

    Taken from the distinct positions with the smallest hashes, an even sample
    of ``SAMPLED_PER_BUCKET`` per bucket, which is all that reaches the driver.
    """
    if buckets <= 1:
        return []
    distinct = df.select(column).distinct()
    sample = sorted(r[0] for r in distinct.orderBy(F.xxhash64(column)).limit(SAMPLED_PER_BUCKET * buckets).collect())
    return sorted({sample[i * len(sample) // buckets] for i in range(1, buckets)}) if sample else []


def bucket_of(pos: Column, cuts: Sequence[int]) -> Column:
    """Bucket index of ``pos``: the number of cut points not greater than it.

    A balanced binary ``CASE`` tree of depth ``log2(len(cuts) + 1)``; its
    generated code grows with the number of cuts, so it suits short lists
    (see ``with_bucket`` for long ones).
    """
    cuts = list(cuts)

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(pos >= F.lit(cuts[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(cuts)).cast("int")


# Longest cut list turned into a CASE tree; longer lists use a binary search.
CASE_TREE_LIMIT = 64


def with_bucket(df: DataFrame, pos: str, cuts: Sequence[int], name: str = "_bucket") -> DataFrame:
    """Add ``name``, the number of cut points not greater than ``pos``.

    Short cut lists become one ``CASE`` tree.  Long ones are searched in a
    constant array with a fixed number of halving steps, one projection per
    step, so the generated code stays small for thousands of buckets.
    """
    cuts = list(cuts)
    if len(cuts) <= CASE_TREE_LIMIT:
        return df.withColumn(name, bucket_of(F.col(pos), cuts))
    # One array literal (a NumPy array becomes a single constant, not an
    # expression per element), probed at a computed index each step.
    table = F.lit(np.array(cuts, dtype=np.int64)) if isinstance(cuts[0], int) else F.array(*map(F.lit, cuts))
    step = 1 << (len(cuts).bit_length() - 1)
    out = df.withColumn(name, F.lit(0))
    while step >= 1:
        idx = F.col(name)
        probe = F.get(table, idx + (step - 1))
        out = out.withColumn(name, F.when(probe <= F.col(pos), idx + step).otherwise(idx))
        step //= 2
    return out


def _join_summary(df: DataFrame, summary: DataFrame, keyed: bool) -> DataFrame:
    """Attach per-bucket summary columns on ``_bucket`` and, if keyed, ``_group``.

    ``_group`` is one struct of the key columns; struct equality treats null
    fields as equal, so null keys match, and because both sides are already
    hash-partitioned by ``_group, _bucket`` a shuffled join of a large summary
    (many keys) does not move the boundary rows again.
    """
    renamed = summary.withColumnRenamed("_bucket", "_sbucket")
    cond = F.col("_bucket") == F.col("_sbucket")
    if keyed:
        renamed = renamed.withColumnRenamed(GROUP, "_sgroup")
        cond = cond & (F.col(GROUP) == F.col("_sgroup"))
    else:
        # At most one summary row per bucket, a bound fixed by the cut points.
        renamed = F.broadcast(renamed)
    joined = df.join(renamed, cond, "inner")
    return joined.drop("_sbucket", *(["_sgroup"] if keyed else []))


def sweep(
    deltas: DataFrame,
    cuts: Sequence[int],
    keys: Sequence[str] = (),
    keep_bucket: bool = False,
    ids: str | None = None,
    one_per_row: Column | None = None,
) -> DataFrame:
    """Ordered sweep over distinct positions.

    ``deltas`` holds ``*keys, pos, delta`` with ``pos`` distinct within each
    key, plus any other columns, which are passed through.  The result adds:

    - ``depth``: sum of ``delta`` over positions up to and including ``pos``;
    - ``prev_depth``: depth at the previous position, null at the first;
    - ``next_pos``: the next position, null at the last;
    - ``next_depth``: depth at the next position, null at the last;
    - ``boundary_no``: 1-based rank of ``pos`` within its key.

    Ranks and neighbours are taken over the whole key, not per bucket.

    With ``ids``, the name of a column that holds the exclusive or of the ids
    of all rows that start or end at ``pos``, the result also has ``held``: the
    exclusive or of the ids of the rows that contain the address.  Where the
    depth is one, that is the id of the covering row.  Unlike a sum it cannot
    overflow.

    ``one_per_row`` is an expression that is 1 on every row.  When the caller
    leaves the depths out and reads other columns, one made of those columns
    lets the bucket summary read what the window reads, so that one shuffle
    serves both.

    With ``keep_bucket`` the output keeps ``_bucket`` (and ``_group``, the
    struct of the keys, when there are keys).  An input that already has
    them (the output of an earlier sweep with the same cuts and keys) keeps
    them, so Spark sees the data is already partitioned and sorted by bucket
    and the sweep needs no new shuffle or sort.
    """
    keys = list(keys)
    keyed = bool(keys)
    part = [GROUP] if keyed else []
    if "_bucket" in deltas.columns:
        data = deltas
        if keyed and GROUP not in data.columns:
            data = data.withColumn(GROUP, F.struct(*keys))
    else:
        # One shuffle by key group and bucket serves the summary, the window
        # and the summary join alike.
        data = with_bucket(deltas, "pos", cuts)
        if keyed:
            # Only the struct travels; the keys are taken out of it afterwards.
            data = data.withColumn(GROUP, F.struct(*keys)).drop(*keys)
        data = data.repartition(*part, "_bucket")

    summary = data.groupBy(*part, "_bucket").agg(
        F.sum("delta").alias("_b_sum"),
        (F.count(F.lit(1)) if one_per_row is None else F.sum(one_per_row)).alias("_b_rows"),
        F.min("pos").alias("_b_first"),
        F.min_by("delta", "pos").alias("_b_first_delta"),
        *([F.bit_xor(ids).alias("_b_ids")] if ids else []),
    )
    # Buckets rise with their first position.  Ordering by it makes the summary
    # read the position column always, as the window does, so that both read
    # one shuffle whatever later steps leave out.
    ws = (Window.partitionBy(*part) if keyed else Window).orderBy("_b_first")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *part,
        "_bucket",
        F.coalesce(F.sum("_b_sum").over(before), F.lit(0)).alias("_carry"),
        F.coalesce(F.sum("_b_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.lead("_b_first").over(ws).alias("_next_first"),
        F.lead("_b_first_delta").over(ws).alias("_next_first_delta"),
        *([F.coalesce(F.bit_xor("_b_ids").over(before), F.lit(0)).alias("_ids_carry")] if ids else []),
    )

    w = Window.partitionBy(*part, "_bucket").orderBy("pos")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passthrough = [c for c in deltas.columns if c not in ("_bucket", GROUP)]
    local = data.select(
        *(F.col(c) if c in data.columns else F.col(GROUP).getField(c).alias(c) for c in passthrough),
        *part,
        "_bucket",
        F.sum("delta").over(running).alias("_local_depth"),
        F.row_number().over(w).alias("_local_rank"),
        F.lead("pos").over(w).alias("_lead_pos"),
        F.lead("delta").over(w).alias("_lead_delta"),
        *([F.bit_xor(ids).over(running).alias("_local_ids")] if ids else []),
    )
    joined = _join_summary(local, summary, keyed)
    out = joined.select(
        *passthrough,
        *part,
        "_bucket",
        (F.col("_carry") + F.col("_local_depth")).alias("depth"),
        (F.col("_rows_before") + F.col("_local_rank")).alias("boundary_no"),
        F.coalesce(F.col("_lead_pos"), F.col("_next_first")).alias("next_pos"),
        F.coalesce(F.col("_lead_delta"), F.col("_next_first_delta")).alias("_next_delta"),
        *([F.col("_ids_carry").bitwiseXOR(F.col("_local_ids")).alias("held")] if ids else []),
    )
    return out.select(
        *passthrough,
        *([*part, "_bucket"] if keep_bucket else []),
        "depth",
        F.when(F.col("boundary_no") > 1, F.col("depth") - F.col("delta")).alias("prev_depth"),
        "next_pos",
        F.when(F.col("next_pos").isNotNull(), F.col("depth") + F.col("_next_delta")).alias("next_depth"),
        "boundary_no",
        *(["held"] if ids else []),
    )


def prefix_sum_at(
    rows: DataFrame,
    cuts: Sequence[int],
    order: Sequence[str],
) -> DataFrame:
    """Running sum of ``delta`` in ``order`` (first column ``pos``), bucketed.

    Unlike ``sweep`` the positions need not be distinct; rows that tie on the
    whole ``order`` see each other's deltas in an arbitrary order, so callers
    give tied rows zero delta or a tie-breaking column.  Adds ``running``.
    """
    data = with_bucket(rows, "pos", cuts).repartition("_bucket")
    # Ordered by the first row, for the same reason as in ``sweep``.
    summary = data.groupBy("_bucket").agg(
        F.sum("delta").alias("_b_sum"), F.min(F.struct(*order)).alias("_b_first")
    )
    before = Window.orderBy("_b_first").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "_bucket", F.coalesce(F.sum("_b_sum").over(before), F.lit(0)).alias("_carry")
    )
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = data.select(*rows.columns, "_bucket", F.sum("delta").over(w).alias("_local"))
    joined = _join_summary(local, summary, False)
    return joined.select(*rows.columns, (F.col("_carry") + F.col("_local")).alias("running"))
