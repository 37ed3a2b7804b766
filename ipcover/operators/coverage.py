"""Coverage of the address line by a table of inclusive ranges.

The flagship job, ``exclusive_ranges``, returns the sub-ranges covered by
exactly one input row.  All jobs here share one plan shape:

- each valid row (``lo <= hi``) becomes a start boundary at ``lo`` (+1) and an
  end boundary at ``hi + 1`` (-1), so a range costs two rows however wide it
  is, and ``2**32`` is a legal end boundary;
- boundaries are aggregated by position with a map-side partial aggregate,
  which also absorbs positions that many rows share;
- the distributed sweep of ``ipcover.operators.sweep`` turns the per-position
  deltas into depths, neighbours and ranks without a single-task sort.

Repeated rows count separately, so two identical rows cancel.  Positions where
starts and ends balance are kept: they separate adjacent ranges, which is why
``[10,20]`` and ``[21,30]`` stay two exclusive rows.

Optional ``keys`` run the same computation independently per group (per owner,
per network); a null key is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcover.functions.ipv4 import SPACE, format_ipv4
from ipcover.operators.sweep import (
    GROUP,
    choose_cut_points,
    prefix_sum_at,
    quantile_cut_points,
    sweep,
)

# Accuracy of the reported cut points: rank error at most 1 / 10,000 of the
# positions (a deterministic guarantee of ``percentile_approx``).
QUANTILE_ACCURACY_FOR_CUTS = 10_000

# Weight of a range of the second table where one depth counts two tables.
OTHER_TABLE = 1 << 32


def valid_ranges(ranges: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Rows whose start does not exceed their end; reversed rows dropped silently."""
    return ranges.where(F.col(lo) <= F.col(hi))


def _events(ranges: DataFrame, keys: Sequence[str], lo: str, hi: str) -> DataFrame:
    """``*keys, pos, delta``: +1 at every ``lo``, -1 at every ``hi + 1``."""
    start = F.struct(F.col(lo).cast("long").alias("pos"), F.lit(1).alias("delta"))
    end = F.struct((F.col(hi).cast("long") + 1).alias("pos"), F.lit(-1).alias("delta"))
    return valid_ranges(ranges, lo, hi).select(*keys, F.inline(F.array(start, end)))


class CoveragePlan:
    """Boundary deltas of one range table and the cut points of their sweep.

    ``buckets`` sets how many balanced sweep buckets to cut; ``cuts`` gives the
    cut points directly (sorted positions) and skips the quantile pass.
    Extra ``anchors`` are positions added with zero delta, used to close the
    line at 0 and 2**32.
    """

    def __init__(
        self,
        ranges: DataFrame,
        keys: Sequence[str] = (),
        lo: str = "lo",
        hi: str = "hi",
        buckets: int | None = None,
        cuts: Sequence[int] | None = None,
        anchors: Sequence[int] = (),
    ):
        self.keys = list(keys)
        spark = ranges.sparkSession
        events = _events(ranges, self.keys, lo, hi)
        if anchors:
            if self.keys:
                raise ValueError("anchors apply to an unkeyed sweep only")
            extra = spark.createDataFrame([(int(a), 0) for a in anchors], "pos long, delta int")
            events = events.unionByName(extra)
        self.events = events
        if cuts is None:
            if buckets is not None:
                cuts = quantile_cut_points(events, "pos", buckets)
            else:
                cuts = choose_cut_points(ranges, events, "pos")
        self.cuts = list(cuts)

    def deltas(self) -> DataFrame:
        """``*keys, pos, delta`` with one row per distinct position."""
        return self.events.groupBy(*self.keys, "pos").agg(F.sum("delta").alias("delta"))

    def sweep(self) -> DataFrame:
        return sweep(self.deltas(), self.cuts, self.keys)

    def segments(self) -> DataFrame:
        """``*keys, lo, hi, depth``: closed segments of constant depth, gaps included."""
        return self.sweep().where(F.col("next_pos").isNotNull()).select(
            *self.keys,
            F.col("pos").alias("lo"),
            (F.col("next_pos") - 1).alias("hi"),
            F.col("depth"),
        )

    def exclusive(self) -> DataFrame:
        """``*keys, lo, hi``: segments covered by exactly one row."""
        return self.segments().where(F.col("depth") == 1).select(*self.keys, "lo", "hi")

    def runs(self, label: Column, prev_label: Column) -> DataFrame:
        """Merge neighbouring segments whose ``label`` agrees.

        ``label`` is an expression of ``depth`` and ``prev_label`` the same
        expression of ``prev_depth``.  Returns ``*keys, lo, hi, depth`` where
        ``depth`` is the depth of the run's first segment.  A second sweep over
        the label changes finds where each run ends; it reuses the first
        sweep's buckets, so the change rows are neither shuffled nor sorted
        again.
        """
        return merged_runs(self.deltas(), self.cuts, label, prev_label, self.keys)


def merged_runs(
    deltas: DataFrame, cuts: Sequence[int], label: Column, prev_label: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """``CoveragePlan.runs`` for boundary deltas ``*keys, pos, delta``."""
    sw = sweep(deltas, cuts, keys, keep_bucket=True)
    carried = [GROUP, "_bucket"] if keys else ["_bucket"]
    changes = sw.where(F.col("prev_depth").isNull() | (label != prev_label)).select(
        *keys, *carried, "pos", F.col("depth").alias("run_depth"), F.lit(0).cast("long").alias("delta")
    )
    nxt = sweep(changes, cuts, keys)
    return nxt.where(F.col("next_pos").isNotNull()).select(
        *keys,
        F.col("pos").alias("lo"),
        (F.col("next_pos") - 1).alias("hi"),
        F.col("run_depth").alias("depth"),
    )


def numeric_to_text(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, range_begin, range_end`` dotted text of numeric ``lo, hi`` runs."""
    return df.select(
        *keys,
        format_ipv4("lo").alias("range_begin"),
        format_ipv4("hi").alias("range_end"),
    )


def range_boundaries(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two rows per valid range: ``(lo, 1, 0)`` and ``(hi + 1, 0, 1)``."""
    start = F.struct(
        F.col("lo").cast("long").alias("pos"), F.lit(1).alias("begins"), F.lit(0).alias("ends")
    )
    end = F.struct(
        (F.col("hi").cast("long") + 1).alias("pos"), F.lit(0).alias("begins"), F.lit(1).alias("ends")
    )
    return valid_ranges(ranges).select(*keys, F.inline(F.array(start, end)))


def boundary_counts(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per distinct position: how many rows start there and end just before it."""
    return (
        range_boundaries(ranges, keys)
        .groupBy(*keys, "pos")
        .agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends"))
    )


def _counted_sweep(ranges: DataFrame, buckets: int | None, cuts: Sequence[int] | None) -> DataFrame:
    plan = CoveragePlan(ranges, buckets=buckets, cuts=cuts)
    counts = boundary_counts(ranges).withColumn("delta", F.col("begins") - F.col("ends"))
    # Something begins or ends at every boundary.
    return sweep(counts, plan.cuts, one_per_row=F.least(F.col("begins") + F.col("ends"), F.lit(1)))


def boundary_rank(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Boundary counts numbered 1 .. N in ascending position over the whole table."""
    return _counted_sweep(ranges, buckets, cuts).select("pos", "begins", "ends", "boundary_no")


def running_depth(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Number of rows containing the address at each boundary."""
    return CoveragePlan(ranges, buckets=buckets, cuts=cuts).sweep().select("pos", "depth")


def next_boundary(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """The following boundary position; null on the greatest."""
    return CoveragePlan(ranges, buckets=buckets, cuts=cuts).sweep().select("pos", "next_pos")


def neighbour_depths(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Depth at each boundary and at its two neighbours; null at the extremes."""
    return CoveragePlan(ranges, buckets=buckets, cuts=cuts).sweep().select(
        "pos", "depth", "prev_depth", "next_depth"
    )


def coverage_segments(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Closed segments of constant depth between consecutive boundaries."""
    return CoveragePlan(ranges, buckets=buckets, cuts=cuts).segments()


def filter_by_depth(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Numeric ends of the segments of depth one."""
    return CoveragePlan(ranges, buckets=buckets, cuts=cuts).exclusive()


def exclusive_ranges_numeric(
    ranges: DataFrame,
    keys: Sequence[str] = (),
    buckets: int | None = None,
    cuts: Sequence[int] | None = None,
) -> DataFrame:
    """``*keys, lo, hi`` of the runs covered by exactly one row."""
    return CoveragePlan(ranges, keys, buckets=buckets, cuts=cuts).exclusive()


def exclusive_ranges(
    ranges: DataFrame,
    keys: Sequence[str] = (),
    buckets: int | None = None,
    cuts: Sequence[int] | None = None,
) -> DataFrame:
    """Flagship: ``*keys, range_begin, range_end`` in dotted decimal."""
    return numeric_to_text(exclusive_ranges_numeric(ranges, keys, buckets, cuts), keys)


def exclusive_coverage(
    ranges: DataFrame,
    keys: Sequence[str],
    buckets: int | None = None,
    cuts: Sequence[int] | None = None,
) -> DataFrame:
    """Per key: exclusive pieces and addresses, 0 and 0 for fully shared keys.

    Aggregated straight from the keyed sweep: every key with a valid row has
    boundary rows there, so keys without exclusive pieces appear with zeros
    without a separate list of keys or a join.
    """
    segs = CoveragePlan(ranges, keys, buckets=buckets, cuts=cuts).sweep()
    piece = (F.col("depth") == 1) & F.col("next_pos").isNotNull()
    return segs.groupBy(*keys).agg(
        F.count(F.when(piece, 1)).cast("long").alias("pieces"),
        F.coalesce(F.sum(F.when(piece, F.col("next_pos") - F.col("pos"))), F.lit(0)).cast("long").alias("addresses"),
    )


def merge_covered_ranges(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Union of all ranges: maximal covered runs, touching ranges merged."""
    plan = CoveragePlan(ranges, buckets=buckets, cuts=cuts)
    runs = plan.runs(F.col("depth") > 0, F.col("prev_depth") > 0)
    return runs.where(F.col("depth") > 0).select("lo", "hi")


def one_sided_coverage(first: DataFrame, second: DataFrame, buckets: int | None = None) -> DataFrame:
    """``lo, hi, side``: maximal runs that the ranges of only one of two tables cover.

    ``side`` is 1 where only ``first`` covers and 2 where only ``second`` does.
    One sweep counts both tables: a range of ``second`` weighs ``OTHER_TABLE``,
    so the lower half of a depth counts the ranges of ``first`` around an
    address and the upper half those of ``second``.
    """
    both = first.select("lo", "hi", F.lit(1).cast("long").alias("weight")).unionByName(
        second.select("lo", "hi", F.lit(OTHER_TABLE).alias("weight"))
    )
    events = _events(both, ["weight"], "lo", "hi").select("pos", (F.col("delta") * F.col("weight")).alias("delta"))
    cuts = choose_cut_points(both, events, "pos", buckets)
    deltas = events.groupBy("pos").agg(F.sum("delta").alias("delta"))

    def side(depth: str) -> Column:
        in_first = F.col(depth).bitwiseAND(F.lit(OTHER_TABLE - 1)) > 0
        return in_first.cast("int") + 2 * (F.col(depth) >= OTHER_TABLE).cast("int")

    runs = merged_runs(deltas, cuts, side("depth"), side("prev_depth"))
    return runs.select("lo", "hi", side("depth").alias("side")).where(F.col("side").isin(1, 2))


def overlap_segments(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Maximal runs of equal depth two or more: the space the flagship cuts away."""
    plan = CoveragePlan(ranges, buckets=buckets, cuts=cuts)
    runs = plan.runs(F.col("depth"), F.col("prev_depth"))
    return runs.where(F.col("depth") >= 2).select("lo", "hi", "depth")


def depth_histogram(ranges: DataFrame, buckets: int | None = None, cuts: Sequence[int] | None = None) -> DataFrame:
    """Number of IPv4 addresses at each coverage depth, depth 0 included.

    Zero-delta anchors at 0 and 2**32 close the line, so the segments cover
    every address exactly once and the counts sum to 2**32.
    """
    plan = CoveragePlan(ranges, buckets=buckets, cuts=cuts, anchors=(0, SPACE))
    return (
        plan.segments()
        .groupBy("depth")
        .agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("addresses"))
    )


def address_coverage_depth(
    points: DataFrame,
    ranges: DataFrame,
    id_col: str,
    ip_col: str = "ip",
    buckets: int | None = None,
) -> DataFrame:
    """For each point, how many ranges contain its address.

    A sweep-line point lookup instead of a range join: distinct point
    addresses are merged into the boundary stream with zero delta, ordered
    after boundaries at the same position, so the running sum at a point is
    its depth.  Depths of distinct addresses are then joined back to the
    points by equality, where adaptive execution splits a heavily repeated
    address.
    """
    plan_events = _events(ranges, (), "lo", "hi")
    deltas = plan_events.groupBy("pos").agg(F.sum("delta").alias("delta")).select(
        "pos", "delta", F.lit(0).alias("_probe")
    )
    probes = (
        points.where(F.col(ip_col).isNotNull())
        .select(F.col(ip_col).cast("long").alias("pos"))
        .distinct()
        .select("pos", F.lit(0).cast("long").alias("delta"), F.lit(1).alias("_probe"))
    )
    stream = deltas.unionByName(probes)
    raw_positions = plan_events.select("pos").unionByName(
        points.where(F.col(ip_col).isNotNull()).select(F.col(ip_col).cast("long").alias("pos"))
    )
    if buckets is not None:
        cuts = quantile_cut_points(raw_positions, "pos", buckets)
    else:
        both = ranges.select(F.col("lo").alias("pos")).unionByName(points.select(F.col(ip_col).alias("pos")))
        cuts = choose_cut_points(both, raw_positions, "pos")
    depths = (
        prefix_sum_at(stream, cuts, ["pos", "_probe"])
        .where(F.col("_probe") == 1)
        .select(F.col("pos").alias("_ip"), F.col("running").alias("depth"))
    )
    joined = points.where(F.col(ip_col).isNotNull()).join(
        depths, F.col(ip_col).cast("long") == F.col("_ip"), "inner"
    )
    return joined.select(id_col, F.col(ip_col).cast("long").alias(ip_col), "depth")


def boundary_cut_points(ranges: DataFrame, buckets: int = 64) -> DataFrame:
    """``bucket, cut``: approximate quantiles of the distinct boundary positions.

    ``buckets - 1`` cut values whose ranks lie near ``bucket * N / buckets``;
    useful to split a sweep into balanced ranges when addresses cluster.
    """
    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(QUANTILE_ACCURACY_FOR_CUTS, 20 * buckets)
    positions = boundary_counts(ranges).select("pos")
    q = positions.agg(F.percentile_approx("pos", probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "cut")).select(
        (F.col("i") + 1).cast("int").alias("bucket"), F.col("cut").cast("long").alias("cut")
    )


def preview_results(exclusive_numeric: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` exclusive runs with the smallest start, numbered 1 .. n.

    A top-k: each partition keeps its own ``n`` smallest before the merge.
    """
    top = exclusive_numeric.orderBy("lo").limit(n)
    w = Window.orderBy("lo")
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"),
        format_ipv4("lo").alias("range_begin"),
        format_ipv4("hi").alias("range_end"),
    )


def exclusive_ranges_from_deltas(
    deltas: DataFrame,
    buckets: int | None = None,
    cuts: Sequence[int] | None = None,
) -> DataFrame:
    """Exclusive ranges from pre-aggregated boundary deltas ``pos, delta``.

    For callers that keep boundary deltas instead of ranges, such as a stream
    that folds each batch of new ranges into a running delta table.
    """
    if cuts is None:
        if buckets is not None:
            cuts = quantile_cut_points(deltas, "pos", buckets)
        else:
            cuts = choose_cut_points(deltas, deltas, "pos")
    segs = sweep(deltas.select("pos", "delta"), cuts).where(
        F.col("next_pos").isNotNull() & (F.col("depth") == 1)
    )
    return numeric_to_text(segs.select(F.col("pos").alias("lo"), (F.col("next_pos") - 1).alias("hi")), [])


def boundary_deltas(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, pos, delta`` per distinct position of the valid rows."""
    return _events(ranges, keys, "lo", "hi").groupBy(*keys, "pos").agg(F.sum("delta").alias("delta"))
