"""Who holds the exclusive space, and who shares the rest.

Both jobs trace results of the coverage sweep back to their source: to single
ranges by carrying ids along the sweep, and to pairs of owners by comparing
their space stretch by stretch of the address line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.functions.ipv4 import SPACE
from ipcover.operators.coverage import CoveragePlan, valid_ranges
from ipcover.operators.sweep import sweep, with_bucket

# Overlapping parts of runs compared in one step.
PAIRS_AT_ONCE = 1 << 21


def exclusive_share(ranges: DataFrame, id_col: str = "range_id", buckets: int | None = None) -> DataFrame:
    """Per valid range: its addresses, those no other range contains, and in how many pieces.

    Returns ``id_col, addresses, exclusive_addresses, pieces``; a range that
    others cover entirely has zeros.  ``id_col`` must be a unique whole number.

    The sweep carries the exclusive or of the ids of all open ranges.  At depth
    one that is the covering range's own id, so no range is looked up.
    """
    valid = valid_ranges(ranges)
    number = F.col(id_col).cast("long").alias("id")
    start = F.struct(F.col("lo").cast("long").alias("pos"), F.lit(1).alias("delta"), number)
    end = F.struct((F.col("hi").cast("long") + 1).alias("pos"), F.lit(-1).alias("delta"), number)
    deltas = (
        valid.select(F.inline(F.array(start, end)))
        .groupBy("pos")
        .agg(F.sum("delta").alias("delta"), F.bit_xor("id").alias("ids"))
    )
    swept = sweep(deltas, CoveragePlan(ranges, buckets=buckets).cuts, ids="ids")
    none = F.lit(0).cast("long")
    pieces = swept.where((F.col("depth") == 1) & F.col("next_pos").isNotNull()).select(
        F.col("held").alias(id_col),
        none.alias("addresses"),
        (F.col("next_pos") - F.col("pos")).alias("exclusive_addresses"),
        F.lit(1).cast("long").alias("pieces"),
    )
    own = valid.select(
        F.col(id_col).cast("long").alias(id_col),
        (F.col("hi") - F.col("lo") + 1).cast("long").alias("addresses"),
        none.alias("exclusive_addresses"),
        none.alias("pieces"),
    )
    counts = ("addresses", "exclusive_addresses", "pieces")
    return own.unionByName(pieces).groupBy(id_col).agg(*(F.sum(c).alias(c) for c in counts))


def _before(a: str, b: str) -> Column:
    """Whether owner ``a`` sorts before ``b``; a null owner comes last and differs from every text."""
    return F.col(a).isNotNull() & (F.col(b).isNull() | (F.col(a) < F.col(b)))


def shared_space(ranges: DataFrame, owner: str = "owner_as", buckets: int | None = None) -> DataFrame:
    """``owner_a, owner_b, shared_addresses`` for every two owners that claim common addresses.

    An owner's own overlaps and repeats count once.  ``owner_a`` is the smaller
    text; ranges without an owner form one owner, which comes last.

    Each owner's ranges are first merged into separate runs.  The address line
    is then cut into buckets and every run into its parts there, so each bucket
    adds up the overlaps of its own parts.  At most one run of an owner goes on
    past the edge of a bucket.
    """
    plan = CoveragePlan(ranges, keys=[owner], buckets=buckets)
    covered, before = F.col("depth") > 0, F.col("prev_depth") > 0
    runs = plan.runs(covered, before).where(covered).select(F.col(owner).cast("string").alias("owner"), "lo", "hi")
    edges = F.lit(np.array([0, *plan.cuts, SPACE + 1], dtype=np.int64))
    parts = (
        with_bucket(with_bucket(runs, "lo", plan.cuts, "_from"), "hi", plan.cuts, "_to")
        .select("owner", "lo", "hi", F.explode(F.sequence("_from", "_to")).alias("_bucket"))
        .select(
            "_bucket",
            "owner",
            F.greatest("lo", F.get(edges, F.col("_bucket"))).alias("lo"),
            F.least("hi", F.get(edges, F.col("_bucket") + 1) - 1).alias("hi"),
        )
    )
    met = parts.groupBy("_bucket").applyInArrow(_shared_in_bucket, "a string, b string, addresses long")
    in_order = _before("a", "b")
    return (
        met.select(
            F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("owner_a"),
            F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("owner_b"),
            "addresses",
        )
        .groupBy("owner_a", "owner_b")
        .agg(F.sum("addresses").alias("shared_addresses"))
    )


def _shared_in_bucket(parts: pa.Table) -> pa.Table:
    """``a, b, addresses``: what every two owners share among the ``owner, lo, hi`` of one bucket.

    In order of ``lo``, the parts that begin inside a part are the ones right
    behind it.  They are paired up ``PAIRS_AT_ONCE`` at a time.
    """
    parts = parts.sort_by("lo")
    named = parts["owner"].combine_chunks().dictionary_encode(null_encoding="encode")
    owner, owners = named.indices.to_numpy().astype(np.int64), len(named.dictionary)
    lo, hi = parts["lo"].to_numpy(), parts["hi"].to_numpy()
    inside = np.searchsorted(lo, hi, side="right") - np.arange(len(lo)) - 1
    pairs_before = np.concatenate([[0], np.cumsum(inside)])
    totals = pa.table({"pair": pa.array([], pa.int64()), "addresses": pa.array([], pa.int64())})
    start = 0
    while start < len(lo):
        # At least one part, whose pairs are fewer than the rows of the bucket.
        end = max(start + 1, int(np.searchsorted(pairs_before, pairs_before[start] + PAIRS_AT_ONCE, side="right")) - 1)
        outer = np.repeat(np.arange(start, end), inside[start:end])
        inner = outer + 1 + np.arange(len(outer)) - (pairs_before[outer] - pairs_before[start])
        shared = np.minimum(hi[outer], hi[inner]) - lo[inner] + 1
        pair = np.minimum(owner[outer], owner[inner]) * owners + np.maximum(owner[outer], owner[inner])
        both = pa.concat_tables([totals, pa.table({"pair": pair, "addresses": shared})])
        summed = both.group_by("pair", use_threads=False).aggregate([("addresses", "sum")])
        totals = pa.table({"pair": summed["pair"], "addresses": summed["addresses_sum"]})
        start = end
    a, b = np.divmod(totals["pair"].to_numpy(), max(owners, 1))
    return pa.table({"a": named.dictionary.take(pa.array(a)), "b": named.dictionary.take(pa.array(b)), "addresses": totals["addresses"]})
