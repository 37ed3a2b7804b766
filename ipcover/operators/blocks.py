"""Lookups in nested address blocks and overlapping ranges.

The address line is cut into buckets that hold about equally many ends of
ranges, and the most specific range around each address is found bucket by
bucket (``least_changes``), so an address meets no range of another bucket.

Where all blocks around an address are wanted, they are found by equality on
(length, masked address), one probe per length (``probes``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcover.functions.ipv4 import SPACE, block_size, cidr_blocks, format_ipv4, network_of
from ipcover.operators.coverage import CoveragePlan, valid_ranges
from ipcover.operators.sweep import choose_cut_points, sweep, with_bucket

def valid_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks with an address and a length of 0 to 32."""
    return blocks.where(F.col("ip").isNotNull() & F.col("prefix_len").between(0, 32))


def probes(position: Column | str, lengths: list[int]) -> Column:
    """The block around an address for each length: an array of ``prefix_len, network``."""
    return F.array(
        *(F.struct(F.lit(n).alias("prefix_len"), network_of(position, F.lit(n)).alias("network")) for n in lengths)
    )


def _inside(cuts: list[int]) -> list[int]:
    """The cut points that leave no bucket without addresses."""
    return [cut for cut in cuts if 0 < cut < SPACE]


def least_changes(ranges: DataFrame, cuts: list[int]) -> DataFrame:
    """Where the least ``value`` among the ``ranges`` around an address changes.

    ``ranges`` has ``lo, hi, value`` with ``value`` a struct ``size, id, owner``.
    Returns ``_bucket, pos, value``: from ``pos`` on, up to the next row, that
    value is the least; it is null where no range lies.  Every bucket between
    the cut points has a row at its first address, so it can be read alone.

    A range goes to the buckets of its two ends only, cut off at their edges.
    Buckets that lie inside it are kept as blocks of buckets with one value
    each, so wide ranges cost no more rows than narrow ones.
    """
    edges = F.lit(np.array([0, *cuts, SPACE], dtype=np.int64))
    ends = with_bucket(with_bucket(ranges, "lo", cuts, "_from"), "hi", cuts, "_to")

    def piece(bucket: str, lo: Column, after: Column) -> Column:
        return F.struct(F.col(bucket).alias("_bucket"), lo.cast("long").alias("lo"), after.cast("long").alias("after"))

    whole = piece("_from", F.col("lo"), F.col("hi") + 1)
    head = piece("_from", F.col("lo"), F.get(edges, F.col("_from") + 1))
    tail = piece("_to", F.get(edges, F.col("_to")), F.col("hi") + 1)
    pieces = ends.select(
        F.inline(F.when(F.col("_from") == F.col("_to"), F.array(whole)).otherwise(F.array(head, tail))), "value"
    )
    inner = (
        ends.where(F.col("_to") - F.col("_from") > 1)
        .select("value", F.inline(cidr_blocks(F.col("_from") + 1, F.col("_to") - 1)))
        .groupBy("network", "prefix_len")
        .agg(F.min("value").alias("value"))
        .select(
            F.explode(
                F.sequence(F.col("network").cast("int"), (F.col("network") + block_size("prefix_len") - 1).cast("int"))
            ).alias("_bucket"),
            "value",
        )
    )
    every = ranges.sparkSession.range(len(cuts) + 1).select(
        F.col("id").cast("int").alias("_bucket"), F.lit(None).cast(ranges.schema["value"].dataType).alias("value")
    )
    across = inner.unionByName(every).select(
        "_bucket", F.get(edges, F.col("_bucket")).alias("lo"), F.get(edges, F.col("_bucket") + 1).alias("after"), "value"
    )
    # Ranges that share both ends within a bucket are folded before they meet in one task.
    folded = pieces.unionByName(across).groupBy("_bucket", "lo", "after").agg(F.min("value").alias("value"))
    kinds = {f.name: f.dataType.simpleString() for f in ranges.schema["value"].dataType}
    changes = folded.select("_bucket", "lo", "after", "value.*").groupBy("_bucket").applyInArrow(
        _least_in_bucket, "_bucket int, pos long, found boolean, " + ", ".join(f"{n} {k}" for n, k in kinds.items())
    )
    return changes.select("_bucket", "pos", F.when(F.col("found"), F.struct(*kinds)).alias("value"))


def _least_in_bucket(rows: pa.Table) -> pa.Table:
    """The changes of the least value within one bucket, from its ``lo, after`` pieces.

    Each piece marks two overlapping spans of ``2**k`` segments that make it up;
    the marks are then handed down from long spans to their halves.
    """
    rows = rows.sort_by([(name, "ascending") for name in ("size", "id", "owner")], null_placement="at_start")
    # The row of nulls stands for no range and so must come last.
    is_range = pc.is_valid(rows["size"])
    rows = pa.concat_tables([rows.filter(is_range), rows.filter(pc.invert(is_range))])
    ranges = pc.sum(is_range).as_py() or 0
    lo, after = rows["lo"].to_numpy(), rows["after"].to_numpy()
    pos = np.unique(np.concatenate([lo, after]))
    first, last = np.searchsorted(pos, lo), np.searchsorted(pos, after)
    level = np.frexp(last - first)[1] - 1
    rank = np.arange(len(lo))
    best = np.full((level.max() + 1, len(pos)), len(lo))
    np.minimum.at(best, (level, first), rank)
    np.minimum.at(best, (level, last - (1 << level)), rank)
    for k in range(len(best) - 1, 0, -1):
        half = 1 << (k - 1)
        np.minimum(best[k - 1], best[k], out=best[k - 1])
        np.minimum(best[k - 1][half:], best[k][:-half], out=best[k - 1][half:])
    # The last position is the first one of the next bucket.
    winner = best[0][:-1]
    changed = np.flatnonzero(np.diff(winner, prepend=-1))
    won = rows.take(pa.array(winner[changed]))
    return pa.table(
        {"_bucket": won["_bucket"], "pos": pos[changed], "found": winner[changed] < ranges}
        | {name: won[name] for name in ("size", "id", "owner")}
    )


def least_around(addresses: DataFrame, ranges: DataFrame, cuts: list[int]) -> DataFrame:
    """``ip, value``: the least ``value`` of the ``ranges`` that contain each address.

    ``addresses`` has distinct ``ip``; ``ranges`` is as in ``least_changes``.
    Addresses in no range are left out.
    """
    changes = least_changes(ranges, cuts).select("_bucket", "pos", F.lit(0).alias("asked"), F.struct("value").alias("held"))
    asked = with_bucket(addresses.select(F.col("ip").alias("pos")), "pos", cuts).withColumn("asked", F.lit(1))
    rows = changes.unionByName(asked, allowMissingColumns=True)
    # Every bucket begins with a change, so nothing is carried from bucket to bucket.
    so_far = Window.partitionBy("_bucket").orderBy("pos", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.select("pos", "asked", F.last("held", ignorenulls=True).over(so_far).alias("held"))
        .where((F.col("asked") == 1) & F.col("held.value").isNotNull())
        .select(F.col("pos").alias("ip"), "held.value")
    )


def match_addresses(addresses: DataFrame, blocks: DataFrame, buckets: int | None = None) -> DataFrame:
    """Adds the most specific block around each ``ip``: ``block_id, owner_as, prefix_len``.

    The longest prefix wins, then the smallest ``block_id``; blocks without an
    address or with a length outside 0-32 are ignored.  Rows in no block, and
    rows without ``ip``, get nulls.  Repeated addresses are looked up once.
    """
    network = network_of("ip", "prefix_len")
    ranges = valid_blocks(blocks).select(
        network.alias("lo"),
        (network + block_size("prefix_len") - 1).alias("hi"),
        # The longer the prefix, the smaller the block.
        F.struct(
            (-F.col("prefix_len")).cast("long").alias("size"), F.col("block_id").alias("id"), F.col("owner_as").alias("owner")
        ).alias("value"),
    )
    distinct = addresses.where(F.col("ip").isNotNull()).select("ip").distinct()
    positions = ranges.select(F.inline(F.array(*(F.struct(F.col(c).alias("pos")) for c in ("lo", "hi"))))).unionByName(
        distinct.select(F.col("ip").alias("pos"))
    )
    cuts = _inside(choose_cut_points(positions, positions, "pos", buckets))
    found = least_around(distinct, ranges, cuts).select(F.col("ip").alias("_ip"), "value")
    return addresses.join(found, F.col("ip") == F.col("_ip"), "left").select(
        *addresses.columns,
        F.col("value.id").alias("block_id"),
        F.col("value.owner").alias("owner_as"),
        (-F.col("value.size")).cast(blocks.schema["prefix_len"].dataType).alias("prefix_len"),
    )


def exclusive_cidr_blocks(ranges: DataFrame, buckets: int | None = None) -> DataFrame:
    """``network, prefix_len``: the fewest CIDR blocks of the addresses in exactly one range.

    Touching runs of different ranges are joined first, so no two blocks are
    halves of a larger one.
    """
    alone, before = F.col("depth") == 1, F.col("prev_depth") == 1
    runs = CoveragePlan(ranges, buckets=buckets).runs(alone, before).where(alone)
    return runs.select(F.inline(cidr_blocks("lo", "hi"))).select(format_ipv4("network").alias("network"), "prefix_len")


def resolve_overlaps(ranges: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every covered address with the most specific range around it, as runs.

    Returns ``lo, hi, range_id, owner_as``: maximal runs of addresses whose
    smallest containing range (then smallest ``range_id``) is the same row.
    ``range_id`` must be unique.

    Each stretch of the address line finds its own winners (``least_changes``),
    which costs the same however deep ranges overlap; runs that go on past the
    edge of a stretch are then joined.
    """
    value = F.struct(
        (F.col("hi") - F.col("lo")).cast("long").alias("size"), F.col("range_id").alias("id"), F.col("owner_as").alias("owner")
    )
    cuts = _inside(CoveragePlan(ranges, buckets=buckets).cuts)
    won = least_changes(valid_ranges(ranges).select("lo", "hi", value.alias("value")), cuts)
    swept = sweep(_changes(won).withColumn("delta", F.lit(0).cast("long")), cuts)
    return swept.where(F.col("value").isNotNull()).select(
        F.col("pos").alias("lo"),
        (F.coalesce("next_pos", F.lit(SPACE)) - 1).alias("hi"),
        F.col("value.id").alias("range_id"),
        F.col("value.owner").alias("owner_as"),
    )


def _changes(rows: DataFrame) -> DataFrame:
    """The rows whose ``value`` differs from that of the row before, by ``pos``.

    The first row of a ``_bucket`` is compared with the last one of the bucket before.
    """
    data = rows.repartition("_bucket")
    last = data.groupBy("_bucket").agg(F.min("pos").alias("_first"), F.max(F.struct("pos", "value")).alias("_last"))
    before = last.select(
        F.col("_bucket").alias("_own"), F.lag("_last.value").over(Window.orderBy("_first")).alias("_carried")
    )
    w = Window.partitionBy("_bucket").orderBy("pos")
    local = data.select("*", F.row_number().over(w).alias("_no"), F.lag("value").over(w).alias("_lag"))
    # One row per bucket, a bound fixed by the cut points.
    joined = local.join(F.broadcast(before), F.col("_bucket") == F.col("_own"))
    previous = F.when(F.col("_no") == 1, F.col("_carried")).otherwise(F.col("_lag"))
    return joined.where(~previous.eqNullSafe(F.col("value"))).select(*rows.columns)
