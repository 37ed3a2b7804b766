"""Who held an address at a given time, from ranges that change hands.

A range is a few CIDR blocks and an address lies in one block of each length,
so a lookup is a question about single blocks: which range was the last to be
observed there before this moment?  Within a block, ranges and sightings are
put in order of time and the latest range is carried along, which costs one
row per range and sighting however many of them meet in a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcover.functions.ipv4 import cidr_blocks
from ipcover.operators.blocks import probes
from ipcover.operators.coverage import valid_ranges
from ipcover.operators.sweep import choose_cut_points, with_bucket

# Places within one microsecond: the lower half for ranges, the upper half for
# sightings, so that many rows of one time can still be cut into several buckets.
PLACE_BITS = 5
HALF = 1 << (PLACE_BITS - 1)

BLOCK = ["prefix_len", "network"]


def _place(time: str, spread_by: str, half: int) -> Column:
    place = F.pmod(F.xxhash64(spread_by), F.lit(HALF)) + half * HALF
    return (F.unix_micros(time) * (1 << PLACE_BITS) + place).alias("pos")


def _time(pos: str) -> Column:
    return F.timestamp_micros(F.shiftright(pos, PLACE_BITS))


def trace_holders(sightings: DataFrame, ranges: DataFrame, buckets: int | None = None) -> DataFrame:
    """Adds the range that held each ``ip`` at ``seen_at``: ``range_id, owner_as, observed_at``.

    That is, of the ``ranges`` around the address observed by then, the latest;
    of equally late ones the smallest ``range_id``, which must be unique.  Rows
    without a holder, an address or a time get nulls.  Ranges observed later
    never change a row.
    """
    observed = valid_ranges(ranges).where(F.col("observed_at").isNotNull())
    held_at = _place("observed_at", "range_id", 0)
    blocks = observed.select(held_at, "range_id", F.inline(cidr_blocks("lo", "hi")))
    asked = sightings.where(F.col("ip").isNotNull() & F.col("seen_at").isNotNull()).select("ip", "seen_at").distinct()
    seen_at = _place("seen_at", "ip", 1)
    events = blocks.select(*BLOCK, "pos", "range_id").unionByName(
        asked.select(seen_at, "ip", F.inline(probes("ip", list(range(33))))), allowMissingColumns=True
    )
    cuts = choose_cut_points(blocks, observed.select(held_at).unionByName(asked.select(seen_at)), "pos", buckets)
    latest = (
        _latest_before(events, cuts)
        .where(F.col("held").isNotNull())
        .groupBy("ip", "pos")
        .agg(F.max("held").alias("held"))
        .select(
            F.col("ip").alias("_ip"),
            _time("pos").alias("_seen_at"),
            F.col("held.observed_at").alias("observed_at"),
            F.bitwise_not("held.id").alias("range_id"),
        )
    )
    owners = ranges.select(F.col("range_id").alias("_id"), "owner_as")
    named = latest.join(owners, F.col("range_id") == F.col("_id"))
    return sightings.join(
        named, (F.col("ip") == F.col("_ip")) & (F.col("seen_at") == F.col("_seen_at")), "left"
    ).select(*(sightings[c] for c in sightings.columns), named["range_id"], named["owner_as"], named["observed_at"])


def _latest_before(events: DataFrame, cuts: list[int]) -> DataFrame:
    """``ip, pos`` of every sighting's blocks with the latest range ``held`` there by then.

    A busy block is cut into buckets of time; each bucket starts with what the
    buckets before it held.
    """
    part = [*BLOCK, "_bucket"]
    # The join below asks for keys that are not null; asked of all rows at once,
    # that leaves one shuffle for both uses.
    keyed = events.where(F.col("prefix_len").isNotNull() & F.col("network").isNotNull())
    data = with_bucket(keyed, "pos", cuts).repartition(*part)
    # Of equal times the larger complement is the smaller id.  It reads every
    # column that travels, for the same reason.
    held = F.when(F.col("ip").isNull(), F.struct(_time("pos").alias("observed_at"), F.bitwise_not("range_id").alias("id")))
    earlier = Window.partitionBy(*BLOCK).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        data.groupBy(*part)
        .agg(F.max(held).alias("_held"))
        .select(*part, F.max("_held").over(earlier).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    running = Window.partitionBy(*part).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.select(*part, "ip", "pos", F.max(held).over(running).alias("held")).where(F.col("ip").isNotNull())
    # What a bucket itself holds is later than anything carried into it.
    return local.join(carried, part, "left").select("ip", "pos", F.coalesce("held", "_carried").alias("held"))
