"""Exclusive ranges of IPv6 tables: the coverage sweep over 16-byte keys.

A boundary is a key with one more byte: 0 just before the address, where a
range starts, and 1 just after it, where one ends.  Such positions sort as
binary values, so the sweep itself needs no arithmetic on addresses and the end
of the address space is no special case.  Neighbouring addresses are computed
for the result rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.functions import ipv6 as v6
from ipcover.operators.sweep import default_bucket_count, estimated_size, sampled_cut_points, sweep

BEFORE, AFTER = b"\0", b"\1"


def _moved(key: Column, offset: int) -> Column:
    """The address ``offset`` places on, as a key."""
    limbs = [v6.limb_from_key(key, i) for i in range(4)]
    return v6.key_from_limbs(v6.add_limbs(limbs, v6.offset_limbs(offset)))


def exclusive_ranges6(ranges: DataFrame, buckets: int | None = None) -> DataFrame:
    """``range_begin, range_end``: runs of addresses in exactly one range, as text.

    ``ranges`` has 16-byte keys ``lo`` and ``hi``, both inclusive; reversed
    rows and rows with a null end are dropped.  Repeated ranges count
    separately, and touching runs of different ranges stay separate.
    """
    start = F.struct(F.concat("lo", F.lit(BEFORE)).alias("pos"), F.lit(1).alias("delta"))
    end = F.struct(F.concat("hi", F.lit(AFTER)).alias("pos"), F.lit(-1).alias("delta"))
    events = ranges.where(F.col("lo") <= F.col("hi")).select(F.inline(F.array(start, end)))
    buckets = buckets or default_bucket_count(ranges.sparkSession, estimated_size(ranges))
    cuts = sampled_cut_points(events, "pos", buckets)
    swept = sweep(events.groupBy("pos").agg(F.sum("delta").alias("delta")), cuts)

    def key(pos: str) -> Column:
        return F.substring(pos, 1, 16)

    def side(pos: str) -> Column:
        return F.substring(pos, 17, 1)

    runs = swept.where((F.col("depth") == 1) & F.col("next_pos").isNotNull()).select(
        F.when(side("pos") == F.lit(AFTER), _moved(key("pos"), 1)).otherwise(key("pos")).alias("lo"),
        F.when(side("next_pos") == F.lit(BEFORE), _moved(key("next_pos"), -1)).otherwise(key("next_pos")).alias("hi"),
    )
    # Nothing lies between the end of one range and the start of the next address.
    return runs.where(F.col("lo") <= F.col("hi")).select(
        v6.text_from_key("lo").alias("range_begin"), v6.text_from_key("hi").alias("range_end")
    )
