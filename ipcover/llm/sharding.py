"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of 64-bit hashes.  A
row goes clockwise from the hash of its key to the first point whose shard
still has room; a full shard passes its surplus on to the next one.  With a
total capacity equal to the row count every shard ends exactly full, so the
counts differ by one at most, and a row leaves its own shard only when that
shard overflows.

Rows between two neighbouring points (an arc) meet the shards in the same
order, so the overflow is settled on one count per arc.  That table is bounded
by the number of points.  The rows themselves are only ranked inside their
arc, which spreads them over as many tasks as there are arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipcover.llm.rows import ROW, cut_index, packed, unpacked

VIRTUAL_NODES = 128


class Quota(NamedTuple):
    """Rows ``first_rank`` .. ``last_rank`` of an arc fill ``shard`` from ``first_slot`` on."""

    arc: int
    first_rank: int
    last_rank: int
    shard: int
    first_slot: int


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Sorted ``(position, shard)`` of every virtual node, positions as signed 64-bit integers."""
    points = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            points[int.from_bytes(digest, "big", signed=True)] = shard
    return sorted(points.items())


def settle(counts: dict[int, int], owners: Sequence[int], shards: int) -> list[Quota]:
    """Quotas that place ``counts`` rows per arc with every shard exactly full.

    ``owners[i]`` is the shard of the point that ends arc ``i``.  In round r
    the rows still without a place ask the r-th distinct shard clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    capacity = list(room)
    order = {}
    for arc in counts:
        seen: dict[int, None] = {}
        for step in range(len(owners)):
            seen.setdefault(owners[(arc + step) % len(owners)])
            if len(seen) == shards:
                break
        order[arc] = list(seen)
    placed = dict.fromkeys(counts, 0)
    quotas = []
    for turn in range(shards):
        for arc in sorted(counts):
            if turn >= len(order[arc]):
                continue
            shard = order[arc][turn]
            take = min(room[shard], counts[arc] - placed[arc])
            if take > 0:
                slot = capacity[shard] - room[shard]
                quotas.append(Quota(arc, placed[arc] + 1, placed[arc] + take, shard, slot))
                placed[arc] += take
                room[shard] -= take
    return quotas


def assign_shards(
    df: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most.  Null keys hash like any other
    value, rows with equal keys are placed one by one, an empty table stays
    empty, and earlier columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1 or virtual_nodes < 1:
        raise ValueError("shards and virtual_nodes must be at least 1")
    points = ring_points(shards, virtual_nodes)
    cuts = [position for position, _ in points]
    # The arc behind the last point wraps round to the first one.
    owners = [shard for _, shard in points]

    hashed = F.xxhash64(F.col(f"`{key}`"))
    arc = (cut_index(hashed, cuts) % len(points)).alias("_arc")
    counts = {row["_arc"]: row["count"] for row in df.select(arc).groupBy("_arc").count().collect()}
    quotas = settle(counts, owners, shards) or [Quota(0, 1, 0, 0, 0)]
    table = df.sparkSession.createDataFrame(
        quotas, "_qarc int, _first long, _last long, shard int, _slot long"
    )

    rows = df.select(packed(df, ["shard", "slot"]), hashed.alias("_at"), arc)
    ranked = rows.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("_arc").orderBy("_at", F.xxhash64(ROW))).cast("long"),
    )
    # At most points x shards quotas, a bound set by the ring.
    placed = ranked.join(
        F.broadcast(table),
        (F.col("_arc") == F.col("_qarc")) & F.col("_rank").between(F.col("_first"), F.col("_last")),
    )
    return unpacked(placed, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
