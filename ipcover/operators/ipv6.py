"""IPv6 address-table jobs over 16-byte keys and 32-bit limbs.

Group columns ``g1 .. g8`` (most significant first) are the storage form of
the input tables; keys are 16-byte big-endian ``BINARY``; all arithmetic runs
on four ``BIGINT`` limbs (see ``ipcover.functions.ipv6``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcover.functions import ipv6 as v6
from ipcover.operators.ordering import with_global_position
from ipcover.operators.ranges import count_expansion, expand_offsets, expansion_tasks

GROUPS = [f"g{i}" for i in range(1, 9)]


def ingest_groups(df: DataFrame, id_col: str, out_col: str = "ip") -> DataFrame:
    """16-byte key from eight group columns; null when a group is invalid."""
    return df.select(id_col, v6.key_from_groups(GROUPS).alias(out_col))


def split_groups(df: DataFrame, id_col: str, key_col: str = "ip") -> DataFrame:
    """Eight group columns of a 16-byte key."""
    return df.where(F.col(key_col).isNotNull()).select(
        id_col, *(v6.group_from_key(key_col, i).alias(g) for i, g in enumerate(GROUPS))
    )


def valid_groups(df: DataFrame) -> DataFrame:
    return df.where(v6.groups_valid(GROUPS))


def export_ipv6(df: DataFrame, id_col: str) -> DataFrame:
    """Text of valid addresses: eight lower-case hex groups, no ``::``."""
    return valid_groups(df).select(id_col, v6.text_from_groups(GROUPS).alias("addr"))


def renumber_ipv6(df: DataFrame, id_col: str, offset: int = 1) -> DataFrame:
    """Text of ``(address + offset) mod 2**128`` for valid addresses."""
    limbs = v6.limbs_from_groups(GROUPS)
    moved = v6.add_limbs(limbs, v6.offset_limbs(offset))
    return valid_groups(df).select(id_col, v6.text_from_limbs(moved).alias("new_addr"))


def _cidr6_valid():
    return v6.groups_valid(GROUPS) & F.coalesce(F.col("prefix_len").between(0, 128), F.lit(False))


def malformed_cidr6(blocks: DataFrame) -> DataFrame:
    """Blocks with an invalid group or a prefix length outside 0-128."""
    return blocks.where(~_cidr6_valid())


def cidr6_to_ranges(blocks: DataFrame, id_col: str = "block_id") -> DataFrame:
    """First and last address of each valid block, as keys and text."""
    first, last = v6.block_limbs(v6.limbs_from_groups(GROUPS), "prefix_len")
    return blocks.where(_cidr6_valid()).select(
        id_col,
        v6.key_from_limbs(first).alias("lo"),
        v6.key_from_limbs(last).alias("hi"),
        v6.text_from_limbs(first).alias("lo_text"),
        v6.text_from_limbs(last).alias("hi_text"),
    )


def prefix6_to_ranges(prefixes: DataFrame, id_col: str = "prefix_id", groups_col: str = "lead_groups") -> DataFrame:
    """Ranges of short prefixes: leading groups padded with zero groups to eight."""
    lead = F.col(groups_col)
    n = F.size(lead)
    padded = F.concat(lead, F.array_repeat(F.lit(0), F.greatest(F.lit(8) - n, F.lit(0))))
    staged = prefixes.select(id_col, "prefix_len", n.alias("_n"), *(F.get(padded, i).alias(g) for i, g in enumerate(GROUPS)))
    ok = F.col("_n").between(1, 8) & v6.groups_valid(GROUPS) & F.coalesce(F.col("prefix_len").between(0, 128), F.lit(False))
    first, last = v6.block_limbs(v6.limbs_from_groups(GROUPS), "prefix_len")
    return staged.where(ok).select(
        id_col, v6.text_from_limbs(first).alias("lo_text"), v6.text_from_limbs(last).alias("hi_text")
    )


def _scan_valid():
    return (
        v6.groups_valid(GROUPS)
        & F.coalesce(F.col("span") >= 0, F.lit(False))
        & F.coalesce(F.col("step") >= 1, F.lit(False))
    )


def invalid_scans(scans: DataFrame) -> DataFrame:
    """Stepped IPv6 ranges left out of expansion."""
    return scans.where(~_scan_valid())


def expand_ranges6(
    scans: DataFrame,
    id_col: str = "scan_id",
    max_rows: int | None = None,
    on_left_out: Callable[[int], None] | None = None,
) -> DataFrame:
    """One row per address ``start + i * step`` up to ``start + span``, as text.

    Offsets are expanded in chunks (see ``expand_offsets``) and added to the
    start with a carry across limbs, wrapping at 2**128.  ``on_left_out``
    receives the number of invalid rows, counted in the same pass as the
    output size, which ``max_rows`` may limit.
    """
    ok = _scan_valid()
    # Exact integer division: a 64-bit span does not fit a double exactly.
    reached = F.floor(F.col("span").cast("decimal(20,0)") / F.col("step").cast("decimal(20,0)")) + 1
    valid = scans.where(ok).select(
        id_col,
        *GROUPS,
        F.col("step").cast("long").alias("_step"),
        reached.cast("long").alias("_reached"),
    )
    total = count_expansion(scans, ok, reached, max_rows, on_left_out)
    expanded = expand_offsets(valid, F.col("_reached"), [id_col], expansion_tasks(scans, total))
    offset = F.col("_i") * F.col("_step")
    moved = v6.add_limbs(v6.limbs_from_groups(GROUPS), v6.long_addend(offset))
    return expanded.select(id_col, v6.text_from_limbs(moved).alias("addr"))


def sort_addresses6(df: DataFrame, id_col: str = "block_id") -> DataFrame:
    """``pos, id, addr`` in ascending unsigned 128-bit order, ties by id."""
    keyed = valid_groups(df).select(id_col, v6.key_from_groups(GROUPS).alias("_key"), v6.text_from_groups(GROUPS).alias("addr"))
    positioned = with_global_position(keyed, [F.col("_key"), F.col(id_col)], tiebreak=False)
    return positioned.select("pos", id_col, "addr")
