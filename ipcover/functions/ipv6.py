"""IPv6 column expressions.

An IPv6 address is stored as a 16-byte big-endian ``BINARY`` key: Spark
compares binary values as unsigned bytes, so sorting the key sorts addresses
by value.  ``DECIMAL(38, 0)`` cannot hold 2**128 - 1 and ``BINARY`` has no
bitwise operators, so arithmetic runs on four 32-bit limbs held in ``BIGINT``
columns (limb 0 most significant), where sums and carries cannot overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP_MAX = 0xFFFF
LIMB_MASK = 0xFFFFFFFF
SPACE6 = 1 << 128


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def groups_valid(groups: Sequence[Column | str]) -> Column:
    """True when all eight groups are non-null and within 0 .. 65535."""
    ok = F.lit(True)
    for g in groups:
        ok = ok & _col(g).between(0, GROUP_MAX)
    return F.coalesce(ok, F.lit(False))


def limbs_from_groups(groups: Sequence[Column | str]) -> list[Column]:
    """Four 32-bit limbs from eight 16-bit groups (validity not checked)."""
    g = [_col(x).cast("long") for x in groups]
    return [F.shiftleft(g[2 * i], 16) + g[2 * i + 1] for i in range(4)]


def key_from_limbs(limbs: Sequence[Column]) -> Column:
    """16-byte big-endian key from four limbs."""
    return F.unhex(F.concat(*(F.lpad(F.hex(x), 8, "0") for x in limbs)))


def key_from_groups(groups: Sequence[Column | str]) -> Column:
    """16-byte key from eight groups; null when any group is null or out of range."""
    hexes = [F.lpad(F.hex(_col(g)), 4, "0") for g in groups]
    return F.when(groups_valid(groups), F.unhex(F.concat(*hexes)))


def group_from_key(key: Column | str, index: int) -> Column:
    """Group ``index`` (0 = most significant) of a 16-byte key, as INT."""
    part = F.substring(F.hex(_col(key)), 4 * index + 1, 4)
    return F.conv(part, 16, 10).cast("int")


def limb_from_key(key: Column | str, index: int) -> Column:
    """Limb ``index`` (0 = most significant) of a 16-byte key, as BIGINT."""
    part = F.substring(F.hex(_col(key)), 8 * index + 1, 8)
    return F.conv(part, 16, 10).cast("long")


def text_from_groups(groups: Sequence[Column | str]) -> Column:
    """Eight lower-case hex groups without padding or ``::``, joined by ``:``."""
    return F.concat_ws(":", *(F.lower(F.hex(_col(g))) for g in groups))


def text_from_limbs(limbs: Sequence[Column]) -> Column:
    """Address text from four limbs."""
    groups = []
    for x in limbs:
        groups.append(F.shiftright(x, 16))
        groups.append(x.bitwiseAND(GROUP_MAX))
    return text_from_groups(groups)


def text_from_key(key: Column | str) -> Column:
    """Address text from a 16-byte key."""
    h = F.hex(_col(key))
    parts = [F.lower(F.conv(F.substring(h, 4 * i + 1, 4), 16, 16)) for i in range(8)]
    return F.concat_ws(":", *parts)


def offset_limbs(offset: int) -> list[int]:
    """Limbs of ``offset mod 2**128``; a negative offset wraps."""
    v = offset % SPACE6
    return [(v >> (32 * (3 - i))) & LIMB_MASK for i in range(4)]


def add_limbs(limbs: Sequence[Column], addend: Sequence[Column | int]) -> list[Column]:
    """``(a + b) mod 2**128`` limb by limb, carrying from least significant up."""
    reversed_out: list[Column] = []
    carry: Column | None = None
    for i in (3, 2, 1, 0):
        b = addend[i]
        s = limbs[i] + (F.lit(b) if isinstance(b, int) else b)
        if carry is not None:
            s = s + carry
        reversed_out.append(s.bitwiseAND(LIMB_MASK))
        carry = F.shiftright(s, 32)
    return reversed_out[::-1]


def long_addend(offset: Column) -> list[Column]:
    """Limbs of a non-negative ``BIGINT`` column, for ``add_limbs``."""
    zero = F.lit(0).cast("long")
    return [zero, zero, F.shiftright(offset, 32), offset.bitwiseAND(LIMB_MASK)]


def block_limbs(limbs: Sequence[Column], prefix_len: Column | str) -> tuple[list[Column], list[Column]]:
    """First and last address of the block of ``prefix_len`` holding the address."""
    p = _col(prefix_len).cast("int")
    first, last = [], []
    for i, x in enumerate(limbs):
        net_bits = F.least(F.greatest(p - F.lit(32 * i), F.lit(0)), F.lit(32))
        host = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(32) - net_bits).cast("int")) - 1
        lo = x - x.bitwiseAND(host)
        first.append(lo)
        last.append(lo + host)
    return first, last
