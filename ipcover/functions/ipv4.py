"""IPv4 column expressions.

Every function here builds a native Spark expression, so conversions run
inside whole-stage code generation instead of a Python worker.  Addresses are
kept as ``BIGINT`` in ``0 .. 2**32 - 1`` between sources and sinks; dotted text
appears only when a table is read or written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the IPv4 address space and its largest address.
SPACE = 1 << 32
MAX_ADDRESS = SPACE - 1

# ASCII white space removed around address text: space, tab, line feed,
# vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Four groups of one to three ASCII digits joined by single dots.  ``\A`` and
# ``\z`` anchor the whole text; ``$`` would also match before a final line
# terminator such as U+2028.
DOTTED_QUAD = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(text: Column | str) -> Column:
    """Remove surrounding ASCII white space, leaving inner characters alone."""
    return F.trim(_col(text), F.lit(ASCII_WHITESPACE))


def parse_ipv4(text: Column | str) -> Column:
    """Dotted-decimal text to its numeric value, or null when malformed.

    Valid text, after trimming ASCII white space, is four groups of one to
    three ASCII digits joined by single dots, each group at most 255.  Leading
    zeros are decimal, so ``010.001.000.001`` is 167837697.  Octets never
    spill into their neighbours: ``1.2.3.256`` is malformed.
    """
    t = trim_ascii(text)
    parts = F.split(t, r"\.", 4)
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(t.rlike(DOTTED_QUAD) & in_range, value)


def is_valid_ipv4(text: Column | str) -> Column:
    """True when ``parse_ipv4`` yields a value; false for null or malformed."""
    return parse_ipv4(text).isNotNull()


def octet(ip: Column | str, index: int) -> Column:
    """Octet ``index`` (0 = most significant) of a numeric address, as INT."""
    shift = 24 - 8 * index
    return F.shiftright(_col(ip), shift).bitwiseAND(255).cast("int")


def format_ipv4(ip: Column | str) -> Column:
    """Numeric address to dotted decimal without leading zeros."""
    c = _col(ip)
    return F.concat_ws(".", *(octet(c, i).cast("string") for i in range(4)))


def from_octets(a: Column | str, b: Column | str, c: Column | str, d: Column | str) -> Column:
    """Numeric address from four octet columns; null if any is null or outside 0-255."""
    cols = [_col(x).cast("long") for x in (a, b, c, d)]
    ok = F.lit(True)
    for x in cols:
        ok = ok & x.between(0, 255)
    value = (
        F.shiftleft(cols[0], 24)
        + F.shiftleft(cols[1], 16)
        + F.shiftleft(cols[2], 8)
        + cols[3]
    )
    return F.when(ok, value)


def add_offset(ip: Column | str, offset: int) -> Column:
    """Move an address by a signed offset, wrapping around the IPv4 space."""
    return F.pmod(_col(ip) + F.lit(offset % SPACE), F.lit(SPACE))


def network_of(ip: Column | str, prefix_len: Column | str) -> Column:
    """First address of the CIDR block of ``prefix_len`` that holds ``ip``."""
    return _col(ip) - F.pmod(_col(ip), block_size(prefix_len))


def block_size(prefix_len: Column | str) -> Column:
    """Number of addresses in a CIDR block, ``2 ** (32 - prefix_len)``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(32) - _col(prefix_len)).cast("int"))


def cidr_blocks(lo: Column | str, hi: Column | str) -> Column:
    """The fewest CIDR blocks that make up ``lo .. hi``: an array of ``network, prefix_len``.

    A block of ``2**k`` addresses belongs to them when it fits while its twice
    as large parent does not.  That leaves at most one block of each size at
    either end of the range: where the first whole block is an odd one, and
    where the last whole block is an even one.
    """
    start, end = _col(lo).cast("long"), _col(hi).cast("long") + 1
    block = "struct<network:bigint,prefix_len:int>"

    def at_size(k: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), k)
        first = F.call_function("shiftright", start + size - 1, k)
        after = F.call_function("shiftright", end, k)
        length = (F.lit(32) - k).alias("prefix_len")
        left = F.when((first < after) & (first % 2 == 1), F.struct((first * size).alias("network"), length))
        right = F.when((first < after) & (after % 2 == 1), F.struct(((after - 1) * size).alias("network"), length))
        return F.array(left.cast(block), right.cast(block))

    # The largest size that can fit has as many bits as the number of addresses.
    sizes = F.sequence(F.lit(0), F.length(F.bin(end - start)) - 1)
    return F.filter(F.flatten(F.transform(sizes, at_size)), lambda b: b.isNotNull())
