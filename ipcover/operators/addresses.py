"""IPv4 address-table jobs: ingest, export, octets, renumbering, CIDR blocks.

Each job maps a table to a table with native expressions from
``ipcover.functions.ipv4``; none of them shuffles except the global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.functions.ipv4 import (
    add_offset,
    block_size,
    format_ipv4,
    from_octets,
    octet,
    parse_ipv4,
)
from ipcover.operators.ordering import with_global_position

ON_ERROR_MODES = ("reject", "drop", "fail")


@dataclass
class Ingested:
    """Result of an ingest: the valid rows and the rejected ones."""

    valid: DataFrame
    rejects: DataFrame


def ingest_ipv4(
    df: DataFrame,
    text_col: str = "addr",
    out_col: str = "ip",
    on_error: str = "reject",
    rejects_path: str | None = None,
) -> Ingested:
    """Parse a dotted-text column into numeric keys.

    ``on_error`` decides what happens to null or malformed text:

    - ``"reject"``: valid rows go on; rejects keep their original text and,
      when ``rejects_path`` is given, are written there as Parquet;
    - ``"drop"``: malformed rows are left out silently;
    - ``"fail"``: the job fails on the first malformed row, naming its text.

    ``valid`` keeps every input column except ``text_col`` and adds ``out_col``.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    parsed = df.withColumn(out_col, parse_ipv4(text_col))
    rejects = parsed.where(F.col(out_col).isNull()).drop(out_col)
    if on_error == "fail":
        message = F.concat(F.lit("malformed IPv4 address: "), F.coalesce(F.col(text_col), F.lit("null")))
        checked = parsed.where(F.when(F.col(out_col).isNotNull(), F.lit(True)).otherwise(F.raise_error(message)))
        return Ingested(checked.drop(text_col), rejects)
    if on_error == "reject" and rejects_path is not None:
        rejects.write.mode("overwrite").parquet(rejects_path)
    valid = parsed.where(F.col(out_col).isNotNull()).drop(text_col)
    return Ingested(valid, rejects)


def export_ipv4(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """Dotted text of numeric address columns: ``{source: target}`` plus ``keep``."""
    return df.select(*keep, *(format_ipv4(src).alias(dst) for src, dst in columns.items()))


def split_octets(df: DataFrame, ip_col: str, keep: list[str], names: tuple[str, ...] = ("a", "b", "c", "d")) -> DataFrame:
    """Add the four octets of an address column, most significant first."""
    return df.select(*keep, *(octet(ip_col, i).alias(n) for i, n in enumerate(names)))


def ingest_octets(df: DataFrame, id_col: str, out_col: str = "ip", names: tuple[str, ...] = ("a", "b", "c", "d")) -> DataFrame:
    """Numeric key from four octet columns; null when any octet is null or out of range."""
    return df.select(id_col, from_octets(*names).alias(out_col))


def renumber_ipv4(df: DataFrame, ip_col: str, offset: int, keep: list[str]) -> DataFrame:
    """Move addresses by ``offset`` modulo 2**32: ``keep, new_ip, new_addr``."""
    moved = add_offset(ip_col, offset)
    return df.select(*keep, moved.alias("new_ip")).withColumn("new_addr", format_ipv4("new_ip"))


def cidr_valid(ip_col: str = "ip", len_col: str = "prefix_len"):
    return F.coalesce(F.col(ip_col).isNotNull() & F.col(len_col).between(0, 32), F.lit(False))


def malformed_cidr4(blocks: DataFrame, ip_col: str = "ip", len_col: str = "prefix_len") -> DataFrame:
    """Blocks with a null address or a prefix length outside 0-32."""
    return blocks.where(~cidr_valid(ip_col, len_col))


def cidr4_to_ranges(blocks: DataFrame, ip_col: str = "ip", len_col: str = "prefix_len", keep: list[str] | None = None) -> DataFrame:
    """Valid CIDR blocks as ranges: host bits cleared for ``lo``, set for ``hi``."""
    keep = keep or []
    size = block_size(len_col)
    lo = F.col(ip_col) - F.pmod(F.col(ip_col), size)
    return (
        blocks.where(cidr_valid(ip_col, len_col))
        .select(*keep, lo.alias("lo"), (lo + size - 1).alias("hi"))
    )


def sort_addresses(df: DataFrame, ip_col: str, id_col: str) -> DataFrame:
    """``pos, id, ip`` in ascending numeric address order, ties by id."""
    positioned = with_global_position(df.select(id_col, ip_col), [F.col(ip_col), F.col(id_col)], tiebreak=False)
    return positioned.select("pos", id_col, ip_col)


def between(df: DataFrame, column: str, low: Column | None, high: Column | None) -> DataFrame:
    """Rows whose address key lies between two bounds, both inclusive; a bound of None does not limit.

    Works on numeric IPv4 keys and on 16-byte IPv6 keys, both of which Spark
    compares by unsigned value.
    """
    if low is not None:
        df = df.where(F.col(column) >= low)
    if high is not None:
        df = df.where(F.col(column) <= high)
    return df
