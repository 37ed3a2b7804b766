"""Repeatable random range and address tables.

Random values come from a 64-bit hash of the row id, a seed and a salt, not
from ``rand(seed)``: ``rand`` depends on how rows fall into partitions, while a
hash of the id gives the same rows at any partition count.  Generation starts
from ``spark.range``, so nothing is built on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcover.functions.ipv4 import SPACE

# Ranges that one task generates at most by default: few enough that a sweep can
# fold their boundaries in memory.
RANGES_PER_TASK = 1_000_000


def _uniform(bound: Column | int, *parts: Column | int) -> Column:
    """Uniform integer in ``0 .. bound - 1`` from a hash of ``parts``."""
    cols = [F.lit(p) if isinstance(p, int) else p for p in parts]
    b = F.lit(bound) if isinstance(bound, int) else bound
    return F.pmod(F.xxhash64(*cols), b.cast("long"))


def generate_ranges(
    spark: SparkSession,
    n: int,
    rate: float | None = None,
    seed: int = 0,
    base: int = 0,
    size: int = SPACE,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` ranges ``id, lo, hi`` with ids ``0 .. n - 1``.

    ``lo`` is uniform over ``base .. base + size - 1`` (the whole IPv4 space by
    default); ``hi - lo`` before clamping is uniform over
    ``0 .. floor(rate * (size - 1))``; ``hi`` is capped at the last address of
    that space, so ``lo <= hi``.  ``rate`` defaults to ``1 / sqrt(n)``.
    """
    if n <= 0:
        raise ValueError(f"n must be positive, got {n}")
    if rate is None:
        rate = 1.0 / math.sqrt(n)
    if not 0.0 <= rate <= 1.0:
        raise ValueError(f"rate must lie in [0, 1], got {rate}")
    if base < 0 or size <= 0 or base + size > SPACE:
        raise ValueError("base and size must describe a part of the IPv4 space")
    width_bound = math.floor(rate * (size - 1))
    if not partitions:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // RANGES_PER_TASK))
    ids = spark.range(0, n, 1, partitions)
    lo = F.lit(base).cast("long") + _uniform(size, F.col("id"), seed, 1)
    width = _uniform(width_bound + 1, F.col("id"), seed, 2)
    last = base + size - 1
    return ids.select(
        F.col("id"),
        lo.alias("lo"),
        F.least(lo + width, F.lit(last).cast("long")).alias("hi"),
    )


def generate_addresses(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` uniform random IPv4 addresses ``id, ip``."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return spark.range(0, n).select("id", _uniform(SPACE, F.col("id"), seed, 3).alias("ip"))


def sample_addresses(
    ranges: DataFrame,
    k: int = 1,
    seed: int = 0,
    id_col: str = "range_id",
) -> DataFrame:
    """``k`` random addresses per valid range: ``id, draw, ip``.

    ``ip`` is uniform over ``lo .. hi - 1``: the range end is excluded; a
    single-address range yields its address.  Any span works, including the
    whole space, since the hash is reduced modulo the span in 64-bit integers.
    """
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    span = F.col("hi") - F.col("lo")
    draws = ranges.where(F.col("lo") <= F.col("hi")).select(
        id_col, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("draw")
    )
    ip = F.when(
        span > 0, F.col("lo") + _uniform(span, F.col(id_col), F.col("draw"), seed, 4)
    ).otherwise(F.col("lo"))
    return draws.select(id_col, F.col("draw").cast("int").alias("draw"), ip.alias("ip"))

