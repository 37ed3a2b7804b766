"""Range tables from pairs the caller already holds.

Pairs handed over in memory are validated strictly: a reversed pair fails
the job and names its ends, unlike file and database sources, which drop
reversed rows silently.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ipcover.config import fresh_dir
from ipcover.operators.ranges import check_ranges

PAIR_SCHEMA = "lo long, hi long"


def from_pairs(spark: SparkSession, pairs: Iterable[tuple[int, int]] | DataFrame) -> DataFrame:
    """A ``lo, hi`` range table from Python pairs or an existing DataFrame.

    Fails on a reversed pair or a null end before anything uses the table.
    """
    if isinstance(pairs, DataFrame):
        table = pairs.select("lo", "hi")
    else:
        table = spark.createDataFrame(list(pairs), PAIR_SCHEMA)
    return check_ranges(table, fresh_dir(spark, "reversed-pairs"))
