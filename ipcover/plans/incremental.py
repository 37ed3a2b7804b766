"""The regular run on a growing range table.

Each run lands what has arrived since the last one, computes the exclusive
ranges of everything landed so far and publishes only what changed.  Every
step can be repeated after an interruption: landing takes no row twice, and
publishing compares with what was last published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcover.config import fresh_dir
from ipcover.operators.coverage import exclusive_ranges
from ipcover.sources.increments import GrowingTable
from ipcover.sources.search import PublishedResult

REPORT_SCHEMA = (
    "run_no int, landed long, quarantined long, reversed long, result_rows long, added long, removed long"
)


@dataclass
class RunState:
    """What is kept between runs: the landed table and the published result."""

    table: GrowingTable
    published: PublishedResult

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> RunState:
        return cls(GrowingTable(spark, f"{path}/landed"), PublishedResult(spark, f"{path}/published"))


def run_increment(
    state: RunState,
    deliveries: DataFrame,
    index: str,
    until: str | dt.datetime | None = None,
) -> DataFrame | None:
    """One run; returns its one-row report, or None when nothing was new or left to publish.

    ``result_rows`` is the size of the new result, ``added`` and ``removed``
    how it differs from the one before.
    """
    number = state.table.land_new(deliveries, until)
    actions = state.published.publish(exclusive_ranges(state.table.landed()), index)
    if number is None and actions.isEmpty():
        return None
    changes = actions.agg(
        F.count(F.when(F.col("action") == "index", 1)).alias("added"),
        F.count(F.when(F.col("action") == "delete", 1)).alias("removed"),
    )
    size = state.published.current().agg(F.count(F.lit(1)).alias("result_rows"))
    counts = state.table.counts().where(F.col("run_no") == F.lit(number))
    # Three tables of one row each.
    row = {**size.first().asDict(), **changes.first().asDict(), "landed": 0, "quarantined": 0, "reversed": 0}
    landed = counts.first()
    row |= landed.asDict() if landed else {"run_no": None}
    names = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    return state.table.spark.createDataFrame([tuple(row[n] for n in names)], REPORT_SCHEMA)


def run_increments(
    spark: SparkSession,
    deliveries: DataFrame,
    stops: list[str | None],
    index: str = "ip-ranges",
    path: str | None = None,
) -> DataFrame:
    """Reports of one run up to each of ``stops`` (None: all there is), on state at ``path``."""
    state = RunState.at(spark, path or fresh_dir(spark, "incremental"))
    reports = [run_increment(state, deliveries, index, until) for until in stops]
    return reduce(DataFrame.unionByName, [r for r in reports if r is not None], spark.createDataFrame([], REPORT_SCHEMA))
