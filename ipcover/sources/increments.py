"""Landing only what is new of a stored text range table.

Every delivery has the time at which it reached the source table.  A run takes
the rows after the latest time that any completed run has taken, parses them
and adds them to the landed table in one write.  The position is not kept in a
file of its own: it is the latest time among the landed rows, so it commits
together with them, and a repeated or interrupted run adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcover.sources.runs import attempt_path, completed_runs, read_runs
from ipcover.sources.text import LANDED, QUARANTINED, REVERSED, parse_text_ranges


@dataclass
class GrowingTable:
    """A landed range table at ``path``, to which each run adds its new rows."""

    spark: SparkSession
    path: str
    id_col: str = "entry_id"

    def _rows(self, numbers: list[int] | None = None) -> DataFrame:
        schema = f"{self.id_col} long, loaded_at timestamp, ipfr string, ipto string, lo long, hi long, status string"
        return read_runs(self.spark, self.path, schema, numbers)

    def landed(self) -> DataFrame:
        """``id_col, run_no, lo, hi`` of all rows with two valid, ordered ends."""
        return self._rows().where(F.col("status") == LANDED).select(self.id_col, "run_no", "lo", "hi")

    def quarantined(self) -> DataFrame:
        """Rows with a null or malformed end, with their original texts."""
        return self._rows().where(F.col("status") == QUARANTINED).select(self.id_col, "run_no", "ipfr", "ipto")

    def counts(self) -> DataFrame:
        """``run_no, landed, quarantined, reversed`` per run; together, the rows it took."""
        each = (F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (LANDED, QUARANTINED, REVERSED))
        return self._rows().groupBy("run_no").agg(*each)

    def taken_until(self) -> dt.datetime | None:
        """The latest ``loaded_at`` of any row taken so far."""
        runs = completed_runs(self.spark, self.path)
        # Times only rise from run to run, so the last one holds the latest.
        return self._rows([max(runs)]).agg(F.max("loaded_at")).first()[0] if runs else None

    def land_new(self, deliveries: DataFrame, until: str | dt.datetime | None = None) -> int | None:
        """Add the ``deliveries`` that came after the last run; returns the run's number, or None without new rows.

        ``deliveries`` has ``id_col, loaded_at, ipfr, ipto``.  ``until`` leaves
        later rows to later runs.  A load must be complete before a run takes
        any of it: rows that arrive with the time of the last row taken are not
        seen again.
        """
        fresh = deliveries.where(F.col("loaded_at").isNotNull())
        taken = self.taken_until()
        if taken is not None:
            fresh = fresh.where(F.col("loaded_at") > F.lit(taken))
        if until is not None:
            fresh = fresh.where(F.col("loaded_at") <= F.lit(until).cast("timestamp"))
        latest = fresh.agg(F.max("loaded_at")).first()[0]
        if latest is None:
            return None
        # Rows that arrive while this run reads the table wait for the next one.
        rows = parse_text_ranges(fresh.where(F.col("loaded_at") <= F.lit(latest)))
        number = max(completed_runs(self.spark, self.path), default=0) + 1
        rows.select(self.id_col, "loaded_at", "ipfr", "ipto", "lo", "hi", "status").write.partitionBy("status").parquet(
            attempt_path(self.path, number)
        )
        return number
