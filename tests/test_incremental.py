"""Runs that take only what is new: nothing twice, nothing lost, also after an interruption."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ipcover.operators.coverage import exclusive_ranges
from ipcover.plans import incremental
from ipcover.sources.increments import GrowingTable
from ipcover.sources.runs import attempt_path, completed_runs

SCHEMA = "entry_id long, loaded_at timestamp, ipfr string, ipto string"


def day(n):
    return dt.datetime(2026, 10, n)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


FIRST = [
    (5, day(1), "0.0.0.10", "0.0.0.40"), (1, day(2), " 0.0.0.20", "0.0.0.30"), (2, day(2), None, "0.0.0.1"),
    (3, day(2), "0.0.0.9", "0.0.0.1"), (4, None, "0.0.0.1", "0.0.0.2"),
]
LATER = [(6, day(3), "0.0.0.20", "0.0.0.30"), (7, day(3), "x", "0.0.0.30"), (0, day(4), "0.0.0.50", "0.0.0.50")]


def test_each_run_takes_the_rows_since_the_last(spark, scratch):
    table = GrowingTable(spark, scratch)
    assert table.land_new(deliveries(spark, [])) is None
    assert table.landed().collect() == []
    assert table.land_new(deliveries(spark, FIRST)) == 1
    assert table.land_new(deliveries(spark, FIRST)) is None
    assert table.land_new(deliveries(spark, FIRST + LATER), until=day(3)) == 2
    assert table.land_new(deliveries(spark, FIRST + LATER), until=day(3)) is None
    assert table.land_new(deliveries(spark, FIRST + LATER)) == 3
    assert sorted(map(tuple, table.landed().collect())) == [(0, 3, 50, 50), (1, 1, 20, 30), (5, 1, 10, 40), (6, 2, 20, 30)]
    assert sorted(map(tuple, table.counts().collect())) == [(1, 2, 1, 1), (2, 1, 1, 0), (3, 1, 0, 0)]
    assert sorted(map(tuple, table.quarantined().collect())) == [(2, 1, None, "0.0.0.1"), (7, 2, "x", "0.0.0.30")]


def test_an_interrupted_landing_leaves_nothing(spark, scratch):
    table = GrowingTable(spark, scratch)
    table.land_new(deliveries(spark, FIRST))
    # An attempt that fails midway, after some of its files were written.
    broken = deliveries(spark, LATER).repartition(2).withColumn(
        "lo", F.when(F.col("entry_id") == 7, F.raise_error(F.lit("lost"))).otherwise(F.lit(1)).cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        broken.write.parquet(attempt_path(scratch, 2))
    assert list(completed_runs(spark, scratch)) == [1]
    assert table.land_new(deliveries(spark, FIRST + LATER)) == 2
    assert table.landed().count() == 4


def test_overlapping_runs_are_reported(spark, scratch):
    for _ in range(2):
        spark.range(1).write.parquet(attempt_path(scratch, 1))
    with pytest.raises(RuntimeError, match="written twice"):
        completed_runs(spark, scratch)


def replay(index, files, spark):
    """Apply bulk files to a dict of documents."""
    for file in files:
        # Lines of one action stay together, whatever the order of the parts.
        for part in spark.read.text(file, wholetext=True).collect():
            lines = iter(part[0].splitlines())
            for line in lines:
                action = json.loads(line)
                if "index" in action:
                    index[action["index"]["_id"]] = json.loads(next(lines))
                else:
                    index.pop(action["delete"]["_id"], None)
    return index


def test_replayed_actions_give_the_current_result(spark, scratch):
    state = incremental.RunState.at(spark, scratch)
    first = incremental.run_increment(state, deliveries(spark, FIRST), "ranges").first()
    assert tuple(first) == (1, 2, 1, 1, 2, 2, 0)
    # The landing is complete but its result was not published yet.
    state.table.land_new(deliveries(spark, FIRST + LATER))
    second = incremental.run_increment(state, deliveries(spark, FIRST + LATER), "ranges").first()
    assert tuple(second) == (None, 0, 0, 0, 3, 1, 0)
    assert incremental.run_increment(state, deliveries(spark, FIRST + LATER), "ranges") is None
    gone = LATER + [(8, day(9), "0.0.0.50", "0.0.0.60")]
    third = incremental.run_increment(state, deliveries(spark, gone), "ranges").first()
    assert tuple(third) == (3, 1, 0, 0, 3, 1, 1)

    files = state.published.bulk_files()
    assert len(files) == 3
    for twice in (files, [f for f in files for _ in range(2)]):
        documents = replay({}, twice, spark).values()
        assert {(d["range_begin"], d["range_end"]) for d in documents} == {
            tuple(r) for r in exclusive_ranges(state.table.landed()).collect()
        }
