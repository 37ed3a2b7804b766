"""Holders over time and one-sided coverage against address-by-address answers."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from ipcover.operators.coverage import one_sided_coverage
from ipcover.operators.holders import trace_holders

START = datetime(2026, 10, 1)
RANGES = "range_id long, owner_as string, lo long, hi long, observed_at timestamp"
SIGHTINGS = "host_id long, ip long, seen_at timestamp"


def day(n):
    return None if n is None else START + timedelta(days=n)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("count", [0, 80])
def test_latest_range_observed_by_then(spark, seed, count):
    rng = random.Random(seed)
    ranges = []
    for i in range(count):
        lo = rng.randrange(300)
        hi = lo + rng.choice([0, 7, 60, 2**32 - 400, -3])
        ranges.append((rng.choice([-1, 1]) * (i + 1), rng.choice(["a", "b", None]), lo, hi, day(rng.choice([None, *range(9)]))))
    # Half of the sightings fall on one address and day.
    seen = [(i, 50, day(4)) if i % 2 else (i, rng.choice([None, *range(320)]), day(rng.choice([None, *range(-1, 10)]))) for i in range(200)]
    want = set()
    for host, ip, at in seen:
        around = [r for r in ranges if None not in (ip, at, r[4]) and r[2] <= ip <= r[3] and r[4] <= at]
        last = max(around, key=lambda r: (r[4], -r[0]), default=(None,) * 5)
        want.add((host, ip, at, last[0], last[1], last[4]))
    got = trace_holders(spark.createDataFrame(seen, SIGHTINGS), spark.createDataFrame(ranges, RANGES), buckets=7).collect()
    assert len(got) == len(seen)
    assert {tuple(r) for r in got} == want


def test_blocks_are_moved_once(spark):
    ranges = spark.createDataFrame([(1, "a", 0, 99, day(1)), (2, "b", 50, 60, day(3))], RANGES)
    got = trace_holders(spark.createDataFrame([(1, 55, day(2)), (2, 55, day(3))], SIGHTINGS), ranges, buckets=3)
    assert {(r["host_id"], r["range_id"]) for r in got.collect()} == {(1, 1), (2, 2)}
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert not any("Scan ExistingRDD" in line and "prefix_len" in line for line in plan)
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in plan) == 1


@pytest.mark.parametrize("seed", range(3))
def test_runs_that_one_table_covers_alone(spark, seed):
    rng = random.Random(seed)

    def some():
        return [(lo, lo + rng.choice([-1, 0, 2, 15])) for lo in (rng.randrange(250) for _ in range(25))]

    tables = [some(), some() if seed else []]
    covered = [{ip for lo, hi in t for ip in range(lo, hi + 1)} for t in tables]
    sides = [(ip in covered[0]) + 2 * (ip in covered[1]) for ip in range(300)]
    want = set()
    for side, run in groupby(range(300), key=sides.__getitem__):
        run = list(run)
        if side in (1, 2):
            want.add((run[0], run[-1], side))
    frames = [spark.createDataFrame(t, "lo long, hi long") for t in tables]
    got = one_sided_coverage(*frames, buckets=5).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
