"""Hot spots: one position and one small network holding a third of the rows each.

The sweep must spread them: after aggregation no bucket may hold much more
than its share of distinct positions, and results must stay exact.
"""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ipcover.operators import coverage as C
from ipcover.operators.sweep import with_bucket


def skewed_rows(n, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 3
        if kind == 0:
            rows.append(("hot", 167772160, 167772160 + rng.randrange(1, 5000)))  # same start
        elif kind == 1:
            lo = 3232235520 + rng.randrange(65536)  # one /16
            rows.append(("spread", lo, lo + rng.randrange(40)))
        else:
            lo = rng.randrange(1 << 32)
            rows.append(("spread", lo, min((1 << 32) - 1, lo + rng.randrange(1 << 20))))
    return rows


def test_buckets_stay_balanced(spark):
    rows = skewed_rows(30_000)
    df = spark.createDataFrame(rows, "owner_as string, lo long, hi long")
    plan = C.CoveragePlan(df, buckets=16)
    sizes = with_bucket(plan.deltas(), "pos", plan.cuts).groupBy("_bucket").count().collect()
    counts = [r["count"] for r in sizes]
    total = sum(counts)
    assert len(counts) >= 8
    assert max(counts) <= 2.5 * total / 16


def test_hot_spots_stay_exact(spark):
    rows = skewed_rows(3_000)
    df = spark.createDataFrame(rows, "owner_as string, lo long, hi long")
    whole = sorted(tuple(r) for r in C.exclusive_ranges_numeric(df, buckets=16).collect())
    single = sorted(tuple(r) for r in C.exclusive_ranges_numeric(df, cuts=[]).collect())
    assert whole == single
    keyed = C.exclusive_ranges_numeric(df, keys=["owner_as"], buckets=16)
    hot = sorted((r["lo"], r["hi"]) for r in keyed.where(F.col("owner_as") == "hot").collect())
    ends = Counter(hi for _, lo, hi in rows if _ == "hot")
    # Every hot row starts at the same address: only the longest row's tail,
    # beyond the second-longest end, is held once (if the longest end is unique).
    top = sorted(ends.elements())
    expected = [] if len(top) < 2 or top[-1] == top[-2] else [(top[-2] + 1, top[-1])]
    assert hot == expected


small_range = st.tuples(st.integers(0, 40), st.integers(0, 8)).map(lambda t: (t[0], t[0] + t[1]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(small_range, max_size=12), min_size=1, max_size=25))
def test_property_many_cases_in_one_job(spark, cases):
    rows = [(k, lo, hi) for k, rs in enumerate(cases) for lo, hi in rs]
    if not rows:
        return
    df = spark.createDataFrame(rows, "k int, lo long, hi long")
    got = {}
    for r in C.exclusive_ranges_numeric(df, keys=["k"], cuts=[5, 12, 13, 30]).collect():
        got.setdefault(r["k"], []).append((r["lo"], r["hi"]))
    for k, rs in enumerate(cases):
        depth = Counter(a for lo, hi in rs for a in range(lo, hi + 1))
        owner = {a: i for i, (lo, hi) in enumerate(rs) for a in range(lo, hi + 1) if depth[a] == 1}
        runs, cur = [], None
        for a in sorted(owner):
            if cur and a == cur[1] + 1 and owner[a] == cur[2]:
                cur[1] = a
            else:
                if cur:
                    runs.append((cur[0], cur[1]))
                cur = [a, a, owner[a]]
        if cur:
            runs.append((cur[0], cur[1]))
        assert sorted(got.get(k, [])) == runs
