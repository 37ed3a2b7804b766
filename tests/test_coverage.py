"""Coverage jobs against hand-worked cases and a brute-force definition.

The brute force expands every range address by address in Python, so it
shares nothing with the sweep.  Cut points are chosen so that ranges cross
bucket edges, which exercises the carries between buckets.
"""

import random
from collections import Counter

import pytest

from ipcover.operators import coverage as C

# Golden cases: case id -> input ranges -> expected exclusive runs.
GOLDEN = {
    1: ([(10, 20)], [(10, 20)]),
    2: ([(10, 20), (15, 30)], [(10, 14), (21, 30)]),
    3: ([(10, 40), (20, 30)], [(10, 19), (31, 40)]),
    4: ([(10, 20), (10, 20)], []),
    5: ([(10, 20), (20, 30)], [(10, 19), (21, 30)]),
    6: ([(10, 20), (21, 30)], [(10, 20), (21, 30)]),
    7: ([(10, 20), (10, 30)], [(21, 30)]),
    8: ([(10, 30), (20, 30)], [(10, 19)]),
    9: ([(10, 30), (20, 20)], [(10, 19), (21, 30)]),
    10: ([(0, 4294967295)], [(0, 4294967295)]),
    11: ([(5, 5), (10, 20)], [(5, 5), (10, 20)]),
    12: ([(5, 5)], [(5, 5)]),
    13: ([(10, 10), (10, 20)], [(11, 20)]),
    14: ([(10, 20), (20, 20)], [(10, 19)]),
    15: ([(10, 40), (10, 20), (21, 40)], []),
}

SMALL_CUTS = [11, 15, 21, 25]


def ranges_df(spark, rows, keyed=False):
    if keyed:
        return spark.createDataFrame(rows, "k int, lo long, hi long")
    return spark.createDataFrame(rows, "lo long, hi long")


def depth_map(rows):
    depth = Counter()
    for lo, hi in rows:
        if lo <= hi:
            for a in range(lo, hi + 1):
                depth[a] += 1
    return depth


def brute_exclusive(rows):
    """Runs of exclusive addresses, split where the owning row changes."""
    valid = [(lo, hi) for lo, hi in rows if lo <= hi]
    owner = {}
    depth = depth_map(valid)
    for i, (lo, hi) in enumerate(valid):
        for a in range(lo, hi + 1):
            if depth[a] == 1:
                owner[a] = i
    out, run = [], None
    for a in sorted(owner):
        if run and a == run[1] + 1 and owner[a] == run[2]:
            run[1] = a
        else:
            if run:
                out.append((run[0], run[1]))
            run = [a, a, owner[a]]
    if run:
        out.append((run[0], run[1]))
    return sorted(out)


def random_rows(rng, n, span=60, width=12):
    rows = []
    for _ in range(n):
        lo = rng.randrange(span)
        hi = lo + rng.randrange(width)
        if rng.random() < 0.1:
            lo, hi = hi, lo  # reversed rows are ignored
        rows.append((lo, hi))
    return rows


def test_golden_cases(spark):
    rows = [(c, lo, hi) for c, (inp, _) in GOLDEN.items() for lo, hi in inp]
    got = C.exclusive_ranges_numeric(ranges_df(spark, rows, keyed=True), keys=["k"], cuts=SMALL_CUTS).collect()
    by_case = {}
    for r in got:
        by_case.setdefault(r["k"], []).append((r["lo"], r["hi"]))
    for c, (_, expected) in GOLDEN.items():
        assert sorted(by_case.get(c, [])) == sorted(expected), c


def test_empty_input(spark):
    df = ranges_df(spark, [])
    assert C.exclusive_ranges(df).collect() == []
    hist = {r["depth"]: r["addresses"] for r in C.depth_histogram(df).collect()}
    assert hist == {0: 4294967296}


def test_text_output(spark):
    df = ranges_df(spark, [(0, 2147483647), (2147483648, 4294967295), (16909060, 16909060)])
    got = sorted(tuple(r) for r in C.exclusive_ranges(df).collect())
    assert got == sorted([
        ("0.0.0.0", "1.2.3.3"),
        ("1.2.3.5", "127.255.255.255"),
        ("128.0.0.0", "255.255.255.255"),
    ])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_keyed(spark, seed):
    rng = random.Random(seed)
    cases = {k: random_rows(rng, rng.randrange(1, 25)) for k in range(30)}
    rows = [(k, lo, hi) for k, rs in cases.items() for lo, hi in rs]
    df = ranges_df(spark, rows, keyed=True)
    got = {}
    for r in C.exclusive_ranges_numeric(df, keys=["k"], cuts=[7, 19, 20, 33, 50]).collect():
        got.setdefault(r["k"], []).append((r["lo"], r["hi"]))
    for k, rs in cases.items():
        assert sorted(got.get(k, [])) == brute_exclusive(rs), k


def test_laws(spark):
    rng = random.Random(11)
    rows = [r for r in random_rows(rng, 200, span=400, width=30) if r[0] <= r[1]]
    df = ranges_df(spark, rows)
    first = sorted(tuple(r) for r in C.exclusive_ranges_numeric(df, cuts=[50, 120, 121, 300]).collect())
    assert first == brute_exclusive(rows)
    # Partitioning and bucketing change nothing.
    other = sorted(tuple(r) for r in C.exclusive_ranges_numeric(df.repartition(3), buckets=5).collect())
    assert other == first
    # Running the job on its own output returns it unchanged.
    again = sorted(tuple(r) for r in C.exclusive_ranges_numeric(ranges_df(spark, first), cuts=[100]).collect())
    assert again == first
    # A second copy of every row empties the output.
    assert C.exclusive_ranges_numeric(df.unionAll(df), buckets=3).collect() == []
    # Runs are disjoint and each lies inside exactly one input row.
    for lo, hi in first:
        assert sum(1 for a, b in rows if a <= lo and hi <= b) == 1


def test_segments_and_neighbours(spark):
    rng = random.Random(5)
    rows = random_rows(rng, 80, span=200, width=25)
    df = ranges_df(spark, rows)
    depth = depth_map(rows)
    valid = [(lo, hi) for lo, hi in rows if lo <= hi]
    bounds = sorted({lo for lo, _ in valid} | {hi + 1 for _, hi in valid})
    segs = sorted(tuple(r) for r in C.coverage_segments(df, cuts=[40, 90, 150]).collect())
    assert segs == [(b, n - 1, depth[b]) for b, n in zip(bounds, bounds[1:])]
    nb = {r["pos"]: r for r in C.neighbour_depths(df, cuts=[40, 90, 150]).collect()}
    for i, b in enumerate(bounds):
        assert nb[b]["depth"] == depth[b]
        assert nb[b]["prev_depth"] == (depth[bounds[i - 1]] if i > 0 else None)
        assert nb[b]["next_depth"] == (depth[bounds[i + 1]] if i + 1 < len(bounds) else None)
    ranks = {r["pos"]: r["boundary_no"] for r in C.boundary_rank(df, cuts=[40, 90, 150]).collect()}
    assert ranks == {b: i + 1 for i, b in enumerate(bounds)}
    nxt = {r["pos"]: r["next_pos"] for r in C.next_boundary(df, cuts=[40, 90, 150]).collect()}
    assert nxt == {b: (bounds[i + 1] if i + 1 < len(bounds) else None) for i, b in enumerate(bounds)}


def runs_of(depth, lo, hi, keep):
    out, run = [], None
    for a in range(lo, hi + 1):
        d = depth[a]
        if keep(d) and run and run[2] == d and run[1] == a - 1:
            run[1] = a
        else:
            if run:
                out.append(tuple(run))
            run = [a, a, d] if keep(d) else None
    if run:
        out.append(tuple(run))
    return out


def test_merge_overlap_histogram(spark):
    rng = random.Random(9)
    rows = random_rows(rng, 60, span=300, width=20) + [(0, 3), (4, 9), (50, 50), (50, 50)]
    df = ranges_df(spark, rows)
    depth = depth_map(rows)
    cuts = [30, 31, 100, 200]
    merged = sorted(tuple(r) for r in C.merge_covered_ranges(df, cuts=cuts).collect())
    covered = sorted(a for a, d in depth.items() if d > 0)
    expected, start = [], None
    for i, a in enumerate(covered):
        if start is None:
            start = a
        if i + 1 == len(covered) or covered[i + 1] != a + 1:
            expected.append((start, a))
            start = None
    assert merged == expected
    overlap = sorted(tuple(r) for r in C.overlap_segments(df, cuts=cuts).collect())
    assert overlap == runs_of(depth, 0, 400, lambda d: d >= 2)
    hist = {r["depth"]: r["addresses"] for r in C.depth_histogram(df, cuts=cuts).collect()}
    counts = Counter(depth.values())
    counts[0] = 4294967296 - sum(counts.values())
    assert hist == dict(counts)


def test_address_depth(spark):
    rng = random.Random(4)
    rows = random_rows(rng, 50, span=100, width=15)
    depth = depth_map(rows)
    points = [(i, rng.randrange(-1, 120)) for i in range(200)] + [(1000, 7), (1001, 7), (1002, None)]
    pdf = spark.createDataFrame(points, "host_id long, ip long")
    got = {r["host_id"]: r["depth"] for r in C.address_coverage_depth(pdf, ranges_df(spark, rows), "host_id", buckets=6).collect()}
    assert got == {i: depth[ip] for i, ip in points if ip is not None}


def test_exclusive_coverage_per_key(spark):
    rows = [("a", 10, 20), ("a", 15, 30), ("b", 10, 20), ("b", 10, 20), (None, 1, 1), (" a", 5, 6)]
    df = spark.createDataFrame(rows, "owner_as string, lo long, hi long")
    got = {r["owner_as"]: (r["pieces"], r["addresses"]) for r in C.exclusive_coverage(df, ["owner_as"], buckets=2).collect()}
    assert got == {"a": (2, 15), "b": (0, 0), None: (1, 1), " a": (1, 2)}


def test_cut_points(spark):
    rows = [(i * 10, i * 10 + 4) for i in range(1000)]
    df = ranges_df(spark, rows)
    cuts = C.boundary_cut_points(df, 8).orderBy("bucket").collect()
    positions = sorted({p for lo, hi in rows for p in (lo, hi + 1)})
    n = len(positions)
    assert [r["bucket"] for r in cuts] == list(range(1, 8))
    for r in cuts:
        rank = positions.index(r["cut"]) + 1
        assert abs(rank - r["bucket"] * n / 8) <= 0.001 * n + 1


def test_preview(spark):
    rows = [(i * 10, i * 10 + 3) for i in range(50, 0, -1)]
    got = C.preview_results(C.exclusive_ranges_numeric(ranges_df(spark, rows), buckets=4)).collect()
    assert [r["pos"] for r in got] == list(range(1, 21))
    assert got[0]["range_begin"] == "0.0.0.10"


def test_no_single_partition_except_summary(spark):
    df = ranges_df(spark, [(i, i + 5) for i in range(0, 1000, 3)])
    plan = C.exclusive_ranges(df, buckets=8)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # Only the per-bucket summary may be gathered in one partition.
    assert plan.count("SinglePartition") <= 1


def test_scan_reads_only_range_columns(spark, tmp_path):
    path = str(tmp_path / "ranges")
    rows = [(i, "as1", i * 10, i * 10 + 5, "note") for i in range(100)]
    spark.createDataFrame(rows, "range_id long, owner_as string, lo long, hi long, label string").write.parquet(path)
    plan = C.exclusive_ranges(spark.read.parquet(path), buckets=4)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<lo:bigint,hi:bigint>" in plan
    assert "PushedFilters: [IsNotNull(lo), IsNotNull(hi)]" in plan


def test_generated_ranges_are_dealt_over_more_tasks_as_they_grow(spark):
    from ipcover.operators.generate import RANGES_PER_TASK, generate_ranges

    assert generate_ranges(spark, 300 * RANGES_PER_TASK).rdd.getNumPartitions() == 300
