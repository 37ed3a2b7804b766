"""Keyed sweeps: null keys form their own group, and the bucket-summary join
does not move the boundary rows a second time when the summary is too large
to broadcast."""

import random

from pyspark.sql import functions as F

from ipcover.operators import coverage as C


def brute_force_exclusive(rows):
    """Per key, cut each key's line at every boundary and keep depth-1 pieces."""
    out = []
    for key in {k for k, _, _ in rows}:
        spans = [(lo, hi) for k, lo, hi in rows if k == key and lo <= hi]
        if not spans:
            continue
        cuts = sorted({lo for lo, _ in spans} | {hi + 1 for _, hi in spans})
        for start, stop in zip(cuts, cuts[1:]):
            depth = sum(1 for lo, hi in spans if lo <= start <= hi)
            if depth == 1:
                out.append((key, start, stop - 1))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or "", r[1]))


def keyed_rows(n, seed=11):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice([None, "a", "b", ""])
        lo = rng.randrange(0, 200)
        rows.append((key, lo, lo + rng.randrange(-2, 25)))  # some reversed rows
    return rows


def test_null_keys_group_together(spark):
    rows = keyed_rows(400)
    df = spark.createDataFrame(rows, "owner_as string, lo long, hi long")
    got = C.exclusive_ranges_numeric(df, keys=["owner_as"], buckets=8).collect()
    got = sorted(((r["owner_as"], r["lo"], r["hi"]) for r in got), key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert got == brute_force_exclusive(rows)


def test_summary_join_keeps_boundary_partitioning(spark, capsys):
    rows = keyed_rows(200, seed=5)
    df = spark.createDataFrame(rows, "owner_as string, lo long, hi long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = C.exclusive_ranges_numeric(df, keys=["owner_as"], buckets=8)
        result.explain("formatted")
        plan = capsys.readouterr().out
        got = result.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    nodes = plan.split("\n\n")
    moved = [n for n in nodes if " Exchange" in n.split("\n")[0] and "_local_depth" in n]
    assert moved == []
    got = sorted(((r["owner_as"], r["lo"], r["hi"]) for r in got), key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert got == brute_force_exclusive(rows)


def brute_force_merged(rows):
    """Per key, maximal runs of addresses covered at least once."""
    out = []
    for key in {k for k, _, _ in rows}:
        covered = sorted({a for k, lo, hi in rows if k == key and lo <= hi for a in range(lo, hi + 1)})
        start = prev = None
        for a in covered:
            if start is None:
                start = prev = a
            elif a == prev + 1:
                prev = a
            else:
                out.append((key, start, prev))
                start = prev = a
        if start is not None:
            out.append((key, start, prev))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or "", r[1]))


def test_keyed_runs_reuse_first_sweep_buckets(spark):
    rows = keyed_rows(300, seed=8)
    df = spark.createDataFrame(rows, "owner_as string, lo long, hi long")
    plan = C.CoveragePlan(df, ["owner_as"], buckets=8)
    runs = plan.runs(F.col("depth") > 0, F.col("prev_depth") > 0).where(F.col("depth") > 0)
    got = sorted(
        ((r["owner_as"], r["lo"], r["hi"]) for r in runs.collect()),
        key=lambda r: (r[0] is None, r[0] or "", r[1]),
    )
    assert got == brute_force_merged(rows)
