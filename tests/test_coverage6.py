"""IPv6 exclusive ranges against a plain sweep with Python's whole numbers."""

import random
from collections import Counter
from ipaddress import IPv6Address

import pytest

from ipcover.operators import coverage6
from ipcover.plans import jobs

TOP = 2**128 - 1


def text(ip):
    return ":".join(f"{ip >> s & 0xFFFF:x}" for s in range(112, -1, -16))


def plain_exclusive(rows):
    delta = Counter()
    for lo, hi in rows:
        if lo <= hi:
            delta[lo] += 1
            delta[hi + 1] -= 1
    edges, depth, out = sorted(delta), 0, []
    for a, b in zip(edges, edges[1:]):
        depth += delta[a]
        if depth == 1:
            out.append((text(a), text(b - 1)))
    return sorted(out)


def exclusive(spark, rows, buckets):
    keys = [(bytearray(lo.to_bytes(16)), bytearray(hi.to_bytes(16))) for lo, hi in rows]
    table = spark.createDataFrame(keys, "lo binary, hi binary")
    return sorted(tuple(r) for r in coverage6.exclusive_ranges6(table, buckets).collect())


@pytest.mark.parametrize("base", [0, 2**64 - 60, (1 << 127) - 50, TOP - 120])
@pytest.mark.parametrize("buckets", [1, 7, 80])
def test_equals_a_plain_sweep(spark, base, buckets):
    rng = random.Random(base + buckets)
    rows = []
    for _ in range(50):
        lo = base + rng.randrange(120)
        rows.append((lo, min(TOP, lo + rng.choice([-1, 0, 1, 9, 40]))) if lo else (lo, 5))
    rows += [(base, TOP), (base + 3, base + 5), (base + 6, base + 8)]
    assert exclusive(spark, rows, buckets) == plain_exclusive(rows)


def test_whole_space_and_touching_ranges(spark):
    assert exclusive(spark, [(0, TOP)], 4) == [(text(0), text(TOP))]
    assert exclusive(spark, [(0, 4), (5, TOP)], 4) == [(text(0), text(4)), (text(5), text(TOP))]
    assert exclusive(spark, [(0, TOP), (0, 4), (5, 9)], 4) == [(text(10), text(TOP))]
    assert exclusive(spark, [(3, 4), (3, 4)], 4) == exclusive(spark, [], 4) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("shortest", [0, 20])
def test_blocks_of_a_table(spark, data_dir, folder, shortest):
    rows = []
    for r in spark.read.parquet(f"{data_dir}/{folder}/v6_blocks.parquet").collect():
        groups, length = [r[f"g{i}"] for i in range(1, 9)], r["prefix_len"]
        if all(g is not None and 0 <= g <= 65535 for g in groups) and length is not None and shortest <= length <= 128:
            size = 2 ** (128 - length)
            lo = int(IPv6Address(":".join(f"{g:x}" for g in groups))) // size * size
            rows.append((lo, lo + size - 1))
    got = sorted(tuple(r) for r in jobs.exclusive_ranges6(spark, f"{data_dir}/{folder}", shortest).collect())
    assert got == plain_exclusive(rows)
