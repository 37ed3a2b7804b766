"""Block lookups, exclusive shares and shared space against address-by-address counts.

Cut points fall inside the ranges, so runs and carries cross bucket edges.
"""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from ipcover.functions.ipv4 import SPACE
from ipcover.operators import blocks, ownership

SCHEMA = "range_id long, owner_as string, lo long, hi long"


def dotted(ip):
    return ".".join(str(ip >> s & 255) for s in (24, 16, 8, 0))


def some_ranges(seed, count=60, space=250):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lo = rng.randrange(space)
        hi = min(space - 1, lo + rng.choice([0, 3, 20, 90])) - (5 if i % 17 == 0 else 0)
        rows.append((rng.randrange(2**62) if i % 2 else -i, rng.choice(["a", "A", "b ", "é", None]), lo, hi))
    return rows + [(2**63 - 1, "a", 3, 8), (-(2**63), "a", 3, 8)]


def holders(rows):
    """The valid rows around every address."""
    around = defaultdict(list)
    for row in rows:
        for ip in range(row[2], row[3] + 1):
            around[ip].append(row)
    return around


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("count", [0, 4, 60])
def test_exclusive_share(spark, seed, count):
    rows = some_ranges(seed, count)
    around = holders(rows)
    want = {}
    for row in rows:
        if row[2] <= row[3]:
            own = [ip for ip in range(row[2], row[3] + 1) if around[ip] == [row]]
            want[row[0]] = (row[3] - row[2] + 1, len(own), sum(ip - 1 not in own for ip in own))
    got = ownership.exclusive_share(spark.createDataFrame(rows, SCHEMA), buckets=6).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("seed", range(3))
def test_shared_space(spark, seed):
    rows = some_ranges(seed)
    want = Counter()
    for held in holders(rows).values():
        owners = sorted({r[1] for r in held}, key=lambda o: (o is None, o or ""))
        want.update(combinations(owners, 2))
    got = ownership.shared_space(spark.createDataFrame(rows, SCHEMA), buckets=6).collect()
    assert {(r["owner_a"], r["owner_b"]): r["shared_addresses"] for r in got} == want
    assert len(got) == len(want)


def test_shared_space_of_wide_and_no_ranges(spark):
    rows = [(1, "a", 0, SPACE - 1), (2, "b", 0, SPACE - 1), (3, "a", 5, 9), (4, None, SPACE - 1, SPACE - 1)]
    got = ownership.shared_space(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {("a", "b", SPACE), ("a", None, 1), ("b", None, 1)}
    assert ownership.shared_space(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shared_space_without_a_lookup_per_block_length(spark):
    rows = [(1, "a", 0, 99), (2, "b", 50, 149), (3, None, 99, 100)]
    got = ownership.shared_space(spark.createDataFrame(rows, SCHEMA), buckets=4)
    assert joined_by_block(got) == []
    assert "FlatMapGroupsInArrow" in got._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in got.collect()} == {("a", "b", 50), ("a", None, 1), ("b", None, 2)}


@pytest.mark.parametrize("at_once", [1, 7, 1 << 20])
def test_overlaps_of_a_bucket_in_several_steps(monkeypatch, at_once):
    monkeypatch.setattr(ownership, "PAIRS_AT_ONCE", at_once)
    # Runs of one owner never overlap.
    parts = [(o, lo, lo + 5 + i) for i, o in enumerate(["a", "b", None]) for lo in range(i, 90, 15)]
    names, lo, hi = zip(*parts)
    got = ownership._shared_in_bucket(pa.table({"owner": pa.array(names, pa.string()), "lo": lo, "hi": hi})).to_pylist()
    want = Counter()
    for (a, a_lo, a_hi), (b, b_lo, b_hi) in combinations(parts, 2):
        want[frozenset((a, b))] += max(0, min(a_hi, b_hi) - max(a_lo, b_lo) + 1) if a != b else 0
    assert {frozenset((r["a"], r["b"])): r["addresses"] for r in got} == +want


@pytest.mark.parametrize("seed", range(3))
def test_resolve_overlaps(spark, seed):
    rows = some_ranges(seed)
    winner = {ip: min((r[3] - r[2], r[0], r[1]) for r in held)[1:] for ip, held in holders(rows).items()}
    got = blocks.resolve_overlaps(spark.createDataFrame(rows, SCHEMA), buckets=6).collect()
    found = {}
    for r in got:
        assert winner.get(r["lo"] - 1) != (r["range_id"], r["owner_as"])
        for ip in range(r["lo"], r["hi"] + 1):
            assert ip not in found
            found[ip] = (r["range_id"], r["owner_as"])
    assert found == winner
    assert blocks.resolve_overlaps(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("rows", [
    [(1, 4)], [(0, SPACE - 1)], [(0, 0), (SPACE - 1, SPACE - 1)], [(1, SPACE - 2)], [(8, 11), (12, 15)], [(8, 11), (8, 11)],
    [(0, 9), (10, 20), (15, 30), (31, 31)], [(SPACE - 9, SPACE - 1)], [],
])
def test_exclusive_cidr_blocks(spark, rows):
    got = blocks.exclusive_cidr_blocks(spark.createDataFrame(rows, "lo long, hi long"), buckets=4).collect()
    # Runs of addresses in exactly one range, by the depth between all ends.
    edges = sorted({p for lo, hi in rows for p in (lo, hi + 1)})
    runs = []
    for a, b in zip(edges, edges[1:]):
        if sum(lo <= a <= hi for lo, hi in rows) == 1:
            if runs and runs[-1][1] == a:
                runs[-1][1] = b
            else:
                runs.append([a, b])
    want = set()
    for a, b in runs:
        while a < b:
            size = 1
            while a % (2 * size) == 0 and a + 2 * size <= b:
                size *= 2
            want.add((dotted(a), 33 - size.bit_length()))
            a += size
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_addresses_in_nested_blocks(spark):
    rng = random.Random(9)
    table = [(i, rng.choice(["x", None]), rng.randrange(2**32), rng.choice([0, 3, 8, 12, 13, 14, 20, 24, 32])) for i in range(300)]
    table += [(900, "x", None, 3), (901, "x", 5, None), (902, "x", 5, 33), (903, "x", 5, -1)]
    hosts = [(i, rng.choice(table[:300])[2] ^ rng.randrange(2 ** rng.choice([0, 8, 30]))) for i in range(400)] + [(999, None)]
    for used in (table, [b for b in table if b[3]], []):
        got = blocks.match_addresses(
            spark.createDataFrame(hosts, "host_id long, ip long"),
            spark.createDataFrame(used, "block_id long, owner_as string, ip long, prefix_len int"),
        ).collect()
        assert len(got) == len(hosts)
        for r in got:
            around = [
                (-n, i, o) for i, o, ip, n in used
                if None not in (ip, n, r["ip"]) and 0 <= n <= 32 and ip >> (32 - n) == r["ip"] >> (32 - n)
            ]
            best = min(around, default=None, key=lambda b: b[:2])
            want = (None, None, None) if best is None else (best[1], best[2], -best[0])
            assert (r["block_id"], r["owner_as"], r["prefix_len"]) == want


def joined_by_block(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Join" in line and "prefix_len" in line]


def test_overlaps_are_resolved_without_a_lookup_per_block_length(spark):
    got = blocks.resolve_overlaps(spark.createDataFrame(some_ranges(1), SCHEMA), buckets=6)
    assert joined_by_block(got) == []


def test_least_changes_begin_every_bucket(spark):
    kind = "lo long, hi long, value struct<size:long,id:long,owner:string>"
    ranges = spark.createDataFrame([(0, SPACE - 1, (1, 1, "a")), (7, 8, (0, 2, None))], kind)
    found = sorted((r["_bucket"], r["pos"], r["value"]["id"]) for r in blocks.least_changes(ranges, [5, 9, 12]).collect())
    assert found == [(0, 0, 1), (1, 5, 1), (1, 7, 2), (2, 9, 1), (3, 12, 1)]


def test_addresses_are_matched_without_a_lookup_per_block_length(spark):
    hosts = spark.createDataFrame([(1, 10), (2, SPACE - 1), (3, None), (4, 10)], "host_id long, ip long")
    held = [(7, "a", 0, 0), (8, "b", 9, 30), (6, None, 11, 30), (5, "c", 10, 33), (4, "d", None, 32)]
    nets = spark.createDataFrame(held, "block_id long, owner_as string, ip long, prefix_len int")
    got = blocks.match_addresses(hosts, nets, buckets=4)
    assert joined_by_block(got) == []
    assert {tuple(r) for r in got.collect()} == {
        (1, 10, 6, None, 30),
        (4, 10, 6, None, 30),
        (2, SPACE - 1, 7, "a", 0),
        (3, None, None, None, None),
    }
