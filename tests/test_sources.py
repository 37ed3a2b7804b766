"""Round trips through CSV folders, an embedded database, bulk files and a stream."""

import os
import uuid

import pytest

from ipcover.operators import generate as G
from ipcover.operators.coverage import exclusive_ranges

# Range file lines, made up for the tests, with the faults such files carry.
FILE_A = [
    "ipFr,ipTo",
    "10.0.0.0,10.0.0.20",
    '"10.0.0.15","10.0.0.30"',
    "",
    "10.0.1.0,10.0.1.9,extra",
    "10.0.2.0",
    " 10.0.3.0 ,\t10.0.3.5",
    "10.0.4.9,10.0.4.1",
    "1.2.3.256,1.2.3.4",
]
FILE_B = [
    "10.0.0.0,10.0.0.20",
    "192.168.0.0,192.168.0.255",
    "010.000.005.000,10.0.5.3",
]


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def derby(spark):
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def run_sql(spark, url, statement):
    conn = spark._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


def test_generators_are_repeatable(spark):
    a = G.generate_ranges(spark, 1000, seed=5, partitions=3)
    b = G.generate_ranges(spark, 1000, seed=5, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert [r["id"] for r in sorted(rows)] == list(range(1000))
    bound = int((1 / 1000 ** 0.5) * 4294967295)
    assert all(0 <= r["lo"] <= r["hi"] <= 4294967295 and r["hi"] - r["lo"] <= bound for r in rows)
    with pytest.raises(ValueError):
        G.generate_ranges(spark, 0)
    with pytest.raises(ValueError):
        G.generate_ranges(spark, 10, rate=1.5)
    squeezed = G.generate_ranges(spark, 500, rate=0.01, base=10 << 24, size=1 << 24).collect()
    assert all((r["lo"] >> 24) == 10 and (r["hi"] >> 24) == 10 for r in squeezed)


def test_sample_addresses(spark):
    rows = [(1, 10, 20), (2, 5, 5), (3, 0, 4294967295), (4, 9, 3)]
    df = spark.createDataFrame(rows, "range_id long, lo long, hi long")
    s1 = G.sample_addresses(df, k=50, seed=1)
    s2 = G.sample_addresses(df.repartition(3), k=50, seed=1)
    assert sorted(s1.collect()) == sorted(s2.collect())
    for r in s1.collect():
        lo, hi = {1: (10, 20), 2: (5, 5), 3: (0, 4294967295)}[r["range_id"]]
        assert (lo <= r["ip"] < hi) or (lo == hi == r["ip"])
    assert s1.count() == 150


def test_generate_addresses(spark):
    a = G.generate_addresses(spark, 2000, seed=4)
    b = G.generate_addresses(spark.range(1).sparkSession, 2000, seed=4).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    ips = [r["ip"] for r in a.collect()]
    assert all(0 <= ip <= 4294967295 for ip in ips)
    assert len(set(ip >> 24 for ip in ips)) > 200


def test_pairs_are_validated_strictly(spark):
    from ipcover.sources.memory import from_pairs

    ok = from_pairs(spark, [(1, 5), (7, 7)])
    assert sorted(tuple(r) for r in ok.collect()) == [(1, 5), (7, 7)]
    with pytest.raises(Exception, match="reversed range: lo=9 > hi=2"):
        from_pairs(spark, [(1, 5), (9, 2)]).count()
