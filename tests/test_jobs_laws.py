"""Laws of the jobs without an exact reference result, on the small tables."""

import os

import duckdb
import pytest

from ipcover.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_cut_points_rank_bound(spark, folder):
    positions = [
        r[0]
        for r in duckdb.sql(
            f"SELECT DISTINCT p FROM (SELECT lo AS p FROM '{folder}/addr_ranges.parquet' WHERE lo <= hi "
            f"UNION ALL SELECT hi + 1 FROM '{folder}/addr_ranges.parquet' WHERE lo <= hi) ORDER BY p"
        ).fetchall()
    ]
    n = len(positions)
    rank = {p: i + 1 for i, p in enumerate(positions)}
    rows = jobs.boundary_cut_points(spark, folder, buckets=64).orderBy("bucket").collect()
    assert [r["bucket"] for r in rows] == list(range(1, 64))
    cuts = [r["cut"] for r in rows]
    assert cuts == sorted(cuts)
    for r in rows:
        assert abs(rank[r["cut"]] - r["bucket"] * n / 64) <= 0.001 * n + 1


def test_histogram_and_exclusive_agree(spark, folder):
    hist = {r["depth"]: r["addresses"] for r in jobs.depth_histogram(spark, folder).collect()}
    assert sum(hist.values()) == 1 << 32
    exclusive = jobs.filter_by_depth(spark, folder).collect()
    assert hist.get(1, 0) == sum(r["hi"] - r["lo"] + 1 for r in exclusive)


def test_search_documents_law(spark, folder):
    docs = jobs.publish_search_documents(spark, folder, run_time="2026-12-31 23:59:59")
    n = jobs.exclusive_ranges(spark, folder).count()
    assert docs.count() == n
    assert docs.select("doc_id").distinct().count() == n


def test_generated_ranges_law(spark, folder):
    gen = jobs.generate_ranges(spark, folder, seed=9)
    n = spark.read.parquet(f"{folder}/addr_ranges.parquet").count()
    rows = gen.collect()
    assert len(rows) == n and sorted(r["id"] for r in rows) == list(range(n))
    bound = int((1 / n ** 0.5) * 4294967295)
    assert all(0 <= r["lo"] <= r["hi"] <= 4294967295 and r["hi"] - r["lo"] <= bound for r in rows)


def test_landing_law(spark, folder, tmp_path):
    landed = jobs.load_range_feed(spark, folder, path=str(tmp_path / "landed"))
    table = spark.read.parquet(str(tmp_path / "landed"))
    total = spark.read.parquet(f"{folder}/range_feed.parquet").count()
    assert table.count() == total
    assert landed.count() == table.where("status = 'landed'").count()


def test_load_day_law(spark, folder):
    from pyspark.sql import functions as F

    from ipcover.operators.coverage import exclusive_ranges

    by_day = jobs.exclusive_ranges_by_load_day(spark, folder)
    ranges = spark.read.parquet(f"{folder}/addr_ranges.parquet")
    days = [r[0] for r in by_day.groupBy("load_day").count().orderBy(F.desc("count"), "load_day").limit(3).collect()]
    for day in days:
        alone = exclusive_ranges(ranges.where(F.to_date(F.col("loaded_at")) == F.lit(day)))
        got = sorted(tuple(r) for r in by_day.where(F.col("load_day") == F.lit(day)).drop("load_day").collect())
        assert got == sorted(tuple(r) for r in alone.collect())


def test_load_day_is_the_utc_day(spark, tmp_path):
    import datetime as dt

    utc = dt.timezone.utc
    # Made-up rows either side of midnight UTC: the two overlapping ranges
    # loaded a microsecond apart fall on different days and stay exclusive.
    rows = [
        (1, "as1", 100, 200, dt.datetime(2026, 1, 1, 23, 59, 59, 999999, tzinfo=utc)),
        (2, "as1", 150, 250, dt.datetime(2026, 1, 2, 0, 0, 0, tzinfo=utc)),
        (3, "as1", 180, 190, dt.datetime(2026, 1, 2, 12, 0, 0, tzinfo=utc)),
    ]
    df = spark.createDataFrame(rows, "range_id long, owner_as string, lo long, hi long, loaded_at timestamp")
    df.write.parquet(str(tmp_path / "addr_ranges.parquet"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted(tuple(r) for r in jobs.exclusive_ranges_by_load_day(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    assert got == [
        (d1, "0.0.0.100", "0.0.0.200"),
        (d2, "0.0.0.150", "0.0.0.179"),
        (d2, "0.0.0.191", "0.0.0.250"),
    ]
