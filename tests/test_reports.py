"""The counts that jobs print about rows they leave out, against DuckDB counts.

Each expected count is written from the job's definition of a usable row, so
a change in what a job drops shows up here even when its output still agrees.
"""

import os
import re

import duckdb
import pytest

from ipcover.plans import jobs
from ipcover.plans.reference_sql import _parsed

_GROUPS_OK = " AND ".join(f"g{i} IS NOT NULL AND g{i} BETWEEN 0 AND 65535" for i in range(1, 9))

# Job name, the printed label, and SQL counting the rows the job must report.
CASES = [
    (
        "expand_ranges4",
        "stepped ranges left out",
        "SELECT count(*) FROM scan_plans WHERE NOT coalesce(lo <= hi AND step >= 1, false)",
    ),
    (
        "expand_ranges6",
        "stepped IPv6 ranges left out",
        f"SELECT count(*) FROM v6_scans WHERE NOT coalesce({_GROUPS_OK} AND span >= 0 AND step >= 1, false)",
    ),
]

# Job name and SQL counting the rows the job must write to its rejects table.
REJECTS = [
    (
        "cidr4_to_ranges",
        "SELECT count(*) FROM net_blocks WHERE ip IS NULL OR prefix_len IS NULL OR prefix_len NOT BETWEEN 0 AND 32",
    ),
    (
        "cidr6_to_ranges",
        f"SELECT count(*) FROM v6_blocks WHERE NOT coalesce({_GROUPS_OK} AND prefix_len BETWEEN 0 AND 128, false)",
    ),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


def _printed(out: str, label: str) -> int:
    found = re.findall(rf"^{re.escape(label)}: (\d+)$", out, re.M)
    assert len(found) == 1, out
    return int(found[0])


@pytest.mark.parametrize("name,label,sql", CASES, ids=[c[0] for c in CASES])
def test_left_out_rows_are_reported(spark, tables, capsys, name, label, sql):
    folder, con = tables
    getattr(jobs, name)(spark, folder)
    assert _printed(capsys.readouterr().out, label) == con.sql(sql).fetchall()[0][0]


@pytest.mark.parametrize("name,sql", REJECTS, ids=[c[0] for c in REJECTS])
def test_malformed_blocks_are_written(spark, tables, scratch, name, sql):
    folder, con = tables
    getattr(jobs, name)(spark, folder, rejects_path=f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/rejects").count() == con.sql(sql).fetchall()[0][0]


def test_landing_counts_add_up(spark, tables, capsys):
    folder, con = tables
    jobs.load_range_feed(spark, folder)
    out = capsys.readouterr().out
    got = {k: int(v) for k, v in re.findall(r"(landed|quarantined|reversed)=(\d+)", out)}
    lo, hi = _parsed("ipfr"), _parsed("ipto")
    total, landed, reversed_rows = con.sql(
        f"SELECT count(*), count(*) FILTER (WHERE lo <= hi), count(*) FILTER (WHERE lo > hi) "
        f"FROM (SELECT {lo} AS lo, {hi} AS hi FROM range_feed)"
    ).fetchall()[0]
    assert got == {"landed": landed, "quarantined": total - landed - reversed_rows, "reversed": reversed_rows}
