"""Every job that has reference SQL, compared with DuckDB on the small tables.

The ``odd`` tables carry nulls, repeated rows and repeated keys.
"""

import os
from collections import Counter

import duckdb
import pytest

from ipcover.plans import jobs
from ipcover.plans import reference_sql as R

CASES = [
    "exclusive_ranges", "exclusive_ranges_by_owner", "exclusive_ranges_by_network",
    "exclusive_ranges_by_load_day", "exclusive_ranges_as_of", "filter_addresses4", "filter_addresses6",
    "exclusive_coverage_by_owner", "exclusive_ranges_from_cidr4", "merge_covered_ranges",
    "overlap_segments", "depth_histogram", "address_coverage_depth", "range_boundaries",
    "boundary_counts", "boundary_rank", "running_depth", "next_boundary", "neighbour_depths",
    "coverage_segments", "filter_by_depth", "preview_results", "filter_valid_ranges",
    "check_ranges", "load_range_feed", "reject_malformed_ranges", "range_feed_quality_report",
    "list_stored_ranges", "ingest_ipv4", "export_ipv4", "split_octets", "ingest_octets",
    "renumber_ipv4", "cidr4_to_ranges", "sort_addresses4", "export_range_lines",
    "export_stepped_ranges", "range_extents", "expand_ranges4", "split_ipv6_groups",
    "export_ipv6", "renumber_ipv6", "expand_ranges6", "sort_addresses6", "export_ranges_csv",
    "exclusive_share_by_range", "match_addresses_to_blocks", "shared_space_by_owners", "resolve_overlaps",
    "land_new_ranges", "incremental_run", "trace_address_holders", "diff_source_coverage",
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = con.sql(getattr(R, name.upper()))
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert df.columns == rel.columns
    assert got == want
