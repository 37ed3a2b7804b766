"""Executed plans of the sweep jobs: one bucket shuffle serves summary and window."""

import re

import pytest

from ipcover.plans import jobs


@pytest.mark.parametrize(
    "name",
    [
        "exclusive_ranges",
        "exclusive_ranges_by_owner",
        "exclusive_coverage_by_owner",
        "exclusive_ranges_by_network",
        "boundary_rank",
        "running_depth",
        "next_boundary",
        "merge_covered_ranges",
        "overlap_segments",
        "address_coverage_depth",
    ],
)
def test_one_bucket_shuffle(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if re.search(r"(?<!Reused)Exchange hashpartitioning\(.*_bucket#", line)]
    ids = {re.search(r"plan_id=(\d+)", line).group(1) for line in shuffles if "ReusedExchange" not in line}
    assert len(ids) == 1, plan
