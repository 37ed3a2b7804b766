"""DataFrame jobs: the ordered sweep, coverage, ranges, addresses and generators."""
