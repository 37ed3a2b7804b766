"""ipcover: Spark jobs for large tables of network address ranges.

The core job, ``ipcover.operators.coverage.exclusive_ranges``, returns the
sub-ranges of IPv4 covered by exactly one input range, computed with a
distributed two-level prefix sum over range boundaries.  Around it:

- ``ipcover.functions``: IPv4 and IPv6 column expressions;
- ``ipcover.operators``: coverage, range, address and generator jobs;
- ``ipcover.sources``: CSV folders, JDBC tables, search documents;
- ``ipcover.plans``: runnable jobs over a folder of tables, reconciliation
  and the whole land-compute-compare-publish run;
- ``ipcover.streaming``: exclusive ranges maintained over arriving files.
"""
