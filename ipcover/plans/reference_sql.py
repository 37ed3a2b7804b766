"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each constant states, in plain single-machine SQL, what one job of
``ipcover.plans.jobs`` returns; the tables are registered as views under
their own names (``addr_ranges``, ``range_feed``, ...).  The SQL shares no
logic with the distributed plans: the coverage queries use one global
window, which is exactly what the sweep avoids.  Tests compare each job
with its constant.
"""

from __future__ import annotations

# ASCII white space trimmed around address text: space, tab, line feed,
# vertical tab, form feed, carriage return.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _dotted(x: str) -> str:
    return (
        f"concat_ws('.', CAST(({x} >> 24) & 255 AS VARCHAR), CAST(({x} >> 16) & 255 AS VARCHAR), "
        f"CAST(({x} >> 8) & 255 AS VARCHAR), CAST({x} & 255 AS VARCHAR))"
    )


def _parsed(s: str) -> str:
    t = f"trim({s}, {_WS})"
    o = [f"TRY_CAST(split_part({t}, '.', {i}) AS BIGINT)" for i in (1, 2, 3, 4)]
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
        f"AND {o[0]} <= 255 AND {o[1]} <= 255 AND {o[2]} <= 255 AND {o[3]} <= 255 "
        f"THEN ({o[0]} << 24) + ({o[1]} << 16) + ({o[2]} << 8) + {o[3]} END"
    )


def _sweep(ranges: str, keys: str = "") -> str:
    """CTEs ``b`` (boundaries) and ``s`` (segments) over a ``lo, hi`` relation."""
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys} " if keys else ""
    return f"""
r AS ({ranges}),
e AS (SELECT {k}lo AS pos, 1 AS d FROM r WHERE lo <= hi
      UNION ALL SELECT {k}hi + 1 AS pos, -1 AS d FROM r WHERE lo <= hi),
b AS (SELECT {k}pos, SUM(d) AS d FROM e GROUP BY ALL),
s AS (SELECT {k}pos AS lo, LEAD(pos) OVER (w) - 1 AS hi,
             CAST(SUM(d) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS depth
      FROM b WINDOW w AS ({part}ORDER BY pos))"""


EXCLUSIVE_RANGES = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges")}
SELECT {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

EXCLUSIVE_RANGES_AS_OF = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges WHERE loaded_at <= TIMESTAMP '2026-12-01 00:00:00'")}
SELECT {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

EXCLUSIVE_RANGES_NUMERIC = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges")}
SELECT lo, hi FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

COVERAGE_SEGMENTS = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges")}
SELECT lo, hi, depth FROM s WHERE hi IS NOT NULL
"""

RANGE_BOUNDARIES = """
SELECT lo AS pos, 1 AS begins, 0 AS ends FROM addr_ranges WHERE lo <= hi
UNION ALL
SELECT hi + 1 AS pos, 0 AS begins, 1 AS ends FROM addr_ranges WHERE lo <= hi
"""

BOUNDARY_COUNTS = f"""
SELECT pos, CAST(SUM(begins) AS BIGINT) AS begins, CAST(SUM(ends) AS BIGINT) AS ends
FROM ({RANGE_BOUNDARIES}) t GROUP BY pos
"""

BOUNDARY_RANK = f"""
SELECT pos, begins, ends, ROW_NUMBER() OVER (ORDER BY pos) AS boundary_no
FROM ({BOUNDARY_COUNTS}) c
"""

RUNNING_DEPTH = f"""
SELECT pos, CAST(SUM(begins - ends) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS depth
FROM ({BOUNDARY_COUNTS}) c
"""

NEXT_BOUNDARY = f"""
SELECT pos, LEAD(pos) OVER (ORDER BY pos) AS next_pos FROM ({BOUNDARY_COUNTS}) c
"""

NEIGHBOUR_DEPTHS = f"""
SELECT pos, depth, LAG(depth) OVER (ORDER BY pos) AS prev_depth,
       LEAD(depth) OVER (ORDER BY pos) AS next_depth
FROM ({RUNNING_DEPTH}) d
"""

FILTER_BY_DEPTH = EXCLUSIVE_RANGES_NUMERIC

PREVIEW_RESULTS = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges")},
x AS (SELECT lo, hi FROM s WHERE depth = 1 AND hi IS NOT NULL ORDER BY lo LIMIT 20)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lo) AS INTEGER) AS pos,
       {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM x
"""

EXCLUSIVE_RANGES_BY_OWNER = f"""
WITH {_sweep("SELECT owner_as, lo, hi FROM addr_ranges", "owner_as")}
SELECT owner_as, {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

EXCLUSIVE_RANGES_BY_NETWORK = f"""
WITH {_sweep("SELECT CAST(lo >> 24 AS INTEGER) AS net, lo, hi FROM addr_ranges", "net")}
SELECT net, {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

EXCLUSIVE_RANGES_BY_LOAD_DAY = f"""
WITH {_sweep("SELECT DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) AS load_day, lo, hi FROM addr_ranges", "load_day")}
SELECT load_day, {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

EXCLUSIVE_COVERAGE_BY_OWNER = f"""
WITH {_sweep("SELECT owner_as, lo, hi FROM addr_ranges", "owner_as")},
x AS (SELECT owner_as, COUNT(*) AS pieces, SUM(hi - lo + 1) AS addresses
      FROM s WHERE depth = 1 AND hi IS NOT NULL GROUP BY owner_as),
o AS (SELECT DISTINCT owner_as FROM addr_ranges WHERE lo <= hi)
SELECT o.owner_as, CAST(COALESCE(x.pieces, 0) AS BIGINT) AS pieces,
       CAST(COALESCE(x.addresses, 0) AS BIGINT) AS addresses
FROM o LEFT JOIN x ON o.owner_as IS NOT DISTINCT FROM x.owner_as
"""

MERGE_COVERED_RANGES = """
WITH r AS (SELECT lo, hi FROM addr_ranges WHERE lo <= hi),
m AS (SELECT lo, hi, MAX(hi) OVER (ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM r),
g AS (SELECT lo, hi, SUM(CASE WHEN reach IS NULL OR lo > reach + 1 THEN 1 ELSE 0 END)
                 OVER (ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT MIN(lo) AS lo, MAX(hi) AS hi FROM g GROUP BY grp
"""

OVERLAP_SEGMENTS = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges")},
t AS (SELECT lo, hi, depth,
             CASE WHEN LAG(depth) OVER (ORDER BY lo) IS DISTINCT FROM depth THEN 1 ELSE 0 END AS change
      FROM s WHERE hi IS NOT NULL),
g AS (SELECT lo, hi, depth, SUM(change) OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS grp FROM t)
SELECT MIN(lo) AS lo, MAX(hi) AS hi, depth FROM g WHERE depth >= 2 GROUP BY grp, depth
"""

DEPTH_HISTOGRAM = """
WITH r AS (SELECT lo, hi FROM addr_ranges WHERE lo <= hi),
e AS (SELECT lo AS pos, 1 AS d FROM r UNION ALL SELECT hi + 1 AS pos, -1 AS d FROM r
      UNION ALL SELECT 0 AS pos, 0 AS d UNION ALL SELECT 4294967296 AS pos, 0 AS d),
b AS (SELECT pos, SUM(d) AS d FROM e GROUP BY pos),
s AS (SELECT pos AS lo, LEAD(pos) OVER (ORDER BY pos) - 1 AS hi,
             CAST(SUM(d) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS depth FROM b)
SELECT depth, CAST(SUM(hi - lo + 1) AS BIGINT) AS addresses
FROM s WHERE hi IS NOT NULL GROUP BY depth
"""

ADDRESS_COVERAGE_DEPTH = f"""
WITH h AS (SELECT host_id, {_parsed("addr")} AS ip FROM host_addrs)
SELECT h.host_id, h.ip,
       CAST((SELECT COUNT(*) FROM addr_ranges a WHERE a.lo <= a.hi AND a.lo <= h.ip AND h.ip <= a.hi) AS BIGINT) AS depth
FROM h WHERE h.ip IS NOT NULL
"""

_CIDR4 = """
SELECT ip - (ip % (CAST(1 AS BIGINT) << (32 - prefix_len))) AS lo,
       ip - (ip % (CAST(1 AS BIGINT) << (32 - prefix_len))) + (CAST(1 AS BIGINT) << (32 - prefix_len)) - 1 AS hi
FROM net_blocks WHERE ip IS NOT NULL AND prefix_len BETWEEN 0 AND 32
"""

EXCLUSIVE_RANGES_FROM_CIDR4 = f"""
WITH {_sweep(_CIDR4)}
SELECT {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

EXCLUSIVE_RANGES_FROM_DB = f"""
WITH {_sweep(f"SELECT {_parsed('ipfr')} AS lo, {_parsed('ipto')} AS hi FROM range_feed")}
SELECT {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end
FROM s WHERE depth = 1 AND hi IS NOT NULL
"""

FILTER_VALID_RANGES = "SELECT * FROM addr_ranges WHERE lo <= hi"

CHECK_RANGES = "SELECT range_id, lo, hi FROM addr_ranges WHERE lo > hi"

EXPORT_IPV4 = f"SELECT range_id, {_dotted('lo')} AS lo_text, {_dotted('hi')} AS hi_text FROM addr_ranges"

SPLIT_OCTETS = """
SELECT range_id, lo, CAST((lo >> 24) & 255 AS INTEGER) AS a, CAST((lo >> 16) & 255 AS INTEGER) AS b,
       CAST((lo >> 8) & 255 AS INTEGER) AS c, CAST(lo & 255 AS INTEGER) AS d
FROM addr_ranges
"""

INGEST_OCTETS = """
SELECT host_id,
       CASE WHEN a BETWEEN 0 AND 255 AND b BETWEEN 0 AND 255 AND c BETWEEN 0 AND 255 AND d BETWEEN 0 AND 255
            THEN (CAST(a AS BIGINT) << 24) + (CAST(b AS BIGINT) << 16) + (CAST(c AS BIGINT) << 8) + d END AS ip
FROM host_octets
"""

INGEST_IPV4 = f"""
SELECT host_id, ip FROM (SELECT host_id, {_parsed("addr")} AS ip FROM host_addrs) t WHERE ip IS NOT NULL
"""

RENUMBER_IPV4 = f"""
WITH h AS (SELECT host_id, ({_parsed("addr")} + 1) % 4294967296 AS new_ip FROM host_addrs)
SELECT host_id, new_ip, {_dotted("new_ip")} AS new_addr FROM h WHERE new_ip IS NOT NULL
"""

CIDR4_TO_RANGES = f"""
WITH c AS (SELECT block_id, owner_as,
                  ip - (ip % (CAST(1 AS BIGINT) << (32 - prefix_len))) AS lo,
                  CAST(1 AS BIGINT) << (32 - prefix_len) AS size
           FROM net_blocks WHERE ip IS NOT NULL AND prefix_len BETWEEN 0 AND 32)
SELECT block_id, owner_as, lo, lo + size - 1 AS hi, {_dotted("lo")} AS lo_text, {_dotted("lo + size - 1")} AS hi_text
FROM c
"""

EXPORT_RANGE_LINES = f"SELECT {_dotted('lo')} || ',' || {_dotted('hi')} AS line FROM addr_ranges WHERE lo <= hi"

EXPORT_RANGES_CSV = EXPORT_RANGE_LINES

EXPORT_STEPPED_RANGES = f"""
SELECT plan_id, {_dotted("lo")} || ' to ' || {_dotted("hi")} || ' by ' || CAST(step AS VARCHAR) AS line
FROM scan_plans
"""

RANGE_EXTENTS = """
SELECT plan_id, hi - lo AS span, hi - ((hi - lo) % step) AS last_ip, CAST((hi - lo) // step + 1 AS BIGINT) AS reached
FROM scan_plans WHERE lo <= hi AND step >= 1
"""

EXPAND_RANGES4 = """
SELECT plan_id, UNNEST(range(lo, hi + 1, CAST(step AS BIGINT))) AS ip
FROM scan_plans WHERE lo <= hi AND step >= 1
"""

SORT_ADDRESSES4 = f"""
WITH h AS (SELECT host_id, {_parsed("addr")} AS ip FROM host_addrs)
SELECT ROW_NUMBER() OVER (ORDER BY ip, host_id) AS pos, host_id, ip FROM h WHERE ip IS NOT NULL
"""

# From 9.0.0.0 to 128.0.0.0.
FILTER_ADDRESSES4 = f"""
WITH h AS (SELECT host_id, {_parsed("addr")} AS ip FROM host_addrs)
SELECT host_id, ip FROM h WHERE ip BETWEEN 150994944 AND 2147483648
"""

REJECT_MALFORMED_RANGES = f"""
WITH p AS (SELECT ipfr, ipto, {_parsed("ipfr")} IS NULL AS bad_start, {_parsed("ipto")} IS NULL AS bad_end FROM range_feed)
SELECT ipfr, ipto, bad_start, bad_end FROM p WHERE bad_start OR bad_end
"""

RANGE_FEED_QUALITY_REPORT = f"""
WITH p AS (SELECT ipfr, ipto, {_parsed("ipfr")} AS lo, {_parsed("ipto")} AS hi FROM range_feed)
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE ipfr IS NULL OR ipto IS NULL) AS BIGINT) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE ipfr IS NOT NULL AND ipto IS NOT NULL AND (lo IS NULL OR hi IS NULL)) AS BIGINT) AS malformed_rows,
       CAST(COUNT(*) FILTER (WHERE lo > hi) AS BIGINT) AS reversed_rows,
       CAST(COUNT(*) FILTER (WHERE lo <= hi) AS BIGINT) AS valid_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT ipfr, ipto FROM range_feed)) AS BIGINT) AS repeated_rows
FROM p
"""

LOAD_RANGE_FEED = f"""
SELECT lo, hi FROM (SELECT {_parsed("ipfr")} AS lo, {_parsed("ipto")} AS hi FROM range_feed) t WHERE lo <= hi
"""

LIST_STORED_RANGES = """
SELECT ROW_NUMBER() OVER (ORDER BY ipfr ASC NULLS LAST, ipto ASC NULLS LAST) AS pos, ipfr, ipto FROM range_feed
"""

_V6_VALID = " AND ".join(f"g{i} BETWEEN 0 AND 65535" for i in range(1, 9))
_V6_TEXT = " || ':' || ".join(f"lower(printf('%x', g{i}))" for i in range(1, 9))
_V6_VALUE = " + ".join(f"(CAST(g{i} AS UHUGEINT) << {16 * (8 - i)})" for i in range(1, 9))


_U128_MAX = "CAST('340282366920938463463374607431768211455' AS UHUGEINT)"


def _wrap_add(a: str, b: str) -> str:
    """``(a + b) mod 2**128`` for UHUGEINT operands, without overflow."""
    return f"CASE WHEN {a} > {_U128_MAX} - {b} THEN {a} - ({_U128_MAX} - {b}) - 1 ELSE {a} + {b} END"


def _v6_text_of(v: str) -> str:
    return " || ':' || ".join(
        f"lower(printf('%x', CAST(({v} >> {16 * (8 - i)}) & 65535 AS INTEGER)))" for i in range(1, 9)
    )


SPLIT_IPV6_GROUPS = f"SELECT block_id, g1, g2, g3, g4, g5, g6, g7, g8 FROM v6_blocks WHERE {_V6_VALID}"

EXPORT_IPV6 = f"SELECT block_id, {_V6_TEXT} AS addr FROM v6_blocks WHERE {_V6_VALID}"

RENUMBER_IPV6 = f"""
WITH u AS (SELECT block_id, ({_V6_VALUE}) AS a FROM v6_blocks WHERE {_V6_VALID}),
v AS (SELECT block_id, {_wrap_add("a", "CAST(1 AS UHUGEINT)")} AS x FROM u)
SELECT block_id, {_v6_text_of("x")} AS new_addr FROM v
"""

SORT_ADDRESSES6 = f"""
SELECT ROW_NUMBER() OVER (ORDER BY {_V6_VALUE}, block_id) AS pos, block_id, {_V6_TEXT} AS addr
FROM v6_blocks WHERE {_V6_VALID}
"""

# From 2001:db8:8000:: to the last address under 2fff::/16.
FILTER_ADDRESSES6 = f"""
SELECT block_id, {_V6_TEXT} AS addr FROM v6_blocks
WHERE {_V6_VALID} AND g1 <= 12287 AND (g1, g2, g3) >= (8193, 3512, 32768)
"""

_V6_SCAN_VALID = f"{_V6_VALID} AND span >= 0 AND step >= 1"

EXPAND_RANGES6 = f"""
WITH v AS (SELECT scan_id, {_V6_VALUE} AS start, UNNEST(range(0, span + 1, CAST(step AS BIGINT))) AS off
           FROM v6_scans WHERE {_V6_SCAN_VALID}),
w AS (SELECT scan_id, {_wrap_add("start", "CAST(off AS UHUGEINT)")} AS x FROM v)
SELECT scan_id, {_v6_text_of("x")} AS addr FROM w
"""

EXCLUSIVE_SHARE_BY_RANGE = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges")},
x AS (SELECT lo, hi FROM s WHERE depth = 1 AND hi IS NOT NULL)
SELECT a.range_id, a.hi - a.lo + 1 AS addresses,
       CAST(COALESCE(SUM(x.hi - x.lo + 1), 0) AS BIGINT) AS exclusive_addresses, COUNT(x.lo) AS pieces
FROM addr_ranges a LEFT JOIN x ON a.lo <= x.lo AND x.hi <= a.hi
WHERE a.lo <= a.hi GROUP BY a.range_id, a.lo, a.hi
"""

MATCH_ADDRESSES_TO_BLOCKS = f"""
WITH h AS (SELECT row_number() OVER () AS n, host_id, {_parsed("addr")} AS ip FROM host_addrs),
b AS (SELECT * FROM net_blocks WHERE ip IS NOT NULL AND prefix_len BETWEEN 0 AND 32)
SELECT h.host_id, h.ip, b.block_id, b.owner_as, b.prefix_len
FROM h LEFT JOIN b ON (h.ip >> (32 - b.prefix_len)) = (b.ip >> (32 - b.prefix_len))
WHERE h.ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY h.n ORDER BY b.prefix_len DESC, b.block_id) = 1
"""

# Each owner's ranges as separate runs, then every two runs that overlap.
SHARED_SPACE_BY_OWNERS = """
WITH r AS (SELECT owner_as AS o, lo, hi, MAX(hi) OVER (PARTITION BY owner_as ORDER BY lo, hi
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
           FROM (SELECT DISTINCT owner_as, lo, hi FROM addr_ranges WHERE lo <= hi)),
g AS (SELECT *, COUNT(CASE WHEN reached IS NULL OR lo > reached + 1 THEN 1 END)
                  OVER (PARTITION BY o ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS run FROM r),
m AS (SELECT o, MIN(lo) AS lo, MAX(hi) AS hi FROM g GROUP BY o, run)
SELECT a.o AS owner_a, b.o AS owner_b,
       CAST(SUM(LEAST(a.hi, b.hi) - GREATEST(a.lo, b.lo) + 1) AS BIGINT) AS shared_addresses
FROM m a JOIN m b ON a.lo <= b.hi AND b.lo <= a.hi
WHERE a.o < b.o OR (a.o IS NOT NULL AND b.o IS NULL)
GROUP BY ALL
"""

# The smallest range around every segment; equal neighbours are joined.
RESOLVE_OVERLAPS = f"""
WITH {_sweep("SELECT lo, hi FROM addr_ranges")},
w AS (SELECT s.lo, s.hi, MIN({{'size': a.hi - a.lo, 'id': a.range_id, 'owner': a.owner_as}}) AS best
      FROM s JOIN addr_ranges a ON a.lo <= s.lo AND s.hi <= a.hi
      WHERE s.depth > 0 AND a.lo <= a.hi GROUP BY ALL),
c AS (SELECT *, CASE WHEN LAG(hi) OVER (ORDER BY lo) = lo - 1 AND LAG(best.id) OVER (ORDER BY lo) = best.id
                     THEN 0 ELSE 1 END AS starts FROM w),
n AS (SELECT *, SUM(starts) OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT {_dotted("MIN(lo)")} AS range_begin, {_dotted("MAX(hi)")} AS range_end,
       best.id AS range_id, best.owner AS owner_as
FROM n GROUP BY run, best
"""

# Three runs, told apart by the time of arrival.
LAND_NEW_RANGES = f"""
SELECT entry_id,
       CASE WHEN loaded_at <= TIMESTAMP '2026-11-01 00:00:00' THEN 1
            WHEN loaded_at <= TIMESTAMP '2026-12-01 00:00:00' THEN 2 ELSE 3 END AS run_no,
       lo, hi
FROM (SELECT *, {_parsed("ipfr")} AS lo, {_parsed("ipto")} AS hi FROM range_deliveries)
WHERE lo <= hi
"""


def _exclusive(name: str, ranges: str) -> str:
    return f"""{name} AS (WITH {_sweep(ranges)}
SELECT {_dotted("lo")} AS range_begin, {_dotted("hi")} AS range_end FROM s WHERE depth = 1 AND hi IS NOT NULL)"""


_DELIVERED = f"(SELECT loaded_at, {_parsed('ipfr')} AS lo, {_parsed('ipto')} AS hi FROM range_deliveries)"
_NOVEMBER, _DECEMBER = (f"loaded_at <= TIMESTAMP '2026-{m}-01 00:00:00'" for m in (11, 12))


def _report(run: int, taken: str, result: str, earlier: str) -> str:
    return f"""SELECT {run} AS run_no, COUNT(*) FILTER (lo <= hi) AS landed,
       COUNT(*) FILTER (lo IS NULL OR hi IS NULL) AS quarantined, COUNT(*) FILTER (lo > hi) AS reversed,
       (SELECT COUNT(*) FROM {result}) AS result_rows,
       (SELECT COUNT(*) FROM (FROM {result} EXCEPT FROM {earlier})) AS added,
       (SELECT COUNT(*) FROM (FROM {earlier} EXCEPT FROM {result})) AS removed
FROM {_DELIVERED} WHERE {taken}"""


INCREMENTAL_RUN = f"""
WITH {_exclusive("r0", f"SELECT lo, hi FROM {_DELIVERED} WHERE false")},
{_exclusive("r1", f"SELECT lo, hi FROM {_DELIVERED} WHERE {_NOVEMBER}")},
{_exclusive("r2", f"SELECT lo, hi FROM {_DELIVERED} WHERE {_DECEMBER}")},
{_exclusive("r3", f"SELECT lo, hi FROM {_DELIVERED}")}
{_report(1, _NOVEMBER, "r1", "r0")}
UNION ALL {_report(2, f"{_DECEMBER} AND NOT {_NOVEMBER}", "r2", "r1")}
UNION ALL {_report(3, f"NOT {_DECEMBER}", "r3", "r2")}
"""

TRACE_ADDRESS_HOLDERS = f"""
WITH h AS (SELECT row_number() OVER () AS n, host_id, seen_at, {_parsed("addr")} AS ip FROM host_addrs)
SELECT h.host_id, h.ip, r.range_id, r.owner_as, r.observed_at
FROM h LEFT JOIN addr_ranges r ON h.ip BETWEEN r.lo AND r.hi AND r.observed_at <= h.seen_at
WHERE h.ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY h.n ORDER BY r.observed_at DESC NULLS LAST, r.range_id) = 1
"""


def _field(i: int) -> str:
    """Field ``i`` of a CSV line, without the double quotes around it."""
    return f"replace(split_part(line, ',', {i}), '\"', '')"


DIFF_SOURCE_COVERAGE = f"""
WITH r AS (SELECT 1 AS stored, 0 AS filed, {_parsed("ipfr")} AS lo, {_parsed("ipto")} AS hi FROM range_feed
           UNION ALL SELECT 0, 1, {_parsed(_field(1))}, {_parsed(_field(2))} FROM range_lines),
e AS (SELECT lo AS pos, stored, filed FROM r WHERE lo <= hi
      UNION ALL SELECT hi + 1, -stored, -filed FROM r WHERE lo <= hi),
b AS (SELECT pos, SUM(stored) AS stored, SUM(filed) AS filed FROM e GROUP BY pos),
s AS (SELECT pos, LEAD(pos) OVER (ORDER BY pos) AS after, SUM(stored) OVER (ORDER BY pos) > 0 AS stored,
             SUM(filed) OVER (ORDER BY pos) > 0 AS filed FROM b),
l AS (SELECT pos, after, CASE WHEN stored AND NOT filed THEN 'database' WHEN filed AND NOT stored THEN 'csv' END AS held_by FROM s),
c AS (SELECT *, held_by IS DISTINCT FROM LAG(held_by) OVER (ORDER BY pos) AS starts FROM l),
n AS (SELECT *, COUNT(*) FILTER (WHERE starts) OVER (ORDER BY pos) AS run FROM c)
SELECT {_dotted("MIN(pos)")} AS range_begin, {_dotted("(MAX(after) - 1)")} AS range_end, held_by
FROM n WHERE held_by IS NOT NULL GROUP BY run, held_by
"""
