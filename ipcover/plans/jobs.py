"""Runnable jobs over a folder of range tables.

Each job takes a Spark session and the folder that holds the input tables
(one Parquet table per name, such as ``addr_ranges.parquet``) and returns a
DataFrame.  Jobs that must write something (a landed table, a text folder,
a bulk file) write under a fresh folder of the session's shared checkpoint
folder unless given a path.

Tables:

- ``addr_ranges``: numeric ranges ``range_id, owner_as, lo, hi, ...``;
- ``range_feed``: stored text ranges ``ipfr, ipto``;
- ``net_blocks``: IPv4 CIDR blocks ``block_id, owner_as, ip, prefix_len``;
- ``host_addrs``: dotted addresses ``host_id, addr, seen_at``;
- ``host_octets``: addresses as octets ``host_id, a, b, c, d``;
- ``scan_plans``: stepped ranges ``plan_id, lo, hi, step``;
- ``range_deliveries``: stored text ranges with the time they arrived
  ``entry_id, loaded_at, ipfr, ipto``;
- ``v6_blocks``: IPv6 blocks ``block_id, g1 .. g8, prefix_len``;
- ``v6_prefixes``: short IPv6 prefixes ``prefix_id, lead_groups, prefix_len``;
- ``v6_scans``: stepped IPv6 ranges ``scan_id, g1 .. g8, span, step``.
"""

from __future__ import annotations

import math
from ipaddress import IPv4Address, IPv6Address

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcover.config import fresh_dir, reliable_checkpoint
from ipcover.functions.ipv4 import format_ipv4
from ipcover.functions.ipv6 import text_from_key
from ipcover.operators import addresses, blocks, coverage, coverage6, generate, holders, ipv6, ownership, ranges
from ipcover.plans import incremental
from ipcover.sources import jdbc, memory, search, text
from ipcover.sources.increments import GrowingTable


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "addr_ranges")


def _hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host addresses whose text is valid, with the numeric ``ip``."""
    return addresses.ingest_ipv4(table(spark, tables_dir, "host_addrs"), on_error="drop").valid


# Coverage of the numeric range table.


def exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-ranges covered by exactly one row of ``addr_ranges``, as dotted text."""
    return coverage.exclusive_ranges(_ranges(spark, tables_dir))


def exclusive_share_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each range belongs to it alone; ranges with 0 are redundant."""
    return ownership.exclusive_share(_ranges(spark, tables_dir))


def exclusive_cidr_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exclusive address space as the fewest CIDR blocks, as filter lists take it."""
    return blocks.exclusive_cidr_blocks(_ranges(spark, tables_dir))


def shared_space_by_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two owners, how many addresses both claim."""
    return ownership.shared_space(_ranges(spark, tables_dir))


def resolve_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat lookup table: each covered address with the most specific range around it."""
    runs = blocks.resolve_overlaps(_ranges(spark, tables_dir))
    return runs.select(
        format_ipv4("lo").alias("range_begin"), format_ipv4("hi").alias("range_end"), "range_id", "owner_as"
    )


def match_addresses_to_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most specific block around each host address, and so its owner."""
    hosts = _hosts(spark, tables_dir).select("host_id", "ip")
    return blocks.match_addresses(hosts, table(spark, tables_dir, "net_blocks"))


def trace_address_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held each host address at the time it was seen, from ranges that change hands."""
    hosts = _hosts(spark, tables_dir).select("host_id", "ip", "seen_at")
    return holders.trace_holders(hosts, _ranges(spark, tables_dir)).drop("seen_at")


def diff_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address space that only the stored ranges or only the range files cover.

    Rows with a malformed end or a start above the end are left out.
    """
    stored = text.usable_ranges(table(spark, tables_dir, "range_feed"))
    filed = text.usable_ranges(text.split_range_lines(table(spark, tables_dir, "range_lines")))
    held_by = F.when(F.col("side") == 1, "database").otherwise("csv").alias("held_by")
    return coverage.one_sided_coverage(stored, filed).select(
        format_ipv4("lo").alias("range_begin"), format_ipv4("hi").alias("range_end"), held_by
    )


def exclusive_ranges_from_memory(spark: SparkSession, tables_dir: str, show: int = 20) -> DataFrame:
    """Exclusive ranges of pairs already held as a table, validated strictly.

    The pairs are ``lo, hi`` of the valid rows; a reversed pair would fail the
    job.  The first ``show`` rows in start order are printed.
    """
    pairs = coverage.valid_ranges(_ranges(spark, tables_dir)).select("lo", "hi")
    numeric = coverage.exclusive_ranges_numeric(memory.from_pairs(spark, pairs))
    if show:
        # The result is checkpointed once, so printing does not recompute it.
        numeric = reliable_checkpoint(numeric)
        coverage.preview_results(numeric, show).show(show, truncate=False)
    return coverage.numeric_to_text(numeric)


def exclusive_ranges_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-01 00:00:00+00:00") -> DataFrame:
    """Exclusive ranges of the rows loaded up to ``as_of``, that moment included.

    Replays the result as it stood after a past load.
    """
    loaded = _ranges(spark, tables_dir).where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp"))
    return coverage.exclusive_ranges(loaded)


def exclusive_ranges_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive ranges computed separately per ``owner_as`` (null is one owner)."""
    return coverage.exclusive_ranges(_ranges(spark, tables_dir), keys=["owner_as"])


def exclusive_ranges_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive ranges per /8 network of each range's start address."""
    df = _ranges(spark, tables_dir).withColumn("net", F.shiftright("lo", 24).cast("int"))
    return coverage.exclusive_ranges(df, keys=["net"])


def exclusive_coverage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: exclusive pieces and addresses, exclusivity within the owner."""
    return coverage.exclusive_coverage(_ranges(spark, tables_dir), keys=["owner_as"])


def exclusive_ranges_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive ranges within each day's load of ``addr_ranges``.

    Rows are grouped by the UTC day of ``loaded_at`` (taken from epoch
    microseconds, so the session time zone does not move it); an address is
    exclusive for a day when exactly one row loaded that day contains it.
    Comparing a day's output with its input shows how much of that batch
    conflicts with itself.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    df = _ranges(spark, tables_dir).withColumn("load_day", day)
    return coverage.exclusive_ranges(df, keys=["load_day"])


def exclusive_ranges_from_cidr4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address space held by exactly one valid CIDR block of ``net_blocks``."""
    blocks = addresses.cidr4_to_ranges(table(spark, tables_dir, "net_blocks"))
    return coverage.exclusive_ranges(blocks)


def merge_covered_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs covered at least once; touching ranges merge."""
    return coverage.merge_covered_ranges(_ranges(spark, tables_dir))


def overlap_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of equal depth two or more, with their depth."""
    return coverage.overlap_segments(_ranges(spark, tables_dir))


def depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of IPv4 addresses at each coverage depth."""
    return coverage.depth_histogram(_ranges(spark, tables_dir))


def address_coverage_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid host address, how many ranges contain it."""
    return coverage.address_coverage_depth(_hosts(spark, tables_dir), _ranges(spark, tables_dir), "host_id")


def range_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A start and an end boundary for every valid range."""
    return coverage.range_boundaries(_ranges(spark, tables_dir))


def boundary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts and ends at each distinct boundary position."""
    return coverage.boundary_counts(_ranges(spark, tables_dir))


def boundary_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary counts numbered in ascending position."""
    return coverage.boundary_rank(_ranges(spark, tables_dir))


def running_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth just after each boundary."""
    return coverage.running_depth(_ranges(spark, tables_dir))


def next_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next boundary after each one."""
    return coverage.next_boundary(_ranges(spark, tables_dir))


def neighbour_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth at each boundary and at its neighbours."""
    return coverage.neighbour_depths(_ranges(spark, tables_dir))


def coverage_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of constant depth between consecutive boundaries."""
    return coverage.coverage_segments(_ranges(spark, tables_dir))


def filter_by_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric ends of the depth-one segments."""
    return coverage.filter_by_depth(_ranges(spark, tables_dir))


def preview_results(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` exclusive ranges by start address."""
    return coverage.preview_results(coverage.exclusive_ranges_numeric(_ranges(spark, tables_dir)), n)


def boundary_cut_points(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Approximate quantile cut points of the boundary positions."""
    return coverage.boundary_cut_points(_ranges(spark, tables_dir), buckets)


def exclusive_ranges_generated(
    spark: SparkSession,
    tables_dir: str,
    scale: int = 10,
    squeeze_into: int | None = None,
    buckets: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """Benchmark workload: exclusive ranges of generated ranges.

    ``scale`` times as many ranges as ``addr_ranges`` holds, with a width
    rate of ``2 / n`` (mean coverage near one).  ``squeeze_into`` puts them
    all in one /8 (the given first octet) to show clustering; ``buckets=1``
    runs the sweep as one bucket, the unbalanced baseline.
    """
    n = max(1, scale * _ranges(spark, tables_dir).count())
    if squeeze_into is None:
        gen = generate.generate_ranges(spark, n, rate=min(1.0, 2.0 / n), seed=seed)
    else:
        gen = generate.generate_ranges(
            spark, n, rate=min(1.0, 2.0 / n), seed=seed, base=squeeze_into << 24, size=1 << 24
        )
    return coverage.exclusive_ranges(gen, buckets=buckets)


def exclusive_ranges_generated_in_one_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generated benchmark workload squeezed into the 10.0.0.0/8 network.

    Every range starts and ends inside one /8, so addresses cluster the way a
    hot network does; the quantile cut points keep the sweep buckets balanced.
    """
    return exclusive_ranges_generated(spark, tables_dir, squeeze_into=10)


# Range table hygiene and rendering.


def filter_valid_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``addr_ranges`` whose start does not exceed their end."""
    return ranges.filter_valid_ranges(_ranges(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """The report of one strict run over ``addr_ranges``: every reversed row, or none.

    A run that finds any fails after storing the report; this job is for
    reading it, so it catches that failure.
    """
    report_path = report_path or fresh_dir(spark, "reversed-ranges")
    try:
        ranges.check_ranges(_ranges(spark, tables_dir), report_path, keep=["range_id"])
    except ranges.InvalidRanges as failure:
        print(failure)
    return spark.read.parquet(report_path)


def export_ipv4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted text of both ends of every ``addr_ranges`` row."""
    return addresses.export_ipv4(_ranges(spark, tables_dir), {"lo": "lo_text", "hi": "hi_text"}, ["range_id"])


def split_octets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four octets of each range's start address."""
    return addresses.split_octets(_ranges(spark, tables_dir), "lo", ["range_id", "lo"])


def export_range_lines(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = "",
    divider: str = ",",
    suffix: str = "",
    path: str | None = None,
) -> DataFrame:
    """Render valid ranges as text lines and write them as a text folder."""
    lines = ranges.range_lines(_ranges(spark, tables_dir), prefix, divider, suffix)
    out = path or fresh_dir(spark, "range-lines")
    ranges.write_lines(lines, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def export_stepped_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``start to end by step`` lines of ``scan_plans``."""
    return ranges.stepped_lines(table(spark, tables_dir, "scan_plans"))


def range_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, last address reached and count of each valid stepped range."""
    return ranges.range_extents(table(spark, tables_dir, "scan_plans"))


def expand_ranges4(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """Every address reached by the valid stepped ranges of ``scan_plans``.

    Rows left out (reversed, or a null or non-positive step) are counted in
    the same pass as the row-limit check and the count printed.
    """
    plans = table(spark, tables_dir, "scan_plans")
    return ranges.expand_ranges(
        plans, max_rows=max_rows, on_left_out=lambda n: print(f"stepped ranges left out: {n}")
    )


def sample_addresses(spark: SparkSession, tables_dir: str, k: int = 1, seed: int = 0) -> DataFrame:
    """``k`` random addresses from each valid range, the end excluded."""
    return generate.sample_addresses(_ranges(spark, tables_dir), k=k, seed=seed)


def generate_ranges(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    rate: float | None = None,
    seed: int = 0,
    path: str | None = None,
) -> DataFrame:
    """Random ranges, as many as ``addr_ranges`` holds unless ``n`` is given.

    The generated table is written (replacing ``path``) and read back.
    """
    if n is None:
        n = _ranges(spark, tables_dir).count()
    if rate is None and n > 0:
        rate = 1.0 / math.sqrt(n)
    gen = generate.generate_ranges(spark, n, rate=rate, seed=seed)
    out = path or fresh_dir(spark, "generated-ranges")
    gen.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def generate_addresses(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 0) -> DataFrame:
    """Uniform random IPv4 addresses, as many as ``host_addrs`` holds unless ``n`` is given."""
    if n is None:
        n = table(spark, tables_dir, "host_addrs").count()
    return generate.generate_addresses(spark, n, seed=seed)


# IPv4 address tables.


def ingest_ipv4(spark: SparkSession, tables_dir: str, on_error: str = "reject", rejects_path: str | None = None) -> DataFrame:
    """Numeric keys of ``host_addrs``; malformed text goes to a rejects table."""
    hosts = table(spark, tables_dir, "host_addrs").select("host_id", "addr")
    if on_error == "reject" and rejects_path is None:
        rejects_path = fresh_dir(spark, "ipv4-rejects")
    return addresses.ingest_ipv4(hosts, on_error=on_error, rejects_path=rejects_path).valid


def ingest_octets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric keys of ``host_octets``; null where an octet is invalid."""
    return addresses.ingest_octets(table(spark, tables_dir, "host_octets"), "host_id")


def renumber_ipv4(spark: SparkSession, tables_dir: str, offset: int = 1) -> DataFrame:
    """Valid host addresses moved by ``offset``, wrapping around the space."""
    return addresses.renumber_ipv4(_hosts(spark, tables_dir), "ip", offset, ["host_id"])


def cidr4_to_ranges(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Valid ``net_blocks`` as ranges with numeric and dotted ends.

    Malformed blocks (null address or a length outside 0-32) are written to
    ``rejects_path``.
    """
    blocks = table(spark, tables_dir, "net_blocks")
    addresses.malformed_cidr4(blocks).write.parquet(rejects_path or fresh_dir(spark, "cidr4-rejects"))
    out = addresses.cidr4_to_ranges(blocks, keep=["block_id", "owner_as"])
    return out.select(
        "block_id", "owner_as", "lo", "hi",
        format_ipv4("lo").alias("lo_text"), format_ipv4("hi").alias("hi_text"),
    )


def sort_addresses4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid host addresses numbered in ascending numeric order."""
    return addresses.sort_addresses(_hosts(spark, tables_dir), "ip", "host_id")


def filter_addresses4(
    spark: SparkSession, tables_dir: str, low: str | None = "9.0.0.0", high: str | None = "128.0.0.0"
) -> DataFrame:
    """Valid host addresses from ``low`` to ``high`` by numeric value."""
    first, last = (None if bound is None else F.lit(int(IPv4Address(bound))) for bound in (low, high))
    return addresses.between(_hosts(spark, tables_dir), "ip", first, last).select("host_id", "ip")


# IPv6 address tables.


def ingest_ipv6_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16-byte keys of ``v6_blocks``; null where a group is invalid."""
    return ipv6.ingest_groups(table(spark, tables_dir, "v6_blocks"), "block_id")


def split_ipv6_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight group columns of the valid ``v6_blocks`` keys."""
    keys = ipv6.ingest_groups(table(spark, tables_dir, "v6_blocks"), "block_id")
    return ipv6.split_groups(keys, "block_id")


def export_ipv6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the valid ``v6_blocks`` addresses."""
    return ipv6.export_ipv6(table(spark, tables_dir, "v6_blocks"), "block_id")


def renumber_ipv6(spark: SparkSession, tables_dir: str, offset: int = 1) -> DataFrame:
    """Valid IPv6 addresses moved by ``offset`` modulo 2**128."""
    return ipv6.renumber_ipv6(table(spark, tables_dir, "v6_blocks"), "block_id", offset)


def cidr6_to_ranges(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """First and last address of the valid ``v6_blocks``; malformed blocks go to ``rejects_path``."""
    blocks = table(spark, tables_dir, "v6_blocks")
    ipv6.malformed_cidr6(blocks).write.parquet(rejects_path or fresh_dir(spark, "cidr6-rejects"))
    return ipv6.cidr6_to_ranges(blocks)


def prefix6_to_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of the valid ``v6_prefixes``."""
    return ipv6.prefix6_to_ranges(table(spark, tables_dir, "v6_prefixes"))


def expand_ranges6(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """Every address reached by the valid stepped ranges of ``v6_scans``.

    Rows left out (an invalid group, a null or negative span, a null or
    non-positive step) are counted in the same pass as the row-limit check and
    the count printed.
    """
    scans = table(spark, tables_dir, "v6_scans")
    return ipv6.expand_ranges6(
        scans, max_rows=max_rows, on_left_out=lambda n: print(f"stepped IPv6 ranges left out: {n}")
    )


def exclusive_ranges6(spark: SparkSession, tables_dir: str, shortest: int = 20) -> DataFrame:
    """IPv6 addresses that exactly one block holds; blocks shorter than ``shortest`` bits don't count.

    Shorter prefixes are default and aggregate routes, under which nothing would be exclusive.
    """
    blocks6 = table(spark, tables_dir, "v6_blocks").where(F.col("prefix_len") >= shortest)
    return coverage6.exclusive_ranges6(ipv6.cidr6_to_ranges(blocks6))


def sort_addresses6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid IPv6 addresses numbered in ascending 128-bit order."""
    return ipv6.sort_addresses6(table(spark, tables_dir, "v6_blocks"))


# Stored text ranges.


def reject_malformed_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text ranges with a null or malformed end."""
    return text.malformed_ranges(table(spark, tables_dir, "range_feed"))


def range_feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary of the stored text ranges."""
    return text.quality_report(table(spark, tables_dir, "range_feed"))


def load_range_feed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Land the stored text ranges: numeric table, quarantine and counts.

    Prints the landed, quarantined and reversed counts and returns the landed
    ``lo, hi`` rows.
    """
    out = path or fresh_dir(spark, "range-feed")
    landing = text.land_text_ranges(table(spark, tables_dir, "range_feed"), out)
    counts = landing.counts(spark).first()
    print(f"landed={counts['landed']} quarantined={counts['quarantined']} reversed={counts['reversed']}")
    return landing.landed(spark)


def list_stored_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text ranges in text order, numbered."""
    return jdbc.list_stored_ranges(table(spark, tables_dir, "range_feed"))


# Runs that take only what is new.

# Loads after which the table is taken up to date; the last run takes the rest.
RUN_STOPS = ["2026-11-01 00:00:00+00:00", "2026-12-01 00:00:00+00:00", None]


def land_new_ranges(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The landed table after a run per stop, each of which took only the deliveries since the last."""
    landed = GrowingTable(spark, path or fresh_dir(spark, "range_deliveries"))
    for until in RUN_STOPS:
        landed.land_new(table(spark, tables_dir, "range_deliveries"), until)
    landed.counts().orderBy("run_no").show()
    return landed.landed()


def incremental_run(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Reports of the regular run: rows landed, size of the result and what changed in it."""
    return incremental.run_increments(spark, table(spark, tables_dir, "range_deliveries"), RUN_STOPS, path=path)


def publish_changed_documents(
    spark: SparkSession, tables_dir: str, published_until: str = "2026-12-01 00:00:00+00:00", path: str | None = None
) -> DataFrame:
    """Actions that bring an index of the ranges loaded until then up to date."""
    published = search.PublishedResult(spark, path or fresh_dir(spark, "published"))
    published.publish(exclusive_ranges_as_of(spark, tables_dir, published_until), "ip-ranges")
    return published.publish(exclusive_ranges(spark, tables_dir), "ip-ranges")


# Results and publishing.


def stamp_results(spark: SparkSession, tables_dir: str, run_time: str | None = None) -> DataFrame:
    """Exclusive ranges with the run time as text on every row."""
    return search.stamp_results(exclusive_ranges(spark, tables_dir), run_time)


def publish_search_documents(
    spark: SparkSession,
    tables_dir: str,
    index: str = "ip-ranges",
    run_time: str | None = None,
    bulk_path: str | None = None,
    es_options: dict[str, str] | None = None,
) -> DataFrame:
    """Exclusive ranges sent as search documents; returns the documents."""
    results = reliable_checkpoint(exclusive_ranges(spark, tables_dir))
    docs = search.search_documents(search.stamp_results(results, run_time))
    out = bulk_path or fresh_dir(spark, "search-bulk")
    search.publish_documents(docs, index, out, es_options)
    return docs


def export_ranges_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Valid ranges written as headerless CSV lines; returns the written lines."""
    out = path or fresh_dir(spark, "ranges-csv")
    text.write_range_csv(_ranges(spark, tables_dir), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def filter_addresses6(
    spark: SparkSession,
    tables_dir: str,
    low: str | None = "2001:db8:8000::",
    high: str | None = "2fff:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
) -> DataFrame:
    """Valid addresses of ``v6_blocks`` from ``low`` to ``high`` by 128-bit value."""
    first, last = (None if bound is None else F.lit(IPv6Address(bound).packed) for bound in (low, high))
    keyed = ipv6.ingest_groups(table(spark, tables_dir, "v6_blocks"), "block_id").where(F.col("ip").isNotNull())
    return addresses.between(keyed, "ip", first, last).select("block_id", text_from_key("ip").alias("addr"))
