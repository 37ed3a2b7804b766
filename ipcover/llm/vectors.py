"""Near-duplicate embeddings by spherical-cap filters with product codes.

A filter is a direction, and a vector belongs to every filter whose direction
it exceeds a threshold with.  Directions are built from codebooks: one random
unit vector for each half of the coordinates, so some thousand stored halves
give millions of filters, and a vector's filters are decoded from its two lists
of partial products without trying them all.  Vectors that share a filter are
compared in full, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcover.config import reliable_checkpoint
from ipcover.llm.components import connected_components

LEAST_COSINE = 0.93

# Filters that two vectors at the least cosine share on average.  Shared filters
# come in clusters, so it takes this many for about one such pair in some
# thousand to share none.
SHARED_FILTERS = 24

# Filters of one code that a vector belongs to, on average.
FILTERS_PER_CODE = 4

# Shorter vectors are filled up with zeros, which leaves their cosines as they are.
LEAST_WIDTH = 32

# Vectors multiplied with a codebook at once.
DECODED_ROWS = 256

# Largest number of vectors of one filter compared as one block.
BLOCK_ROWS = 1024


@lru_cache(maxsize=8)
def cap_shares(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling cosines, and the share of all directions that exceed each with a given one."""
    angles = np.linspace(0, np.pi, 100_001)
    density = np.sin(angles) ** (width - 2)
    area = np.cumsum(density)
    return np.cos(angles), area / area[-1]


def cap_threshold(width: int, share: float) -> float:
    """Cosine that a ``share`` of all directions exceed with a given one."""
    cosines, shares = cap_shares(width)
    inside = shares > 0
    return float(np.interp(np.log(share), np.log(shares[inside]), cosines[inside]))


def codes_needed(width: int, share: float) -> int:
    """Codes with which vectors at the least cosine share ``SHARED_FILTERS`` filters on average."""
    threshold = cap_threshold(width, share)
    cosines, shares = cap_shares(width)
    across, across_shares = cap_shares(width - 1)
    near = cosines >= threshold
    x, weight = cosines[near], np.diff(shares[near], prepend=0)
    # What the part of a direction across the first vector must add to reach the second one.
    missing = (threshold - LEAST_COSINE * x) / np.sqrt(np.maximum((1 - LEAST_COSINE**2) * (1 - x**2), 1e-12))
    both = weight @ np.interp(missing, across[::-1], across_shares[::-1]) / weight.sum()
    return int(np.ceil(SHARED_FILTERS / (FILTERS_PER_CODE * both)))


@lru_cache(maxsize=128)
def codebooks(width: int, code: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors for the two halves of the coordinates, in a random rotation."""
    random = np.random.default_rng([width, code, size])
    rotation, _ = np.linalg.qr(random.standard_normal((width, width)))
    split = width // 2
    books = []
    for rows in (rotation[:split], rotation[split:]):
        book = random.standard_normal((size, len(rows)))
        book /= np.linalg.norm(book, axis=1, keepdims=True)
        books.append((book @ rows / np.sqrt(2)).astype(np.float32))
    return books[0], books[1]


def decode_filters(units: list[np.ndarray], share: float) -> list[np.ndarray]:
    """Rising filters of every unit vector, each chosen by about ``share`` of all directions."""
    size = max(1, round(np.sqrt(FILTERS_PER_CODE / share)))
    found: list[list[np.ndarray]] = [[] for _ in units]
    widths = np.array([max(LEAST_WIDTH, len(unit)) for unit in units])
    for width in np.unique(widths).tolist():
        threshold, codes = cap_threshold(width, share), codes_needed(width, share)
        alike = np.flatnonzero(widths == width)
        for rows in np.split(alike, range(DECODED_ROWS, len(alike), DECODED_ROWS)):
            x = np.zeros((len(rows), width), dtype=np.float32)
            for filled, row in zip(x, rows):
                filled[: len(units[row])] = units[row]
            for code in range(codes):
                first, second = codebooks(width, code, size)
                for row, a, b in zip(rows, x @ first.T, x @ second.T):
                    # Halves too small to reach the threshold with the best partner drop out.
                    near_a, near_b = np.flatnonzero(a >= threshold - b.max()), np.flatnonzero(b >= threshold - a.max())
                    i, j = np.nonzero(a[near_a][:, None] + b[near_b] >= threshold)
                    found[row].append((code * size + near_a[i]) * size + near_b[j])
    return [np.sort(np.concatenate(filters)).astype(np.int64) for filters in found]


def first_of_equal_filters(shared: DataFrame) -> DataFrame:
    """The rows of ``shared`` without filters that hold the same vectors as a smaller one.

    Close vectors meet in many filters, mostly with the same others, and a pair
    counts in the smallest filter it shares only.  ``_n`` and ``_ids``, the size
    and a hash of a filter's ids, tell which filters are equal.  That needs one
    vector per id: an id with several brings all of them into each of its filters.
    """
    # By id alone, as the vectors are joined to these rows next.
    return shared.repartition("id").groupBy("id", "kind", "_n", "_ids").agg(F.min("filter").alias("filter"))


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links among the vectors of one filter (or of two blocks of it).

    A pair that shares several filters counts in the smallest of them only.
    Returns each vector's linked rows and the smallest vector it reaches here.
    """
    group = group.sort_values("id").reset_index(drop=True)
    here, low, high = group.loc[0, ["filter", "low", "high"]]
    x = np.stack(group["unit"].to_numpy())
    linked = x @ x.T >= LEAST_COSINE
    np.fill_diagonal(linked, False)
    if low != high:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block
    reach = np.arange(len(group))
    while True:
        nearer = np.minimum(reach, np.where(linked, reach, len(group)).min(axis=1))
        if (nearer == reach).all():
            break
        reach = nearer

    smaller = [f[f < here] for f in group["filters"]]
    columns, holders = np.unique(np.concatenate(smaller), return_counts=True)
    columns = columns[holders > 1]
    if len(columns):
        member = np.zeros((len(group), len(columns)), dtype=np.float32)
        for row, filters in enumerate(smaller):
            member[row, np.isin(columns, filters)] = 1
        linked &= member @ member.T == 0
    counts = linked @ group["copies"].to_numpy()
    ids = group["id"].to_numpy()
    return pd.DataFrame({"id": ids, "links": counts, "root": ids[reach]})


def link_vectors(df: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors are linked when their labels are equal and their cosine, in double
    precision, is 0.93 or more.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable and ``kept``
    marks it.  A null label, a vector that is null, empty, all zero or holds a
    null or a non-finite number, or a null ``vec_id`` is linked with nothing;
    vectors of different lengths are not linked either.  Equal vectors are
    compared once.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    rows = df.select("vec_id", "label", numbers.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = reliable_checkpoint(
        rows.where("usable")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    found, ids = classes.agg(F.count("id"), F.count_distinct("id")).first()
    total = max(2, found)
    # A vector meets about one unrelated vector in all its filters together, until
    # the codebooks would get too large.
    share = min(0.01, max(1e-7, 1 / (3 * SHARED_FILTERS * total)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch.column("vector"):
                v = np.array(vector.as_py())
                v = v / np.abs(v).max()
                units.append(v / np.linalg.norm(v))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("copies"),
                    pa.array([str((len(u), k)) for u, k in zip(units, batch.column("label").to_pylist())]),
                    pa.array(units, pa.list_(pa.float64())),
                    pa.array(decode_filters(units, share), pa.list_(pa.int64())),
                ],
                names=["id", "copies", "kind", "unit", "filters"],
            )

    decoded = reliable_checkpoint(
        classes.select("id", "copies", "label", "vector").mapInArrow(
            decode, "id long, copies long, kind string, unit array<double>, filters array<long>"
        )
    )
    members = decoded.select("id", "kind", F.explode("filters").alias("filter"))
    sizes = members.groupBy("kind", "filter").agg(
        F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("id")).alias("_ids")
    )
    shared = members.join(
        sizes.where("_n > 1").select(F.col("kind").alias("_kind"), F.col("filter").alias("_filter"), "_n", "_ids"),
        (F.col("kind") == F.col("_kind")) & (F.col("filter") == F.col("_filter")),
    )
    if ids == found:
        shared = first_of_equal_filters(shared)
    # A large filter is cut into blocks, and every two blocks are compared by themselves.
    blocks = F.ceil(F.col("_n") / BLOCK_ROWS)
    block = F.pmod(F.xxhash64("id"), blocks)
    dealt = shared.select("id", "kind", "filter", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
    dealt = dealt.select(
        "id", "kind", "filter", "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")
    )
    full = dealt.join(decoded.select(F.col("id").alias("_id"), "copies", "unit", "filters"), F.col("id") == F.col("_id"))
    found = reliable_checkpoint(
        full.drop("_id")
        .groupBy("kind", "filter", "low", "high")
        .applyInPandas(_compare, "id long, links long, root long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "id", "root")
    near = (
        classes.select("label", "vector", "id", "copies")
        .join(links.withColumnRenamed("id", "_lid"), F.col("id") == F.col("_lid"), "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            F.col("label").alias("_label"),
            F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    named = rows.join(
        near, F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left"
    )
    component = F.coalesce("component_id", "vec_id")
    return named.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
