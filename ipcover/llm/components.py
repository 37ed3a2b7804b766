"""Connected components of a table of links, by alternating star contraction.

Each step rewires every node to the smallest neighbour it knows, first among
its larger neighbours and then among its smaller ones, until all nodes of a
component hang on its smallest node.  The number of steps grows with the
logarithm of the component's size.  Every step is an aggregation and a join
on the links, written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcover.config import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    renamed = least.select(F.col("u").alias("w"), "m")
    moved = edges.join(renamed, F.col("u") == F.col("w")).where("v != m")
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        least.select("u", F.col("m").alias("v"))
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Links with a null end are ignored; a node linked only with itself is left out.
    """
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    edges = reliable_checkpoint(edges)
    state = None
    while True:
        shape = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if shape == state:
            break
        state = shape
        edges = reliable_checkpoint(_small_star(_large_star(edges)).distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
