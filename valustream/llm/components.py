"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each vertex: (id, component), for every vertex on an edge of (a, b).

    Each round hangs every vertex's neighbours under its smallest neighbour, first the larger
    ones and then the smaller ones, until every component is a star around its smallest id.
    Rounds grow with the logarithm of a component's size.  Edges stay in tables throughout: joins are
    merged, as tables of ids pack so well that Spark would else broadcast millions of rows through the driver.
    """
    edges = now = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    while True:
        now = now.where("u > v")
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = written(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "edges")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = now.select(F.col("u").alias("id"), F.col("v").alias("component"))
    vertices = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    return vertices.join(roots.hint("merge"), "id", "left").select("id", F.coalesce("component", "id").alias("component"))
