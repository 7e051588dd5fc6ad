"""Connected components of a graph that is given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """(a, b) to (node, component): the smallest node that each node of an edge is connected to.

    Alternates two steps that hang a node's neighbours on the smallest of
    them, until every component is a star.  Minima are combined before they
    are shuffled, so a node with very many neighbours is no single task's
    work, and the steps needed grow with the logarithm of the graph's size.
    Repeated edges and loops change nothing; no edge gives no row.
    """
    shared_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        now = small.select("e.a", F.col("e.m").alias("b")).where("a > b").distinct().checkpoint()
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(now.select("b", "b").distinct())
