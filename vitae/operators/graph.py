"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node that isn't itself the smallest of its component.

    ``edges`` has two columns of the same type, in any direction.  In each round a node's
    smaller neighbours are tied to the smallest of them, and nodes then skip to the
    neighbour of their neighbour, so the number of rounds grows with the logarithm of the
    longest path.  Every round is a table in the shared folder: no round is run twice.
    """
    spark, folder = edges.sparkSession, work_dir(edges.sparkSession, "components")
    a, b = (F.col(name) for name in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node != root").distinct()
    edges.write.parquet(f"{folder}/0")
    edges, done = spark.read.parquet(f"{folder}/0"), 0
    while True:
        done += 1
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        tied = edges.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")
        )
        tied = tied.select("e.node", "e.root").filter("node != root").distinct()
        above = tied.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("top"))
        skipped = tied.join(above, "root", "left").select(
            "node", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")
        )
        skipped.write.parquet(f"{folder}/{done}")
        found = spark.read.parquet(f"{folder}/{done}")
        row = found.agg(F.count("*").alias("n"), F.countDistinct("node").alias("nodes"), F.count_if("moved").alias("moved")).first()
        edges = found.select("node", "root")
        if row.n == row.nodes and not row.moved:
            return edges
