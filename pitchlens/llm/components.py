"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitchlens.session import last_result_kept, materialised


def connected_components(edges: DataFrame) -> DataFrame:
    """For links (u, v), each node that has a smaller one in its component, with the smallest as `root`.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links shrink
    to stars around the smallest node in about log(n) rounds. Each round is
    written to the shared folder, so that a lost executor costs one round.
    """
    with last_result_kept(edges.sparkSession):
        edges = materialised(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v"), "links")
        state = None
        while True:
            now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
            if now == state or now[0] == 0:
                return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            state = now
            both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
            far = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
            far = materialised(far, "links")
            least = far.groupBy("u").agg(F.min("v").alias("m"))
            near = far.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
            edges = materialised(near.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
