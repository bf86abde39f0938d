"""Importance of the nodes of a weighted directed graph."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.session import checkpoint_root

STEPS_PER_TABLE = 4


def importance(links: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """Long-run share of visits per ``node`` of a reader who mostly follows links.

    ``links`` has ``source``, ``target`` and a positive ``weight``; rows of one
    pair add up.  The reader follows a link with probability ``follow``, in
    proportion to its weight, and otherwise, or at a node without links, jumps
    to any node.

    Both kinds of jump reach all nodes alike, so the shares are proportional
    to the sum over all walks of followed links that end in a node.  That sum
    needs no total over the graph between steps.  Each step adds the walks one
    link longer, and ``STEPS_PER_TABLE`` steps are written to storage together.
    The search ends once all longer walks can't add more than the part
    ``error`` to any node.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_root(spark)}/lakemill/importance/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = stored(links.groupBy("source", "target").agg(F.sum("weight").alias("weight")), "pairs")
    names = pairs.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    nodes = stored(names.withColumn("id", F.monotonically_increasing_id()), "nodes")
    out = pairs.groupBy("source").agg(F.sum("weight").alias("all"))
    sources = nodes.join(out, nodes["node"] == out["source"]).select("source", F.col("id").alias("from"), "all")
    shares = pairs.join(sources, "source").join(nodes, F.col("target") == F.col("node")).select(
        "from", F.col("id").alias("to"), (follow * F.col("weight") / F.col("all")).alias("share"), F.lit(False).alias("own"))
    # a row from each node to itself carries its sum to the next step
    own = nodes.select(F.col("id").alias("from"), F.col("id").alias("to"), F.lit(0.0).alias("share"), F.lit(True).alias("own"))
    steps = stored(shares.union(own), "steps")

    state = nodes.select("id", F.lit(1.0).alias("last"), F.lit(1.0).alias("before"), F.lit(1.0).alias("total"))
    count, done = nodes.count(), 0
    while count:
        for _ in range(STEPS_PER_TABLE):
            state = steps.join(state, steps["from"] == state["id"]).groupBy("to").agg(
                F.sum(F.col("share") * F.col("last")).alias("added"), F.max(F.when(F.col("own"), F.col("last"))).alias("before"),
                F.max(F.when(F.col("own"), F.col("total"))).alias("total")).select(
                F.col("to").alias("id"), F.col("added").alias("last"), "before", (F.col("total") + F.col("added")).alias("total"))
        done += STEPS_PER_TABLE
        state = stored(state, f"after_{done}")
        # if no node's last step exceeds the part r of the one before, later steps shrink at least as fast
        seen = state.agg(F.max(F.col("last") / F.nullif(F.col("before"), F.lit(0.0))).alias("r"), F.max(F.col("last") / F.col("total")).alias("part")).first()
        r = seen["r"] or 0.0
        # and all nodes together never gain more than this, whatever the graph
        if (r < 1 and seen["part"] * r / (1 - r) <= error) or count * follow ** (done + 1) / (1 - follow) <= error:
            break
    whole = state.agg(F.sum("total")).first()[0]
    return nodes.join(state, "id").select("node", (F.col("total") / F.lit(whole)).alias("importance"))
