"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayroll.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node that it reaches.

    Returns ``node`` and ``component``.  Each round hands labels to
    neighbours and then to the nodes labelled with these, so the number of
    rounds follows the logarithm of the longest path, not its length.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        .withColumn("component", F.least("node", "component")), "labels",
    )
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        met = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("met"))
        jump = labels.select(F.col("node").alias("met"), F.col("component").alias("beyond"))
        after = stored(
            met.join(jump, "met", "left").select(
                "node", F.least("met", "beyond").alias("component"), (F.least("met", "beyond") < F.col("component")).alias("moved")
            ), "labels",
        )
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels
