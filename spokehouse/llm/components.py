"""Connected components of a graph of links, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is the component's smallest node.

    Each round a node takes the smallest label among its neighbours and then that label's
    own label, so the number of rounds follows the logarithm of the longest path. Rounds
    are written to the shared folder, and only the number of changes reaches the driver.
    """
    ends = kept(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "link_ends")
    labels = kept(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    while True:
        near = ends.join(labels, ends.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = kept(labels.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("was")), "lower_labels")
        up = lower.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = kept(lower.join(up, "root").select("node", F.col("top").alias("root"), "was"), "labels")
        if jumped.where("root <> was").limit(1).count() == 0:
            return jumped.select("node", "root")
        labels = jumped.select("node", "root")
