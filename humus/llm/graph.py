"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humus.llm.storage import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (lo, hi); a component is named by its smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shorten by half; rounds end when no label
    changes. Only the count of changes reaches the driver.
    """
    both = links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).union(
        links.select(F.col("hi"), F.col("lo")))
    both = write_and_read(both.where("node <> other").distinct(), "components")
    labels = write_and_read(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        best = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                F.least("component", "near").alias("best"))
        up = labels.select(F.col("node").alias("best"), F.col("component").alias("up"))
        moved = write_and_read(best.join(up, "best").select(
            "node", F.least("best", "up").alias("component"), (F.least("best", "up") < F.col("old")).alias("moved")),
            "components")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
