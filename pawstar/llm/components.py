"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawstar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every
    node of the undirected links ``a`` - ``b``.

    Each step gives a node the smallest label among itself and its neighbours,
    then that label's own label, so the distance covered doubles.  Steps are
    written to the shared folder: a lost executor repeats one step at most, and
    only the number of changed labels reaches the driver.
    """
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("nearest"))
            .withColumnRenamed("a", "node")
        )
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "nearest").alias("component")
        )
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = materialize(
            stepped.join(onward, "component").select("node", "old", F.least("component", "further").alias("component")), "labels"
        )
        if moved.where("component <> old").isEmpty():
            return labels
        labels = moved.drop("old")
