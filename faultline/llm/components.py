"""Connected groups of linked records, worked out by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.checkpoints import forget
from faultline.session import reliable_checkpoint


def connected(links: DataFrame) -> DataFrame:
    """The smallest member of each node's group: node and root.

    ``links`` has the columns a and b. Each round gives every node the smallest root among its
    neighbours and then the root of that root, so long chains shrink fast. Rounds end when no
    root changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct()
    both = reliable_checkpoint(both)
    roots = reliable_checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")))
    stored = roots
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        lower = reliable_checkpoint(lower)
        above = lower.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = reliable_checkpoint(lower.join(above, "root").select("node", "was", F.least("root", "above").alias("root")))
        forget(lower, stored)
        if new.filter("was != root").isEmpty():
            forget(both)
            return new.select("node", "root")
        roots, stored = new.select("node", "root"), new
