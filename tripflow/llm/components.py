"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give each ``node`` of the links (``a``, ``b``) the smallest node it can reach, as ``component``.

    Every round a node takes the smallest component among its neighbours', then that
    component's own, so long chains halve each time. Rounds end when nothing changes and
    are stored below ``spark.checkpoint.dir``, so a lost executor costs one round at most and
    Spark knows how small they are when it joins them.
    """
    folder = work_dir(links.sparkSession, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return frame.sparkSession.read.parquet(f"{folder}/{name}")

    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    found = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "0")
    for i in count(1):
        near = (edges.join(found.toDF("b", "_near"), "b").groupBy(F.col("a").alias("node")).agg(F.min("_near").alias("_near")))
        closer = found.join(near, "node").select("node", "component", F.least("component", "_near").alias("_next"))
        jumped = (closer.join(found.toDF("_next", "_further"), "_next")
                  .select("node", F.least("_next", "_further").alias("_next"), F.col("component").alias("_old")))
        jumped = stored(jumped, str(i))
        found = jumped.select("node", F.col("_next").alias("component"))
        if jumped.where("_next <> _old").isEmpty():
            return found
