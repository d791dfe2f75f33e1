"""Connected components implemented with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from loanloom.sources.storage import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each non-root ``node`` of a two-column edge table with its ``component``, the smallest reachable node.

    Edges are directed towards their smaller endpoint. In each iteration a node keeps only its smallest parent and
    relinks its other parents to that one, then pointer jumping redirects every edge to its target's smallest parent
    (Kiveris et al. 2014; Liu and Tarjan 2019). Path lengths halve, so the iteration count is logarithmic in the
    component size. A high-degree node's edges are partially aggregated before the shuffle and split during joins.
    Self-loops and edges with a null endpoint are ignored. ``edges`` is read twice, so it should be materialized.
    """
    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    parent_edges = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    while True:
        has_multiple_parents = F.min("parent") != F.max("parent")
        min_parents = stage(
            parent_edges.groupBy("node").agg(
                F.min("parent").alias("best"), has_multiple_parents.alias("forked")
            )
        )
        grandparents = min_parents.select(
            col("node").alias("best"), col("best").alias("ahead")
        )
        unconverged = min_parents.join(grandparents, "best", "left").filter(
            col("forked") | col("ahead").isNotNull()
        )
        if unconverged.count() == 0:
            return min_parents.select("node", col("best").alias("component"))
        child = when(col("parent") == col("best"), col("node")).otherwise(col("parent"))
        joined = parent_edges.join(min_parents, "node").join(
            grandparents, "best", "left"
        )
        parent_edges = stage(
            joined.select(
                child.alias("node"), coalesce("ahead", "best").alias("parent")
            ).distinct()
        )
