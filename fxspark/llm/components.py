"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step computes a per-node minimum, which is aggregated before the shuffle, followed by a join
whose partitions Spark splits when a high-degree node causes skew. Long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from fxspark.llm.corpus import with_aggregate
from fxspark.llm.memory import trim_jvm
from fxspark.workspace import stage_as_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest reachable node.

    Component roots and isolated nodes are omitted from the result.
    """
    ordered_pairs = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "node", "other"
    )
    edges = stage_as_parquet(
        ordered_pairs.where(col("node") != col("other")).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage_as_parquet(_small_star(_large_star(edges)))
    trim_jvm(edges.sparkSession)
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least("node", F.min("other")).alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_df = _min_neighbours(_symmetrize_edges(edges)).toDF("other", "smallest")
    return with_aggregate(edges, min_df, "other").select(
        "node", col("smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    new_edges = with_aggregate(edges, _min_neighbours(edges), "node").select(
        source, "smallest"
    )
    return new_edges.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    is_internal = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_internal.alias("inner"))
        .where("inner")
        .isEmpty()
    )
