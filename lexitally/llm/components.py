"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.frames import write_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``id, component`` for each vertex of a two-column edge list, except each component's smallest.

    Omitted ids are their own component id. Each step links neighbours to a minimum that is aggregated
    map-side, so full neighbourhoods are never collected; adaptive query execution splits the skewed
    joins of high-degree vertices. The number of iterations is logarithmic in the component size.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        edges = write_table(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("id", "component")


def _with_min_neighbour(edges: DataFrame, vertex_col: str) -> DataFrame:
    """Add a ``least`` column with the smallest id among the vertex in ``vertex_col`` and its neighbours."""
    minima = edges.groupBy(F.col("high").alias(vertex_col)).agg(
        F.min("low").alias("least")
    )
    # Rebalancing separates the aggregation from the join so that skewed join partitions can be split.
    return edges.join(minima.hint("rebalance"), vertex_col, "left").withColumn(
        "least", F.coalesce("least", vertex_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "low").select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("low", "high")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).count() == 0
