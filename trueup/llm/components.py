"""Find connected components by reducing each one to a star graph rooted at its minimum id.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the component size. Adjacency lists are never collected: each step
needs only a node's minimum neighbour, which is computed with map-side aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.operators.joins import lookup_join
from trueup.sources.scratch import ScratchSpace


def find_connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one edge from each non-root node to the minimum id in its component.

    Each edge points from the larger id, ``high``, to the smaller id, ``low``.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("lowest")
    edges_df = scratch.keep(edges_df.distinct())
    while not _is_star_forest(edges_df):
        two_hop_df = lookup_join(
            edges_df, _lowest(edges_df).withColumnRenamed("high", "low"), ["low"]
        )
        edges_df = two_hop_df.select(high, F.coalesce(min_neighbour, low).alias("low"))
        edges_df = lookup_join(edges_df, _lowest(edges_df), ["high"], "inner").select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        edges_df = scratch.keep(edges_df.distinct())
    return edges_df


def map_to_component_roots(
    df: DataFrame, id_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace each id in ``id_col`` with the minimum id of its component in ``components_df``."""
    df = lookup_join(df, components_df.withColumnRenamed("high", id_col), [id_col])
    return df.withColumn(id_col, F.coalesce("low", id_col)).drop("low")


def _lowest(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        (F.max("is_high") * F.count("*")).alias("links")
    )
    return degrees_df.filter(F.col("links") > 1).count() == 0
