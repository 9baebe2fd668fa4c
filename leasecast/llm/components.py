"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from leasecast.functions.common import explode_records
from leasecast.llm.joins import with_group_minima
from leasecast.llm.tables import Materializer


def connected_components(edge_list: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Roots have no row of their own. Each iteration is materialized, and no task has to hold all
    the neighbors of a high-degree node.
    """
    node_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return edges.select(
        explode_records([{"hub": node, "spoke": root}, {"hub": root, "spoke": node}])
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has no other neighbor."""
    edges_by_hub = _symmetrize_edges(edges).groupBy("hub")
    neighbor_stats = edges_by_hub.agg(
        F.min("spoke").alias("least"), count("*").alias("degree")
    )
    return neighbor_stats.filter("least < hub AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = with_group_minima(
        _symmetrize_edges(edges), "hub", "spoke", root=least("hub", "spoke")
    )
    return neighbors.filter("spoke > hub").select(col("spoke").alias("node"), "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    neighbors = with_group_minima(edges, "node", "root", least=col("root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbors.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
