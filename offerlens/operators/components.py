"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from offerlens.operators.groups import salted_join
from offerlens.sources.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_count,
)


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another node by the undirected edges (a, b).

    A component's id is the id of one of its nodes, so an isolated node can use its own id.

    Each iteration contracts the graph by mapping every node to the lowest-hash node among itself and its
    neighbours. Hashing randomizes the node order, so even a path graph roughly halves each time: the number of
    iterations is logarithmic and the total work is linear. An iteration is one aggregation and two joins with
    high-degree nodes salted, so their neighbours are never gathered in a single task. Each result is
    materialized, which truncates the lineage and limits recovery from an executor failure to its own tasks.
    """
    mappings = []
    edges, n_edges = materialize_with_count(_canonicalize_edges(edges), "edges")
    while n_edges:
        neighbourhoods = edges.withColumn("node", explode(array("a", "b"))).groupBy(
            "node"
        )
        min_hash_node = F.min(least(_node_sort_key("a"), _node_sort_key("b")))["node"]
        mapping = materialize(
            neighbourhoods.agg(
                min_hash_node.alias("component"), count("*").alias("count")
            ),
            "merges",
        )
        mappings.append(mapping.drop("count"))
        for endpoint in ("a", "b"):
            nodes = mapping.withColumnRenamed("node", endpoint)
            edges = salted_join(edges, nodes.drop("count"), [endpoint], counts=nodes)
            edges = edges.withColumn(endpoint, col("component")).drop("component")
        edges, n_edges = materialize_with_count(_canonicalize_edges(edges), "edges")

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = salted_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _node_sort_key(endpoint: str) -> Column:
    return struct(xxhash64(endpoint).alias("rank"), col(endpoint).alias("node"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node."""
    components = connected_components(edges).toDF(node_col, "component")
    return df.join(components, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )
