"""Connected components of a graph whose node IDs share any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.joins import size_weighted_row_count, size_aware_lookup_join
from docktide.operators.skew import lookup_join
from docktide.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest reachable node, returned as ``component``.

    The smallest node of each component has no output row. Self-loops and edges with a null endpoint are ignored.

    Each iteration hooks every node to its smallest neighbour, redirects its other edges to that parent, and applies
    one step of pointer jumping. Path lengths halve per iteration, and no step collects all edges of a high-degree node.
    """
    pairs = edges_df.toDF("one", "other").filter("one != other")
    edges = materialize(
        pairs.selectExpr(
            "greatest(one, other) as high", "least(one, other) as low"
        ).distinct()
    )
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        n_rows = size_weighted_row_count(parents)
        joined = lookup_join(edges, parents, ["high"], "low", max_table_rows=n_rows)
        joined = lookup_join(
            joined,
            parents.toDF("low", "above"),
            ["low"],
            "high",
            "left",
            max_table_rows=n_rows,
        )
        if joined.filter("low != parent or above is not null").isEmpty():
            return edges.toDF("node", "component")
        rewired = joined.selectExpr(
            "if(low = parent, high, parent) as one", "coalesce(above, low) as other"
        )
        rewired = rewired.filter("one != other").selectExpr(
            "greatest(one, other) as high", "least(one, other) as low"
        )
        edges = materialize(rewired.distinct())


def add_component_labels(
    df: DataFrame, labels_df: DataFrame, node_col: str, salt_col: str
) -> DataFrame:
    """Add a ``component`` column by joining on ``node_col``. An unlabelled node is its own component."""
    labelled_df = size_aware_lookup_join(
        df, labels_df.withColumnRenamed("node", node_col), [node_col], salt_col, "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_col))
