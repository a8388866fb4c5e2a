"""Connected components via distributed union-find, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from leadtime.llm.tables import MaterializedTable, store


def connected_components(edges_df: DataFrame) -> MaterializedTable:
    """Compute ``(id, component)`` from ``(left, right)`` edges, where ``component`` is the smallest reachable id.

    The root (smallest id) of each component is omitted from the output. In each iteration, a vertex takes its smallest
    neighbour as its parent, jumps to its grandparent, and moves its other edges to the parents of their endpoints.
    This halves path lengths, never increases the edge count, and never collects a whole component in a single task.
    """
    edges = store(
        edges_df.select(*_orient_edge(col("left"), col("right"))).filter("id != link")
    )
    while edges.count:
        parents = edges.summarised(
            edges.rows.groupBy("id").agg(F.min("link").alias("parent"))
        )
        next_edges = parents.joined_to(edges.rows, "id", skewed=True)
        next_edges = parents.renamed(id="link", parent="beyond").joined_to(
            next_edges, "link", "left", skewed=True
        )
        is_parent_edge = col("link") == col("parent")
        next_edges = next_edges.select(
            *_orient_edge(
                when(is_parent_edge, col("id")).otherwise(col("parent")),
                coalesce("beyond", "link"),
            ),
            (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
        )
        next_edges = (
            next_edges.filter("id != link")
            .groupBy("id", "link")
            .agg(F.max("moved").alias("moved"))
        )
        edges = store(next_edges.coalesce(edges.tasks), moves=count_if("moved"))
        if not edges.seen["moves"]:
            break
    return replace(edges, rows=edges.rows.selectExpr("id", "link AS component"))


def with_component_id(
    df: DataFrame,
    components: MaterializedTable,
    id_col: str = "id",
    output_col: str = "component",
) -> DataFrame:
    """Add the component id of ``id_col`` as ``output_col``. An id with no edges is its own component."""
    joined_df = components.renamed(id=id_col, component=output_col).joined_to(
        df, id_col, "left", skewed=True
    )
    return joined_df.withColumn(output_col, coalesce(output_col, id_col))


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("id"), least(src, dst).alias("link")]
