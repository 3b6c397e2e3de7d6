"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of steps grows with the logarithm of a component's size, not with its diameter, and no step increases the number
of edges.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, least

from reckonry.operators.joins import lookup_join
from reckonry.runtime.scratch import materialize, materialize_measured, temporary_folder


def _lowest_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = lookup_join(
        links, _lowest_neighbours(links, "low"), "low", "left", spread_by="high"
    )
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined_df = lookup_join(
        links, _lowest_neighbours(links, "high"), "high", spread_by="low"
    )
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, result_folder: str | None = None
) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by the smallest reachable node.

    The result is materialized under ``result_folder``, or in its own scratch folder by default.
    """
    canonical_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with temporary_folder(edges.sparkSession, "components") as folder:
        links = materialize(canonical_edges.filter("high != low").distinct(), folder)

        # Converged once neither step changes an edge: every component is then a star rooted at its smallest node.
        steps, unchanged_steps = cycle((_large_star, _small_star)), 0
        while unchanged_steps < 2:
            updated_links = (
                next(steps)(links)
                .groupBy("high", "low")
                .agg(bool_or("moved").alias("moved"))
            )
            links, metrics = materialize_measured(
                updated_links, folder, moves=count_if("moved")
            )
            unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1

        roots = links.selectExpr("low AS node", "low AS component").distinct()
        return materialize(
            links.selectExpr("high AS node", "low AS component").unionByName(roots),
            result_folder,
        )
