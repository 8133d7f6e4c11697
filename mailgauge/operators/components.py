"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.operators.lookup import Lookup, fits_broadcast
from mailgauge.scratch import materialize

# Maximum distance from a node to its leader per iteration. With 2 or more, a hub and its neighbours merge at once.
HOPS = 3


def _elect_leaders(edges: DataFrame, iteration: int, can_broadcast: bool) -> Lookup:
    """Map each node to its leader: the node within ``HOPS`` edges with the lowest hash in this iteration."""
    self_loop = F.struct(F.col("node"), F.col("node").alias("other"))
    with_self_loops = edges.select(
        F.inline(F.array(F.struct("node", "other"), self_loop))
    )
    min_hash_leader = F.min_by("leader", F.xxhash64("leader", F.lit(iteration))).alias(
        "leader"
    )
    leaders = (
        with_self_loops.withColumnRenamed("other", "leader")
        .groupBy("node")
        .agg(min_hash_leader)
    )
    for _ in range(HOPS - 1):
        leaders = (
            Lookup(leaders, ["node"], can_broadcast)
            .attach(with_self_loops, "other")
            .groupBy("node")
            .agg(min_hash_leader)
        )
    return Lookup(materialize(leaders), ["node"], can_broadcast)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` of a two-column edge table, with the ID of its connected ``component``.

    Each iteration contracts every node into a nearby leader and keeps the edges between different leaders. Node
    order is randomised each time, so the graph shrinks by a constant factor, even if it is one long chain.
    """
    edges = edges.toDF("node", "other")
    remaining_edges = edges.union(edges.select("other", "node"))
    leader_lookups: list[Lookup] = []
    can_broadcast = False
    for iteration in count():
        # There is at most one leader row per edge, and the edge count never grows.
        can_broadcast = can_broadcast or fits_broadcast(remaining_edges)
        leaders = _elect_leaders(remaining_edges, iteration, can_broadcast)
        leader_lookups.append(leaders)
        contracted = leaders.attach(remaining_edges, "node", values={"from": "leader"})
        contracted = leaders.attach(contracted, "other", values={"to": "leader"})
        remaining_edges = materialize(
            contracted.select("from", "to")
            .toDF("node", "other")
            .filter("node != other")
            .distinct()
        )
        if remaining_edges.isEmpty():
            break

    components = leader_lookups[0].table.withColumnRenamed("leader", "component")
    for leaders in leader_lookups[1:]:
        with_leaders = leaders.attach(components, "component")
        components = with_leaders.select(
            "node", F.coalesce("leader", "component").alias("component")
        )
    return components
